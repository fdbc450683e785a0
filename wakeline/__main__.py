"""Entry point for ``python -m wakeline``."""

from wakeline.cli import main

main()
