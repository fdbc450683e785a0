"""Shared tokenizer fixtures."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from wakeline.llm.queries import TOKENIZER_FILENAME
from wakeline.llm.tokenization import DocumentEncoder, resolve_tokenizer_path

EOS_TOKEN_ID = 7


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that passes the full text directly to ``tokenizers``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def encoder(spark) -> DocumentEncoder:
    return DocumentEncoder(
        spark, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    )
