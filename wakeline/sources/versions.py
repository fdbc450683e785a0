"""Versioned writes that atomically replace a stored result without deleting data.

Each write goes to a new ``version-<n>`` subdirectory and supersedes earlier versions once complete.
A failed rerun therefore leaves the last good result in place, and readers never see partial output.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wakeline.sources.folders import hadoop_path, glob_paths

_SUCCESS_MARKER = "_SUCCESS"


def folder_number(path: str) -> int:
    """Parse the numeric suffix of a path such as ``.../version-3``."""
    return int(path.rpartition("-")[2])


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the next version's path and commit it as the current version if the block succeeds."""
    existing_versions = map(folder_number, glob_paths(spark, path, "version-*"))
    version_path = f"{path}/version-{max(existing_versions, default=0) + 1}"
    yield version_path
    file_system, marker = hadoop_path(spark, f"{version_path}/{_SUCCESS_MARKER}")
    file_system.createNewFile(marker)


def current_versions(
    spark: SparkSession, folder: str, patterns: Iterable[str]
) -> dict[str, str]:
    """Map each result name in ``folder`` that matches a glob pattern to its current version path.

    If all patterns are literal names, ``folder`` itself is not listed.
    """
    version_globs = ",".join(f"{pattern}/version-*" for pattern in patterns)
    markers = glob_paths(spark, folder, f"{{{version_globs}}}/{_SUCCESS_MARKER}")
    version_paths = sorted(
        (marker.rpartition("/")[0] for marker in markers), key=folder_number
    )
    return {version_path.split("/")[-2]: version_path for version_path in version_paths}


def has_complete_version(spark: SparkSession, path: str) -> bool:
    """Return True if a complete version of a result exists at ``path``."""
    return bool(glob_paths(spark, path, f"version-*/{_SUCCESS_MARKER}"))


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete version, for use with any Spark reader."""
    markers = glob_paths(spark, path, f"version-*/{_SUCCESS_MARKER}")
    if not markers:
        raise FileNotFoundError(f"No complete result is stored in {path}.")
    return max((marker.rpartition("/")[0] for marker in markers), key=folder_number)
