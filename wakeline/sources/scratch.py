"""Intermediate tables, stored in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.folders import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PARQUET_DICTIONARY_OPTION = "parquet.enable.dictionary"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing ``scratch_scope`` or application exits."""
    path = new_scratch_path(spark, "intermediate")
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)
    temp_paths = _scoped_folders.get()
    if temp_paths is None:
        file_system.deleteOnExit(jvm_path)
    else:
        temp_paths.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back, truncating the lineage."""
    path = create_temp_folder(rows.sparkSession)
    # Dictionary encoding takes a third of the write time and, for temp data, only pays off on strings.
    string_cols = (name for name, dtype in rows.dtypes if dtype == "string")
    options = {
        _PARQUET_DICTIONARY_OPTION: False,
        **{f"{_PARQUET_DICTIONARY_OPTION}#{name}": True for name in string_cols},
    }
    rows.write.mode("append").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so long-running jobs do not accumulate them."""
    temp_paths: list[str] = []
    token = _scoped_folders.set(temp_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in temp_paths:
            file_system, jvm_path = hadoop_path(spark, path)
            file_system.delete(jvm_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
