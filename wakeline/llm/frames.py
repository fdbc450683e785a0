"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import TextBuffer, iter_text_blocks
from wakeline.operators.skew import fits_broadcast
from wakeline.session import SMALL_ARROW_BATCH_CONF, unless_set
from wakeline.sources.scratch import create_temp_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def has_unique_ids(docs: DataFrame) -> bool:
    """Return True if no ``doc_id`` is null or duplicated. Only that column is read."""
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
    return counts.where("doc_id IS NULL OR n_rows > 1").count() == 0


def row_key(unique_ids: bool) -> Column:
    """Return a numeric key for joining results back to their documents.

    The key is ``doc_id`` if ids are unique, and otherwise a hash of the id and text.
    """
    return (
        F.col("doc_id").cast("long")
        if unique_ids
        else F.xxhash64("doc_id", text_or_empty())
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in a new folder and read it back.

    ``path`` defaults to a temporary folder in the shared folder. Shuffle files from the write are
    cleaned up, unless the session is configured to keep them.
    """
    spark = df.sparkSession
    path = path or create_temp_folder(spark)
    with unless_set(spark, _SHUFFLE_CLEANUP_CONF):
        writer = df.write.mode("append").option("parquet.enable.dictionary", False)
        writer.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table of flat columns if its measured size allows."""
    return F.broadcast(df) if fits_broadcast(df) else df


def exclude_keys(
    docs: DataFrame, excluded_keys: DataFrame, unique_ids: bool
) -> DataFrame:
    """Return one unchanged row for each ``row_key`` that is not in ``excluded_keys``.

    ``excluded_keys`` must be materialised and have a ``key`` column.
    """
    keyed = docs.select(row_key(unique_ids).alias("key"), F.struct("*").alias("row"))
    retained = keyed.join(broadcast_if_small(excluded_keys), "key", "left_anti")
    return (retained if unique_ids else retained.dropDuplicates(["key"])).select(
        "row.*"
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already sets a limit.

    Kernels that process whole texts need the limit and are evaluated lazily, so the setting is not
    restored afterwards. Sessions from ``build_session`` already have it and are never modified.
    """
    for name, value in SMALL_ARROW_BATCH_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def apply_text_kernel(
    kernel: Callable[[TextBuffer], pa.Array], result_type: str
) -> Column:
    """Apply ``kernel`` to the ``text`` column as an Arrow UDF, one block of texts at a time."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(result_type)
    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_blocks(batch):
                yield kernel(texts)

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    return kernel_udf.asNondeterministic()(text_or_empty())
