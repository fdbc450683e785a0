"""Result writers and readers. Each write supersedes the previous version at the same path."""

import datetime
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.schema import TABLE_SCHEMAS, TRACK_KEYS
from wakeline.sources.buckets import (
    get_bucket_count,
    list_bucket_files,
    read_bucketed_table,
)
from wakeline.sources.folders import estimate_input_bytes, literal_pattern
from wakeline.sources.versions import current_version_path, new_version

# Partition column for track-partitioned tables. With n partitions, values range from n to 2n - 1,
# so a reader can locate a track's partition without knowing which n the writer chose.
TRACK_PARTITION_COLUMN = "track_folder"
PARTITION_COUNTS = tuple(2**power for power in range(21))
MIN_PARTITIONS = 8
INPUT_BYTES_PER_PARTITION = 256 * 2**20

_FORMAT_OPTIONS = {"csv": {"header": "true"}}


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as fitted parameters."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``df`` as a new version and return the stored table. CSV files include a header."""
    spark = df.sparkSession
    options = _FORMAT_OPTIONS.get(file_format, {})
    with new_version(spark, path) as version_path:
        df.write.save(
            version_path, file_format, partitionBy=list(partition_by), **options
        )
    stored_df = spark.read.load(version_path, file_format, df.schema, **options)
    return stored_df.select(df.columns) if partition_by else stored_df


def write_report(spark: SparkSession, path: str, entries: Mapping[str, Any]) -> None:
    """Write a dated text report with one ``name: value`` line per entry."""
    dated_entries = {"Analysis date": datetime.date.today(), **entries}
    text = "\n".join(f"{name}: {value}" for name, value in dated_entries.items())
    write_table(
        create_small_df(spark, [{"value": text}], "value string"),
        path,
        file_format="text",
    )


def read_result(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: str | None = None,
) -> DataFrame:
    """Read the current version of a stored result. Without a schema, CSV columns are strings.

    A result bucketed by track is read as a bucketed table, including all of its deliveries.
    """
    version_path = current_version_path(spark, path)
    if get_bucket_count(spark, version_path):
        return read_bucketed_table(spark, version_path)
    return spark.read.load(
        version_path, file_format, schema, **_FORMAT_OPTIONS.get(file_format, {})
    )


def _partition_hash_sql(animal: str | int, trip: str | int, num_partitions: int) -> str:
    return f"{num_partitions} + int(pmod(xxhash64(bigint({animal}), bigint({trip})), {num_partitions}))"


def choose_partition_count(df: DataFrame) -> int:
    """Return the number of partitions to use when writing ``df`` by track.

    One partition per track would create millions of small files, so tracks are hash-partitioned
    and the partition count scales with the input size.
    """
    target_count = max(
        estimate_input_bytes(df) // INPUT_BYTES_PER_PARTITION, MIN_PARTITIONS
    )
    return max(count for count in PARTITION_COUNTS if count <= target_count)


def track_partition_sql(df: DataFrame) -> str:
    """Return SQL that computes each row's partition value in a track-partitioned table."""
    return _partition_hash_sql(*TRACK_KEYS, choose_partition_count(df))


def candidate_partitions(animal: int, trip: int) -> list[Column]:
    """Return a track's partition value for every supported partition count."""
    return [
        F.expr(_partition_hash_sql(animal, trip, count)) for count in PARTITION_COUNTS
    ]


def rebalance_by_track_partition(df: DataFrame) -> DataFrame:
    """Add the track partition column and shuffle rows by it.

    The rebalance hint splits a partition skewed by a very long track across several tasks.
    """
    partition_expr = F.expr(track_partition_sql(df))
    return df.withColumn(TRACK_PARTITION_COLUMN, partition_expr).hint(
        "rebalance", TRACK_PARTITION_COLUMN
    )


def write_by_track(
    df: DataFrame, path: str, sort_cols: Sequence[str], file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` partitioned by track hash, so ``read_track`` can use partition pruning.

    Returns the stored table, including the partition column. Input that already has this column
    is assumed to be partitioned by it and is written without a shuffle.
    """
    partitioned_df = (
        df if TRACK_PARTITION_COLUMN in df.columns else rebalance_by_track_partition(df)
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        TRACK_PARTITION_COLUMN, *TRACK_KEYS, *sort_cols
    )
    return write_table(sorted_df, path, [TRACK_PARTITION_COLUMN], file_format)


def read_track(
    spark: SparkSession,
    path: str,
    animal: int,
    trip: int,
    file_format: str = "parquet",
    schema: str | None = None,
) -> DataFrame:
    """Read a single track, scanning only the partition or bucket that contains it."""
    version_path = current_version_path(spark, path)
    if get_bucket_count(spark, version_path):
        bucket_files = map(
            literal_pattern, list_bucket_files(spark, version_path, animal, trip)
        )
        pruned_df = spark.read.schema(TABLE_SCHEMAS["fixes"]).parquet(*bucket_files)
    else:
        partition_filter = F.col(TRACK_PARTITION_COLUMN).isin(
            candidate_partitions(animal, trip)
        )
        pruned_df = (
            read_result(spark, path, file_format, schema)
            .where(partition_filter)
            .drop(TRACK_PARTITION_COLUMN)
        )
    return pruned_df.where((F.col("peng_number") == animal) & (F.col("trip") == trip))
