"""Store readings bucketed by track and sorted by time, so downstream jobs avoid a shuffle."""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.operators.ordered import OrderedGroups
from wakeline.operators.pieces import CHUNK_COLUMN, repartition_by_chunk
from wakeline.schema import TABLE_SCHEMAS, TIME_ORDER, TRACK_KEYS
from wakeline.session import get_shuffle_partitions, unless_set
from wakeline.sources.buckets import (
    DELIVERIES_FOLDER,
    get_bucket_count,
    check_replaceable,
    list_delivery_folders,
    create_bucketed_folder,
    read_bucketed_table,
    register_bucketed_table,
)
from wakeline.sources.folders import (
    hadoop_path,
    estimate_input_bytes,
    glob_paths,
    has_bucketed_source,
)
from wakeline.sources.scratch import scratch_scope
from wakeline.sources.versions import current_version_path, new_version

INPUT_BYTES_PER_BUCKET = 128 * 2**20

# This subdirectory holds an empty marker file for each delivery compacted into the table.
_COMPACTED_MARKER = "_absorbed"
_DELIVERY_NAME_PATTERN = re.compile("[a-z0-9][a-z0-9_.-]*")

# Input that is already bucketed correctly is not shuffled. By default, Spark would then disable the
# bucketed scan and read file by file, so no files would be merged.
_FORCE_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}


def _choose_bucket_count(fixes: DataFrame) -> int:
    """Choose a bucket count that matches shuffle parallelism, since jobs run one task per bucket."""
    spark = fixes.sparkSession
    target_count = max(
        math.ceil(estimate_input_bytes(fixes) / INPUT_BYTES_PER_BUCKET),
        get_shuffle_partitions(spark),
    )
    return min(
        target_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _write_buckets(fixes: DataFrame, folder: str, n_buckets: int) -> None:
    spark = fixes.sparkSession
    columns = StructType.fromDDL(TABLE_SCHEMAS["fixes"]).names
    with scratch_scope(spark):
        tracks = OrderedGroups.of(fixes.select(columns), TRACK_KEYS, TIME_ORDER)
        partitioned_df = tracks.short.repartition(n_buckets, *TRACK_KEYS)
        if tracks.long is not None:
            partitioned_df = partitioned_df.unionByName(
                repartition_by_chunk(tracks.long).drop(CHUNK_COLUMN)
            )
        create_bucketed_folder(spark, folder, n_buckets)
        target_table = register_bucketed_table(spark, folder)
        with unless_set(
            spark, _FORCE_BUCKETED_SCAN_CONF if has_bucketed_source(fixes) else {}
        ):
            partitioned_df.select(columns).write.insertInto(target_table)
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": target_table})


def store_track_table(
    fixes: DataFrame,
    output_dir: str,
    name: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write the readings unchanged to ``fixes``, bucketed by track and sorted by time.

    Returns the table, registered in the session catalog as ``name``. Per-track jobs read it without
    a shuffle, and ``read_track`` scans only one bucket. Queries on fixes accept ``output_dir`` as
    their tables directory. Rerunning overwrites the table.

    Long tracks are split into chunks and written to separate files by multiple tasks. Downstream
    jobs still chunk these tracks, and the task that reads the rest of the bucket skips their files
    using file statistics.
    """
    spark = fixes.sparkSession
    if name is not None:
        check_replaceable(spark, name)
    with new_version(spark, f"{output_dir}/fixes") as folder:
        _write_buckets(fixes, folder, n_buckets or _choose_bucket_count(fixes))
    return open_track_table(spark, output_dir, name)


def open_track_table(
    spark: SparkSession, output_dir: str, name: str | None = None
) -> DataFrame:
    """Register the stored table and its deliveries in the session, as ``name`` if given."""
    return read_bucketed_table(
        spark, current_version_path(spark, f"{output_dir}/fixes"), name
    )


def _get_current_table(spark: SparkSession, output_dir: str) -> tuple[str, int]:
    """Return the path and bucket count of the current table version."""
    folder = current_version_path(spark, f"{output_dir}/fixes")
    if (n_buckets := get_bucket_count(spark, folder)) is None:
        raise ValueError(f"{folder} is not bucketed by track.")
    return folder, n_buckets


def is_compacted(spark: SparkSession, output_dir: str, delivery: str) -> bool:
    """Return whether a compaction has merged this delivery into the table."""
    table_path, _ = _get_current_table(spark, output_dir)
    return bool(glob_paths(spark, f"{table_path}/{_COMPACTED_MARKER}", delivery))


def add_delivery(fixes: DataFrame, output_dir: str, delivery: str) -> None:
    """Append new or late-arriving readings to a track table without reading or rewriting its data.

    The readings use the table's bucketing, so jobs still avoid a shuffle. Once fully written, they
    are visible to any reader that opens the table. Their ``seq`` values must not already exist in
    the table. Reusing a delivery name overwrites that delivery, so retries are idempotent; this is
    rejected once the delivery has been compacted. Concurrent writers are not supported.
    """
    spark = fixes.sparkSession
    if not _DELIVERY_NAME_PATTERN.fullmatch(delivery):
        raise ValueError(
            f"The name of a delivery must match {_DELIVERY_NAME_PATTERN.pattern}."
        )
    if is_compacted(spark, output_dir, delivery):
        raise ValueError(
            f"The delivery {delivery} has been absorbed and cannot be replaced."
        )
    table_path, n_buckets = _get_current_table(spark, output_dir)
    with new_version(spark, f"{table_path}/{DELIVERIES_FOLDER}/{delivery}") as folder:
        _write_buckets(fixes, folder, n_buckets)


def compact_track_table(
    spark: SparkSession, output_dir: str, n_buckets: int | None = None
) -> None:
    """Compact a track table and its deliveries into a new version with a few sorted files.

    Only long tracks are shuffled, unless ``n_buckets`` is changed to rebucket a table that has grown.
    """
    table_path, current_n_buckets = _get_current_table(spark, output_dir)
    already_compacted = (
        path.rpartition("/")[2]
        for path in glob_paths(spark, table_path, f"{_COMPACTED_MARKER}/*")
    )
    with new_version(spark, f"{output_dir}/fixes") as folder:
        # Writing the rows commits the version, so the delivery markers must be created first.
        for delivery in [*already_compacted, *list_delivery_folders(spark, table_path)]:
            file_system, marker_path = hadoop_path(
                spark, f"{folder}/{_COMPACTED_MARKER}/{delivery}"
            )
            file_system.createNewFile(marker_path)
        _write_buckets(
            read_bucketed_table(spark, table_path),
            folder,
            n_buckets or current_n_buckets,
        )
