"""Streaming appends of incoming fixes to the bucketed track table."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.track_table import (
    add_delivery,
    is_compacted,
    open_track_table,
    store_track_table,
)
from wakeline.schema import TABLE_SCHEMAS
from wakeline.sources.sinks import create_small_df
from wakeline.sources.versions import has_complete_version
from wakeline.streaming.job import StreamJob


class TrackTableAppendJob(StreamJob):
    """Appends each micro-batch as a delivery to the track table under the output directory.

    The query is stateless, and the cost of a batch does not depend on table size or how late the
    fixes are. If the table does not exist, an empty one is created with ``n_buckets`` buckets. Each
    batch adds one file per bucket it writes to, so run ``compact_track_table`` periodically while
    the job is stopped.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, n_buckets: int | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        if not has_complete_version(spark, f"{output_dir}/fixes"):
            empty_df = create_small_df(spark, [], TABLE_SCHEMAS["fixes"])
            store_track_table(empty_df, output_dir, n_buckets=n_buckets)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        delivery_name = f"batch-{batch:d}"
        if not is_compacted(self.spark, self.output_dir, delivery_name):
            add_delivery(batch_df, self.output_dir, delivery_name)

    def result(self) -> DataFrame:
        return open_track_table(self.spark, self.output_dir)
