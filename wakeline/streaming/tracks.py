"""Streaming aggregations of fixes. There is no watermark, so late fixes are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.clock import time_bin_index, time_bin_start
from wakeline.functions.values import (
    at_surface,
    finite_or_null,
    has_position,
    has_time,
    alias_columns,
    valid_or_null,
)
from wakeline.operators.resample import BIN_MINUTES
from wakeline.schema import TIME_ORDER, TRACK_KEYS
from wakeline.sources.batch_table import BATCH_COLUMN, BatchTable
from wakeline.sources.scratch import materialize
from wakeline.streaming.job import StreamJob, TableJob

DAYS_PER_PARTITION = 28

_AVERAGED_COLUMNS = ("temp", "lon", "lat")
_BIN_KEYS = (*TRACK_KEYS, "bin")
_SUMS_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in (*_BIN_KEYS, "n_fixes")),
        *(f"{name}_sum double, {name}_count bigint" for name in _AVERAGED_COLUMNS),
    ]
)


class SurfaceMeansJob(StreamJob):
    """Computes five-minute means of each track's surface readings, backed by the ``sums`` table.

    The query is stateless, so no state accumulates on the executors. Each batch adds its sums to
    the stored sums of the affected bins and upserts the totals. The table is partitioned into
    four-week periods, so a late fix only requires reading the partition it falls in.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        partition_expr = f"bin DIV {DAYS_PER_PARTITION * 24 * 60 // BIN_MINUTES}"
        self._sums = BatchTable(
            spark,
            f"{output_dir}/sums",
            _SUMS_SCHEMA,
            _BIN_KEYS,
            partition_expr,
            order=["bin"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        value_cols = (valid_or_null(name).alias(name) for name in _AVERAGED_COLUMNS)
        surface_df = stream_df.where(has_time() & at_surface())
        return surface_df.select(
            *TRACK_KEYS, time_bin_index(BIN_MINUTES).alias("bin"), *value_cols
        )

    def _with_stored(self, new_sums_df: DataFrame, batch: int) -> DataFrame:
        """Add earlier batches' sums for the same bins, ignoring any aborted attempt at this batch."""
        pruning_aggs = (
            F.collect_set(F.expr(self._sums.part)),
            F.min("bin"),
            F.max("bin"),
        )
        partitions, min_bin, max_bin = new_sums_df.agg(*pruning_aggs).first()
        stored_df = self._sums.read(batch - 1, partitions).where(
            F.col("bin").between(min_bin, max_bin)
        )
        matched_df = stored_df.drop(BATCH_COLUMN).join(
            new_sums_df, list(_BIN_KEYS), "left_semi"
        )
        total_aggs = (
            F.sum(name).alias(name) for name in new_sums_df.drop(*_BIN_KEYS).columns
        )
        return new_sums_df.unionByName(matched_df).groupBy(*_BIN_KEYS).agg(*total_aggs)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        aggs = {"n_fixes": F.count("*")}
        for name in _AVERAGED_COLUMNS:
            aggs |= {f"{name}_sum": F.sum(name), f"{name}_count": F.count(name)}
        new_sums_df = batch_df.groupBy(*_BIN_KEYS).agg(*alias_columns(**aggs))
        self._sums.upsert(
            (
                self._with_stored(materialize(new_sums_df), batch)
                if batch
                else new_sums_df
            ),
            batch,
        )

    def result(self) -> DataFrame:
        means = {
            name: F.try_divide(f"{name}_sum", f"{name}_count")
            for name in _AVERAGED_COLUMNS
        }
        bin_start = time_bin_start(F.col("bin"), BIN_MINUTES).alias("bin_start")
        return self._sums.read().select(
            *TRACK_KEYS, bin_start, "n_fixes", *alias_columns(**means)
        )


class TrackStatusJob(TableJob):
    """Maintains each track's fix count, last-seen time, maximum depth and latest surface position."""

    name = "status"
    output_mode = "update"
    keys = TRACK_KEYS
    schema = (
        "peng_number bigint, trip bigint, n_fixes bigint, last_seen timestamp_ntz,"
        " max_depth double, position_time timestamp_ntz, lon double, lat double"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        has_surface_position = has_time() & at_surface() & has_position()
        latest_position = F.max(
            F.when(has_surface_position, F.struct(*TIME_ORDER, "lon", "lat"))
        )
        return stream_df.groupBy(*TRACK_KEYS).agg(
            *alias_columns(
                n_fixes=F.count("*"),
                last_seen=F.max("datetime"),
                max_depth=F.max(finite_or_null("depth")),
                position_time=latest_position["datetime"],
                lon=latest_position["lon"],
                lat=latest_position["lat"],
            )
        )
