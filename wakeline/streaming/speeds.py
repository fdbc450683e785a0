"""Incremental speed computation over out-of-order fixes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import time_bin_index
from wakeline.functions.values import (
    at_surface,
    has_position,
    has_time,
    is_finite,
    alias_columns,
)
from wakeline.operators.kinematics import with_speeds
from wakeline.operators.ordered import OrderedGroups
from wakeline.operators.skew import GroupSizes, GroupTable
from wakeline.schema import TIME_ORDER, TRACK_KEYS
from wakeline.session import run_concurrently
from wakeline.sources.batch_table import BATCH_COLUMN
from wakeline.sources.scratch import cached
from wakeline.streaming.job import StreamJob

SLOT_MINUTES = 6 * 60
SLOT_KEYS = (*TRACK_KEYS, "slot")

# Stored fixes are partitioned by a hash of the track key and by periods of SLOTS_PER_PERIOD slots.
TRACK_BUCKETS = 8
SLOTS_PER_PERIOD = 128

# A fix's speed looks back at most this many complete fixes (valid temperature and position): the
# previous one, plus one more to confirm that the previous one was not the first in its track.
LOOKBACK_FIXES = 2

_HISTORY_SCHEMA = (
    "seq bigint, peng_number bigint, trip bigint, datetime timestamp_ntz,"
    " temp double, lon double, lat double, slot bigint"
)
_SLOTS_SCHEMA = (
    "peng_number bigint, trip bigint, slot bigint, n_rows bigint, n_measured bigint"
)
_SPEEDS_SCHEMA = (
    "seq bigint, peng_number bigint, trip bigint, datetime timestamp_ntz,"
    " delta_time double, delta_space double, speed double"
)


class IncrementalSpeedsJob(StreamJob):
    """Incrementally maintains ``speeds`` to match ``with_speeds`` over all fixes received so far.

    A late fix can fall anywhere in its track, so all surface fixes are stored in ``history`` rather
    than in per-track state that would have to fit in one task. The small ``slots`` table indexes
    them with counts per track, time slot and batch. Each batch uses it to find and recompute only
    the affected slots. Reads of ``slots`` are pruned to the buckets of the batch's tracks, and reads
    of ``history`` to the batches, buckets and periods containing the required slots.

    Scale ``track_buckets`` with the number of tracks. Neither it nor ``slot_minutes`` may change
    for an existing output directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        slot_minutes: int = SLOT_MINUTES,
        track_buckets: int = TRACK_BUCKETS,
    ) -> None:
        super().__init__(spark, output_dir)
        self._slot_minutes = slot_minutes
        bucket_expr = f"pmod(xxhash64({', '.join(TRACK_KEYS)}), {track_buckets})"
        bucket_period_expr = (
            f"{bucket_expr} + {track_buckets} * (slot div {SLOTS_PER_PERIOD})"
        )
        self._history = replace(
            self.table("history", _HISTORY_SCHEMA),
            part=bucket_period_expr,
            order=SLOT_KEYS,
        )
        self._slots = replace(
            self.table("slots", _SLOTS_SCHEMA), part=bucket_expr, order=SLOT_KEYS
        )
        self._speeds = self.table("speeds", _SPEEDS_SCHEMA, ["seq"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        surface_df = stream_df.where(has_time() & at_surface()).drop("depth")
        return surface_df.withColumn("slot", time_bin_index(self._slot_minutes))

    def store(self, batch_df: DataFrame, batch: int) -> None:
        is_complete = is_finite("temp") & has_position()
        count_aggs = alias_columns(
            n_rows=F.count("*"), n_measured=F.count_if(is_complete)
        )
        with cached(batch_df):
            _, updated_slots_df = run_concurrently(
                self.spark,
                lambda: self._history.write(batch_df, batch),
                lambda: self._slots.upsert(
                    batch_df.groupBy(*SLOT_KEYS).agg(*count_aggs), batch
                ),
            )
        buckets = updated_slots_df.selectExpr(
            f"collect_set({self._slots.part})"
        ).first()[0]
        track_slots_df = self._slots.read(batch, buckets).join(
            updated_slots_df, list(TRACK_KEYS), "left_semi"
        )
        slots = GroupTable.store(
            _find_slots_to_recompute(track_slots_df, batch), SLOT_KEYS
        )

        partitions_df = slots.rows.selectExpr(
            "explode(batches) AS home", f"{self._history.part} AS part"
        )
        partitions_by_batch = dict(
            partitions_df.groupBy("home").agg(F.collect_set("part")).collect()
        )
        history_df = self._history.read_parts(partitions_by_batch)
        fixes_df = slots.narrowed(slots.rows.drop("batches")).join(
            history_df, spread_by="seq"
        )
        sizes = GroupSizes(slots.sizes.total, largest=slots.sizes.total)
        recomputed_df = with_speeds(
            OrderedGroups.of(fixes_df, TRACK_KEYS, TIME_ORDER, sizes)
        ).rows.where("affected")
        speeds_df = recomputed_df.select(
            "seq", *TRACK_KEYS, "datetime", "delta_time", "delta_space", "speed"
        )
        self._speeds.upsert(speeds_df, batch)

    def result(self) -> DataFrame:
        return self._speeds.read().drop(BATCH_COLUMN)


def _find_slots_to_recompute(slots_df: DataFrame, batch: int) -> DataFrame:
    """Return the slots ``affected`` by a batch's fixes, plus the earlier slots needed for lookback.

    The windows run over slots rather than fixes, so they stay small: a track has few slots per year
    regardless of its row count.
    """
    asc_window = Window.partitionBy(*TRACK_KEYS).orderBy("slot")
    desc_window = Window.partitionBy(*TRACK_KEYS).orderBy(F.desc("slot"))
    count_through = F.col("measured_through")
    count_before = F.col("measured_through") - F.col("n_measured")
    fixes_since_update = count_before - F.max(
        F.when(F.col("touched"), count_through)
    ).over(asc_window)
    fixes_until_update = (
        F.min(F.when(F.col("touched"), count_before)).over(desc_window) - count_through
    )
    return (
        slots_df.groupBy(*SLOT_KEYS)
        .agg(
            *alias_columns(
                n_rows=F.sum("n_rows"),
                n_measured=F.sum("n_measured"),
                batches=F.collect_list(BATCH_COLUMN),
                touched=F.max(BATCH_COLUMN) == batch,
            )
        )
        .withColumn("measured_through", F.sum("n_measured").over(asc_window))
        .withColumns(
            {
                "affected": fixes_since_update < LOOKBACK_FIXES,
                "looked_back_to": fixes_until_update < LOOKBACK_FIXES,
            }
        )
        .where("affected OR looked_back_to")
        .select(*SLOT_KEYS, "n_rows", "batches", "affected")
    )
