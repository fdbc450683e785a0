"""Select values and rows by rank without sorting a whole table or group."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.session import get_shuffle_partitions

BUCKET_BITS = 10


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket: the min and max of its ``size`` values, and the count of smaller values."""

    low: int
    high: int
    size: int
    below: int


def values_at_ranks(
    df: DataFrame,
    value: Column,
    ranks_fn: Callable[[int], Sequence[int]],
    estimate: float | None = None,
) -> list[int]:
    """Return the values of a bigint expression at the zero-based ranks given by ``ranks_fn(n)``.

    Each scan builds a histogram of about a thousand buckets and narrows the search to those with
    a requested rank, so most tables need two to five scans. Out-of-range ranks are omitted.
    Given an ``estimate`` of the values, the initial buckets are log-scaled around it, and one or
    two scans are enough.
    """
    values_df = df.select(value.alias("value"))
    root_bucket = _Bucket(-(2**63), 2**63 - 1, 2**63, 0)
    initial_expr = (
        _linear_bucket_expr(root_bucket)
        if estimate is None
        else _log_bucket_expr(estimate)
    )
    buckets = _split_buckets(values_df, {root_bucket: initial_expr})
    total_rows = sum(bucket.size for bucket in buckets)
    ranks = [rank for rank in ranks_fn(total_rows) if 0 <= rank < total_rows]
    while True:
        target_buckets = [
            next(b for b in buckets if 0 <= rank - b.below < b.size) for rank in ranks
        ]
        unresolved = {
            bucket: _linear_bucket_expr(bucket)
            for bucket in target_buckets
            if bucket.low < bucket.high
        }
        if not unresolved:
            return [bucket.low for bucket in target_buckets]
        buckets = [
            *(set(target_buckets) - set(unresolved)),
            *_split_buckets(values_df, unresolved),
        ]


def _linear_bucket_expr(parent: _Bucket) -> str:
    shift_bits = (parent.high - parent.low).bit_length() - BUCKET_BITS
    return f"shiftright(value, {max(shift_bits, 0) if parent.size > 2**BUCKET_BITS else 0})"


def _log_bucket_expr(centre: float) -> str:
    distance = f"(double(value) - ({centre!r}D))"
    return f"floor({2**BUCKET_BITS} * sign({distance}) * ln(1 + abs({distance})))"


def _split_buckets(
    values_df: DataFrame, parents: Mapping[_Bucket, str]
) -> list[_Bucket]:
    """Split each bucket by its SQL expression, which must be non-decreasing in the value."""
    cases, range_filters = [], []
    for index, (parent, bucket_expr) in enumerate(parents.items()):
        range_filters.append(f"value BETWEEN {parent.low}L AND {parent.high}L")
        cases.append(
            f"WHEN {range_filters[-1]} THEN ({index} AS parent, {bucket_expr} AS part)"
        )
    histogram_df = (
        values_df.where(" OR ".join(range_filters))
        .selectExpr("value", f"CASE {' '.join(cases)} END AS bucket")
        .groupBy("bucket.parent", "bucket.part")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    rank_offsets = [parent.below for parent in parents]
    buckets = []
    for index, _, low, high, size in sorted(histogram_df.collect()):
        buckets.append(_Bucket(low, high, size, rank_offsets[index]))
        rank_offsets[index] += size
    return buckets


def top_n_per_group(
    df: DataFrame, key: str, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based rank in ``place``.

    For small ``n``, Spark applies the limit within each task before the shuffle. For larger ``n``,
    a salted top-N pass runs first, so that no single task receives a whole group.
    """

    def take_top_n(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn("place", row_number).where(F.col("place") <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df, key, F.xxhash64(*df.columns) % get_shuffle_partitions(spark)
        )
    return take_top_n(df, key)
