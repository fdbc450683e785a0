"""Per-task group size limits, and skew-resistant joins that respect them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.session import get_shuffle_partitions
from wakeline.sources.scratch import materialize

MAX_GROUP_ROWS_KEY = "spark.wakeline.maxGroupRows"
MAX_BROADCAST_BYTES_KEY = "spark.wakeline.maxBroadcastBytes"

# A task processes a group at the lower limit in a second or two, so splitting is not worthwhile.
# The upper limit keeps a group within a task's memory.
MIN_GROUP_LIMIT = 250_000
MAX_GROUP_LIMIT = 4_000_000

# At most this many groups per table exceed the limit, which bounds their broadcast metadata.
MAX_LARGE_GROUPS = 125_000

MAX_BROADCAST_BYTES = 64 * 2**20


class GroupSizes(NamedTuple):
    """Upper bounds on the row counts of a table and of its largest group."""

    total: int
    largest: int


def group_limit(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum rows of one group per task, based on the average partition size."""
    rows_per_partition = total_rows // get_shuffle_partitions(spark)
    default_limit = min(max(rows_per_partition, MIN_GROUP_LIMIT), MAX_GROUP_LIMIT)
    limit = int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(default_limit)))
    return max(limit, total_rows // MAX_LARGE_GROUPS, 1)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the size in bytes of the largest table that may be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(MAX_BROADCAST_BYTES)))


def _broadcast_check_expr(df: DataFrame) -> str:
    """Build a SQL aggregate that checks whether a table with a flat schema can be broadcast."""
    variable_width_cols = (
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    length_exprs = (f"zeroifnull(octet_length({name}))" for name in variable_width_cols)
    row_bytes = " + ".join([str(8 * (len(df.columns) + 1)), *length_exprs])
    return f"zeroifnull(sum({row_bytes})) <= {broadcast_limit(df.sparkSession)}"


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether a table with a flat schema is small enough to broadcast."""
    return df.selectExpr(_broadcast_check_expr(df)).first()[0]


@dataclass(frozen=True)
class GroupTable:
    """A materialized summary with one row per group of a larger table, plus size statistics.

    The ``n_rows`` column holds each group's row count.
    """

    rows: DataFrame
    keys: Sequence[str]
    sizes: GroupSizes
    fits_broadcast: bool

    @classmethod
    def store(cls, summary_df: DataFrame, keys: Sequence[str]) -> GroupTable:
        """Materialize the summary and compute its size statistics."""
        df = materialize(summary_df)
        size_exprs = ("zeroifnull(sum(n_rows))", "zeroifnull(max(n_rows))")
        total, largest, can_broadcast = df.selectExpr(
            *size_exprs, _broadcast_check_expr(df)
        ).first()
        return cls(df, keys, GroupSizes(total, largest), can_broadcast)

    def narrowed(self, subset_df: DataFrame) -> GroupTable:
        """Return a copy with a subset of the rows or columns. The statistics remain upper bounds."""
        return replace(self, rows=subset_df)

    def join(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Inner join the group columns, except ``n_rows``, onto ``df``. Unmatched rows are dropped.

        A table too large to broadcast uses a shuffle join, in which each long group is salted on
        the ``spread_by`` column in proportion to its size.
        """
        keys = list(self.keys)
        if self.fits_broadcast:
            return df.join(F.broadcast(self.rows.drop("n_rows")), keys)

        limit = group_limit(df.sparkSession, self.sizes.total)
        n_salts = F.expr(f"if(n_rows > {limit}, ceil(4 * n_rows / {limit}), 1)")
        hot_keys_df = self.rows.select(*keys, n_salts.alias("_salts")).where(
            "_salts > 1"
        )
        salted_df = df.join(F.broadcast(hot_keys_df), keys, "left").withColumn(
            "_salt", F.zeroifnull(F.pmod(F.xxhash64(spread_by), "_salts"))
        )
        replicated_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df.drop("n_rows"), [*keys, "_salt"]).drop(
            "_salts", "_salt"
        )


def semi_join_groups(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Return the rows of the groups listed in ``keys_df``, using a skew-resistant semi join."""
    keys_df = keys_df.select(*keys)
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), list(keys), "left_semi")
    sizes = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return GroupTable.store(sizes.join(keys_df, list(keys), "left_semi"), keys).join(
        df, spread_by
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join that spreads the rows of hot or null keys across tasks.

    ``sizes`` may provide ``n_rows`` per key if already known; otherwise the keys of ``df`` are
    counted first. The salt is derived from the partition ID, so even duplicate rows are spread.
    """
    if sizes is None:
        total_rows = df.count()
        sizes = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    else:
        total_rows = sizes.agg(F.zeroifnull(F.sum("n_rows"))).first()[0]
    limit = group_limit(df.sparkSession, total_rows)
    if total_rows <= limit:
        return df.join(lookup_df, key, how)

    hot_keys_df = sizes.where(f"n_rows > {limit}").dropna(subset=key)
    salt_counts_df = materialize(
        hot_keys_df.selectExpr(key, f"ceil(4 * n_rows / {limit}) AS _salts")
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(F.broadcast(salt_counts_df), key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    n_salts = F.coalesce("_salts", F.lit(1))
    partition_id = F.spark_partition_id()
    row_salt = F.when(F.isnull(key), partition_id).otherwise(partition_id % n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        add_salt(df, row_salt)
        .join(add_salt(lookup_df, all_salts), [key, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table with a flat schema: broadcast if small enough, otherwise salted."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how)
