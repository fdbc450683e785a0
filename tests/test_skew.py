"""Test the skew-handling operators that distribute a hot key across multiple tasks."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.operators.pieces import CHUNK_COLUMN, share
from wakeline.operators.ranks import top_n_per_group, values_at_ranks
from wakeline.operators.skew import (
    MAX_BROADCAST_BYTES_KEY,
    MAX_GROUP_ROWS_KEY,
    GroupTable,
    semi_join_groups,
    lookup_join,
)


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("limit", [3, 80, 10_000])
def test_preceding_aggregates_match_sequential_reference(spark, configure, limit):
    configure(MAX_GROUP_ROWS_KEY, limit)
    rng = Random(0)
    rows = [
        (rng.choice("aaaabc"), rng.choice([None, 1, 2]), seq, seq * 7 % 31)
        for seq in range(400)
    ]
    rows = [(*row[:3], row[3] if rng.random() < 0.1 else None) for row in rows]
    expected = []
    for key in "abc":
        group = sorted(
            (row for row in rows if row[0] == key), key=lambda r: (r[1] or 0, r[2])
        )
        for index, row in enumerate(group):
            preceding = [prev[3] for prev in group[:index] if prev[3] is not None]
            last_first_max = (
                (preceding[-1], preceding[0], max(preceding))
                if preceding
                else (None, None, None)
            )
            expected.append((*row, *last_first_max, sum(preceding), index, len(group)))

    df = spark.createDataFrame(rows, "k string, t int, seq int, v int")
    value = F.col("v")
    groups = OrderedGroups.of(df, ["k"], ["t", "seq"]).with_earlier(
        last=PrecedingAggregate.last(value),
        first=PrecedingAggregate.first(value),
        max=PrecedingAggregate.max(value),
        sum=PrecedingAggregate.sum(value),
        count=PrecedingAggregate.count(),
    )
    assert (groups.long is None) == (limit == 10_000)
    assert_same_rows(groups.with_totals(size=F.count("*")).rows, expected)


def test_hot_key_with_constant_timestamp_is_spread_across_partitions(spark):
    df = spark.range(1_200_000).selectExpr(
        "if(id % 2 = 0, -1, id div 100) k", "0 t", "id"
    )
    groups = OrderedGroups.of(df, ["k"], ["t", "id"]).with_earlier(
        place=PrecedingAggregate.count()
    )
    assert groups.short.where("k = -1").isEmpty()
    assert (
        groups.long.groupBy(CHUNK_COLUMN).count().agg(F.max("count")).first()[0]
        < groups.limit / 2
    )
    assert largest_partition_share(groups.long.where("place = id div 2")) < 0.25
    assert groups.long.where("place != id div 2").isEmpty()


def test_large_group_table_uses_salted_join_instead_of_broadcast(spark, configure):
    configure(MAX_BROADCAST_BYTES_KEY, 500)
    configure(MAX_GROUP_ROWS_KEY, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(20_000).selectExpr("if(id % 2 = 0, -1, id div 100) k", "id")
    groups_df = df.groupBy("k").agg(
        F.count("*").alias("n_rows"), F.max("k").alias("same")
    )
    joined_df = GroupTable.store(groups_df.where("k != 7"), ["k"]).join(
        df, spread_by="id"
    )
    assert_same_rows(joined_df, df.where("k != 7").selectExpr("*", "k AS same"))
    assert largest_partition_share(joined_df) < 0.25
    matched_df = semi_join_groups(df, groups_df.where("k != 7"), ["k"], spread_by="id")
    assert_same_rows(matched_df, df.where("k != 7"))
    assert largest_partition_share(matched_df) < 0.25


def test_chunk_metadata_is_broadcast_only_below_size_limit(spark, configure):
    configure(MAX_BROADCAST_BYTES_KEY, 2000)
    for n_rows, width, is_materialized in (
        (10, 9, False),
        (100, 9, True),
        (10, 900, True),
    ):
        shared_df = share(
            spark.range(n_rows).selectExpr(f"repeat('x', {width}) AS name")
        )
        assert (shared_df.count(), bool(shared_df.inputFiles())) == (
            n_rows,
            is_materialized,
        )


@pytest.mark.parametrize("near", [None, 4000.0, -(2.0**62)])
def test_values_at_ranks_match_full_sort(spark, near):
    rng = Random(2)
    values = [-(2**63), 2**63 - 1, *range(9000), *[5] * 5000]
    values += [rng.getrandbits(40) - 2**39 for _ in range(6000)]
    df = spark.createDataFrame([(value,) for value in values], "v bigint")
    ranks = [0, 1, 2500, 5000, 12_000, len(values) - 1]
    actual = values_at_ranks(df, F.col("v"), lambda n: [-1, *ranks, n], near)
    assert actual == [sorted(values)[rank] for rank in ranks]


def test_salted_top_n_per_group_handles_large_n(spark):
    top_df = top_n_per_group(
        spark.range(90_000).selectExpr("id % 2 k", "id"), "k", ["id"], 1500
    )
    assert_same_rows(top_df, [(n % 2, n, n // 2 + 1) for n in range(3000)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_duplicate_rows_and_null_keys(
    spark, configure, as_if_huge, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    df = spark.range(3000, numPartitions=32).selectExpr(key_expr)
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    joined_rows = (
        lookup_join(df, lookup_df, "key", how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:2] for row in joined_rows) == Counter(
        df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter((row.key, row.task) for row in joined_rows).values()) < 1000 / 3
