"""Prune hot buckets caused by shared boilerplate, without dropping any matching pair.

Texts that contain the same long passage hash to the same buckets, however much they otherwise
differ, and pairwise comparison is quadratic in the bucket size. However, a set's overlap with
another component is limited to the shingles that are not exclusive to its own component. Counting
those takes linear time and rules out a match for most members of such a bucket.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import store
from wakeline.operators.skew import lookup_join

# With at most this many sets outside a bucket's largest component, comparing them directly is
# cheaper than counting shingles.
CROWD_ROWS = 64


def _find_hot_buckets(members: DataFrame) -> DataFrame:
    components = members.groupBy("bucket", "root").agg(F.count("*").alias("n_rows"))
    buckets = components.groupBy("bucket").agg(
        F.expr("sum(n_rows) - max(n_rows) AS n_open")
    )
    return store(buckets.where(F.col("n_open") > CROWD_ROWS))


def _count_shared_shingles(sets: DataFrame) -> DataFrame:
    """For each ``root``, count the distinct shingles that also occur in another component."""
    root_shingles = store(
        sets.select("root", F.explode("shingles").alias("shingle")).distinct()
    )
    shingle_counts = root_shingles.groupBy("shingle").agg(
        F.min("root").alias("root"), F.expr("count(*) n_roots")
    )
    exclusive = shingle_counts.where("n_roots = 1").selectExpr("root", "-1 AS weight")
    weighted = root_shingles.selectExpr("root", "1 AS weight").union(exclusive)
    return store(weighted.groupBy("root").agg(F.sum("weight").alias("n_shared")))


def prune_hot_buckets(
    postings: DataFrame,
    sets: DataFrame,
    add_shingles: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
) -> DataFrame:
    """Drop the postings in hot buckets that cannot match another component in the same bucket.

    ``postings`` lists the ``key`` of each set in each ``bucket``. ``sets`` is a materialised table
    of ``key``, ``size`` and the current component ``root``. ``add_shingles`` adds the full
    ``shingles`` column to rows with a key; it is called only for members of hot buckets.
    """
    postings = postings.select("bucket", "key")
    members = postings.join(sets.select("key", "size", "root"), "key")
    hot_buckets = _find_hot_buckets(members)
    if hot_buckets.isEmpty():
        return postings

    hot_members = store(lookup_join(members, hot_buckets.select("bucket"), "bucket"))
    shared_counts = _count_shared_shingles(
        add_shingles(hot_members.select("key", "root").distinct())
    )
    max_overlap = F.least("size", "n_shared")
    overlap_bounds = store(
        lookup_join(hot_members, shared_counts, "root").withColumn(
            "common", max_overlap
        )
    )
    # Any matching set grows the union by at least the number of shingles it cannot share.
    min_added = store(
        overlap_bounds.groupBy("bucket").agg(F.expr("min(size - common) AS added"))
    )
    may_match = (
        f"{threshold.denominator} * common >= {threshold.numerator} * (size + added)"
    )
    candidates = lookup_join(overlap_bounds, min_added, "bucket").where(may_match)
    cold_postings = lookup_join(postings, hot_buckets, "bucket", "left").where(
        "n_open IS NULL"
    )
    return store(
        cold_postings.select(postings.columns).union(
            candidates.select(postings.columns)
        )
    )
