"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

1. One pass over the texts computes the band keys and sketch of each shingle set. Identical sets
   are deduplicated, and sets that share no bucket need no further comparison.
2. Each set is assigned a *pivot*: the smallest leader (minimum key) of its buckets whose sketch is
   close to its own. A pivot's sets are split into *blocks* of bounded size, and each block is
   verified on full sets together with its pivot, so the cost is linear in the size of a cluster.
3. Only buckets that still span multiple components remain. Hot buckets are pruned of sets that
   provably match no other component in the bucket (``crowds``). The remaining sketches are compared
   tile by tile, and blocks with close sketches are verified pairwise. Bucket size is never capped.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    TextBuffer,
    to_list_array,
    matrix_to_list_array,
    iter_text_blocks,
)
from wakeline.llm.components import connected_components
from wakeline.llm.crowds import prune_hot_buckets
from wakeline.llm.frames import (
    broadcast_if_small,
    has_unique_ids,
    apply_text_kernel,
    row_key,
    store,
    limit_arrow_batch_size,
    text_or_empty,
    exclude_keys,
)
from wakeline.llm.odd_sketch import Sketcher, hamming_distance_column, hamming_distances
from wakeline.llm.set_blocks import (
    block_count,
    block_load,
    bundle_block_pairs,
    local_component_roots,
    intersection_sizes,
)
from wakeline.llm.shingles import shingle_sets
from wakeline.llm.tiles import find_candidate_block_pairs
from wakeline.operators.skew import lookup_join, salted_join

MAX_SAMPLES = 256
MISS_RATE = 1e-6

Batches = Iterator[pa.RecordBatch]

_SKETCH_SCHEMA = "key long, doc_id long, size long, digest binary, buckets array<long>, sketch array<long>"


def _compute_sketches(batches: Batches, width: int, sketcher: Sketcher) -> Batches:
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"]):
            shingles, offsets = shingle_sets(texts, width)
            samples = sketcher.samples(shingles, offsets)
            digests = (
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            )
            columns = {
                "key": batch["key"][rows],
                "doc_id": batch["doc_id"][rows],
                "size": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "buckets": matrix_to_list_array(sketcher.bands(samples)),
                "sketch": matrix_to_list_array(sketcher.sketches(samples)),
            }
            yield pa.record_batch(columns)


def _find_shared_buckets(sets: DataFrame) -> DataFrame:
    """Return ``key``, ``bucket`` and the bucket's ``leader`` for buckets with more than one set."""
    postings = sets.select("key", F.explode("buckets").alias("bucket"))
    bucket_stats = postings.groupBy("bucket").agg(
        F.expr("min(key) leader"), F.expr("count(*) n_rows")
    )
    shared_buckets = store(bucket_stats.where("n_rows > 1"))
    return store(
        salted_join(
            postings, shared_buckets.drop("n_rows"), "bucket", sizes=shared_buckets
        )
    )


def _assign_blocks(sets: DataFrame, postings: DataFrame, reach: int) -> DataFrame:
    """Assign a ``pivot`` and ``block`` to each set that shares a bucket, keeping its ``sketch``."""
    leaders = sets.selectExpr("key AS leader", "sketch AS leader_sketch")
    key_leader_pairs = store(postings.select("key", "leader").distinct())
    is_near_leader = hamming_distance_column("sketch", "leader_sketch") <= reach
    with_pivots = store(
        salted_join(key_leader_pairs, leaders, "leader")
        .join(sets.select("key", "size", "sketch"), "key")
        .groupBy("key", "size", "sketch")
        .agg(
            F.min(
                F.when(is_near_leader, F.col("leader")).otherwise(F.col("key"))
            ).alias("pivot")
        )
    )
    block_counts = store(
        with_pivots.groupBy("pivot").agg(block_count().alias("n_blocks"))
    )
    block_id = F.xxhash64("pivot", F.pmod(F.xxhash64("key"), "n_blocks")).alias("block")
    return store(
        lookup_join(with_pivots, block_counts, "pivot").select(
            *with_pivots.columns, block_id
        )
    )


def _with_shingles(texts: DataFrame, seats: DataFrame, width: int) -> DataFrame:
    """Join ``seats`` to ``texts`` on ``key`` and add each text's full set of ``shingles``."""

    def compute_shingles(text_block: TextBuffer) -> pa.Array:
        shingles, offsets = shingle_sets(text_block, width)
        return to_list_array(shingles.view(np.int64), offsets)

    joined = texts.join(broadcast_if_small(store(seats)), "key")
    return joined.select(
        *seats.columns,
        apply_text_kernel(compute_shingles, "array<long>").alias("shingles"),
    )


def _collect_block_sets(texts: DataFrame, seats: DataFrame, width: int) -> DataFrame:
    """Collect each block's full shingle ``sets``. ``seats`` assigns each ``key`` to a ``block``."""
    blocks = _with_shingles(texts, seats, width).groupBy("block")
    return blocks.agg(F.collect_list(F.struct("key", "shingles")).alias("sets"))


def _spanning_edges(
    a: pa.StructArray, b: pa.StructArray, threshold: Fraction
) -> np.ndarray:
    """Return at most one edge per set, preserving the connectivity of two blocks' similar pairs."""
    intersection = intersection_sizes(a.field("shingles"), b.field("shingles"))
    size_a, size_b = (
        block.field("shingles").value_lengths().to_numpy() for block in (a, b)
    )
    union = size_a[:, None] - intersection + size_b
    keys = np.concatenate([a.field("key"), b.field("key")])
    roots = keys[
        local_component_roots(
            threshold.denominator * intersection >= threshold.numerator * union
        )
    ]
    return np.stack([keys, roots])[:, keys != roots]


def _verify_candidates(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return verified edges between two columns of blocks, or within each block of a single column."""

    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            pairs = zip(batch.columns[0], batch.columns[-1])
            a, b = np.hstack(
                [
                    _spanning_edges(left.values, right.values, threshold)
                    for left, right in pairs
                ]
            )
            yield pa.record_batch({"a": a, "b": b})

    return candidates.mapInArrow(verify_batches, "a long, b long")


def _find_pivot_edges(
    texts: DataFrame, placed: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    non_pivots = placed.where("key <> pivot")
    pivots = non_pivots.select("pivot", "block").distinct()
    blocks = _collect_block_sets(
        texts, non_pivots.select("key", "block").union(pivots), width
    )
    return _verify_candidates(blocks.select("sets"), threshold)


def _unconnected_block_pairs(
    postings: DataFrame, sets_with_roots: DataFrame, reach: int, threshold: Fraction
) -> DataFrame:
    """Find block pairs whose sets share a bucket and have close sketches but are not yet connected."""

    def is_candidate_pair(
        sets: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        sizes = sets["size"][a], sets["size"][b]
        min_size = np.minimum(*sizes)
        max_size = np.maximum(*sizes)
        mask = threshold.denominator * min_size >= threshold.numerator * max_size
        mask &= sets["block"][a] != sets["block"][b]
        mask[mask] = (
            hamming_distances(sets["sketch"][a[mask]], sets["sketch"][b[mask]]) <= reach
        )
        return mask

    return store(
        find_candidate_block_pairs(
            postings, sets_with_roots, "root", ["size", "sketch"], is_candidate_pair
        )
    )


def _links_between_blocks(
    texts: DataFrame,
    placed: DataFrame,
    pairs: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    candidate_blocks = pairs.select(
        F.explode(F.array("a", "b")).alias("block")
    ).distinct()
    block_members = store(
        placed.select("key", "block", "size").join(candidate_blocks, "block")
    )
    block_loads = store(block_members.groupBy("block").agg(block_load().alias("load")))
    blocks = store(_collect_block_sets(texts, block_members.drop("size"), width))
    return _verify_candidates(bundle_block_pairs(pairs, blocks, block_loads), threshold)


def _find_components(
    texts: DataFrame, sets: DataFrame, width: int, reach: int, threshold: Fraction
) -> DataFrame:
    postings = _find_shared_buckets(sets)
    block_assignments = _assign_blocks(sets, postings, reach)
    roots = connected_components(
        _find_pivot_edges(texts, block_assignments, width, threshold)
    )
    sets_with_roots = block_assignments.join(
        roots.withColumnRenamed("node", "key"), "key", "left"
    )
    sets_with_roots = store(
        sets_with_roots.withColumn("root", F.coalesce("root", "key"))
    )
    pruned_postings = prune_hot_buckets(
        postings,
        sets_with_roots,
        partial(_with_shingles, texts, width=width),
        threshold,
    )
    pairs = _unconnected_block_pairs(pruned_postings, sets_with_roots, reach, threshold)
    if pairs.isEmpty():
        return roots
    return connected_components(
        _links_between_blocks(texts, block_assignments, pairs, width, threshold).union(
            roots
        )
    )


def _assign_set_groups(
    sets: DataFrame, roots: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Map each set with exact or near duplicates to its group's representative (first) row."""
    members = roots.toDF("key", "root").union(
        roots.selectExpr("root key", "root").distinct()
    )
    grouped = store(
        sets.join(members, "key", "left")
        .where("root IS NOT NULL OR copies > 1")
        .selectExpr("digest", "first", "sketch", "coalesce(root, key) AS root")
    )
    representatives = grouped.groupBy("root").agg(
        F.min(F.struct("first", "sketch")).alias("head")
    )
    return store(
        salted_join(grouped, representatives, "root").select(
            "digest",
            F.col("head.first.doc_id").alias("first_id"),
            F.col("head.first.key").alias("first_key"),
            sketcher.similarity("sketch", "head.sketch").alias("estimate"),
        )
    )


def _assign_row_groups(
    docs: DataFrame, unique_ids: bool, width: int, similarity: float, sketcher: Sketcher
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``size`` and group (null if it has no duplicates)."""
    if width < 1:
        raise ValueError("Shingles need a word.")
    limit_arrow_batch_size(docs.sparkSession)
    key = row_key(unique_ids).alias("key")
    rows = docs.select(key, F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = store(
        rows.mapInArrow(
            partial(_compute_sketches, width=width, sketcher=sketcher), _SKETCH_SCHEMA
        )
    )

    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    ).alias("first")
    set_aggs = (F.any_value(name).alias(name) for name in ("size", "buckets", "sketch"))
    sets = store(
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(first_row, F.count("*").alias("copies"), *set_aggs)
        .withColumn("key", F.col("first.key"))
    )
    texts = rows if unique_ids else rows.dropDuplicates(["key"])
    threshold = Fraction(similarity).limit_denominator(10_000)
    roots = _find_components(texts, sets, width, sketcher.reach, threshold)
    return lookup_join(
        sketches, _assign_set_groups(sets, roots, sketcher), "digest", "left"
    )


def minhash_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    max_samples: int = MAX_SAMPLES,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets meet the Jaccard ``similarity`` threshold.

    Text is split on ASCII whitespace and A-Z is lowercased; a text shorter than ``width`` words is
    one shingle. Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its connected component), ``kept`` (true if that is the row's own id) and the
    sketch-based ``estimated_similarity`` to the kept document, which can be low when the two are
    only connected transitively.

    Every match is verified on the full sets, and the threshold is inclusive. LSH banding and the
    sketch filter each miss a pair at the threshold with probability at most ``miss_rate``. A higher
    ``max_samples`` allows longer bands and therefore smaller buckets.

    Null texts and texts without words match nothing. Duplicate rows get the same result, so both
    may be kept. Rows with a null id are matched normally; they have a null ``component_id`` and
    are kept only if every id in their group is null. Extra columns are ignored, and empty input
    gives empty output. Texts are never truncated and take tens of bytes of memory per word.
    """
    sketcher = Sketcher.tuned(similarity, max_samples, miss_rate)
    return _assign_row_groups(
        docs, has_unique_ids(docs), width, similarity, sketcher
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "doc_id <=> coalesce(first_id, doc_id) AS kept",
        "coalesce(estimate, 1D) AS estimated_similarity",
    )


def drop_minhash_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    max_samples: int = MAX_SAMPLES,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Keep one row with the smallest id per ``minhash_groups`` group, with its columns unchanged.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    sketcher = Sketcher.tuned(similarity, max_samples, miss_rate)
    unique_ids = has_unique_ids(docs)
    grouped = _assign_row_groups(docs, unique_ids, width, similarity, sketcher)
    return exclude_keys(
        docs, store(grouped.where("key <> first_key").select("key")), unique_ids
    )
