"""Exact Jaccard self-join on word shingles, and grouping of the resulting near duplicates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. All shingles are counted. Sets with too few shared shingles cannot match and are pruned.
3. The rest get prefix signatures of single rare tokens and combined frequent ones (``prefixes``).
4. Similar sets that collide with the same set on many signatures form a candidate cluster
   (``family``), which is split into blocks of bounded size. This keeps a thousand variants of one
   text from expanding into half a million rows.
5. Where a signature spans several clusters, its sets are filtered tile by tile on parity bitmaps.
   The Hamming distance of two bitmaps never exceeds the symmetric difference of their sets, so no
   match is lost, and texts that only share boilerplate are rejected before tokens are joined in.
6. The blocks of each cluster, and those of the sets that pass the filter, are verified pairwise by
   a matrix product. This emits at most one row per set: its link count and a spanning edge.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import flatten, matrix_to_list_array, mix64, parity_bitmaps
from wakeline.llm.components import connected_components
from wakeline.llm.frames import (
    broadcast_if_small,
    has_unique_ids,
    row_key,
    store,
    limit_arrow_batch_size,
    text_or_empty,
    exclude_keys,
)
from wakeline.llm.odd_sketch import Sketcher, hamming_distance_column, hamming_distances
from wakeline.llm.prefixes import prefix_signatures
from wakeline.llm.set_blocks import (
    block_count,
    facing_blocks,
    local_component_roots,
    intersection_sizes,
)
from wakeline.llm.shingles import Cells, summarise_sets, with_shared_shingles
from wakeline.llm.tiles import find_candidate_block_pairs
from wakeline.operators.skew import lookup_join, salted_join

# A set joins the cluster of the smallest key that leads at least this fraction of its signatures.
_CLUSTER_SHARE = 1 / 8
# A set that is dissimilar to the rest of that cluster is grouped by this MinHash band instead.
_CLUSTER_SKETCHER = Sketcher(n_bands=1, band_size=12, reach=0)
_BITMAP_BITS = 2048

Batches = Iterator[pa.RecordBatch]


def _index_sets(
    sets: pa.Table, shared: list[np.ndarray], threshold: Fraction
) -> pa.Table:
    sizes = sets["size"].to_pylist()
    eligible = [
        i
        for i, size in enumerate(sizes)
        if len(shared[i]) >= math.ceil(threshold * size)
    ]
    to_int64_lists = partial(pa.array, type=pa.list_(pa.int64()))
    signatures = [prefix_signatures(shared[i], sizes[i], threshold) for i in eligible]
    sets = sets.take(pa.array(eligible, pa.int64()))
    tokens = to_int64_lists([shared[i] for i in eligible])

    values, offsets = flatten(tokens)
    hashes = mix64(values.view(np.uint64))
    size = sets["size"].to_numpy()
    # The number of shared tokens in which two matching sets differ is at most their total slack.
    slack_ratio = (1 - threshold) / (1 + threshold)
    slack = -(-size * slack_ratio.numerator // slack_ratio.denominator) - (
        size - np.diff(offsets)
    )
    return (
        sets.append_column("tokens", tokens)
        .append_column("signatures", to_int64_lists(signatures))
        .append_column(
            "bitmap",
            matrix_to_list_array(parity_bitmaps(hashes, offsets, _BITMAP_BITS)),
        )
        .append_column("slack", pa.array(slack))
        .append_column(
            "kin",
            pa.array(
                _CLUSTER_SKETCHER.bands(_CLUSTER_SKETCHER.samples(hashes, offsets))[
                    :, 0
                ]
            ),
        )
    )


def _find_signature_collisions(indexed: DataFrame) -> DataFrame:
    """Return the postings of shared signatures, with each signature's minimum key as ``leader``."""
    postings = indexed.selectExpr(
        "key", "size(signatures) AS n_signatures", "explode(signatures) AS signature"
    )
    signature_stats = postings.groupBy("signature").agg(
        F.expr("min(key) leader"), F.expr("count(*) n_rows")
    )
    leaders = store(signature_stats.where("n_rows > 1"))
    return store(
        salted_join(postings, leaders.drop("n_rows"), "signature", sizes=leaders)
    )


def _assign_candidate_clusters(indexed: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return each colliding set's cluster (``family``), ``size``, ``bitmap`` and ``slack``."""
    leader_counts = collisions.groupBy("key", "n_signatures", "leader").count()
    leader = F.expr(
        f"min(if(count >= {_CLUSTER_SHARE} * n_signatures, leader, key)) AS leader"
    )
    summaries = indexed.select("key", "size", "bitmap", "slack", "kin")
    members = store(leader_counts.groupBy("key").agg(leader).join(summaries, "key"))
    sample_bitmap = F.min_by("bitmap", F.xxhash64("key")).alias("typical")
    cluster_stats = store(
        members.groupBy("leader").agg(sample_bitmap, F.count("*").alias("n_rows"))
    )
    is_similar = hamming_distance_column("bitmap", "typical") <= F.least(
        F.col("size") / 2, F.lit(_BITMAP_BITS / 3)
    )
    cluster_id = (
        F.when(is_similar, F.col("leader")).otherwise(F.col("kin")).alias("family")
    )
    members_with_stats = salted_join(
        members, cluster_stats, "leader", sizes=cluster_stats
    )
    return store(
        members_with_stats.select("key", "size", "bitmap", "slack", cluster_id)
    )


def _passes_bitmap_filter(
    sets: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    return (
        hamming_distances(sets["bitmap"][a], sets["bitmap"][b])
        <= sets["slack"][a] + sets["slack"][b]
    )


def _candidate_block_pairs(indexed: DataFrame) -> DataFrame:
    """Return block pairs such that every pair of similar sets is compared in exactly one."""
    collisions = _find_signature_collisions(indexed)
    clusters = _assign_candidate_clusters(indexed, collisions)
    cluster_sizes = store(
        clusters.groupBy("family").agg(
            block_count().alias("n"), F.expr("count(*) sets")
        )
    )
    block_id = F.expr("xxhash64(family, pmod(xxhash64(key), n))")
    assignments = store(
        lookup_join(clusters, cluster_sizes.drop("sets"), "family").withColumn(
            "block", block_id
        )
    )

    intra_cluster_pairs = (
        cluster_sizes.where("sets > 1")
        .selectExpr("family", "explode(sequence(0L, n - 1)) AS part")
        .repartition("family", "part")
        .selectExpr("family", "part", "explode(sequence(0L, part)) AS other")
        .selectExpr("xxhash64(family, part) AS a", "xxhash64(family, other) AS b")
    )
    postings = collisions.withColumnRenamed("signature", "bucket")
    inter_cluster_pairs = find_candidate_block_pairs(
        postings, assignments, "family", ["bitmap", "slack"], _passes_bitmap_filter
    )
    pairs = store(intra_cluster_pairs.union(inter_cluster_pairs))

    required_blocks = pairs.select(
        F.explode(F.array("a", "b")).alias("block")
    ).distinct()
    block_lookup = broadcast_if_small(
        store(assignments.select("key", "block").join(required_blocks, "block"))
    )
    sets = F.collect_list(F.struct("key", "size", "copies", "tokens"))
    blocks = store(
        indexed.join(block_lookup, "key").groupBy("block").agg(sets.alias("sets"))
    )
    return facing_blocks(pairs, blocks).selectExpr(
        "a = b AS same", "sets_a a", "sets_b b"
    )


def _verify_block_pair(
    a: pa.Array, b: pa.Array, same_block: bool, threshold: Fraction
) -> np.ndarray:
    """Return the key, local root and linked document count of each matching set in two blocks."""
    (keys_a, sizes_a, copies_a), (keys_b, sizes_b, copies_b) = (
        [block.field(name).to_numpy() for name in ("key", "size", "copies")]
        for block in (a, b)
    )
    intersection = intersection_sizes(a.field("tokens"), b.field("tokens"))
    union = sizes_a[:, None] + sizes_b - intersection
    is_match = threshold.denominator * intersection >= threshold.numerator * union
    if same_block:
        is_match &= keys_a[:, None] < keys_b
    keys = np.concatenate([keys_a, keys_b])
    n_links = np.concatenate([is_match @ copies_b, copies_a @ is_match])
    return np.stack([keys, keys[local_component_roots(is_match)], n_links])[
        :, n_links > 0
    ]


def _verify_candidates(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        pairs = zip(batch["a"], batch["b"], batch["same"].to_pylist())
        matches = [
            _verify_block_pair(a.values, b.values, same_block, threshold)
            for a, b, same_block in pairs
        ]
        yield pa.record_batch(
            dict(zip(("a", "b", "n_links"), np.concatenate(matches, axis=1)))
        )


def _cluster_shingle_sets(
    docs: DataFrame, unique_ids: bool, width: int, similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their set digest, and the non-empty sets with their components."""
    threshold = Fraction(similarity).limit_denominator(10_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the similarity must lie above 0 and up to 1."
        )
    limit_arrow_batch_size(docs.sparkSession)
    key = row_key(unique_ids).alias("key")
    texts = docs.select(
        key, F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    summaries = store(summarise_sets(texts, width))
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    ).alias("first")
    sets = store(
        summaries.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            representative,
            F.count("*").alias("copies"),
            F.min_by("probes", "key").alias("probes"),
        )
        .withColumn("key", F.col("first.key"))
    )
    redundant_keys = store(
        summaries.select("key").distinct().join(sets, "key", "left_anti")
    )
    distinct_texts = texts if unique_ids else texts.dropDuplicates(["key"])
    indexed = with_shared_shingles(
        distinct_texts.join(broadcast_if_small(redundant_keys), "key", "left_anti"),
        sets.select("key", "size", "copies"),
        width,
        Cells.plan(sets),
        partial(_index_sets, threshold=threshold),
        "key long, size long, copies long, tokens array<long>, signatures array<long>,"
        " bitmap array<long>, slack long, kin long",
    )
    verify = partial(_verify_candidates, threshold=threshold)
    candidates = _candidate_block_pairs(store(indexed))
    links = store(candidates.mapInArrow(verify, "a long, b long, n_links long"))

    roots = connected_components(links).withColumnRenamed("node", "key")
    link_counts = links.groupBy(F.col("a").alias("key")).agg(
        F.sum("n_links").alias("n_links")
    )
    sets_with_roots = store(
        sets.join(roots, "key", "left")
        .join(link_counts, "key", "left")
        .withColumn("n_links", F.expr("zeroifnull(n_links) + copies - 1"))
        .selectExpr("digest", "first", "coalesce(root, key) AS root", "n_links")
    )
    canonical_docs = store(
        sets_with_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    return summaries, salted_join(sets_with_roots.drop("first"), canonical_docs, "root")


def jaccard_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets meet the Jaccard ``similarity`` threshold.

    Words are split on ASCII whitespace and A-Z is lowercased; a text with fewer than ``width``
    words is a single shingle. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the row's connected component, including its own) and
    ``n_links`` (the number of other rows it matches directly).

    The threshold is inclusive. Texts without words, including nulls, match nothing. Duplicate rows
    match each other. Rows with a null id are treated like any other, and ``component_id`` is null
    only if every id in the group is null. A text is never split, and needs up to 16 bytes of
    working memory per byte of prose.
    """
    summaries, sets = _cluster_shingle_sets(
        docs, has_unique_ids(docs), width, similarity
    )
    return salted_join(summaries, sets, "digest", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id per ``jaccard_groups`` group, with its columns unchanged.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    unique_ids = has_unique_ids(docs)
    summaries, sets = _cluster_shingle_sets(docs, unique_ids, width, similarity)
    duplicate_keys = store(
        salted_join(summaries, sets, "digest").where("key <> first.key").select("key")
    )
    return exclude_keys(docs, duplicate_keys, unique_ids)
