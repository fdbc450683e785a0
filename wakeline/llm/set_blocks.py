"""Exact set comparison between pairs of bounded-size blocks, using matrix multiplication."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import flatten, offsets_to_segment_ids
from wakeline.llm.frames import store
from wakeline.operators.skew import lookup_join, salted_join

BLOCK_TOKENS = 2**18
BLOCK_SETS = 512

_MAX_MATRIX_CELLS = 2**22


def block_load() -> Column:
    """Return an aggregate over ``size`` for the fractional number of blocks a group of sets fills."""
    return F.sum(F.greatest(F.col("size") / BLOCK_TOKENS, F.lit(1 / BLOCK_SETS)))


def block_count() -> Column:
    """Return an aggregate over ``size`` for the number of blocks a group of sets needs."""
    return F.ceil(block_load())


def facing_blocks(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join ``sets_a`` and ``sets_b`` onto materialised pairs of block ids ``a`` and ``b``.

    ``blocks`` has the columns ``block`` and ``sets``. Blocks that appear in very many pairs are
    salted to avoid skew.
    """
    pair_counts = {
        side: pairs.groupBy(side).agg(F.count("*").alias("n_rows")) for side in "ab"
    }
    for side, sizes in pair_counts.items():
        pairs = salted_join(pairs, blocks.toDF(side, f"sets_{side}"), side, sizes=sizes)
    return pairs


def bundle_block_pairs(
    pairs: DataFrame, blocks: DataFrame, loads: DataFrame
) -> DataFrame:
    """Return rows of ``sets_a`` and ``sets_b`` that cover every pair of blocks ``a`` and ``b``.

    Intended for blocks with highly skewed ``load``. The smaller block of each pair (``guest``) is
    assigned to the larger one (``host``), and the blocks assigned to it are combined into bundles of
    about one full block. A large block is therefore replicated once per bundle rather than once for
    each of thousands of single-set blocks. All three inputs must be materialised.
    """
    for side in "ab":
        pairs = store(lookup_join(pairs, loads.toDF(side, f"load_{side}"), side))
    oriented_pairs = pairs.selectExpr(
        "if(load_a >= load_b, a, b) AS host",
        "if(load_a >= load_b, b, a) AS guest",
        "least(load_a, load_b) AS load",
    )
    bundle_counts = store(
        oriented_pairs.groupBy("host").agg(F.ceil(F.sum("load")).alias("n_bundles"))
    )
    bundle_id = F.pmod(F.xxhash64("guest"), "n_bundles").alias("bundle")
    assignments = lookup_join(oriented_pairs, bundle_counts, "host").select(
        "host", bundle_id, "guest"
    )
    bundles = (
        salted_join(assignments, blocks.toDF("guest", "sets"), "guest")
        .repartition("host", "bundle")
        .groupBy("host", "bundle")
        .agg(F.flatten(F.collect_list("sets")).alias("sets_b"))
    )
    all_bundle_ids = F.expr("explode(sequence(0L, n_bundles - 1))")
    replicated = (
        blocks.toDF("host", "sets_a")
        .join(bundle_counts, "host")
        .withColumn("bundle", all_bundle_ids)
    )
    return bundles.join(replicated.hint("merge"), ["host", "bundle"]).select(
        "sets_a", "sets_b"
    )


def intersection_sizes(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes of two blocks of sets (lists of distinct tokens)."""
    left, right = flatten(a), flatten(b)
    common_tokens = np.intersect1d(left[0], right[0])
    result = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)

    def build_incidence_matrix(
        tokens: np.ndarray, offsets: np.ndarray, vocab: np.ndarray
    ) -> np.ndarray:
        col_indices = np.searchsorted(vocab, tokens) % len(vocab)
        in_vocab = vocab[col_indices] == tokens
        matrix = np.zeros((len(offsets) - 1, len(vocab)), np.float32)
        matrix[offsets_to_segment_ids(offsets)[in_vocab], col_indices[in_vocab]] = 1
        return matrix

    chunk_size = _MAX_MATRIX_CELLS // max(result.shape)
    for start in range(0, len(common_tokens), chunk_size):
        vocab = common_tokens[start : start + chunk_size]
        result += (
            build_incidence_matrix(*left, vocab)
            @ build_incidence_matrix(*right, vocab).T
        ).astype(np.int64)
    return result


def local_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component of a bipartite graph.

    Nodes are numbered with the rows of ``adjacency`` first, followed by its columns.
    """
    rows, columns = np.nonzero(adjacency)
    columns = columns + len(adjacency)
    roots = np.arange(sum(adjacency.shape))
    while (roots[rows] != roots[columns]).any():
        np.minimum.at(roots, columns, roots[rows])
        np.minimum.at(roots, rows, roots[columns])
        roots = roots[roots]
    return roots
