"""Tests for Odd Sketches against their theoretical distribution, and MinHash groups against brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_jaccard_join import brute_force_dedup, generate_near_duplicates
from wakeline.llm import crowds, minhash_dedup, set_blocks, tiles
from wakeline.llm.minhash_dedup import drop_minhash_duplicates, minhash_groups
from wakeline.llm.odd_sketch import Sketcher, distance_distribution, hamming_distances
from wakeline.llm.queries import minhash_duplicates
from wakeline.llm.queries_sql import KEPT_NEAR_DUPLICATES


def assert_matches_brute_force(spark, rows, width, percent, clashing=False):
    result_df = minhash_groups(
        create_documents_df(spark, rows, clashing), width, percent / 100
    )
    groups = brute_force_dedup(rows, width, percent)
    expected = (
        (doc_id, size, min_id, doc_id == min_id) for doc_id, size, min_id, _ in groups
    )
    assert Counter(row[:4] for row in result_df.collect()) == Counter(expected)


def generate_edited_copies(text, n_copies, n_edits):
    rng = random.Random(n_edits)
    for copy_index in range(n_copies):
        words = text.split()
        for pos in rng.sample(range(len(words)), n_edits):
            words[pos] = f"edit{copy_index}"
        yield " ".join(words)


@pytest.mark.parametrize("percent", [40, 85, 96])
def test_sketch_distances_and_band_collision_rate_match_theory(percent):
    sketcher = Sketcher.tuned(0.85, 256, 1e-6)
    n_exclusive = 100 - percent
    unions = np.random.default_rng(0).integers(0, 2**64, (2000, 200), np.uint64)
    sides = (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    offsets = np.arange(2001) * (200 - n_exclusive)
    a, b = (sketcher.samples(side.reshape(-1), offsets) for side in sides)

    distances = hamming_distances(sketcher.sketches(a), sketcher.sketches(b))
    pmf = distance_distribution(percent / 100, a.shape[1])
    expected_mean = pmf @ np.arange(len(pmf))
    expected_std = np.sqrt(pmf @ (np.arange(len(pmf)) - expected_mean) ** 2)
    assert distances.mean() == pytest.approx(expected_mean, rel=0.02)
    assert distances.std() == pytest.approx(expected_std, rel=0.1)
    assert set(distances <= sketcher.reach) == {percent >= 85}
    collision_rate = (sketcher.bands(a) == sketcher.bands(b)).mean()
    assert collision_rate == pytest.approx(
        (percent / 100) ** sketcher.band_size, abs=0.01
    )


@pytest.mark.parametrize(
    "settings", [(0, 256, 1e-6), (0.8, 256, 0), (0.1, 8, 1e-6)], ids=str
)
def test_rejects_infeasible_settings(settings):
    with pytest.raises(ValueError):
        Sketcher.tuned(*settings)


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, width, percent):
    assert_matches_brute_force(
        spark, generate_near_duplicates(width, 400), width, percent
    )


def test_hot_bucket_near_threshold_spanning_many_blocks_and_tiles(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(set_blocks, "BLOCK_SETS", 16)
    monkeypatch.setattr(tiles, "STRIP_ROWS", 32)
    texts = [
        *generate_edited_copies(generate_text(1, 110), 250, 2),
        *[generate_text(2, 30), ""] * 70,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 3, 85)


def test_large_near_duplicate_group_skips_cross_block_comparison(spark, monkeypatch):
    monkeypatch.setattr(set_blocks, "BLOCK_SETS", 16)
    monkeypatch.delattr(minhash_dedup, "_links_between_blocks")
    docs = create_documents_df(
        spark, enumerate(generate_edited_copies(generate_text(1, 400), 1000, 1))
    )
    assert {row.component_id for row in minhash_groups(docs).collect()} == {0}


def test_shared_passage_yields_few_block_pairs_without_losing_edges(spark, monkeypatch):
    pair_counts = []
    original_links = minhash_dedup._links_between_blocks

    def spy_links_between_blocks(texts, block_assignments, pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(texts, block_assignments, pairs, *args)

    monkeypatch.setattr(crowds, "CROWD_ROWS", 8)
    monkeypatch.setattr(
        minhash_dedup, "_links_between_blocks", spy_links_between_blocks
    )
    # Only the texts with the shortest unique suffixes reach the similarity threshold.
    suffix_lengths = [22] * 300 + list(range(16, 0, -1))
    rows = [
        (n, f"{generate_text(0, 90)} {generate_text(n + 1, length)}")
        for n, length in enumerate(suffix_lengths)
    ]
    assert_matches_brute_force(spark, rows, 3, 85)
    assert sum(pair_counts) < 100


def test_hot_bucket_pruning_keeps_endpoints_of_cross_component_edges(
    spark, monkeypatch
):
    rng, threshold = random.Random(0), Fraction(4, 5)
    sets = {
        key: {
            *rng.sample(range(21), 20),
            *range(100 * (key // 2 + 1), 10**6)[: rng.randrange(9)],
        }
        for key in range(80)
    }
    postings = {(key % 3, key) for key in sets} | {(3, key) for key in range(4)}
    set_rows = [
        (key, len(shingle_set), key // 2, sorted(shingle_set))
        for key, shingle_set in sets.items()
    ]
    sets_df = spark.createDataFrame(
        set_rows, "key long, size long, root long, shingles array<long>"
    )
    monkeypatch.setattr(crowds, "CROWD_ROWS", 5)
    pruned_df = crowds.prune_hot_buckets(
        spark.createDataFrame(sorted(postings), "bucket long, key long"),
        sets_df.drop("shingles"),
        lambda df: df.join(sets_df.select("key", "shingles"), "key"),
        threshold,
    )
    required = {
        (bucket, a)
        for (bucket, a), (other_bucket, b) in permutations(postings, 2)
        if bucket == other_bucket and a // 2 != b // 2
        if bucket == 3 or len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    retained = set(map(tuple, pruned_df.collect()))
    assert len(required) > 20 and required <= retained < postings
    # Only 21 shingles are shared across components, so a set larger than 26 cannot reach 4/5.
    assert retained == {
        (bucket, key) for bucket, key in postings if bucket == 3 or len(sets[key]) < 27
    }


def test_large_block_is_not_replicated_for_each_paired_singleton(spark):
    blocks = [(50, list(range(1000, 1100))), *((n, [n]) for n in range(101) if n != 50)]
    pairs = [sorted((50, block)) for block, _ in blocks[1:]]
    bundles = set_blocks.bundle_block_pairs(
        spark.createDataFrame(pairs, "a long, b long"),
        spark.createDataFrame(blocks, "block long, sets array<long>"),
        spark.createDataFrame(
            [(n, len(sets) / 64) for n, sets in blocks], "block long, load double"
        ),
    ).collect()
    assert [row.sets_a for row in bundles] == [blocks[0][1]] * 2
    assert sorted(n for row in bundles for n in row.sets_b) == [
        n for n, _ in blocks[1:]
    ]


def test_estimated_similarity_tracks_drift_along_transitive_chain(spark):
    words = [f"word{i}" for i in range(1400)]
    chain = [(n, " ".join(words[50 * n : 50 * n + 1000])) for n in range(9)]
    groups_df = minhash_groups(
        create_documents_df(spark, [*chain, (9, chain[0][1]), (10, "alone")]), width=1
    )
    rows = sorted(groups_df.collect())
    assert [row.component_id for row in rows] == [0] * 10 + [10]
    # The estimation error shrinks as similarity increases, so the tolerance does too.
    for row, expected in zip(
        rows, [*((1000 - 50 * n) / (1000 + 50 * n) for n in range(9)), 1, 1]
    ):
        assert row.estimated_similarity == pytest.approx(
            expected, abs=0.2 * (1 - expected) ** 0.5
        )


def test_dedup_keeps_min_id_row_per_group_unchanged(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (9, text),
        (4, text + " more"),
        (None, text),
        (7, other_text),
        (7, other_text),
    ]
    docs = create_documents_df(
        spark, [*rows, (1, ""), (2, None), (None, generate_text(3, 50))], clashing=True
    )
    deduped = drop_minhash_duplicates(docs).orderBy("doc_id").collect()
    assert [row.doc_id for row in deduped] == [None, 1, 2, 4, 7] and set(
        deduped
    ) <= set(docs.collect())


def test_edge_case_rows_and_conflicting_columns(spark):
    near_duplicates = [
        (None, generate_text(8, 61)),
        (20, generate_text(9, 61)),
        (21, generate_text(10, 199_990)),
    ]
    assert_matches_brute_force(
        spark, edge_case_rows() + near_duplicates, 1, 60, clashing=True
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash_groups(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        minhash_duplicates(spark, medium_dir), KEPT_NEAR_DUPLICATES, medium_dir
    )
