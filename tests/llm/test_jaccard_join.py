"""Tests for the Jaccard join against brute force, and for prefix signatures and connected components."""

import random
import string
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from wakeline.llm import jaccard_join, set_blocks, shingles, tiles
from wakeline.llm.components import connected_components
from wakeline.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from wakeline.llm.prefixes import prefix_signatures
from wakeline.llm.queries import near_duplicate_groups
from wakeline.llm.queries_sql import NEAR_DUPLICATE_GROUPS

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_dedup(rows, width, percent):
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    neighbours = []
    for i, shingle_set in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingle_set for j in inverted_index[shingle] if j != i
        )
        union_sizes = {
            j: len(shingle_set) + len(shingle_sets[j]) - n for j, n in overlaps.items()
        }
        neighbours.append(
            [j for j, n in overlaps.items() if 100 * n >= percent * union_sizes[j]]
        )
    for i, (doc_id, _) in enumerate(rows):
        component, frontier = {i}, {i}
        while frontier := {j for k in frontier for j in neighbours[k]} - component:
            component |= frontier
        min_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        yield doc_id, len(shingle_sets[i]), min_id, len(neighbours[i])


def assert_matches_brute_force(spark, rows, width, percent, clashing=False):
    result_df = jaccard_groups(
        create_documents_df(spark, rows, clashing), width, percent / 100
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_dedup(rows, width, percent)
    )


def generate_near_duplicates(seed, n_texts):
    """Generate near-duplicates by repeatedly editing a few base texts.

    About a third fall into one cluster, and many share a boilerplate footer.
    """
    rng = random.Random(seed)
    clusters = [
        [generate_text(size, size).split()]
        for size in (90, 1, 2, 4, 9, 20, 40, 60, 130, 300)
    ]
    for _ in range(n_texts):
        cluster = clusters[0] if rng.random() < 1 / 3 else rng.choice(clusters)
        words = list(rng.choice(cluster[:12]))
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = rng.choice([[], ["new"], ["NEW", "É"]])
        cluster.append(words)
    texts = [" ".join(words) for cluster in clusters for words in cluster]
    rng.shuffle(texts)
    return [
        (7 * n, text + rng.choice(["", " sent from my phone"]))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("threshold", ["1/5", "1/2", "4/5", "9/10", "1"])
def test_sets_at_threshold_always_share_a_signature(threshold):
    threshold, rng = Fraction(threshold), np.random.default_rng(0)
    for _ in range(600):
        overlap = int(rng.choice([rng.integers(1, 12), rng.integers(1, 200)]))
        union_size = int(overlap / threshold)
        frequencies = (
            rng.choice(rng.choice([4, 20, 50], 2), union_size)
            << shingles.FREQUENCY_SHIFT
        )
        tokens = np.sort(frequencies | rng.choice(10**6, union_size, replace=False))
        # Worst case for prefix filtering: the tokens unique to each set are the rarest.
        in_first = rng.random(union_size - overlap) < rng.random()
        token_sets = [
            tokens[np.append(mask, [True] * overlap)] for mask in (in_first, ~in_first)
        ]
        first, second = (
            set(prefix_signatures(s, len(s), threshold)) for s in token_sets
        )
        assert first & second


def test_single_shared_token_yields_candidate_only_if_rare():
    def is_candidate_pair(frequency):
        token_sets = [
            np.append(0, np.arange(start, start + 99)) for start in (100, 200)
        ]
        encoded_sets = (
            frequency << shingles.FREQUENCY_SHIFT | tokens for tokens in token_sets
        )
        first, second = (
            set(prefix_signatures(tokens, 100, Fraction(4, 5)))
            for tokens in encoded_sets
        )
        return bool(first & second)

    assert [is_candidate_pair(4), is_candidate_pair(20), is_candidate_pair(50)] == [
        True,
        False,
        False,
    ]


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(300, 700)), (900, 900)]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(301, 700), 300
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_and_edge_counts_match_brute_force(spark, width, percent):
    assert_matches_brute_force(
        spark, generate_near_duplicates(width, 400), width, percent
    )


def test_hot_shingles_and_clusters_spanning_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_POSTINGS_PER_CELL", 400)
    monkeypatch.setattr(shingles, "_PROBE_BITS", 2)
    monkeypatch.setattr(set_blocks, "BLOCK_SETS", 8)
    monkeypatch.setattr(tiles, "STRIP_ROWS", 8)
    assert_matches_brute_force(spark, generate_near_duplicates(9, 400), 3, 90)


def test_postings_are_routed_through_regions_above_direct_cell_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "_POSTINGS_PER_CELL", 100)
    monkeypatch.setattr(shingles, "_MAX_DIRECT_CELLS", 10)
    assert_matches_brute_force(spark, generate_near_duplicates(6, 300), 3, 90)


def test_posting_batches_stay_large_at_100_tb_scale():
    n_cells, empty = 3 * 10**7, np.zeros(0)
    keys = np.random.default_rng(0).integers(0, 2**62, 2**18)
    batches = shingles.Cells(n_cells, empty, empty).parcels(keys % n_cells, keys, keys)
    assert len(keys) / len(batches) > 40


def test_boilerplate_candidates_are_pruned_before_joining_tokens(spark, monkeypatch):
    rng = random.Random(0)
    boilerplate = [generate_text(seed, 25) for seed in range(60)]
    doc_paragraphs = [rng.sample(boilerplate, 8) for _ in range(4000)]
    doc_paragraphs[1::100] = [
        [*paragraphs, "one more"] for paragraphs in doc_paragraphs[::100]
    ]
    comparison_counts = []
    original_facing_blocks = jaccard_join.facing_blocks

    def spy_facing_blocks(pairs, blocks):
        block_pairs_df = original_facing_blocks(pairs, blocks)
        comparison_counts.append(
            block_pairs_df.selectExpr("sum(size(sets_a) * size(sets_b))").first()[0]
        )
        return block_pairs_df

    monkeypatch.setattr(jaccard_join, "facing_blocks", spy_facing_blocks)
    rows = list(enumerate(map(" ".join, doc_paragraphs)))
    assert_matches_brute_force(spark, rows[:500], 5, 80)
    groups = dict(
        jaccard_groups(create_documents_df(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert all(groups[n] == groups[n + 1] for n in range(0, 4000, 100))
    assert comparison_counts[0] < 500 / 4 and comparison_counts[1] < 4000 / 4


def test_salted_joins_match_brute_force(spark, configure, as_if_huge):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    duplicates = [(7 * n + 1, [generate_text(90, 90), ""][n % 2]) for n in range(200)]
    assert_matches_brute_force(
        spark, generate_near_duplicates(4, 400) + duplicates, 3, 90
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    near_duplicates = [
        (None, generate_text(8, 61)),
        (20, generate_text(9, 61)),
        (21, generate_text(10, 199_990)),
    ]
    assert_matches_brute_force(
        spark, edge_case_rows() + near_duplicates, 1, 60, clashing=True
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
    deduped = drop_near_duplicates(docs).orderBy("doc_id").collect()
    assert [row.doc_id for row in deduped] == [None, 1, 2, 4, 7] and set(
        deduped
    ) <= set(docs.collect())


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, medium_dir), NEAR_DUPLICATE_GROUPS, medium_dir
    )
