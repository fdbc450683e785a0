"""Tests for the conversation prefix trie against a reference trie. All turns are synthetic."""

import hashlib
import random
from collections import Counter

import pytest

from tests.llm.dialogues import (
    group_by_conversation,
    create_conversations_df,
    edge_case_turns,
    reference_trie,
)
from wakeline.llm import prefix_trie
from wakeline.llm.prefix_trie import build_prefix_trie


def by_digest(role, text):
    return hashlib.md5(f"{len(role)}:{role}:{text}".encode()).digest()


def assert_matches_reference_trie(spark, rows, turnless=()):
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in (*turnless, None)], "conv_id long"
    )
    nodes_df = (
        build_prefix_trie(create_conversations_df(spark, rows), conv_ids_df)
        .with_end_digests()
        .drop("turn")
    )
    turns_by_conv = group_by_conversation(rows, by_digest)
    sequences = dict.fromkeys(turnless, []) | {
        c: [t[1:] for t in turns_by_conv[c]] for c in turns_by_conv
    }
    assert Counter(map(tuple, nodes_df.collect())) == Counter(reference_trie(sequences))


def generate_branching_turns(seed, lengths):
    rng = random.Random(seed)
    return [
        (
            3 * conv_id,
            turn,
            rng.choice(["user", "user", "tool"]),
            rng.choice(["yes", "nö"]),
        )
        for conv_id, length in enumerate(lengths)
        for turn in range(length)
    ]


def test_trie_matches_hand_computed_example(spark):
    texts_by_conv = {7: ["Hi", "Yes"], 8: ["Hi", "No"], 9: ["Hi", "Yes"], 10: ["Hi"]}
    rows = [
        (c, 10 * i, "user", text)
        for c, texts in texts_by_conv.items()
        for i, text in enumerate(texts)
    ]
    trie = build_prefix_trie(create_conversations_df(spark, rows))
    assert sorted(map(tuple, trie.nodes.collect())) == [
        (7, 0, None, None, 4, 1, 2, 9),
        (7, 1, 0, 7, 4, 2, 2, 9),
        (7, 2, 10, 7, 2, 0, 1, 3),
        (8, 2, 10, 7, 1, 0, 1, 0),
    ]
    ends = {(row.conv_id, row.depth): row.conv_ids for row in trie.ends.collect()}
    assert ends == {(7, 1): [10], (7, 2): [7, 9], (8, 2): [8]}


def test_handles_branching_and_empty_conversations(spark):
    assert_matches_reference_trie(
        spark,
        generate_branching_turns(1, [n % 7 + 1 for n in range(400)]),
        turnless=[-1, 3, 4],
    )


def test_handles_long_conversation_and_hot_key_with_long_end_list(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "END_LIST_BITS", 4)
    duplicates = [
        (3 * n + 1, turn, "user", "yes") for n in range(-20, 150) for turn in range(2)
    ]
    assert_matches_reference_trie(
        spark, generate_branching_turns(2, [300, *[3] * 150]) + duplicates
    )


def test_handles_edge_case_rows(spark):
    assert_matches_reference_trie(spark, edge_case_turns())


def test_empty_input_returns_no_nodes(spark):
    assert_matches_reference_trie(spark, [])


@pytest.mark.parametrize("huge", [False, True])
def test_texts_reconstruct_conversations_and_leaves_are_prefix_free(
    spark, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    generated_turns = generate_branching_turns(
        3, [150, *(n % 5 + 1 for n in range(90))]
    )
    rows = edge_case_turns() + [
        (100 + conv_id, *rest) for conv_id, *rest in generated_turns
    ]
    sequences = {
        c: [t[1:] for t in turns]
        for c, turns in group_by_conversation(rows, by_digest).items()
    }
    turns_df = create_conversations_df(spark, rows)
    trie = build_prefix_trie(turns_df)

    node_rows = trie.with_texts(turns_df).collect()
    nodes = {(node.conv_id, node.depth): node for node in node_rows}

    def get_path(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            [*get_path(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    ends = trie.ends.collect()
    assert {
        c: get_path(end.conv_id, end.depth) for end in ends for c in end.conv_ids
    } == sequences
    assert (
        len(node_rows) == len(reference_trie(sequences)) and nodes[-1, 0].text is None
    )

    def is_prefix_or_duplicate(conv_id, seq):
        matches = (
            (other_id, other)
            for other_id, other in sequences.items()
            if other[: len(seq)] == seq
        )
        return any(
            len(other) > len(seq) or other_id < conv_id for other_id, other in matches
        )

    leaf_ids = {c for c, seq in sequences.items() if not is_prefix_or_duplicate(c, seq)}
    leaves_df = trie.leaf_turns(turns_df)
    assert leaves_df.columns == turns_df.columns and len(leaf_ids) < len(sequences) - 20
    assert Counter(leaves_df.collect()) == Counter(
        r for r in turns_df.collect() if r.conv_id in leaf_ids
    )


def test_empty_conversations_yield_null_text_root_and_no_leaf_turns(spark):
    turns_df = create_conversations_df(spark, [])
    trie = build_prefix_trie(turns_df, spark.range(4, 6).toDF("conv_id"))
    assert trie.with_texts(turns_df).select("conv_id", "depth", "text").collect() == [
        (4, 0, None)
    ]
    assert trie.leaf_turns(turns_df).isEmpty()
