"""Tests for conversation repair against a brute-force edit search. All turns are synthetic."""

import random
from itertools import product

import pytest

from tests.llm.corpora import get_executed_plan
from tests.llm.dialogues import (
    group_by_conversation,
    generate_random_turns,
    brute_force_min_edits,
    create_conversations_df,
    edge_case_turns,
    reference_repair,
    sha256,
)
from wakeline.llm import conversation_repair
from wakeline.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from wakeline.llm.edit_tables import (
    PADDING,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    EditTables,
    followed_by,
)
from wakeline.llm.frames import store
from wakeline.operators.pieces import ChunkBoundaries


def brute_force_repair(symbols, costs):
    roles = [
        ("system", "user", "assistant", "tool")[symbol % TRUNCATED]
        for symbol in symbols
    ]
    faults = [(None, "truncated", "blank")[symbol // TRUNCATED] for symbol in symbols]
    return brute_force_min_edits(roles, faults, costs)[:2]


def assert_matches_reference_repair(spark, rows, **kwargs):
    report_df = build_repair_report(
        repair_conversations(create_conversations_df(spark, rows), **kwargs)
    )
    expected = [
        (conv_id, *reference_repair(turns))
        for conv_id, turns in group_by_conversation(rows).items()
    ]
    assert sorted(map(tuple, report_df.collect())) == sorted(expected)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 2, 1, 1)]
)
def test_block_lookups_match_brute_force_cost_and_audit(costs):
    tables, rng = EditTables(costs), random.Random(0)
    short_sequences = (
        seq for length in range(5) for seq in product(range(PADDING), repeat=length)
    )
    long_sequences = (
        rng.choices(range(PADDING), k=rng.randint(5, 30)) for _ in range(300)
    )
    for symbols in (*short_sequences, *long_sequences):
        repair = tables.repair(symbols)
        assert (repair.cost, repair.audit) == brute_force_repair(symbols, costs)


def test_composed_effects_equal_effect_of_concatenated_segments():
    tables, rng = EditTables(), random.Random(1)
    for _ in range(200):
        first, second = (
            rng.choices(range(PADDING), k=rng.randint(0, 9)) for _ in range(2)
        )
        composed = followed_by(tables.effect(first), tables.effect(second))
        assert (composed == tables.effect(first + second)).all()


def test_table_size_is_bounded_and_zero_insert_cost_is_rejected():
    assert len(EditTables().vectors) < 100
    assert EditTables().repair([UNUSABLE] * 1000).cost == 4000
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 3, "user", "Is it cold?"),
        (1, 6, "user", "It is."),
    ]
    # KKDRKI has the same cost but loses the lexicographic tie-break.
    repaired_df = repair_conversations(create_conversations_df(spark, rows))
    (row,) = repaired_df.collect()
    assert (row.gaps, row.duplicate, row.illegal, row.cost, row.audit) == (
        2,
        1,
        3,
        10,
        "KKDIKR",
    )
    assert [tuple(turn) for turn in row.turns] == [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (None, "assistant", ""),
        (3, "user", "Is it cold?"),
        (6, "assistant", "It is."),
    ]
    assert get_executed_plan(repaired_df).count("Exchange") == 1


def test_random_conversations_match_reference_repair(spark):
    assert_matches_reference_repair(
        spark, generate_random_turns(1, [n % 14 + 1 for n in range(300)], n_texts=4)
    )


def test_skewed_conversation_is_repaired_in_parts(spark, as_if_huge):
    rows = (
        generate_random_turns(2, [300, 40, *[6] * 80], n_texts=60)
        + [(0, 150, "user", "Again.")] * 70
    )
    assert_matches_reference_repair(spark, rows, part_bytes=1000)


def test_parts_are_composed_in_bounded_spans(spark, monkeypatch):
    original_effects = conversation_repair._effects

    def effects_with_size_limit(parts):
        if len(parts) > 3:
            raise MemoryError
        return original_effects(parts)

    monkeypatch.setattr(conversation_repair, "PARTS_PER_SPAN", 3)
    monkeypatch.setattr(conversation_repair, "_effects", effects_with_size_limit)
    rows = generate_random_turns(4, [120, 60, 31, 9, 4, 1], n_texts=400) + [
        (0, 50, "user", "long " * 900)
    ]
    assert_matches_reference_repair(spark, rows, part_bytes=200)


def test_long_conversation_is_split_without_collecting_text(
    spark, as_if_huge, monkeypatch
):
    captured = []
    original_with_pieces = ChunkBoundaries.with_pieces
    monkeypatch.setattr(
        ChunkBoundaries,
        "with_pieces",
        lambda bounds, df: captured.append(bounds) or original_with_pieces(bounds, df),
    )
    rows = [
        (0, n, ("user", "assistant")[n % 3 % 2], f"Turn {n % 170}.") for n in range(200)
    ]
    assert_matches_reference_repair(spark, rows + rows[:30], part_bytes=1000)
    assert captured and not any(
        "string" in str(bounds.fetched.schema) for bounds in captured
    )


def test_long_conversation_with_null_turn_numbers_is_ordered_by_content(
    spark, as_if_huge
):
    rows = [(0, None, *row[2:]) for row in generate_random_turns(5, [240], n_texts=150)]
    assert_matches_reference_repair(
        spark, [*rows, (0, 0, "assistant", "Last.")], part_bytes=1000
    )


def test_repaired_turns_are_numbered_consecutively_across_parts(spark):
    rows = generate_random_turns(3, [90, 1, *[5] * 20], n_texts=40)
    repaired_df = store(
        repair_conversations(create_conversations_df(spark, rows), part_bytes=1000)
    )
    output_rows = sorted(extract_repaired_turns(repaired_df).collect())
    assert repaired_df.where("conv_id = 0").count() > 3
    for conv_id, input_turns in group_by_conversation(rows).items():
        output_turns = [row for row in output_rows if row.conv_id == conv_id]
        text_by_turn = {turn: text for turn, _, text in input_turns}
        assert [row.turn for row in output_turns] == list(range(len(output_turns)))
        assert all(
            row.text == text_by_turn.get(row.source_turn, "") for row in output_turns
        )
        assert (
            sha256("\n".join(f"{r.role}:{r.text}" for r in output_turns))
            == reference_repair(input_turns)[-1]
        )


def test_edge_case_rows_with_and_without_splitting(spark):
    assert_matches_reference_repair(spark, edge_case_turns())
    assert_matches_reference_repair(spark, edge_case_turns(), part_bytes=70)


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference_repair(spark, [])
