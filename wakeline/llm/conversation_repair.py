"""Detect faults in conversations and repair their structure at minimum edit cost.

Spark sorts the rows, flags faults and rebuilds the turns; Python receives one symbol per row and
returns the edits (see ``edit_tables``). A conversation too large for one row is split into *parts*.
Each part is first reduced to its *effect*, a small transition table over all cost vectors.
Composing these tables gives each part its start state and the cost vector that follows it, so all
parts can be repaired in parallel. The tables are composed recursively in bounded-size *spans*, so
no single task has to load all of them.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.values import alias_columns
from wakeline.llm import edit_tables
from wakeline.llm.arrays import flatten
from wakeline.llm.conversations import (
    EMPTY_SHA256,
    TURN_ORDER,
    concat_sha256,
    normalize_turns,
)
from wakeline.llm.edit_tables import START, STATES, EditCosts, EditTables
from wakeline.llm.frames import store
from wakeline.operators.ordered import (
    PrecedingAggregate,
    OrderedGroups,
    preceding_rows_window,
)
from wakeline.operators.skew import semi_join_groups, lookup_join, salted_join

PART_BYTES = 4 * 2**20
PARTS_PER_SPAN = 1024
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_ROW_OVERHEAD_BYTES = 64
# Roles are identified by their first letter; a transition is a pair of consecutive initials.
_ROLE_BY_INITIAL = {
    "s": edit_tables.SYSTEM,
    "u": edit_tables.USER,
    "a": edit_tables.ASSISTANT,
}
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SENTENCE_TERMINATORS = (".", "!", "?")

_SPAN_KEYS = ["conv_id", "span"]
_EFFECTS_SCHEMA = "conv_id long, part long, effect array<int>"
_CONTEXTS_SCHEMA = "conv_id long, part long, state int, ahead int"
_REPAIR_SCHEMA = (
    "struct<audit: string, cost: long, turns: array<struct<source: int, role: int>>>"
)
_TURN_TYPE = pa.struct({"source": pa.int32(), "role": pa.int32()})
_REPAIR_TYPE = pa.struct(
    {"audit": pa.string(), "cost": pa.int64(), "turns": pa.list_(_TURN_TYPE)}
)


def _estimate_row_bytes() -> Column:
    return (
        F.octet_length("text").cast("long")
        + F.octet_length("role")
        + _ROW_OVERHEAD_BYTES
    )


def _previous_row_columns() -> dict[str, PrecedingAggregate]:
    return {
        "previous_turn": PrecedingAggregate.last(F.col("turn")),
        "previous_initial": PrecedingAggregate.last(F.substring("role", 1, 1)),
    }


def _prepare_small_conversations(rows: DataFrame) -> DataFrame:
    """Add lag columns and duplicate flags to single-part conversations, using one shuffle."""
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    numbered = rows.repartition("conv_id").withColumn(
        "copy", F.row_number().over(duplicate_window)
    )
    turn_window = Window.partitionBy("conv_id").orderBy(*TURN_ORDER, "copy")
    lag_columns = {
        name: F.lag(agg.value).over(turn_window)
        for name, agg in _previous_row_columns().items()
    }
    return numbered.withColumns(
        {**lag_columns, "seen": F.expr("copy > 1"), "part": F.expr("0L")}
    )


def _with_tie_ranks(rows: DataFrame) -> DataFrame:
    """Add a ``tie`` column that ranks materialized rows sharing a turn number by role and text.

    This lets a conversation be partitioned on numeric keys alone. Sorting by text is limited to
    the distinct rows of turn numbers with conflicting contents.
    """
    rows = rows.withColumn("slot", F.concat_ws(":", "conv_id", "turn"))
    has_conflict = F.expr("min(xxhash64(content)) < max(xxhash64(content)) AS differs")
    conflict_keys = store(
        rows.groupBy("slot").agg(has_conflict).where("differs").select("slot")
    )
    if conflict_keys.isEmpty():
        return rows.drop("slot").withColumn("tie", F.lit(0))
    rows = rows.withColumn("entry", F.concat(F.col("slot").cast("binary"), "content"))
    tied_rows = semi_join_groups(rows, conflict_keys, ["slot"], "copy").select(
        "slot", "entry", "role", "text"
    )
    ordered = OrderedGroups.of(store(tied_rows.distinct()), ["slot"], ["role", "text"])
    ranks = store(
        ordered.with_earlier(tie=PrecedingAggregate.count()).rows.select("entry", "tie")
    )
    return store(lookup_join(rows, ranks, "entry", "left").drop("slot", "entry"))


def _prepare_large_conversations(rows: DataFrame, part_bytes: int) -> DataFrame:
    """Add lag columns and duplicate flags at any scale, assigning rows to parts by byte offset."""
    content_hash = F.unhex(
        F.md5(F.concat_ws(":", "conv_id", F.length("role"), "role", "text"))
    )
    hashed = store(
        rows.withColumns(
            {"content": content_hash, "copy": F.monotonically_increasing_id()}
        )
    )
    ordered = OrderedGroups.of(
        _with_tie_ranks(hashed), ["conv_id"], ["turn", "tie", "copy"]
    )
    with_offsets = store(
        ordered.with_earlier(
            **_previous_row_columns(),
            offset=PrecedingAggregate.sum(_estimate_row_bytes()),
        ).rows
    )
    content_stats = with_offsets.groupBy("content").agg(
        *alias_columns(first=F.min("offset"), n_rows=F.count("*"))
    )
    duplicates = store(content_stats.where("n_rows > 1"))
    return salted_join(
        with_offsets, duplicates, "content", "left", sizes=duplicates
    ).withColumns(
        {
            "seen": F.expr("(first < offset) IS TRUE"),
            "part": F.expr(f"offset DIV {part_bytes}"),
        }
    )


def _diagnose_parts(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per part, with its fault counts and a sorted ``rows`` array."""
    last_character = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = (
        F.when(last_character == "", "blank")
        .when(F.col("seen"), "duplicate")
        .when(~last_character.isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    initial = F.substring("role", 1, 1)
    role = F.lit(edit_tables.OTHER)
    for letter, role_code in _ROLE_BY_INITIAL.items():
        role = F.when(initial == letter, role_code).otherwise(role)
    symbol = (
        F.when(F.col("fault").isNull(), role)
        .when(F.col("fault") == "truncated", role + edit_tables.TRUNCATED)
        .otherwise(edit_tables.UNUSABLE)
    )
    skipped_turns = F.try_subtract("turn", "previous_turn") - 1
    aggregations = alias_columns(
        gaps=F.try_sum(F.greatest(skipped_turns, F.lit(0))),
        **{name: F.count_if(F.col("fault") == name) for name in FAULT_TYPES},
        illegal=F.count_if(
            ~F.concat("previous_initial", initial).isin(*_VALID_ROLE_TRANSITIONS)
        ),
        rows=F.sort_array(
            F.collect_list(F.struct(*TURN_ORDER, "seen", symbol.alias("symbol")))
        ),
    )
    return rows.withColumn("fault", fault).groupBy("conv_id", "part").agg(*aggregations)


def _default_context() -> dict[str, Column]:
    """Return the context columns of an entire conversation: start state and nothing following."""
    return {"state": F.lit(START), "ahead": F.lit(None).cast("int")}


def _effects(parts: pa.Table) -> np.ndarray:
    return flatten(parts["effect"].combine_chunks())[0].reshape(
        len(parts), -1, 1 + len(STATES)
    )


def _compose_effects(parts: pa.Table) -> pa.Table:
    """Compose the effects of one span's parts into a single row, with the span id as ``part``."""
    effect = reduce(edit_tables.followed_by, _effects(parts.sort_by("part")))
    span_key = parts.select(_SPAN_KEYS).slice(0, 1).rename_columns(["conv_id", "part"])
    return span_key.append_column(
        "effect", pa.array([effect.reshape(-1)], pa.list_(pa.int32()))
    )


def _propagate_contexts(parts: pa.Table) -> pa.Table:
    """Derive each part's start state and following cost vector from those of its span."""
    parts = parts.sort_by("part")
    effects = _effects(parts)
    start_state = parts["state"][0].as_py()
    end_vector_id = parts["ahead"][0].as_py()
    vector_ids = [
        *accumulate(
            effects[:0:-1],
            lambda acc, effect: effect[acc, 0],
            initial=end_vector_id or 0,
        )
    ][::-1]
    transitions = effects[np.arange(len(parts)), vector_ids, 1:]
    states = [
        *accumulate(
            transitions[:-1],
            lambda state, transition: transition[state],
            initial=start_state,
        )
    ]
    return (
        parts.select(["conv_id", "part"])
        .append_column("state", pa.array(states, pa.int32()))
        .append_column("ahead", pa.array([*vector_ids[:-1], end_vector_id], pa.int32()))
    )


def _compute_contexts(effects: DataFrame, max_part_id: int) -> DataFrame:
    """Compute each part's context, recursing one level up to get the context of its span."""
    spans = effects.withColumn("span", F.expr(f"part DIV {PARTS_PER_SPAN}"))
    if max_part_id < PARTS_PER_SPAN:
        with_span_context = spans.withColumns(_default_context())
    else:
        spans = store(spans)
        span_effects = spans.groupBy(_SPAN_KEYS).applyInArrow(
            _compose_effects, _EFFECTS_SCHEMA
        )
        span_contexts = _compute_contexts(span_effects, max_part_id // PARTS_PER_SPAN)
        with_span_context = spans.join(
            span_contexts.withColumnRenamed("part", "span"), _SPAN_KEYS
        )
    return with_span_context.groupBy(_SPAN_KEYS).applyInArrow(
        _propagate_contexts, _CONTEXTS_SCHEMA
    )


def _with_context(parts: DataFrame, tables: EditTables, max_part_id: int) -> DataFrame:
    """Add the start ``state`` and following cost vector (``ahead``) to materialized parts."""

    @F.arrow_udf("array<int>")
    def compute_effect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            effects = [
                tables.effect(symbols).reshape(-1) for symbols in batch.to_pylist()
            ]
            yield pa.array(effects, pa.list_(pa.int32()))

    effects = parts.select(
        "conv_id", "part", compute_effect("rows.symbol").alias("effect")
    )
    return parts.join(_compute_contexts(effects, max_part_id), ["conv_id", "part"])


def _repair_parts(parts: DataFrame, tables: EditTables, whole: bool) -> DataFrame:
    @F.arrow_udf(_REPAIR_SCHEMA)
    def plan_repair(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            repairs = map(tables.repair, *(column.to_pylist() for column in columns))
            yield pa.array(list(map(tuple, repairs)), _REPAIR_TYPE)

    def rebuild_turn(turn: Column) -> Column:
        source = F.get("rows", turn["source"])
        role = (
            F.when(turn["role"] == edit_tables.USER, "user")
            .when(turn["role"] == edit_tables.ASSISTANT, "assistant")
            .otherwise(source["role"])
        )
        text = F.coalesce(source["text"], F.lit(""))
        return F.struct(*alias_columns(turn=source["turn"], role=role, text=text))

    planned = parts.withColumn("repair", plan_repair("rows.symbol", "state", "ahead"))
    return planned.withColumn("cost", F.col("repair.cost")).select(
        "conv_id",
        "part",
        F.lit(whole).alias("whole"),
        *COUNT_COLUMNS,
        "repair.audit",
        F.transform("repair.turns", rebuild_turn).alias("turns"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Edit each conversation into an optional system turn and complete user-assistant exchanges.

    A row's fault is the first that applies of ``blank`` (only ASCII whitespace), ``duplicate``
    (same role and text as an earlier row) and ``truncated`` (does not end in ``.``, ``!`` or
    ``?``). Blank and duplicate rows are always deleted. Any other row is kept (K), assigned another
    role (R) or deleted (D), and empty turns may be inserted (I). Ties between minimum-cost repairs
    are broken by the lexicographically smallest ``audit``. Roles are identified by first letter.

    Returns one row per conversation, with ``whole`` true. A conversation larger than ``part_bytes``
    instead gets one row per consecutive ``part`` of about that size; a single text is never split.
    Each row has the repaired ``turns`` (original turn, role, text), the ``audit``, its ``cost``, a
    count per fault type, ``gaps`` (skipped turn numbers) and ``illegal`` (invalid role transitions
    between adjacent rows). To combine parts, sum the counts and concatenate the audits and turns.

    Rows are ordered by turn, nulls first, with ties broken by role, then text. A null role or text
    is treated as empty, repeated rows count as duplicates, and rows with a null ``conv_id`` are
    dropped. Extra columns are ignored, and empty input returns no rows.
    """
    rows = normalize_turns(turns)
    tables = EditTables(costs)
    sizes = rows.groupBy("conv_id").agg(F.sum(_estimate_row_bytes()).alias("n_bytes"))
    large_convs = store(sizes.where(F.col("n_bytes") > part_bytes))

    def repair_small_conversations(df: DataFrame) -> DataFrame:
        parts = _diagnose_parts(_prepare_small_conversations(df)).withColumns(
            _default_context()
        )
        return _repair_parts(parts, tables, whole=True)

    (max_bytes,) = large_convs.agg(F.max("n_bytes")).first()
    if max_bytes is None:
        return repair_small_conversations(rows)
    large_rows = _prepare_large_conversations(
        semi_join_groups(rows, large_convs, ["conv_id"], "turn"), part_bytes
    )
    large_parts = _with_context(
        store(_diagnose_parts(large_rows)), tables, max_bytes // part_bytes
    )
    small_rows = lookup_join(rows, large_convs, "conv_id", "left").where(
        "n_bytes IS NULL"
    )
    return repair_small_conversations(small_rows).union(
        _repair_parts(large_parts, tables, whole=False)
    )


def extract_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode a materialized ``repair_conversations`` result back into one row per turn.

    ``turn`` is renumbered from 0 without gaps. ``source_turn`` is the original turn number, or null
    for inserted turns.
    """
    split_parts = repaired.where("NOT whole")
    turn_offset = (
        F.sum(F.size("turns"))
        .over(preceding_rows_window(["conv_id"], ["part"]))
        .alias("first")
    )
    with_offsets = split_parts.join(
        split_parts.select("conv_id", "part", turn_offset), ["conv_id", "part"]
    )
    parts = repaired.where("whole").unionByName(with_offsets, allowMissingColumns=True)
    return parts.select("conv_id", "first", F.posexplode("turns")).selectExpr(
        "conv_id",
        "zeroifnull(first) + pos AS turn",
        "col.role",
        "col.text",
        "col.turn source_turn",
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return the counts, audit and checksum per conversation in a ``repair_conversations`` result.

    ``repaired_sha256`` is computed over the repaired turns, formatted as ``role:text`` lines.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    parts = repaired.withColumn("text", F.array_join(lines, "\n"))
    whole_report = parts.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", F.sha2("text", 256)
    )

    split_parts = parts.where("NOT whole")
    audit = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"], ""
    )
    digests = concat_sha256(split_parts.where("text <> ''"), ["conv_id"], "\n")
    split_report = (
        split_parts.groupBy("conv_id")
        .agg(*map(F.try_sum, COUNT_COLUMNS), audit)
        .join(digests, "conv_id", "left")
        .fillna({"sha256": EMPTY_SHA256})
    )
    return whole_report.union(split_report).toDF(
        "conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"
    )
