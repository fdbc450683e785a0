"""Test conversations and pure-Python reference implementations. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.edit_tables import EditCosts

CONFLICTING_COLUMNS = (
    "content",
    "copy",
    "depth",
    "fault",
    "n_bytes",
    "node",
    "part",
    "rows",
    "a.b",
)

Turn = tuple[int | None, int | None, str | None, str | None]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def create_conversations_df(spark: SparkSession, rows: Iterable[Turn]) -> DataFrame:
    """Create a three-partition DataFrame of turns, with extra columns that collide with internal ones."""
    turns_df = spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    )
    return turns_df.coalesce(3).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_random_turns(
    seed: int, lengths: Iterable[int], n_texts: int
) -> list[Turn]:
    """Generate shuffled turns for the given conversation lengths, with random roles and numbering gaps."""
    rng, rows = random.Random(seed), []
    for conv_id, length in enumerate(lengths):
        for turn in sorted(rng.sample(range(length + 2), length)):
            role = rng.choices(["user", "assistant", "system", "tool"], [6, 6, 2, 1])[0]
            text = f"né {rng.randrange(n_texts)}" + rng.choice(
                [".", "?\n", "! ", ".", ""]
            )
            rows.append((conv_id, turn, role, text if rng.random() < 0.93 else " \t"))
    return rng.sample(rows, len(rows))


def edge_case_turns() -> list[Turn]:
    """Return turns with nulls in every column, tied turn numbers, duplicates, and empty and long texts."""
    return [
        (None, 0, "user", "Lost."),
        (-1, None, None, None),
        (2, None, "user", "First."),
        (2, None, "assistant", "Also first."),
        (2, 7, "", "No role."),
        (3, 0, "user", "b."),
        (3, 0, "user", "a."),
        (3, 0, "user", "a."),
        (3, 4, "agent", ""),
        (4, 0, "user", "a."),
        (4, 1, "assistant", "long " * 400_000 + "😀"),
        (5, -3, "User", "Wide space.　"),
        (6, 0, "user:a", "."),
        (7, 0, "user", "a:."),
        (2**62, 2**62, "system", "Alone.\x0b"),
    ]


def group_by_conversation(
    rows: Iterable[Turn], tiebreaker=lambda role, text: (role, text)
) -> dict[int, list]:
    """Map each non-null conversation id to its sorted list of (turn, role, text) tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns,
            key=lambda row: (row[0] is not None, row[0] or 0, tiebreaker(*row[1:])),
        )
        for conv_id, turns in conversations.items()
    }


def brute_force_min_edits(
    roles: list[str], faults: list[str | None], costs=EditCosts()
) -> tuple:
    """Find the minimum-cost edits that make the roles match the grammar, using uniform-cost search.

    Ties are broken lexicographically by audit string. Returns the cost, the audit string, and the
    role and source row index of each repaired turn.
    """
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, role_codes, turns = heapq.heappop(heap)
        if (pos, role_codes[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_codes
        ):
            continue
        visited.add((pos, role_codes[-1:]))
        if pos == len(roles) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, turns
        candidates = [("I", costs.insert, role, -1) for role in ("user", "assistant")]
        if pos < len(roles):
            heapq.heappush(
                heap, (cost + costs.delete, audit + "D", pos + 1, role_codes, turns)
            )
        if pos < len(roles) and faults[pos] not in ("blank", "duplicate"):
            penalty = costs.truncated * (faults[pos] == "truncated")
            candidates += [
                ("R", costs.rerole + penalty, role, pos)
                for role in ("user", "assistant")
            ]
            candidates.append(("K", penalty, roles[pos], pos))
        for edit, edit_cost, role, source_index in candidates:
            next_state = role_codes + (role[:1] or "?"), (*turns, (role, source_index))
            heapq.heappush(
                heap, (cost + edit_cost, audit + edit, pos + (edit != "I"), *next_state)
            )


def reference_repair(rows: list[tuple]) -> tuple:
    """Compute the expected repair report for one conversation.

    Returns the counts of gaps, each fault type and illegal role transitions, followed by the cost,
    audit string and checksum.
    """
    faults, roles = [], [role for _, role, _ in rows]
    for i, (_, role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in [row[1:] for row in rows[:i]]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, turns = brute_force_min_edits(roles, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairwise(roles)),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{rows[i][2] if i >= 0 else ''}" for role, i in turns)
        ),
    )


def reference_trie(sequences: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Recursively build a trie of (role, text) sequences and return its nodes."""
    nodes = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            if len(sequences[conv_id]) > depth:
                children[sequences[conv_id][depth]].append(conv_id)
        child_stats = [
            visit(ids, depth + 1, conv_ids[0], turn[1])
            for turn, ids in children.items()
        ]
        n_leaves = sum(stats[0] for stats in child_stats) or 1
        bytes_saved = sum(stats[1] for stats in child_stats) + (
            len(conv_ids) - 1
        ) * len(text.encode())
        terminal_hash = sha256(
            ",".join(str(cid) for cid in conv_ids if len(sequences[cid]) == depth)
        )
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                n_leaves,
                bytes_saved,
                terminal_hash,
            )
        )
        return n_leaves, bytes_saved

    if sequences:
        visit(sorted(sequences), 0, None, "")
    return nodes
