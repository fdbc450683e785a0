"""Find minimum-cost edits that make conversation roles alternate, using Four-Russians tables.

A conversation is valid if it is empty, or if an optional system turn is followed by complete
user-assistant exchanges. The *cost vector* at a position holds, for each state of that grammar, the
cost of repairing the remaining suffix. Normalised by subtracting its minimum, it takes only a few
dozen values. The effect of every block of symbols on every such vector is therefore precomputed,
and a backward pass over a sequence takes one lookup per block.

An edit and a state determine the next state, so the lexicographically smallest minimum-cost repair
is found by a forward pass that takes the smallest edit consistent with the next cost vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# A row's symbol is its role, plus TRUNCATED if its text is cut off. PADDING fills the last block.
ROLES = SYSTEM, USER, ASSISTANT, OTHER = range(4)
TRUNCATED, UNUSABLE, PADDING = 4, 8, 9
N_SYMBOLS = 10

BLOCK_LENGTH = 4


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )


class Transition(NamedTuple):
    """A string of one-letter edit codes, their total cost and the state after each edit."""

    edits: str
    cost: int
    states: tuple[int, ...]


class Repair(NamedTuple):
    """A sequence's edit script, its cost, and the output turns as (source row, new role if any)."""

    audit: str
    cost: int
    turns: list[tuple[int | None, int | None]]


def _expected_role_and_state(state: int) -> tuple[int, int]:
    """Return the role expected next and the state after that turn."""
    return (ASSISTANT, AFTER_ASSISTANT) if state == AFTER_USER else (USER, AFTER_USER)


def _iter_transitions(
    state: int, symbol: int | None, costs: EditCosts
) -> Iterator[Transition]:
    """Yield the transitions that consume one row, or end the conversation if ``symbol`` is None.

    At most two insertions are tried, because three are never optimal.
    """
    if symbol == PADDING:
        yield Transition("", 0, ())
        return
    insert_states: tuple[int, ...] = ()
    for n_inserts in range(3):
        expected_role, next_state = _expected_role_and_state(state)
        if symbol is None:
            options = [("", 0, ())] if state in (START, AFTER_ASSISTANT) else []
        else:
            options = [("D", costs.delete, (state,))]
        if symbol is not None and symbol != UNUSABLE:
            role = symbol % TRUNCATED
            penalty = costs.truncated * (symbol >= TRUNCATED)
            options.append(("R", costs.rerole + penalty, (next_state,)))
            if role == expected_role or (role, state) == (SYSTEM, START):
                options.append(
                    (
                        "K",
                        penalty,
                        (next_state if role == expected_role else AFTER_SYSTEM,),
                    )
                )
        for edit, cost, edit_states in options:
            yield Transition(
                "I" * n_inserts + edit,
                costs.insert * n_inserts + cost,
                insert_states + edit_states,
            )
        state = next_state
        insert_states = (*insert_states, next_state)


def _end_state(state: int, move: Transition) -> int:
    return move.states[-1] if move.states else state


def followed_by(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compose the ``EditTables.effect`` tables of two consecutive segments."""
    intermediate = first[second[:, 0]]
    exit_states = np.take_along_axis(second[:, 1:], intermediate[:, 1:], axis=1)
    return np.column_stack([intermediate[:, 0], exit_states])


class EditTables:
    """Transition tables between normalised cost vectors, which are identified by index.

    Vector 0 is the cost vector at the end of a conversation.
    """

    def __init__(self, costs: EditCosts = EditCosts()) -> None:
        self._closings = [
            min(_iter_transitions(state, None, costs), key=lambda move: move.cost)
            for state in STATES
        ]
        self.vectors = [tuple(move.cost for move in self._closings)]
        # _step appends to self.vectors during iteration, until no symbol yields a new vector.
        steps = [
            [self._step(v, s, costs) for s in range(N_SYMBOLS)] for v in self.vectors
        ]
        self._symbol_steps = [
            [(prev_id, moves) for prev_id, _, moves in row] for row in steps
        ]
        self._before, self._gain = (
            np.array([[step[field] for step in row] for row in steps])
            for field in (0, 1)
        )
        self._exit = np.array(
            [
                [list(map(_end_state, STATES, moves)) for *_, moves in row]
                for row in steps
            ],
            np.uint8,
        )
        self._tabulate_blocks()

    def _step(
        self, next_vector: tuple, symbol: int, costs: EditCosts
    ) -> tuple[int, int, list[Transition]]:
        """Return the preceding vector's id, its normalisation offset and each state's best move."""
        best = [
            min(
                (m.cost + next_vector[_end_state(state, m)], m)
                for m in _iter_transitions(state, symbol, costs)
            )
            for state in STATES
        ]
        offset = min(total for total, _ in best)
        vector = tuple(total - offset for total, _ in best)
        if vector not in self.vectors:
            self.vectors.append(vector)
        return self.vectors.index(vector), offset, [move for _, move in best]

    def _tabulate_blocks(self) -> None:
        """Extend the tables from single symbols to blocks by prepending one symbol at a time."""
        prev_ids = self._before
        offsets = self._gain
        exit_states = self._exit
        for _ in range(BLOCK_LENGTH - 1):
            suffix_ids = self._before
            shape = (len(self.vectors), -1)
            self._before = prev_ids[suffix_ids].reshape(shape)
            self._gain = (offsets[suffix_ids] + self._gain[:, :, None]).reshape(shape)
            block_exits = np.take_along_axis(
                self._exit[:, :, None], exit_states[suffix_ids], axis=3
            )
            self._exit = block_exits.reshape(*shape, len(STATES))
        self._before, self._gain = (
            table.astype(np.min_scalar_type(table.max()))
            for table in (self._before, self._gain)
        )

    @staticmethod
    def _blocks(symbols: Sequence[int]) -> list[tuple[int, Sequence[int]]]:
        """Return each block's id and symbols. The first symbol is the least significant digit."""
        padded = [*symbols, *[PADDING] * (-len(symbols) % BLOCK_LENGTH)]
        blocks = (
            padded[start : start + BLOCK_LENGTH]
            for start in range(0, len(padded), BLOCK_LENGTH)
        )
        return [
            (sum(s * N_SYMBOLS**i for i, s in enumerate(block)), block)
            for block in blocks
        ]

    def effect(self, symbols: Sequence[int]) -> np.ndarray:
        """Return the transition table of a conversation segment, independent of its context.

        Row v applies when vector v follows the segment. It holds the id of the vector before the
        segment, then the repair's exit state for each possible entry state.
        """
        vector_ids = np.arange(len(self.vectors))
        exit_states = np.tile(STATES, (len(vector_ids), 1))
        for block_id, _ in reversed(self._blocks(symbols)):
            exit_states = np.take_along_axis(
                exit_states, self._exit[vector_ids, block_id], axis=1
            )
            vector_ids = self._before[vector_ids, block_id]
        return np.column_stack([vector_ids, exit_states])

    def _expand(self, block: Sequence[int], vector_id: int) -> list[list[Transition]]:
        """Scan a block backward to find the best move from each state at each symbol."""
        best_moves = []
        for symbol in reversed(block):
            vector_id, moves = self._symbol_steps[vector_id][symbol]
            best_moves.append(moves)
        return best_moves[::-1]

    def repair(
        self,
        symbols: Sequence[int],
        state: int = START,
        next_vector_id: int | None = None,
    ) -> Repair:
        """Return the minimum-cost repair of ``symbols``, starting from ``state``.

        If more symbols follow, ``next_vector_id`` identifies the cost vector after this segment.
        """
        vector_id = next_vector_id or 0
        total_offset = 0
        boundaries = []
        for block_id, block in reversed(self._blocks(symbols)):
            boundaries.append((block, vector_id))
            total_offset += self._gain.item(vector_id, block_id)
            vector_id = self._before.item(vector_id, block_id)
        cost = total_offset + self.vectors[vector_id][state]

        best_moves = [
            moves
            for boundary in reversed(boundaries)
            for moves in self._expand(*boundary)
        ]
        edit_script, turns = [], []
        for row, moves in enumerate(
            [*best_moves, self._closings] if next_vector_id is None else best_moves
        ):
            move = moves[state]
            edit_script.append(move.edits)
            for edit, state in zip(move.edits, move.states):
                if edit != "D":
                    role = USER if state == AFTER_USER else ASSISTANT
                    turns.append(
                        (None if edit == "I" else row, None if edit == "K" else role)
                    )
        remaining_cost = (
            0 if next_vector_id is None else self.vectors[next_vector_id][state]
        )
        return Repair("".join(edit_script), cost - remaining_cost, turns)
