"""Executor-side steps of the depth-limited suffix sort.

A *window* is the first ``depth`` bytes of a suffix. Its *anchor* is a minimizer, a substring chosen
by content alone, so equal windows have equal anchors at equal offsets. Adjacent windows usually
share an anchor. Each such *run* of windows is shuffled as one *segment*, which holds the bytes the
windows cover and ``lead``, the anchor's offset from the start of the segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    sliding_uint64_view,
    mix64,
    concat_ranges,
    is_run_start,
)

DIGIT_BYTES = 8

# Anchors are computed for this many windows at a time, regardless of text length.
_CHUNK_SIZE = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)


def anchor_bytes(depth: int) -> int:
    """Return the anchor length. Longer anchors collide less; shorter ones give longer runs."""
    return max(DIGIT_BYTES, depth // 4)


def _digit_offsets(length: int) -> list[int]:
    """Return the byte offset of each radix digit. The last digit may overlap the previous one."""
    return [*range(0, length - DIGIT_BYTES, DIGIT_BYTES), length - DIGIT_BYTES]


@dataclass(frozen=True)
class Runs:
    """Runs of windows in a block of texts. Positions are relative to the start of the block."""

    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    bucket: np.ndarray

    def where(self, mask: np.ndarray) -> "Runs":
        """Return the runs selected by a boolean mask."""
        return Runs(*(column[mask] for column in vars(self).values()))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def anchor_runs(texts: TextBuffer, depth: int) -> Iterator[Runs]:
    """Assign each window to exactly one run, bucketed by the hash of its anchor."""
    anchor_length = anchor_bytes(depth)
    past_last_window = np.maximum(texts.offsets[1:] - depth + 1, texts.offsets[:-1])
    boundaries = np.union1d(texts.offsets, past_last_window)
    for base in range(0, len(texts.data) - depth + 1, _CHUNK_SIZE):
        data = texts.data[base : base + _CHUNK_SIZE + depth - 1]
        view = sliding_uint64_view(data)
        priority = view[: len(data) - anchor_length + 1] * GOLDEN_GAMMA
        priority &= ~_POSITION_MASK
        priority |= np.arange(len(priority), dtype=np.uint64)
        minimizers = _sliding_minimum(priority, depth - anchor_length + 1)

        is_start = is_run_start(minimizers)
        low, high = np.searchsorted(boundaries, [base, base + len(minimizers)])
        is_start[boundaries[low:high] - base] = True
        run_starts = np.flatnonzero(is_start)
        anchor = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
        bucket = np.zeros(len(run_starts), np.uint64)
        for offset in _digit_offsets(anchor_length):
            bucket = mix64(bucket ^ view[anchor + offset])

        text_idx = np.searchsorted(texts.offsets, base + run_starts, "right") - 1
        run_lengths = np.diff(run_starts, append=len(minimizers))
        runs = Runs(
            text_idx,
            base + run_starts,
            run_lengths,
            base + anchor,
            bucket.view(np.int64),
        )
        yield runs.where(runs.first < past_last_window[text_idx])


def deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate segments in order, marking those that had duplicates as ``repeated``."""
    codes = segments["bytes"].dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    deduped = segments.take(first_idx)
    repeated = deduped["repeated"].to_numpy(zero_copy_only=False) | (counts > 1)
    return deduped.set_column(
        deduped.schema.get_field_index("repeated"), "repeated", pa.array(repeated)
    )


def find_unique_suffixes(
    data: np.ndarray, suffixes: np.ndarray, leading_digit: np.ndarray, depth: int
) -> np.ndarray:
    """Radix-sort suffixes on ``depth`` bytes and return the sorted positions of the unique ones.

    Each pass sorts the suffixes in every group by their next eight bytes and splits the group
    where these differ. Singleton groups are excluded from later passes, and the groups remaining
    at full depth are the repeated windows.
    """
    view = sliding_uint64_view(data)
    order = np.argsort(leading_digit)
    suffixes = suffixes[order]
    is_group_start = is_run_start(leading_digit[order])
    singletons = [suffixes[:0]]
    for offset in _digit_offsets(depth):
        digit = view[suffixes + offset]
        group = np.cumsum(is_group_start)
        needs_split = np.zeros(len(suffixes) + 1, bool)
        needs_split[group[is_run_start(digit) & ~is_group_start]] = True
        to_sort = np.flatnonzero(needs_split[group])
        order = to_sort[np.lexsort((digit[to_sort].byteswap(), group[to_sort]))]
        suffixes[to_sort], digit[to_sort] = suffixes[order], digit[order]
        is_group_start |= is_run_start(digit)

        is_singleton = is_group_start & np.roll(is_group_start, -1)
        singletons.append(suffixes[is_singleton])
        suffixes = suffixes[~is_singleton]
        is_group_start = is_group_start[~is_singleton]
    return np.sort(np.concatenate(singletons))


def unique_windows(segments: pa.RecordBatch, depth: int) -> tuple[np.ndarray, ...]:
    """Suffix-sort complete buckets; return the key, start and count of each run of unique windows."""
    segments = deduplicate_segments(segments)
    texts = TextBuffer.of(segments["bytes"])
    repeated = segments["repeated"].to_numpy(zero_copy_only=False)
    bucket = np.cumsum(is_run_start(segments["bucket"].to_numpy()))
    candidates = np.flatnonzero(np.isin(bucket, bucket[~repeated]))

    counts = np.diff(texts.offsets)[candidates] - depth + 1
    suffixes = concat_ranges(texts.offsets[candidates], counts)
    anchors = texts.offsets[:-1] + segments["lead"].to_numpy()
    bucket_and_lead = (
        np.repeat((bucket * depth + anchors)[candidates], counts) - suffixes
    )
    unique = find_unique_suffixes(texts.data, suffixes, bucket_and_lead, depth)

    run_starts = np.flatnonzero(is_run_start(unique - np.arange(len(unique))))
    segment_idx = np.searchsorted(texts.offsets, unique[run_starts], "right") - 1
    start = (
        segments["start"].to_numpy()[segment_idx]
        + unique[run_starts]
        - texts.offsets[segment_idx]
    )
    columns = (
        segments["key"].to_numpy()[segment_idx],
        start,
        np.diff(run_starts, append=len(unique)),
    )
    return tuple(column[~repeated[segment_idx]] for column in columns)
