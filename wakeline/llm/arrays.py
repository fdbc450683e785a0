"""Texts, words and their hashes as NumPy arrays, for the kernels that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Kernels need some tens of bytes per byte of text, so they see an Arrow batch in smaller blocks.
BLOCK_BYTES = 2**20

_LONG_SPAN_THRESHOLD = 32
# Mask n keeps the first n bytes of a little-endian number.
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# 2^64 divided by the golden ratio, the usual odd multiplier for hashing.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings laid end to end: number i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBuffer:
        """View an Arrow array of strings or binaries that has no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextBuffer:
        """The texts with A-Z in lower case."""
        return TextBuffer(
            self.data + in_range(self.data, b"AZ") * np.uint8(32), self.offsets
        )

    def words(self) -> WordSpans:
        """Find the runs of bytes between ASCII white space."""
        inside = ~is_space(self.data)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        lengths = np.flatnonzero(inside & ~joined[1:]) + 1 - starts
        hashes = hash_spans(self.data, starts, lengths)
        return WordSpans(starts, lengths, hashes, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class WordSpans:
    """The words of some texts. Text i has the words ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def slice_by_size(offsets: np.ndarray, most: int) -> Iterator[slice]:
    """Cut items with these offsets into runs of total size ``most``; a larger item goes alone."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        )
        yield slice(first, end)
        first = end


def iter_text_blocks(
    strings: pa.Array, most: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBuffer]]:
    """Yield the rows and the texts of consecutive blocks of whole texts."""
    for rows in slice_by_size(TextBuffer.of(strings).offsets, most):
        yield rows, TextBuffer.of(strings[rows])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow array whose element i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    values = np.ascontiguousarray(values)
    ends = offsets.astype(np.int64) * values[:1].nbytes
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow array whose element i lists ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """An Arrow array whose element i lists row i of a matrix."""
    return to_list_array(
        matrix.reshape(-1), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow array of lists of numbers; a null list is empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), sizes_to_offsets(sizes)


def in_range(data: np.ndarray, bounds: bytes) -> np.ndarray:
    """Which bytes lie between the two given ones, both included."""
    return data - np.uint8(bounds[0]) <= bounds[1] - bounds[0]


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == ord(" ")) | in_range(data, b"\t\r")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of items laid end to end, the number of its item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + size)`` over all pairs."""
    offsets = sizes_to_offsets(sizes)
    numbers = np.repeat(starts - offsets[:-1], sizes)
    numbers += np.arange(offsets[-1])
    return numbers


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add up flags or integers within each of the items that ``offsets`` cut them into."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = np.add.reduceat(values, offsets[filled], dtype=np.int64)
    return totals


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before them. The first always does."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray, n_bits: int) -> np.ndarray:
    """For each item, as 64-bit words, a bitmap in which each of its hashes has flipped one bit."""
    words = np.zeros((len(offsets) - 1, n_bits // 64), np.uint64)
    word, bit = np.divmod(hashes % n_bits, 64)
    places = word.view(np.int64) + words.shape[1] * offsets_to_segment_ids(offsets)
    np.bitwise_xor.at(words.reshape(-1), places, 1 << bit)
    return words.view(np.int64)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view whose element i is the eight bytes from ``data[i]`` on, as a little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte of each span."""
    view = sliding_uint64_view(data)
    hashes = mix64(
        (view[starts] & LOW_BYTE_MASKS[lengths.clip(max=8)])
        + lengths.astype("u8") * GOLDEN_GAMMA
    )
    longer = np.flatnonzero(lengths > 8)
    for depth in range(8, _LONG_SPAN_THRESHOLD, 8):
        left = lengths[longer] - depth
        chunk = view[starts[longer] + depth] & LOW_BYTE_MASKS[left.clip(max=8)]
        hashes[longer] = mix64(hashes[longer] ^ chunk)
        longer = longer[left > 8]
    raw = memoryview(data)
    spans = zip(starts[longer].tolist(), lengths[longer].tolist())
    digests = (
        xxhash.xxh3_64_intdigest(raw[start : start + length]) for start, length in spans
    )
    hashes[longer] = np.fromiter(digests, np.uint64, len(longer))
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return mix64(combined)


def in_repeated_window(words: WordSpans, width: int) -> np.ndarray:
    """Which words lie in a run of ``width`` words that their text holds more than once."""
    counts = (np.diff(words.offsets) - width + 1).clip(min=0)
    firsts = concat_ranges(words.offsets[:-1], counts)
    text_numbers = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    windows = hash_windows(words.hashes, width)[firsts] + text_numbers * GOLDEN_GAMMA
    order = np.argsort(windows)
    again = np.flatnonzero(~is_run_start(windows[order]))
    repeated = firsts[order[np.concatenate([again - 1, again])]]
    covered = np.zeros(len(words.hashes), bool)
    for shift in range(width):
        covered[repeated + shift] = True
    return covered
