"""Tokenize texts inside Spark tasks using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wakeline.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    TextBuffer,
    to_binary_array,
    sliding_uint64_view,
    in_range,
    is_space,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    iter_text_blocks,
)

# Token ids are passed around as binary strings of little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")

# The word cache is reset when it fills up, at about 50 MB.
_TABLE_SLOTS = 3 * 2**19
_MAX_CACHED_IDS = 8 * 2**20
_BLOCK_BYTES = 2**18
_ENCODE_BATCH_SIZE = 1024

# A leading space, a non-whitespace character, and no further spaces. Such words get the same ids
# when concatenated into lines, which amortizes the library's high per-call overhead.
_PLAIN_WORD_PATTERN = r"^ [A-Za-z\xc3-\xdf][^ ]*$"
_WORDS_PER_LINE = 64
# The character that represents a space in byte-level vocabularies.
_SPACE_MARKER = "Ġ"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _encodes_words_independently(definition: dict) -> bool:
    """Return True if no token can span a word boundary, as in plain byte-level BPE."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and not any(
            re.search(r"[\s.,]", token["content"]) or token["lstrip"] or token["rstrip"]
            for token in definition.get("added_tokens", ())
        )
    )


def _max_token_id(definition: dict) -> int:
    vocabulary = definition["model"]["vocab"]
    ids = vocabulary.values() if isinstance(vocabulary, dict) else [len(vocabulary) - 1]
    return max([*ids, *(token["id"] for token in definition.get("added_tokens", ()))])


def _word_boundaries(texts: TextBuffer) -> np.ndarray:
    """Return the offsets of text boundaries and of positions where byte-level BPE always splits."""
    data = texts.data
    is_letter = in_range(data | np.uint8(32), b"az")
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = is_space(data[1:]) & (data[:-1] > ord(" "))
    # In UTF-8, all non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    is_end[2:] &= data[:-1] != 0xC2
    is_end[3:] &= ~in_range(data[:-2], b"\xe1\xe3")
    is_end[1:-1] |= is_end[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
    is_end[1:-1] |= is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_end[texts.offsets] = True
    return np.flatnonzero(is_end)


class _WordCache:
    """An array-backed hash table that maps words of up to 15 bytes to their token ``ids``.

    A key is two integers that pack the word's bytes and length. A value is the offset of the word's
    first id, times 2^32, plus its number of ids. A value of 0 indicates a cache miss.
    """

    def __init__(self, id_type: np.dtype) -> None:
        self.ids = np.empty(2 * _MAX_CACHED_IDS, id_type)
        self.n_ids = 1
        self.room = _TABLE_SLOTS * 3 // 4
        self._slots = np.zeros((_TABLE_SLOTS, 3), np.uint64)

    def find(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys by linear probing; return each key's slot (empty on a miss) and value."""
        slots = (mix64(low + high * GOLDEN_GAMMA) % np.uint64(_TABLE_SLOTS)).view(
            np.int64
        )
        rows = self._slots.take(slots, axis=0)
        pending = np.flatnonzero((rows[:, 0] != low) | (rows[:, 1] != high))
        while len(pending := pending[rows[pending, 2] != 0]):
            slots[pending] = (slots[pending] + 1) % _TABLE_SLOTS
            rows[pending] = probed = self._slots.take(slots[pending], axis=0)
            pending = pending[
                (probed[:, 0] != low[pending]) | (probed[:, 1] != high[pending])
            ]
        return slots, rows[:, 2].astype(np.int64)

    def keep(self, ids: array, sizes: np.ndarray) -> np.ndarray:
        """Append the concatenated ids of a batch of words and return each word's cache value."""
        offsets = self.n_ids + sizes_to_offsets(sizes)
        self.n_ids = offsets[-1]
        if self.n_ids > len(self.ids):
            self.ids = np.resize(self.ids, self.n_ids)
        self.ids[offsets[0] : self.n_ids] = ids
        return offsets[:-1] << 32 | np.diff(offsets)

    def insert(self, low: np.ndarray, high: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct new keys, up to the remaining capacity."""
        rows = np.column_stack([low, high, values.view("u8")])[: self.room]
        self.room -= len(rows)
        while len(rows):
            slots, first_idx = np.unique(
                self.find(rows[:, 0], rows[:, 1])[0], return_index=True
            )
            self._slots[slots] = rows[first_idx]
            rows = np.delete(rows, first_idx, axis=0)


class _CachingEncoder:
    """A tokenizer wrapper that caches ids per word when doing so does not change the output."""

    def __init__(self, definition: str, by_word: bool, max_token_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known = _WordCache(np.min_scalar_type(max_token_id))
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False).items()
        self._opens_word = np.zeros(max_token_id + 1, bool)
        self._opens_word[
            [token_id for token, token_id in vocabulary if token[:1] == _SPACE_MARKER]
        ] = True

    def _encode_each(self, words: pa.Array) -> tuple[array, np.ndarray]:
        ids, sizes = array("I"), []
        for batch in batched(words.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE):
            strings = [word.decode(errors="replace") for word in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                sizes.append(len(encoding))
        return ids, np.array(sizes, np.int64)

    def _encode_plain(self, words: pa.Array) -> tuple[array, np.ndarray]:
        """Encode plain words as concatenated lines and split the ids at leading-space tokens.

        Falls back to encoding each word separately if the model lacks some of those tokens.
        """
        if self._by_word and len(words):
            texts = TextBuffer.of(words)
            line_offsets = np.append(
                texts.offsets[:-1:_WORDS_PER_LINE], len(texts.data)
            )
            ids, _ = self._encode_each(to_binary_array(texts.data, line_offsets))
            word_starts = np.flatnonzero(self._opens_word[np.asarray(ids)])
            if len(word_starts) == len(words):
                return ids, np.diff(word_starts, append=len(ids))
        return self._encode_each(words)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode words, append their ids to the cache, and return their cache values."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        values = np.zeros(len(words), np.int64)
        values[is_plain] = self._known.keep(*self._encode_plain(words.filter(is_plain)))
        values[~is_plain] = self._known.keep(
            *self._encode_each(words.filter(~is_plain))
        )
        return values

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        if not self._known.room or self._known.n_ids > _MAX_CACHED_IDS:
            self._known = _WordCache(self._known.ids.dtype)
        boundaries = (
            _word_boundaries(texts) if self._by_word else np.unique(texts.offsets)
        )
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        view = sliding_uint64_view(texts.data)
        low = view[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        high = lengths.clip(max=16).view("u8") << np.uint64(56)
        long_idx = np.flatnonzero(lengths > 8)
        high[long_idx] |= (
            view[starts[long_idx] + 8]
            & LOW_BYTE_MASKS[lengths[long_idx].clip(max=15) - 8]
        )
        _, values = self._known.find(low, high)

        misses = np.flatnonzero(values == 0)
        new_words = (
            to_binary_array(texts.data, boundaries).take(misses).dictionary_encode()
        )
        values[misses] = self._learn(new_words.dictionary)[new_words.indices]
        to_cache = misses[np.unique(new_words.indices, return_index=True)[1]]
        to_cache = to_cache[lengths[to_cache] < 16]
        self._known.insert(low[to_cache], high[to_cache], values[to_cache])

        sizes = values & (2**32 - 1)
        ids = self._known.ids.take(concat_ranges(values >> 32, sizes)).astype(ID_DTYPE)
        return ids, sizes_to_offsets(sizes)[np.searchsorted(boundaries, texts.offsets)]


class DocumentEncoder:
    """Encode whole texts as token ids, appending ``end_id`` but no other special tokens.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        parsed = json.loads(definition)
        self.end_id = end_id
        self.largest_id = max(end_id, _max_token_id(parsed))
        self._by_word = _encodes_words_independently(parsed)
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, strings: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, token ids and per-text offsets for each block of texts."""
        # Python workers reuse broadcast values across tasks, so the word cache is reused too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(
                state["definition"], self._by_word, self.largest_id
            )
        for rows, texts in iter_text_blocks(strings, _BLOCK_BYTES):
            ids, offsets = state["encoder"].encode(texts)
            yield rows, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )
