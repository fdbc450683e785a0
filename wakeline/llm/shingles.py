"""Build word shingle sets and find the shingles that each document shares with others.

A shingle is a 64-bit hash of consecutive words. To count shingles, postings are partitioned into
*cells* of bounded size, first by shingle and then by document. All postings from one text block to
one cell are shuffled as a single packed row, which amortizes the per-row overhead. A large corpus
has more cells than a block has postings, so it uses a two-stage shuffle: packed rows first go to
*regions* (ranges of cells), where the postings of many blocks are merged and repacked by cell.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    to_binary_array,
    hash_windows,
    to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    is_run_start,
    segment_sums,
    iter_text_blocks,
)
from wakeline.session import get_shuffle_partitions

# A counted shingle stores ceil(4 * log2(frequency)) from this bit upwards and its id in the lower
# bits, so counted shingles sort from rare to frequent.
FREQUENCY_SHIFT = 55

_POSTINGS_PER_CELL = 2**19
_POSTING_BLOCK_BYTES = 2 * 2**20
# Above this cell count, a block would have too few postings per cell to pack efficiently.
_MAX_DIRECT_CELLS = 2**15
# Number of high bytes that identify a shingle within a cell. The cell id stands in for the rest.
_SHINGLE_ID_BYTES = 6
# Sample one in 2^12 postings to detect hot shingles that would skew a cell.
_PROBE_BITS = 12
_MAX_HOT_SHINGLES = 2**20

Batches = Iterator[pa.RecordBatch]

_PACKED_POSTINGS_SCHEMA = "cell int, keys binary, shingles binary"


def shingle_sets(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles and their offsets. Short texts get one shingle."""
    words = texts.lowered().words()
    n_words = np.diff(words.offsets)
    padded_offsets = sizes_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = hash_windows(padded, width)[concat_ranges(padded_offsets[:-1], counts)]

    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], sizes_to_offsets(segment_sums(is_first, offsets))


def _summarise_batches(batches: Batches, width: int) -> Batches:
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"]):
            shingles, offsets = shingle_sets(texts, width)
            salts = np.repeat(
                mix64(batch["key"][rows].to_numpy().view("u8")), np.diff(offsets)
            )
            is_sampled = (shingles + salts) >> np.uint64(64 - _PROBE_BITS) == 0
            sample_offsets = sizes_to_offsets(segment_sums(is_sampled, offsets))
            digests = (
                xxhash.xxh3_128_digest(shingles[a:b])
                for a, b in pairwise(offsets.tolist())
            )
            columns = {
                "key": batch["key"][rows],
                "doc_id": batch["doc_id"][rows],
                "size": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "probes": to_list_array(
                    shingles[is_sampled].view("i8"), sample_offsets
                ),
            }
            yield pa.record_batch(columns)


def summarise_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the shingle set ``size``, ``digest`` and sample (``probes``) per (key, doc_id, text)."""
    schema = "key long, doc_id long, size long, digest binary, probes array<long>"
    return texts.mapInArrow(partial(_summarise_batches, width=width), schema)


@dataclass(frozen=True)
class Cells:
    """Partitioning plan for postings. The sorted ``hot`` shingles are salted across all cells."""

    count: int
    hot: np.ndarray
    hot_frequencies: np.ndarray

    @classmethod
    def plan(cls, summaries: DataFrame) -> "Cells":
        """Choose the cell count for the corpus and collect a bounded number of hot shingles."""
        n_postings = summaries.agg(F.sum("size")).first()[0] or 0
        cores = summaries.sparkSession.sparkContext.defaultParallelism
        # A prime cell count distributes keys evenly even if they are multiples of a common stride.
        candidates = count(max(n_postings // _POSTINGS_PER_CELL, 2 * cores))
        n_cells = next(
            n for n in candidates if all(n % d for d in range(2, math.isqrt(n) + 1))
        )
        hot = (
            summaries.select(F.explode("probes").alias("shingle"))
            .groupBy("shingle")
            .agg((F.count("*") * 2**_PROBE_BITS).alias("frequency"))
            .where(F.col("frequency") > _POSTINGS_PER_CELL // 8)
            .orderBy(F.desc("frequency"), "shingle")
            .limit(_MAX_HOT_SHINGLES)
            .toArrow()
        )
        shingles = hot["shingle"].to_numpy().view("u8")
        order = np.argsort(shingles)
        return cls(n_cells, shingles[order], hot["frequency"].to_numpy()[order])

    @property
    def per_region(self) -> int:
        """The number of consecutive cells grouped together in the first shuffle stage."""
        return 1 if self.count <= _MAX_DIRECT_CELLS else math.isqrt(self.count)

    @property
    def parcel_columns(self) -> str:
        """The schema of the packed rows returned by ``parcels``."""
        return (
            _PACKED_POSTINGS_SCHEMA
            if self.per_region == 1
            else f"{_PACKED_POSTINGS_SCHEMA}, cells binary"
        )

    def parcels(
        self, cell: np.ndarray, keys: np.ndarray, shingles: np.ndarray
    ) -> pa.RecordBatch:
        """Pack postings into one row per non-empty cell or region."""
        routing_fields = (
            {} if self.per_region == 1 else {"cells": cell.astype(np.int32)}
        )
        return _pack_by_cell(
            cell // self.per_region, keys=keys, shingles=shingles, **routing_fields
        )

    def deliver(self, packed: DataFrame) -> GroupedData:
        """Shuffle packed postings and group them by cell. A region may be split across tasks."""
        if self.per_region > 1:
            n_partitions = get_shuffle_partitions(packed.sparkSession)
            salt = F.pmod(
                F.xxhash64("keys"),
                math.ceil(4 * n_partitions * self.per_region / self.count),
            )
            by_region = packed.repartition("cell", salt).sortWithinPartitions("cell")
            packed = by_region.mapInArrow(
                _merge_packed_postings, _PACKED_POSTINGS_SCHEMA
            )
        return _group_by_cell(packed)


def _pack_by_cell(cell: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        cell.astype(np.min_scalar_type(cell.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(cell[order]))
    offsets = np.append(starts, len(cell))
    packed = {
        name: to_binary_array(arr.take(order, axis=0), offsets)
        for name, arr in fields.items()
    }
    return pa.record_batch({"cell": cell[order[starts]].astype(np.int32), **packed})


def _unpack_column(packed: pa.Table, column: str) -> np.ndarray:
    chunks = (TextBuffer.of(chunk).data for chunk in packed[column].chunks)
    return np.concatenate([np.zeros(0, np.uint8), *chunks])


def _merge_packed_postings(batches: Batches) -> Batches:
    for packed in map(pa.table, batches):
        keys = _unpack_column(packed, "keys").view(np.int64)
        shingles = _unpack_column(packed, "shingles").reshape(len(keys), -1)
        yield _pack_by_cell(
            _unpack_column(packed, "cells").view(np.int32), keys=keys, shingles=shingles
        )


def _emit_postings(batches: Batches, width: int, cells: Cells) -> Batches:
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"], _POSTING_BLOCK_BYTES):
            shingles, offsets = shingle_sets(texts, width)
            keys = np.repeat(batch["key"][rows].to_numpy(), np.diff(offsets))
            cell = shingles % np.uint64(cells.count)
            # The lowest ids are reserved for hot shingles, which have the same id in every cell.
            local_ids = (shingles >> np.uint64(64 - 8 * _SHINGLE_ID_BYTES)).clip(
                min=len(cells.hot)
            )
            if len(cells.hot):
                hot_idx = np.searchsorted(cells.hot, shingles) % len(cells.hot)
                is_hot = cells.hot[hot_idx] == shingles
                local_ids[is_hot] = hot_idx[is_hot]
                cell[is_hot] = (
                    keys[is_hot].view("u8") * GOLDEN_GAMMA % np.uint64(cells.count)
                )
            id_bytes = (
                local_ids.astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, :_SHINGLE_ID_BYTES]
            )
            yield cells.parcels(cell, keys, id_bytes)


def _count_cell_shingles(cell: int, packed: pa.Table, cells: Cells) -> pa.Table:
    """Count a cell's shingles and repack those with multiple postings by document key."""
    keys = _unpack_column(packed, "keys").view(np.int64)
    id_bytes = np.zeros((len(keys), 8), np.uint8)
    id_bytes[:, :_SHINGLE_ID_BYTES] = _unpack_column(packed, "shingles").reshape(
        -1, _SHINGLE_ID_BYTES
    )
    local_ids, inverse, frequency = np.unique(
        id_bytes.view("<i8")[:, 0], return_inverse=True, return_counts=True
    )
    global_ids = len(cells.hot) + np.cumsum(frequency > 1) * cells.count + cell
    is_hot = local_ids < len(cells.hot)
    global_ids[is_hot], frequency[is_hot] = (
        local_ids[is_hot],
        cells.hot_frequencies[local_ids[is_hot]],
    )
    counted = (
        np.ceil(4 * np.log2(frequency)).astype(np.int64) << FREQUENCY_SHIFT | global_ids
    )

    is_shared = frequency[inverse] > 1
    keys = keys[is_shared]
    return pa.table(
        cells.parcels(keys % cells.count, keys, counted[inverse[is_shared]])
    )


def _group_by_cell(rows: DataFrame) -> GroupedData:
    """Group by cell, assigning cells to partitions round-robin; hashing so few would cause skew."""
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "cell"
    ).groupBy("cell")


def with_shared_shingles(
    texts: DataFrame,
    targets: DataFrame,
    width: int,
    cells: Cells,
    process_group: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    result_schema: str,
) -> DataFrame:
    """Count the shingles of all ``texts`` and apply ``process_group`` to groups of ``targets`` rows.

    The callback also receives, for each row's ``key``, the counted shingles shared with at least
    one other text, sorted from rare to frequent.
    """

    def count_cell(cell: tuple, packed: pa.Table) -> pa.Table:
        return _count_cell_shingles(cell[0].as_py(), packed, cells)

    def process_cell(rows: pa.Table, packed: pa.Table) -> pa.Table:
        keys, shingles = (
            _unpack_column(packed, name).view(np.int64) for name in ("keys", "shingles")
        )
        order = np.argsort(keys, kind="stable")
        keys, shingles, row_keys = keys[order], shingles[order], rows["key"].to_numpy()
        bounds = zip(
            np.searchsorted(keys, row_keys), np.searchsorted(keys, row_keys, "right")
        )
        sorted_shingles = (np.sort(shingles[start:end]) for start, end in bounds)
        return process_group(
            rows.drop_columns("cell"),
            [arr[is_run_start(arr)] for arr in sorted_shingles],
        )

    postings = texts.mapInArrow(
        partial(_emit_postings, width=width, cells=cells), cells.parcel_columns
    )
    shared = cells.deliver(postings).applyInArrow(count_cell, cells.parcel_columns)
    with_cell = targets.withColumn(
        "cell", F.pmod("key", F.lit(cells.count)).cast("int")
    )
    return (
        _group_by_cell(with_cell)
        .cogroup(cells.deliver(shared))
        .applyInArrow(process_cell, result_schema)
    )
