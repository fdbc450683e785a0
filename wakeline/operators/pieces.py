"""Split long groups into consecutive chunks that each fit in one task.

Boundaries are sampled from the data, so a stuck clock or a gap in the sequence cannot produce an
oversized chunk, as fixed time buckets would. Chunk size grows with the table, which bounds the
number of chunks and therefore the size of every per-chunk broadcast table.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.operators.skew import MAX_LARGE_GROUPS, broadcast_limit
from wakeline.session import get_shuffle_partitions
from wakeline.sources.scratch import materialize

CHUNK_COLUMN = "_piece"

# The group limit is divided into this many chunks, so each task gets several and load is balanced.
CHUNKS_PER_LIMIT = 8
SAMPLES_PER_CHUNK = 32

# Twice the chunk count implied by the group limit, to allow for sampling error.
MAX_CHUNKS = 2 * CHUNKS_PER_LIMIT * MAX_LARGE_GROUPS

# Conservative size estimate for a value in a per-chunk table, e.g. a file name or numeric struct.
_BYTES_PER_VALUE = 64

# Maximum number of long groups listed in a pushed-down scan filter.
_MAX_SKIPPED_GROUPS = 32


def share(per_piece: DataFrame) -> DataFrame:
    """Eagerly compute a table with at most one row per chunk, adding a broadcast hint if small.

    Collects no more rows than could be broadcast. Larger tables are materialized for a shuffle join.
    """
    spark = per_piece.sparkSession
    max_bytes = broadcast_limit(spark)
    if max_rows := max_bytes // (_BYTES_PER_VALUE * len(per_piece.columns)):
        arrow_table = per_piece.limit(max_rows).toArrow()
        if arrow_table.num_rows < max_rows and arrow_table.nbytes <= max_bytes:
            return F.broadcast(spark.createDataFrame(arrow_table, per_piece.schema))
    return materialize(per_piece)


def _rows_per_chunk(limit: int) -> int:
    return max(limit // CHUNKS_PER_LIMIT, 1)


def sample_stride(limit: int) -> int:
    """Return N for 1-in-N sampling. N is a power of two, so finer samples contain coarser ones."""
    return 2 ** (max(_rows_per_chunk(limit) // SAMPLES_PER_CHUNK, 1).bit_length() - 1)


def sample_places(rows: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """Hash-sample the key and order columns, densely enough for ``limit`` or any larger limit."""
    return rows.select(*columns).where(F.xxhash64(*columns) % sample_stride(limit) == 0)


def task_count_for_chunks(spark: SparkSession, n_pieces: int) -> int:
    """Return a task count for ``n_pieces`` chunks that uses all cores without overloading tasks."""
    target_tasks = max(
        math.ceil(n_pieces / CHUNKS_PER_LIMIT), spark.sparkContext.defaultParallelism
    )
    return max(min(target_tasks, n_pieces, get_shuffle_partitions(spark)), 1)


def repartition_by_chunk(
    long: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Assign chunks to partitions round-robin; hashing so few keys would leave some tasks idle."""
    return long.repartitionById(
        num_partitions or get_shuffle_partitions(long.sparkSession), F.col(CHUNK_COLUMN)
    )


@dataclass(frozen=True)
class ChunkBoundaries:
    """The groups that exceed a row limit, each with the sorted upper bounds of its chunks.

    Falsy if no group exceeds the limit.
    """

    keys: list[str]
    order: Sequence[str]
    table: DataFrame
    fetched: pa.Table

    @classmethod
    def sample(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
    ) -> ChunkBoundaries:
        """Choose chunk boundaries from a hash sample of the rows. Only the sample is shuffled."""
        chunk_size = _rows_per_chunk(limit)
        stride = sample_stride(limit)
        group_window = Window.partitionBy(*keys)
        boundaries_df = (
            sample_places(rows, [*keys, *order], limit)
            .select(
                *keys,
                F.struct(*order).alias("place"),
                F.row_number().over(group_window.orderBy(*order)).alias("number"),
                (F.count("*").over(group_window) * stride).alias("group_rows"),
            )
            .where(f"group_rows > {limit} AND number % {chunk_size // stride} = 0")
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("place")).alias("_cuts"))
        )
        arrow_table = boundaries_df.limit(MAX_CHUNKS + 1).toArrow()
        if arrow_table.num_rows > MAX_CHUNKS:
            raise ValueError(
                "Too many pieces: the order columns must be unique within each group."
            )
        local_df = rows.sparkSession.createDataFrame(arrow_table, boundaries_df.schema)
        return cls(list(keys), order, F.broadcast(local_df), arrow_table)

    def __bool__(self) -> bool:
        return self.fetched.num_rows > 0

    @property
    def groups(self) -> DataFrame:
        """The keys of the long groups, with a broadcast hint."""
        return self.table.select(*self.keys)

    def rows_of_groups(self, rows: DataFrame) -> DataFrame:
        """Return the rows of the long groups. Key range filters enable data skipping in the scan."""
        for key in self.keys:
            key_range = pc.min_max(self.fetched[key]).as_py()
            rows = rows.where(F.col(key).between(key_range["min"], key_range["max"]))
        return rows.join(self.groups, self.keys, "left_semi")

    def other_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows of the short groups. The scan can skip data holding only the longest groups."""
        indices_by_size = pc.array_sort_indices(
            pc.list_value_length(self.fetched["_cuts"]), "descending"
        )
        longest_groups = self.fetched.select(self.keys).take(
            indices_by_size[:_MAX_SKIPPED_GROUPS]
        )
        for group in longest_groups.to_pylist():
            key_mismatches = (F.col(key) != value for key, value in group.items())
            rows = rows.where(reduce(operator.or_, key_mismatches))
        return rows.join(self.groups, self.keys, "left_anti")

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        """Assign each row a chunk ID by binary search over its group's boundaries.

        Each group's IDs start at a hashed offset, so partitioning by ID spreads chunks across tasks.
        """
        max_boundaries = (
            pc.max(pc.list_value_length(self.fetched["_cuts"])).as_py() or 0
        )
        rows = rows.join(self.table, self.keys, "left")
        rows = rows.withColumns(
            {"_place": F.struct(*self.order), CHUNK_COLUMN: F.lit(0)}
        )
        for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
            is_past_boundary = f"get(_cuts, {CHUNK_COLUMN} + {step - 1}) < _place"
            rows = rows.withColumn(
                CHUNK_COLUMN,
                F.expr(f"{CHUNK_COLUMN} + if({is_past_boundary}, {step}, 0)"),
            )
        # The chunk ID must be non-nullable, or joins on it would push down a copy of the search.
        offset = F.shiftrightunsigned(F.hash(*self.keys), 2)
        return rows.withColumn(CHUNK_COLUMN, offset + F.col(CHUNK_COLUMN)).drop(
            "_cuts", "_place"
        )
