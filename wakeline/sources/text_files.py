"""Read directories of text files as DataFrames, with one row per file or per numbered line.

The file listing is itself a DataFrame, so file names are never collected to the driver, and filters
or joins on it determine which files are opened. Files are read in fixed-size blocks, so large files
are split across tasks and each line's block and position are deterministic across task retries.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.values import alias_columns
from wakeline.operators.skew import fits_broadcast
from wakeline.session import get_shuffle_partitions
from wakeline.sources.folders import is_folder, resolve_path
from wakeline.sources.scratch import materialize
from wakeline.sources.task_files import (
    block_lines,
    stat_file,
    first_text_line,
    iter_folder_entries,
    is_local_path,
    resolve_file_system,
)

BLOCK_BYTES = 8 * 2**20
BYTES_PER_TASK = 128 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 2**19
# Cap on tasks per core due to file-open cost: tasks are already balanced and each adds overhead.
FILE_OPEN_TASK_WAVES = 2
MAX_READ_ATTEMPTS = 3

# Combine small blocks into Arrow batches of this size: per-batch overhead dominates for small files.
BATCH_BYTES = 2**20

UNREADABLE_SCHEMA = "file_name string, error string"

# A DataFrame of lines, or the path to a directory of text files.
LineSource = DataFrame | str

# Must map each ``line``, including nulls, to exactly one row and preserve the other columns.
LineParser = Callable[[DataFrame], DataFrame]

RecordBatches = Iterator[pa.RecordBatch]

_LISTING_SCHEMA = "file_name string, uploaded_at timestamp_ntz, n_bytes bigint"
_BLOCK_COLUMNS = ["file_name", "n_bytes", "start", "end"]
_BLOCK_LINES_SCHEMA = (
    "file_name string, _block bigint, _error string, line_no bigint, line binary"
)
_HEADERS_SCHEMA = (
    "file_name string, n_bytes bigint, line_no bigint, line binary, error string"
)


def _to_listing_batch(entries: Iterable[FileInfo]) -> pa.RecordBatch:
    files = [entry for entry in entries if entry.type != FileType.Directory]
    columns = {
        "file_name": pa.array([file.base_name for file in files], pa.string()),
        "uploaded_at": pa.array([file.mtime for file in files], pa.timestamp("us")),
        "n_bytes": pa.array([file.size for file in files], pa.int64()),
    }
    return pa.record_batch(columns)


def _list_matching_files(_: RecordBatches, folder: str, pattern: str) -> RecordBatches:
    for page in iter_folder_entries(folder):
        yield _to_listing_batch(
            entry for entry in page if fnmatchcase(entry.base_name, pattern)
        )


def _stat_files(batches: RecordBatches, folder: str) -> RecordBatches:
    file_system, path = resolve_file_system(folder)
    for batch in batches:
        names = batch["file_name"].to_pylist()
        yield _to_listing_batch(
            stat_file(file_system, f"{path}/{name}") for name in names
        )


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return a materialized listing of ``file_name``, ``uploaded_at`` (mtime, UTC) and ``n_bytes``.

    No files are opened. Directory listing is sequential, so it runs in a single task. For a mounted
    directory, the slow per-file stat calls are distributed across many tasks.
    """
    if not is_folder(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    folder = resolve_path(spark, folder)
    list_fn = partial(_list_matching_files, folder=folder, pattern=pattern)
    listing = spark.range(1, numPartitions=1).mapInArrow(list_fn, _LISTING_SCHEMA)
    if is_local_path(folder):
        names_df = listing.select("file_name").repartition(
            get_shuffle_partitions(spark), "file_name"
        )
        listing = names_df.mapInArrow(
            partial(_stat_files, folder=folder), _LISTING_SCHEMA
        )
    return materialize(listing)


def _read_with_retries[T](
    file_system: FileSystem,
    path: str,
    n_bytes: int,
    read_fn: Callable[[pa.NativeFile], T],
) -> tuple[T | None, str | None]:
    """Apply ``read_fn`` to a file with retries. Return ``(result, None)`` or ``(None, last_error)``."""
    for _ in range(MAX_READ_ATTEMPTS):
        try:
            with file_system.open_input_file(path) as file:
                if file.size() != n_bytes:
                    return (
                        None,
                        f"It has {file.size()} bytes but was listed with {n_bytes}.",
                    )
                return read_fn(file), None
        except OSError as error:
            last_error = f"{type(error).__name__}: {error}"
    return None, last_error


def _batch_blocks_by_size(batches: RecordBatches) -> RecordBatches:
    """Split batches of blocks into slices, ending each once its total size reaches ``BATCH_BYTES``."""
    for blocks in batches:
        start = n_bytes = 0
        for stop, block_size in enumerate(
            np.subtract(blocks["end"], blocks["start"]).tolist(), 1
        ):
            n_bytes += block_size
            if n_bytes >= BATCH_BYTES or stop == len(blocks):
                yield blocks[start:stop]
                start, n_bytes = stop, 0


def _read_blocks(batches: RecordBatches, folder: str) -> RecordBatches:
    file_system, path = resolve_file_system(folder)

    def read_block(
        name: str, n_bytes: int, start: int, end: int
    ) -> tuple[list, str | None]:
        read_fn = partial(block_lines, start=start, end=end)
        lines, error = _read_with_retries(
            file_system, f"{path}/{name}", n_bytes, read_fn
        )
        return [None] if error else lines, error

    for blocks in _batch_blocks_by_size(batches):
        lines, errors = zip(
            *map(read_block, *blocks.select(_BLOCK_COLUMNS).to_pydict().values())
        )
        line_counts = np.array(list(map(len, lines)))
        block_indices = np.arange(len(blocks)).repeat(line_counts)
        columns = {
            "file_name": blocks["file_name"].take(block_indices),
            "_block": blocks["start"].take(block_indices),
            "_error": pa.array(errors, pa.string()).take(block_indices),
            "line_no": np.arange(len(block_indices))
            - (line_counts.cumsum() - line_counts)[block_indices]
            + 1,
            "line": pa.array(list(chain.from_iterable(lines)), pa.binary()),
        }
        passthrough_cols = blocks.drop_columns(_BLOCK_COLUMNS).column_names
        yield pa.record_batch(
            columns
            | {name: blocks[name].take(block_indices) for name in passthrough_cols}
        )


def _read_headers(batches: RecordBatches, folder: str) -> RecordBatches:
    file_system, path = resolve_file_system(folder)
    arrow_types = (pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string())
    for batch in batches:
        for name, n_bytes in zip(*batch.to_pydict().values()):
            header, error = _read_with_retries(
                file_system, f"{path}/{name}", n_bytes, first_text_line
            )
            values = (name, n_bytes, *(header or (None, None)), error)
            columns = [
                pa.array([value], arrow_type)
                for value, arrow_type in zip(values, arrow_types)
            ]
            yield pa.record_batch(
                columns, [*batch.column_names, "line_no", "line", "error"]
            )


def _select_file_sizes(
    listing: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    return listing.select(
        "file_name", F.zeroifnull("n_bytes").alias("n_bytes"), *passthrough_cols
    )


def _repartition_reads(
    reads_df: DataFrame, n_files: int, n_bytes: int = 0
) -> DataFrame:
    """Repartition reads evenly, choosing the task count from the file count and total size."""
    num_cores = reads_df.sparkSession.sparkContext.defaultParallelism
    open_cost_tasks = min(
        n_files * OPEN_COST_BYTES // BYTES_PER_TASK, FILE_OPEN_TASK_WAVES * num_cores
    )
    return reads_df.repartition(
        max(math.ceil(n_bytes / BYTES_PER_TASK), open_cost_tasks, num_cores)
    )


def _blocks(files_df: DataFrame) -> DataFrame:
    """Split files into byte ranges of at most ``BLOCK_BYTES``, with one row per block."""
    totals = files_df.agg(F.count("*"), F.zeroifnull(F.sum("n_bytes"))).first()
    start_offset = F.expr(
        f"explode(sequence(0L, greatest(n_bytes - 1, 0), {BLOCK_BYTES}))"
    )
    end_offset = F.least(F.col("start") + BLOCK_BYTES, "n_bytes")
    return _repartition_reads(
        files_df.withColumn("start", start_offset).withColumn("end", end_offset),
        *totals,
    )


def read_headers(folder: str, listing: DataFrame) -> DataFrame:
    """Return each listed file's ``n_bytes`` and its first non-blank ``line`` with its ``line_no``.

    Only the start of each file is read. ``line_no`` and ``line`` are null if the file is blank or
    unreadable; in the latter case ``error`` is set. The result is lazy, so callers only need to
    materialize what they parse from it.
    """
    read_fn = partial(_read_headers, folder=resolve_path(listing.sparkSession, folder))
    headers_df = _repartition_reads(
        _select_file_sizes(listing), listing.count()
    ).mapInArrow(read_fn, _HEADERS_SCHEMA)
    return headers_df.withColumn("line", F.col("line").cast("string"))


@dataclass(frozen=True)
class Scan:
    """Scan result: the parsed ``rows`` of fully read files and each ``unreadable`` file's ``error``."""

    rows: DataFrame
    unreadable: DataFrame


def scan_files(
    folder: str,
    listing: DataFrame,
    parser: LineParser,
    passthrough_cols: Sequence[str] = (),
) -> Scan:
    """Read the files in ``listing`` (rows of ``list_files``) and materialize only the parser output.

    The parser sees a block-relative ``line_no``. Line counts from the file's preceding blocks are
    added afterwards to give a 1-based line number within the file. A file that is missing, has
    changed size or is unreadable produces no rows and does not fail the scan. The listing's
    ``passthrough_cols`` are passed to the parser with every line of the corresponding file.
    """
    read_fn = partial(_read_blocks, folder=resolve_path(listing.sparkSession, folder))
    schema = StructType(
        [
            *StructType.fromDDL(_BLOCK_LINES_SCHEMA),
            *(listing.schema[c] for c in passthrough_cols),
        ]
    )
    lines = _blocks(_select_file_sizes(listing, passthrough_cols)).mapInArrow(
        read_fn, schema
    )
    parsed_df = materialize(
        parser(lines.withColumn("line", F.col("line").cast("string")))
    )

    block_keys = ["file_name", "_block"]
    file_window = Window.partitionBy("file_name")
    line_offset = F.sum("n_lines").over(file_window.orderBy("_block")) - F.col(
        "n_lines"
    )
    # Most files are a single block with no read error, so they need no correction.
    corrections_df = materialize(
        parsed_df.groupBy(*block_keys)
        .agg(*alias_columns(n_lines=F.count("*"), _error=F.min("_error")))
        .select(
            *block_keys,
            *alias_columns(
                _shift=line_offset, _failure=F.min("_error").over(file_window)
            ),
        )
        .where("_shift > 0 OR _failure IS NOT NULL")
    )
    can_broadcast = fits_broadcast(corrections_df)
    result_df = (
        parsed_df.join(
            F.broadcast(corrections_df) if can_broadcast else corrections_df,
            block_keys,
            "left",
        )
        .where("_failure IS NULL")
        .withColumn("line_no", F.col("line_no") + F.zeroifnull("_shift"))
        .drop("_block", "_error", "_shift", "_failure")
    )
    return Scan(
        result_df,
        corrections_df.selectExpr("file_name", "_failure AS error").dropna().distinct(),
    )


def read_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read every line in a directory as ``file_name``, ``line_no`` (1-based) and ``line``.

    If given, ``listing`` (rows of ``list_files``) selects the files instead of ``pattern``. Raises
    ``OSError`` if any file is unreadable; use ``scan_files`` to skip such files.
    """
    listing = list_files(spark, folder, pattern) if listing is None else listing
    scan = scan_files(folder, listing, lambda lines: lines)
    if failure := scan.unreadable.first():
        raise OSError(f"Cannot read {failure.file_name}. {failure.error}")
    return scan.rows
