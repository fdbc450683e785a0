"""Shared helpers for conversation operators, whose input columns are conv_id, turn, role and text."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import limit_arrow_batch_size, text_or_empty

# Sort order of the rows within a conversation. Null turns sort first.
TURN_ORDER = ("turn", "role", "text")

EMPTY_SHA256 = hashlib.sha256().hexdigest()

_DIGESTS_PER_BATCH = 10_000


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select and cast the input columns, dropping rows with a null ``conv_id``.

    A null role or text becomes an empty string.
    """
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )


def concat_sha256(parts: DataFrame, keys: Sequence[str], separator: str) -> DataFrame:
    """Group by integer ``keys`` and compute the ``sha256`` of ``text`` joined in ``part`` order.

    SHA-256 cannot be parallelized, so each group is streamed through a single task. The task holds
    one batch in memory at a time, regardless of the group size.
    """
    limit_arrow_batch_size(parts.sparkSession)

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(*(column.to_pylist() for column in batch.columns))

    def hash_group(rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(rows)[-1])
        for row in rows:
            hasher.update(separator.encode())
            hasher.update(row[-1])
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            chain.from_iterable(map(iter_rows, batches)), lambda row: row[:-1]
        )
        for chunk in batched(
            ((*key, hash_group(rows)) for key, rows in groups), _DIGESTS_PER_BATCH
        ):
            yield pa.record_batch(list(map(pa.array, zip(*chunk))), [*keys, "sha256"])

    return (
        parts.repartition(*keys)
        .sortWithinPartitions(*keys, "part")
        .select(*keys, F.col("text").cast("binary"))
        .mapInArrow(
            hash_partition,
            ", ".join([*(f"{key} long" for key in keys), "sha256 string"]),
        )
    )
