"""Pack documents into fixed-length training sequences with little padding and few splits.

``split_into_chunks`` splits only documents longer than a sequence. ``assign_chunks_to_sequences``
builds a histogram of chunk lengths, solves a cutting-stock problem on it, and assigns chunks by
rank to the slots of the chosen patterns. ``assemble_sequences`` concatenates the token ids.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wakeline.llm.cutting_stock import Pattern, plan_bins
from wakeline.llm.frames import store, limit_arrow_batch_size, text_or_empty
from wakeline.llm.tokenization import ID_DTYPE, DocumentEncoder
from wakeline.session import get_shuffle_partitions
from wakeline.sources.sinks import create_small_df

SEQUENCE_LENGTH = 2048

_SHARDS_PER_TASK = 4

Batches = Iterator[pa.RecordBatch]


def _split_batches(
    batches: Batches, encoder: DocumentEncoder, sequence_length: int
) -> Batches:
    for batch in batches:
        for rows, token_ids, offsets in encoder.encode(batch["text"]):
            doc_tokens = np.diff(offsets)
            n_chunks = -(-doc_tokens // sequence_length)
            doc_indices = offsets_to_segment_ids(sizes_to_offsets(n_chunks))
            starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * sequence_length
            chunk_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
            columns = {
                "doc_id": batch["doc_id"][rows].take(doc_indices),
                "start": starts,
                "length": np.diff(chunk_offsets),
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(token_ids, chunk_offsets),
            }
            yield pa.record_batch(columns)


def split_into_chunks(
    docs: DataFrame, encoder: DocumentEncoder, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each row and split it into full-length chunks plus any shorter remainder.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``. A null or empty text yields one chunk containing only the
    end-of-document token. Duplicate rows and rows with a null id are chunked like any other.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        partial(_split_batches, encoder=encoder, sequence_length=sequence_length),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _expand_packing_plan(plan: Counter[Pattern]) -> Iterator[dict[str, int]]:
    """Yield the range of chunk ranks of each size assigned to each pattern's sequences."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items()):
        for size, per_sequence in Counter(pattern).items():
            end_rank = next_rank[size] + per_sequence * n_sequences
            yield {
                "size": size,
                "first_rank": next_rank[size],
                "end_rank": end_rank,
                "first_sequence": first_sequence,
                "per_sequence": per_sequence,
            }
            next_rank[size] = end_rank
        first_sequence += n_sequences


def _rank_within_size(sized_df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the chunks of each size from 0, sharding frequent sizes to avoid a skewed sort.

    There is one shard per size plus a few per task, which bounds the broadcast offsets table.
    """
    n_shards = _SHARDS_PER_TASK * get_shuffle_partitions(sized_df.sparkSession)
    rows_per_shard = sum(histogram.values()) // n_shards + 1
    sizes = range(max(histogram, default=0) + 1)
    shards_per_size = F.lit(
        np.array([histogram.get(size, 0) // rows_per_shard + 1 for size in sizes])
    )
    sharded_df = sized_df.withColumn(
        "shard", F.pmod("draw", shards_per_size[F.col("size").cast("int")])
    )

    next_rank, shard_offsets = Counter(), []
    for size, shard, count in sorted(
        sharded_df.groupBy("size", "shard").count().collect()
    ):
        shard_offsets.append({"size": size, "shard": shard, "before": next_rank[size]})
        next_rank[size] += count
    offsets_df = create_small_df(
        sized_df.sparkSession, shard_offsets, "size long, shard long, before long"
    )
    shard_window = Window.partitionBy("size", "shard").orderBy("draw")
    return sharded_df.join(F.broadcast(offsets_df), ["size", "shard"]).withColumn(
        "rank", F.col("before") + F.row_number().over(shard_window) - 1
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    max_length_buckets: int = 512,
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and the ``offset`` within it to rows with a ``length``.

    Existing columns with those names are replaced. The plan rounds lengths up into at most
    ``max_length_buckets`` sizes, which costs 1.5 padding tokens per chunk on average with the
    defaults; chunks within a sequence are still contiguous. Chunks of equal size are ranked by a
    hash of their columns, so the result is deterministic for a given number of shuffle partitions.
    """
    spark = chunks_df.sparkSession
    capacity = min(max_length_buckets, sequence_length)
    size = F.expr(
        f"(length * {capacity} + {sequence_length - 1}) DIV {sequence_length}"
    )
    chunk = F.struct("*")
    sized_df = store(
        chunks_df.drop("sequence_id", "offset").select(
            chunk.alias("piece"), size.alias("size"), F.xxhash64(chunk).alias("draw")
        )
    )

    valid_size = F.when(F.col("size").between(1, capacity), F.col("size"))
    histogram = dict(sized_df.groupBy(valid_size).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {sequence_length}.")
    # The plan has only a few patterns per size, regardless of the number of chunks.
    plan_df = create_small_df(
        spark,
        _expand_packing_plan(plan_bins(histogram, capacity)),
        "size long, first_rank long, end_rank long, first_sequence long, per_sequence long",
    )

    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return (
        _rank_within_size(sized_df, histogram)
        .join(F.broadcast(plan_df), "size")
        .where("first_rank <= rank AND rank < end_rank")
        .withColumn("sequence_id", sequence_id)
        .withColumn(
            "offset",
            F.sum("piece.length").over(sequence_window) - F.col("piece.length"),
        )
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    assigned_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its padded ``ids`` and unpadded length ``n_tokens``.

    ``doc_ids``, ``starts`` and ``lengths`` describe its chunks in order, for attention masks.
    """
    chunk = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(chunk)).alias("pieces"),
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array(pad_id, ID_DTYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.start").alias("starts"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(token_ids, sequence_length * ID_DTYPE.itemsize, padding).alias("ids"),
    )


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    pad_id: int = 0,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize and pack documents so that every token ends up in exactly one sequence."""
    assigned_df = assign_chunks_to_sequences(
        split_into_chunks(docs, encoder, sequence_length), sequence_length
    )
    return assemble_sequences(assigned_df, pad_id, sequence_length)
