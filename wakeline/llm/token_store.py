"""Store a corpus as compressed token ids, with single-seek random access to any document.

Each document is a separate Zstandard frame. Short frames compress poorly on their own, so all
frames share one dictionary trained on serialized id arrays. A store is a directory containing:

- ``shards/*.bin``: the SHA-256 of the dictionary, then frames in ascending order of ``doc_id``;
- ``index``: a Parquet table with each document's shard, byte range and token offset;
- ``shard_starts``: a Parquet table with the number of tokens before each shard;
- ``manifest``: one Parquet row with the dictionary, its hash and the byte width of an id.

Every task attempt writes to a unique shard name, and only shards referenced by the committed index
belong to the store, so a lost executor leaves at most an orphaned file. Tasks access shards
through Arrow's file systems: a mounted directory, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    is_run_start,
    slice_by_size,
)
from wakeline.llm.frames import (
    broadcast_if_small,
    limit_arrow_batch_size,
    text_or_empty,
)
from wakeline.llm.tokenization import ID_DTYPE, DocumentEncoder
from wakeline.sources.folders import hadoop_path, qualify_path
from wakeline.sources.sinks import create_small_df
from wakeline.sources.task_files import resolve_file_system

# Maximum size of an id array slice used for dictionary training, which bounds the sample size.
SLICE_BYTES = 2048
# Zstandard needs at least a few slices to train a dictionary.
MIN_SAMPLE_BYTES = 8 * SLICE_BYTES

_MAX_IDS_PER_READ = 2**20
_INDEX_SCHEMA = "doc_id long, shard string, offset long, size long, start_in_shard long, n_tokens long"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Codec:
    """Frame encoding settings: the shared dictionary and the byte width of little-endian ids."""

    dictionary: bytes
    id_bytes: int

    @property
    def fingerprint(self) -> bytes:
        """The SHA-256 of the dictionary."""
        return hashlib.sha256(self.dictionary).digest()

    @property
    def id_type(self) -> str:
        """The NumPy dtype of a serialized id."""
        return f"<u{self.id_bytes}"

    def shared_dictionary(self) -> zstandard.ZstdCompressionDict | None:
        """Return the dictionary as a ``ZstdCompressionDict``, or None if it is empty."""
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def _slice_token_ids(
    batches: Batches, encoder: DocumentEncoder, codec: Codec
) -> Batches:
    """Split each text's serialized ids into slices, with the slice index in ``place``."""
    ids_per_slice = SLICE_BYTES // codec.id_bytes
    for batch in batches:
        for _, ids, offsets in encoder.encode(batch["text"]):
            counts = -(-np.diff(offsets) // ids_per_slice)
            slice_idx = concat_ranges(0 * counts, counts)
            slice_offsets = np.append(
                np.repeat(offsets[:-1], counts) + slice_idx * ids_per_slice, len(ids)
            )
            serialized = to_binary_array(ids.astype(codec.id_type), slice_offsets)
            yield pa.record_batch({"place": slice_idx, "ids": serialized})


def train_codec(
    docs: DataFrame,
    encoder: DocumentEncoder,
    sample_slices: int = 2048,
    dictionary_bytes: int = 2**16,
) -> Codec:
    """Train the dictionary on at most ``sample_slices`` token id slices from random rows.

    Rows are sampled regardless of length. All first slices are taken before any second slices, and
    so on, so a few long texts fill the sample as well as many short ones. The dictionary is empty
    only if the sample has fewer than ``MIN_SAMPLE_BYTES`` of ids.
    """
    base_codec = Codec(b"", 2 if encoder.largest_id < 2**16 else 4)
    sample = (
        docs.select(text_or_empty().alias("text"))
        .sample(min(1.25 * sample_slices / max(docs.count(), 1), 1.0), seed=0)
        .mapInArrow(
            partial(_slice_token_ids, encoder=encoder, codec=base_codec),
            "place long, ids binary",
        )
        .orderBy("place", F.xxhash64("ids"))
        .limit(sample_slices)
    )
    slices = sample.toArrow()["ids"].to_pylist()
    if sum(map(len, slices)) < MIN_SAMPLE_BYTES:
        return base_codec
    dictionary = zstandard.train_dictionary(dictionary_bytes, slices, k=256, d=6)
    return Codec(dictionary.as_bytes(), base_codec.id_bytes)


def _write_shard(
    batches: Batches, folder: str, encoder: DocumentEncoder, codec: Codec
) -> Batches:
    """Write a partition's documents to one shard and yield their index rows."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    compressor = zstandard.ZstdCompressor(
        dict_data=codec.shared_dictionary(), write_checksum=True
    )
    file_system, path = resolve_file_system(folder)
    name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    ids_written = 0
    with file_system.open_output_stream(f"{path}/{name}") as shard:
        shard.write(codec.fingerprint)
        for batch in chain([first_batch], batches):
            for rows, ids, offsets in encoder.encode(batch["text"]):
                ids = ids.astype(codec.id_type)
                frames = [
                    compressor.compress(ids[a:b]) for a, b in pairwise(offsets.tolist())
                ]
                sizes = np.fromiter(map(len, frames), np.int64)
                entries = {
                    "doc_id": batch["doc_id"][rows],
                    "shard": pa.repeat(name, len(frames)),
                    "offset": shard.tell() + sizes_to_offsets(sizes)[:-1],
                    "size": sizes,
                    "start_in_shard": ids_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                shard.write(b"".join(frames))
                ids_written += len(ids)
                yield pa.record_batch(entries)


def write_token_store(
    docs: DataFrame, folder: str, encoder: DocumentEncoder, codec: Codec | None = None
) -> TokenStore:
    """Tokenize every row and write a new store. Fails if ``folder`` already contains one.

    Documents are sorted by id, nulls last, with ties broken by a hash of the text. Duplicate rows
    are all stored. A null or empty text is stored as just the end-of-document id. Pass the
    ``codec`` of an existing store to reuse its dictionary.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    codec = codec or train_codec(docs, encoder)
    shards_dir = qualify_path(spark, f"{folder}/shards")
    file_system, shards_path = hadoop_path(spark, shards_dir)
    file_system.mkdirs(shards_path)

    # The hash lets range partitioning split a skewed id, and keeps the sampled bounds small.
    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_shard, folder=shards_dir, encoder=encoder, codec=codec),
            _INDEX_SCHEMA,
        )
        .write.parquet(f"{folder}/index")
    )

    # Safe to collect: there is only one shard, and so one total, per task.
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    totals = sorted(index.groupBy("shard").sum("n_tokens").collect())
    starts = accumulate((total for _, total in totals), initial=0)
    records = (
        {"shard": name, "shard_start": start}
        for (name, _), start in zip(totals, starts)
    )
    shard_starts = create_small_df(spark, records, "shard string, shard_start long")
    shard_starts.write.parquet(f"{folder}/shard_starts")

    manifest = {**vars(codec), "dictionary_sha256": codec.fingerprint.hex()}
    schema = "dictionary binary, dictionary_sha256 string, id_bytes int"
    create_small_df(spark, [manifest], schema).write.parquet(f"{folder}/manifest")
    return TokenStore(spark, folder)


def _coalesce_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into size-bounded runs, each served by one contiguous read of a shard."""
    gaps = (
        entries["offset"].to_numpy() - sizes_to_offsets(entries["size"].to_numpy())[:-1]
    )
    shard_codes = entries["shard"].dictionary_encode().indices.to_numpy()
    run_starts = np.flatnonzero(is_run_start(gaps) | is_run_start(shard_codes))
    for start, end in pairwise([*run_starts, len(entries)]):
        run = entries[start:end]
        for rows in slice_by_size(
            sizes_to_offsets(run["n_tokens"].to_numpy()), _MAX_IDS_PER_READ
        ):
            yield run[rows]


def _read_frames(batches: Batches, folder: str, codec: Codec) -> Batches:
    decompressor = zstandard.ZstdDecompressor(dict_data=codec.shared_dictionary())
    file_system, path = resolve_file_system(folder)
    fingerprint = codec.fingerprint
    for entries in chain.from_iterable(map(_coalesce_reads, batches)):
        name, bounds = (
            entries["shard"][0].as_py(),
            sizes_to_offsets(entries["size"].to_numpy()).tolist(),
        )
        with file_system.open_input_file(f"{path}/{name}") as shard:
            if shard.read(len(fingerprint)) != fingerprint:
                raise ValueError(f"Shard {name} was written with another dictionary.")
            frames = shard.read_at(bounds[-1], entries["offset"][0].as_py())
        buffers = [decompressor.decompress(frames[a:b]) for a, b in pairwise(bounds)]
        ids = np.frombuffer(b"".join(buffers), codec.id_type).astype(ID_DTYPE)
        offsets = sizes_to_offsets(
            [len(serialized) // codec.id_bytes for serialized in buffers]
        )
        yield entries.select(["doc_id", "start"]).append_column(
            "ids", to_binary_array(ids, offsets)
        )


class TokenStore:
    """Reader for a complete store written by ``write_token_store``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        manifest = spark.read.parquet(f"{folder}/manifest").first()
        self.codec = Codec(bytes(manifest.dictionary), manifest.id_bytes)
        if self.codec.fingerprint.hex() != manifest.dictionary_sha256:
            raise ValueError(f"The dictionary in {folder} does not match its hash.")

    def index(self) -> DataFrame:
        """Return each document's shard, byte ``offset`` and ``size``, ``n_tokens`` and ``start``."""
        reader = self._spark.read
        shard_starts = broadcast_if_small(
            reader.parquet(f"{self._folder}/shard_starts")
        )
        entries = (
            reader.schema(_INDEX_SCHEMA)
            .parquet(f"{self._folder}/index")
            .join(shard_starts, "shard")
        )
        start = F.expr("shard_start + start_in_shard AS start")
        return entries.select("doc_id", "shard", "offset", "size", "n_tokens", start)

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Read and decompress all documents, or only those in ``doc_ids``.

        Returns ``doc_id``, ``start`` (the number of tokens before the document) and ``ids``, as
        little-endian unsigned 32-bit integers.
        """
        entries = self.index()
        if doc_ids is not None:
            entries = entries.where(F.col("doc_id").isin(list(doc_ids)))
        shards_dir = qualify_path(self._spark, f"{self._folder}/shards")
        decompress = partial(_read_frames, folder=shards_dir, codec=self.codec)
        return entries.mapInArrow(decompress, "doc_id long, start long, ids binary")
