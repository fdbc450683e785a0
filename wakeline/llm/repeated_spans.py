"""Exact substring deduplication: remove every long span that occurs more than once in a corpus.

All suffixes of the corpus are sorted on their first ``min_bytes`` bytes with a most-significant-digit
(MSD) radix sort. The groups that are still equal at that depth are exactly the repeated windows.

The leading digit is the window's anchor (see ``suffix_sort``), and Spark performs that pass by
shuffling hashes. Most suffixes end up in singleton buckets and need no further sorting. Spark splits
hot buckets on further digits, and tasks run the remaining passes locally on the raw bytes. Only the
*unique* windows are joined back, so a span that occurs in a billion documents is reduced by partial
aggregation and its documents are never collected into one list.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    TextBuffer,
    flatten,
    offsets_to_segment_ids,
    is_run_start,
    slice_by_size,
)
from wakeline.llm.frames import (
    has_unique_ids,
    row_key,
    store,
    limit_arrow_batch_size,
    text_or_empty,
)
from wakeline.llm.suffix_sort import (
    DIGIT_BYTES,
    Runs,
    anchor_bytes,
    anchor_runs,
    deduplicate_segments,
    unique_windows,
)
from wakeline.operators.skew import salted_join
from wakeline.session import get_shuffle_partitions

# A bucket is hot if its size exceeds both 1/_BUCKETS_PER_TASK of a task's segments and the floor.
# This allows at most 16 hot buckets per shuffle partition, which bounds the list sent to tasks.
_BUCKETS_PER_TASK = 16
_CROWDED_FLOOR = 256
_SPLIT_FACTOR = 6
_SEGMENTS_PER_SORT = 2048
_OUTPUT_BATCH_BYTES = 4 * 2**20

_SEGMENT_SCHEMA = (
    "bucket long, key long, start long, lead long, bytes binary, repeated boolean"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

Batches = Iterator[pa.RecordBatch]


def _pack_runs(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Pack each run's start and window count into one integer that sorts by start."""
    return start << 32 | count


def _unpack_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return runs >> 32, runs & (2**32 - 1)


def _extract_runs(batches: Batches, depth: int) -> Batches:
    for batch in batches:
        texts = TextBuffer.of(batch["text"])
        keys = batch["key"].to_numpy()
        for runs in anchor_runs(texts, depth):
            packed_runs = _pack_runs(runs.first - texts.offsets[runs.text], runs.count)
            yield pa.record_batch(
                {"bucket": runs.bucket, "key": keys[runs.text], "run": packed_runs}
            )


def _extract_segments(
    batch: pa.RecordBatch, depth: int, predicate: Callable[[Runs], np.ndarray]
) -> Batches:
    texts = TextBuffer.of(batch["text"])
    keys = batch["key"].to_numpy()
    raw = memoryview(texts.data)
    for runs in anchor_runs(texts, depth):
        runs = runs.where(predicate(runs))
        if len(runs.first):
            bounds = zip(
                runs.first.tolist(), (runs.first + runs.count + depth - 1).tolist()
            )
            columns = {
                "bucket": runs.bucket,
                "key": keys[runs.text],
                "start": runs.first - texts.offsets[runs.text],
                "lead": runs.anchor - runs.first,
                "bytes": pa.array(
                    [bytes(raw[start:end]) for start, end in bounds], pa.binary()
                ),
                "repeated": np.zeros(len(runs.first), bool),
            }
            yield deduplicate_segments(pa.record_batch(columns))


def _extract_regular_segments(
    batches: Batches, depth: int, crowded: np.ndarray
) -> Batches:
    """Extract segments for the runs that are in neither a singleton bucket nor a hot bucket."""
    for batch in batches:
        singleton_runs, offsets = flatten(batch["lone"])
        start, count = _unpack_runs(singleton_runs)
        start += TextBuffer.of(batch["text"]).offsets[offsets_to_segment_ids(offsets)]
        previous_end = np.concatenate([[0], start + count])

        def is_regular(runs: Runs) -> np.ndarray:
            is_singleton = (
                runs.first < previous_end[np.searchsorted(start, runs.first, "right")]
            )
            return ~is_singleton & ~_isin_sorted(runs.bucket, crowded)

        yield from _extract_segments(batch, depth, is_regular)


def _extract_hot_segments(batches: Batches, depth: int, crowded: np.ndarray) -> Batches:
    for batch in batches:
        yield from _extract_segments(
            batch, depth, lambda runs: _isin_sorted(runs.bucket, crowded)
        )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values) < np.searchsorted(
        sorted_values, values, "right"
    )


def _rebucket_by_next_digit(segments: DataFrame, depth: int, width: int) -> DataFrame:
    """Split segments into runs of ``width`` windows and bucket each by the bytes its windows share."""
    last_lead = f"(lead - length(bytes) + {depth})"
    band = f"explode(sequence({last_lead} DIV {width}, lead DIV {width})) AS band"
    max_lead = f"least(lead, (band + 1) * {width} - 1)"
    min_lead = f"greatest({last_lead}, band * {width})"
    shared_bytes = f"substring(bytes, lead - band * {width} + 1, {depth - width + 1})"
    subsegments = segments.selectExpr("*", band).selectExpr(
        f"xxhash64(bucket, band, {shared_bytes}) AS bucket",
        "key",
        f"start + lead - {max_lead} AS start",
        f"{max_lead} AS lead",
        f"substring(bytes, lead - {max_lead} + 1, {depth} + {max_lead} - {min_lead}) AS bytes",
        "repeated",
    )
    return subsegments.groupBy("bucket", "lead", "bytes").agg(
        F.min("key").alias("key"),
        F.min("start").alias("start"),
        (F.bool_or("repeated") | (F.count("*") > 1)).alias("repeated"),
    )


def _split_hot_buckets(
    segments: DataFrame, depth: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Split hot buckets digit by digit, in the worst case down to one distinct window per bucket."""
    width = depth - anchor_bytes(depth) + 1
    while True:
        width = -(-width // _SPLIT_FACTOR)
        segments = store(_rebucket_by_next_digit(segments, depth, width))
        if width == 1:
            break
        hot_buckets = store(
            segments.groupBy("bucket").count().where(F.col("count") > max_bucket_size)
        )
        if hot_buckets.isEmpty():
            break
        yield segments.join(hot_buckets, "bucket", "left_anti")
        segments = segments.join(hot_buckets, "bucket", "left_semi")
    yield segments


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup batches sorted by bucket into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bucket_starts = np.flatnonzero(is_run_start(batch["bucket"].to_numpy()))
        for bucket_slice in slice_by_size(bucket_starts, _SEGMENTS_PER_SORT):
            yield batch[
                bucket_starts[bucket_slice.start] : bucket_starts[bucket_slice.stop]
            ]
        pending = [batch[bucket_starts[-1] :]]
    yield from pending


def _sort_buckets(batches: Batches, depth: int) -> Batches:
    for segments in _rebatch_by_bucket(batches):
        key, start, count = unique_windows(segments, depth)
        yield pa.record_batch({"key": key, "run": _pack_runs(start, count)})


def _covered_spans(
    size: int, unique_runs: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Return the maximal byte ranges covered by the windows that are not in ``unique_runs``."""
    starts, counts = _unpack_runs(unique_runs)
    spans, next_window = [], 0
    for start, count in zip(
        [*starts.tolist(), size - depth + 1], [*counts.tolist(), 0]
    ):
        if next_window < start:
            span_start = (
                spans.pop()[0] if spans and next_window <= spans[-1][1] else next_window
            )
            spans.append((span_start, start - 1 + depth))
        next_window = start + count
    return spans


def _remove_spans_from_batches(batches: Batches, depth: int) -> Batches:
    for batch in batches:
        for rows in slice_by_size(
            TextBuffer.of(batch["text"]).offsets, _OUTPUT_BATCH_BYTES
        ):
            texts = batch["text"][rows].cast(pa.binary()).to_pylist()
            runs, offsets = flatten(batch["unique"][rows])
            removed_spans, cleaned_texts = [], []
            for text, unique_runs in zip(texts, np.split(runs, offsets[1:-1])):
                removed_spans.append(_covered_spans(len(text), unique_runs, depth))
                boundaries = [
                    0,
                    *(offset for span in removed_spans[-1] for offset in span),
                    len(text),
                ]
                cleaned_texts.append(
                    b"".join(
                        text[start:end]
                        for start, end in zip(boundaries[::2], boundaries[1::2])
                    )
                )
            columns = {
                "doc_id": batch["doc_id"][rows],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
            yield pa.record_batch(columns)


def _summarise_buckets(texts: DataFrame, depth: int) -> DataFrame:
    """Materialise one row per bucket: ``n_runs``, plus its run if a singleton or its id otherwise."""
    runs = texts.mapInArrow(
        partial(_extract_runs, depth=depth), "bucket long, key long, run long"
    )
    buckets = runs.groupBy("bucket").agg(
        F.count("*").alias("n_runs"),
        F.min("key").alias("key"),
        F.min("run").alias("run"),
    )
    return store(
        buckets.selectExpr(
            "n_runs",
            "if(n_runs > 1, bucket, NULL) AS bucket",
            "if(n_runs = 1, key, NULL) AS key",
            "if(n_runs = 1, run, NULL) AS run",
        )
    )


def _collect_runs_by_text(runs: DataFrame, name: str) -> DataFrame:
    # Each task holds few runs per text, so repartition first to skip map-side aggregation.
    by_text = runs.select("key", "run").repartition("key").groupBy("key")
    return by_text.agg(F.sort_array(F.collect_list("run")).alias(name))


def _remove_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Remove repeated spans from texts with unique keys. A ``repeated`` text has no unique windows."""
    buckets = _summarise_buckets(texts, min_bytes)
    multi_run_buckets = buckets.where("n_runs > 1")
    n_segments = multi_run_buckets.agg(F.sum("n_runs")).first()[0] or 0
    n_tasks = get_shuffle_partitions(texts.sparkSession)
    max_bucket_size = max(_CROWDED_FLOOR, n_segments // (_BUCKETS_PER_TASK * n_tasks))
    hot_buckets = multi_run_buckets.where(F.col("n_runs") > max_bucket_size).select(
        "bucket"
    )
    hot_bucket_ids = np.sort(hot_buckets.toArrow()["bucket"].to_numpy())

    # Both consumers of this join reuse the same shuffle of the texts.
    with_singletons = texts.join(
        _collect_runs_by_text(buckets.where("n_runs = 1"), "lone"), "key", "left"
    )
    extract_kwargs = {"depth": min_bytes, "crowded": hot_bucket_ids}
    segments = [
        with_singletons.mapInArrow(
            partial(_extract_regular_segments, **extract_kwargs), _SEGMENT_SCHEMA
        )
    ]
    if len(hot_bucket_ids):
        hot_segments = texts.mapInArrow(
            partial(_extract_hot_segments, **extract_kwargs), _SEGMENT_SCHEMA
        )
        segments.extend(_split_hot_buckets(hot_segments, min_bytes, max_bucket_size))
    unique_runs = (
        reduce(DataFrame.unionByName, segments)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_sort_buckets, depth=min_bytes), "key long, run long")
    )

    merged_runs_sql = (
        "sort_array(concat(coalesce(lone, array()), coalesce(sorted_out, array())))"
    )
    return (
        with_singletons.join(
            _collect_runs_by_text(unique_runs, "sorted_out"), "key", "left"
        )
        .selectExpr(
            "key AS doc_id",
            "text",
            f"if(repeated, array(), {merged_runs_sql}) AS unique",
        )
        .mapInArrow(
            partial(_remove_spans_from_batches, depth=min_bytes),
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes``-byte substring that occurs more than once.

    Occurrences may be in the same text and may overlap, but never cross a text boundary. All
    occurrences are removed, including the first, so no tie-breaking is needed. Hashes are used only
    for partitioning; equality is decided by comparing bytes.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal byte ranges as
    start and exclusive end) and ``kept``, the remaining bytes. ``kept`` is binary because a range
    may end inside a multi-byte character. Nothing is removed from null, empty or short texts.
    Duplicate rows count as repeats of each other, and rows with null ids are treated like any other.
    """
    if min_bytes < DIGIT_BYTES:
        raise ValueError(f"min_bytes must be at least {DIGIT_BYTES}.")
    limit_arrow_batch_size(docs.sparkSession)
    ids_are_unique = has_unique_ids(docs)
    key = row_key(ids_are_unique).alias("key")
    texts = docs.select(key, text_or_empty().alias("text"))
    if ids_are_unique:
        return _remove_spans(texts.withColumn("repeated", F.lit(False)), min_bytes)

    # Rows with the same id and text share a key, so deduplicate them before the joins.
    distinct_texts = store(
        texts.groupBy("key", "text").agg(F.expr("count(*) > 1 AS repeated"))
    )
    results = _remove_spans(distinct_texts, min_bytes).withColumnRenamed(
        "doc_id", "key"
    )
    row_keys = store(docs.select(key, F.col("doc_id").cast("long")))
    return salted_join(row_keys, results, "key").drop("key")
