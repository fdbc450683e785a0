"""Score document quality from passage features, using only document-level labels for training.

Each passage is represented by language-independent character and word statistics, and by hashed
byte bigrams, which distinguish natural language from well-formed gibberish. The network in
``attention`` learns which passages determine the label, so a low-quality section can lower the
score of a long document even when averaging over the text would mask it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    BLOCK_BYTES,
    GOLDEN_GAMMA,
    TextBuffer,
    to_binary_array,
    in_range,
    in_repeated_window,
    to_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    is_run_start,
    slice_by_size,
    segment_sums,
)
from wakeline.llm.attention import AttentionModel
from wakeline.llm.frames import apply_text_kernel, store

PASSAGE_BYTES = 512
PAIR_BINS = 48
N_FEATURES = 16 + PAIR_BINS

# Training samples are collected to the driver in half precision.
_SAMPLE_DTYPE = np.dtype("<f2")


def _passage_offsets(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into one or more passages and return their byte and bag offsets."""
    text_sizes = np.diff(texts.offsets)
    n_passages = np.maximum(-(-text_sizes // PASSAGE_BYTES), 1)
    bag_offsets = sizes_to_offsets(n_passages)
    text_ids = offsets_to_segment_ids(bag_offsets)
    starts = (
        texts.offsets[text_ids]
        + concat_ranges(0 * n_passages, n_passages)
        * text_sizes[text_ids]
        // n_passages[text_ids]
    )
    return np.append(starts, len(texts.data)), bag_offsets


def _matches_any_byte(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in byte_values])


def _byte_bigram_features(texts: TextBuffer, passage_offsets: np.ndarray) -> np.ndarray:
    """Return the square root of each passage's normalized histogram of hashed byte bigrams."""
    data = texts.lowered().data.astype(np.uint16)
    passage_ids = offsets_to_segment_ids(passage_offsets)
    bigram_to_bin = (mix64(np.arange(2**16, dtype=np.uint64)) % PAIR_BINS).astype(
        np.uint8
    )
    flat_indices = (
        passage_ids[1:] * PAIR_BINS + bigram_to_bin[data[:-1] << 8 | data[1:]]
    )
    counts = np.bincount(
        flat_indices[passage_ids[1:] == passage_ids[:-1]],
        minlength=(len(passage_offsets) - 1) * PAIR_BINS,
    )
    return np.sqrt(
        counts.reshape(-1, PAIR_BINS)
        / (np.diff(passage_offsets) - 1).clip(min=1)[:, None]
    )


def _extract_features(texts: TextBuffer, passage_offsets: np.ndarray) -> np.ndarray:
    data, words = texts.data, texts.words()
    word_offsets = np.searchsorted(words.starts, passage_offsets)
    n_bytes = np.diff(passage_offsets)
    n_words = np.diff(word_offsets)

    byte_masks = [
        in_range(data, b"az") | (data >= 0x80),
        in_range(data, b"AZ"),
        in_range(data, b"09"),
        data == ord(" "),
        in_range(data, b"\t\r"),
        _matches_any_byte(data, b".,;:"),
        _matches_any_byte(data, b"!?"),
    ]
    byte_counts = [segment_sums(mask, passage_offsets) for mask in byte_masks]
    byte_counts.append(n_bytes - sum(byte_counts))

    passage_ids = offsets_to_segment_ids(word_offsets).astype(np.uint64)
    sorted_word_keys = np.sort(
        passage_ids << np.uint64(40) | words.hashes >> np.uint64(24)
    )
    word_masks = [
        words.lengths == 1,
        words.lengths <= 3,
        words.lengths > 20,
        ~is_run_start(words.hashes + passage_ids * GOLDEN_GAMMA),
        ~is_run_start(sorted_word_keys),
        in_repeated_window(words, 4),
    ]
    features = [
        *(np.sqrt(count / n_bytes.clip(min=1)) for count in byte_counts),
        *(
            segment_sums(mask, word_offsets) / n_words.clip(min=1)
            for mask in word_masks
        ),
        np.log1p(segment_sums(words.lengths, word_offsets) / n_words.clip(min=1)),
        n_bytes / PASSAGE_BYTES,
    ]
    return np.column_stack(
        [*features, _byte_bigram_features(texts, passage_offsets)]
    ).astype(np.float32)


def describe_passages(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage, and the offsets of each text's rows.

    Texts longer than ``BLOCK_BYTES`` are processed in blocks of that size to bound memory usage.
    Repeated word n-grams are therefore detected only within a block.
    """
    passage_offsets, bag_offsets = _passage_offsets(texts)
    features = np.empty((len(passage_offsets) - 1, N_FEATURES), np.float32)
    for passage_slice in slice_by_size(passage_offsets, BLOCK_BYTES):
        bounds = passage_offsets[passage_slice.start : passage_slice.stop + 1]
        block = TextBuffer(
            texts.data[bounds[0] : bounds[-1]],
            texts.offsets.clip(bounds[0], bounds[-1]) - bounds[0],
        )
        features[passage_slice] = _extract_features(block, bounds - bounds[0])
    return features, bag_offsets


def _packed_features(texts: TextBuffer) -> pa.Array:
    features, bag_offsets = describe_passages(texts)
    return to_binary_array(features.astype(_SAMPLE_DTYPE), bag_offsets)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 16_384,
    max_passages: int = 2**18,
) -> AttentionModel:
    """Train a quality model on the documents labeled 0 or 1 in ``labels`` (doc_id, quality).

    The network is fitted on a sample, selected by a hash of the id, of at most ``max_documents``
    complete documents and ``max_passages`` passages in total. Null ids and other label values are
    ignored, and an id with both labels is treated as 0. Features are derived from the text only.
    """
    sampled_labels_df = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    features = apply_text_kernel(_packed_features, "binary").alias("features")
    sample_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    features_df = store(sample_df.select("doc_id", "label", features))

    n_passages = F.sum(F.length("features")) / (N_FEATURES * _SAMPLE_DTYPE.itemsize)
    passage_counts_df = features_df.groupBy("doc_id").agg(n_passages.alias("n"))
    running_total = F.sum("n").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    candidates_df = passage_counts_df.where(F.col("n") <= max_passages).select(
        "doc_id", running_total.alias("so_far")
    )
    within_budget_df = F.broadcast(candidates_df.where(F.col("so_far") <= max_passages))
    training_table = (
        features_df.join(within_budget_df, "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )

    feature_buffer = TextBuffer.of(training_table["features"].combine_chunks())
    instances = feature_buffer.data.view(_SAMPLE_DTYPE).reshape(-1, N_FEATURES)
    bag_offsets = feature_buffer.offsets // (N_FEATURES * _SAMPLE_DTYPE.itemsize)
    return AttentionModel.fit(
        instances, bag_offsets, training_table["label"].to_numpy()
    )


def quality(model: AttentionModel) -> Column:
    """Return a struct of the ``text`` column's ``score`` and per-passage ``attention`` weights."""

    def score_texts(texts: TextBuffer) -> pa.Array:
        features, bag_offsets = describe_passages(texts)
        scores, attention = model.score(features, bag_offsets)
        return pa.StructArray.from_arrays(
            [
                pa.array(scores),
                to_list_array(attention.astype(np.float32), bag_offsets),
            ],
            ["score", "attention"],
        )

    return apply_text_kernel(
        score_texts, "struct<score: double, attention: array<float>>"
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id``, ``score`` from 0 to 1 and ``attention`` for every row, without a shuffle.

    A null or empty text is treated as one empty passage. Duplicate rows and rows with a null id are
    scored like any other.
    """
    return docs.select("doc_id", quality(model).alias("quality")).select(
        "doc_id", "quality.*"
    )


def filter_by_quality_score(
    docs: DataFrame, model: AttentionModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    scored_df = docs.select(
        F.struct("*").alias("row"), quality(model)["score"].alias("score")
    )
    return scored_df.where(F.col("score") >= min_score).select("row.*")
