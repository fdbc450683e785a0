"""Estimate domain probabilities for texts with softmax regression on hashed word features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    TextBuffer,
    flatten,
    to_list_array,
    offsets_to_segment_ids,
    slice_by_size,
)
from wakeline.llm.descent import Weights, minimize_adam
from wakeline.llm.frames import apply_text_kernel, uniform_hash

MAX_DOMAINS = 256

_NUM_HASH_BINS = 1024
_TEXTS_PER_BATCH = 2048
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-5


def _hashed_word_features(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a unit vector per text: the square root of each hash bin's relative word frequency."""
    n_words = np.diff(offsets)
    bins = (hashes[offsets[0] : offsets[-1]] & np.uint64(_NUM_HASH_BINS - 1)).view(
        np.int64
    )
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * _NUM_HASH_BINS + bins,
        minlength=len(n_words) * _NUM_HASH_BINS,
    )
    return np.sqrt(counts.reshape(-1, _NUM_HASH_BINS) / n_words.clip(min=1)[:, None])


def _to_feature_lists(texts: TextBuffer) -> pa.Array:
    words = texts.lowered().words()
    features = _hashed_word_features(words.hashes, words.offsets).astype(np.float32)
    return to_list_array(
        features.reshape(-1), np.arange(len(texts) + 1) * _NUM_HASH_BINS
    )


def _compute_posteriors(weights: Weights, features: np.ndarray) -> np.ndarray:
    logits = features @ weights["words"] + weights["bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainModel:
    """A domain classifier: the domain names in ascending order and the fitted weights."""

    domains: tuple[str, ...]
    weights: Weights

    @classmethod
    def fit(cls, examples: DataFrame, max_examples: int = 4096) -> DomainModel:
        """Train on a labelled DataFrame with ``text`` and ``domain`` columns.

        At most ``max_examples`` rows are sampled by text hash, stratified about equally across
        domains, then reweighted to the original class proportions. Rows with a null domain are
        ignored; if all domains are null, the model has the single domain ``unknown``.
        """
        examples = examples.select("text", F.col("domain").cast("string")).dropna(
            subset="domain"
        )
        domain_counts = dict(
            examples.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
        )
        if len(domain_counts) > MAX_DOMAINS:
            raise ValueError(f"There may be at most {MAX_DOMAINS} domains.")
        domains = tuple(sorted(domain_counts)) or ("unknown",)
        counts = [domain_counts.get(domain, 1) for domain in domains]

        label = F.array_position(F.lit(list(domains)), F.col("domain")) - 1
        # Scale by the domain's row count, so about n examples per domain have a key below n.
        sample_key = uniform_hash("text") * F.lit(counts)[label.cast("int")]
        sample = (
            examples.select("text", label.alias("label"), sample_key.alias("draw"))
            .where(F.col("draw") < max_examples / len(domains))
            .select(
                "label",
                "draw",
                apply_text_kernel(_to_feature_lists, "array<float>").alias("profile"),
            )
            .dropDuplicates(["label", "draw"])
            .orderBy("draw", "label")
            .limit(max_examples)
            .toArrow()
        )
        labels = sample["label"].to_numpy()
        features = flatten(sample["profile"].combine_chunks())[0].reshape(
            -1, _NUM_HASH_BINS
        )
        one_hot = np.eye(len(domains), dtype=np.float32)[labels]
        sample_weights = one_hot @ np.float32(
            np.array(counts) / sum(counts) / one_hot.sum(0).clip(min=1)
        )

        def compute_gradient(weights: Weights) -> Weights:
            error = (_compute_posteriors(weights, features) - one_hot) * sample_weights[
                :, None
            ]
            word_grad = features.T @ error + _WEIGHT_DECAY * weights["words"]
            return {"words": word_grad, "bias": error.sum(axis=0)}

        shapes = {"words": (_NUM_HASH_BINS, len(domains)), "bias": len(domains)}
        initial_weights = {
            name: np.zeros(shape, np.float32) for name, shape in shapes.items()
        }
        return cls(
            domains,
            minimize_adam(
                initial_weights, compute_gradient, _TRAINING_STEPS, _LEARNING_RATE
            ),
        )

    def predict(self, texts: TextBuffer) -> pa.StructArray:
        """Return a struct of ``n_tokens`` (the word count) and ``posteriors`` for each text."""
        words = texts.lowered().words()
        batch_slices = slice_by_size(np.arange(len(texts) + 1), _TEXTS_PER_BATCH)
        batch_offsets = (
            words.offsets[batch.start : batch.stop + 1] for batch in batch_slices
        )
        batch_features = (
            _hashed_word_features(words.hashes, offsets) for offsets in batch_offsets
        )
        posteriors = np.concatenate(
            [_compute_posteriors(self.weights, features) for features in batch_features]
        )
        posterior_lists = to_list_array(
            posteriors.reshape(-1), np.arange(len(texts) + 1) * len(self.domains)
        )
        n_tokens = pa.array(np.diff(words.offsets))
        return pa.StructArray.from_arrays(
            [n_tokens, posterior_lists], ["n_tokens", "posteriors"]
        )

    def membership(self) -> Column:
        """Return a column that applies ``predict`` to the ``text`` column."""
        return apply_text_kernel(
            self.predict, "struct<n_tokens: long, posteriors: array<double>>"
        )
