"""Tests for the attention network and the quality classifier's accuracy on held-out labels."""

import math
import random
import re
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    get_executed_plan,
    edge_case_rows,
    generate_text,
)
from wakeline.llm import attention
from wakeline.llm.arrays import TextBuffer, mix64
from wakeline.llm.attention import AttentionModel
from wakeline.llm.quality_classifier import (
    PAIR_BINS,
    describe_passages,
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from wakeline.llm.queries import quality_scores, read_documents, train_quality_model

# Synthetic, deliberately corrupted text for these tests.
SPAM_TEXT = "BUY!! NOW$$$ " * 40


@pytest.fixture(scope="module")
def labelled(spark):
    """Return long documents and their labels; every third has a spam span and is labelled bad."""
    texts = [
        (
            n,
            generate_text(n, 40 + 3 * n)
            + SPAM_TEXT * (n % 3 == 0)
            + generate_text(-n, 300),
        )
        for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (999, 0),
    ]
    return create_documents_df(spark, texts, True), spark.createDataFrame(
        labels, "doc_id long, quality int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled)


def reference_features(text: bytes):
    """Yield the feature vector of each passage, computed with plain Python loops."""
    words = [(match.start(), match[0]) for match in re.finditer(rb"\S+", text)]
    ngrams = [
        tuple(word for _, word in words[i : i + 4]) for i in range(len(words) - 3)
    ]
    repeated_indices = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(4)
    }
    n_passages = max(math.ceil(len(text) / 512), 1)
    for start, end in pairwise(
        n * len(text) // n_passages for n in range(n_passages + 1)
    ):
        passage = text[start:end]
        char_classes = (
            rb"[a-z\x80-\xff]",
            b"[A-Z]",
            b"[0-9]",
            b" ",
            rb"[\t-\r]",
            b"[.,;:]",
            b"[!?]",
        )
        char_counts = [len(re.findall(pattern, passage)) for pattern in char_classes]
        word_indices = [
            i for i, (offset, _) in enumerate(words) if start <= offset < end
        ]
        passage_words = [words[i][1] for i in word_indices]
        word_counts = [
            *(
                sum(a <= len(word) <= b for word in passage_words)
                for a, b in ((1, 1), (1, 3), (21, 999))
            ),
            sum(a == b for a, b in pairwise(passage_words)),
            len(passage_words) - len(set(passage_words)),
            len(repeated_indices.intersection(word_indices)),
        ]
        bigrams = np.array(
            [256 * a + b for a, b in pairwise(passage.lower())], np.uint64
        )
        bin_counts = Counter((mix64(bigrams) % PAIR_BINS).tolist())
        yield [
            *(
                math.sqrt(n / max(len(passage), 1))
                for n in (*char_counts, len(passage) - sum(char_counts))
            ),
            *(n / max(len(passage_words), 1) for n in word_counts),
            math.log1p(sum(map(len, passage_words)) / max(len(passage_words), 1)),
            len(passage) / 512,
            *(
                math.sqrt(bin_counts[i] / max(len(bigrams), 1))
                for i in range(PAIR_BINS)
            ),
        ]


def reference_score(model, passages):
    weights, pooled, total = model.weights, 0, 0
    for features in passages:
        inputs = (np.array(features) - model.centre) / model.scale
        encoded = np.tanh(inputs @ weights["encode"] + weights["encode_bias"])
        gate = 1 / (1 + np.exp(-encoded @ weights["gate"]))
        weight = math.exp(
            np.tanh(encoded @ weights["content"]) * gate @ weights["attend"]
        )
        pooled = pooled + weight * encoded
        total = total + weight
    return 1 / (
        1 + math.exp(-pooled @ weights["score"] / total - weights["score_bias"][0])
    )


def test_features_and_scores_match_reference(model):
    texts = [
        "",
        "a",
        generate_text(1, 300),
        f"Él 12\t{'x' * 30} no no. " * 30 + SPAM_TEXT,
        generate_text(2, 90) + SPAM_TEXT,
    ]
    features, bags = describe_passages(TextBuffer.of(pa.array(texts)))
    expected_features = [list(reference_features(text.encode())) for text in texts]
    assert features == pytest.approx(np.concatenate(expected_features), abs=1e-6)
    expected_scores = [
        reference_score(model, passages) for passages in expected_features
    ]
    assert model.score(features, bags)[0] == pytest.approx(expected_scores, abs=1e-5)


def test_rejects_scrambled_text_after_training_on_negative_examples(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").where("quality = 1")
    clean_rows = (
        read_documents(spark, medium_dir)
        .join(labels, "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    rng = random.Random(0)
    # Deliberately corrupt the text: randomise lowercase letters but preserve each word's shape.
    scrambled_texts = [
        re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), row.text)
        for row in clean_rows
    ]
    rows = [(2 * n + 1, row.text) for n, row in enumerate(clean_rows)]
    docs = create_documents_df(
        spark, rows + [(2 * n, text) for n, text in enumerate(scrambled_texts)]
    )
    train_labels = docs.where(f"doc_id < {len(clean_rows)}").selectExpr(
        "doc_id", "doc_id % 2 AS quality"
    )
    held_out_df = score_quality(
        docs.where(f"doc_id >= {len(clean_rows)}"),
        fit_quality_model(docs, train_labels),
    )
    assert (
        np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in held_out_df.collect()])
        > 0.95
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = attention._init_weights(3, rng)
    weights = {
        name: rng.normal(0, 0.5, value.shape) for name, value in initial_weights.items()
    }
    bags = (rng.normal(size=(9, 3)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 1])

    def loss(overrides):
        scores = attention._ForwardPass(weights | overrides, *bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, grad in attention._ForwardPass(weights, *bags).gradient(labels).items():
        step = 1e-6 * rng.normal(size=grad.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((grad * step).sum(), rel=1e-4)


def test_attention_detects_spam_at_end_of_long_document(spark, model):
    docs = create_documents_df(
        spark,
        [(1, generate_text(1000, 1500)), (2, generate_text(1001, 1500) + SPAM_TEXT)],
    )
    clean, spam = score_quality(docs, model).orderBy("doc_id").collect()
    assert clean.score > 0.9 and spam.score < 0.1
    assert spam.attention[-1] > 0.5 and sum(spam.attention) == pytest.approx(
        1, abs=1e-5
    )


def test_scores_edge_case_rows_without_shuffle(spark, model):
    scored_df = score_quality(
        create_documents_df(spark, edge_case_rows(), clashing=True), model
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == pytest.approx(scores[1])


def test_filter_returns_high_quality_rows_unchanged(labelled, model):
    docs, _ = labelled
    assert (
        filter_by_quality_score(docs, model).collect()
        == docs.where("doc_id % 3 > 0").collect()
    )


def test_training_sample_respects_document_and_passage_limits(labelled, monkeypatch):
    monkeypatch.setattr(
        AttentionModel, "fit", lambda rows, _, labels: (len(labels), len(rows))
    )
    assert fit_quality_model(*labelled, max_documents=20)[0] in (19, 20)
    assert 85 < fit_quality_model(*labelled, max_passages=100)[1] <= 100


def test_scores_default_to_half_without_training_data(spark, labelled):
    docs, labels = labelled
    untrained_model = fit_quality_model(create_documents_df(spark, []), labels)
    assert {row.score for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }
    assert score_quality(create_documents_df(spark, []), untrained_model).count() == 0


def test_query_predicts_held_out_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = quality_scores(spark, medium_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    flip_expr = (
        "if(crc32(binary(string(doc_id))) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    original, flipped = (
        train_quality_model(spark, tables_dir)
        for tables_dir in (small_dir, str(tmp_path))
    )
    assert all(
        np.allclose(original.weights[name], flipped.weights[name])
        for name in original.weights
    )
