"""Tests for quality rule counts against a reference implementation, and adaptive thresholds."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from wakeline.llm.frames import store
from wakeline.llm.quality_rules import (
    BASE_COUNTS,
    SIGNALS,
    apply_quality_rules,
    filter_by_quality_rules,
    compute_quality_metrics,
    build_quantile_sketches,
    compute_thresholds,
)
from wakeline.llm.queries import quality_rule_verdicts, read_documents

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def reference_quality_checks(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )
    return doc_id, *counts, failed


def assert_matches_reference(result_df, rows):
    actual = result_df.select("doc_id", *BASE_COUNTS, "base_failed", "kept").collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        reference_quality_checks(*row) for row in rows
    )
    assert not any(row.base_failed and row.kept for row in actual)


def generate_hashtag_text(seed):
    return " ".join(f"#{word}" for word in generate_text(seed, 80).split())


def test_counts_match_reference_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "A ",
        "é#\n",
        "\n",
        " \n",
        "b\r\n",
        "\x1c\n",
        "long" * 12 + " ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 200))))
        for n in range(100, 300)
    ]
    rows += edge_case_rows()
    assert_matches_reference(
        apply_quality_rules(create_documents_df(spark, rows, clashing=True)), rows
    )


@pytest.mark.parametrize("salted", [False, True])
def test_thresholds_adapt_to_language_and_source(spark, request, salted):
    if salted:
        request.getfixturevalue("as_if_huge")
    rows = [(n, generate_text(n, 80), "en", "news") for n in range(400)]
    rows += [(n, generate_hashtag_text(n), "en", None) for n in range(400, 460)]
    rows += [(n, generate_hashtag_text(n), "de", "tags") for n in range(460, 520)]
    group_keys = [
        ("en", "news"),
        ("en", None),
        ("en", "small"),
        ("de", "small"),
        (None, "small"),
    ]
    rows += [
        (1000 + n, generate_hashtag_text(0), *key) for n, key in enumerate(group_keys)
    ]
    results = apply_quality_rules(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).collect()
    failures = {row.doc_id: row.failed_rules for row in results if not row.kept}
    assert failures == dict.fromkeys([1000, 1002, 1004], ["symbol_share"])


def test_sketches_merge_and_estimate_quartiles_within_one_percent(spark, medium_dir):
    metrics_df = store(
        compute_quality_metrics(read_documents(spark, medium_dir), "doc_id")
    )
    partial_sketches = [
        build_quantile_sketches(metrics_df.where(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    merged_thresholds, full_thresholds = (
        set(compute_thresholds(sketches_df, spreads=0, min_documents=10**6).collect())
        for sketches_df in (
            partial_sketches[0].union(partial_sketches[1]),
            build_quantile_sketches(metrics_df),
        )
    )
    assert merged_thresholds == full_thresholds
    word_lengths = [
        row.word_chars / row.n_words
        for row in metrics_df.where("NOT base_failed").collect()
    ]
    bounds = full_thresholds.pop()
    quartiles = np.quantile(word_lengths, [0.25, 0.75], method="inverted_cdf")
    assert [bounds.word_length_low, bounds.word_length_high] == pytest.approx(
        quartiles, rel=0.01
    )


def test_results_match_exact_quartiles_except_near_thresholds(spark, medium_dir):
    results = apply_quality_rules(read_documents(spark, medium_dir)).toPandas()
    results = results[~results.base_failed]
    for (lang, _), group in results.groupby(["lang", "source"]):
        baseline = next(
            g for g in (group, results[results.lang == lang], results) if len(g) >= 50
        )
        must_pass, must_fail = True, False
        for signal in SIGNALS:
            low, high = np.quantile(
                baseline.eval(signal.formula), [0.25, 0.75], method="inverted_cdf"
            )
            values = group.eval(signal.formula)
            margin = 4 * max(high - low, signal.least_spread)
            excess = (
                np.maximum(values - high, (low - values) * signal.two_sided) - margin
            )
            # Each sketched quartile has up to 1% error, and a threshold weights them by 5 and 4.
            tolerance = 0.09 * high + 1e-5
            must_pass = must_pass & (excess < -tolerance)
            must_fail = must_fail | (excess > tolerance)
        assert group.kept[must_pass].all() and not group.kept[must_fail].any()
        assert (~must_pass & ~must_fail).sum() <= 1 + len(group) / 20


def test_stored_thresholds_filter_new_documents(spark):
    baseline_docs = create_documents_df(
        spark, [(6 * n + 2, generate_text(n, 80)) for n in range(60)]
    )
    thresholds_df = store(
        compute_thresholds(
            build_quantile_sketches(compute_quality_metrics(baseline_docs))
        )
    )
    new_docs = create_documents_df(
        spark,
        [
            (2, generate_text(2, 80)),
            (4, generate_hashtag_text(1)),
            (3, generate_hashtag_text(1)),
            (8, "few"),
        ],
        True,
    )
    assert set(filter_by_quality_rules(new_docs, thresholds_df).collect()) == set(
        new_docs.where("doc_id < 4").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_counts_and_labels(spark, medium_dir):
    results_df = quality_rule_verdicts(spark, medium_dir)
    assert_matches_reference(
        results_df, read_documents(spark, medium_dir).select("doc_id", "text").collect()
    )
    labelled_df = results_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    base_passed_df = labelled_df.where("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(base_passed_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15
