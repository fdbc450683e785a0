"""Tests for domain classification on held-out texts and sampling rates that meet token targets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    get_executed_plan,
    edge_case_rows,
    generate_text,
)
from wakeline.llm.domains import DomainModel
from wakeline.llm.frames import store
from wakeline.llm.mixing import (
    MixtureWarning,
    classify_domains,
    fit_mixture,
    mix_documents,
    with_sampling_rates,
)
from wakeline.llm.queries import (
    train_language_classifier,
    mixture_rates,
    read_documents,
)

pytestmark = pytest.mark.filterwarnings("ignore::wakeline.llm.mixing.MixtureWarning")


def fit_test_mixture(spark, posteriors, n_tokens=None, **settings):
    """Return a classified DataFrame over domains a, b, etc. and the mixture fitted to it."""
    token_counts = n_tokens or [100] * len(posteriors)
    rows = [
        (doc_id, count, probs, 0.5)
        for doc_id, (count, probs) in enumerate(zip(token_counts, posteriors))
    ]
    schema = "doc_id long, n_tokens long, posteriors array<double>, draw double"
    classified_df = store(spark.createDataFrame(rows, schema).coalesce(1))
    model = DomainModel(tuple("abcd"[: len(posteriors[0])]), {})
    return classified_df, fit_mixture(classified_df, model, **settings)


def fit_sampling_rates(spark, posteriors, **settings):
    rates_df = with_sampling_rates(*fit_test_mixture(spark, posteriors, **settings))
    return [row.rate for row in sorted(rates_df.collect())]


def bounded_least_squares(tokens, targets):
    """Return the token totals closest to the targets, using coordinate descent on the rates."""
    scaled = tokens / tokens.sum(axis=0)
    rates = np.zeros(len(tokens))
    for i in list(range(len(tokens))) * 3000:
        step = scaled[i] @ (targets - rates @ tokens) / (scaled[i] @ tokens[i])
        rates[i] = min(max(rates[i] + step, 0), 1)
    return rates @ tokens


def test_rates_solve_linear_system_for_soft_assignments(spark):
    # 100 * (0.2 * [0.9, 0.1] + 0.8 * [0.2, 0.8]) = [34, 66]
    settings = {"weights": {"a": 34, "b": 66}, "total_tokens": 100}
    rates = fit_sampling_rates(spark, [[0.9, 0.1], [0.2, 0.8]], **settings)
    assert rates == pytest.approx([0.2, 0.8], abs=0.002)


@pytest.mark.parametrize(
    "weights", [(3, 2, 2, 3), (12, 1, 0, 2)], ids=["in reach", "out of reach"]
)
def test_token_totals_match_dense_bounded_least_squares(spark, weights):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.3] * 4, 30)
    token_counts = rng.integers(10, 500, 30)
    settings = {"weights": dict(zip("abcd", weights)), "token_share": 0.4}
    classified_df, mixture = fit_test_mixture(
        spark, posteriors.tolist(), token_counts.tolist(), **settings
    )
    rates = np.array(
        [
            row.rate
            for row in sorted(with_sampling_rates(classified_df, mixture).collect())
        ]
    )
    tokens = posteriors * token_counts[:, None]
    assert mixture.converged and 0 <= rates.min() and rates.max() <= 1
    assert mixture.targets.sum() == pytest.approx(0.4 * token_counts.sum())
    assert rates @ tokens == pytest.approx(mixture.expected)
    assert mixture.expected == pytest.approx(
        bounded_least_squares(tokens, mixture.targets), abs=2
    )


@pytest.mark.parametrize("n_rare", [0, 1, 24, 26, 1000])
def test_rare_domain_is_fully_sampled_without_reducing_total_tokens(spark, n_rare):
    token_counts = [100 * 10_000, 100 * n_rare]
    _, mixture = fit_test_mixture(
        spark, [[1.0, 0.0], [0.0, 1.0]], token_counts, token_share=0.5
    )
    assert mixture.expected == pytest.approx(
        [sum(token_counts) / 2 - token_counts[1], token_counts[1]]
    )


def test_warns_on_missed_target_and_non_convergence(spark):
    settings = {
        "weights": {"a": 1, "b": 1, "c": 2},
        "total_tokens": 1200,
        "max_rate": 3.0,
    }
    with pytest.warns(MixtureWarning, match="c gets 300 of 600 tokens"):
        _, mixture = fit_test_mixture(
            spark, np.eye(3).tolist(), [1000, 120, 100], **settings
        )
    report = [
        (row[0], *map(round, row[1:5]), row[5])
        for row in mixture.report(spark).collect()
    ]
    assert report == [
        ("a", 1000, 300, 540, 540, True),
        ("b", 120, 300, 360, 360, True),
        ("c", 100, 600, 300, 300, True),
    ]
    settings = {"weights": {"a": 34, "b": 66}, "total_tokens": 100, "max_steps": 1}
    with pytest.warns(MixtureWarning, match="still moved"):
        assert not fit_test_mixture(spark, [[0.9, 0.1], [0.2, 0.8]], **settings)[
            1
        ].converged


def test_rejects_unknown_domain_weights_and_missing_budget(spark):
    with pytest.raises(ValueError, match="must name domains"):
        fit_test_mixture(spark, [[1.0, 0.0]], weights={"c": 1}, total_tokens=9)
    with pytest.raises(ValueError, match="budget"):
        fit_test_mixture(spark, [[1.0, 0.0]])


def test_classifier_predicts_language_of_held_out_documents(spark, medium_dir):
    docs = read_documents(spark, medium_dir)
    model = train_language_classifier(docs.where("doc_id % 2 = 0"))
    rows = classify_domains(
        docs.where("doc_id % 2 = 1"), model, F.col("lang")
    ).collect()
    assert (
        np.mean([model.domains[np.argmax(row.posteriors)] == row.lang for row in rows])
        > 0.9
    )


def test_mixing_upsamples_rare_domain_without_shuffle(spark):
    texts = [
        (n, generate_text(n, 100, "xyz" if n % 10 == 0 else "abc")) for n in range(2000)
    ]
    docs = create_documents_df(spark, texts, clashing=True)
    model = DomainModel.fit(
        docs.selectExpr("text", "if(doc_id % 10 = 0, 'x', 'a') AS domain"), 200
    )
    classified_df = store(classify_domains(docs, model))
    mixture = fit_mixture(classified_df, model, {"a": 1, "x": 1}, 100_000, max_rate=4.0)
    mixed_df = mix_documents(docs, mixture)
    assert "Exchange" not in get_executed_plan(mixed_df) and set(
        mixed_df.collect()
    ) <= set(docs.collect())
    assert get_executed_plan(mixed_df).count("ArrowEvalPython") == 1
    sample_counts = Counter(row.doc_id % 10 == 0 for row in mixed_df.collect())
    assert [sample_counts[True], sample_counts[False]] == pytest.approx(
        [500, 500], rel=0.12
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), [(1, None), (3, "")], []], ids=len)
def test_handles_edge_case_blank_and_empty_inputs(spark, rows):
    docs = create_documents_df(spark, rows, clashing=True)
    model = train_language_classifier(docs)
    conflicting_cols = (
        F.lit("extra").alias(name)
        for name in ("draw", "n_tokens", "posteriors", "rate")
    )
    classified_df = store(
        classify_domains(docs, model, F.col("`with.dot`"), *conflicting_cols)
    )
    mixture = fit_mixture(classified_df, model, token_share=0.5)
    rate_rows = with_sampling_rates(classified_df, mixture).collect()
    assert [row["with.dot"] for row in rate_rows] == ["extra"] * len(rows)
    assert all(
        0 <= row.rate <= 1 and sum(row.posteriors) == pytest.approx(1)
        for row in rate_rows
    )
    assert mix_documents(docs, mixture).count() == sum(row.copies for row in rate_rows)


def test_query_matches_square_root_target_proportions(spark, medium_dir):
    rows = mixture_rates(spark, medium_dir).collect()
    tokens = np.array(
        [[r.n_tokens * p for _, p in sorted(r.posteriors.items())] for r in rows]
    )
    expected = np.array([row.rate for row in rows]) @ tokens
    target_weights = np.sqrt(tokens.sum(axis=0))
    assert expected / expected.sum() == pytest.approx(
        target_weights / target_weights.sum(), abs=0.002
    )
    reported = dict(sorted((row.domain, row.expected_tokens) for row in rows))
    assert [*reported.values()] == pytest.approx(expected) and all(
        row.converged for row in rows
    )
