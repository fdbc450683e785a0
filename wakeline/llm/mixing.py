"""Resample a corpus to target domain weights when documents can belong to multiple domains.

A document with t tokens, posteriors p and sampling rate r adds r * t * p to the domains' expected
token totals. The rates minimise the squared errors against the target totals, each divided by its
domain's supply, subject to 0 <= r <= ``max_rate``. The solver is accelerated projected gradient
descent (FISTA), and each of its steps is one Spark aggregation over all documents.

A step updates a rate by -p . g, where g holds the relative error of each domain. The gradient
history therefore determines every rate: tasks recompute rates from it, so there is no per-document
rate table to rewrite or lose.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import TextBuffer, flatten
from wakeline.llm.domains import DomainModel
from wakeline.llm.frames import apply_text_kernel, uniform_hash
from wakeline.sources.sinks import create_small_df

Batches = Iterator[pa.RecordBatch]


class MixtureWarning(UserWarning):
    """The fitted sampling rates do not produce the requested mixture."""


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and per-domain token totals.

    ``wanted`` holds the totals requested by the weights, ``targets`` those totals adjusted for the
    available ``supply``, and ``expected`` the totals the rates produce. ``converged`` is false if
    the solver hit its step limit first.
    """

    model: DomainModel
    supply: np.ndarray
    wanted: np.ndarray
    targets: np.ndarray
    expected: np.ndarray
    first_rate: float
    max_rate: float
    gradients: tuple[np.ndarray, ...] = ()
    converged: bool = True

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``domain`` with its token totals and the ``converged`` flag."""
        totals = self.supply, self.wanted, self.targets, self.expected
        column_names = (
            "supplied_tokens",
            "wanted_tokens",
            "target_tokens",
            "expected_tokens",
        )
        records = (
            {
                "domain": domain,
                **dict(zip(column_names, values)),
                "converged": self.converged,
            }
            for domain, *values in zip(self.model.domains, *totals)
        )
        totals_schema = ", ".join(f"{name} double" for name in column_names)
        return create_small_df(
            spark, records, f"domain string, {totals_schema}, converged boolean"
        )

    def replay(self, posteriors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Replay the gradients and return the posterior matrix, rates and FISTA lookahead rates."""
        posterior_matrix = flatten(posteriors)[0].reshape(-1, len(self.targets))
        rates = lookahead = np.full(len(posterior_matrix), self.first_rate)
        for step, gradient in enumerate(self.gradients):
            prev_rates = rates
            rates = (lookahead - posterior_matrix @ gradient).clip(0, self.max_rate)
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return posterior_matrix, rates, lookahead


def _expected_token_totals(
    classified_df: DataFrame, mixture: Mixture
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected tokens per domain at the current rates and at the lookahead rates."""

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            posterior_matrix, rates, lookahead = mixture.replay(batch["posteriors"])
            current_sums, lookahead_sums = (
                np.stack([rates, lookahead])
                * batch["n_tokens"].to_numpy()
                @ posterior_matrix
            )
            yield pa.record_batch(
                {
                    "domain": np.arange(len(current_sums)),
                    "now": current_sums,
                    "ahead": lookahead_sums,
                }
            )

    partial_sums_df = classified_df.select("n_tokens", "posteriors").mapInArrow(
        compute_partial_sums, "domain long, now double, ahead double"
    )
    totals = np.zeros((2, len(mixture.targets)))
    for domain, *sums in (
        partial_sums_df.groupBy("domain").sum("now", "ahead").collect()
    ):
        totals[:, domain] = sums
    return totals[0], totals[1]


def _random_draw(seed: int) -> Column:
    return uniform_hash(F.lit("mixture"), F.lit(seed), "doc_id", "text")


def classify_domains(
    docs: DataFrame, model: DomainModel, *passthrough_cols: Column, seed: int = 0
) -> DataFrame:
    """Return ``passthrough_cols``, ``doc_id``, ``n_tokens``, ``posteriors`` and a random ``draw``.

    Every input row produces one output row, including duplicates and rows with a null id. A
    passthrough column whose name collides with one of the other output columns is replaced.
    """
    passthrough_struct = F.struct(*passthrough_cols, F.lit(0).alias("draw")).alias(
        "carried"
    )
    id_and_draw = F.struct("doc_id", _random_draw(seed).alias("draw")).alias("own")
    classified_df = docs.select(
        passthrough_struct, id_and_draw, model.membership().alias("membership")
    )
    reserved_names = ("doc_id", "draw", "n_tokens", "posteriors")
    extra_names = (
        name
        for name in classified_df.schema["carried"].dataType.names
        if name not in reserved_names
    )
    extra_cols = (F.col("carried")[name].alias(name) for name in extra_names)
    return classified_df.select(*extra_cols, "own.*", "membership.*")


def capped_targets(requested: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Limit each domain to its cap and redistribute the excess proportionally among the others."""
    targets = requested
    is_capped = np.zeros(len(requested), bool)
    while (exceeds_cap := targets > caps).any():
        is_capped |= exceeds_cap
        remaining = requested.sum() - caps[is_capped].sum()
        uncapped_total = requested[~is_capped].sum()
        targets = np.where(
            is_capped,
            caps,
            requested * (remaining / uncapped_total if uncapped_total else 0),
        )
    return targets


def _normalize_domain_weights(
    model: DomainModel, weights: Mapping[str, float] | None, supply: np.ndarray
) -> np.ndarray:
    if weights is None:
        raw_weights = np.sqrt(supply)
    elif set(weights) <= set(model.domains) and min(weights.values(), default=-1) >= 0:
        raw_weights = np.array([weights.get(domain, 0.0) for domain in model.domains])
    else:
        raise ValueError(
            f"Weights must not be negative, and must name domains of {model.domains}."
        )
    return raw_weights / (raw_weights.sum() or 1)


def _run_gradient_descent(
    classified_df: DataFrame, mixture: Mixture, tolerance: float, max_steps: int
) -> Mixture:
    max_error = tolerance * mixture.supply
    lookahead = mixture.expected
    stalled_steps = 0
    # The totals stall for one step whenever momentum reverses, so require two stalls in a row.
    while (
        np.abs(mixture.expected - mixture.targets) > max_error
    ).any() and stalled_steps < 2:
        if len(mixture.gradients) == max_steps:
            return replace(mixture, converged=False)
        gradient = (lookahead - mixture.targets) / mixture.supply.clip(min=1e-9)
        next_mixture = replace(mixture, gradients=(*mixture.gradients, gradient))
        expected, lookahead = _expected_token_totals(classified_df, next_mixture)
        is_stalled = (np.abs(expected - mixture.expected) <= max_error / 100).all()
        mixture = replace(next_mixture, expected=expected)
        stalled_steps = (stalled_steps + 1) * is_stalled
    return mixture


def fit_mixture(
    classified_df: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    token_share: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 5e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit sampling rates to a token budget, given the materialized output of ``classify_domains``.

    The budget is either ``total_tokens`` or a ``token_share`` of the corpus. ``weights`` split it
    across domains, and omitted domains get zero weight. The default weights are proportional to the
    square root of each domain's supply, which upweights small domains. A domain that cannot meet
    its allocation at ``max_rate`` is capped and the shortfall is redistributed to the others, so a
    rare domain never shrinks the mixture.

    The solver stops when every total is within ``tolerance`` times its supply of its target, or
    when the totals stop improving. A ``MixtureWarning`` is issued if a domain gets fewer tokens than
    requested or the solver does not converge in ``max_steps``; see ``Mixture.report`` for details.
    """
    if (total_tokens is None) == (token_share is None):
        raise ValueError("Give the budget either as total_tokens or as token_share.")
    placeholders = [np.zeros(len(model.domains))] * 4
    supply, _ = _expected_token_totals(
        classified_df, Mixture(model, *placeholders, first_rate=1.0, max_rate=1.0)
    )
    budget = token_share * supply.sum() if total_tokens is None else total_tokens
    requested = budget * _normalize_domain_weights(model, weights, supply)
    targets = capped_targets(requested, max_rate * supply)
    initial_rate = targets.sum() / (supply.sum() or 1)
    uniform_mixture = Mixture(
        model, supply, requested, targets, initial_rate * supply, initial_rate, max_rate
    )
    mixture = _run_gradient_descent(
        classified_df, uniform_mixture, tolerance, max_steps
    )

    issues = [
        f"{model.domains[i]} gets {mixture.expected[i]:.0f} of {requested[i]:.0f} tokens"
        for i in np.flatnonzero(requested - mixture.expected > tolerance * supply)
    ]
    issues += (
        [] if mixture.converged else [f"the rates still moved after {max_steps} steps"]
    )
    if issues:
        warnings.warn(
            f"The mix is off: {'; '.join(issues)}.", MixtureWarning, stacklevel=2
        )
    return mixture


def with_sampling_rates(classified_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each classified row's ``rate`` and ``copies``, the rate stochastically rounded by ``draw``.

    Duplicate rows get the same values, and null ids need no special handling. Existing ``rate`` and
    ``copies`` columns are replaced.
    """

    @F.arrow_udf("double")
    def rate_udf(posteriors: pa.Array) -> pa.Array:
        return pa.array(mixture.replay(posteriors)[1])

    rates_df = classified_df.withColumn("rate", rate_udf("posteriors"))
    return rates_df.withColumn("copies", F.floor(F.col("rate") + F.col("draw"))).drop(
        "draw"
    )


def mix_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample rows at their fitted rates, without changing their columns or shuffling.

    The random draw is a hash of id and text, so duplicate rows are sampled identically and null ids
    need no special handling. A text without words contributes no tokens and gets the rate of the
    classifier's prior. If no text contains a word, the result is empty.
    """

    # Classify and compute rates in one kernel: a second would double each executor's Python workers.
    def compute_rates(texts: TextBuffer) -> pa.Array:
        return pa.array(
            mixture.replay(mixture.model.predict(texts).field("posteriors"))[1]
        )

    copies = F.floor(
        apply_text_kernel(compute_rates, "double") + _random_draw(seed)
    ).alias("copies")
    copies_df = docs.select(F.struct("*").alias("row"), copies)
    return copies_df.selectExpr("inline(array_repeat(row, int(copies)))")
