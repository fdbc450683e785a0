"""Document quality rules with adaptive thresholds per language and source.

Signal distributions vary by group: German has longer words, and forums contain more symbols than
news articles. Each signal is therefore summarized in a quantile sketch per language and source,
and a document fails if it is an outlier within its group.

The sketch is a DDSketch (Masson, Rim and Lee, 2019): a histogram with geometrically growing bucket
widths. Sketches merge by summing bucket counts. Spark merges them across tasks through partial
aggregation, which mitigates skew from a hot source; ``compute_thresholds`` merges them as a
fallback for small groups; and sketches from multiple runs can be merged with a union of their rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    TextBuffer,
    to_binary_array,
    in_range,
    in_repeated_window,
    is_space,
    segment_sums,
)
from wakeline.llm.frames import apply_text_kernel, store
from wakeline.operators.skew import lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

# Bucket boundaries grow by 2% per bucket; values at or below the floor fall into the first bucket.
BUCKET_GROWTH = 1.02
VALUE_FLOOR = 1e-6

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_upper")


class QualitySignal(NamedTuple):
    """A quality signal defined as a ratio of count columns.

    ``least_spread`` is a floor on the interquartile range, so that low-variance groups do not
    reject every small deviation.
    """

    name: str
    formula: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 0.5, two_sided=True),
    QualitySignal("symbol_share", "n_symbols / n_words", 0.02),
    QualitySignal("upper_share", "n_upper / word_chars", 0.05),
    QualitySignal("dup_line_share", "n_dup_lines / n_lines", 0.1),
    QualitySignal("repeat_share", "n_repeat_words / n_words", 0.08),
)

_FAILS_BASE_RULES_SQL = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


def _line_counts(texts: TextBuffer) -> np.ndarray:
    """Return the total and distinct counts of non-blank lines for each text."""
    raw_texts = to_binary_array(texts.data, texts.offsets).to_pylist()
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    )
    return np.array(
        [(len(lines), len(set(lines))) for lines in lines_per_text], np.int64
    ).T


def _compute_text_counts(texts: TextBuffer) -> pa.Array:
    data, words = texts.data, texts.words()
    n_lines, n_distinct_lines = _line_counts(texts)
    counts = (
        np.diff(words.offsets),
        segment_sums(~is_space(data) & ~in_range(data, b"\x80\xbf"), texts.offsets),
        segment_sums(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), texts.offsets
        ),
        n_lines - n_distinct_lines,
        segment_sums(in_repeated_window(words, REPEAT_WINDOW), words.offsets),
        n_lines,
        segment_sums(in_range(data, b"AZ"), texts.offsets),
    )
    return pa.StructArray.from_arrays(list(map(pa.array, counts)), COUNTS)


def compute_quality_metrics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols``, ``lang``, ``source``, the ``COUNTS`` columns and ``base_failed``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by any 8-gram that occurs at least twice in the text.
    """
    counts = apply_text_kernel(
        _compute_text_counts, f"struct<{', '.join(f'{name}: long' for name in COUNTS)}>"
    )
    counts_df = docs.select(*passthrough_cols, "lang", "source", counts.alias("counts"))
    flattened_df = counts_df.select("*", "counts.*").drop("counts")
    return flattened_df.withColumn("base_failed", F.expr(_FAILS_BASE_RULES_SQL))


def build_quantile_sketches(
    metrics_df: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Count documents that pass the base rules, grouped by lang, source, signal and bucket."""
    stack_args = ", ".join(f"'{signal.name}', {signal.formula}" for signal in signals)
    bucket = F.ceil(
        F.log(BUCKET_GROWTH, F.greatest("value", F.lit(VALUE_FLOOR)))
    ).alias("bucket")
    return (
        metrics_df.where("NOT base_failed")
        .selectExpr(
            "lang", "source", f"stack({len(signals)}, {stack_args}) AS (signal, value)"
        )
        .groupBy("lang", "source", "signal", bucket)
        .count()
    )


def compute_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    spreads: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute ``<signal>_low`` and ``<signal>_high`` thresholds, one row per language and source.

    Thresholds lie ``spreads`` interquartile ranges beyond the quartiles, so they are robust to
    outliers in up to 25% of a group. Groups with fewer than ``min_documents`` documents fall back
    to the merged sketch for their language, or for the whole corpus if that is also too small.
    """
    group_cols = ["lang", "source", "level"]
    rollup_df = sketches.groupingSets(
        [["signal", "bucket", *["lang", "source"][:depth]] for depth in range(3)],
        *("signal", "bucket", "lang", "source"),
    ).agg(F.grouping_id().alias("level"), F.sum("count").alias("count"))
    sketch_window = Window.partitionBy(*group_cols, "signal")
    cumulative_df = rollup_df.withColumns(
        {
            "up_to": F.sum("count").over(sketch_window.orderBy("bucket")),
            "n": F.sum("count").over(sketch_window),
        }
    )

    def estimate_quantile(signal: QualitySignal, probability: float) -> Column:
        reaches_quantile = (F.col("signal") == signal.name) & (
            F.col("up_to") >= probability * F.col("n")
        )
        return F.pow(
            BUCKET_GROWTH, F.min(F.when(reaches_quantile, F.col("bucket"))) - 0.5
        )

    threshold_cols = []
    for signal in signals:
        q1 = estimate_quantile(signal, 0.25)
        q3 = estimate_quantile(signal, 0.75)
        margin = spreads * F.greatest(q3 - q1, F.lit(signal.least_spread))
        threshold_cols.append(
            F.when(F.lit(signal.two_sided), q1 - margin).alias(f"{signal.name}_low")
        )
        threshold_cols.append((q3 + margin).alias(f"{signal.name}_high"))
    eligible_df = cumulative_df.where(f"n >= {min_documents} OR level = 3")
    thresholds_df = store(
        eligible_df.groupBy(*group_cols).agg(F.struct(*threshold_cols).alias("bounds"))
    )

    fallback_keys_expr = (
        "stack(3, lang, source, 0, lang, NULL, 1, NULL, NULL, 3) AS (l, s, v)"
    )
    candidates_df = (
        sketches.select("lang", "source").distinct().selectExpr("*", fallback_keys_expr)
    )
    return (
        candidates_df.alias("own")
        .join(
            thresholds_df.alias("f"),
            F.expr("l <=> f.lang AND s <=> f.source AND v = f.level"),
        )
        .groupBy("own.lang", "own.source")
        .agg(F.min_by("bounds", "level").alias("bounds"))
        .select("lang", "source", "bounds.*")
    )


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds_df: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Join precomputed thresholds and add ``kept`` and ``failed_rules``. Bounds are inclusive."""

    def build_failure_expr(signal: QualitySignal) -> Column:
        out_of_bounds = (
            f"{signal.formula} NOT BETWEEN {signal.name}_low AND {signal.name}_high"
        )
        return F.expr(
            f"CASE WHEN base_failed THEN NULL WHEN {out_of_bounds} THEN '{signal.name}' END"
        )

    failed_rules = F.array_compact(F.array(*map(build_failure_expr, signals)))
    # Serialize the join key as JSON so that rows with a null language or source still match.
    join_key = F.to_json(F.struct("lang", "source"))
    thresholds_df = thresholds_df.withColumn("_group", join_key).drop("lang", "source")
    joined_df = lookup_join(
        metrics_df.withColumn("_group", join_key), thresholds_df, "_group", "left"
    )
    passes_rules = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return joined_df.withColumns(
        {"kept": passes_rules, "failed_rules": failed_rules}
    ).drop(*thresholds_df.columns)


def apply_quality_rules(
    docs: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Evaluate every row against thresholds computed from ``docs``, scanning the text only once.

    A null language or source forms its own group. Null and empty texts have no words and fail the
    base rules. Duplicate rows and rows with null IDs are counted and evaluated like any other row.
    Texts are never chunked, and need up to 24 bytes of working memory per byte of prose.
    """
    metrics_df = store(compute_quality_metrics(docs, "doc_id"))
    return apply_thresholds(
        metrics_df,
        store(
            compute_thresholds(
                store(build_quantile_sketches(metrics_df, signals)), signals
            )
        ),
        signals,
    )


def filter_by_quality_rules(
    docs: DataFrame,
    thresholds_df: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Return the rows that pass thresholds from ``compute_thresholds``, preserving the input schema.

    Rows in a group without thresholds are checked against the base rules only.
    """
    evaluated_df = apply_thresholds(
        compute_quality_metrics(docs, F.struct("*").alias("row")),
        thresholds_df,
        signals,
    )
    return evaluated_df.where("kept").select("row.*")
