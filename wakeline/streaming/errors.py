"""Incremental error metrics per test run, tolerant of late, out-of-order and duplicate predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.values import all_finite, alias_columns
from wakeline.operators.evaluation import PREDICTION_COLUMN, RUN_COLUMN, absolute_error
from wakeline.schema import DEGREES_PER_UNIT, LABEL
from wakeline.session import run_concurrently
from wakeline.sources.batch_table import BATCH_COLUMN, BatchTable
from wakeline.sources.scratch import materialize
from wakeline.streaming.job import StreamJob

# Ranges of this many bitmap words (64 row ids each) are assigned round-robin to ``seen`` partitions.
WORDS_PER_RANGE = 2**18
SEEN_PARTITIONS = 256

_BITMAP_WORD_KEYS = (RUN_COLUMN, "word")
_SEEN_SCHEMA = f"{RUN_COLUMN} bigint, word bigint, bits bigint"
_SUMS_SCHEMA = (
    "n_rows bigint, absolute double, squared double, mean double, spread double,"
    " low double, high double, all_exact boolean"
)
_ERRORS_SCHEMA = f"{RUN_COLUMN} bigint, n_rows bigint, mae_deg double, rmse_deg double, r2 double, sums struct<{_SUMS_SCHEMA}>"


def _sums() -> Column:
    """Aggregate the error sums and the label's mean, sum of squared deviations and range."""
    error = absolute_error()
    sums = alias_columns(
        n_rows=F.count("*"),
        absolute=F.sum(error),
        squared=F.sum(error * error),
        mean=F.avg(LABEL),
        spread=F.var_pop(LABEL) * F.count("*"),
        low=F.min(LABEL),
        high=F.max(LABEL),
        all_exact=F.bool_and(error == 0),
    )
    return F.struct(*sums)


def _merge_sums(a: Column, b: Column) -> Column:
    """Merge two partial aggregates without catastrophic cancellation (Chan, Golub and LeVeque)."""
    n_rows = a["n_rows"] + b["n_rows"]
    mean_delta = b["mean"] - a["mean"]
    sums = alias_columns(
        n_rows=n_rows,
        absolute=a["absolute"] + b["absolute"],
        squared=a["squared"] + b["squared"],
        mean=a["mean"] + mean_delta * b["n_rows"] / n_rows,
        spread=a["spread"]
        + b["spread"]
        + mean_delta * mean_delta * a["n_rows"] * b["n_rows"] / n_rows,
        low=F.least(a["low"], b["low"]),
        high=F.greatest(a["high"], b["high"]),
        all_exact=a["all_exact"] & b["all_exact"],
    )
    return F.struct(*sums)


def _scores(sums: Column) -> list[Column]:
    """Compute the same metrics as ``degree_errors`` and ``r2`` from pre-aggregated sums."""
    has_variance = sums["low"] < sums["high"]
    raw_r2 = F.when(has_variance, 1 - F.try_divide(sums["squared"], sums["spread"]))
    return alias_columns(
        n_rows=sums["n_rows"],
        mae_deg=DEGREES_PER_UNIT * (sums["absolute"] / sums["n_rows"]),
        rmse_deg=DEGREES_PER_UNIT * F.sqrt(sums["squared"] / sums["n_rows"]),
        r2=F.when(
            sums["n_rows"] > 1, F.coalesce(raw_r2, sums["all_exact"].cast("double"))
        ),
    )


class ErrorMonitorJob(StreamJob):
    """Maintains running error metrics and R2 per test run, deduplicating redelivered predictions.

    The query is stateless, so no state accumulates on the executors. The ``seen`` table is a bitmap
    of the row ids already counted for each run, and a batch reads only the partitions covering its
    own row ids. Sums over the new rows are merged into the per-run totals in ``errors``.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        partition_expr = f"pmod(word DIV {WORDS_PER_RANGE}, {SEEN_PARTITIONS})"
        self._seen = BatchTable(
            spark,
            f"{output_dir}/seen",
            _SEEN_SCHEMA,
            _BITMAP_WORD_KEYS,
            partition_expr,
            order=["word"],
        )
        self._errors = self.table("errors", _ERRORS_SCHEMA, [RUN_COLUMN])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        bitmap_exprs = (
            "shiftright(row_id, 6) AS word",
            "shiftleft(1L, int(row_id & 63)) AS bit",
        )
        valid_df = stream_df.where(all_finite([LABEL, PREDICTION_COLUMN]))
        return valid_df.selectExpr(RUN_COLUMN, *bitmap_exprs, LABEL, PREDICTION_COLUMN)

    def _unseen(self, df: DataFrame, batch: int) -> DataFrame:
        """Return rows not counted by an earlier batch, with their bitmap word's previous ``bits``."""
        pruning_aggs = (
            F.collect_set(F.expr(self._seen.part)),
            F.min("word"),
            F.max("word"),
        )
        partitions, min_word, max_word = df.agg(*pruning_aggs).first()
        seen_df = self._seen.read(batch - 1, partitions).where(
            F.col("word").between(min_word, max_word)
        )
        joined_df = df.join(seen_df.drop(BATCH_COLUMN), list(_BITMAP_WORD_KEYS), "left")
        return materialize(
            joined_df.withColumn("bits", F.zeroifnull("bits")).where("bits & bit = 0")
        )

    def _with_stored(self, new_sums_df: DataFrame, batch: int) -> DataFrame:
        stored_df = self._errors.read(batch - 1).selectExpr(
            RUN_COLUMN, "sums AS earlier"
        )
        stored_sums = F.col("earlier")
        new_sums = F.col("sums")
        merged_sums = F.when(stored_sums.isNull(), new_sums).otherwise(
            _merge_sums(stored_sums, new_sums)
        )
        return new_sums_df.join(stored_df, RUN_COLUMN, "left").select(
            RUN_COLUMN, merged_sums.alias("sums")
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        deduped_df = materialize(batch_df.dropDuplicates([*_BITMAP_WORD_KEYS, "bit"]))
        unseen_df = (
            self._unseen(deduped_df, batch)
            if batch
            else deduped_df.selectExpr("*", "0L AS bits")
        )
        bitmap_df = unseen_df.groupBy(*_BITMAP_WORD_KEYS).agg(
            F.expr("bit_or(bits | bit) AS bits")
        )
        new_sums_df = unseen_df.groupBy(RUN_COLUMN).agg(_sums().alias("sums"))
        totals_df = self._with_stored(new_sums_df, batch) if batch else new_sums_df
        run_concurrently(
            self.spark,
            lambda: self._seen.upsert(bitmap_df, batch),
            lambda: self._errors.upsert(
                totals_df.select(RUN_COLUMN, *_scores(F.col("sums")), "sums"), batch
            ),
        )

    def result(self) -> DataFrame:
        return self._errors.read().drop("sums", BATCH_COLUMN)
