"""Resumable analysis of a landing folder across multiple runs, any of which may be interrupted."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.names import is_logger_file
from wakeline.functions.values import alias_columns
from wakeline.operators.skew import lookup_join
from wakeline.operators.timing import select_track
from wakeline.plans.analysis import FINAL_SCHEMA, final_rows
from wakeline.plans.ingest import FAILURE_LOG_SCHEMA, add_analysis_date
from wakeline.schema import LINE_KEYS, TRACK_KEYS
from wakeline.session import run_concurrently
from wakeline.sources.batch_table import BATCH_COLUMN, BatchTable
from wakeline.sources.landing import Landing
from wakeline.sources.logger import UNREADABLE, LoggerFiles
from wakeline.sources.scratch import materialize, scratch_scope
from wakeline.sources.sinks import (
    candidate_partitions,
    create_small_df,
    track_partition_sql,
)
from wakeline.sources.text_files import LineSource

# File statuses. A file that could not be read is ``UNREADABLE`` and, like a pending file, is picked
# up by the next run. ``DONE`` and ``FAILED`` are terminal until the file changes.
PENDING = "pending"
DONE = "done"
FAILED = "failed"

_LISTING_SCHEMA = "file_name string, uploaded_at timestamp_ntz, n_bytes bigint"
_LEDGER_SCHEMA = (
    f"{_LISTING_SCHEMA}, status string, replaced boolean, run_number bigint, n_rows bigint,"
    " time_travel double, step string, reason string, line_no bigint, error string"
)


class ResumableAnalysis:
    """Maintains the ``ledger``, ``rows`` and ``failures`` tables under an output directory.

    Each run writes two ledger batches: first the pending files, and finally their outcomes. The
    second batch commits the run. Rows from an uncommitted run are never read; the next run reuses
    its run number and overwrites them.

    A file in a folder is reprocessed if its size or timestamp changes, e.g. because its upload
    continued or a malformed line was fixed. It is then flagged as ``replaced``, and only its latest
    rows are returned.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._rows = BatchTable(
            spark, f"{output_dir}/rows", FINAL_SCHEMA, order=(*TRACK_KEYS, *LINE_KEYS)
        )
        self._ledger = BatchTable(
            spark, f"{output_dir}/ledger", _LEDGER_SCHEMA, ["file_name"]
        )
        self._failures = BatchTable(spark, f"{output_dir}/failures", FAILURE_LOG_SCHEMA)

    def _finished_runs(self) -> int:
        return (self._ledger.last_batch() or 0) // 2

    def take_stock(self, source: Landing | LineSource) -> None:
        """Mark every new, changed or not yet read logger file as pending in the ledger."""
        ledger_df = self.ledger()
        is_terminal = F.col("status").isin(DONE, FAILED)
        empty_listing_df = create_small_df(self._spark, [], _LISTING_SCHEMA)
        version = F.struct("uploaded_at", "n_bytes")
        known_df = ledger_df.select(
            "file_name", "status", "replaced", version.alias("known")
        )
        has_changed = F.col("n_bytes").isNotNull() & (version != F.col("known"))
        with scratch_scope(self._spark):
            listing_df = Landing.of(self._spark, source).listing.where(is_logger_file())
            with_size_df = empty_listing_df.unionByName(
                listing_df, allowMissingColumns=True
            )
            listed_df = with_size_df.select(empty_listing_df.columns)
            to_process_df = (
                listed_df.join(known_df, "file_name", "left")
                .where(F.isnull("status") | ~is_terminal | has_changed)
                .withColumn(
                    "replaced", (is_terminal | F.col("replaced")).eqNullSafe(True)
                )
                .drop("status", "known")
            )
            unlisted_df = ledger_df.where(~is_terminal).join(
                listed_df, "file_name", "left_anti"
            )
            pending_df = materialize(
                to_process_df.union(unlisted_df.select(to_process_df.columns))
            )
            if not pending_df.isEmpty():
                batch_id = 2 * self._finished_runs() + 1
                self._ledger.upsert(
                    pending_df.withColumn("status", F.lit(PENDING)), batch_id
                )

    def analyse_pending(self, source: LineSource) -> None:
        """Analyse the files marked pending by ``take_stock``, without listing or opening others."""
        run_number = self._finished_runs() + 1
        if self._ledger.last_batch() != 2 * run_number - 1:
            return
        batch_df = self._ledger.read_batches([2 * run_number - 1])
        pending_df = batch_df.select("file_name", "uploaded_at", "n_bytes", "replaced")
        with scratch_scope(self._spark):
            files = LoggerFiles.read(Landing(source, pending_df))
            final_df = final_rows(files)
            stored_df, failures_df = run_concurrently(
                self._spark,
                lambda: replace(self._rows, part=track_partition_sql(final_df)).write(
                    final_df, run_number
                ),
                lambda: self._failures.write(
                    add_analysis_date(files.failures(pending_df)), run_number
                ),
            )
        agg_exprs = alias_columns(
            n_rows=F.count("*"), time_travel=F.max_by("time_travel", "line_no")
        )
        status = F.when(F.col("reason").isNull(), DONE).when(
            F.col("reason") != UNREADABLE, FAILED
        )
        outcomes_df = (
            pending_df.join(
                stored_df.groupBy("file_name").agg(*agg_exprs), "file_name", "left"
            )
            .join(failures_df.drop("analysis_date"), "file_name", "left")
            .fillna({"n_rows": 0})
            .withColumn("status", status.otherwise(UNREADABLE))
            .withColumn("run_number", F.lit(run_number).cast("bigint"))
        )
        self._ledger.upsert(outcomes_df, 2 * run_number)

    def run(self, source: Landing | LineSource) -> None:
        """Discover pending files and analyse them."""
        self.take_stock(source)
        self.analyse_pending(source.source if isinstance(source, Landing) else source)

    def ledger(self) -> DataFrame:
        """Return each file's size, status and last run, with its row count and travel time or error."""
        return self._ledger.read().drop(BATCH_COLUMN)

    def failures(self) -> DataFrame:
        """Return the failure log of all committed runs, with one entry per failed file and run."""
        log_df = self._failures.read(through=self._finished_runs())
        return log_df.withColumnRenamed(BATCH_COLUMN, "run_number")

    def _current_rows(self, partitions: Iterable[int] | None = None) -> DataFrame:
        n_runs = self._finished_runs()
        rows_df = self._rows.read(n_runs, partitions)
        replaced_df = self._ledger.read(through=2 * n_runs).where("replaced")
        if replaced_df.isEmpty():
            return rows_df.drop(BATCH_COLUMN)
        latest_runs_df = materialize(replaced_df.select("file_name", "run_number"))
        is_latest = F.coalesce("run_number", BATCH_COLUMN) == F.col(BATCH_COLUMN)
        joined_df = lookup_join(rows_df, latest_runs_df, "file_name", "left")
        return joined_df.where(is_latest).drop(BATCH_COLUMN, "run_number")

    def rows(self) -> DataFrame:
        """Return the final rows of every file, from the latest committed run that read it."""
        return self._current_rows()

    def track(self, animal_id: int, trip: int) -> DataFrame:
        """Return one track's final rows, reading only the one partition per run that can contain it."""
        partitions = (
            self._spark.range(1).select(candidate_partitions(animal_id, trip)).first()
        )
        return select_track(self._current_rows(partitions), animal_id, trip)


def analyse_folder(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Analyse only the files not yet completed by earlier runs with the same output directory.

    Returns the ledger. Unreadable files are logged and retried on the next run. Files that have
    changed since they were analysed are reprocessed.
    """
    analysis = ResumableAnalysis(spark, output_dir)
    analysis.run(folder)
    return analysis.ledger()
