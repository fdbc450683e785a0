"""Ingestion jobs for the landing directory: file inventory, parsing and failure logging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.inventory import files_per_animal, folder_totals
from wakeline.schema import LINE_KEYS
from wakeline.session import run_concurrently
from wakeline.sources.landing import Landing
from wakeline.sources.logger import (
    TYPED_COLUMNS,
    LoggerFiles,
    get_accepted_lines,
    find_failures,
    judge_every_line,
    unreadable_to_failures,
    get_rejected_lines,
)
from wakeline.sources.sinks import (
    create_small_df,
    write_by_track,
    write_report,
    write_table,
)
from wakeline.sources.text_files import LineSource

FAILURE_LOG_SCHEMA = "analysis_date date, file_name string, step string, reason string, line_no bigint, error string"


def write_animal_counts(listing_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each animal's files and trips to the CSV table ``trips_per_animal``."""
    counts_df = files_per_animal(listing_df)
    return write_table(counts_df, f"{output_dir}/trips_per_animal", file_format="csv")


def write_folder_summary(listing_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the directory totals to the text report ``summary``, and return them as one row."""
    spark = listing_df.sparkSession
    totals_df = folder_totals(listing_df)
    row = totals_df.first()
    labels = ("Files", "Animals", "Mean trips per animal", "Misnamed files")
    write_report(spark, f"{output_dir}/summary", dict(zip(labels, row)))
    return create_small_df(spark, [row.asDict()], totals_df.schema.toDDL())


def add_analysis_date(failures_df: DataFrame) -> DataFrame:
    """Prepend the current date as ``analysis_date`` to turn failures into log entries."""
    return failures_df.select(F.current_date().alias("analysis_date"), "*")


def write_failure_log(failures_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the JSON log ``failures``. Files that can be analysed are not logged."""
    return write_table(
        add_analysis_date(failures_df), f"{output_dir}/failures", file_format="json"
    )


def check_files(
    spark: SparkSession, source: Landing | LineSource, output_dir: str
) -> DataFrame:
    """Validate the files and log those that cannot be analysed, without running the analysis."""
    return write_failure_log(find_failures(Landing.of(spark, source)), output_dir)


def read_latest_exports(landing: Landing, output_dir: str) -> LoggerFiles:
    """Parse the listed files, log the unreadable ones, and keep the latest export of each track."""
    files = LoggerFiles.read(landing)
    latest_exports, _ = run_concurrently(
        landing.listing.sparkSession,
        lambda: files.one_per_track(landing.listing),
        lambda: write_failure_log(files.failures(landing.listing), output_dir),
    )
    return latest_exports


def ingest_files(
    spark: SparkSession, source: Landing | LineSource, output_dir: str
) -> DataFrame:
    """Write the rows of all readable files to ``fixes`` by track, and log the remaining files."""
    landing = Landing.of(spark, source)
    files = LoggerFiles.read(landing, listed_only=False)
    fixes, _ = run_concurrently(
        spark,
        lambda: write_by_track(files.fixes(), f"{output_dir}/fixes", LINE_KEYS),
        lambda: write_failure_log(files.failures(landing.all_names()), output_dir),
    )
    return fixes.select(*TYPED_COLUMNS)


def salvage_lines(
    spark: SparkSession, source: Landing | LineSource, output_dir: str
) -> DataFrame:
    """Write valid lines to ``accepted`` and invalid lines to ``quarantine``, and return the latter.

    Files that cannot be read at all are logged in ``failures``.
    """
    scan = Landing.of(spark, source).scan(judge_every_line, listed_only=False)
    quarantine_df, *_ = run_concurrently(
        spark,
        lambda: write_table(get_rejected_lines(scan.rows), f"{output_dir}/quarantine"),
        lambda: write_by_track(
            get_accepted_lines(scan.rows), f"{output_dir}/accepted", LINE_KEYS
        ),
        lambda: write_failure_log(unreadable_to_failures(scan.unreadable), output_dir),
    )
    return quarantine_df
