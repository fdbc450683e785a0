"""Queries on raw logger files: the tables ``logger_files`` and ``logger_lines``."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.learning.sittings import Budget
from wakeline.plans import analysis, charts, ingest, season
from wakeline.plans.datasets import compose_archive
from wakeline.plans.resume import ResumableAnalysis
from wakeline.plans.study import run_study
from wakeline.plans.track_store import TrackStore
from wakeline.schema import LABELLED_COLUMNS, TRACK_KEYS
from wakeline.sources.landing import Landing
from wakeline.sources.logger import profile_files
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.sinks import read_result
from wakeline.sources.tables import read_table


def _read_logger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "logger_lines")


def _read_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "logger_files")


def _read_landing(spark: SparkSession, tables_dir: str) -> Landing:
    return Landing(
        _read_logger_lines(spark, tables_dir), _read_file_listing(spark, tables_dir)
    )


def survey_trips_per_animal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the logger files and distinct trips per animal."""
    return ingest.write_animal_counts(
        _read_file_listing(spark, tables_dir), new_scratch_path(spark, "inventory")
    )


def survey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the landing folder in one row: files, animals, mean trips and misnamed files."""
    return ingest.write_folder_summary(
        _read_file_listing(spark, tables_dir), new_scratch_path(spark, "inventory")
    )


def logger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse valid logger files into typed fixes, taking the track key from the file name."""
    return ingest.ingest_files(
        spark, _read_logger_lines(spark, tables_dir), new_scratch_path(spark, "ingest")
    )


def logger_failure_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the logger files that fail validation, with the step, reason and line number."""
    failure_log = ingest.check_files(
        spark, _read_landing(spark, tables_dir), new_scratch_path(spark, "check")
    )
    return failure_log.select("file_name", "step", "reason", "line_no")


def logger_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lines quarantined by line-level validation of the logger files."""
    return ingest.salvage_lines(
        spark, _read_logger_lines(spark, tables_dir), new_scratch_path(spark, "salvage")
    )


def logger_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each logger file: its layout and counts of malformed, duplicate and invalid lines."""
    return profile_files(_read_logger_lines(spark, tables_dir))


def trajectory_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a cleaned track with features and direction labels from each valid logger file."""
    return analysis.analyse_files(
        spark,
        _read_logger_lines(spark, tables_dir),
        new_scratch_path(spark, "analysis"),
    )


def stage_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the snapshot name and row count for each file and analysis stage."""
    return analysis.save_stages(
        spark,
        _read_logger_lines(spark, tables_dir),
        new_scratch_path(spark, "analysis"),
    )


def stage_dataset_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the study dataset using only the final-stage snapshot of each track."""
    output_dir = new_scratch_path(spark, "handover")
    analysis.save_stages(
        spark, _read_landing(spark, tables_dir), output_dir, one_per_track=True
    )
    dataset = compose_archive(spark, output_dir, output_dir)
    return dataset.select(*TRACK_KEYS, "row_no", "pengs_trips", *LABELLED_COLUMNS)


def stage_map_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each track's polyline before, during and after cleaning, including outlier points."""
    polylines = charts.map_stages(
        spark, _read_landing(spark, tables_dir), new_scratch_path(spark, "maps")
    )
    return polylines.select(
        "pengs_trips", "stage", "piece", "n_points", "n_west", "points"
    )


def logger_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each trip's fixes, dives, cleaned path and median speed from its raw file."""
    return season.report_trips(
        spark, _read_landing(spark, tables_dir), new_scratch_path(spark, "trips")
    )


def logger_direction_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the first valid saved network on each track in the raw files."""
    landing = _read_landing(spark, tables_dir)
    models = read_table(spark, tables_dir, "saved_models")
    return season.score_files(spark, landing, models, new_scratch_path(spark, "season"))


def trajectory_analysis_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process the older half of the files, resume on all of them, and return the run ledger."""
    landing = _read_landing(spark, tables_dir)
    output_dir = new_scratch_path(spark, "resumed-analysis")
    ResumableAnalysis(spark, output_dir).run(landing.in_upload_order(2)[0])
    resumed_analysis = ResumableAnalysis(spark, output_dir)
    resumed_analysis.run(landing)
    return resumed_analysis.ledger().select(
        "file_name", "run_number", "status", "n_rows"
    )


def track_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the files in two batches and return the latest stored export of each track."""
    store = TrackStore(spark, new_scratch_path(spark, "track-store"))
    for batch in _read_landing(spark, tables_dir).in_upload_order(2):
        store.load(batch)
    return store.rows().select(*TRACK_KEYS, "line_no", "file_name", *LABELLED_COLUMNS)


def study_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full study, from raw files to a tuned network, and return one row per test run."""
    return run_study(
        spark, _read_landing(spark, tables_dir), new_scratch_path(spark, "study")
    )


def study_chart_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full study and return the count and range of the values in each chart."""
    output_dir = new_scratch_path(spark, "study")
    run_study(spark, _read_landing(spark, tables_dir), output_dir)
    return read_result(spark, f"{output_dir}/charts/contents")


def study_in_sittings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the study on two hidden layer sizes, pausing mid-search and resuming from saved state."""
    landing = _read_landing(spark, tables_dir)
    output_dir = new_scratch_path(spark, "study")
    param_grid = {"hidden_size": (5, 10)}
    run_study(spark, landing, output_dir, param_grid, Budget(jobs=3))
    return run_study(spark, landing, output_dir, param_grid)
