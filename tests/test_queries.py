"""Test every query that has an exact result against its reference SQL in DuckDB."""

import pytest

from tests.comparison import assert_matches_sql
from wakeline.queries import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    logger,
    logger_sql,
    models,
    models_sql,
    searches,
    searches_sql,
    streams,
    tracks,
    tracks_sql,
)

REFERENCE_SQL = {
    logger.survey_trips_per_animal: logger_sql.FILES_PER_ANIMAL,
    logger.survey_summary: logger_sql.FOLDER_TOTALS,
    logger.logger_ingest: logger_sql.INGESTED_FIXES,
    logger.logger_failure_log: logger_sql.FAILURE_LOG,
    logger.logger_line_quarantine: logger_sql.REJECTED_LINES,
    logger.logger_file_profile: logger_sql.FILE_PROFILES,
    logger.trajectory_analysis: logger_sql.FINAL_ROWS,
    logger.stage_snapshots: logger_sql.SNAPSHOT_SIZES,
    logger.trajectory_analysis_resume: logger_sql.LEDGER_AFTER_RESTART,
    logger.track_store_upsert: logger_sql.LATEST_TRACKS,
    logger.stage_dataset_handover: logger_sql.NUMBERED_DATASET,
    logger.stage_map_lines: logger_sql.STAGE_LINES,
    logger.logger_trip_report: logger_sql.TRIP_REPORTS,
    logger.logger_direction_scoring: logger_sql.TRACK_PREDICTION_ERRORS,
    tracks.surface_fixes: tracks_sql.SURFACE_FIXES,
    tracks.track_speeds: tracks_sql.SPEEDS,
    tracks.track_hops_consistent: tracks_sql.CONSISTENT_HOPS,
    tracks.speed_outlier_flags: tracks_sql.SPEED_OUTLIER_FLAGS,
    tracks.clean_fixes: tracks_sql.CLEAN_FIXES,
    tracks.movement_features: tracks_sql.MOVEMENT_FEATURES,
    tracks.cleaning_funnel: tracks_sql.CLEANING_FUNNEL,
    tracks.stored_track_table: tracks_sql.TRACED_FIXES,
    tracks.speed_limit_sweep: tracks_sql.SPEED_LIMIT_SWEEP,
    tracks.sigma_bounds_by_column: tracks_sql.SIGMA_BOUNDS,
    tracks.iterated_sigma_clipping: tracks_sql.ITERATIVE_SIGMA_CLIPPING,
    tracks.resample_five_minutes: tracks_sql.FIVE_MINUTE_MEANS,
    tracks.resample_interpolated: tracks_sql.INTERPOLATED_MEANS,
    tracks.longest_track_extract: tracks_sql.LONGEST_TRACK,
    tracks.track_clock_report: tracks_sql.TIMESTAMP_QUALITY_REPORT,
    tracks.speed_box_stats: tracks_sql.SPEED_BOXPLOT_STATS,
    tracks.temperature_histogram: tracks_sql.TEMPERATURE_HISTOGRAM,
    tracks.track_lines: tracks_sql.LINE_SEGMENTS,
    tracks.trip_summary: tracks_sql.TRIP_SUMMARIES,
    tracks.colony_outings: tracks_sql.OUTINGS,
    tracks.animal_daily_activity: tracks_sql.DAILY_ACTIVITY,
    tracks.dive_segments: tracks_sql.DIVES,
    tracks.fishing_map: tracks_sql.FISHING_MAP,
    tracks.sea_temperature_map: tracks_sql.TEMPERATURE_MAP,
    datasets.dataset_compose: datasets_sql.COMPOSED_DATASET,
    datasets.dataset_column_audit: datasets_sql.COLUMN_AUDIT,
    datasets.area_cut_overview: datasets_sql.AREA_CUT_OVERVIEW,
    datasets.dataset_track_lines: datasets_sql.DATASET_LINE_SEGMENTS,
    datasets.heading_map: datasets_sql.HEADING_MAP,
    datasets.scaler_fit: datasets_sql.FEATURE_STATISTICS,
    datasets.kfold_assign: datasets_sql.CONSECUTIVE_FOLDS,
    models.saved_model_scoring: models_sql.MODEL_PREDICTIONS,
    models.exported_model_scoring: models_sql.SCORABLE_ROW_PREDICTIONS,
    models.saved_model_leaderboard: models_sql.MODEL_LEADERBOARD,
    models.saved_model_feature_reliance: models_sql.FEATURE_IMPORTANCE,
    models.direction_persistence: models_sql.PERSISTENCE_ERRORS,
    models.trajectory_forecast: models_sql.TRACK_FORECASTS,
    evaluation.prediction_evaluation: evaluation_sql.EVALUATED_ROWS,
    evaluation.track_error_metrics: evaluation_sql.TRACK_METRICS,
    evaluation.run_r2: evaluation_sql.RUN_SCORES,
    evaluation.first_prediction_per_track: evaluation_sql.FIRST_VALUES,
    evaluation.circular_error_metrics: evaluation_sql.CIRCULAR_ERRORS,
    evaluation.track_error_stability: evaluation_sql.ERROR_STABILITY,
    evaluation.worst_tracks_per_run: evaluation_sql.WORST_TRACKS,
    evaluation.error_box_stats: evaluation_sql.ERROR_BOXPLOT_STATS,
    evaluation.error_box_stats_by_run: evaluation_sql.ERROR_BOXPLOT_STATS_BY_RUN,
    evaluation.prediction_scatter_grid: evaluation_sql.SCATTER_GRID,
    searches.cv_candidate_ranking: searches_sql.CANDIDATE_RANKING,
    searches.cv_top_candidates: searches_sql.TOP_CANDIDATES,
    searches.cv_best_report: searches_sql.SEARCH_WINNERS,
    searches.cv_pooled_std: searches_sql.POOLED_STDDEV,
    searches.cv_parameter_effects: searches_sql.HYPERPARAMETER_EFFECTS,
    searches.cv_remaining_fits: searches_sql.REMAINING_FITS,
    streams.stream_logger_ingest: logger_sql.ACCEPTED_LINES,
    streams.stream_five_minute_means: tracks_sql.SURFACE_MEANS,
    streams.stream_means_backfill: tracks_sql.SURFACE_MEANS,
    streams.stream_track_status: tracks_sql.TRACK_STATUS,
    streams.stream_track_speeds: tracks_sql.SPEEDS_WITHOUT_POSITIONS,
    streams.stream_track_table: tracks_sql.TRACED_FIXES,
    streams.stream_direction_scoring: models_sql.FIRST_MODEL_PREDICTIONS,
    streams.stream_error_monitor: evaluation_sql.RUN_ERRORS,
}

# Together, these queries cover every operator with special handling for oversized groups.
SKEW_AWARE_QUERIES = [
    logger.logger_file_profile,
    logger.trajectory_analysis,
    logger.stage_dataset_handover,
    logger.stage_map_lines,
    logger.logger_trip_report,
    tracks.track_speeds,
    tracks.track_hops_consistent,
    tracks.speed_limit_sweep,
    tracks.sigma_bounds_by_column,
    tracks.iterated_sigma_clipping,
    tracks.resample_interpolated,
    tracks.longest_track_extract,
    tracks.track_clock_report,
    tracks.speed_box_stats,
    tracks.temperature_histogram,
    tracks.track_lines,
    tracks.trip_summary,
    tracks.dive_segments,
    tracks.stored_track_table,
    datasets.dataset_compose,
    evaluation.prediction_evaluation,
    evaluation.error_box_stats,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(REFERENCE_SQL)
def test_query_matches_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), REFERENCE_SQL[query], medium_dir)


@parametrize_queries(REFERENCE_SQL)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL[query], odd_dir)


@parametrize_queries(SKEW_AWARE_QUERIES)
def test_chunking_and_salting_do_not_change_results(spark, odd_dir, as_if_huge, query):
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL[query], odd_dir)


@parametrize_queries(
    [logger.logger_ingest, tracks.resample_five_minutes, tracks.sea_temperature_map]
)
def test_time_zone_and_ansi_mode_do_not_change_results(
    spark, odd_dir, configure, query
):
    configure("spark.sql.session.timeZone", "America/New_York")
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL[query], odd_dir)


@parametrize_queries(
    [
        logger.survey_summary,
        logger.trajectory_analysis,
        logger.trajectory_analysis_resume,
        logger.stage_dataset_handover,
        logger.logger_trip_report,
        logger.logger_direction_scoring,
        tracks.longest_track_extract,
        tracks.stored_track_table,
        tracks.colony_outings,
        datasets.dataset_compose,
        datasets.scaler_fit,
        datasets.kfold_assign,
        models.saved_model_scoring,
        models.exported_model_scoring,
        models.trajectory_forecast,
        streams.stream_five_minute_means,
        streams.stream_track_speeds,
        streams.stream_track_table,
        streams.stream_direction_scoring,
        streams.stream_error_monitor,
    ]
)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), REFERENCE_SQL[query], empty_dir)
