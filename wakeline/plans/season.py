"""Jobs that summarise or score a season's raw files (one file per track) without training."""

from collections.abc import Iterable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.clock import epoch_micros, micros_to_seconds
from wakeline.functions.values import all_finite, in_study_area, alias_columns
from wakeline.learning.network import (
    get_first_valid_network,
    get_model_features,
    with_predictions,
)
from wakeline.operators.activity import summarise_trips
from wakeline.operators.cleaning import CLEAN, with_cleaning_status
from wakeline.operators.distributions import speed_boxes
from wakeline.operators.dives import numbered_dives
from wakeline.operators.evaluation import (
    PREDICTION_COLUMN,
    degree_errors,
    error_degrees,
)
from wakeline.operators.kinematics import surface_tracks, with_speeds
from wakeline.operators.lines import line_pieces
from wakeline.operators.ordered import OrderedGroups
from wakeline.operators.resample import bin_means
from wakeline.plans.analysis import final_rows
from wakeline.plans.ingest import read_latest_exports
from wakeline.schema import (
    FEATURES,
    LINE_KEYS,
    MEASUREMENT_COLUMNS,
    TIME_ORDER,
    TRACK_KEYS,
)
from wakeline.session import run_concurrently
from wakeline.sources.landing import Landing
from wakeline.sources.scratch import materialize
from wakeline.sources.sinks import TRACK_PARTITION_COLUMN, write_by_track, write_table
from wakeline.sources.text_files import LineSource


def _aggregate_by_track(rows: DataFrame, **aggregates: Column) -> DataFrame:
    return rows.groupBy(*TRACK_KEYS).agg(*alias_columns(**aggregates))


def _join_track_summaries(
    tracks_df: DataFrame, summaries: Iterable[DataFrame]
) -> DataFrame:
    return reduce(
        lambda left, right: left.join(right, list(TRACK_KEYS), "left"),
        summaries,
        tracks_df,
    )


def report_trips(
    spark: SparkSession, source: Landing | LineSource, output_dir: str
) -> DataFrame:
    """Write a summary of each trip's readings, dives, cleaned path and median speed to ``trips``.

    Also writes these tables, partitioned by track: ``fixes`` (the readings, usable by any job on
    fixes), ``dives``, ``speed_boxes``, ``lines`` and ``five_minute_tracks``. Readings are ordered
    by time, then by line.
    """
    files = read_latest_exports(Landing.of(spark, source), output_dir)

    def write_output(table_name: str, df: DataFrame, *sort_columns: str) -> DataFrame:
        return write_by_track(df, f"{output_dir}/{table_name}", sort_columns).drop(
            TRACK_PARTITION_COLUMN
        )

    def summarise_surface_tracks(tracks: OrderedGroups) -> list[DataFrame]:
        required_columns = (
            *MEASUREMENT_COLUMNS,
            "delta_micros",
            "delta_space",
            "speed",
            "passed",
        )
        with with_cleaning_status(with_speeds(tracks)).keep(
            *required_columns
        ).computed_once() as flagged_tracks:
            clean_tracks = flagged_tracks.where(F.col("passed") == CLEAN)
            return run_concurrently(
                spark,
                lambda: write_output(
                    "speed_boxes", speed_boxes(flagged_tracks), "stage"
                ),
                lambda: write_output(
                    "five_minute_tracks", bin_means(clean_tracks), "bin_start"
                ),
                lambda: materialize(summarise_trips(clean_tracks)),
                lambda: write_output(
                    "lines", line_pieces(clean_tracks, "datetime", "depth"), "piece"
                ),
            )

    fixes_df = write_output("fixes", files.sequenced_fixes(), *TIME_ORDER)
    # Each track comes from a single file, so file sizes are an upper bound on track sizes.
    sizes = files.verdicts.sizes
    dives_df, (speed_stats_df, bins_df, paths_df, _) = run_concurrently(
        spark,
        lambda: write_output("dives", numbered_dives(fixes_df, sizes=sizes), "dive_no"),
        lambda: summarise_surface_tracks(surface_tracks(fixes_df, sizes=sizes)),
    )
    dive_seconds = micros_to_seconds(
        F.sum(epoch_micros("end_time") - epoch_micros("start_time"))
    )
    summaries = (
        _aggregate_by_track(dives_df, n_dives=F.count("*"), dive_seconds=dive_seconds),
        paths_df.selectExpr(*TRACK_KEYS, "n_fixes AS n_clean", "path_km", "reach_km"),
        _aggregate_by_track(bins_df, n_bins=F.count("*")),
        speed_stats_df.where("stage = 'step3'").selectExpr(
            *TRACK_KEYS, "median AS median_speed"
        ),
    )
    zero_fill_columns = ("n_dives", "dive_seconds", "n_clean", "n_bins")
    trips_df = (
        _join_track_summaries(
            files.readable.withColumnRenamed("n_rows", "n_fixes"), summaries
        )
        .fillna(0, zero_fill_columns)
        .select(
            *TRACK_KEYS,
            "file_name",
            "n_fixes",
            *zero_fill_columns,
            "path_km",
            "reach_km",
            "median_speed",
        )
    )
    return write_table(trips_df, f"{output_dir}/trips")


def _predict(
    rows: DataFrame, models: DataFrame | PipelineModel
) -> tuple[DataFrame, Column]:
    """Return predictions for rows with finite features, and an array with the model's ID, if any."""
    if isinstance(models, PipelineModel):
        null_model_id = F.lit(None).cast("bigint").alias("model_id")
        predictions_df = models.transform(rows.where(all_finite(FEATURES)))
        return predictions_df.select(
            *rows.columns, null_model_id, PREDICTION_COLUMN
        ), F.array(null_model_id)
    networks = [network] if (network := get_first_valid_network(models)) else []
    model_ids = F.lit([model.model_id for model in networks]).cast("array<bigint>")
    return (
        with_predictions(rows.where(all_finite(get_model_features(models))), networks),
        model_ids,
    )


def score_files(
    spark: SparkSession,
    source: Landing | LineSource,
    models: DataFrame | PipelineModel,
    output_dir: str,
) -> DataFrame:
    """Apply a saved model to the cleaned rows in the study area.

    ``models`` is either a table of saved models, from which the first valid one is used, or a
    pipeline of any model family, which has no ``model_id``. Writes the scored rows to
    ``predictions``, partitioned by track, and per-track errors to ``track_errors``. Both tables are
    empty if there is no valid model.
    """
    files = read_latest_exports(Landing.of(spark, source), output_dir)
    final_df = materialize(final_rows(files))
    predictions_df, model_ids = _predict(final_df.where(in_study_area()), models)
    predictions_df = predictions_df.withColumn("ae_deg", error_degrees())
    scored_df = write_by_track(predictions_df, f"{output_dir}/predictions", LINE_KEYS)

    tracks_df = files.readable.select(
        *TRACK_KEYS, "file_name", F.explode(model_ids).alias("model_id")
    )
    summaries = (
        _aggregate_by_track(final_df, n_rows=F.count("*")),
        _aggregate_by_track(scored_df, **degree_errors()).withColumnRenamed(
            "n_rows", "n_scored"
        ),
    )
    errors_df = _join_track_summaries(tracks_df, summaries).fillna(
        0, ["n_rows", "n_scored"]
    )
    return write_table(errors_df, f"{output_dir}/track_errors")
