"""Queries that run streaming jobs over stored tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.learning.network import get_first_valid_network
from wakeline.operators.fates import trace_fixes
from wakeline.schema import TRACK_KEYS
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.tables import read_table
from wakeline.streaming.errors import ErrorMonitorJob
from wakeline.streaming.logger import LineIngestJob
from wakeline.streaming.models import (
    DirectionScoringJob,
    LinearRefitJob,
    OnlineTrainingJob,
)
from wakeline.streaming.sources import replay, stream_table
from wakeline.streaming.speeds import IncrementalSpeedsJob
from wakeline.streaming.track_table import TrackTableAppendJob
from wakeline.streaming.tracks import SurfaceMeansJob, TrackStatusJob


def stream_logger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse a stream of logger lines into typed fixes, quarantining invalid lines."""
    job = LineIngestJob(spark, new_scratch_path(spark, "line-ingest"))
    return job.catch_up(stream_table(spark, tables_dir, "logger_lines")).result()


def stream_five_minute_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute five-minute means of each track's surface readings from a stream of fixes."""
    job = SurfaceMeansJob(spark, new_scratch_path(spark, "surface-means"))
    return job.catch_up(stream_table(spark, tables_dir, "fixes")).result()


def stream_means_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay fixes in arrival order and return the five-minute means, updated for late data."""
    job = SurfaceMeansJob(spark, new_scratch_path(spark, "surface-means"))
    return replay(job, read_table(spark, tables_dir, "fixes"), arrival="seq")


def stream_track_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate streamed fixes into each track's readings, last contact and last surface position."""
    job = TrackStatusJob(spark, new_scratch_path(spark, "track-status"))
    return job.catch_up(stream_table(spark, tables_dir, "fixes")).result()


def stream_track_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay fixes in arrival order and return the incrementally computed speeds of all tracks."""
    job = IncrementalSpeedsJob(spark, new_scratch_path(spark, "live-speeds"))
    return replay(job, read_table(spark, tables_dir, "fixes"), arrival="seq")


def stream_track_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append fixes to a track table in arrival order and return each fix's analysis outcome."""
    job = TrackTableAppendJob(spark, new_scratch_path(spark, "track-table"))
    return trace_fixes(
        replay(job, read_table(spark, tables_dir, "fixes"), arrival="seq")
    )


def stream_direction_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score a stream of feature rows with the first valid saved network."""
    network = get_first_valid_network(read_table(spark, tables_dir, "saved_models"))
    job = DirectionScoringJob(
        spark, new_scratch_path(spark, "direction-scoring"), network
    )
    return job.catch_up(stream_table(spark, tables_dir, "feature_rows")).result()


def stream_error_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's error metrics and R2 from a prediction stream with redelivered records."""
    job = ErrorMonitorJob(spark, new_scratch_path(spark, "error-monitor"))
    return job.catch_up(stream_table(spark, tables_dir, "predictions")).result()


def stream_linear_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the labelled rows and return the refitted scaler and linear model."""
    job = LinearRefitJob(spark, new_scratch_path(spark, "linear-refit"))
    return replay(job, read_table(spark, tables_dir, "feature_rows"), arrival="row_id")


def stream_network_learning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the network on each replayed batch of tracks before training on that batch."""
    job = OnlineTrainingJob(spark, new_scratch_path(spark, "network-learning"))
    features_df = read_table(spark, tables_dir, "feature_rows")
    return replay(job, features_df, arrival="row_id", together=TRACK_KEYS)
