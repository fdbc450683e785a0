"""Tests for streaming jobs under out-of-order input, restarts and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.least_squares import load_complete_features, linear_r2
from tests.odd_tables import timestamp_at, generate_labelled_rows, write_tables
from wakeline.learning.network import get_first_valid_network
from wakeline.queries import evaluation_sql, logger_sql, models_sql, streams, tracks_sql
from wakeline.schema import TABLE_SCHEMAS, TRACK_KEYS
from wakeline.sources import batch_table
from wakeline.sources.batch_table import BatchTable
from wakeline.sources.sinks import read_result
from wakeline.sources.tables import read_table
from wakeline.streaming.errors import ErrorMonitorJob
from wakeline.streaming.job import StreamJob
from wakeline.streaming.logger import LineIngestJob
from wakeline.streaming.models import (
    DirectionScoringJob,
    LinearRefitJob,
    OnlineTrainingJob,
)
from wakeline.streaming.sources import deliver, stream_table
from wakeline.streaming.speeds import IncrementalSpeedsJob
from wakeline.streaming.tracks import SurfaceMeansJob, TrackStatusJob


def split_into_batches(spark, folder: str, table: str) -> list:
    """Split a table round-robin into three batches, separating duplicates and adjacent rows."""
    rows = read_table(spark, folder, table).collect()
    return [
        spark.createDataFrame(rows[offset::3], TABLE_SCHEMAS[table]).coalesce(1)
        for offset in (2, 0, 1)
    ]


def run_batches_with_failure(job: StreamJob, batches: list):
    """Run the batches, failing the second after it is written so that the restart replays it."""
    original_store = job.store

    def store_and_fail(df, batch_id):
        original_store(df, batch_id)
        raise InterruptedError

    deliver(job, batches[:1])
    job.store = store_and_fail
    with pytest.raises(StreamingQueryException):
        deliver(job, batches[1:2])
    job.store = original_store
    return deliver(job, batches[2:])


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        pytest.param(SurfaceMeansJob, "fixes", tracks_sql.SURFACE_MEANS, id="means"),
        pytest.param(TrackStatusJob, "fixes", tracks_sql.TRACK_STATUS, id="status"),
        pytest.param(
            ErrorMonitorJob, "predictions", evaluation_sql.RUN_ERRORS, id="errors"
        ),
    ],
)
def test_aggregates_handle_late_data_and_batch_replay(
    spark, odd_dir, tmp_path, job, table, statement
):
    result = run_batches_with_failure(
        job(spark, str(tmp_path)), split_into_batches(spark, odd_dir, table)
    )
    assert_matches_sql(result, statement, odd_dir)


def test_means_use_no_state_store_and_late_fix_updates_only_its_bin(
    spark, tmp_path, monkeypatch
):
    month_seconds = 28 * 86_400
    load_calls = []
    original_load = BatchTable._load
    rows = [
        (
            i,
            1,
            1,
            timestamp_at(month_seconds * (i // 10) + 60 * i),
            0.0,
            i / 2,
            None,
            0.0,
        )
        for i in range(70)
    ]
    folder = write_tables(tmp_path, fixes=rows)
    fixes = read_table(spark, folder, "fixes")
    job = SurfaceMeansJob(spark, folder)
    monkeypatch.setattr(batch_table, "BATCHES_PER_SNAPSHOT", 3)
    deliver(
        job,
        [fixes.where(f"seq DIV 10 = {batch_id} AND seq != 2") for batch_id in range(7)],
    )
    monkeypatch.setattr(
        BatchTable,
        "_load",
        lambda t, dirs: load_calls.append(dirs) or original_load(t, dirs),
    )
    result = deliver(job, [fixes.where("seq = 2")])

    assert_matches_sql(result, tracks_sql.SURFACE_MEANS, folder)
    assert not (tmp_path / "checkpoint" / "state").exists() and len(load_calls[0]) == 1
    rows_per_batch = [
        read_result(spark, f"{folder}/sums/batch-{n}").count() for n in range(8)
    ]
    assert rows_per_batch == [2] * 7 + [1]
    underwater_df = fixes.withColumn("depth", F.lit(9.0))
    assert_matches_sql(deliver(job, [underwater_df]), tracks_sql.SURFACE_MEANS, folder)


def test_lines_are_ingested_exactly_once(spark, odd_dir, tmp_path):
    job = LineIngestJob(spark, str(tmp_path))
    accepted_df = run_batches_with_failure(
        job, split_into_batches(spark, odd_dir, "logger_lines")
    )
    assert_matches_sql(accepted_df, logger_sql.ACCEPTED_LINES, odd_dir)
    assert_matches_sql(job.quarantine(), logger_sql.REJECTED_LINES, odd_dir)


def test_predictions_are_written_exactly_once(spark, odd_dir, tmp_path):
    network = get_first_valid_network(read_table(spark, odd_dir, "saved_models"))
    job = DirectionScoringJob(spark, str(tmp_path), network)
    result = run_batches_with_failure(
        job, split_into_batches(spark, odd_dir, "feature_rows")
    )
    assert_matches_sql(result, models_sql.FIRST_MODEL_PREDICTIONS, odd_dir)


def test_linear_refit_is_idempotent_on_batch_replay(spark, odd_dir, tmp_path):
    job = LinearRefitJob(spark, str(tmp_path))
    result = run_batches_with_failure(
        job, split_into_batches(spark, odd_dir, "feature_rows")
    )
    baseline_job = LinearRefitJob(spark, f"{tmp_path}/at_once")
    baseline_job.catch_up(stream_table(spark, odd_dir, "feature_rows"))
    assert_same_rows(result, baseline_job.result())


def test_speeds_are_corrected_by_late_fixes(spark, odd_dir, tmp_path):
    fixes = read_table(spark, odd_dir, "fixes")
    arrival_group = F.least(F.pmod(F.hash("seq"), F.lit(25)), F.lit(2))
    job = IncrementalSpeedsJob(spark, str(tmp_path), slot_minutes=1)
    result = run_batches_with_failure(
        job, [fixes.where(arrival_group == group) for group in (2, 1, 0)]
    )
    assert_matches_sql(result, tracks_sql.SPEEDS_WITHOUT_POSITIONS, odd_dir)


def test_late_fix_rewrites_only_adjacent_rows(spark, tmp_path):
    rows = [
        (i, 1, 1, timestamp_at(60 * i), 0.0, None if i == 2 else 1.0, i / 1e3, 0.0)
        for i in range(200)
    ]
    folder = write_tables(tmp_path, fixes=rows)
    fixes = read_table(spark, folder, "fixes")
    job = IncrementalSpeedsJob(spark, folder, slot_minutes=1)
    is_late = F.col("seq").isin(0, 100)
    result = deliver(job, [fixes.where(~is_late), fixes.where(is_late)])
    assert_matches_sql(result, tracks_sql.SPEEDS_WITHOUT_POSITIONS, folder)
    rewritten_rows = read_result(spark, f"{folder}/speeds/batch-1").collect()
    assert sorted(row.seq for row in rewritten_rows) == [1, 3, 100, 101, 102]


def test_late_fix_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    rows = [
        (i, i % 12, 1, timestamp_at(10 * i), 0.0, 1.0, i / 1e4, 0.0)
        for i in range(3000)
    ]
    folder = write_tables(tmp_path, fixes=rows)
    loaded_paths = []
    original_load = BatchTable._load
    fixes = read_table(spark, folder, "fixes")
    job = IncrementalSpeedsJob(spark, folder, slot_minutes=1)
    deliver(job, [fixes.where("seq != 1500")])
    monkeypatch.setattr(
        BatchTable,
        "_load",
        lambda t, dirs: loaded_paths.extend(dirs) or original_load(t, dirs),
    )
    result = deliver(job, [fixes.where("seq = 1500")])
    assert_matches_sql(result, tracks_sql.SPEEDS_WITHOUT_POSITIONS, folder)
    for table in ("history", "slots"):
        (partition_path,) = (
            path for path in loaded_paths if f"/{table}/batch-0/" in path
        )
        assert (
            "/part=" in partition_path
            and len(list(tmp_path.glob(f"{table}/batch-0/*/part=*"))) > 4
        )


def test_network_outperforms_linear_baseline_on_unseen_tracks(spark, medium_dir):
    first_batch, *later_batches = sorted(
        streams.stream_network_learning(spark, medium_dir).collect()
    )
    features = load_complete_features(medium_dir)
    assert first_batch.r2 is None and sum(
        batch.n_rows for batch in [first_batch, *later_batches]
    ) == len(features)
    assert sum(batch.n_tracks for batch in [first_batch, *later_batches]) == len(
        features.groupby(list(TRACK_KEYS))
    )
    assert later_batches[-1].r2 > linear_r2(features)


def test_online_training_is_idempotent_on_batch_replay(spark, tmp_path):
    folder = write_tables(
        tmp_path, feature_rows=generate_labelled_rows(900, missing=0.02)
    )
    baseline_job, failing_job = (
        OnlineTrainingJob(spark, f"{folder}/{name}") for name in ("calm", "crashing")
    )
    batches = split_into_batches(spark, folder, "feature_rows")
    assert_same_rows(
        run_batches_with_failure(failing_job, batches), deliver(baseline_job, batches)
    )
    assert (baseline_job.network().units == failing_job.network().units).all()
