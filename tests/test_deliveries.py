"""Tests for track table appends (batch deliveries and streaming) and compaction."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.test_streaming import run_batches_with_failure
from tests.test_track_table import plan
from wakeline.cli import main
from wakeline.operators.fates import trace_fixes
from wakeline.operators.skew import MAX_GROUP_ROWS_KEY
from wakeline.operators.timing import select_track
from wakeline.plans.track_table import (
    add_delivery,
    compact_track_table,
    open_track_table,
    store_track_table,
)
from wakeline.queries import tracks, tracks_sql
from wakeline.sources.folders import estimate_input_bytes
from wakeline.sources.sinks import read_result, read_track, write_table
from wakeline.sources.tables import read_table
from wakeline.streaming.track_table import TrackTableAppendJob


@pytest.fixture(scope="module")
def fixes(spark, odd_dir):
    return read_table(spark, odd_dir, "fixes")


@pytest.fixture(scope="module")
def thirds(fixes):
    """Split the fixes by hash into three parts, each with rows from every longer track."""
    return [fixes.where(f"pmod(hash(seq), 3) = {part}") for part in range(3)]


def values(df) -> Counter:
    return Counter(map(repr, df.collect()))


def test_all_readers_include_deliveries_without_shuffle(
    spark, fixes, thirds, odd_dir, tmp_path
):
    folder = str(tmp_path / "the team's tracks")
    store_track_table(thirds[0], folder)
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    add_delivery(thirds[1], folder, "2024-03-01")
    add_delivery(thirds[2], folder, "late")
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in initial_mtimes.items()
    )

    features_df = tracks.movement_features(spark, folder)
    assert "Exchange" not in plan(features_df)
    assert_matches_sql(features_df, tracks_sql.MOVEMENT_FEATURES, odd_dir)
    stored_df = read_result(spark, f"{folder}/fixes")
    assert values(stored_df) == values(fixes)
    assert estimate_input_bytes(stored_df) == sum(
        file.stat().st_size for file in tmp_path.rglob("*.parquet")
    )

    track_df = read_track(spark, f"{folder}/fixes", 1, 1)
    assert len(track_df.inputFiles()) == 3
    assert_same_rows(track_df.select("seq"), select_track(fixes, 1, 1).select("seq"))
    open_track_table(spark, folder, "delivered")
    late_df = spark.sql(
        "SELECT * EXCEPT (delivery) FROM delivered WHERE delivery = 'late'"
    )
    assert values(late_df) == values(thirds[2])


def test_redelivery_overwrites_and_failed_delivery_leaves_table_unchanged(
    spark, thirds, tmp_path
):
    folder = str(tmp_path)
    store_track_table(thirds[0], folder, n_buckets=2)
    add_delivery(thirds[2], folder, "monday")
    add_delivery(thirds[1], folder, "monday")
    # Inject a synthetic failure into the write.
    failing_df = thirds[2].withColumn("temp", F.raise_error("lost").cast("double"))
    for delivery in ("monday", "tuesday"):
        with pytest.raises(PySparkException, match="lost"):
            add_delivery(failing_df, folder, delivery)
    assert values(open_track_table(spark, folder)) == values(thirds[0].union(thirds[1]))


def test_compaction_preserves_rows_and_rejects_compacted_deliveries(
    spark, fixes, thirds, tmp_path
):
    folder = str(tmp_path / "table")
    store_track_table(thirds[0], folder, n_buckets=2)
    add_delivery(thirds[1], folder, "monday")
    compact_track_table(spark, folder)
    thirds[2].write.parquet(f"{tmp_path}/new")
    main(["add", f"{tmp_path}/new", folder, "tuesday"])
    main(["compact", folder, "--buckets", "3", "--name", "compacted"])

    assert values(spark.table("compacted")) == values(fixes)
    version_dirs = (Path(folder, "fixes", f"version-{version}") for version in (2, 3))
    assert [
        len(list(version_dir.glob("*.parquet"))) for version_dir in version_dirs
    ] == [2, 3]
    for delivery in ("monday", "tuesday"):
        with pytest.raises(ValueError, match="absorbed"):
            add_delivery(thirds[1], folder, delivery)


def test_delivery_requires_valid_name_and_bucketed_table(fixes, tmp_path):
    with pytest.raises(FileNotFoundError):
        add_delivery(fixes, str(tmp_path), "monday")
    write_table(fixes, f"{tmp_path}/fixes")
    for delivery, expected_error in (
        ("../monday", "must match"),
        ("monday", "not bucketed"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            add_delivery(fixes, str(tmp_path), delivery)


def test_streaming_append_of_long_tracks_recovers_from_failure(
    spark, thirds, odd_dir, tmp_path, configure
):
    configure(MAX_GROUP_ROWS_KEY, 100)
    job = TrackTableAppendJob(spark, str(tmp_path), n_buckets=3)
    result_df = run_batches_with_failure(job, thirds)
    assert_matches_sql(trace_fixes(result_df), tracks_sql.TRACED_FIXES, odd_dir)

    # A micro-batch may be replayed after it has been compacted.
    compact_track_table(spark, str(tmp_path))
    job.store(thirds[2], batch=2)
    assert values(job.result()) == values(result_df)
