"""Tests for the fixes table bucketed by track: file layout, query plans and overwrites."""

import re
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import timestamp_at
from wakeline.operators.fates import trace_fixes
from wakeline.operators.kinematics import surface_tracks
from wakeline.operators.skew import MAX_GROUP_ROWS_KEY
from wakeline.operators.timing import select_track
from wakeline.plans.track_table import open_track_table, store_track_table
from wakeline.queries import tracks, tracks_sql
from wakeline.schema import TABLE_SCHEMAS, TIME_ORDER, TRACK_KEYS
from wakeline.sources.sinks import read_track
from wakeline.sources.tables import read_table


@pytest.fixture(scope="module")
def fixes(spark, odd_dir):
    return read_table(spark, odd_dir, "fixes")


@pytest.fixture(scope="module")
def stored_dir(fixes, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("track_table") / "the team's tracks")
    store_track_table(fixes, folder)
    return folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_parquet_files(folder) -> list[pd.DataFrame]:
    return [pd.read_parquet(file) for file in Path(folder).rglob("*.parquet")]


def test_rows_are_stored_unchanged_bucketed_by_track_and_sorted_by_time(
    spark, fixes, stored_dir
):
    stored_df = open_track_table(spark, stored_dir)
    assert Counter(map(repr, stored_df.collect())) == Counter(
        map(repr, fixes.collect())
    )
    files = read_parquet_files(stored_dir)
    assert all(
        f.equals(f.sort_values([*TRACK_KEYS, *TIME_ORDER], na_position="first"))
        for f in files
    )
    n_tracks = fixes.select(*TRACK_KEYS).distinct().count()
    assert sum(len(file.groupby(list(TRACK_KEYS))) for file in files) == n_tracks


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(tracks.track_speeds, tracks_sql.SPEEDS, id="speeds"),
        pytest.param(
            tracks.movement_features, tracks_sql.MOVEMENT_FEATURES, id="features"
        ),
        pytest.param(tracks.trip_summary, tracks_sql.TRIP_SUMMARIES, id="trips"),
        pytest.param(tracks.dive_segments, tracks_sql.DIVES, id="dives"),
    ],
)
def test_queries_match_reference_sql_without_shuffle(
    spark, stored_dir, odd_dir, query, statement
):
    result = query(spark, stored_dir)
    assert "Exchange" not in plan(result)
    assert_matches_sql(result, statement, odd_dir)


def test_trace_fixes_uses_one_scan_and_one_sort(spark, stored_dir):
    plan_text = plan(trace_fixes(open_track_table(spark, stored_dir)))
    assert [
        plan_text.count(node) for node in ("FileScan", "Sort [", "Exchange", "Join")
    ] == [1, 1, 0, 0]


def test_read_track_prunes_to_one_bucket(spark, fixes, stored_dir):
    for key in ((1, 2), (-7, 0), (99, 9)):
        track_df = read_track(spark, f"{stored_dir}/fixes", *key)
        assert len(track_df.inputFiles()) <= 1 < len(read_parquet_files(stored_dir))
        assert_same_rows(
            track_df.select("seq"), select_track(fixes, *key).select("seq")
        )


def test_skewed_track_is_split_across_files_and_partitions(
    spark, fixes, odd_dir, tmp_path, configure
):
    configure(MAX_GROUP_ROWS_KEY, 300)
    stored_df = store_track_table(fixes, str(tmp_path))
    track_files = [
        f
        for f in read_parquet_files(tmp_path)
        if len(f.query("peng_number == 1 and trip == 1"))
    ]
    assert len(track_files) > 4 and all(
        len(file.groupby(list(TRACK_KEYS))) == 1 for file in track_files
    )

    configure("spark.sql.maxMetadataStringLength", 1000)
    surface = surface_tracks(stored_df)
    assert re.search(
        r"PushedFilters: .*Not\(EqualTo\(peng_number,1\)\)", plan(surface.short)
    )
    partition_sizes = [
        count
        for _, count in surface.long.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2
    features_df = tracks.movement_features(spark, str(tmp_path))
    assert_matches_sql(features_df, tracks_sql.MOVEMENT_FEATURES, odd_dir)


def test_rerun_overwrites_table_and_data_survives_catalog_drop(spark, fixes, tmp_path):
    store_track_table(fixes, str(tmp_path), "readings")
    store_track_table(fixes.where("trip = 2"), str(tmp_path), "readings", n_buckets=3)
    assert spark.table("readings").count() == fixes.where("trip = 2").count()

    for table in spark.catalog.listTables(pattern="readings|wakeline_*"):
        spark.sql(f"DROP TABLE {table.name}")
    open_track_table(spark, str(tmp_path), "readings")
    counts_df = spark.sql(
        "SELECT peng_number, trip, count(*) FROM readings GROUP BY ALL"
    )
    assert "Exchange" not in plan(counts_df)
    assert_same_rows(counts_df, fixes.where("trip = 2").groupBy(*TRACK_KEYS).count())


def test_managed_table_is_never_overwritten(spark, fixes, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="managed"):
        store_track_table(fixes, str(tmp_path), "precious")
    assert spark.table("precious").count() == 3


def test_trace_fixes_matches_hand_computed_outcomes(spark):
    # On the equator, a thousandth of a degree is 111.319 m.
    expected_by_reading = {
        (timestamp_at(0), 1.0, 2.0, 0.000): ("incomplete", None, None),
        (timestamp_at(60), 1.0, 2.0, 0.001): ("no_speed", None, None),
        (timestamp_at(90), 5.0, 2.0, 0.009): ("not_surface", None, None),
        (timestamp_at(120), 1.0, 2.0, 0.002): ("clean", 6.679169, 60),
        (timestamp_at(180), 1.0, 2.0, 0.002): ("still", 0.0, None),
        (timestamp_at(240), 1.0, None, 0.003): ("incomplete", None, None),
        (timestamp_at(300), 1.0, 3.0, 0.004): ("clean", 13.358339, 120),
        (timestamp_at(360), 1.0, 2.0, 0.104): ("too_fast", 667.916945, None),
        (None, 1.0, 2.0, 0.005): ("no_time", None, None),
    }
    rows = [
        (-index, 1, 1, *reading, 0.0)
        for index, reading in enumerate(expected_by_reading)
    ]
    traced_df = trace_fixes(spark.createDataFrame(rows, TABLE_SCHEMAS["fixes"]))
    expected = [
        (index, *outcome) for index, outcome in enumerate(expected_by_reading.values())
    ]
    assert_same_rows(
        traced_df.select("row_no", "fate", "speed", "time_travel"), expected
    )
