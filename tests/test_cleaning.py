"""Tests for cleaning rules and features, using tracks small enough to verify by hand."""

import pytest

from tests.comparison import assert_same_rows
from tests.odd_tables import timestamp_at
from wakeline.operators.cleaning import clean_tracks, count_removals
from wakeline.operators.kinematics import consistent_hops, surface_tracks, with_speeds
from wakeline.schema import TABLE_SCHEMAS

# Length of 0.001 degrees of longitude at the equator.
STEP_KM = 0.111319490793


@pytest.fixture
def track(spark):
    """Return a builder for an equatorial track from (seconds, depth, temp, millidegrees east)."""

    def build(*readings):
        rows = [
            (
                seq,
                1,
                1,
                timestamp_at(seconds),
                float(depth),
                temp,
                None if east is None else east / 1000,
                0.0,
            )
            for seq, (seconds, depth, temp, east) in enumerate(readings)
        ]
        return spark.createDataFrame(rows[::-1], TABLE_SCHEMAS["fixes"])

    return build


def test_time_and_distance_deltas_use_different_previous_fixes(track):
    fixes = track(
        (0, 0, 1.0, 0),
        (60, 0, 1.0, 1),
        (90, 5, 1.0, 9),
        (120, 0, 1.0, None),
        (180, 0, 1.0, 3),
    )
    hops_df = with_speeds(surface_tracks(fixes)).rows.select(
        "seq", "delta_time", "speed"
    )
    assert_same_rows(hops_df, [(1, 60.0, None), (4, 60.0, 2 * STEP_KM * 60)])
    consistent_df = consistent_hops(fixes).select(
        "seq", "delta_time", "speed", "bearing"
    )
    assert_same_rows(
        consistent_df, [(1, 60.0, STEP_KM * 60, 90.0), (4, 120.0, STEP_KM * 60, 90.0)]
    )


def test_outlier_filter_drops_constant_values_but_keeps_single_row(track):
    constant_temp_readings = [(60 * i + i * i, 0, 0.1, i) for i in range(6)]
    counts = count_removals(track(*constant_temp_readings)).first()
    assert (counts.n_incomplete, counts.n_no_speed, counts.n_temp_outliers) == (1, 1, 4)
    assert count_removals(track(*constant_temp_readings[:3])).first().n_clean == 1
