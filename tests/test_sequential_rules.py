"""Test the jump filter against a sequential reference, and line simplification invariants."""

from itertools import groupby
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import timestamp_at, write_tables
from wakeline.functions.geodesy_arrays import geodesic_km
from wakeline.operators import jumps
from wakeline.operators.ordered import OrderedGroups
from wakeline.queries import tracks, tracks_sql

POSITIONS_SQL = """SELECT peng_number, trip, seq, datetime, lon, lat FROM fixes
    WHERE datetime IS NOT NULL AND isfinite(depth) AND depth < 5 AND isfinite(lon)
        AND abs(lat) <= 90
    ORDER BY peng_number, trip, datetime, seq"""


def reference_sequential_filter(tables_dir: str) -> list[tuple]:
    flagged_rows = []
    for track, fixes in groupby(
        run_sql(POSITIONS_SQL, tables_dir)[1], key=lambda fix: fix[:2]
    ):
        _, _, anchor_seq, anchor_time, *anchor = next(fixes)
        flagged_rows.append((anchor_seq, *track, None, None, True))
        for _, _, seq, time, *position in fixes:
            hours = (time - anchor_time).total_seconds() / 3600
            km = geodesic_km(*np.array([*anchor, *position])[:, None]).item()
            is_valid = hours > 0 and km / hours < 60
            flagged_rows.append(
                (seq, *track, anchor_seq, km / hours if hours else None, is_valid)
            )
            if is_valid:
                anchor_seq = seq
                anchor_time = time
                anchor = position
    return flagged_rows


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_jump_filter_matches_sequential_reference(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(
        tracks.iterated_speed_filter(spark, tables_dir),
        reference_sequential_filter(tables_dir),
    )


def test_chunked_jump_filter_matches_sequential_reference(spark, odd_dir, as_if_huge):
    assert_same_rows(
        tracks.iterated_speed_filter(spark, odd_dir),
        reference_sequential_filter(odd_dir),
    )


def test_outlier_anchor_propagates_across_chunks(spark, tmp_path, as_if_huge):
    fixes = [
        (i, 1, 1, timestamp_at(60 * i), 0.0, 1.0, -61.0, -63.0 if i else -62.75)
        for i in range(90)
    ]
    tables_dir = write_tables(tmp_path, fixes=fixes)
    expected = reference_sequential_filter(tables_dir)
    assert sum(not is_valid for *_, is_valid in expected) == 27
    assert_same_rows(tracks.iterated_speed_filter(spark, tables_dir), expected)


def test_duplicate_timestamps_do_not_require_one_pass_per_chunk(
    spark, tmp_path, as_if_huge
):
    fixes = [
        (i, 1, 1, timestamp_at(60 * min(i, 3)), 0.0, 1.0, -61.0, -63.0)
        for i in range(400)
    ]
    tables_dir = write_tables(tmp_path, fixes=fixes)
    with patch.object(jumps, "share", wraps=jumps.share) as share_spy:
        assert_same_rows(
            tracks.iterated_speed_filter(spark, tables_dir),
            reference_sequential_filter(tables_dir),
        )
    assert share_spy.call_count <= 4


def test_many_runs_of_rejected_fixes_need_few_geodesic_calls():
    # Synthetic errors: small and large outliers, duplicate timestamps and an extreme longitude.
    rng, n = np.random.default_rng(0), 1500
    micros = np.cumsum(rng.choice([0, 60_000_000], n, p=[0.1, 0.9]))
    lon = np.full(n, -61.0)
    lat = -63 + rng.choice([0, 0.001, 0.5, 1.0], n)
    lat[0], lat[700:740], lon[900] = -63, 10, 1e300
    times = pa.array(micros, pa.timestamp("us"))
    fixes = pa.table({"seq": np.arange(n), "datetime": times, "lon": lon, "lat": lat})
    with patch.object(jumps, "geodesic_km", wraps=geodesic_km) as geodesic_spy:
        flagged = jumps._flag_reachable_fixes(60, fixes, np.arange(n) == 0)

    expected, anchor = [(None, True)], 0
    for i in range(1, n):
        km = geodesic_km(lon[[anchor]], lat[[anchor]], lon[[i]], lat[[i]]).item()
        is_valid = km < 60 * (micros[i] - micros[anchor]) / 3.6e9
        expected.append((anchor, is_valid))
        anchor = i if is_valid else anchor
    assert (
        list(zip(flagged["anchor_seq"].to_pylist(), flagged["kept"].to_pylist()))
        == expected
    )
    assert geodesic_spy.call_count < 20


@pytest.mark.parametrize("degrees", [1e-7, 0.01, 4.0, 60.0])
def test_hop_near_speed_limit_uses_geodesic_distance(degrees):
    lon = np.array([-61, -61 + degrees])
    lat = np.array([-63, -63 + degrees])
    times = pa.array([0, 3_600_000_000], pa.timestamp("us"))
    fixes = pa.table({"datetime": times, "lon": lon, "lat": lat})
    hop = np.array([[0], [1]])
    km = geodesic_km(lon[:1], lat[:1], lon[1:], lat[1:]).item()
    speed_limits = km * (1 - 1e-12), km * (1 + 1e-12)
    assert [
        jumps._Hops(fixes, limit).are_possible(*hop).item() for limit in speed_limits
    ] == [False, True]


def max_segment_deviation(points: np.ndarray) -> float:
    """Return the maximum distance from any point to the segment joining the first and last."""
    segment = points[-1] - points[0]
    offsets = points - points[0]
    fractions = (
        np.clip(offsets @ segment / (segment @ segment), 0, 1)
        if segment.any()
        else np.zeros(len(points))
    )
    return np.linalg.norm(offsets - np.outer(fractions, segment), axis=1).max()


def assert_valid_simplification(lines: list[list[tuple[float, float, bool]]]) -> None:
    for line in lines:
        points, vertices = np.array(line)[:, :2], np.flatnonzero(
            [is_kept for *_, is_kept in line]
        )
        assert (vertices[0], vertices[-1]) == (0, len(line) - 1)
        assert all(
            max_segment_deviation(points[a : b + 1]) <= 0.001
            for a, b in zip(vertices, vertices[1:])
        )
        deviations_if_removed = (
            max_segment_deviation(points[a : b + 1])
            for a, b in zip(vertices, vertices[2:])
        )
        assert all(deviation > 0.001 for deviation in deviations_if_removed)


@pytest.mark.parametrize(
    "setup", [["medium_dir"], ["odd_dir"], ["odd_dir", "as_if_huge"]], ids=str
)
def test_simplified_tracks_stay_within_tolerance_without_redundant_vertices(
    spark, request, setup
):
    tables_dir, *_ = map(request.getfixturevalue, setup)
    kept_by_seq = {
        row.seq: row.kept
        for row in tracks.track_lines_simplified(spark, tables_dir).collect()
    }
    sorted_fixes_sql = f"""SELECT peng_number, trip, seq, lon, lat FROM ({tracks_sql.CLEAN_FIXES})
        ORDER BY peng_number, trip, datetime, seq"""
    clean_fixes = run_sql(sorted_fixes_sql, tables_dir)[1]
    by_track = groupby(clean_fixes, key=lambda fix: fix[:2])
    assert len(kept_by_seq) == len(clean_fixes)
    assert_valid_simplification(
        [[(x, y, kept_by_seq[seq]) for *_, seq, x, y in line] for _, line in by_track]
    )
