"""Test segmenting recordings into outings, on a hand-computed case and a long synthetic track."""

import math

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import timestamp_at, write_tables
from wakeline.cli import main
from wakeline.queries import tracks, tracks_sql
from wakeline.sources.sinks import read_result
from wakeline.sources.tables import read_table

KM_PER_DEGREE = 111.31949079


def test_outings_match_hand_computed_case_and_load_as_tracks(spark, tmp_path):
    # Each pair is (hour, km east of a colony on the equator); None means the animal is diving. The
    # first two fixes of a recording have no speed, and the fix at 500 km has an impossible speed.
    complete_trip = [
        (-1, 0),
        (0, 0),
        (1, 0),
        (2, 5),
        (3, None),
        (4, 9),
        (5, 1),
        (6, 500),
        (7, None),
    ]
    resumed_at_sea = [(10, None), (11, 6), (12, 6), (14, 7), (15, 2)]
    unfinished_trip = [(0, 9), (1, 0), (2, 0), (3, 4)]
    readings = [(1, *fix) for fix in complete_trip + resumed_at_sea] + [
        (2, *fix) for fix in unfinished_trip
    ]
    rows = [
        (
            seq,
            7,
            trip,
            timestamp_at(3600 * hour),
            30.0 * (km is None),
            2.0,
            (km or 0) / KM_PER_DEGREE,
            0.0,
        )
        for seq, (trip, hour, km) in enumerate(readings)
    ]
    base_dir = write_tables(
        tmp_path, fixes=[*rows, (99, 7, 1, None, 0.0, 2.0, 1.0, 0.0)]
    )
    options = "--colony 0 0 3 --pause 2".split()
    main(["outings", f"{base_dir}/fixes.parquet", f"{base_dir}/cut", *options])

    assert_same_rows(
        read_result(spark, f"{base_dir}/cut/outings"),
        [
            (7, 1, 1, timestamp_at(2 * 3600), timestamp_at(4 * 3600), 3, 9.0, True, 1),
            (
                7,
                1,
                2,
                timestamp_at(10 * 3600),
                timestamp_at(14 * 3600),
                4,
                7.0,
                False,
                2,
            ),
            (7, 2, 1, timestamp_at(3 * 3600), timestamp_at(3 * 3600), 1, 4.0, False, 3),
        ],
    )
    main(["arrange", f"{base_dir}/cut/fixes", f"{base_dir}/arranged"])
    for tables_dir in (f"{base_dir}/cut", f"{base_dir}/arranged"):
        trip_by_seq = dict(
            read_table(spark, tables_dir, "fixes").select("seq", "trip").collect()
        )
        assert trip_by_seq == {3: 1, 4: 1, 5: 1, 9: 2, 10: 2, 11: 2, 12: 2, 17: 3}
        assert_same_rows(
            tracks.dive_segments(spark, tables_dir).select("trip"), [(1,), (2,)]
        )


def test_chunking_does_not_change_outings(spark, tmp_path, as_if_huge):
    def make_reading(index: int) -> tuple:
        time = timestamp_at(300 * index + 7 * 3600 * (index // 170))
        depth = 20.0 if index % 17 < 3 else 0.0
        return time, depth, 2.0, -60.76 - 0.1 * math.sin(index / 25) ** 2, -62.94

    tables_dir = write_tables(
        tmp_path, fixes=[(n, 1, n // 600, *make_reading(n)) for n in range(650)]
    )
    outings_df = tracks.colony_outings(spark, tables_dir)
    assert {row.whole for row in outings_df.collect()} == {True, False}
    assert_matches_sql(outings_df, tracks_sql.OUTINGS, tables_dir)
