"""Small test cases with hand-computed expected results."""

import math

from tests.comparison import assert_same_rows
from tests.odd_tables import timestamp_at, write_tables
from wakeline.operators.ordered import OrderedGroups
from wakeline.operators.resample import interpolated_means
from wakeline.queries import evaluation, searches, tracks


def predictions(folder, *runs: list[tuple[float, float]]) -> str:
    pairs = (
        (run_id, pair) for run_id, run_pairs in enumerate(runs, 1) for pair in run_pairs
    )
    rows = [
        (row_id, run_id, "peng1-trip1", *pair)
        for row_id, (run_id, pair) in enumerate(pairs)
    ]
    return write_tables(folder, predictions=rows)


def scores(folder, *candidates: list[float | None]) -> str:
    rows = [
        (1, n, fold, s)
        for n, fold_scores in enumerate(candidates)
        for fold, s in enumerate(fold_scores)
    ]
    return write_tables(folder, cv_scores=rows)


def make_ordered_groups(spark, **groups: list[float]) -> OrderedGroups:
    rows = [
        (key, float(value), n)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "k string, value double, n int")
    return OrderedGroups.of(df, ["k"], ["value", "n"])


def test_track_error_metrics_including_zero_label(spark, tmp_path):
    folder = predictions(tmp_path, [(0.5, 0.25), (-0.25, 0.5)], [(0.0, 0.5)])
    metrics_df = evaluation.track_error_metrics(spark, folder)
    # Errors of 0.25 and 0.75 are 50% and 300%. For MAPE, a label of 0 is treated as 2^-52.
    assert_same_rows(
        metrics_df.select("test_number", "mae", "mse", "mape", "mae_deg", "rmse_deg"),
        [
            (1, 0.5, 0.3125, 175.0, 90.0, 45 * 5**0.5),
            (2, 0.5, 0.25, 50 * 2.0**52, 90.0, 90.0),
        ],
    )


def test_r2_with_varying_and_constant_labels(spark, tmp_path):
    runs = [(0.0, 0.25), (1.0, 0.75)], [(0.5, 0.5)] * 2, [(0.5, 0.5), (0.5, 1.0)]
    result = evaluation.run_r2(spark, predictions(tmp_path, *runs))
    # Over all runs, the squared errors sum to 0.375 and the squared deviations to 0.5.
    expected = [(1, 0.75, 0.25), (2, 1.0, 0.25), (3, 0.0, 0.25)]
    assert_same_rows(result.select("test_number", "r2", "r2_total"), expected)


def test_circular_errors_wrap_at_180_degrees(spark, tmp_path):
    folder = predictions(tmp_path, [(0.9, -0.9), (0.0, 0.5)])
    metrics_df = evaluation.circular_error_metrics(spark, folder)
    assert_same_rows(
        metrics_df.select("n_wrapped", "mae_deg", "circular_mae_deg"),
        [(1, 207.0, 63.0)],
    )


def test_tied_candidates_share_rank_and_failed_fold_gives_null_rank(spark, tmp_path):
    folder = scores(
        tmp_path, [0.1] * 5, [0.1, 0.2, 0.3, 0.4, 0.5], [0.3] * 5, [0.9] * 4 + [None]
    )
    ranking_df = searches.cv_candidate_ranking(spark, folder)
    assert_same_rows(
        ranking_df.select(
            "candidate", "mean_test_score", "std_test_score", "rank_test_score"
        ),
        [
            (0, 0.1, 0.0, 3),
            (1, 0.3, math.sqrt(0.02), 1),
            (2, 0.3, 0.0, 1),
            (3, None, None, None),
        ],
    )
    report_df = searches.cv_best_report(spark, folder)
    assert_same_rows(
        report_df.select("best_candidate", "n_tied", "margin"), [(1, 2, 0.2)]
    )


def test_pooled_standard_deviation(spark, tmp_path):
    # The variances are 0.02 and 0.16, so their mean is 0.09.
    folder = scores(tmp_path, [0.1, 0.2, 0.3, 0.4, 0.5], [0.0, 0.0, 0.0, 0.0, 1.0])
    assert_same_rows(searches.cv_pooled_std(spark, folder), [(1, 2, 0.3, 2.7)])


def test_dives_start_at_five_metres_and_use_last_surface_position(spark, tmp_path):
    readings = [
        (9.0, None),
        (0.0, -61.005),
        (4.9, None),
        (5.0, -60.9),
        (None, None),
        (20.0, None),
    ]
    fixes = [
        (n, 1, 1, timestamp_at(10 * n), depth, 1.0, lon, -63.005)
        for n, (depth, lon) in enumerate(readings)
    ]
    folder = write_tables(tmp_path, fixes=fixes)
    assert_same_rows(
        tracks.dive_segments(spark, folder).drop("peng_number", "trip"),
        [
            (1, timestamp_at(0), timestamp_at(0), 1, 9.0, None, None),
            (2, timestamp_at(30), timestamp_at(50), 2, 20.0, -61.005, -63.005),
        ],
    )
    assert_same_rows(
        tracks.fishing_map(spark, folder), [(-6101, -6301, 1, 1, 20.0, 20.0)]
    )


def test_empty_time_bins_are_linearly_interpolated(spark):
    rows = [
        (1, timestamp_at(seconds), temp)
        for seconds, temp in ((0, 1.0), (299, 3.0), (900, 8.0))
    ]
    df = spark.createDataFrame(rows, "k int, datetime timestamp_ntz, temp double")
    means_df = interpolated_means(OrderedGroups.of(df, ["k"], ["datetime"]), ["temp"])
    assert_same_rows(
        means_df,
        [(1, timestamp_at(300 * n), 2.0 + 2 * n, n in (1, 2)) for n in range(4)],
    )
