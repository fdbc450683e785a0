"""Test the physical plan properties that the queries need in order to scale."""

import re

import pandas as pd
import pytest

from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.operators.pieces import CHUNK_COLUMN
from wakeline.queries import datasets, evaluation, tracks
from wakeline.schema import TRACK_KEYS
from wakeline.sources.logger import validate_lines, parse_in_both_layouts
from wakeline.sources.sinks import read_track, write_by_track
from wakeline.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count(operator: str, plan_text: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


def test_cleaning_and_features_use_one_scan_one_shuffle_and_one_sort(
    spark, small_dir, plan
):
    plan_text = plan(tracks.movement_features(spark, small_dir))
    assert [
        count(operator, plan_text) for operator in ("Scan", "Exchange", "Sort")
    ] == [1, 1, 1]
    assert "LessThan(depth,5.0)" in plan_text
    assert "Python" not in plan_text and "Join" not in plan_text


@pytest.mark.parametrize(
    "query",
    [tracks.speed_outlier_flags, tracks.clean_fixes, tracks.iterated_sigma_clipping],
)
def test_filters_do_not_duplicate_distance_expression(spark, small_dir, plan, query):
    assert plan(query(spark, small_dir)).count("aggregate(") == 1


def test_chunk_binary_search_appears_once_in_plan(spark, as_if_huge, plan):
    groups = OrderedGroups.of(
        spark.range(5000).selectExpr("id % 2 k", "id"), ["k"], ["id"]
    )
    n_boundaries = (
        groups.long.where("k = 0").select(CHUNK_COLUMN).distinct().count() - 1
    )
    plan_text = plan(groups.with_earlier(place=PrecedingAggregate.count()).long)
    assert plan_text.count("< _place") == n_boundaries.bit_length()


def test_parser_codegen_stays_below_jit_method_size_limit(
    spark, small_dir, configure, plan
):
    configure("spark.sql.adaptive.enabled", "false")
    lines_df = read_table(spark, small_dir, "logger_lines")
    for parsed_df in (parse_in_both_layouts(lines_df), validate_lines(lines_df)):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan(parsed_df, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000


def test_scan_prunes_unused_columns(spark, small_dir, plan):
    plan_text = plan(tracks.track_clock_report(spark, small_dir))
    assert (
        "struct<seq:bigint,peng_number:bigint,trip:bigint,datetime:timestamp_ntz>"
        in plan_text
    )


def test_folds_are_assigned_without_a_shuffle(spark, small_dir, plan):
    assert count("Exchange", plan(datasets.kfold_assign(spark, small_dir))) == 0


@pytest.mark.parametrize(
    "query", [evaluation.worst_tracks_per_run, evaluation.prediction_scatter_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan, query):
    assert count("WindowGroupLimit", plan(query(spark, small_dir))) == 2


def test_read_track_prunes_partitions_and_row_groups(spark, small_dir, plan, tmp_path):
    write_by_track(read_table(spark, small_dir, "fixes"), str(tmp_path), ["seq"])
    plan_text = plan(read_track(spark, str(tmp_path), 2, 1))
    assert (
        re.search(r"PartitionFilters: .*folder#", plan_text)
        and "EqualTo(peng_number,2)" in plan_text
    )
    pdfs = [pd.read_parquet(file) for file in tmp_path.rglob("*.parquet")]
    assert pdfs and all(
        pdf.set_index([*TRACK_KEYS, "seq"]).index.is_monotonic_increasing
        for pdf in pdfs
    )
