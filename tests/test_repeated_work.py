"""The jobs on logger files make no needless pass over their rows. All rows here are made up."""

from dataclasses import replace

import pytest
from pyspark import StorageLevel

from tests.comparison import assert_same_rows
from tests.odd_tables import (
    timestamp_at,
    logger_line,
    to_line_rows,
    simulate_trip,
    write_tables,
)
from wakeline.operators import ordered, pieces
from wakeline.plans import season
from wakeline.sources.landing import Landing
from wakeline.sources.tables import read_table


@pytest.fixture
def samples(monkeypatch: pytest.MonkeyPatch) -> list[list[str]]:
    """The columns of every sample that is drawn to find long groups."""
    seen, sample = [], pieces.sample_places

    def sample_and_note(rows, columns, limit):
        seen.append(columns)
        return sample(rows, columns, limit)

    for module in (ordered, pieces):
        monkeypatch.setattr(module, "sample_places", sample_and_note)
    return seen


def make_final_row(file_name, line_no, trip=1, lon=-61.0, gradient=None) -> tuple:
    return file_name, line_no, 7, trip, lon, -63.0, gradient, 20.0, 0.5


@pytest.fixture
def sparse_lines(spark, tmp_path):
    """A file with a repeated line and no hop, one that never surfaces, and lines without text."""
    unplaced, deep = (
        logger_line((timestamp_at(0), depth, 1.5, None, None)) for depth in (1.0, 30.0)
    )
    lines = [
        *[("viaje1_newpeng1.csv", 1, unplaced)] * 2,
        ("viaje1_newpeng1.csv", 2, deep),
        ("viaje1_newpeng2.csv", None, deep),
        ("viaje1_newpeng3.csv", 1, " "),
        ("viaje1_newpeng4.csv", 1, None),
        (None, 1, deep),
    ]
    return read_table(spark, write_tables(tmp_path, logger_lines=lines), "logger_lines")


def test_the_names_in_a_table_of_lines_take_one_scan(spark, sparse_lines, capsys):
    Landing.of(spark, sparse_lines).all_names().explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_files_that_a_listing_leaves_out_are_still_named(spark, sparse_lines):
    landing = Landing.of(spark, sparse_lines)
    narrowed = replace(
        landing, listing=landing.listing.where("file_name LIKE '%peng1.csv'")
    )
    for each in (landing, narrowed):
        assert_same_rows(
            each.all_names().distinct(), sparse_lines.select("file_name").distinct()
        )


def count_shuffles(rows) -> int:
    """The shuffles that computing ``rows`` takes, without those behind persisted rows."""

    def below(node) -> int:
        children = (node.children().apply(n) for n in range(node.children().size()))
        return (node.nodeName() == "Exchange") + sum(map(below, children))

    return below(rows._jdf.queryExecution().executedPlan().initialPlan())


@pytest.fixture
def trip_lines(spark, tmp_path):
    texts = {
        f"viaje{n}_newpeng1.csv": list(map(logger_line, simulate_trip(n, 40)))
        for n in range(1, 30)
    }
    return read_table(
        spark, write_tables(tmp_path, logger_lines=to_line_rows(texts)), "logger_lines"
    )


def test_trips_are_described_without_sampling_or_shuffling_their_hops_again(
    spark, trip_lines, tmp_path, samples, monkeypatch
):
    operators = ("speed_boxes", "bin_means", "summarise_trips", "line_pieces")
    seen = {}

    def noting(operator):
        def run_and_note(*arguments):
            rows = operator(*arguments)
            seen[operator.__name__] = count_shuffles(rows)
            return rows

        return run_and_note

    for name in operators:
        monkeypatch.setattr(season, name, noting(getattr(season, name)))
    assert (
        season.report_trips(spark, trip_lines, str(tmp_path))
        .where("n_clean > 0")
        .count()
        == 29
    )
    assert seen == dict.fromkeys(operators, 0)
    assert not any("datetime" in columns for columns in samples)


def test_trips_without_any_hop_are_still_reported(spark, sparse_lines, tmp_path):
    nothing = (0, 0, None, None, None)
    assert_same_rows(
        season.report_trips(spark, sparse_lines, str(tmp_path)),
        [
            (1, 1, "viaje1_newpeng1.csv", 3, 1, 0.0, *nothing),
            (2, 1, "viaje1_newpeng2.csv", 1, 1, 0.0, *nothing),
        ],
    )


def test_shared_rows_stay_on_disk_and_are_released_after_a_failure(spark):
    groups = ordered.OrderedGroups.of(
        spark.range(9).selectExpr("id % 2 k", "id"), ["k"], ["id"]
    )
    with pytest.raises(InterruptedError), groups.computed_once() as shared:
        assert shared.short.storageLevel == StorageLevel.DISK_ONLY
        raise InterruptedError
    assert groups.short.storageLevel == StorageLevel.NONE
