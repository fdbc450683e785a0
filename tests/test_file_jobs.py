"""Integration tests for file-based jobs, covering reads, writes and reruns."""

import os
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import (
    archive_file_lines,
    timestamp_at,
    logger_file_lines,
    to_line_rows,
    write_tables,
)
from wakeline.cli import QUERIES, main
from wakeline.plans.ingest import (
    salvage_lines,
    write_animal_counts,
    write_folder_summary,
)
from wakeline.plans.resume import ResumableAnalysis
from wakeline.plans.season import report_trips
from wakeline.plans.track_store import TrackStore
from wakeline.queries import logger_sql, tracks
from wakeline.schema import LABELLED_COLUMNS, TRACK_KEYS
from wakeline.sources import text_files
from wakeline.sources.batch_table import BatchTable
from wakeline.sources.landing import Landing
from wakeline.sources.sinks import TRACK_PARTITION_COLUMN, read_result, read_track
from wakeline.sources.text_files import list_files, read_lines


def write_files(folder: Path, lines_by_file: dict[str, list[str]]) -> str:
    """Write text files with modification times that increase in the given order."""
    folder.mkdir(exist_ok=True)
    for i, (name, lines) in enumerate(lines_by_file.items()):
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
        os.utime(folder / name, (i + 1, i + 1))
    return str(folder)


def read_output_text(folder: Path) -> str:
    return "".join(part.read_text() for part in sorted(folder.rglob("part-*")))


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("landing"), logger_file_lines())


@pytest.fixture(scope="module")
def same_as_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        logger_files=[
            (name, timestamp_at(i)) for i, name in enumerate(logger_file_lines())
        ],
        logger_lines=to_line_rows(logger_file_lines()),
        stage_lines=to_line_rows(archive_file_lines()),
    )


def test_lines_are_numbered_in_file_order_across_blocks(
    spark, landing_dir, monkeypatch
):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 3000)
    assert_same_rows(read_lines(spark, landing_dir), to_line_rows(logger_file_lines()))


def test_list_files_returns_all_files_including_empty_ones(spark, landing_dir):
    files_by_name = {
        row.file_name: row for row in list_files(spark, landing_dir).collect()
    }
    assert set(files_by_name) == set(logger_file_lines())
    assert (
        str(files_by_name["viaje1_newpeng03.csv"].uploaded_at) == "1970-01-01 00:00:01"
    )
    assert all(
        files_by_name[name].n_bytes == Path(landing_dir, name).stat().st_size
        for name in files_by_name
    )


def test_unlisted_files_are_not_opened(spark, tmp_path):
    folder = write_files(tmp_path, {"a": ["1"], "b": ["2"], "c": ["3"]})
    (tmp_path / "broken").symlink_to(tmp_path / "nowhere")
    listing = list_files(spark, folder).where("file_name IN ('a', 'c')")
    assert_same_rows(
        read_lines(spark, folder, listing=listing), [("a", 1, "1"), ("c", 1, "3")]
    )
    with pytest.raises(OSError, match="Cannot read broken"):
        read_lines(spark, folder)


def test_inventory_is_written_as_csv_and_text(spark, landing_dir, tmp_path):
    listing = list_files(spark, landing_dir)
    write_animal_counts(listing, str(tmp_path))
    write_folder_summary(listing, str(tmp_path))
    counts = read_output_text(tmp_path / "trips_per_animal").splitlines()
    summary = read_output_text(tmp_path / "summary").splitlines()
    assert counts[0] == "peng_number,n_files,n_trips" and "3,7,4" in counts
    assert summary[0].startswith("Analysis date: ") and {
        "Files: 15",
        "Animals: 9",
    } < set(summary)


def test_salvage_splits_lines_into_accepted_and_rejected(
    spark, landing_dir, same_as_tables, tmp_path
):
    rejected_df = salvage_lines(spark, landing_dir, str(tmp_path))
    accepted_df = read_result(spark, f"{tmp_path}/accepted").drop(
        TRACK_PARTITION_COLUMN
    )
    assert_matches_sql(rejected_df, logger_sql.REJECTED_LINES, same_as_tables)
    assert_matches_sql(accepted_df, logger_sql.ACCEPTED_LINES, same_as_tables)


def test_interrupted_run_exposes_no_uncommitted_rows(
    spark, landing_dir, same_as_tables, tmp_path, monkeypatch
):
    first, second, _ = Landing.of(spark, landing_dir).in_upload_order(3)
    analysis = ResumableAnalysis(spark, str(tmp_path))
    original_write = BatchTable.write
    analysis.run(second)
    committed_rows = analysis.rows().collect()

    def fail_on_ledger_write(table, rows, batch):
        if table.path.endswith("ledger") and "run_number" in rows.columns:
            raise InterruptedError
        return original_write(table, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", fail_on_ledger_write)
        analysis.run(first)
    assert (tmp_path / "rows" / "batch-2").exists()
    assert_same_rows(analysis.rows(), committed_rows)

    for _ in range(2):
        restarted = ResumableAnalysis(spark, str(tmp_path))
        restarted.run(landing_dir)
        assert_matches_sql(restarted.rows(), logger_sql.FINAL_ROWS, same_as_tables)
        assert dict(restarted.ledger().groupBy("run_number").count().collect()) == {
            1: 6,
            2: 11,
        }


def test_store_loads_are_idempotent_and_order_independent(
    spark, landing_dir, same_as_tables, tmp_path
):
    older, newer = Landing.of(spark, landing_dir).in_upload_order(2)
    store = TrackStore(spark, str(tmp_path))
    for source in (newer, older, newer):
        store.load(source)
        store.compact()
    stored_df = store.rows().select(
        *TRACK_KEYS, "line_no", "file_name", *LABELLED_COLUMNS
    )
    assert_matches_sql(stored_df, logger_sql.LATEST_TRACKS, same_as_tables)
    failures_df = store.failures().select("file_name", "step", "reason", "line_no")
    assert_matches_sql(failures_df, logger_sql.FAILURE_LOG, same_as_tables)


def test_report_trips_writes_queryable_fixes_table(
    spark, landing_dir, same_as_tables, tmp_path
):
    trips_df = report_trips(spark, landing_dir, str(tmp_path))
    assert_matches_sql(trips_df, logger_sql.TRIP_REPORTS, same_as_tables)
    n_fixes, n_clean = trips_df.groupBy().sum("n_fixes", "n_clean").first()
    stored_rows = read_result(spark, f"{tmp_path}/fixes").collect()
    assert sorted(row.seq for row in stored_rows) == list(range(n_fixes))
    assert tracks.clean_fixes(spark, str(tmp_path)).count() == n_clean > 0
    assert read_track(spark, f"{tmp_path}/lines", 3, 1).count() == 1


def test_cli_ingest_and_query_commands(spark, landing_dir, small_dir, tmp_path, capsys):
    main(["ingest", landing_dir, str(tmp_path)])
    assert read_track(spark, f"{tmp_path}/fixes", 3, 3).count() == 30
    main(["query", "scaler_fit", small_dir, "--save", f"{tmp_path}/scaler"])
    assert spark.read.parquet(f"{tmp_path}/scaler").count() == 4
    capsys.readouterr()
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
