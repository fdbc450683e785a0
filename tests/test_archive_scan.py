"""Tests for building a dataset directly from archived files. All malformed data is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.odd_tables import archive_file_lines, to_line_rows, write_tables
from tests.test_file_jobs import write_files
from wakeline.queries.datasets_sql import COMPOSED_DATASET
from wakeline.sources import task_files, text_files
from wakeline.sources.task_files import first_text_line

LONG = "penguin01_trip1_final.csv"
VANISHED = "penguin3_trip1_final.csv"
GROWN = "penguin5_trip1_final.csv"
DANGLING = "penguin8_trip8_final.csv"


@pytest.fixture
def folder(tmp_path, monkeypatch) -> Path:
    """Create an archive whose longest file spans many blocks, the first ending mid-header."""
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 40)
    return Path(write_files(tmp_path / "archive [1]", archive_file_lines()))


def write_archive_tables(folder: Path, *excluded_files: str) -> str:
    lines_by_file = {
        name: lines
        for name, lines in archive_file_lines().items()
        if name not in excluded_files
    }
    return write_tables(folder, stage_lines=to_line_rows(lines_by_file))


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.text("aé \t\v\f\r\n\n", max_size=30), step=st.integers(1, 12))
def test_header_is_first_non_blank_line(text, step):
    lines = enumerate(text.split("\n"), 1)
    expected = [
        (line_no, line.encode()) for line_no, line in lines if set(line) & set("aé")
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(task_files, "_READ_AHEAD_BYTES", step)
        assert first_text_line(pa.BufferReader(text.encode())) == next(
            iter(expected), None
        )


def test_header_detection_reads_only_start_of_file():
    file = pa.BufferReader(b"\xef\xbb\xbf\r\nlon,lat\n" + b"-61,-63\n" * 100_000)
    assert first_text_line(file) == (2, b"lon,lat") and file.tell() < file.size() / 10
