"""Readers for archived per-track CSV files. Columns are resolved from each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.names import parse_final_track, is_final_file, track_label
from wakeline.functions.text import parse_decimal, has_text, trim_sql
from wakeline.functions.values import alias_columns
from wakeline.operators.skew import GroupTable
from wakeline.schema import LABELLED_COLUMNS, LINE_KEYS, TRACK_KEYS
from wakeline.sources.scratch import materialize
from wakeline.sources.text_files import Scan, read_headers, scan_files


def _filter_final_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_final_file() & has_text("line"))


def _parse_column_names(header_expr: str) -> Column:
    return F.expr(f"transform(split({header_expr}, ','), n -> {trim_sql('n')})")


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's line count, header line number and column ``names``."""
    return lines.groupBy("file_name").agg(
        *alias_columns(
            n_rows=F.count("*"),
            header_line=F.min("line_no"),
            names=_parse_column_names("min_by(line, line_no)"),
        )
    )


def _parse_cell(cell_expr: str) -> Column:
    return parse_decimal(trim_sql(cell_expr))


def _column_positions(columns: Sequence[str]) -> dict[str, Column]:
    """Build expressions for each column's first zero-based index in ``names``, or -1 if absent."""
    return {
        f"{name}_at": (F.array_position("names", name) - 1).cast("int")
        for name in columns
    }


def _values(columns: Sequence[str]) -> Column:
    values = (_parse_cell(f"get(cells, {name}_at)").alias(name) for name in columns)
    # Filters on a generator's output are not pushed below it, which avoids re-parsing the line.
    return F.inline(F.array(F.struct(*values)))


def read_final_files(
    lines: DataFrame, columns: Sequence[str] = LABELLED_COLUMNS
) -> DataFrame:
    """Parse the data lines of all final files, deriving the track from each file name.

    A value is null if its column is missing from the file, its field is missing from the line,
    or it is not numeric.
    """
    lines = _filter_final_lines(lines)
    headers_df = (
        _extract_headers(lines)
        .withColumns(parse_final_track() | _column_positions(columns))
        .drop("names")
    )
    return (
        GroupTable.store(headers_df, ["file_name"])
        .join(lines, spread_by="line_no")
        .where("line_no > header_line")
        .withColumn("cells", F.split("line", ","))
        .select(*LINE_KEYS, *TRACK_KEYS, track_label(), _values(columns))
    )


def scan_final_files(
    folder: str, listing: DataFrame, columns: Sequence[str] = LABELLED_COLUMNS
) -> Scan:
    """Like ``read_final_files``, but read the files in ``listing`` (rows from ``list_files``).

    Headers are read first, and each file's column positions are attached to its blocks. Lines are
    then parsed in the task that reads them, so raw text is never shuffled or materialized. A file
    that cannot be read in either pass yields no rows and is reported in ``unreadable``.
    """
    position_exprs = _column_positions(columns)
    headers_df = materialize(
        read_headers(folder, listing.where(is_final_file()))
        .withColumn("names", _parse_column_names("line"))
        .select(
            "file_name",
            "n_bytes",
            "error",
            *alias_columns(header_line=F.col("line_no"), **position_exprs),
        )
    )

    def parse_lines(lines: DataFrame) -> DataFrame:
        cells_df = lines.withColumns(
            {"cells": F.split("line", ","), "has_text": has_text("line")}
        )
        return cells_df.select(
            *lines.drop("line", *position_exprs).columns, "has_text", _values(columns)
        )

    scan = scan_files(
        folder,
        headers_df.dropna(subset="header_line"),
        parse_lines,
        ["header_line", *position_exprs],
    )
    data_df = scan.rows.where("has_text AND line_no > header_line").withColumns(
        parse_final_track()
    )
    return Scan(
        data_df.select(*LINE_KEYS, *TRACK_KEYS, track_label(), *columns),
        scan.unreadable.union(headers_df.select("file_name", "error").dropna()),
    )


def audit_columns(lines: DataFrame) -> DataFrame:
    """Count files, numeric values and missing values for each column name in the final files.

    Values are aggregated by file and position first, to avoid joining every line to its header.
    """
    lines = _filter_final_lines(lines)
    headers_df = materialize(_extract_headers(lines))
    numeric_counts_df = (
        lines.select(
            "file_name", F.posexplode(F.split("line", ",")).alias("place", "cell")
        )
        .where(_parse_cell("cell").isNotNull())
        .groupBy("file_name", "place")
        .agg(F.count("*").alias("n_numbers"))
    )
    positions_df = (
        headers_df.select(
            "file_name", F.posexplode("names").alias("place", "column_name")
        )
        .where("column_name != ''")
        .groupBy("file_name", "column_name")
        .agg(F.min("place").alias("place"))
    )
    # A numeric column name was counted as a value in its header line, so subtract it.
    n_header_values = parse_decimal("column_name").isNotNull().cast("int")
    n_values = F.sum(F.zeroifnull("n_numbers") - n_header_values)
    n_data_lines = headers_df.agg(F.sum(F.col("n_rows") - 1)).scalar()
    return (
        positions_df.join(numeric_counts_df, ["file_name", "place"], "left")
        .groupBy("column_name")
        .agg(*alias_columns(n_files=F.count("*"), n_values=n_values))
        .withColumns(
            {
                "n_missing": n_data_lines - F.col("n_values"),
                "kept": F.col("n_values") > 0,
            }
        )
    )
