"""Parsers for raw logger exports: headerless, whitespace-delimited lines in one of two layouts.

There are two validation modes. ``LoggerFiles`` accepts or rejects each file as a whole, which the
analysis requires because a dropped line would distort the adjacent hops. ``validate_lines`` checks
each line independently, which recovers data from corrupt files and supports streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.names import is_logger_file, parse_logger_track
from wakeline.functions.text import (
    parse_decimal,
    has_text,
    parse_logger_timestamp,
    split_fields,
)
from wakeline.functions.values import is_valid_latitude, alias_columns
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.operators.skew import GroupTable
from wakeline.schema import LINE_KEYS, MEASUREMENT_COLUMNS, TRACK_KEYS
from wakeline.sources.folders import repartition_if_small
from wakeline.sources.landing import Landing
from wakeline.sources.scratch import materialize


@dataclass(frozen=True)
class Layout:
    """A line format: the expected field count and the 1-based positions of the fields in use."""

    width: int
    positions: Mapping[str, int]

    def field(self, name: str) -> str:
        """Return SQL that extracts a field from ``fields``, or null if the line is too short."""
        return f"get(fields, {self.positions[name] - 1})"

    def column(self, name: str) -> str:
        """Return the layout-specific column name for a value."""
        return f"{name}_{self.width}"


# The two export layouts. Nest-layout lines have the nest marker as their second field.
PLAIN_LAYOUT = Layout(
    17, {"name": 1, "date": 2, "time": 3, "depth": 8, "temp": 9, "lat": 10, "lon": 11}
)
NEST_LAYOUT = Layout(
    19, {"name": 1, "date": 5, "time": 6, "depth": 10, "temp": 11, "lat": 12, "lon": 13}
)
NEST_MARKER = "nido"
LAYOUTS = (PLAIN_LAYOUT, NEST_LAYOUT)

TYPED_COLUMNS = (*LINE_KEYS, *TRACK_KEYS, "name", "datetime", *MEASUREMENT_COLUMNS)

# Maps each file rejection reason to the failing step and the error message to log.
FAILURE_REASONS = {
    "empty": ("parse_data", "The file has no line with text."),
    "short_first_line": ("parse_data", "The first line ends before the longitude."),
    "extra_fields": ("parse_data", "A line has more fields than the first line."),
    "bad_datetime": ("parse_data", "A line has an invalid date or time."),
    "bad_name": (
        "penguin_original_data",
        "The file name does not give an animal and a trip.",
    ),
}
# An unreadable file fails at the first step and reports the underlying I/O error message.
UNREADABLE = "unreadable"


def _split_fields(lines: DataFrame) -> DataFrame:
    """Split each line into ``fields`` and add ``n_fields`` and the ``names_nest`` layout flag."""
    return lines.withColumn("fields", split_fields("line")).selectExpr(
        "*",
        "size(fields) AS n_fields",
        f"get(fields, 1) <=> '{NEST_MARKER}' AS names_nest",
    )


def _filter_logger_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines of logger files."""
    lines = lines.where(is_logger_file() & has_text("line"))
    return lines if lines.isStreaming else repartition_if_small(lines)


def _layout_case_sql(layout_to_sql: Callable[[Layout], str | int]) -> Column:
    """Build a conditional expression that uses the SQL for the layout selected by ``names_nest``."""
    return F.expr(
        f"if(names_nest, {layout_to_sql(NEST_LAYOUT)}, {layout_to_sql(PLAIN_LAYOUT)})"
    )


def _select_by_layout(name: str) -> Column:
    """Select the layout-specific column for ``name`` according to ``names_nest``."""
    return _layout_case_sql(lambda layout: layout.column(name)).alias(name)


@dataclass(frozen=True)
class LoggerFiles:
    """Parsed logger files: their typed lines and one validation result per file.

    The first non-blank line determines a file's layout and maximum field count. Shorter lines and
    invalid numbers only produce nulls. See ``FAILURE_REASONS`` for errors that reject a file.
    """

    parsed: DataFrame
    verdicts: GroupTable
    unreadable: DataFrame

    @classmethod
    def read(cls, landing: Landing, listed_only: bool = True) -> LoggerFiles:
        """Parse and validate the files. The text is scanned once; later steps read typed columns."""
        scan = landing.scan(parse_in_both_layouts, listed_only)
        parsed_df = scan.rows.where("n_fields > 0")
        return cls(
            parsed_df,
            GroupTable.store(_validate_files(parsed_df), ["file_name"]),
            scan.unreadable,
        )

    @classmethod
    def parse(cls, lines: DataFrame) -> LoggerFiles:
        """Parse and validate a DataFrame of lines."""
        return cls.read(Landing.of(lines.sparkSession, lines), listed_only=False)

    @property
    def readable(self) -> DataFrame:
        """The name, track keys, row count and layout of each valid file."""
        valid_files_df = self.verdicts.rows.where("reason IS NULL")
        return valid_files_df.select("file_name", *TRACK_KEYS, "n_rows", "names_nest")

    def latest_exports(self, listing: DataFrame) -> DataFrame:
        """Return the last uploaded valid file per track, breaking ties by greatest file name."""
        latest = F.max(F.struct("uploaded_at", "file_name", "n_rows")).alias("latest")
        exports_df = (
            self.readable.join(listing, "file_name").groupBy(*TRACK_KEYS).agg(latest)
        )
        return exports_df.select(*TRACK_KEYS, "latest.*")

    def only(self, files_df: DataFrame) -> LoggerFiles:
        """Return a copy filtered to the files in ``files_df``, which should be materialized."""
        validation_df = self.verdicts.rows.join(files_df, "file_name", "left_semi")
        return replace(self, verdicts=self.verdicts.narrowed(validation_df))

    def one_per_track(self, listing: DataFrame) -> LoggerFiles:
        """Return a copy filtered to the files in ``latest_exports``."""
        return self.only(materialize(self.latest_exports(listing)))

    def fixes(self) -> DataFrame:
        """Return one typed row per line of the valid files."""
        lines = self.parsed.drop("names_nest")
        valid_df = self.verdicts.narrowed(self.readable).join(
            lines, spread_by="line_no"
        )
        return valid_df.select(
            *LINE_KEYS,
            *TRACK_KEYS,
            "name",
            *map(_select_by_layout, ("datetime", *MEASUREMENT_COLUMNS)),
        )

    def fixes_by_file(self) -> OrderedGroups:
        """Return the fixes grouped by file and ordered by line number, regardless of timestamp."""
        lines = self.parsed.drop("names_nest")
        return (
            OrderedGroups.of(lines, ["file_name"], ["line_no"], self.verdicts.sizes)
            .join(self.verdicts.narrowed(self.readable))
            .with_columns(
                **{
                    name: _select_by_layout(name)
                    for name in ("datetime", *MEASUREMENT_COLUMNS)
                }
            )
            .keep(*TYPED_COLUMNS)
        )

    def sequenced_fixes(self) -> DataFrame:
        """Return the fixes table with a global ``seq``, ordered by file name and line number."""
        files_df = materialize(
            self.readable.selectExpr("file_name", "n_rows", "0 AS all_files")
        )
        sizes = self.verdicts.sizes._replace(largest=self.verdicts.sizes.total)
        ordered_files = OrderedGroups.of(files_df, ["all_files"], ["file_name"], sizes)
        offsets_df = ordered_files.with_earlier(
            first_seq=PrecedingAggregate.sum(F.col("n_rows"))
        ).rows
        return (
            self.fixes_by_file()
            .join(self.verdicts.narrowed(offsets_df))
            .with_earlier(place=PrecedingAggregate.count())
            .rows.selectExpr(
                "first_seq + place AS seq",
                *TRACK_KEYS,
                "datetime",
                *MEASUREMENT_COLUMNS,
            )
        )

    def failures(self, listing: DataFrame) -> DataFrame:
        """Return the rejected and unreadable files in the ``find_failures`` schema."""
        opened_files_df = listing.join(self.unreadable, "file_name", "left_anti")
        return _failures(self.verdicts.rows, opened_files_df).union(
            unreadable_to_failures(self.unreadable)
        )


def find_failures(landing: Landing) -> DataFrame:
    """Return the step, reason, first invalid line and error message for each failed file.

    Empty files can only be detected from the listing. For a DataFrame source, this parses no
    measurements and materializes nothing.
    """
    if not isinstance(landing.source, DataFrame):
        return LoggerFiles.read(landing).failures(landing.listing)
    parsed_df = parse_in_both_layouts(_filter_logger_lines(landing.source))
    return _failures(_validate_files(parsed_df), landing.all_names())


def unreadable_to_failures(unreadable_df: DataFrame) -> DataFrame:
    """Convert a scan's unreadable files to the ``find_failures`` schema."""
    failure_exprs = (
        "'parse_data' AS step",
        f"'{UNREADABLE}' AS reason",
        "bigint(NULL) AS line_no",
    )
    return unreadable_df.selectExpr("file_name", *failure_exprs, "error")


def _failures(validation_df: DataFrame, listing: DataFrame) -> DataFrame:
    names_df = listing.where(is_logger_file()).select("file_name").distinct()
    when_clauses = (
        f"WHEN '{reason}' THEN ('{step}' AS step, '{error}' AS error)"
        for reason, (step, error) in FAILURE_REASONS.items()
    )
    return (
        validation_df.join(names_df, "file_name", "full")
        .selectExpr(
            "file_name", "if(n_rows IS NULL, 'empty', reason) AS reason", "line_no"
        )
        .where("reason IS NOT NULL")
        .withColumn("about", F.expr(f"CASE reason {' '.join(when_clauses)} END"))
        .select("file_name", "about.step", "reason", "line_no", "about.error")
    )


def parse_in_both_layouts(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with typed columns for both layouts, as the file's layout is not yet known.

    Measurements are parsed only for layouts that yield a valid timestamp, almost always just one.
    """
    timestamp_cols = {}
    value_cols = {"name": F.expr(PLAIN_LAYOUT.field("name"))}
    for layout in LAYOUTS:
        timestamp_name = layout.column("datetime")
        timestamp_cols[timestamp_name] = parse_logger_timestamp(
            layout.field("date"), layout.field("time")
        )
        has_timestamp = F.col(timestamp_name).isNotNull()
        for name in MEASUREMENT_COLUMNS:
            value_cols[layout.column(name)] = F.when(
                has_timestamp, parse_decimal(layout.field(name))
            )
    timestamped_df = _split_fields(lines).withColumns(timestamp_cols)
    passthrough_cols = lines.drop("line").columns
    return timestamped_df.select(
        *passthrough_cols,
        "n_fields",
        "names_nest",
        *timestamp_cols,
        *alias_columns(**value_cols),
    )


def _validate_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's track, layout and row count, plus ``reason`` and ``line_no`` if invalid.

    Lines are pre-aggregated by file and field count, which leaves only a few rows per file.
    """

    def first_invalid_timestamp_line(layout: Layout) -> Column:
        is_invalid_sql = f"n_fields >= {layout.positions['time']} AND {layout.column('datetime')} IS NULL"
        return F.expr(
            f"min(if({is_invalid_sql}, line_no, NULL)) AS {layout.column('bad_time')}"
        )

    is_short = F.col("first_fields") < _layout_case_sql(
        lambda layout: layout.positions["lon"]
    )
    error_line_aggs = {
        "short_first_line": F.when(is_short, F.min("line_no")),
        "extra_fields": F.expr("min(if(n_fields > first_fields, line_no, NULL))"),
        "bad_datetime": F.min(_select_by_layout("bad_time")),
    }
    when_clauses = " ".join(
        f"WHEN {name} IS NOT NULL THEN '{name}'" for name in error_line_aggs
    )
    file_window = Window.partitionBy("file_name")
    first_line_cols = {
        "first_fields": F.min_by("n_fields", "line_no").over(file_window),
        "names_nest": F.min_by("names_nest", "line_no").over(file_window),
    }
    return (
        parsed_df.groupBy("file_name", "n_fields", "names_nest")
        .agg(
            *alias_columns(n_rows=F.count("*"), line_no=F.min("line_no")),
            *map(first_invalid_timestamp_line, LAYOUTS),
        )
        .withColumns(first_line_cols)
        .groupBy("file_name", *first_line_cols)
        .agg(
            *alias_columns(
                n_rows=F.sum("n_rows"), **parse_logger_track(), **error_line_aggs
            )
        )
        .selectExpr(
            "file_name",
            *TRACK_KEYS,
            "names_nest",
            "n_rows",
            f"CASE {when_clauses} WHEN trip IS NULL THEN 'bad_name' END AS reason",
            f"coalesce({', '.join(error_line_aggs)}) AS line_no",
        )
    )


def judge_every_line(lines: DataFrame) -> DataFrame:
    """Parse and validate each line using its own layout.

    Rejected lines get a ``reason`` (``blank`` for blank lines) and keep their raw text. Extra input
    columns are passed through.
    """
    raw_cols = {
        name: _layout_case_sql(lambda layout: layout.field(name))
        for name in PLAIN_LAYOUT.positions
    }
    measurement_cols = {name: parse_decimal(name) for name in MEASUREMENT_COLUMNS}
    reason = (
        F.when(F.col("n_fields") == 0, "blank")
        .when(F.col("trip").isNull(), "bad_name")
        .when(
            F.col("n_fields") != _layout_case_sql(lambda layout: layout.width),
            "field_count",
        )
        .when(F.col("datetime").isNull(), "bad_datetime")
    )
    validation_cols = alias_columns(
        reason=reason, line=F.when(reason.isNotNull(), F.col("line"))
    )
    return (
        _split_fields(lines)
        .withColumns(raw_cols)
        .withColumns(
            {
                **parse_logger_track(),
                "datetime": parse_logger_timestamp("date", "time"),
                **measurement_cols,
            }
        )
        .select(
            *TYPED_COLUMNS, *validation_cols, *lines.drop(*LINE_KEYS, "line").columns
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Apply ``judge_every_line`` to the non-blank logger lines of a batch or streaming DataFrame."""
    return judge_every_line(_filter_logger_lines(lines))


def get_accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid, typed rows from the output of ``validate_lines``."""
    return validated_df.where("reason IS NULL").select(*TYPED_COLUMNS)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw text and reason of each line that ``validate_lines`` rejected."""
    return validated_df.where("reason <> 'blank'").select(*LINE_KEYS, "reason", "line")


def profile_files(lines: DataFrame) -> DataFrame:
    """Return each logger file's layout and counts of malformed, repeated and unusable lines.

    Invalid files are included. Errors are counted for both layouts and the file's layout is
    selected afterwards, so only flags and a hash of each line are shuffled.
    """
    quality_flags = {}
    for layout in LAYOUTS:
        depth, temp, lon, lat = (
            parse_decimal(layout.field(name)) for name in MEASUREMENT_COLUMNS
        )
        quality_flags |= {
            layout.column("n_short"): F.col("n_fields") < layout.width,
            layout.column("n_long"): F.col("n_fields") > layout.width,
            layout.column("n_bad_depth"): depth.isNull(),
            layout.column("n_bad_temp"): temp.isNull(),
            layout.column("n_bad_position"): lon.isNull()
            | ~is_valid_latitude(lat).eqNullSafe(True),
        }
    agg_exprs = alias_columns(
        names_nest=F.min_by("names_nest", "line_no"),
        n_lines=F.count("*"),
        n_repeated=F.count_if(F.col("content") == F.col("previous")),
        **{name: F.count_if(name) for name in quality_flags},
    )
    return (
        OrderedGroups.of(lines.where(is_logger_file()), ["file_name"], ["line_no"])
        .transform(lambda df: _split_fields(_filter_logger_lines(df)), costly=True)
        .with_columns(content=F.xxhash64("fields"), **quality_flags)
        .keep("names_nest", "content", *quality_flags)
        .with_earlier(previous=PrecedingAggregate.last(F.col("content")))
        .rows.groupBy("file_name")
        .agg(*agg_exprs)
        .select(
            "file_name",
            _layout_case_sql(lambda layout: layout.width)
            .cast("bigint")
            .alias("layout"),
            "n_lines",
            *map(_select_by_layout, ("n_short", "n_long")),
            "n_repeated",
            *map(_select_by_layout, ("n_bad_depth", "n_bad_temp", "n_bad_position")),
        )
    )
