"""Strict parsing of logger text. Malformed values become null.

Each function takes its input as a column name or an SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace characters other than the space, as SQL escapes.
_WHITESPACE_ESCAPES = (r"\t", r"\r", r"\n", r"\u000b", r"\u000c")

# Possessive quantifiers prevent backtracking, keeping the match linear on multi-kilobyte fields.
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"

# Loggers write day/month/year and hour:minute:second.fraction.
_DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
_TIME_PATTERN = r"\A\d\d?:\d\d?:\d\d?\.\d{1,6}\z"


def has_text(line: str) -> Column:
    """Return true if the line contains any character other than ASCII whitespace."""
    return F.expr(rf"{line} RLIKE r'\S'")


def split_fields(line: str) -> Column:
    """Split a line on ASCII whitespace, dropping empty fields.

    Most lines are delimited by spaces only, so they take a fast path that avoids the regex.
    """
    has_control_chars = " OR ".join(
        f"contains({line}, '{escape}')" for escape in _WHITESPACE_ESCAPES
    )
    tokens = rf"if({has_control_chars}, split({line}, r'\s+'), split({line}, ' '))"
    return F.expr(f"array_remove({tokens}, '')")


def trim_sql(text: str) -> str:
    """Build SQL that trims leading and trailing ASCII whitespace."""
    return f"btrim({text}, ' {''.join(_WHITESPACE_ESCAPES)}')"


def parse_decimal(text: str) -> Column:
    """Parse a plain, finite decimal number such as ``+0.40``, ``.35`` or ``1E1``.

    A bare cast would also accept ``1.2f``, ``0x1p2``, ``nan`` and ``inf``.
    """
    value = f"try_cast({text} AS double)"
    finite_value = f"CASE WHEN abs({value}) < double('inf') THEN {value} END"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN {finite_value} END"
    )


def parse_logger_timestamp(date: str, time: str) -> Column:
    """Parse a logger's date and time fields as a TIMESTAMP_NTZ, or null if they are invalid."""
    day = f"substring_index({date}, '/', 1)"
    year = f"substring_index({date}, '/', -1)"
    month = f"substring_index(substring_index({date}, '/', 2), '/', -1)"
    return F.expr(
        f"""CASE WHEN {date} RLIKE r'{_DATE_PATTERN}' AND {time} RLIKE r'{_TIME_PATTERN}'
        THEN try_cast(concat({year}, '-', {month}, '-', {day}, ' ', {time}) AS timestamp_ntz) END"""
    )
