"""Tests for strict parsing of logger text. The malformed inputs are synthetic."""

from datetime import datetime

from pyspark.sql import functions as F

from wakeline.functions.names import parse_logger_track
from wakeline.functions.text import parse_decimal, parse_logger_timestamp, split_fields


def parsed(spark, texts, parse_expr, input_col="text"):
    df = spark.createDataFrame([(text,) for text in texts], f"{input_col} string")
    return dict(df.select(input_col, parse_expr).collect())


def test_parse_decimal_accepts_only_plain_finite_decimals(spark):
    invalid = [
        "1.2f",
        "1d",
        "1,2",
        "0x1p2",
        "nan",
        "inf",
        "1e999",
        "1e",
        ".",
        "",
        " 1",
        "1\n",
        "١",
    ]
    invalid.append("9" * 400)
    expected = {
        "+0.40": 0.4,
        ".35": 0.35,
        "1.": 1,
        "1E1": 10,
        "-2e-1": -0.2,
        **dict.fromkeys(invalid),
    }
    assert parsed(spark, expected, parse_decimal("text")) == expected


def test_parse_logger_timestamp_accepts_only_valid_datetimes(spark):
    expected = {
        "2/1/2024 9:5:1.1": datetime(2024, 1, 2, 9, 5, 1, 100_000),
        "29/02/2024 23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "29/02/2023 10:00:00.0": None,
        "01/13/2023 10:00:00.0": None,
        "01/01/0000 10:00:00.0": None,
        "01/01/23 10:00:00.0": None,
        "2023-01-01 10:00:00.0": None,
        "01/01/2023 24:00:00.0": None,
        "01/01/2023 10:60:00.0": None,
        "01/01/2023 23:59:60.0": None,
        "01/01/2023 10:00:00": None,
        "01/01/2023 10:00:00.1234567": None,
    }
    date, time = (f"split(text, ' ')[{index}]" for index in (0, 1))
    assert parsed(spark, expected, parse_logger_timestamp(date, time)) == expected


def test_split_fields_splits_on_ascii_whitespace_only(spark):
    expected = {
        "  a  b ": ["a", "b"],
        "\ta\vb\fc\r": ["a", "b", "c"],
        "a b c d\t": ["a b", "c d"],
        "": [],
    }
    assert parsed(spark, expected, split_fields("text")) == expected


def test_parse_logger_track_extracts_keys_from_file_name(spark):
    expected = {
        "viaje2_newpeng08.csv": (8, 2),
        "viaje02_newpeng8_rev2.csv": (8, 2),
        "viaje2_newpeng8.1.csv": (8, 2),
        "viaje2_newpeng8b.csv": (None, None),
        "viaje2_newpeng8.csv\n": (None, None),
        "viaje2_newpeng8.CSV": (None, None),
    }
    assert (
        parsed(spark, expected, F.struct(*parse_logger_track().values()), "file_name")
        == expected
    )
