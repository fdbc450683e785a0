"""Column names and table schemas shared by all jobs.

A *fix* is one logger reading. A *track* is one trip of one animal. Missing values are SQL
nulls; NaN and infinities in the input are treated as missing.
"""

from collections.abc import Sequence

TRACK_KEYS = ("peng_number", "trip")
TIME_ORDER = ("datetime", "seq")
LINE_KEYS = ("file_name", "line_no")
MEASUREMENT_COLUMNS = ("depth", "temp", "lon", "lat")

FEATURES = ("lon", "lat", "temp_gradient", "time_travel")
LABEL = "direction"
LABELLED_COLUMNS = (*FEATURES, LABEL)

# Angles in degrees are divided by this value to normalise directions to [-1, 1].
DEGREES_PER_UNIT = 180.0

_TEXT_LINES_SCHEMA = "file_name string, line_no bigint, line string"


def hidden_unit_fields(features: Sequence[str]) -> tuple[str, ...]:
    """Return a hidden unit's field names: one weight per feature, bias and output weight."""
    return (*(f"w_{name}" for name in features), "bias", "w_out")


def saved_model_schema(features: Sequence[str]) -> str:
    """Return the DDL schema for saved neural networks with the given input features."""

    def struct_of_doubles(field_names: Sequence[str]) -> str:
        return f"struct<{', '.join(f'`{name}`: double' for name in field_names)}>"

    return (
        f"model_id bigint, activation string, feature_mean {struct_of_doubles(features)},"
        f" feature_scale {struct_of_doubles(features)}, units array<{struct_of_doubles(hidden_unit_fields(features))}>,"
        " output_bias double"
    )


TABLE_SCHEMAS = {
    "fixes": (
        "seq bigint, peng_number bigint, trip bigint, datetime timestamp_ntz,"
        " depth double, temp double, lon double, lat double"
    ),
    "logger_files": "file_name string, uploaded_at timestamp_ntz",
    "logger_lines": _TEXT_LINES_SCHEMA,
    "stage_lines": _TEXT_LINES_SCHEMA,
    "feature_rows": (
        "row_id bigint, peng_number bigint, trip bigint, lon double, lat double,"
        " temp_gradient double, time_travel double, direction double"
    ),
    "predictions": (
        "row_id bigint, test_number bigint, pengs_trips string,"
        " direction double, direction_pred double"
    ),
    "cv_scores": "search_id bigint, candidate bigint, fold bigint, score double",
    "saved_models": saved_model_schema(FEATURES),
}
