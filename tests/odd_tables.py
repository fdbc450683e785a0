"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from wakeline.schema import FEATURES, TABLE_SCHEMAS, hidden_unit_fields

NAN, INF = math.nan, math.inf
UNIT_FIELDS = hidden_unit_fields(FEATURES)

# 30 minutes before DST starts in New York, which one test uses as the session time zone.
START = datetime(2023, 3, 12, 1, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_FEATURE_STRUCT = pa.struct(dict.fromkeys(FEATURES, pa.float64()))
_MODEL_SCHEMA = {
    "model_id": pa.int64(),
    "activation": pa.string(),
    "feature_mean": _FEATURE_STRUCT,
    "feature_scale": _FEATURE_STRUCT,
    "units": pa.list_(pa.struct(dict.fromkeys(UNIT_FIELDS, pa.float64()))),
    "output_bias": pa.float64(),
}


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each named input table as a Parquet file and return the folder path."""
    for name, rows in tables.items():
        fields = (field.split() for field in TABLE_SCHEMAS[name].split(", "))
        types = (
            _MODEL_SCHEMA
            if name == "saved_models"
            else {c: _ARROW_TYPES[t] for c, t in fields}
        )
        records = [dict(zip(types, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types)), folder / f"{name}.parquet"
        )
    return str(folder)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def _maybe_missing(
    rng: Random, value: float, probability: float = 0.04
) -> float | None:
    return rng.choice([None, NAN, INF, -INF]) if rng.random() < probability else value


def simulate_trip(seed: int, num_readings: int, start: datetime = START) -> list[tuple]:
    """Simulate (datetime, depth, temp, lon, lat) rows with dives, gaps, repeats and sensor faults."""
    rng, readings = Random(seed), []
    time = start
    lon = -60.95
    lat = -63.05
    diving = False
    for _ in range(num_readings):
        interval = rng.choices([0, 20, 45, 4000], [2, 60, 36, 2])[0] * rng.uniform(
            1, 1.2
        )
        time += timedelta(seconds=interval)
        diving = diving != (rng.random() < (0.4 if diving else 0.08))
        if rng.random() > 0.05:
            speed_factor = rng.choices([1, 4, 12], [94, 4, 2])[0]
            lon = lon + speed_factor * rng.gauss(3e-4, 3e-4)
            lat = lat + speed_factor * rng.gauss(0, 2e-4)
        candidate_positions = [(lon, lat), (0.0, 0.0), (lon, -190.0), (lon + 0.3, lat)]
        position = rng.choices(candidate_positions, [95, 1, 2, 2])[0]
        depth = rng.choice([5.0, 31.5]) if diving else rng.uniform(-0.2, 2)
        temp = round(rng.gauss(1.5, 0.2) + (20 if rng.random() < 0.02 else 0), 2)
        readings.append(
            (time, *(_maybe_missing(rng, v) for v in (depth, temp, *position)))
        )
    return readings


def _fix_rows() -> list[tuple]:
    def make_constant_readings(temp: float | None, depth: float = 1.0) -> list[tuple]:
        return [
            (timestamp_at(60 * i + i * i), depth, temp, -61 + i / 1000, -63.0)
            for i in range(6)
        ]

    tracks = {
        (1, 1): simulate_trip(1, 700),
        (1, 2): simulate_trip(2, 40),
        (2, 1): [
            *simulate_trip(3, 120, datetime(1969, 12, 31, 23, 40)),
            (None, 1.0, 1.0, -61.0, -63.0),
        ],
        (3, 1): [(timestamp_at(0), 1.0, 1.0, -61.0, -63.0)],
        (3, 2): [(None, None, None, None, None)],
        (4, 1): make_constant_readings(temp=0.1),
        (4, 2): make_constant_readings(temp=None),
        (4, 3): make_constant_readings(temp=1.0, depth=5.0),
        (4, 4): make_constant_readings(temp=0.3)[:3],
        (5, 1): [
            (timestamp_at(60 * i), 1.0, i / 10, -61 + i % 2 / 1000, -63.0)
            for i in range(8)
        ],
        (5, 2): [(timestamp_at(60 * i), 1.0, i / 10, -61.0, -63.0) for i in range(5)],
        (6, 1): [
            (timestamp_at(0), 1.0, i / 10, -61 + i / 1e4, -63.0) for i in range(90)
        ],
        (-7, 0): [
            (timestamp_at(90 * i + i * i), 0.0, i / 7, lon, -63.0 + i / 1e4)
            for i, lon in enumerate(
                [179.997, 179.999, -179.999, 180.002, 540.004, -179.99]
            )
        ],
    }
    rows = [
        (*track_key, *reading)
        for track_key, readings in tracks.items()
        for reading in readings
    ]
    rows += rows[5:300:40]
    Random(0).shuffle(rows)
    return [(7 * i - 50, *row) for i, row in enumerate(rows)]


def logger_line(reading: tuple, nest: bool = False) -> str:
    """Format a reading as a raw logger line."""
    time, depth, temp, lon, lat = (
        "NA" if value is None else value for value in reading
    )
    timestamp = f"{time:%d/%m/%Y %H:%M:%S.%f}"
    prefix = f"Ñu7 nido 4 X {timestamp}" if nest else f"TAG7 {timestamp} 0.1"
    return f"{prefix} 0.2 0.9 Wet {depth} {temp} {lat} {lon} 0 0.0 9 1.0 38 4.15"


def logger_file_lines() -> dict[str, list[str]]:
    """Return the lines of each landing file, keyed by file name in upload order."""
    plain = [logger_line(reading) for reading in simulate_trip(4, 300)]
    nest_format = [logger_line(reading, nest=True) for reading in simulate_trip(5, 60)]
    extra_whitespace = [
        f"  {line}\r".replace(" Wet", "\t\vWet") for line in nest_format
    ]
    return {
        "viaje1_newpeng03.csv": [*plain[:100], plain[99], "", plain[50], *plain[100:]],
        "viaje2_newpeng3.csv": [" \t\r", *extra_whitespace],
        "viaje3_newpeng3.csv": plain[:30],
        "viaje4_newpeng3.csv": plain[30:60],
        "viaje1_newpeng4.csv": [
            plain[0],
            "TAG7",
            "TAG7 12/03/2023",
            plain[1][:60],
            *plain[2:9],
        ],
        "viaje1_newpeng5.csv": [" ".join(line.split()[:11]) for line in plain[:20]],
        "viaje1_newpeng6.csv": [plain[0][:40], *plain[1:5]],
        "viaje1_newpeng7.csv": [*plain[:3], plain[3] + " " + plain[4], nest_format[0]],
        "viaje1_newpeng8.csv": [
            *plain[:3],
            plain[3].replace("12/03", "31/02"),
            plain[4],
        ],
        "viaje1_newpeng9.csv": [*nest_format[:3], plain[0]],
        "viaje1_newpeng10.csv": ["", "  "],
        "viaje1_newpeng11.csv": [],
        "viaje1-newpeng12.csv": plain[:5],
        "viaje1_newpeng1234567890123456789.csv": plain[:2],
        "Viaje1_newpeng13.csv": plain[:5],
        "notes.txt": ["no readings here"],
        "viaje02_newpeng003_revisión 2+[b]%41.csv": plain[100:160],
        "viaje3_newpeng3.1.csv": [plain[0], "cut off in mid air " * 400],
        "viaje4_newpeng3_rev2.csv": plain[:1],
    }


def archive_file_lines() -> dict[str, list[str]]:
    """Return the lines of each archived per-track CSV file, keyed by file name."""
    header = "lon,lat,temp_gradient,time_travel,direction"
    rows = [f"-60.{900 + i},-63.0{i},{i - 3},{60 * i}.5,0.{i}" for i in range(90)]
    return {
        "penguin01_trip1_final.csv": [
            header,
            *rows,
            rows[0],
            "-61.4,-63,1,1,1",
            "-60.9,,x",
        ],
        "penguin2_trip01_final.csv": [
            "",
            " direction\t, lon ,lon,,7,gone\r",
            ".5,-61.,9,9,1E1,\r",
        ],
        "penguin3_trip1_final.csv": [
            header,
            "-60.8,1.2f,0x1p2,inf,1e999" + "," * 300,
            " \v",
        ],
        "penguin4_trip1_final.csv": ["lat,Lon", "-63,-60.9"],
        "penguin5_trip1_final.csv": [header],
        "penguin6_trip1_step2.csv": [header, rows[1]],
        "penguin7_tripX_final.csv": [header, rows[2]],
    }


def to_line_rows(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    """Flatten file contents into (file name, line number, line) rows."""
    return [
        (name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]


def generate_labelled_rows(count: int, missing: float = 0.0) -> list[tuple]:
    """Generate feature rows whose direction is a nonlinear function of position."""
    rng, rows = Random(6), []
    for i in range(count):
        lon = rng.uniform(-61.45, -60.65)
        lat = rng.uniform(-63.25, -62.85)
        direction = 0.8 * math.sin(8 * (lon + 61)) * math.cos(8 * (lat + 63))
        gradient = rng.gauss(0, 300)
        noise = rng.gauss(0, 0.03)
        values = (lon, lat, gradient, 30.0 * (i % 50), direction + noise)
        track_key = (i // 150, i // 50 % 3)
        rows.append(
            (3 * i - 20, *track_key, *(_maybe_missing(rng, v, missing) for v in values))
        )
    return rows


def _feature_rows() -> list[tuple]:
    return [
        *generate_labelled_rows(200, missing=0.04),
        (10**12, 9, 1, -61.4, -63.0, 1.0, 1.0, 0.0),
        (10**12 + 1, 9, 1, -60.7, -62.9, 1.0, 1.0, -1.0),
        (10**12 + 2, 9, 2, -61.395, -63.2, 1.0, 1.0, 0.5),
        (10**12 + 3, 9, 2, -61.395, -63.2, 1.0, 1.0, -0.5),
        (2**63 - 1, 9, 3, None, NAN, INF, None, None),
    ]


def _prediction_rows() -> list[tuple]:
    rng, rows = Random(7), []
    for row_id in range(150):
        track = "peng1-trip1" if row_id < 70 else f"peng{row_id % 13}-trip2"
        actual = 0.0 if row_id == 80 else rng.uniform(-1, 1)
        for run in (1, 2, 3) if row_id % 13 else (1,):
            values = actual, 1.4 * actual + rng.gauss(0, 0.6)
            rows.append(
                (row_id, run, track, *(_maybe_missing(rng, value) for value in values))
            )
    return [
        *rows,
        *rows[::9],
        (1, 4, "alone", 0.5, 0.25),
        *((row_id, 5, "exact", 0.1, 0.1) for row_id in range(3)),
        *(
            (row_id, 6, label, 0.1, 0.6)
            for row_id, label in enumerate(["tie", "Tie", "tié"])
        ),
        (1, 7, "unusable", None, NAN),
    ]


def _cv_score_rows() -> list[tuple]:
    rng = Random(8)
    rows = [
        (1, candidate, fold, _maybe_missing(rng, round(rng.uniform(-0.2, 0.7), 6)))
        for candidate in range(0, 243, 9)
        for fold in range(5)
    ]
    tied = [(2, n, fold, (n + fold) % 5 / 10) for n in range(12) for fold in range(5)]
    return [
        *rows[1:],
        *rows[3:30],
        *tied,
        (3, 243, 0, 0.9),
        (3, 1, 5, 0.9),
        (3, -1, 2**40, 0.9),
    ]


def _saved_model_rows() -> list[tuple]:
    rng = Random(9)
    mean = dict(zip(FEATURES, (-61.0, -63.0, 0.0, 700.0)))
    scale = dict(zip(FEATURES, (0.2, -0.1, 300.0, 400.0)))

    def make_units() -> list[dict]:
        return [{name: rng.gauss(0, 0.4) for name in UNIT_FIELDS} for _ in range(5)]

    return [
        (1, "Tanh", mean, scale, make_units(), 0.1),
        (2, "tanh", mean, scale, [], 0.1),
        (3, "tanh", mean, scale, None, 0.1),
        (4, "tanh", None, scale, make_units(), 0.1),
        (5, "tanh", mean, scale | {"lat": 0.0}, make_units(), 0.1),
        (6, "tanh", mean, scale, [*make_units(), None], 0.1),
        (7, "tanh", mean, scale, [make_units()[0] | {"bias": NAN}], 0.1),
        (8, "tanh", mean, scale, make_units(), None),
        (30, "identity", mean, scale, make_units(), -0.2),
        (10, "tanh", mean, scale, make_units(), 0.1),
        (20, "relu", mean, scale, make_units(), 0.0),
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    lines_by_file = logger_file_lines()
    unlisted = {
        "viaje9_newpeng9.csv": lines_by_file["viaje3_newpeng3.csv"],
        "viaje8_newpeng8.csv": [""],
    }
    return {
        "fixes": _fix_rows(),
        "logger_files": [
            (name, timestamp_at(i // 2)) for i, name in enumerate(lines_by_file)
        ],
        "logger_lines": to_line_rows(lines_by_file | unlisted),
        "stage_lines": to_line_rows(archive_file_lines()),
        "feature_rows": _feature_rows(),
        "predictions": _prediction_rows(),
        "cv_scores": _cv_score_rows(),
        "saved_models": _saved_model_rows(),
    }
