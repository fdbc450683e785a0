"""Forecast tracks with a saved network and backtest the forecasts against recorded tracks."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geodesy_arrays import geodesic_km
from wakeline.functions.values import all_finite, is_valid_latitude, alias_columns
from wakeline.learning.network import Network
from wakeline.operators.kernels import map_sorted_groups
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.schema import DEGREES_PER_UNIT, FEATURES, TRACK_KEYS
from wakeline.sources.sinks import create_small_df

FORECAST_STEPS = 12
STEP_DEGREES = 0.005
STEP_SECONDS = 300.0

# Backtests split each track into chunks (the ``stretch`` column) of this many forecast origins.
STRETCH_ROWS = 4096

_STEP_SCHEMA = "peng_number bigint, trip bigint, step bigint"
_FORECAST_SCHEMA = (
    f"{_STEP_SCHEMA}, direction_pred double, lon double, lat double, time_travel double"
)
_ERRORS_SCHEMA = f"{_STEP_SCHEMA}, n_forecasts bigint, miss_km double, still_km double"


def _compute_displacement(
    direction: np.ndarray, lon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one step's (lon, lat) offset, negated as directions point backwards with swapped axes."""
    angle = np.radians(DEGREES_PER_UNIT * direction)
    return -STEP_DEGREES * np.cos(angle), -STEP_DEGREES * np.sin(angle) / np.cos(
        np.radians(lon)
    )


def forecast_tracks(
    rows: DataFrame, network: Network | None, steps: int = FORECAST_STEPS
) -> DataFrame:
    """Forecast each track autoregressively from its last row with finite features."""

    def forecast_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lon, lat, gradient, time = (batch[name].to_numpy() for name in FEATURES)
            for step in range(1, steps + 1):
                predictions = network.predict([lon, lat, gradient, time])
                delta_lon, delta_lat = _compute_displacement(predictions, lon)
                lon = lon + delta_lon
                lat = lat + delta_lat
                time = time + STEP_SECONDS
                yield batch[list(TRACK_KEYS)].assign(
                    step=step,
                    direction_pred=predictions,
                    lon=lon,
                    lat=lat,
                    time_travel=time,
                )

    if network is None:
        return create_small_df(rows.sparkSession, [], _FORECAST_SCHEMA)
    return (
        rows.where(all_finite(FEATURES))
        .groupBy(*TRACK_KEYS)
        .agg(*(F.max_by(name, "row_id").alias(name) for name in FEATURES))
        .mapInPandas(forecast_batches, _FORECAST_SCHEMA)
    )


def _sum_forecast_errors(
    network: Network, steps: int, rows: pa.Table, starts: np.ndarray
) -> pa.Table:
    """Forecast from every non-overlap (``is_own``) row and sum the errors per chunk and step."""
    true_lon, true_lat, gradient, time = (rows[name].to_numpy() for name in FEATURES)
    is_last = np.roll(starts, -1)
    chunk_ids = np.cumsum(starts)
    origin_idx = np.flatnonzero(rows["is_own"].to_numpy())
    lon = true_lon[origin_idx]
    lat = true_lat[origin_idx]
    step_tables = []
    for step in range(1, steps + 1):
        has_next = ~is_last[origin_idx + step - 1]
        origin_idx, lon, lat = origin_idx[has_next], lon[has_next], lat[has_next]
        current_idx = origin_idx + step - 1
        target_idx = origin_idx + step
        target_pos = true_lon[target_idx], true_lat[target_idx]
        delta_lon, delta_lat = _compute_displacement(
            network.predict([lon, lat, gradient[origin_idx], time[current_idx]]), lon
        )
        cos_lat = np.cos(np.radians(target_pos[1]))
        step_length = np.hypot(
            (target_pos[0] - true_lon[current_idx]) * cos_lat,
            target_pos[1] - true_lat[current_idx],
        )
        scale = step_length / np.hypot(delta_lon * cos_lat, delta_lat)
        lon = lon + scale * delta_lon
        lat = lat + scale * delta_lat

        _, chunk_offsets, counts = np.unique(
            chunk_ids[origin_idx], return_index=True, return_counts=True
        )
        baseline_error_km = geodesic_km(
            true_lon[origin_idx], true_lat[origin_idx], *target_pos
        )
        totals = {
            **{name: rows[name].take(origin_idx[chunk_offsets]) for name in TRACK_KEYS},
            "step": np.full(len(chunk_offsets), step),
            "n_forecasts": counts,
            "miss_km": np.add.reduceat(
                geodesic_km(lon, lat.clip(-90, 90), *target_pos), chunk_offsets
            ),
            "still_km": np.add.reduceat(baseline_error_km, chunk_offsets),
        }
        step_tables.append(pa.table(totals))
    return pa.concat_tables(step_tables)


def backtest_forecasts(
    rows: DataFrame, network: Network | None, steps: int = FORECAST_STEPS
) -> DataFrame:
    """Compute the mean distance in km between forecast and recorded positions per track and step.

    A forecast starts at every row, and each step uses the recorded step length, so only direction
    is evaluated. ``still_km`` is the error of a stationary baseline. Chunks overlap: the first rows
    of each are also copied to the previous chunk, so no task needs a whole track.
    """
    if network is None:
        return create_small_df(rows.sparkSession, [], _ERRORS_SCHEMA)
    valid_df = rows.where(all_finite(FEATURES) & is_valid_latitude(F.col("lat")))
    tracks = OrderedGroups.of(
        valid_df.select(*TRACK_KEYS, "row_id", *FEATURES), TRACK_KEYS, ["row_id"]
    )
    primary_chunk, first_chunk = (
        f"greatest(row_no - {offset}, 0) div {STRETCH_ROWS}" for offset in (0, steps)
    )
    chunked_df = (
        tracks.with_earlier(row_no=PrecedingAggregate.count())
        .rows.withColumn(
            "stretch", F.expr(f"explode(sequence({first_chunk}, {primary_chunk}))")
        )
        .withColumn("is_own", F.expr(f"stretch = {primary_chunk}"))
    )
    kernel = partial(_sum_forecast_errors, network, steps)
    error_sums_df = map_sorted_groups(
        chunked_df, [*TRACK_KEYS, "stretch"], ["row_no"], kernel, _ERRORS_SCHEMA
    )
    count = F.sum("n_forecasts")
    means = {name: F.sum(name) / count for name in ("miss_km", "still_km")}
    return error_sums_df.groupBy(*TRACK_KEYS, "step").agg(
        *alias_columns(n_forecasts=count, **means)
    )
