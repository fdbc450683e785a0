"""Filter position jumps by comparing each fix with the last kept fix.

The rule is sequential, but each chunk of a long track depends on only one fix from the earlier
chunks, its ``entry``. Chunks are therefore processed speculatively in parallel from estimated
entries. Those whose entry changes are reprocessed until every entry is the last kept fix before
its chunk.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import MICROS_PER_SECOND, SECONDS_PER_HOUR
from wakeline.functions.geodesy_arrays import geodesic_km, geodetic_to_ecef
from wakeline.operators.cleaning import SPEED_LIMIT
from wakeline.operators.kernels import Kernel, extend_sorted_groups
from wakeline.operators.kinematics import POSITION, positioned_tracks
from wakeline.operators.ordered import preceding_rows_window
from wakeline.operators.pieces import CHUNK_COLUMN, share, task_count_for_chunks
from wakeline.schema import TIME_ORDER, TRACK_KEYS
from wakeline.sources.scratch import materialize

_ADDED_COLUMNS_SCHEMA = "anchor_seq bigint, speed double, kept boolean"
_CHUNK_KEYS = [*TRACK_KEYS, CHUNK_COLUMN]
_FIX_COLUMNS = [*TIME_ORDER, *POSITION]

# Number of fixes after each jump to check in the search that is vectorised across all jumps.
_LOOK_AHEAD = 16

# A geodesic is never shorter than its chord, and at most ``_CHORD_RATIO`` times as long for
# chords up to ``_MAX_CHORD_KM``.
_MAX_CHORD_KM = 500
_CHORD_RATIO = 1.001
_TOLERANCE_KM = 1e-9


def filter_jumps(fixes: DataFrame, speed_limit: float = SPEED_LIMIT) -> DataFrame:
    """Mark each timestamped surface position as ``kept`` if it is reachable from its anchor.

    The anchor is the last kept fix, however far back, so a valid fix after a jump is retained. A
    track's first fix is always kept; a fix with the same timestamp as its anchor is rejected.
    """
    tracks = positioned_tracks(fixes)
    kernel = partial(_flag_reachable_fixes, speed_limit)
    short = extend_sorted_groups(
        tracks.short, TRACK_KEYS, TIME_ORDER, kernel, _ADDED_COLUMNS_SCHEMA
    )
    long = (
        None
        if tracks.long is None
        else _filter_chunks(materialize(tracks.long), kernel)
    )
    flagged = replace(tracks, short=short, long=long)
    return flagged.rows.select("seq", *TRACK_KEYS, "anchor_seq", "speed", "kept")


def _filter_chunks(chunks: DataFrame, kernel: Kernel) -> DataFrame:
    def apply_kernel(entries: DataFrame, n_chunks: int) -> DataFrame:
        """Run the kernel on the chunks listed in ``entries``, prepending each chunk's entry fix."""
        chunk_rows = chunks.join(entries, _CHUNK_KEYS, "left_semi").withColumn(
            "own", F.lit(True)
        )
        entry_rows = entries.where("entry IS NOT NULL").selectExpr(
            *_CHUNK_KEYS, "entry.*", "false AS own"
        )
        # Limit tasks: even empty ones incur Python startup cost, and later iterations have few chunks.
        df = chunk_rows.unionByName(entry_rows)
        n_tasks = task_count_for_chunks(chunks.sparkSession, n_chunks)
        return extend_sorted_groups(
            df, _CHUNK_KEYS, TIME_ORDER, kernel, _ADDED_COLUMNS_SCHEMA, n_tasks
        )

    def get_exit_fixes(df: DataFrame) -> DataFrame:
        """Return each chunk's latest fix. Ties go to the lowest ``seq``, as the rest are duplicates."""
        last_fix = F.max_by(
            F.struct(*_FIX_COLUMNS), F.struct("datetime", F.bitwise_not("seq"))
        )
        return df.groupBy(*_CHUNK_KEYS).agg(last_fix.alias("new_exit"))

    entry = F.last("exit", ignorenulls=True).over(
        preceding_rows_window(TRACK_KEYS, [CHUNK_COLUMN])
    )
    initial_exits = get_exit_fixes(chunks).withColumnRenamed("new_exit", "exit")
    state = share(initial_exits.withColumns({"entry": entry, "stale": F.lit(True)}))
    while n_stale := (stale := state.where("stale")).count():
        # A chunk with no kept fixes has a null exit, so an anchor propagates past many in one iteration.
        state = share(
            state.join(
                get_exit_fixes(apply_kernel(stale, n_stale).where("kept AND own")),
                _CHUNK_KEYS,
                "left",
            )
            .withColumn("exit", F.expr("if(stale, new_exit, exit)"))
            .withColumns({"entry": entry, "stale": ~entry.eqNullSafe(F.col("entry"))})
            .drop("new_exit")
        )
    return apply_kernel(state, state.count()).where("own").drop("own")


class _Hops:
    """Speed and reachability of hops between fixes, given as ``origin`` and ``target`` row indices."""

    def __init__(self, fixes: pa.Table, speed_limit: float) -> None:
        self._lon, self._lat = (fixes[name].to_numpy() for name in POSITION)
        self._time = fixes["datetime"].cast(pa.int64()).to_numpy()
        self._limit = speed_limit
        # Very large longitudes lose precision in ECEF; NaN makes their hops fall back to the geodesic.
        lon = np.where(np.abs(self._lon) <= 360, self._lon, np.nan)
        self._points = geodetic_to_ecef(lon.astype(float), self._lat.astype(float))

    def _seconds(self, origin: np.ndarray, target: np.ndarray) -> np.ndarray:
        elapsed = (self._time[target] - self._time[origin]) / MICROS_PER_SECOND
        return np.where(elapsed > 0, elapsed, np.nan)

    def speeds(self, origin: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Return the geodesic speeds in km/h, or NaN where no time has elapsed."""
        km = geodesic_km(
            self._lon[origin], self._lat[origin], self._lon[target], self._lat[target]
        )
        return km * SECONDS_PER_HOUR / self._seconds(origin, target)

    def are_possible(self, origin: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Return a mask of the hops whose speed is below the limit.

        Uses the cheaper chord distance, and computes the geodesic only where that is inconclusive.
        """
        delta = self._points.take(target, 0) - self._points.take(origin, 0)
        chord = np.sqrt(np.einsum("ij,ij->i", delta, delta))
        max_km = self._seconds(origin, target) * (self._limit / SECONDS_PER_HOUR)
        possible = chord * _CHORD_RATIO + _TOLERANCE_KM < np.minimum(
            max_km, _MAX_CHORD_KM
        )
        ambiguous = (max_km > 0) & ~(
            possible | (chord > max_km * _CHORD_RATIO + _TOLERANCE_KM)
        )
        if ambiguous.any():
            possible[ambiguous] = (
                self.speeds(origin[ambiguous], target[ambiguous]) < self._limit
            )
        return possible

    def first_possible(self, origin: int, start: int, end: int) -> int:
        """Return the first index in ``[start, end)`` reachable from ``origin``, or ``end`` if none."""
        while start < end:
            targets = np.arange(start, min(origin + 8 * (start - origin), end))
            if (
                possible := self.are_possible(np.full_like(targets, origin), targets)
            ).any():
                return start + int(possible.argmax())
            start += len(targets)
        return end


def _flag_reachable_fixes(
    speed_limit: float, fixes: pa.Table, starts: np.ndarray
) -> pa.Table:
    """Add ``anchor_seq``, ``speed`` and ``kept`` to a batch of whole tracks.

    A *jump* is a fix that is unreachable from the previous fix. If that previous fix is kept, it
    remains the anchor up to the next reachable fix, where the track *resumes*. Only runs of
    rejected fixes that exceed the look-ahead need a separate search.
    """
    hops = _Hops(fixes, speed_limit)
    indices = np.arange(len(starts))
    anchor = np.where(starts, indices, indices - 1)
    jumps = np.flatnonzero(~starts & ~hops.are_possible(anchor, indices))
    ends = np.append(np.flatnonzero(starts), len(indices))[np.cumsum(starts)[jumps]]

    resumes, pending = jumps + 1, jumps + 1 < ends
    for _ in range(_LOOK_AHEAD):
        active = np.flatnonzero(pending)
        pending[active] = ~hops.are_possible(jumps[active] - 1, resumes[active])
        resumes += pending
        pending &= resumes < ends

    resolved_end = 0
    for jump, resume, end, is_pending in zip(
        *(a.tolist() for a in (jumps, resumes, ends, pending))
    ):
        if jump >= resolved_end:
            next_reachable = (
                hops.first_possible(jump - 1, resume, end) if is_pending else resume
            )
            resolved_end = min(next_reachable + 1, end)
            anchor[jump:resolved_end] = jump - 1

    speed = hops.speeds(anchor, indices)
    return (
        fixes.append_column(
            "anchor_seq", pa.array(fixes["seq"].to_numpy()[anchor], mask=starts)
        )
        .append_column("speed", pa.array(speed, mask=np.isnan(speed)))
        .append_column("kept", pa.array(starts | (speed < speed_limit)))
    )
