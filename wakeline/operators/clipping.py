"""Iterative sigma clipping, run to convergence because large outliers mask smaller ones."""

from dataclasses import replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.statistics import sample_stddev
from wakeline.functions.values import alias_columns
from wakeline.operators.cleaning import SIGMAS
from wakeline.operators.kernels import extend_sorted_groups
from wakeline.operators.ordered import OrderedGroups
from wakeline.operators.pieces import share


def iterative_sigma_clip(
    groups: OrderedGroups, column: str, sigmas: float = SIGMAS
) -> DataFrame:
    """Return the rows that have a value, with the iteration that clips each as ``removed_round``.

    Iterations are numbered from 1 and have no limit. Rows that are never clipped get null.
    """
    kernel = partial(_clip_small_groups, column, sigmas)
    short = extend_sorted_groups(
        groups.short, groups.keys, (), kernel, "removed_round bigint"
    )
    long = None if groups.long is None else _clip_large_groups(groups, column, sigmas)
    return replace(groups, short=short, long=long).rows


def _clip_small_groups(
    column: str, sigmas: float, rows: pa.Table, starts: np.ndarray
) -> pa.Table:
    """Clip all groups in a batch together, skipping each group once it has converged."""
    values = rows[column].to_numpy()
    group_ids = np.cumsum(starts)
    has_value = ~np.isnan(values)
    removed = np.zeros(len(values), np.int64)
    active_rows = np.flatnonzero(has_value)
    for iteration in count(1):
        if not active_rows.size:
            break
        value = values[active_rows]
        offsets = np.flatnonzero(np.diff(group_ids[active_rows], prepend=0))
        sizes = np.diff(offsets, append=len(value))
        # Subtract each group's first value so that constant groups have a deviation of exactly 0.
        value = value - value[offsets].repeat(sizes)
        deviation = value - (np.add.reduceat(value, offsets) / sizes).repeat(sizes)
        sd = np.sqrt(
            np.add.reduceat(deviation**2, offsets)
            / np.where(sizes > 1, sizes - 1, np.nan)
        )
        outlier = np.abs(deviation) >= sigmas * sd.repeat(sizes)
        removed[active_rows[outlier]] = iteration
        active_rows = active_rows[
            ~outlier & np.logical_or.reduceat(outlier, offsets).repeat(sizes)
        ]
    return rows.append_column(
        "removed_round", pa.array(removed, mask=removed == 0)
    ).filter(has_value)


def _clip_large_groups(groups: OrderedGroups, column: str, sigmas: float) -> DataFrame:
    """Clip groups too large for one task, with one aggregation per iteration and no row shuffle.

    A group's remaining values are always those inside an interval, so the list of ``intervals``
    is all that needs to be carried between iterations.
    """
    keys, value = list(groups.keys), F.col(column)
    rows = groups.stored_long().where(value.isNotNull())
    unbounded = (
        "array(named_struct('low', double('-inf'), 'high', double('inf'))) AS intervals"
    )
    state = share(groups.long_keys.selectExpr("*", unbounded, "true AS open"))
    while not state.where("open").isEmpty():
        state = share(_clip_once(rows, state, keys, value, sigmas))

    is_retained = _is_inside(value, F.element_at("intervals", -1))
    n_inside = F.size(F.filter("intervals", partial(_is_inside, value))).cast("bigint")
    removed = F.when(~is_retained, n_inside)
    return (
        rows.join(state, keys)
        .withColumn("removed_round", removed)
        .drop("intervals", "open")
    )


def _is_inside(value: Column, interval: Column) -> Column:
    return (value > interval["low"]) & (value < interval["high"])


def _clip_once(
    rows: DataFrame, state: DataFrame, keys: list[str], value: Column, sigmas: float
) -> DataFrame:
    """Append a narrower interval to each ``open`` group with outliers; mark the rest as converged."""
    current = F.element_at("intervals", -1)
    mean = F.avg(value)
    margin = sigmas * sample_stddev(value)
    bounds = (
        rows.join(state.where("open").select(*keys, current.alias("current")), keys)
        .where(_is_inside(value, F.col("current")))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                low=mean - margin,
                high=mean + margin,
                least=F.min(value),
                most=F.max(value),
            )
        )
        .where("least <= low OR most >= high")
    )
    narrowed = alias_columns(
        low=F.greatest(current["low"], "low"), high=F.least(current["high"], "high")
    )
    clipped = F.col("low").isNotNull()
    appended = F.array_append("intervals", F.struct(*narrowed))
    intervals = F.when(clipped, appended).otherwise(F.col("intervals"))
    return state.join(bounds, keys, "left").select(
        *keys, *alias_columns(intervals=intervals, open=clipped)
    )
