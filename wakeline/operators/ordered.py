"""Skew-resistant window functions over groups of any size.

A standard window sends a whole group to one task, and a logger that was never split into trips can
account for a third of a table. ``OrderedGroups`` therefore holds rows in two DataFrames:

* *short* groups fit in one task and use standard windows, which share one shuffle and one sort;
* *long* groups are split into consecutive chunks at sampled boundaries. Windows run within each
  chunk, and a table with one row per chunk supplies the aggregates of the preceding chunks.

Both paths give the same results. Without long groups, the plan is the standard window plan and
stays lazy. Otherwise, each cross-row operation eagerly runs a job on the long groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.values import alias_columns
from wakeline.operators.pieces import (
    CHUNK_COLUMN,
    ChunkBoundaries,
    repartition_by_chunk,
    sample_places,
    sample_stride,
    share,
)
from wakeline.operators.skew import GroupSizes, GroupTable, group_limit
from wakeline.sources.folders import has_bucketed_source
from wakeline.sources.scratch import cached, materialize


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate over the rows preceding the current row in its group. Nulls are ignored."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    per_piece: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def last(cls, value: Column) -> PrecedingAggregate:
        """Build an aggregate for the last preceding non-null value."""
        return cls(
            value,
            over=lambda column, window: F.last(column, ignorenulls=True).over(window),
            per_piece=lambda column, sort_key: F.max_by(
                column, F.when(column.isNotNull(), sort_key)
            ),
            combine=lambda prefix, current: F.coalesce(current, prefix),
        )

    @classmethod
    def first(cls, value: Column) -> PrecedingAggregate:
        """Build an aggregate for the first preceding non-null value."""
        return cls(
            value,
            over=lambda column, window: F.first(column, ignorenulls=True).over(window),
            per_piece=lambda column, sort_key: F.min_by(
                column, F.when(column.isNotNull(), sort_key)
            ),
            combine=F.coalesce,
        )

    @classmethod
    def max(cls, value: Column) -> PrecedingAggregate:
        """Build an aggregate for the maximum of the preceding values."""
        return cls(
            value,
            over=lambda column, window: F.max(column).over(window),
            per_piece=lambda column, _: F.max(column),
            combine=F.greatest,
        )

    @classmethod
    def sum(cls, value: Column) -> PrecedingAggregate:
        """Build an aggregate for the sum of the preceding values, or 0 if there are none."""
        return cls(
            value,
            over=lambda column, window: F.zeroifnull(F.sum(column).over(window)),
            per_piece=lambda column, _: F.sum(column),
            combine=lambda prefix, current: prefix + current,
        )

    @classmethod
    def count(cls) -> PrecedingAggregate:
        """Build an aggregate for the number of preceding rows, i.e. a zero-based row number."""
        return cls.sum(F.lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered by columns that are unique within a group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    limit: int
    short: DataFrame
    long: DataFrame | None = None
    long_keys: DataFrame | None = None
    long_is_costly: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: GroupSizes | None = None,
    ) -> OrderedGroups:
        """Split ``rows`` into short and long groups. It is read repeatedly, so it should be a scan.

        A single sampling scan provides both the table size and the chunk boundaries. That scan is
        skipped if ``sizes`` shows that no group can exceed the limit.
        """
        limit, boundaries = _compute_limit_and_boundaries(rows, keys, order, sizes)
        groups = cls(tuple(keys), tuple(order), limit, short=rows)
        if boundaries:
            long_df = boundaries.with_pieces(boundaries.rows_of_groups(rows))
            # Under a window, one task scans a whole bucket. A separate job can split the scan.
            long_df = materialize(long_df) if has_bucketed_source(rows) else long_df
            return replace(
                groups,
                short=boundaries.other_rows(rows),
                long=long_df,
                long_keys=boundaries.groups,
            )
        return groups

    @property
    def rows(self) -> DataFrame:
        """The union of the short and long groups."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(CHUNK_COLUMN))
        )

    def transform(
        self, step: Callable[[DataFrame], DataFrame], costly: bool = False
    ) -> OrderedGroups:
        """Apply a row-wise transformation, which must pass unknown columns through.

        The result of a ``costly`` step is materialized before it would be recomputed.
        """
        short_df = step(self.short)
        long_df = None if self.long is None else step(self.long)
        return replace(
            self,
            short=short_df,
            long=long_df,
            long_is_costly=self.long_is_costly or costly,
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by a condition."""
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace columns."""
        return self.transform(lambda df: df.withColumns(columns))

    def drop(self, *names: str) -> OrderedGroups:
        """Drop the given columns."""
        return self.transform(lambda df: df.drop(*names))

    def keep(self, *names: str) -> OrderedGroups:
        """Select only the given columns, the group keys and the order columns."""
        selected = {*self.keys, *self.order, *names}
        return self.drop(*(name for name in self.short.columns if name not in selected))

    def join(self, table: GroupTable) -> OrderedGroups:
        """Join like ``table.join``, but without an extra shuffle.

        Short groups need no salting, so a table too large to broadcast reuses the window shuffle.
        """
        keys = list(self.keys)
        lookup_df = table.rows.drop("n_rows")
        short_df = self.short.join(
            F.broadcast(lookup_df) if table.fits_broadcast else lookup_df, keys
        )
        if self.long is None:
            return replace(self, short=short_df)
        long_df = self.long.join(
            share(lookup_df.join(self.long_keys, keys, "left_semi")), keys
        )
        return replace(self, short=short_df, long=long_df)

    def with_totals(self, **aggregates: Column) -> OrderedGroups:
        """Add group-level aggregates to every row. Each must be a single aggregate function."""
        group_window = Window.partitionBy(*self.keys)
        short_df = self.short.withColumns(
            {name: agg.over(group_window) for name, agg in aggregates.items()}
        )
        if self.long is None:
            return replace(self, short=short_df)
        long_df = self.stored_long()
        totals_df = share(long_df.groupBy(*self.keys).agg(*alias_columns(**aggregates)))
        long_df = long_df.join(totals_df, list(self.keys))
        return replace(self, short=short_df, long=long_df, long_is_costly=False)

    def with_earlier(self, **aggregates: PrecedingAggregate) -> OrderedGroups:
        """Add running aggregates over the preceding rows of each group."""
        group_window = preceding_rows_window(self.keys, self.order)
        short_df = self.short.withColumns(
            {
                name: agg.over(agg.value, group_window)
                for name, agg in aggregates.items()
            }
        )
        if self.long is None:
            return replace(self, short=short_df)

        long_df = self.stored_long()
        chunk_keys = [*self.keys, CHUNK_COLUMN]
        sort_key = F.struct(*self.order)
        chunk_window = preceding_rows_window(chunk_keys, self.order)
        prefix_window = preceding_rows_window(self.keys, [CHUNK_COLUMN])
        chunk_aggs = {}
        prefix_aggs = {}
        combined_aggs = {}
        for name, aggregate in aggregates.items():
            prefix_name = f"_carried_{name}"
            chunk_aggs[prefix_name] = aggregate.per_piece(aggregate.value, sort_key)
            prefix_aggs[prefix_name] = aggregate.over(F.col(prefix_name), prefix_window)
            within_chunk = aggregate.over(aggregate.value, chunk_window)
            combined_aggs[name] = aggregate.combine(F.col(prefix_name), within_chunk)
        prefix_df = share(
            long_df.groupBy(*chunk_keys)
            .agg(*alias_columns(**chunk_aggs))
            .withColumns(prefix_aggs)
        )
        long_df = (
            repartition_by_chunk(long_df)
            .join(prefix_df, chunk_keys)
            .withColumns(combined_aggs)
            .drop(*prefix_aggs)
        )
        return replace(self, short=short_df, long=long_df, long_is_costly=True)

    def merge_runs(self, run: str, **aggregates: Column) -> OrderedGroups:
        """Aggregate each group by ``run``, a column that must be non-decreasing in sort order."""
        run_keys = [*self.keys, run]
        agg_columns = alias_columns(**aggregates)
        short_df = self.short.groupBy(*run_keys).agg(*agg_columns)
        if self.long is None:
            return replace(self, order=(run,), short=short_df)
        long_df = self.long.groupBy(*run_keys).agg(
            *agg_columns, F.min(CHUNK_COLUMN).alias(CHUNK_COLUMN)
        )
        return replace(
            self, order=(run,), short=short_df, long=long_df, long_is_costly=True
        )

    def tally(self, value: str, **aggregates: Column) -> OrderedGroups:
        """Aggregate each group by ``value`` and order the result by that column."""
        return self.merge_runs(value, **aggregates).reorder(value)

    def reorder(self, *order: str) -> OrderedGroups:
        """Order the same groups by different columns. Short groups are not reshuffled."""
        groups = replace(self, order=order)
        if self.long is None:
            return groups
        long_df = self.stored_long()
        boundaries = ChunkBoundaries.sample(long_df, self.keys, order, self.limit)
        return replace(
            groups, long=boundaries.with_pieces(long_df), long_is_costly=False
        )

    def stored_long(self) -> DataFrame:
        """Return the long groups, materialized if they are expensive to recompute."""
        return materialize(self.long) if self.long_is_costly else self.long

    @contextmanager
    def computed_once(self) -> Iterator[OrderedGroups]:
        """Persist the rows for a ``with`` block, so that its jobs do not reshuffle short groups.

        Short groups stay partitioned and sorted on executor disks; lost partitions are recomputed.
        """
        long_df = None if self.long is None else self.stored_long()
        self.short.persist(StorageLevel.DISK_ONLY)
        try:
            # The planner only uses the partitioning of a persisted DataFrame once it is computed.
            self.short.count()
            yield replace(self, long=long_df, long_is_costly=False)
        finally:
            self.short.unpersist()


def _compute_limit_and_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], sizes: GroupSizes | None
) -> tuple[int, ChunkBoundaries | None]:
    if sizes:
        limit = group_limit(rows.sparkSession, sizes.total)
        return limit, (
            ChunkBoundaries.sample(rows, keys, order, limit)
            if sizes.largest > limit
            else None
        )
    min_limit = group_limit(rows.sparkSession, 0)
    with cached(sample_places(rows, [*keys, *order], min_limit)) as sample_df:
        estimated_rows = sample_df.count() * sample_stride(min_limit)
        return _compute_limit_and_boundaries(
            sample_df, keys, order, GroupSizes(estimated_rows, estimated_rows)
        )


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    """Return a window over all rows preceding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
