"""A Parquet table written incrementally in numbered batches, for restartable jobs."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.sources.folders import glob_paths
from wakeline.sources.sinks import create_small_df, write_table
from wakeline.sources.versions import (
    current_version_path,
    current_versions,
    folder_number,
)

BATCH_COLUMN = "batch"

# Maximum number of batches that readers of an upserted table merge on top of the latest snapshot.
BATCHES_PER_SNAPSHOT = 64


@dataclass(frozen=True)
class BatchTable:
    """A table with one folder per batch, each visible to readers only once committed.

    Rewriting a batch replaces it, so a job can safely retry its last batch after a crash. If
    ``keys`` is set, batches are upserts: reads return the row from the latest batch for each key.
    A snapshot supersedes all batches up to its number, so reads skip their folders.
    If ``part`` (a SQL expression) is set, each batch is partitioned by its value and sorted by
    ``order``, and readers can select only the partitions they need.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    part: str | None = None
    order: Sequence[str] = ()

    def _complete(
        self, kind: str, through: int | None = None, min_batch: int = 0
    ) -> dict[int, str]:
        batch_patterns = range(min_batch, through + 1) if min_batch else "*"
        folders_by_name = current_versions(
            self.spark, self.path, (f"{kind}-{n}" for n in batch_patterns)
        )
        folders_by_batch = {
            folder_number(name): folder for name, folder in folders_by_name.items()
        }
        return {
            n: folder
            for n, folder in folders_by_batch.items()
            if through is None or n <= through
        }

    def _load(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {BATCH_COLUMN} bigint"
        if not folders:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _save(self, rows: DataFrame, name: str) -> DataFrame:
        if self.part is None:
            return write_table(rows, f"{self.path}/{name}")
        partitioned_df = rows.withColumn("part", F.expr(self.part)).hint(
            "rebalance", "part"
        )
        sorted_df = partitioned_df.sortWithinPartitions("part", *self.order)
        return write_table(sorted_df, f"{self.path}/{name}", ["part"]).drop("part")

    def last_batch(self, through: int | None = None) -> int | None:
        """Return the latest committed batch number, up to and including ``through`` if given."""
        batch_numbers = [
            *self._complete("batch", through),
            *self._complete("snapshot", through),
        ]
        return max(batch_numbers, default=None)

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        batch_df = rows.withColumn(BATCH_COLUMN, F.lit(batch).cast("bigint"))
        return self._save(batch_df, f"batch-{batch:d}").drop(BATCH_COLUMN)

    def upsert(self, rows: DataFrame, batch: int) -> DataFrame:
        """Like ``write``, but also periodically compact the table into a snapshot."""
        stored_df = self.write(rows, batch)
        if (batch + 1) % BATCHES_PER_SNAPSHOT == 0:
            # Ignore any snapshot for this batch: it can only come from an interrupted attempt.
            self.write_snapshot(self._merge(batch, snapshots_through=batch - 1), batch)
        return stored_df

    def write_snapshot(self, rows: DataFrame, batch: int) -> None:
        """Write ``rows``, including their batch column, as the snapshot as of ``batch``."""
        self._save(rows, f"snapshot-{batch:d}")

    def _folder(self, batch: int) -> str:
        return current_version_path(self.spark, f"{self.path}/batch-{batch:d}")

    def read_batches(self, batches: Iterable[int]) -> DataFrame:
        """Read the given batches as written, without deduplicating by key."""
        return self._load([self._folder(batch) for batch in batches]).drop(BATCH_COLUMN)

    def read_parts(self, partitions_by_batch: Mapping[int, Iterable[int]]) -> DataFrame:
        """Read the given partitions of each batch, without listing any other partitions."""
        folders = {batch: self._folder(batch) for batch in partitions_by_batch}
        paths = [
            f"{folders[batch]}/part={partition}"
            for batch in partitions_by_batch
            for partition in partitions_by_batch[batch]
        ]
        return self._load(paths).drop(BATCH_COLUMN)

    def read(
        self, through: int | None = None, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the table or selected partitions as of batch ``through``, with the batch column."""
        return self._merge(through, through, partitions)

    def _merge(
        self,
        through: int | None,
        snapshots_through: int | None,
        partitions: Iterable[int] | None = None,
    ) -> DataFrame:
        # Look for a recent snapshot first, to avoid listing older folders.
        min_batch = max((through or 0) - BATCHES_PER_SNAPSHOT, 0)
        if (
            not (snapshots := self._complete("snapshot", snapshots_through, min_batch))
            and min_batch
        ):
            snapshots, min_batch = self._complete("snapshot", snapshots_through), 0
        folders_by_batch = self._complete("batch", through, min_batch) | snapshots
        folders = [
            folder
            for n, folder in folders_by_batch.items()
            if n >= max(snapshots, default=n)
        ]
        if partitions is not None:
            pattern = f"part={{{','.join(map(str, partitions))}}}"
            folders = [
                path for f in folders for path in glob_paths(self.spark, f, pattern)
            ]
        df = self._load(folders)
        if not self.keys or len(folders) < 2:
            return df
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(BATCH_COLUMN))
        )
        return df.withColumn("age", recency_rank).where("age = 1").drop("age")
