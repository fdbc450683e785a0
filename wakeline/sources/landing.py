"""Landing zone for raw logger exports, backed by a directory or by equivalent DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.names import LOGGER_GLOB, is_logger_file
from wakeline.operators.ordered import PrecedingAggregate, OrderedGroups
from wakeline.operators.skew import semi_join_groups
from wakeline.sources.folders import repartition_if_small
from wakeline.sources.scratch import materialize
from wakeline.sources.sinks import create_small_df
from wakeline.sources.text_files import (
    UNREADABLE_SCHEMA,
    LineParser,
    LineSource,
    Scan,
    list_files,
    read_lines,
    scan_files,
)


@dataclass(frozen=True)
class Landing:
    """A source of logger lines and its file listing (``file_name``, ``uploaded_at``).

    A directory listing also includes each file's ``n_bytes``.
    """

    source: LineSource
    listing: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, source: Landing | LineSource) -> Landing:
        """Wrap a directory or a DataFrame of lines. A DataFrame's files get a null ``uploaded_at``."""
        if isinstance(source, Landing):
            return source
        if isinstance(source, DataFrame):
            null_uploaded_at = F.lit(None).cast("timestamp_ntz").alias("uploaded_at")
            return cls(source, source.select("file_name", null_uploaded_at).distinct())
        return cls(source, list_files(spark, source, LOGGER_GLOB))

    def all_names(self) -> DataFrame:
        """Return the names of all files that are listed or have lines. May contain duplicates."""
        names_df = self.listing.select("file_name")
        if isinstance(self.source, DataFrame) and not self._is_listed_from_lines():
            return names_df.union(self.source.select("file_name"))
        return names_df

    def _is_listed_from_lines(self) -> bool:
        """Return True if the listing was derived from the source DataFrame, so covers all its files."""
        return self.listing.sameSemantics(
            Landing.of(self.source.sparkSession, self.source).listing
        )

    def listed_lines(self) -> DataFrame:
        """Return the lines of the files in the listing."""
        if isinstance(self.source, DataFrame):
            return semi_join_groups(
                self.source, self.listing, ["file_name"], spread_by="line_no"
            )
        return read_lines(
            self.listing.sparkSession, self.source, LOGGER_GLOB, self.listing
        )

    def scan(self, parser: LineParser, listed_only: bool = True) -> Scan:
        """Parse the logger files and materialize the result without storing the raw text.

        A directory source only opens listed files. A DataFrame source may also contain lines from
        unlisted files, which are included when ``listed_only`` is False.
        """
        if not isinstance(self.source, DataFrame):
            return scan_files(self.source, self.listing.where(is_logger_file()), parser)
        lines = self.listed_lines() if listed_only else self.source
        parsed_df = materialize(
            parser(repartition_if_small(lines.where(is_logger_file())))
        )
        return Scan(
            parsed_df, create_small_df(lines.sparkSession, [], UNREADABLE_SCHEMA)
        )

    def in_upload_order(self, num_batches: int) -> list[Landing]:
        """Split the logger files into consecutive backfill batches, ordered by upload time and name.

        Batch k (1-based) ends after floor(n * k / num_batches) of the n files.
        """
        files_df = self.listing.where(is_logger_file()).withColumn(
            "is_logger", is_logger_file()
        )
        ranked = (
            OrderedGroups.of(files_df, ["is_logger"], ["uploaded_at", "file_name"])
            .with_earlier(earlier=PrecedingAggregate.count())
            .with_totals(n_files=F.count("*"))
        )
        batch_index_sql = f"((earlier + 1) * {num_batches} - 1) div n_files AS part"
        batched_df = materialize(
            ranked.rows.selectExpr(*self.listing.columns, batch_index_sql)
        )
        listings = (
            batched_df.where(F.col("part") == index).drop("part")
            for index in range(num_batches)
        )
        return [replace(self, listing=listing) for listing in listings]
