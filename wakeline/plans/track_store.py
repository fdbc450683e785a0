"""A table of final tracks, updated incrementally as new exports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.skew import GroupTable
from wakeline.plans.analysis import FINAL_COLUMNS, FINAL_SCHEMA, final_rows
from wakeline.plans.ingest import FAILURE_LOG_SCHEMA, add_analysis_date
from wakeline.schema import TRACK_KEYS
from wakeline.session import run_concurrently
from wakeline.sources.batch_table import BATCH_COLUMN, BATCHES_PER_SNAPSHOT, BatchTable
from wakeline.sources.landing import Landing
from wakeline.sources.logger import LoggerFiles
from wakeline.sources.scratch import materialize, scratch_scope
from wakeline.sources.text_files import LineSource

_EXPORTS_SCHEMA = "peng_number bigint, trip bigint, uploaded_at timestamp_ntz, file_name string, n_rows bigint"


class TrackStore:
    """Stores the final rows of each track's latest readable export.

    A load writes only the changed tracks, then commits by upserting into ``exports``, which maps
    each track to its current file. That single write atomically supersedes all old rows of those
    tracks; ``compact`` later drops them from the stored files as well.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._spark = spark
        self._rows = BatchTable(spark, f"{store_dir}/tracks", FINAL_SCHEMA)
        self._exports = BatchTable(
            spark, f"{store_dir}/exports", _EXPORTS_SCHEMA, TRACK_KEYS
        )
        self._failures = BatchTable(
            spark, f"{store_dir}/unreadable", FAILURE_LOG_SCHEMA, ["file_name"]
        )

    def _finished_loads(self) -> int:
        return self._exports.last_batch() or 0

    def load(self, source: Landing | LineSource) -> None:
        """Merge the listed files. Only exports newer than the stored ones are analysed."""
        landing = Landing.of(self._spark, source)
        batch_id = self._finished_loads() + 1
        version = F.struct("uploaded_at", "file_name")
        stored_versions_df = self._exports.read().select(
            *TRACK_KEYS, version.alias("stored_version")
        )
        with scratch_scope(self._spark):
            files = LoggerFiles.read(landing)
            new_exports_df = materialize(
                files.latest_exports(landing.listing)
                .join(stored_versions_df, list(TRACK_KEYS), "left")
                .where(
                    F.col("stored_version").isNull()
                    | (version > F.col("stored_version"))
                )
                .drop("stored_version")
            )
            run_concurrently(
                self._spark,
                lambda: self._rows.write(
                    final_rows(files.only(new_exports_df)), batch_id
                ),
                lambda: self._failures.upsert(
                    add_analysis_date(files.failures(landing.listing)), batch_id
                ),
            )
            self._exports.upsert(new_exports_df, batch_id)
        if batch_id % BATCHES_PER_SNAPSHOT == 0:
            self.compact()

    def _current(self, batch_id: int) -> DataFrame:
        join_keys = ["file_name", BATCH_COLUMN]
        exports_df = self._exports.read(through=batch_id).select(*join_keys, "n_rows")
        return GroupTable.store(exports_df, join_keys).join(
            self._rows.read(through=batch_id), "line_no"
        )

    def rows(self) -> DataFrame:
        """Return the current final rows of all tracks."""
        return self._current(self._finished_loads()).select(*FINAL_COLUMNS)

    def failures(self) -> DataFrame:
        """Return the latest failure log entry for each file that a load could not read."""
        return self._failures.read(through=self._finished_loads()).drop(BATCH_COLUMN)

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot, so superseded rows are no longer scanned."""
        batch_id = self._finished_loads()
        with scratch_scope(self._spark):
            self._rows.write_snapshot(self._current(batch_id), batch_id)
