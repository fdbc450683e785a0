"""Streaming parsing and validation of raw logger lines."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.session import run_concurrently
from wakeline.sources.batch_table import BATCH_COLUMN
from wakeline.sources.logger import (
    get_accepted_lines,
    validate_lines,
    get_rejected_lines,
)
from wakeline.sources.scratch import cached
from wakeline.streaming.job import StreamJob

_ACCEPTED_SCHEMA = (
    "file_name string, line_no bigint, peng_number bigint, trip bigint, name string,"
    " datetime timestamp_ntz, depth double, temp double, lon double, lat double"
)
_REJECTED_SCHEMA = "file_name string, line_no bigint, reason string, line string"


class LineIngestJob(StreamJob):
    """Appends parsed valid lines to ``accepted`` and invalid lines to ``quarantine``.

    Each line is validated independently, so the job is stateless and arrival order does not matter.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._accepted = self.table("accepted", _ACCEPTED_SCHEMA)
        self._rejected = self.table("quarantine", _REJECTED_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return validate_lines(stream_df)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            run_concurrently(
                self.spark,
                lambda: self._accepted.write(get_accepted_lines(batch_df), batch),
                lambda: self._rejected.write(get_rejected_lines(batch_df), batch),
            )

    def result(self) -> DataFrame:
        return self._accepted.read().drop(BATCH_COLUMN)

    def quarantine(self) -> DataFrame:
        """Return all lines rejected so far, each with its rejection reason."""
        return self._rejected.read().drop(BATCH_COLUMN)
