"""Base classes for streaming jobs, with checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.session import unless_set
from wakeline.sources.batch_table import BATCH_COLUMN, BatchTable
from wakeline.sources.scratch import scratch_scope

# Late rows are never dropped, so state is never evicted. Use RocksDB to keep it off-heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one output directory.

    On restart, Spark retries the unfinished micro-batch with the same batch id. All writes are keyed
    by batch id, so a retry overwrites the earlier attempt and no rows are lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    def table(self, name: str, schema: str, keys: Sequence[str] = ()) -> BatchTable:
        """Return the named table under the job's output directory."""
        return BatchTable(self.spark, f"{self.output_dir}/{name}", schema, keys)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, including any stateful ones."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: int) -> None:
        """Update the output tables with one micro-batch of ``transform``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job with an optional trigger, e.g. ``processingTime="1 minute"``."""

        def store_batch(batch_df: DataFrame, batch: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch)

        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(store_batch)
        )
        with unless_set(stream_df.sparkSession, STATE_STORE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self


class TableJob(StreamJob):
    """A job that appends the output of ``transform`` to a table, or upserts it if ``keys`` is set."""

    name: str
    schema: str
    keys: Sequence[str] = ()

    def store(self, batch_df: DataFrame, batch: int) -> None:
        table = self.table(self.name, self.schema, self.keys)
        if self.keys:
            table.upsert(batch_df, batch)
        else:
            table.write(batch_df, batch)

    def result(self) -> DataFrame:
        return self.table(self.name, self.schema, self.keys).read().drop(BATCH_COLUMN)
