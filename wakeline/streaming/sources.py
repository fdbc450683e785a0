"""Read stored tables as streams, using their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wakeline.functions.values import alias_columns
from wakeline.operators.skew import GroupTable
from wakeline.schema import TABLE_SCHEMAS
from wakeline.sources.folders import is_folder, literal_pattern
from wakeline.streaming.job import StreamJob

# Limit each micro-batch to about this many input bytes per core when processing a backlog.
BYTES_PER_CORE = 128 * 2**20

REPLAY_DELIVERIES = 3


def _rate_limited_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    max_bytes = BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream ``<tables_dir>/<name>.parquet``, either a single file or a directory of incoming files."""
    path = f"{tables_dir}/{name}.parquet"
    reader = _rate_limited_reader(spark, TABLE_SCHEMAS[name])
    if is_folder(spark, path):
        return reader.parquet(path)
    # The streaming file source only accepts a single file if it is matched by a glob pattern.
    return reader.parquet(f"{literal_pattern(tables_dir)}/{{{name}}}.parquet")


def deliver(job: StreamJob, deliveries: Sequence[DataFrame]) -> DataFrame:
    """Append each delivery to the job's ``inbox`` and process it before writing the next."""
    inbox_dir = f"{job.output_dir}/inbox"
    for delivery_df in deliveries:
        delivery_df.write.mode("append").parquet(inbox_dir)
        job.catch_up(
            _rate_limited_reader(job.spark, delivery_df.schema).parquet(inbox_dir)
        )
    return job.result()


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival: str,
    together: Sequence[str] = (),
    n_deliveries: int = REPLAY_DELIVERIES,
) -> DataFrame:
    """Backfill a job from historical data, in similarly sized deliveries ordered by ``arrival``.

    Rows with the same values in the ``together`` columns are delivered with their group's earliest row.
    """
    if together:
        groups_df = df.groupBy(*together).agg(
            *alias_columns(n_rows=F.count("*"), due=F.min(arrival))
        )
        scheduled_df = GroupTable.store(groups_df, together).join(df, spread_by=arrival)
    else:
        scheduled_df = df.withColumn("due", F.col(arrival))
    quantiles = [i / n_deliveries for i in range(1, n_deliveries)]
    cutoffs = (
        scheduled_df.agg(F.percentile_approx("due", quantiles, 100)).first()[0] or []
    )
    delivery_index = sum(
        ((F.col("due") > cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )
    deliveries = (
        scheduled_df.where(delivery_index == i) for i in range(len(cutoffs) + 1)
    )
    return deliver(job, [delivery_df.select(df.columns) for delivery_df in deliveries])
