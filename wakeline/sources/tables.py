"""Read stored input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import TABLE_SCHEMAS
from wakeline.sources.buckets import get_bucket_count, read_bucketed_table
from wakeline.sources.versions import current_version_path, has_complete_version


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read the current version of the job result at ``<tables_dir>/<table_name>``.

    Falls back to the file or directory ``<tables_dir>/<table_name>.parquet`` if there is no complete
    version. A result bucketed by track is read as a bucketed table.
    """
    path = f"{tables_dir}/{table_name}"
    reader = spark.read.schema(TABLE_SCHEMAS[table_name])
    if not has_complete_version(spark, path):
        return reader.parquet(f"{path}.parquet")
    version_path = current_version_path(spark, path)
    if get_bucket_count(spark, version_path):
        return read_bucketed_table(spark, version_path)
    return reader.parquet(version_path)
