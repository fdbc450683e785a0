"""Path utilities for Hadoop-compatible file systems: local, HDFS and object stores."""

import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Like ``qualify_path``, but also resolve ``viewfs`` mount points to their targets."""
    file_system, jvm_path = hadoop_path(spark, path)
    if file_system.getUri().getScheme() == "viewfs":
        return file_system.resolvePath(jvm_path).toString()
    return qualify_path(spark, path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.isDirectory(jvm_path)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in a folder that match a glob pattern."""
    file_system, jvm_path = hadoop_path(spark, f"{literal_pattern(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or []
    ]


def _get_source_relations(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    return [node for node in nodes if node.nodeName() == "LogicalRelation"]


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest source table of ``df``, without scanning data."""
    return max(
        (source.relation().sizeInBytes() for source in _get_source_relations(df)),
        default=0,
    )


def has_bucketed_source(df: DataFrame) -> bool:
    """Return whether ``df`` reads from a bucketed table, where each task scans whole buckets."""
    tables = (source.catalogTable() for source in _get_source_relations(df))
    return any(
        table.isDefined() and table.get().bucketSpec().isDefined() for table in tables
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if its input files are too small for Spark to split.

    A few megabytes of compressed text can take many seconds to parse on a single core.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < n_cores:
        return df
    paths = (hadoop_path(spark, unquote(file)) for file in files)
    total_bytes = sum(
        file_system.getFileStatus(jvm_path).getLen() for file_system, jvm_path in paths
    )
    return (
        df.repartition(n_cores) if total_bytes < n_cores * MIN_SPLIT_BYTES // 2 else df
    )
