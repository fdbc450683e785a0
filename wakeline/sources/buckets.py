"""Register folders of fixes as tables bucketed by track, so that jobs can avoid a shuffle.

Spark stores bucketing metadata in its catalog, which may not outlive the session. Each folder
therefore records its bucket count in a marker file, so any session can register it again.

Fixes appended later are stored in identically bucketed subfolders, one per *delivery*. These are
registered as partitions, so a single task reads the same bucket across all deliveries.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import TABLE_SCHEMAS, TIME_ORDER, TRACK_KEYS
from wakeline.sources.folders import hadoop_path, glob_paths, qualify_path
from wakeline.sources.versions import current_versions, folder_number

# Subfolder of a bucketed folder that holds its deliveries, each versioned independently.
DELIVERIES_FOLDER = "_deliveries"

_BUCKET_MARKER_PREFIX = "_buckets-"
_FIRST_PARTITION = "_stored"


def create_bucketed_folder(spark: SparkSession, folder: str, n_buckets: int) -> None:
    """Create a folder with a marker file that records its bucket count."""
    file_system, marker_path = hadoop_path(
        spark, f"{folder}/{_BUCKET_MARKER_PREFIX}{n_buckets:d}"
    )
    file_system.createNewFile(marker_path)


def get_bucket_count(spark: SparkSession, folder: str) -> int | None:
    """Return the folder's bucket count, or ``None`` if it is not bucketed."""
    return max(
        map(folder_number, glob_paths(spark, folder, f"{_BUCKET_MARKER_PREFIX}*")),
        default=None,
    )


def list_delivery_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map the name of each committed delivery in a bucketed folder to its current version path."""
    return dict(
        sorted(current_versions(spark, f"{folder}/{DELIVERIES_FOLDER}", ["*"]).items())
    )


def list_bucket_files(
    spark: SparkSession, folder: str, animal_id: int, trip: int
) -> list[str]:
    """List the files in a track's bucket. Spark's bucket pruning only supports single-column keys."""
    bucket_expr = f"pmod(hash(bigint({animal_id:d}), bigint({trip:d})), {get_bucket_count(spark, folder)})"
    pattern = f"part-*_{spark.sql(f'SELECT {bucket_expr}').first()[0]:05d}.*"
    partition_paths = [folder, *list_delivery_folders(spark, folder).values()]
    return [
        file for path in partition_paths for file in glob_paths(spark, path, pattern)
    ]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_bucketed_table(
    spark: SparkSession, folder: str, name: str | None = None
) -> str:
    """Register a bucketed folder in the catalog and return the table name.

    If ``name`` is omitted, a unique one is derived from the folder and its layout. Otherwise, any
    external table with that name is replaced. Managed tables are never replaced, since dropping
    them deletes their files. If the folder has deliveries, the table has an additional
    ``delivery`` partition column.
    """
    folder, n_buckets = qualify_path(spark, folder), get_bucket_count(spark, folder)
    if n_buckets is None:
        raise ValueError(f"{folder} is not bucketed by track.")
    deliveries = list_delivery_folders(spark, folder)
    if name is None:
        name = f"wakeline_{sha256(repr((folder, n_buckets, deliveries)).encode()).hexdigest()[:32]}"
    else:
        check_replaceable(spark, name)
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    statements = [
        f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({TABLE_SCHEMAS["fixes"]}) USING parquet
        {"PARTITIONED BY (delivery string)" if deliveries else ""}
        CLUSTERED BY ({", ".join(TRACK_KEYS)}) SORTED BY ({", ".join(TRACK_KEYS + TIME_ORDER)})
        INTO {n_buckets} BUCKETS LOCATION {_quote_sql_string(folder)}"""
    ]
    if deliveries:
        partition_specs = " ".join(
            f"PARTITION (delivery = {_quote_sql_string(delivery)}) LOCATION {_quote_sql_string(path)}"
            for delivery, path in {_FIRST_PARTITION: folder, **deliveries}.items()
        )
        statements += [
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_specs}",
            # Without statistics, Spark treats a partitioned table as arbitrarily large.
            "ANALYZE TABLE IDENTIFIER(:name) COMPUTE STATISTICS NOSCAN",
        ]
    for statement in statements:
        spark.sql(statement, {"name": name})
    return name


def read_bucketed_table(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Register a bucketed folder and return its fixes, including all deliveries."""
    return spark.table(register_bucketed_table(spark, folder, name)).drop("delivery")


def check_replaceable(spark: SparkSession, name: str) -> None:
    """Raise ``ValueError`` if ``name`` refers to a view or a managed table."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is a view or a managed table. Drop it or choose another name."
        )
