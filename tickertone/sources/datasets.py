"""Readers for the input tables in a data directory, each a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tickertone import schemas
from tickertone.sources.catalog import list_active_partition_paths
from tickertone.sources.files import Folder
from tickertone.sources.partitioned import TableSnapshot, scan_parquet
from tickertone.sources.tables import apply_tombstones

# Process a backlog in micro-batches of about this size, so an interruption loses little work.
BYTES_PER_BATCH = 64 * 2**30

_COMPACTED_TABLES = ("raw_tweets", "polar_tweets", "page_store")
_CATALOG_DIR = "catalog"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def namespace_path(data_dir: str, namespace: str) -> str:
    """Return the path in the data directory where jobs create a catalog namespace."""
    return f"{data_dir}/{_CATALOG_DIR}/{namespace}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table with its declared schema, excluding superseded search responses.

    A post table that exists only in a catalog namespace is read from there.
    """
    path = table_path(data_dir, table_name)
    paths = (
        _list_active_paths(spark, data_dir, table_name)
        if table_name in _COMPACTED_TABLES
        else [path]
    )
    df = scan_parquet(spark, schemas.TABLES[table_name], paths)
    if table_name == "search_responses":
        return apply_tombstones(df, [path], schemas.RESPONSE_KEY)
    return df


def _list_active_paths(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[str]:
    snapshot = TableSnapshot.of(spark, table_path(data_dir, table_name))
    if snapshot.folder.exists():
        return snapshot.paths()
    catalog_paths = Folder(spark, data_dir).matching(f"{_CATALOG_DIR}/*/{table_name}")
    if len(catalog_paths) > 1:
        raise ValueError(
            f"Several namespaces hold {table_name}: {', '.join(catalog_paths)}"
        )
    return (
        list_active_partition_paths(spark, catalog_paths[0])
        if catalog_paths
        else snapshot.paths()
    )


def read_responses(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read the stored search responses, or a collector's JSON Lines files under `landing_dir`."""
    if landing_dir is None:
        return read_table(spark, data_dir, "search_responses")
    reader = spark.read.schema(schemas.SEARCH_RESPONSES).option("timeZone", "UTC")
    return reader.json(landing_dir, mode="FAILFAST", recursiveFileLookup=True)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, picking up new files regardless of their modification time.

    Compaction output is hidden from the stream, so no row is read twice.
    """
    reader = spark.readStream.schema(schemas.TABLES[table_name]).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=bytes_per_batch,
        maxFileAge="36500d",
    )
    # The file stream source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
