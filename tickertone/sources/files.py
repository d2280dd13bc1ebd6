"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, closing
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tickertone.session import overriding

# Target shuffle bytes per output file. The resulting Parquet file is about half this size.
FILE_BYTES = 256 * 2**20


class Folder:
    """A directory on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path exists, as either a directory or a file."""
        return self._system.exists(self._to_path(self.path))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._system.mkdirs(self._to_path(self.path))

    def require_absent(self) -> None:
        """Raise if the directory exists, so a job can fail fast before computing its output."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._system.exists(self._to_path(self.child(name)))

    def names(self, prefix: str) -> list[str]:
        """List the entry names that start with `prefix`, ordered by modification time, oldest first."""
        statuses = (
            self._system.globStatus(self._to_path(self.child(f"{prefix}*"))) or []
        )
        sorted_statuses = sorted(
            statuses, key=lambda status: status.getModificationTime()
        )
        return [status.getPath().getName() for status in sorted_statuses]

    def matching(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a glob such as `batch=*/day=*`."""
        if not (
            statuses := self._system.globStatus(self._to_path(self.child(pattern)))
        ):
            return []
        # Concatenate in the JVM, as one Py4J call per entry would take seconds for thousands of entries.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(self._jvm, "scala.runtime.ScalaRunTime").genericWrapArray(
            paths
        )
        return path_seq.mkString("\0").split("\0")

    def sizes(self, pattern: str = "") -> dict[str, int]:
        """Return the total size in bytes of each path matching the glob, or of this path by default."""
        paths = self.matching(pattern)
        return {
            path: self._system.getContentSummary(self._to_path(path)).getLength()
            for path in paths
        }

    def read_bytes(self, name: str) -> bytes:
        """Read the full contents of a small file."""
        with closing(self._system.open(self._to_path(self.child(name)))) as stream:
            return stream.readAllBytes()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(
            self._system.create(self._to_path(self.child(name)), False)
        ) as stream:
            stream.write(content)

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._system.create(self._to_path(self.child(name)), False).close()

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on a hidden staging directory, then rename that directory to `name`.

        Readers never see partial output, provided that the file system renames directories
        atomically. An interrupted write leaves a `_pending-*` directory, which Spark ignores.
        """
        staging_path = self.child(f"_pending-{uuid.uuid4().hex}")
        write_fn(staging_path)
        target_path = self.child(name)
        if self.has(name):
            raise FileExistsError(f"Another writer has published {target_path}")
        if not self._system.rename(
            self._to_path(staging_path), self._to_path(target_path)
        ):
            raise OSError(f"Could not rename {staging_path} to {target_path}")


def local_path(path: str) -> Path | None:
    """Convert a path or URI to a local `Path`, or return None if it is on another file system."""
    uri = urlsplit(path)
    if uri.scheme == "file":
        return Path(uri.path)
    return None if uri.scheme else Path(path)


def coalesce_sparse_rows(df: DataFrame) -> DataFrame:
    """Rebalance sparse output, such as rejected rows, to avoid writing many small files."""
    return df.hint("rebalance")


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet writer options for a Bloom filter on `column`, so readers can skip row groups.

    Each filter is sized adaptively for its row group, with a false positive rate of about 1 in 10,000.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.0001",
        f"parquet.bloom.filter.candidates.number#{column}": "12",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(4 * 2**20),
    }


def parquet_write_settings(
    spark: SparkSession, file_bytes: int | None = None
) -> AbstractContextManager[None]:
    """Temporarily apply the Parquet write settings. Rebalanced output is split at `file_bytes`."""
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping.
    settings = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    if file_bytes:
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(file_bytes)
        # Coalescing tasks that write to different directories would not reduce the file count.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "128k"
    return overriding(spark, settings)


def write_parquet(
    df: DataFrame,
    path: str,
    *partition_by: str,
    options: Mapping[str, str] | None = None,
    file_bytes: int | None = None,
) -> None:
    """Write a new Parquet table, failing if the path already exists."""
    with parquet_write_settings(df.sparkSession, file_bytes):
        writer = df.write.options(**(options or {}))
        writer.parquet(
            path, mode="errorifexists", partitionBy=list(partition_by) or None
        )
