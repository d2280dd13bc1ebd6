"""Partitioned append tables with automatic small-file compaction.

A compaction writes the partitions affected by new batches to a hidden directory, along with a
manifest of what it replaces, and commits both with a single rename. Nothing is deleted, so running
queries, streams and plain Parquet readers still see the same rows in the old files.
"""

import json
import posixpath
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from tickertone.functions.times import utc_day, utc_midnight
from tickertone.sources.files import (
    FILE_BYTES,
    Folder,
    bloom_filter_options,
    write_parquet,
)
from tickertone.sources.tables import AppendTable, create_empty_df

DAY_COLUMN = "created_date"

_GENERATION_PREFIX = "_compacted-"
_MANIFEST_FILE = "_contents.json"


@dataclass(frozen=True)
class FileSizeConfig:
    """Target file size (`file_bytes`) and compaction threshold in batches (`compact_every`)."""

    file_bytes: int = FILE_BYTES
    compact_every: int = 16


def scan_parquet(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files recursively from `paths`; return an empty DataFrame if given no paths."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def build_entries_glob(entries: Sequence[str], pattern: str) -> str:
    """Build a single glob that matches `pattern` under each of the given directory entries."""
    return f"{{{','.join(entries)}}}/{pattern}"


@dataclass(frozen=True)
class TableSnapshot:
    """A point-in-time view of a table's file layout.

    `absorbed` lists the directory entries that have already been compacted. `merged` maps each
    partition to the (generation, bytes) of the compacted segments that currently hold its rows.
    """

    folder: Folder
    generation: int = 0
    absorbed: list[str] = field(default_factory=list)
    merged: dict[str, list[list[int]]] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Self:
        """Load a snapshot, using the latest compaction manifest if one exists."""
        folder = Folder(spark, path)
        generations = [
            int(p.rpartition("-")[2]) for p in folder.matching(f"{_GENERATION_PREFIX}*")
        ]
        if not generations:
            return cls(folder)
        manifest = json.loads(
            folder.read_bytes(
                f"{_GENERATION_PREFIX}{max(generations)}/{_MANIFEST_FILE}"
            )
        )
        return cls(folder, max(generations), **manifest)

    @cached_property
    def batches(self) -> list[str]:
        """Directory names of the uncompacted batches."""
        return self._entries("batch=*")

    @cached_property
    def loose(self) -> list[str]:
        """Uncompacted entries other than batches, such as the table's pre-existing files."""
        return [
            name for name in self._entries("[!_.]*") if not name.startswith("batch=")
        ]

    def paths(self) -> list[str]:
        """Return paths that together contain every row exactly once."""
        if not self.generation:
            return [self.folder.path]
        return [
            *map(self.folder.child, self.batches + self.loose),
            *self.merged_folders(),
        ]

    def unpartitioned(self) -> list[str]:
        """Return the paths whose rows may belong to any partition."""
        if not (self.generation or self.batches):
            return [self.folder.path]
        return [*map(self.folder.child, self.loose), *self.in_batches("*.parquet")]

    def in_batches(self, pattern: str) -> list[str]:
        """Return paths matching `pattern` within `batches`, without listing compacted batches."""
        return (
            self.folder.matching(build_entries_glob(self.batches, pattern))
            if self.batches
            else []
        )

    def merged_folders(
        self, partition_filter: Callable[[str], bool] = bool
    ) -> list[str]:
        """Return the compacted directories of the partitions that pass `partition_filter`."""
        return [
            self.merged_folder(partition, generation)
            for partition, segments in self.merged.items()
            for generation, _ in segments
            if partition_filter(partition)
        ]

    def merged_folder(self, partition: str, generation: int) -> str:
        """Return a partition's directory in the given compaction generation."""
        return self.folder.child(f"{_GENERATION_PREFIX}{generation}/{partition}")

    def take_in(
        self,
        entries: list[str],
        pattern: str,
        file_bytes: int,
        write_compacted: Callable[[list[str], str], None],
    ) -> None:
        """Commit a compaction that replaces `entries`, whose partitions match `pattern`.

        `write_compacted` receives the previously compacted segments to rewrite and the output path.
        A segment is rewritten only if it is small, or not much larger than the incoming data. A
        late-arriving row therefore never forces a full day to be rewritten, and both write
        amplification and segment count grow logarithmically with partition size.
        """
        merged = {name: [*segments] for name, segments in self.merged.items()}
        rewrite_paths = []
        appended = [entry for entry in entries if "=" in entry]
        new_sizes = (
            self.folder.sizes(build_entries_glob(appended, pattern)) if appended else {}
        )
        for partition, n_bytes in _sum_sizes_by_partition(new_sizes).items():
            segments = merged.get(partition, [])
            while segments and segments[-1][1] <= max(2 * n_bytes, file_bytes // 2):
                generation, size = segments.pop()
                rewrite_paths.append(self.merged_folder(partition, generation))
                n_bytes += size

        def write(path: str) -> None:
            write_compacted(rewrite_paths, path)
            output_dir = posixpath.basename(path)
            for partition, n_bytes in _sum_sizes_by_partition(
                self.folder.sizes(f"{output_dir}/{pattern}")
            ).items():
                merged.setdefault(partition, []).append([self.generation + 1, n_bytes])
            manifest = {"absorbed": self.absorbed + entries, "merged": merged}
            self.folder.write_bytes(
                f"{output_dir}/{_MANIFEST_FILE}", json.dumps(manifest).encode()
            )

        self.folder.publish(f"{_GENERATION_PREFIX}{self.generation + 1}", write)

    def superseded(self, pattern: str) -> list[str]:
        """List the entries and compacted partitions that have been replaced but still exist."""
        compacted_paths = self.folder.matching(f"{_GENERATION_PREFIX}*/{pattern}")
        folders = {
            self.folder.child("/".join(path.split("/")[-2:]))
            for path in compacted_paths
        }
        entries = {*map(posixpath.basename, self.folder.matching("*"))} & {
            *self.absorbed
        }
        return sorted(
            {*map(self.folder.child, entries), *folders} - {*self.merged_folders()}
        )

    def _entries(self, pattern: str) -> list[str]:
        return sorted(
            {*map(posixpath.basename, self.folder.matching(pattern))} - {*self.absorbed}
        )


class PartitionedTable(AppendTable):
    """An append table whose `_write_rows` creates `<partition>=<value>` directories."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        base_path: str | None,
        serial: str,
        partition_column: str,
        sizes: FileSizeConfig,
    ):
        super().__init__(spark, path, schema, base_path, serial)
        self._partition = partition_column
        self._sizes = sizes

    def read(self) -> DataFrame:
        """Return all rows currently in the table."""
        return self._scan(
            *[path for snapshot in self._all_contents() for path in snapshot.paths()]
        )

    def has_batch(self, batch: str) -> bool:
        """Return whether the batch was committed, even if its original files have been deleted."""
        return (
            super().has_batch(batch) or self._entry(batch) in self._contents().absorbed
        )

    def read_batch(self, *batches: str) -> DataFrame:
        """Read the given batches, falling back to compacted files if the originals were deleted."""
        existing_batches = [
            batch for batch in batches if self.folder.has(self._entry(batch))
        ]
        df = super().read_batch(*existing_batches)
        if missing_batches := sorted({*batches} - {*existing_batches}):
            compacted_df = self._scan_merged(self._contents().merged_folders())
            df = df.union(
                compacted_df.filter(col("batch").isin(missing_batches)).drop("batch")
            )
        return df

    def append(
        self, df: DataFrame, batch: str, not_before: Future | None = None
    ) -> DataFrame:
        """Append as in `AppendTable`, then compact if the batch count has reached the threshold."""
        batch_df = super().append(df, batch, not_before=not_before)
        if len(self._contents().batches) >= self._sizes.compact_every:
            self.compact()
        return batch_df

    def compact(self, with_loose_files: bool = False) -> None:
        """Compact the new batches and, optionally, the table's pre-existing files."""
        snapshot = self._contents()
        entries = snapshot.batches + (snapshot.loose if with_loose_files else [])
        if not entries:
            return
        batch = regexp_extract("_metadata.file_path", ".*/batch=([^/]+)/", 1)
        df = self._scan(*map(self.folder.child, entries)).withColumn("batch", batch)

        def write(rewrite_paths: list[str], path: str) -> None:
            self._write(df.union(self._scan_merged(rewrite_paths)), None, path)

        snapshot.take_in(entries, f"{self._partition}=*", self._sizes.file_bytes, write)

    def superseded(self) -> list[str]:
        """List the replaced paths, which only streams and plain Parquet readers still need."""
        return self._contents().superseded(f"{self._partition}=*")

    def _contents(self) -> TableSnapshot:
        return TableSnapshot.of(self.spark, self.folder.path)

    def _all_contents(self) -> list[TableSnapshot]:
        return [
            TableSnapshot.of(self.spark, path)
            for path in (*self._bases, self.folder.path)
        ]

    def _in_batches(self, pattern: str) -> list[str]:
        snapshot = self._contents()
        compacted = self.folder.matching(
            f"{_GENERATION_PREFIX}{snapshot.generation}/{pattern}"
        )
        return snapshot.in_batches(pattern) + compacted

    def _scan(self, *paths: str) -> DataFrame:
        return scan_parquet(self.spark, self.schema, paths)

    def _scan_merged(self, paths: Sequence[str]) -> DataFrame:
        return scan_parquet(
            self.spark, StructType([*self.schema]).add("batch", "string"), paths
        )


class PostTable(PartitionedTable):
    """Posts partitioned by UTC day, with a serial `id` and Bloom filters on `tweet_id`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        base_path: str | None = None,
        sizes: FileSizeConfig = FileSizeConfig(),
    ):
        super().__init__(spark, path, schema, base_path, "id", DAY_COLUMN, sizes)

    def read(self, after: date | None = None) -> DataFrame:
        """Return all rows, or only those created strictly after 00:00 UTC on the given date.

        Earlier partitions are pruned without being listed or opened. The table's pre-existing files
        rely on Parquet statistics for data skipping.
        """
        if after is None:
            return super().read()

        def is_recent(partition: str) -> bool:
            day = partition.rpartition("=")[2]
            return day.startswith("+") or day[0].isdigit() and day >= after.isoformat()

        snapshots = self._all_contents()
        paths = [
            p
            for s in snapshots
            for p in s.unpartitioned() + s.merged_folders(is_recent)
        ]
        df = self._scan(*paths)
        for snapshot in snapshots:
            if recent_paths := list(
                filter(is_recent, snapshot.in_batches(f"{DAY_COLUMN}=*"))
            ):
                reader = self.spark.read.schema(self.schema).option(
                    "basePath", snapshot.folder.path
                )
                recent_df = reader.parquet(*recent_paths).filter(
                    col(DAY_COLUMN) >= after
                )
                df = df.union(recent_df.select(*self.schema.names))
        return df.filter(col("created_at") > utc_midnight(after))

    def _arranged(self, df: DataFrame) -> DataFrame:
        return rebalance_by_day(df)

    def _write_rows(self, df: DataFrame, path: str) -> None:
        write_by_day(df, path, self._sizes.file_bytes)


def rebalance_by_day(df: DataFrame) -> DataFrame:
    """Add each post's UTC day and rebalance on it, so only skewed days span multiple tasks."""
    return df.withColumn(DAY_COLUMN, utc_day(col("created_at"))).hint(
        "rebalance", DAY_COLUMN
    )


def write_by_day(df: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the output of `rebalance_by_day` as a new table, with Bloom filters on `tweet_id`."""
    write_parquet(
        df,
        path,
        DAY_COLUMN,
        options=bloom_filter_options("tweet_id"),
        file_bytes=file_bytes,
    )


def _sum_sizes_by_partition(sizes: dict[str, int]) -> Counter[str]:
    totals = Counter[str]()
    for path, n_bytes in sizes.items():
        totals[posixpath.basename(path)] += n_bytes
    return totals
