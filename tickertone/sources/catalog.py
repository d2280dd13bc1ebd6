"""Post tables registered in the session catalog, so they can be queried by name in SQL.

Each append attempt writes its own partition and then an empty commit marker. Opening a table syncs
the catalog to exactly the committed partitions. This drops partitions left by an interrupted
append and repopulates a session-scoped catalog.

Appends are periodically compacted by day, so file and partition counts do not grow with the number
of appends. Compacted directories are published first and then replace the appends in the catalog.
"""

import re
import uuid
from concurrent.futures import Future
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from tickertone.functions.times import utc_midnight
from tickertone.operators.columns import conform_to_schema
from tickertone.schemas import MAX_LENGTHS
from tickertone.sources.files import (
    Folder,
    bloom_filter_options,
    parquet_write_settings,
)
from tickertone.sources.partitioned import (
    DAY_COLUMN,
    TableSnapshot,
    FileSizeConfig,
    rebalance_by_day,
    scan_parquet,
    build_entries_glob,
    write_by_day,
)
from tickertone.sources.tables import validate_batch_name
from tickertone.workspace import observe_metrics

_ATTEMPT_COLUMN = "append_id"
_COMMIT_MARKERS = "_finished"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DAY_PARTITION_GLOB = f"{DAY_COLUMN}=*"

# The append attempt that wrote the row. Stored in compacted files but not declared in the catalog.
_ORIGIN_COLUMN = "appended_in"


class CatalogTable:
    """The catalog table `<namespace>.<name>`, created if it does not exist.

    A missing namespace is created at `location`, or in the session's warehouse by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        name: str,
        schema: str,
        location: str | None = None,
        sizes: FileSizeConfig = FileSizeConfig(),
    ):
        self.spark = spark
        self.name = f"{namespace}.{name}"
        self._sizes = sizes
        if not re.fullmatch(r"[A-Za-z]\w*\.[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(f"Not a plain namespace and table name: {self.name!r}")
        self.schema = StructType.fromDDL(schema)
        location_clause = f"LOCATION {_quoted(location)}" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location_clause}")
        namespace_dir = dict(spark.sql(f"DESCRIBE NAMESPACE {namespace}").collect())[
            "Location"
        ]
        self.folder = Folder(spark, f"{namespace_dir}/{name}")
        self._create()
        self._list_finished()

    def append(
        self, df: DataFrame, batch_name: str, not_before: Future | None = None
    ) -> DataFrame:
        """Append rows by column name unless the batch is already committed, and return its rows.

        If `not_before` is given, wait for that job to succeed before writing.
        """
        if not self.has_batch(batch_name):
            if not_before:
                not_before.result()
            attempt_id = uuid.uuid4().hex
            tagged_df = conform_to_schema(df, self.schema).withColumn(
                _ATTEMPT_COLUMN, lit(attempt_id)
            )
            df, observation = observe_metrics(
                rebalance_by_day(tagged_df), largest=F.max("id")
            )
            with parquet_write_settings(self.spark, self._sizes.file_bytes):
                df.write.insertInto(self.name)
            self.folder.touch(
                f"{_COMMIT_MARKERS}/{attempt_id}@{batch_name}@{observation.get.get('largest')}"
            )
            self._list_finished()
            if (
                len(_list_uncompacted_entries(self._contents()))
                >= self._sizes.compact_every
            ):
                self.compact()
        return self.read_batch(batch_name)

    def compact(self) -> None:
        """Compact new appends by day. No files are deleted, and batch names are preserved.

        The catalog update takes two statements, between which other sessions on the same metastore
        do not see the compacted rows. If the job stops there, reopening the table registers them.
        """
        snapshot = self._contents()
        if not (entries := _list_uncompacted_entries(snapshot)):
            return
        is_uncompacted = col(_ATTEMPT_COLUMN).isin(
            [entry.partition("=")[2] for entry in entries]
        )
        df = self._rows(is_uncompacted, col(_ATTEMPT_COLUMN).alias(_ORIGIN_COLUMN))

        def write_compacted(rewrite_paths: list[str], path: str) -> None:
            write_by_day(
                rebalance_by_day(df.union(self._scan_merged(rewrite_paths))),
                path,
                self._sizes.file_bytes,
            )

        self._list_finished()
        snapshot.take_in(
            entries, _DAY_PARTITION_GLOB, self._sizes.file_bytes, write_compacted
        )
        self._list_finished()

    def superseded(self) -> list[str]:
        """Return the paths replaced by compaction, which only in-flight queries still need."""
        return self._contents().superseded(_DAY_PARTITION_GLOB)

    def has_batch(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return validate_batch_name(batch_name) in {
            name for _, name, _ in _list_committed_appends(self.folder)
        }

    def read_batch(self, *batch_names: str) -> DataFrame:
        """Read the given batches, falling back to compacted files if the originals were deleted."""
        attempt_ids = [
            attempt_id
            for attempt_id, name, _ in _list_committed_appends(self.folder)
            if name in batch_names
        ]
        existing_ids = [
            attempt_id
            for attempt_id in attempt_ids
            if self.folder.has(_entry(attempt_id))
        ]
        df = scan_parquet(
            self.spark,
            self.schema,
            [self.folder.child(_entry(attempt_id)) for attempt_id in existing_ids],
        )
        if missing_ids := sorted({*attempt_ids} - {*existing_ids}):
            compacted_df = self._scan_merged(self._contents().merged_folders())
            df = df.union(
                compacted_df.filter(col(_ORIGIN_COLUMN).isin(missing_ids)).drop(
                    _ORIGIN_COLUMN
                )
            )
        return df

    def largest_id(self) -> int:
        """Return the maximum stored id, or 0 if the table is empty."""
        max_ids = [
            max_id
            for *_, max_id in _list_committed_appends(self.folder)
            if max_id != str(None)
        ]
        return max(map(int, max_ids), default=0)

    def read(self, after: date | None = None) -> DataFrame:
        """Read all rows, or those created strictly after UTC midnight on `after`, with partition pruning."""
        if after is None:
            return self._rows(lit(True))
        return self._rows(
            (col(DAY_COLUMN) >= after) & (col("created_at") > utc_midnight(after))
        )

    def _rows(self, condition: Column, *extra_columns: Column) -> DataFrame:
        columns = [
            col(f.name).cast(f.dataType).alias(f.name, metadata={}) for f in self.schema
        ]
        return (
            self.spark.table(self.name)
            .filter(condition)
            .select(*columns, *extra_columns)
        )

    def _scan_merged(self, paths: list[str]) -> DataFrame:
        return scan_parquet(
            self.spark, StructType([*self.schema]).add(_ORIGIN_COLUMN, "string"), paths
        )

    def _create(self) -> None:
        self.folder.create()
        columns_ddl = ", ".join(
            f"{field.name} {_declared_type(field)}" for field in self.schema
        )
        bloom_options = bloom_filter_options("tweet_id").items()
        options_ddl = ", ".join(
            f"{_quoted(key)} {_quoted(value)}" for key, value in bloom_options
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}, {_ATTEMPT_COLUMN} STRING, {DAY_COLUMN} DATE)"
            f" USING parquet OPTIONS ({options_ddl}) PARTITIONED BY ({_ATTEMPT_COLUMN}, {DAY_COLUMN})"
            f" LOCATION {_quoted(self.folder.path)}"
        )
        # The table must be external: dropping a partition of a managed table would delete its files.
        is_external = self.spark.catalog.getTable(self.name).tableType == "EXTERNAL"
        expected_columns = [*self.schema.names, _ATTEMPT_COLUMN, DAY_COLUMN]
        if not is_external or self.spark.table(self.name).columns != expected_columns:
            raise ValueError(
                f"{self.name} exists, but is not a table that these jobs have made"
            )

    def _list_finished(self) -> None:
        """Register the active partitions in the catalog and drop all others, so each row appears once."""
        active_partitions = {
            _partition_spec(path): path
            for path in list_active_partition_paths(self.spark, self.folder.path)
        }
        catalog_specs = {
            _partition_spec(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        if stale_specs := catalog_specs - active_partitions.keys():
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(stale_specs)}"
            )
        if add_clauses := [
            f"{spec} LOCATION {_quoted(active_partitions[spec])}"
            for spec in active_partitions.keys() - catalog_specs
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )

    def _contents(self) -> TableSnapshot:
        return TableSnapshot.of(self.spark, self.folder.path)


def list_active_partition_paths(spark: SparkSession, path: str) -> list[str]:
    """List the day partition paths that cover each row exactly once, without querying the catalog."""
    snapshot = TableSnapshot.of(spark, path)
    entries = _list_uncompacted_entries(snapshot)
    uncompacted_paths = (
        snapshot.folder.matching(build_entries_glob(entries, _DAY_PARTITION_GLOB))
        if entries
        else []
    )
    return uncompacted_paths + snapshot.merged_folders()


def _list_uncompacted_entries(snapshot: TableSnapshot) -> list[str]:
    entries = {
        _entry(attempt_id)
        for attempt_id, *_ in _list_committed_appends(snapshot.folder)
    }
    return sorted(entries - {*snapshot.absorbed})


def _list_committed_appends(folder: Folder) -> list[list[str]]:
    """Return the attempt id, batch name and maximum id of each committed append."""
    return [
        marker_path.rpartition("/")[2].split("@")
        for marker_path in folder.matching(f"{_COMMIT_MARKERS}/*")
    ]


def _declared_type(field: StructField) -> str:
    if field.name in MAX_LENGTHS:
        return f"VARCHAR({MAX_LENGTHS[field.name]})"
    return field.dataType.simpleString()


def _entry(attempt_id: str) -> str:
    return f"{_ATTEMPT_COLUMN}={attempt_id}"


def _partition_spec(path: str) -> str:
    """Build the partition spec for a day directory. A compaction uses its name as the attempt id."""
    attempt_id, day = (segment.rpartition("=")[2] for segment in path.split("/")[-2:])
    day = "NULL" if day == _NULL_PARTITION else _quoted(day)
    return (
        f"PARTITION ({_ATTEMPT_COLUMN} = {_quoted(attempt_id)}, {DAY_COLUMN} = {day})"
    )


def _quoted(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
