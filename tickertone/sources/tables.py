"""Parquet tables that support safe writes across job restarts.

All table types are plain directories of Parquet files. Each write is committed atomically, files
are never modified or deleted, and each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tickertone.operators.columns import conform_to_schema
from tickertone.operators.dedupe import last_per_key
from tickertone.sources.files import Folder, write_parquet
from tickertone.workspace import observe_metrics

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"

# Metadata entries in a batch directory. Spark readers ignore names that start with an underscore.
_TOMBSTONES_DIR = "_retracted"
_MAX_ID_PREFIX = "_largest-"


def new_batch_name() -> str:
    """Generate a unique batch name, for jobs that infer their pending work from stored rows."""
    return uuid.uuid4().hex


def validate_batch_name(batch: str) -> str:
    """Return the batch name if it is safe in paths and SQL; otherwise raise ValueError."""
    if not re.fullmatch(r"[A-Za-z0-9._-]{1,200}", batch):
        raise ValueError(
            f"A batch name takes letters, digits, '.', '_' and '-': {batch!r}"
        )
    return batch


def apply_tombstones(
    df: DataFrame, paths: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Filter out rows that match a tombstone in any batch of the tables at `paths`."""
    spark = df.sparkSession
    tombstone_paths = [
        entry
        for path in paths
        for entry in Folder(spark, path).matching(f"batch=*/{_TOMBSTONES_DIR}/*")
    ]
    if not tombstone_paths:
        return df
    tombstones_df = spark.read.schema(df.select(*identity).schema).parquet(
        *tombstone_paths
    )
    return df.join(tombstones_df, list(identity), "left_anti").select(*df.columns)


class AppendTable:
    """An append-only table of named batches, created on initialization if it does not exist.

    Appends are idempotent per batch name, so a restarted job cannot write its rows twice. With
    `base`, the table starts as a shallow clone of that Parquet table: its files are referenced
    without being copied or modified.

    With a `serial` ID column, each batch records the maximum ID so far, so the next batch avoids
    a table scan. With `identity` columns, a batch can also delete earlier rows using tombstones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        base: str | None = None,
        serial: str | None = None,
        identity: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.folder = Folder(spark, path)
        self.folder.create()
        self._bases = [base] if base else []
        self._serial, self._identity = serial, identity
        self._inherited_largest: int | None = None

    def read(self) -> DataFrame:
        """Return all current rows in the table."""
        paths = [*self._bases, self.folder.path]
        df = self._scan(*paths)
        return apply_tombstones(df, paths, self._identity) if self._identity else df

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return self.folder.has(self._entry(batch))

    def read_batch(self, *batches: str) -> DataFrame:
        """Return the rows appended by the given batches."""
        return self._scan(*[self.folder.child(self._entry(batch)) for batch in batches])

    def append(
        self,
        df: DataFrame,
        batch: str,
        retracting: DataFrame | None = None,
        not_before: Future | None = None,
    ) -> DataFrame:
        """Append rows by column name unless the batch exists, and return the batch's stored rows.

        Existing rows in `retracting` are tombstoned in the same commit. With `not_before`, the
        batch is written concurrently with that job and committed only after the job succeeds.
        """

        def write_batch(path: str) -> None:
            self._write(conform_to_schema(df, self.schema), retracting, path)
            if not_before:
                not_before.result()

        if not self.has_batch(batch):
            self.folder.publish(self._entry(batch), write_batch)
        return self.read_batch(batch)

    def largest_id(self) -> int:
        """Return the maximum value of the `serial` column, or 0 for an empty table."""
        return self._largest() or 0

    def _largest(self) -> int | None:
        if markers := self._in_batches(f"{_MAX_ID_PREFIX}*"):
            return max(int(marker.rpartition(_MAX_ID_PREFIX)[2]) for marker in markers)
        if self._inherited_largest is None:
            (self._inherited_largest,) = self.read().agg(F.max(self._serial)).first()
        return self._inherited_largest

    def _in_batches(self, pattern: str) -> list[str]:
        return self.folder.matching(f"batch=*/{pattern}")

    def _write(self, df: DataFrame, retracting: DataFrame | None, path: str) -> None:
        df = self._arranged(df)
        if self._serial:
            df, observation = observe_metrics(df, largest=F.max(self._serial))
        self._write_rows(df, path)
        if self._serial and (
            ids := {self._largest(), observation.get.get("largest")} - {None}
        ):
            Folder(self.spark, path).touch(f"{_MAX_ID_PREFIX}{max(ids)}")
        if retracting is not None:
            write_parquet(
                retracting.select(*self._identity), f"{path}/{_TOMBSTONES_DIR}/rows"
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _write_rows(self, df: DataFrame, path: str) -> None:
        write_parquet(df, path)

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    @staticmethod
    def _entry(batch: str) -> str:
        return f"batch={validate_batch_name(batch)}"


class KeyedTable:
    """A merge-on-read table with one row per non-null key, updated by versioned merges.

    A merge writes only the changed rows, so its cost does not grow with the table size.
    Readers apply those changes to the latest snapshot, and the changes are compacted into a new
    snapshot every `snapshot_every` merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        snapshot_every: int = 32,
    ):
        self.spark = spark
        self.keys = keys
        self.columns = StructType.fromDDL(schema).names
        self.folder = Folder(spark, path)
        self.folder.create()
        self._stored_schema = StructType.fromDDL(
            f"{schema}, action STRING, version BIGINT"
        )
        self._snapshot_every = snapshot_every

    def version(self) -> int | None:
        """Return the version of the latest committed merge, or None before the first merge."""
        return _get_latest_version(self._parts())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combine(self._parts()).select(*self.columns)

    def read_with_action(self) -> DataFrame:
        """Return the current rows with the `action` applied to each by the latest merge."""
        parts = self._parts()
        is_latest_version = col("version") == lit(_get_latest_version(parts))
        action = (
            when(is_latest_version, col("action")).otherwise(UNCHANGED).alias("action")
        )
        return self._combine(parts).select(*self.columns, action)

    def merge(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Atomically apply changes, which must contain at most one row per key.

        A row whose `action` is `deleted` deletes its key; all other rows are upserted.
        """
        parts = self._parts()
        latest_version = _get_latest_version(parts)
        if version is None:
            version = latest_version + 1 if parts else 0
        elif parts and version <= latest_version:
            raise ValueError(
                f"{self.folder.path} is already at version {latest_version}"
            )
        changes_df = changes_df.withColumn("version", lit(version))
        if not parts:
            self._publish(
                f"snapshot-{version}", changes_df.filter(col("action") != DELETED)
            )
            return
        self._publish(f"changes-to-{parts[0]}-{version}", changes_df)
        if len(parts) >= self._snapshot_every:
            self._publish(f"snapshot-{version}", self._combine(self._parts()))

    def _parts(self) -> list[str]:
        """List the names of the latest snapshot and its change sets, in version order."""
        snapshot = max(self.folder.names("snapshot-"), key=_parse_version, default=None)
        if snapshot is None:
            return []
        return [
            snapshot,
            *sorted(self.folder.names(f"changes-to-{snapshot}-"), key=_parse_version),
        ]

    def _combine(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self._stored_schema)
        snapshot_df = self._scan(parts[:1])
        change_parts = parts[1:]
        if not change_parts:
            return snapshot_df
        changes_df = self._scan(change_parts)
        unchanged_df = snapshot_df.join(changes_df, self.keys, "left_anti")
        if len(change_parts) > 1:
            changes_df = last_per_key(changes_df, self.keys, ["version"])
        return unchanged_df.unionByName(changes_df.filter(col("action") != DELETED))

    def _scan(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(
            *map(self.folder.child, parts)
        )

    def _publish(self, name: str, df: DataFrame) -> None:
        conformed_df = conform_to_schema(df, self._stored_schema)
        self.folder.publish(name, lambda path: write_parquet(conformed_df, path))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _parse_version(part: str) -> int:
    return int(part.rpartition("-")[2])


def _get_latest_version(parts: list[str]) -> int | None:
    return _parse_version(parts[-1]) if parts else None
