"""Post tables stored in a relational database and accessed over JDBC.

Executors write to a staging table in parallel, and a single transaction then inserts the rows into
the target table, so failed or retried tasks never affect it. Timestamps are transferred as UTC
wall-clock values because JDBC timestamps go through the JVM's time zone and can shift by an hour.
The database's JDBC driver jar must be on the startup classpath of every Spark JVM.
"""

import math
import re
import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import Future
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import pairwise
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_timestamp
from pyspark.sql.types import StringType, StructField, StructType

from tickertone.functions.times import to_utc_ntz
from tickertone.operators.columns import conform_to_schema
from tickertone.schemas import MAX_LENGTHS
from tickertone.sources.files import local_path
from tickertone.sources.tables import validate_batch_name
from tickertone.workspace import checkpoint, is_local_mode


@dataclass(frozen=True)
class _Dialect:
    quote: str
    text_type: str
    time_type: str
    text_cast: str
    seconds_of: str
    row_at: str
    units_per_character: int


_DIALECTS = {
    "mysql": _Dialect(
        quote="`",
        text_type="LONGTEXT",
        time_type="DATETIME(6)",
        text_cast="CHAR",
        seconds_of="SECOND({0}) + MICROSECOND({0}) / 1e6",
        row_at="LIMIT 1 OFFSET {0}",
        units_per_character=1,
    ),
    "derby": _Dialect(
        quote='"',
        text_type="CLOB",
        time_type="TIMESTAMP",
        text_cast="VARCHAR(32672)",
        seconds_of="SECOND({0})",
        row_at="OFFSET {0} ROWS FETCH NEXT 1 ROW ONLY",
        # Derby measures VARCHAR length in UTF-16 code units, and one character can take two.
        units_per_character=2,
    ),
}


def get_embedded_database_url(spark: SparkSession, folder: str) -> str:
    """Return the JDBC URL of a single-process Derby database, stored in `folder` if that is local."""
    if not is_local_mode(spark):
        raise ValueError("Executors cannot reach an embedded database; give a JDBC URL")
    db_dir = local_path(folder) or Path(tempfile.mkdtemp(prefix="tickertone-"))
    db_dir.mkdir(parents=True, exist_ok=True)
    # Derby would otherwise write its log to the working directory.
    jvm_properties = spark._jvm.System.getProperties()
    jvm_properties.putIfAbsent("derby.stream.error.file", str(db_dir / "derby.log"))
    return f"jdbc:derby:{db_dir / 'data'};create=true"


class DatabaseTable:
    """A table with primary key `id` and timestamp `created_at`, created if it does not exist.

    A companion table, `<name>_batches`, records the id range added by each named batch.
    `properties` are passed to the JDBC connection, and `max_connections` caps concurrent connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: str,
        properties: dict[str, str] | None = None,
        max_connections: int = 8,
    ):
        dialect_name = url.split(":")[1]
        if dialect_name not in _DIALECTS:
            raise ValueError(
                f"Supported databases are {', '.join(_DIALECTS)}, not {dialect_name!r}"
            )
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"Not a plain table name: {name!r}")
        self.spark = spark
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self._url = url
        self._dialect = _DIALECTS[dialect_name]
        self._properties = properties or {}
        self._connections = max_connections
        if not self._exists(name):
            columns_ddl = ", ".join(
                f"{field.name} {self._column_type(field)}" for field in self.schema
            )
            self._execute(
                f"CREATE TABLE {name} ({columns_ddl}, PRIMARY KEY (id))",
                f"CREATE INDEX {name}_by_time ON {name} (created_at)",
            )
        if not self._exists(f"{name}_batches"):
            columns_ddl = (
                "batch_name VARCHAR(200) PRIMARY KEY, first_id BIGINT, last_id BIGINT"
            )
            self._execute(f"CREATE TABLE {name}_batches ({columns_ddl})")

    def append_missing(self, df: DataFrame) -> None:
        """Insert rows whose `id` is not yet stored, matching columns by name. Ids must be unique."""
        with self._staged(
            df.join(self._select(["id"]), "id", "left_anti")
        ) as staging_table:
            self._execute(self._move_from(staging_table))

    def append(
        self, df: DataFrame, batch_name: str, not_before: Future | None = None
    ) -> DataFrame:
        """Append the batch unless it is already committed, and return its rows.

        Ids must be greater than all stored ids. If `not_before` is given, the rows are staged while
        that job runs and committed once it succeeds.
        """
        if not self.has_batch(batch_name):
            id_column = self._quoted("id")
            with self._staged(df) as staging_table:
                if not_before:
                    not_before.result()
                id_range_query = f"SELECT '{batch_name}', MIN({id_column}), MAX({id_column}) FROM {staging_table}"
                self._execute(
                    self._move_from(staging_table),
                    f"INSERT INTO {self.name}_batches {id_range_query}",
                )
        return self.read_batch(batch_name)

    def has_batch(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return self._numbers(f"SELECT COUNT(*) {self._entries_of(batch_name)}") == [1]

    def read_batch(self, *batch_names: str) -> DataFrame:
        """Read the rows added by the given batches, which must be consecutive."""
        n_nonempty, first_id, last_id = self._numbers(
            f"SELECT COUNT(first_id), MIN(first_id), MAX(last_id) {self._entries_of(*batch_names)}"
        )
        return self._read(
            f"id BETWEEN {first_id} AND {last_id}" if n_nonempty else "1 = 0"
        )

    def largest_id(self) -> int:
        """Return the maximum stored id, or 0 if the table is empty."""
        return self._numbers(f"SELECT MAX(id) FROM {self.name}")[0]

    def read(self, after: date | None = None) -> DataFrame:
        """Read all rows, or those created strictly after UTC midnight on `after`, with filter pushdown."""
        return self._read(
            f"created_at > TIMESTAMP('{after} 00:00:00')" if after else "1 = 1"
        )

    def _read(self, predicate: str) -> DataFrame:
        time_exprs = [
            f"{unit}(created_at)" for unit in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE")
        ]
        time_exprs.append(self._dialect.seconds_of.format("created_at"))
        time_parts = {f"clock_{index}": expr for index, expr in enumerate(time_exprs)}
        columns = [name for name in self.schema.names if name != "created_at"]
        columns += [f"{expr} AS {name}" for name, expr in time_parts.items()]
        df = self._select(columns, predicate)
        return df.withColumn("created_at", make_timestamp(*time_parts, lit("UTC"))).to(
            self.schema
        )

    def _entries_of(self, *batch_names: str) -> str:
        quoted_names = ", ".join(
            f"'{validate_batch_name(batch_name)}'" for batch_name in batch_names
        )
        return f"FROM {self.name}_batches WHERE batch_name IN ({quoted_names})"

    def _move_from(self, staging_table: str) -> str:
        values = ", ".join(self._staged_value(name) for name in self.schema.names)
        columns = ", ".join(self.schema.names)
        return (
            f"INSERT INTO {self.name} ({columns}) SELECT {values} FROM {staging_table}"
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Yield the name of a temporary staging table that contains each row exactly once.

        A task retried after committing writes its rows twice. All rows with duplicate ids are
        deleted, and the missing rows are then staged again.
        """
        created_at_str = to_utc_ntz(col("created_at")).cast("string")
        pending_df = df = conform_to_schema(df, self.schema).withColumn(
            "created_at", created_at_str
        )
        staging_table = f"{self.name}_load_{uuid.uuid4().hex[:16]}"
        id_column = self._quoted("id")
        duplicates_subquery = f"(SELECT {id_column} FROM {staging_table} GROUP BY {id_column} HAVING COUNT(*) > 1) repeated"
        try:
            while True:
                writer = pending_df.write.options(
                    numPartitions=self._connections, batchsize=10_000
                )
                writer.jdbc(
                    self._url, staging_table, mode="append", properties=self._properties
                )
                if self._numbers(f"SELECT COUNT(*) FROM {duplicates_subquery}") == [0]:
                    break
                if not df.groupBy("id").count().filter(col("count") > 1).isEmpty():
                    raise ValueError(f"The rows for {self.name} repeat an id")
                self._execute(
                    f"DELETE FROM {staging_table} WHERE {id_column} IN (SELECT {id_column} FROM {duplicates_subquery})"
                )
                staged_df = self.spark.read.jdbc(
                    self._url, staging_table, properties=self._properties
                )
                pending_df = df.join(
                    checkpoint(staged_df.select("id")), "id", "left_anti"
                )
            yield staging_table
        finally:
            if self._exists(staging_table):
                self._execute(f"DROP TABLE {staging_table}")

    def _staged_value(self, name: str) -> str:
        cast_expr = f"CAST({self._quoted(name)} AS {self._dialect.text_cast})"
        if name == "created_at":
            return f"TIMESTAMP({cast_expr})"
        return cast_expr if name in MAX_LENGTHS else self._quoted(name)

    def _quoted(self, name: str) -> str:
        return f"{self._dialect.quote}{name}{self._dialect.quote}"

    def _column_type(self, field: StructField) -> str:
        if field.name == "created_at":
            return self._dialect.time_type
        if field.name in MAX_LENGTHS:
            return f"VARCHAR({MAX_LENGTHS[field.name] * self._dialect.units_per_character})"
        if field.dataType == StringType():
            return self._dialect.text_type
        return field.dataType.simpleString().upper()

    def _select(self, columns: list[str], predicate: str = "1 = 1") -> DataFrame:
        """Read in parallel, giving each connection an id range with a similar row count."""
        from_clause = f"FROM {self.name} WHERE {predicate}"
        n_rows, min_id = self._numbers(f"SELECT COUNT(*), MIN(id) {from_clause}")
        lower_bounds = self._quantiles(from_clause, n_rows, min_id)
        range_predicates = [
            f"id >= {start} AND id < {end}" for start, end in pairwise(lower_bounds)
        ]
        df = self.spark.read.jdbc(
            self._url,
            f"(SELECT {', '.join(columns)} {from_clause}) selected",
            predicates=[*range_predicates, f"id >= {lower_bounds[-1]}"],
            properties=self._properties,
        )
        # limit(0) tells the optimizer that the result is empty, so it can eliminate joins against it.
        return df if n_rows else df.limit(0)

    def _quantiles(self, from_clause: str, n_rows: int, min_id: int) -> list[int]:
        """Return the first id of each partition, using keyset pagination on the primary key."""
        rows_per_partition = max(1, math.ceil(n_rows / self._connections))
        lower_bounds = [min_id]
        while len(lower_bounds) * rows_per_partition < n_rows:
            query = f"SELECT id {from_clause} AND id >= {lower_bounds[-1]} ORDER BY id"
            lower_bounds += self._numbers(
                f"{query} {self._dialect.row_at.format(rows_per_partition)}"
            )
        return lower_bounds

    def _exists(self, name: str) -> bool:
        with self._connect() as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), None, "%", None
            )
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == name.lower():
                    return True
        return False

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers, with nulls as 0."""
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def _connect(self) -> closing[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self._url, properties))
