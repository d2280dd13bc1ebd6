"""Helpers for writing small test tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from itertools import islice, product
from pathlib import Path
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone import schemas
from tickertone.session import overriding


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def generate_terms(n: int) -> list[str]:
    """Return `n` distinct four-letter terms."""
    return list(map("".join, islice(product(ascii_lowercase, repeat=4), n)))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in schemas.TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def _strip_time_zones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps as naive UTC datetimes."""
    table = _strip_time_zones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result matches the expected rows in any order, within float tolerance."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.400} != {expected_row!r:.400}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same schema and rows as running `sql` in DuckDB."""
    actual = _strip_time_zones(result.toArrow())
    expected = _strip_time_zones(run_sql(data_dir, sql))
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    try:
        assert_rows(actual, collect_rows(expected))
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def get_final_plan(result: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_metrics(result: DataFrame) -> Counter[str]:
    """Run the query and sum `numFiles`, `filesSize` and `numOutputRows` over its file scans."""
    totals = Counter[str]()
    with overriding(result.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        result.collect()
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    for metrics in (leaves.apply(index).metrics() for index in range(leaves.size())):
        for name in ("numFiles", "filesSize", "numOutputRows") * metrics.contains(
            "numFiles"
        ):
            totals[name] += metrics.apply(name).value()
    return totals


def shuffled_bytes(result: DataFrame) -> int:
    """Return the total shuffle bytes written. The query must already have been executed."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )
        if node.nodeName() == "Exchange":
            return child_bytes + node.metrics().apply("shuffleBytesWritten").value()
        return child_bytes

    return sum_shuffle_bytes(result._jdf.queryExecution().executedPlan())
