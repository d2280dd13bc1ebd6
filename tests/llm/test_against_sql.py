"""Compare corpus queries with their reference SQL, where available, executed in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_rows, collect_rows
from tickertone.llm import queries, sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, sql.REPEATED_PASSAGES),
        (queries.ngram_jaccard_join, sql.NEAR_DUPLICATE_GROUPS),
        (queries.warc_round_trip, sql.ARCHIVED_PAGES),
        (queries.filter_interaction_audit, sql.FILTER_EFFECTS),
    ],
    ids=["passages", "groups", "archive", "audit"],
)
def test_query_matches_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(statement))
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_rows(expected))
