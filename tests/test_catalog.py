"""Test post tables registered in the Spark catalog. All posts are synthetic."""

import shutil
import uuid
from datetime import date
from functools import partial

import pytest

from tests.support import assert_rows, collect_rows, get_scan_metrics, utc
from tickertone import schemas
from tickertone.plans import queries, sql
from tickertone.reports.queries import label_coverage_audit
from tickertone.reports.sql import LABEL_COVERAGE
from tickertone.sources.catalog import CatalogTable
from tickertone.sources.datasets import read_table
from tickertone.sources.files import Folder, local_path
from tickertone.sources.partitioned import TableSnapshot, FileSizeConfig


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def opened(spark, namespace, tmp_path):
    return partial(
        CatalogTable, spark, namespace, "posts", schemas.RAW_POSTS, f"{tmp_path}/it's"
    )


@pytest.fixture
def posts(spark):
    timestamps = [
        None,
        utc("2024-01-28"),
        utc("2024-01-29"),
        utc("2024-01-29 00:00:01"),
    ]
    rows = [
        (n, n, ts, "", "en ", None, -1, "😀" * 50, None)
        for n, ts in enumerate(timestamps, -5)
    ]
    return spark.createDataFrame(rows, schemas.RAW_POSTS)


def test_committed_appends_are_queryable_before_and_after_reregistration(
    spark, opened, posts, monkeypatch
):
    def interrupt(*_args):
        raise InterruptedError

    table, rows = opened(), collect_rows(posts)
    for batch_df, batch_id in ((posts, "a"), (posts.limit(0), "none"), (posts, "a")):
        assert_rows(table.append(batch_df, batch_id), collect_rows(batch_df))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "touch", interrupt)
        table.append(posts, "b")
    assert not opened().has_batch("b")
    opened().append(posts, "b")

    query = f"SELECT * EXCEPT (append_id, created_date) FROM {table.name}"
    assert_rows(spark.sql(query), rows * 2)
    spark.sql(f"DROP TABLE {table.name}")
    assert opened().largest_id() == -2
    assert_rows(spark.sql(query), rows * 2)


def test_column_types_are_declared_and_lookback_prunes_partitions(spark, opened, posts):
    table = opened()
    table.append(posts, "all")
    types = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE {table.name}").collect()
    }
    assert (types["lang"], types["username"]) == ("varchar(15)", "varchar(50)")
    recent_df = table.read(after=date(2024, 1, 29))
    assert get_scan_metrics(recent_df)["numFiles"] == 1
    assert_rows(recent_df.select("id"), [(-2,)])


def test_auto_compaction_limits_file_and_partition_counts(spark, opened, posts):
    table = opened(FileSizeConfig(compact_every=2))
    rows = collect_rows(posts)
    first_batch_df, *_ = [table.append(posts, str(batch_id)) for batch_id in range(5)]
    query = f"SELECT * EXCEPT (append_id, created_date) FROM {table.name}"
    n_days = 3
    assert get_scan_metrics(spark.sql(query))["numFiles"] == 2 * n_days
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 2 * n_days
    assert get_scan_metrics(table.read(after=date(2024, 1, 29)))["numFiles"] == 2
    assert_rows(first_batch_df, rows)

    for path in table.superseded():
        shutil.rmtree(local_path(path))
    spark.sql(f"DROP TABLE {table.name}")
    assert_rows(opened().append(posts, "0"), rows)
    assert opened().largest_id() == -2
    assert_rows(spark.sql(query), rows * 5)


@pytest.mark.parametrize(
    ("owner", "step"), [(Folder, "write_bytes"), (TableSnapshot, "take_in")]
)
def test_interrupted_compaction_preserves_rows(opened, posts, monkeypatch, owner, step):
    def call_and_interrupt(*args):
        original_method(*args)
        raise InterruptedError

    table = opened()
    rows = collect_rows(posts) * 2
    original_method = getattr(owner, step)
    for batch_df, batch_id in ((posts, "a"), (posts.limit(0), "none"), (posts, "b")):
        table.append(batch_df, batch_id)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, call_and_interrupt)
        table.compact()
    assert_rows(table.read(), rows)
    opened().compact()
    assert_rows(table.read(), rows)
    assert get_scan_metrics(table.read())["numFiles"] == 3


def test_rejects_externally_created_table_without_modifying_it(
    spark, opened, namespace, posts
):
    spark.sql(f"CREATE NAMESPACE {namespace}")
    posts.write.partitionBy("lang").saveAsTable(f"{namespace}.posts")
    with pytest.raises(ValueError, match="not a table that these jobs have made"):
        opened()
    assert spark.table(f"{namespace}.posts").count() == posts.count()
