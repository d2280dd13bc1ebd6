"""Tests for table, CSV and database sources. All test data is synthetic."""

from collections import Counter
from datetime import date
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    repeat,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_rows,
    get_final_plan,
    collect_rows,
    read_stored_rows,
    utc,
)
from tickertone import schemas
from tickertone.session import overriding
from tickertone.sources import corpus_csv
from tickertone.sources.database import DatabaseTable, get_embedded_database_url
from tickertone.sources.files import Folder
from tickertone.sources.tables import AppendTable, KeyedTable
from tickertone.workspace import ScratchDirectory, get_shared_dir


def make_failing_df(spark):
    value = when(col("id") == 7, raise_error("executor lost")).otherwise("new")
    return spark.range(8, numPartitions=8).select("id", value.alias("value"))


def test_append_is_idempotent_atomic_and_matches_columns_by_name(spark, tmp_path):
    path = str(tmp_path / "new" / "table")
    table = AppendTable(spark, path, "id BIGINT, value STRING", serial="id")
    assert table.largest_id() == 0
    df = spark.createDataFrame([("a", 5)], "value STRING, id BIGINT")
    for batch in ("one", "one", "two"):
        assert_rows(table.append(df, batch), [(5, "a")])
    with pytest.raises(Exception, match="executor lost"):
        table.append(make_failing_df(spark), "three")
    assert not table.has_batch("three")
    assert_rows(table.read(), [(5, "a")] * 2)
    with pytest.raises(ValueError, match="batch name"):
        table.append(df, "../elsewhere")
    with pytest.raises(AnalysisException, match="value"):
        table.append(df.drop("value"), "four")


def test_largest_id_covers_all_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT", serial="id")
    for batch, n_rows, expected_max_id in (
        ("a", 3, 2),
        ("b", 9, 8),
        ("c", 5, 8),
        ("d", 0, 8),
    ):
        table.append(spark.range(n_rows), batch)
        assert table.largest_id() == expected_max_id


def test_timestamps_have_parquet_statistics_for_data_skipping(spark, tmp_path):
    df = spark.createDataFrame([(utc("2024-01-01"),)], "at TIMESTAMP").coalesce(1)
    AppendTable(spark, str(tmp_path), "at TIMESTAMP").append(df, "one")
    (file,) = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.max == utc(
        "2024-01-01"
    )


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_merge_inserts_updates_and_deletes(spark, tmp_path, snapshot_every):
    table = KeyedTable(
        spark, str(tmp_path), "id BIGINT, value STRING", ["id"], snapshot_every
    )
    expected = {}
    assert table.read().isEmpty()
    for changes in (
        {1: "a", 2: "b", 3: None},
        {1: None, 2: "c"},
        {},
        {1: "d", 2: None},
        {4: "e"},
    ):
        rows = [
            (key, value, "updated" if value else "deleted")
            for key, value in changes.items()
        ]
        table.merge(
            spark.createDataFrame(rows, "id BIGINT, value STRING, action STRING")
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows(table.read(), expected.items())

    failing_df = make_failing_df(spark).withColumn("action", lit("updated"))
    with pytest.raises(Exception, match="executor lost"):
        table.merge(failing_df)
    with pytest.raises(ValueError, match="already at version 4"):
        table.merge(failing_df, version=4)
    assert_rows(table.read(), expected.items())


@pytest.mark.parametrize(("header", "compression"), [(True, "none"), (False, "gzip")])
def test_csv_round_trip_preserves_values(spark, tmp_path, header, compression):
    fragments = [
        "",
        "a",
        " ",
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\0",
        "\ufeff",
        "#",
        "\\N",
        "😀",
    ]
    values = [None, "x" * 1_000_000, *map("".join, product(fragments, repeat=3))]
    dates = [None, date(2012, 2, 29)]
    rows = [
        (dates[n % 2], *texts)
        for n, texts in enumerate(zip(values, values[::-1], values[7:]))
    ]
    rows += [(None, None, None, None), (None, "href", "Synopsis", "News")]
    path = str(tmp_path / "corpus")
    corpus_csv.write_corpus(
        spark.createDataFrame(rows, schemas.ARTICLE), path, header, compression
    )
    assert_rows(corpus_csv.read_corpus(spark, path, header), rows)


def test_written_corpus_is_readable_as_export(spark, tmp_path):
    rows = [(date(2012, 1, 1), "a,b", 'say "hi"\n', " back\\slash, ")]
    corpus_csv.write_corpus(
        spark.createDataFrame(rows, schemas.ARTICLE), str(tmp_path / "export")
    )
    records_df = corpus_csv.read_export(spark, str(tmp_path))
    assert_rows(records_df.select(*corpus_csv.HEADER), rows)


def test_large_export_file_is_fully_parsed(spark):
    records = repeat(lit('2012-01-01,a,"b\\"\n",c\n'), 200_000)
    content = concat(lit("Dt,href,Synopsis,News\n"), records, lit(',,,"never closed'))
    files_df = spark.range(1).select(
        lit("a.csv").alias("file_name"), content.alias("content")
    )
    problem_counts_df = (
        corpus_csv.parse_export_files(files_df).groupBy("problem", "synopsis").count()
    )
    assert_rows(problem_counts_df, [(None, 'b"\n', 200_000), ("open_quote", None, 1)])


def test_export_file_scan_matches_in_memory_parsing(spark, awkward_dir, tmp_path):
    files = [
        (row["file_name"], row["content"])
        for row in read_stored_rows(awkward_dir, "corpus_files")
    ]
    records = '2012-01-01,a,"b\\"\n",c\n' * 100_000
    files.append(
        ("large.csv", f'Dt,href,Synopsis,News\n{records}one field\n,,,"never closed')
    )
    (tmp_path / "export").mkdir()
    for name, content in files:
        (tmp_path / name).write_bytes(content.encode())
    scanned_df = corpus_csv.read_export(spark, str(tmp_path)).drop("file_name")
    in_memory_df = corpus_csv.parse_export_files(
        spark.createDataFrame(files, schemas.CORPUS_FILES)
    )
    assert "FileScan csv" in get_final_plan(scanned_df.limit(1))

    def count_outcomes(df):
        is_valid = col("problem").isNull()
        fields = [when(is_valid, col(name)).alias(name) for name in corpus_csv.HEADER]
        return df.groupBy("problem", *fields).count()

    assert_rows(count_outcomes(scanned_df), collect_rows(count_outcomes(in_memory_df)))


def test_large_file_is_read_in_parallel_across_arbitrary_splits(spark, tmp_path):
    fragments = ["", "a", '"', "\\", ",", "\n", "\r", ',"', "😀"]
    values = [None, 'a\n"\n' * 3_000, *map("".join, product(fragments, repeat=3))]
    rows = [
        (date(2012, 2, 29), *texts) for texts in zip(values, values[::-1], values[7:])
    ]
    path = str(tmp_path / "corpus")
    corpus_csv.write_corpus(
        spark.createDataFrame(rows, schemas.ARTICLE).coalesce(1), path
    )
    (tmp_path / "corpus" / "small.csv").write_text("Dt,href,Synopsis,News\n,a,b,c\n")
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual_df = corpus_csv.read_corpus(spark, path, range_bytes=997)
        rows_with_partition = collect_rows(
            actual_df.withColumn("task", spark_partition_id())
        )
    assert Counter(row[:-1] for row in rows_with_partition) == Counter(
        [*rows, (None, "a", "b", "c")]
    )
    assert len({row[-1] for row in rows_with_partition}) > 20


@pytest.mark.parametrize("ending", ["", "\n", '\n,,,"never\n\nclosed\\"\n'])
def test_export_records_are_independent_of_split_size(spark, tmp_path, ending):
    lines = ["\n" * 6, '"D\nt",href,Synopsis,News', ',5" wide,"\\\n,\\"\n","\\\\"']
    lines += ["", 'one,"\n","\n"']
    (tmp_path / "a.csv").write_text("\n".join(lines) + ending)
    unsplit_df, split_df = (
        corpus_csv.read_export(spark, str(tmp_path), size) for size in (1_000, 5)
    )
    assert_rows(split_df, collect_rows(unsplit_df))


@pytest.fixture
def database(spark, tmp_path):
    """Yield a table factory, with the JVM in a time zone with March and November DST changes."""
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("America/New_York"))
    url = get_embedded_database_url(spark, str(tmp_path / "database"))
    yield lambda: DatabaseTable(spark, url, "posts", schemas.RAW_POSTS)
    time_zone_class.setDefault(original_zone)


@pytest.fixture
def posts(spark):
    timestamps = [
        "2024-03-10 02:30",
        "2024-11-03 05:30",
        "2024-11-03 06:30:59.999999",
        "2024-03-10",
    ]
    texts = [None, "", " '😀\n ", "x" * 100_000]
    rows = [
        (
            row_id,
            2**63 - 1,
            utc(timestamp),
            text,
            text and text[:15],
            None,
            -1,
            "😀" * 50,
            None,
        )
        for row_id, (timestamp, text) in enumerate(zip(timestamps, texts))
    ]
    return spark.createDataFrame([*rows, (9, *[None] * 8)], schemas.RAW_POSTS)


def test_database_preserves_values_and_skips_existing_ids(database, posts):
    database().append_missing(posts.filter("id < 2"))
    database().append_missing(posts.select(*reversed(posts.columns)))
    assert_rows(database().read(), collect_rows(posts))
    assert_rows(
        database().read(after=date(2024, 3, 10)), collect_rows(posts.filter("id < 3"))
    )


def test_repeated_jdbc_commit_does_not_duplicate_rows(database, posts, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, *args, **kwargs):
        monkeypatch.undo()
        original_jdbc(writer, *args, **kwargs)
        original_jdbc(writer.mode("append"), *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database().append_missing(posts)
    assert_rows(database().read(), collect_rows(posts))


def test_database_batch_append_is_idempotent(database, posts):
    early_df = posts.filter("id < 2")
    late_df = posts.filter("id >= 2")
    for df, batch in (
        (early_df, "a"),
        (posts.limit(0), "none"),
        (late_df, "b"),
        (early_df, "a"),
    ):
        assert_rows(database().append(df, batch), collect_rows(df))
    assert database().largest_id() == 9 and not database().has_batch("c")
    assert_rows(database().read(), collect_rows(posts))


def test_outlier_ids_do_not_skew_jdbc_partitions(spark, database):
    rows = [(row_id, *[None] * 8) for row_id in [-(2**63), *range(398), 2**63 - 1]]
    database().append_missing(spark.createDataFrame(rows, schemas.RAW_POSTS))
    actual = (
        database().read().select("id", spark_partition_id().alias("task")).collect()
    )
    assert sorted(row.id for row in actual) == [row[0] for row in rows]
    assert list(Counter(row.task for row in actual).values()) == [50] * 8


def test_database_rejects_duplicate_ids(database, posts):
    with pytest.raises(ValueError, match="repeat an id"):
        database().append_missing(posts.union(posts))


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_directory_removes_only_its_own_tables_on_exit(spark):
    shared_dir = Folder(spark, get_shared_dir(spark))
    with ScratchDirectory(spark) as outer:
        outer_df = outer.table(spark.range(3))
        scratch_dirs = shared_dir.names("scratch-")
        with ScratchDirectory(spark) as inner:
            assert inner.table(outer_df).count() == 3
        assert shared_dir.names("scratch-") == scratch_dirs and outer_df.count() == 3
    assert len(shared_dir.names("scratch-")) == len(scratch_dirs) - 1


def test_config_overrides_can_exit_in_any_order(spark):
    config_key = "spark.sql.files.minPartitionNum"
    first = overriding(spark, {config_key: "1"})
    second = overriding(spark, {config_key: "2"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "2"
    assert spark.conf.get(config_key, None) is None
