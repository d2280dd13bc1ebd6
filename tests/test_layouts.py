"""Tests for table file layout, compaction and data skipping. All data is synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, collect_rows, get_scan_metrics, utc
from tickertone import schemas
from tickertone.news import crawl
from tickertone.news.page_store import PageStore
from tickertone.operators import joins
from tickertone.plans import queries, scheduled
from tickertone.posts.stored import look_up
from tickertone.sources.datasets import read_table, table_path
from tickertone.sources.files import Folder
from tickertone.sources.partitioned import FileSizeConfig, PostTable

JAN_29_EPOCH_SECONDS = 1_706_486_400


def make_posts(
    spark, start, end, seconds_expr=f"{JAN_29_EPOCH_SECONDS} + 1 + id % 2 * 86400"
):
    """Generate posts with unordered tweet IDs, as seen after reruns and late-arriving data."""
    return spark.range(start, end, numPartitions=4).selectExpr(
        "id",
        "xxhash64(id) AS tweet_id",
        f"timestamp_seconds({seconds_expr}) AS created_at",
        "sha2(string(id), 512) AS tweet",
        *["'en' lang", "0 retweet_cnt", "0 like_cnt", "'' username", "true verified"],
    )


def count_files_by_day(df):
    return Counter(Path(file).parent.name.partition("=")[2] for file in df.inputFiles())


def without(excluded_paths, source, target):
    """Copy a directory without the excluded paths to simulate retention cleanup."""
    for file in filter(Path.is_file, source.rglob("*")):
        if not any(map(file.is_relative_to, excluded_paths)):
            (dest := target / file.relative_to(source)).parent.mkdir(
                parents=True, exist_ok=True
            )
            dest.write_bytes(file.read_bytes())
    return str(target)


def test_only_large_partitions_are_split_into_multiple_files(spark, tmp_path):
    table = PostTable(
        spark, str(tmp_path), schemas.RAW_POSTS, sizes=FileSizeConfig(500_000)
    )
    stored_df = table.append(
        make_posts(
            spark, 0, 20_000, f"{JAN_29_EPOCH_SECONDS} + sign(id % 100) * 86400"
        ),
        "all",
    )
    assert count_files_by_day(stored_df) == {"2024-01-29": 1, "2024-01-30": 4}


def test_appends_are_compacted_and_stay_idempotent_after_cleanup(spark, tmp_path):
    live_dir = tmp_path / "live"
    path = table_path(str(live_dir), "raw_tweets")
    sizes = FileSizeConfig(compact_every=3)
    table = PostTable(spark, path, schemas.RAW_POSTS, sizes=sizes)
    nullable_seconds = (
        f"if(id % 10 = 0, NULL, {JAN_29_EPOCH_SECONDS} + 1 + id % 2 * 86400)"
    )
    for run in range(10):
        table.append(
            make_posts(spark, run * 10, run * 10 + 10, nullable_seconds), f"run-{run}"
        )
        assert max(count_files_by_day(table.read()).values()) <= 3
    all_rows = collect_rows(make_posts(spark, 0, 100, nullable_seconds))
    assert_rows(spark.read.parquet(path).select(*table.schema.names), all_rows)

    cleaned_dir = without(table.superseded(), live_dir, tmp_path / "tidied")
    table = PostTable(
        spark, table_path(cleaned_dir, "raw_tweets"), schemas.RAW_POSTS, sizes=sizes
    )
    assert (
        len(list(Path(cleaned_dir).rglob("part-*.parquet"))) == 6
        and not table.superseded()
    )
    assert_rows(table.append(make_posts(spark, 0, 1), "run-4"), all_rows[40:50])
    assert_rows(read_table(spark, cleaned_dir, "raw_tweets"), all_rows)
    recent_df = table.read(after=date(2024, 1, 30))
    assert_rows(recent_df, all_rows[1::2])
    assert (
        count_files_by_day(recent_df) == {"2024-01-30": 2} and table.largest_id() == 99
    )


def test_late_arriving_row_does_not_rewrite_full_partition(spark, tmp_path):
    table = PostTable(
        spark, str(tmp_path), schemas.RAW_POSTS, sizes=FileSizeConfig(100_000, 1)
    )
    table.append(make_posts(spark, 0, 4_000, JAN_29_EPOCH_SECONDS), "day")
    original_files = set(table.read().inputFiles())
    for row_id in (4_000, 4_001):
        table.append(
            make_posts(spark, row_id, row_id + 1, JAN_29_EPOCH_SECONDS),
            f"late-{row_id}",
        )
        assert len(set(table.read().inputFiles()) ^ original_files) == 1
    assert (table.read().count(), table.largest_id()) == (4_002, 4_001)


def test_compaction_partitions_initial_files_and_survives_interrupt(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_args):
        raise InterruptedError

    data_dir = str(tmp_path)
    make_posts(spark, 0, 40).write.parquet(path := table_path(data_dir, "raw_tweets"))
    PostTable(spark, path, schemas.RAW_POSTS).append(make_posts(spark, 40, 50), "later")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_bytes", interrupt)
        scheduled.compact(spark, data_dir)
    assert scheduled.compact(spark, data_dir).count() == 4 + 1
    stored_df = read_table(spark, data_dir, "raw_tweets")
    assert count_files_by_day(stored_df) == {"2024-01-29": 1, "2024-01-30": 1}
    assert_rows(stored_df, collect_rows(make_posts(spark, 0, 50)))


def test_lookup_skips_row_groups_between_distant_ids(spark, tmp_path, monkeypatch):
    table = PostTable(spark, str(tmp_path), schemas.RAW_POSTS)
    stored_df = table.append(
        make_posts(spark, 0, 30_000, "id div 1000 * 86400"), "month"
    )
    requested_df = make_posts(spark, 0, 1).union(make_posts(spark, 29_999, 30_001))
    by_list_df = look_up(stored_df, requested_df)
    assert get_scan_metrics(by_list_df)["numOutputRows"] == 2 * 1_000
    monkeypatch.setattr(joins, "MAX_LISTED_IDS", 0)
    by_range_df = look_up(stored_df, requested_df)
    assert get_scan_metrics(by_range_df)["numOutputRows"] == 30_000
    assert_rows(by_list_df, collect_rows(by_range_df))


def make_crawl_request(spark, end_date):
    request = (1, "https://a.example", "2012-01-01", end_date, utc("2024-01-30"))
    return spark.createDataFrame([request], schemas.CRAWL_REQUESTS)


def make_site_pages(spark, end_date):
    return crawl.archive_days(make_crawl_request(spark, end_date)).selectExpr(
        """stack(2, serial, url, '<a href="/markets/' || serial || '">',
                    -serial, site || '/markets/' || serial, '<div class=artSyn>Synopsis Up')
           AS (fetch_id, url, html)""",
        *[
            "now() AS fetched_at",
            "200 AS status",
            "string(NULL) AS error",
            "1L AS n_fetches",
        ],
    )


def test_short_crawl_scan_size_is_independent_of_store_size(spark, tmp_path):
    scan_metrics = []
    for end_date in ("2012-12-31", "2027-12-31"):
        store = PageStore(spark, str(tmp_path / end_date), pages_per_bucket=200)
        store.append(make_site_pages(spark, end_date), "all")
        links_df = crawl.market_links(make_crawl_request(spark, "2012-01-01"), store)
        linked_df = crawl.linked_articles(
            make_crawl_request(spark, "2012-01-01"), store
        )
        scan_metrics.append(get_scan_metrics(links_df) + get_scan_metrics(linked_df))
        assert_rows(
            linked_df.select("href", "news"),
            [("https://a.example/markets/40909", "Up")],
        )
    assert len(store.read().inputFiles()) == 64
    assert [metrics["numFiles"] for metrics in scan_metrics] == [2, 2]
    assert scan_metrics[1]["filesSize"] < 1.3 * scan_metrics[0]["filesSize"]


@pytest.mark.parametrize("max_listed_ids", [joins.MAX_LISTED_IDS, 0])
def test_page_lookup_covers_base_and_appended_files(
    spark, tmp_path, monkeypatch, max_listed_ids
):
    monkeypatch.setattr(joins, "MAX_LISTED_IDS", max_listed_ids)
    make_site_pages(spark, "2012-01-20").write.parquet(
        base_path := str(tmp_path / "base")
    )
    store = PageStore(
        spark, str(tmp_path), base_path, 16, FileSizeConfig(compact_every=2)
    )
    for end_date in ("2012-02-15", "2012-01-05", "2012-03-01"):
        store.append(make_site_pages(spark, end_date), end_date)
    urls = [
        f"https://a.example/markets/{slug}"
        for slug in (40909, 40950, 40968, "40909 ", "none")
    ]
    urls += [
        "https://a.example/archivelist/year-2012,month-1,starttime-40920.cms",
        None,
    ]
    fetches = collect_rows(
        store.look_up(spark.createDataFrame(zip(urls), "url STRING"))
    )
    assert len(fetches) == 4 + 2 + 1 + 3
    assert_rows(store.read().filter(col("url").isin(urls)), fetches)
