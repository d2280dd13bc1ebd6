"""Tests for physical plan properties that only matter at scale and do not show up in results."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, get_final_plan, collect_rows, shuffled_bytes, utc
from tickertone import schemas
from tickertone.functions import markup
from tickertone.news import crawl
from tickertone.news import queries as news
from tickertone.operators import joins, pagerank
from tickertone.plans import queries as plans
from tickertone.posts import queries as posts
from tickertone.posts import scans
from tickertone.reports import queries as reports
from tickertone.reports.trends import count_daily_polarities
from tickertone.search import queries as search
from tickertone.search.pages import DecodedPages
from tickertone.session import overriding
from tickertone.sources.datasets import read_table, table_path
from tickertone.sources.partitioned import PostTable
from tickertone.workspace import checkpoint


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_daily_counts_prune_text_column_and_avoid_sort(spark, sample_dir):
    plan = get_final_plan(
        count_daily_polarities(read_table(spark, sample_dir, "polar_tweets"))
    )
    assert (
        "struct<id:bigint,tweet_id:bigint,created_at:timestamp,polarity:string>" in plan
    )
    assert "Sort" not in plan


@pytest.mark.parametrize(
    "query",
    [
        search.flatten_posts,
        search.first_seen_authors,
        search.search_request_urls,
        search.search_run_counts,
        search.engagement_growth,
        search.annotation_sentiment,
    ],
)
def test_response_is_parsed_once(spark, sample_dir, query):
    assert get_final_plan(query(spark, sample_dir)).count('concat({"seal_') == 1


@pytest.mark.parametrize(
    "query",
    [
        posts.rescore_labelled_posts,
        news.score_news,
        news.rank_news_classes,
        news.extract_article_blocks,
        news.summarize_news,
    ],
)
def test_row_wise_queries_use_one_python_eval_and_no_shuffle(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan


def test_markup_and_scored_texts_are_never_shuffled(spark, sample_dir):
    def get_shuffled_cols(df):
        return set(re.findall(r"partial_max_by\((\w+)#", get_final_plan(df)))

    tables = [
        read_table(spark, sample_dir, name) for name in ("crawl_requests", "page_store")
    ]
    assert get_shuffled_cols(crawl.market_links(*tables)) == {"paths"}
    assert get_shuffled_cols(crawl.linked_articles(*tables)) == {
        "synopsis",
        "news",
        "has_page",
    }
    assert get_shuffled_cols(reports.posts_versus_news_daily(spark, sample_dir)) == {
        "created_at",
        "tone",
    }
    assert get_shuffled_cols(reports.shared_article_reactions(spark, sample_dir)) == {
        "news_label"
    }


def test_lookback_prunes_partitions_in_new_session(spark, tmp_path):
    session = spark.newSession()
    table = PostTable(session, str(tmp_path), schemas.RAW_POSTS)
    days = [None, "2024-01-01", "2024-01-29", "2024-01-29 00:00:01", "2024-01-31"]
    for n, day in enumerate(days):
        row = (n, None, day and utc(day), *[None] * 6)
        table.append(
            session.createDataFrame([row], schemas.RAW_POSTS).coalesce(1), f"run-{n}"
        )

    recent_df = table.read(after=date(2024, 1, 29))
    assert re.search(
        r"PartitionFilters: \[[^]]*created_date#\d+ >= 2024-01-29",
        get_final_plan(recent_df),
    )
    assert len(recent_df.inputFiles()) == 3
    assert_rows(recent_df.select("id"), [(3,), (4,)])

    for file in tmp_path.rglob("part-*.parquet"):
        assert pq.read_metadata(file).schema[2].physical_type == "INT64"
        # Corrupt the file so that largest_id() fails if it scans any data.
        file.write_bytes(b"unreadable")
    assert PostTable(session, str(tmp_path), schemas.RAW_POSTS).largest_id() == 4


def test_pages_without_duplicates_are_not_shuffled(spark, tmp_path, monkeypatch):
    # Synthetic pages with incompressible text. Five of them are duplicated.
    text = "concat_ws(' ', transform(sequence(1, 20), n -> sha2(concat(id % 1000, '-', n), 512)))"
    body = f"to_json(named_struct('data', array(named_struct('text', {text}))))"
    spark.range(1005).selectExpr(
        "id % 1000 AS run_id", "1L AS page_no", "200 AS status", f"{body} AS body"
    ).write.parquet(table_path(str(tmp_path), "search_responses"))

    df_class, checkpointed = type(spark.range(0)), []
    original = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpointed.append(df) or original(df)
    )
    assert (
        DecodedPages.of(read_table(spark, str(tmp_path), "search_responses")).n_pages
        == 1000
    )
    text_bytes = 1000 * 20 * 128
    assert 0 < sum(map(shuffled_bytes, checkpointed)) < text_bytes / 10


@pytest.mark.parametrize("query", [search.engaged_search_posts, search.validate_posts])
def test_author_table_of_unknown_size_is_not_broadcast(spark, awkward_dir, query):
    assert not re.search(
        r"BroadcastHashJoin .*auth_id", get_final_plan(query(spark, awkward_dir))
    )


@pytest.mark.parametrize("max_broadcast_ids", [joins.MAX_BROADCAST_IDS, 0])
def test_short_crawl_parses_only_requested_pages(spark, monkeypatch, max_broadcast_ids):
    def count_calls(parse, counter):
        return lambda *args: counter.add(1) or parse(*args)

    parse_counters = {
        name: spark.sparkContext.accumulator(0) for name in ("_anchors", "_blocks")
    }
    for name, counter in parse_counters.items():
        monkeypatch.setattr(markup, name, count_calls(getattr(markup, name), counter))
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", max_broadcast_ids)

    def make_crawl_request(end_date):
        request = (1, "https://a.example", "2012-01-01", end_date, utc("2024-01-30"))
        return spark.createDataFrame([request], schemas.CRAWL_REQUESTS)

    pages_df = crawl.archive_days(make_crawl_request("2014-12-31")).selectExpr(
        """stack(2, serial, url, '<a href="/markets/' || serial || '">',
                    -serial, site || '/markets/' || serial, '<div class=artSyn>Synopsis Up')
           AS (fetch_id, url, html)"""
    )
    linked_df = crawl.linked_articles(
        make_crawl_request("2012-01-01"), checkpoint(pages_df)
    )
    assert_rows(
        linked_df.select("href", "news"), [("https://a.example/markets/40909", "Up")]
    )
    assert [counter.value for counter in parse_counters.values()] == [1, 1]


def test_posts_are_repartitioned_before_fan_out(spark, sample_dir):
    plan = get_final_plan(search.engaged_search_posts(spark, sample_dir))
    assert re.search(r"Exchange hashpartitioning\(run_id#\w+, page_no#\w+, pos#", plan)


def test_clean_articles_result_does_not_recompute_cleaning(spark, sample_dir):
    assert "regexp_replace" not in get_final_plan(
        plans.clean_articles(spark, sample_dir)
    )


def test_deep_pagination_avoids_single_task_take_ordered(
    spark, awkward_dir, monkeypatch
):
    expected = collect_rows(
        posts.most_liked_posts(spark, awkward_dir, size=50, skip=900)
    )
    monkeypatch.setattr(scans, "MAX_TOP_ROWS", 100)
    page_df = posts.most_liked_posts(spark, awkward_dir, size=50, skip=900)
    assert collect_rows(page_df) == expected and "TakeOrdered" not in get_final_plan(
        page_df
    )


def test_pagerank_keeps_aqe_enabled_for_other_queries(spark, monkeypatch):
    original_converge = pagerank._converge
    aqe_settings = []

    def spy_converge(*args):
        aqe_settings.append(spark.conf.get("spark.sql.adaptive.enabled"))
        return original_converge(*args)

    monkeypatch.setattr(pagerank, "_converge", spy_converge)
    pagerank.pagerank(
        spark.createDataFrame([("a", "b", 1)], ["source", "target", "weight"])
    )
    assert aqe_settings == ["true"]


@pytest.mark.parametrize(
    "query",
    [
        plans.build_news_corpus,
        news.article_revisions,
        posts.lookup_posts,
        reports.top_posts_per_day,
    ],
)
def test_results_are_unchanged_when_broadcast_is_disabled(
    spark, awkward_dir, query, many_partitions, monkeypatch
):
    expected = collect_rows(query(spark, awkward_dir))
    for limit_name in ("MAX_BROADCAST_IDS", "MAX_BROADCAST_BYTES", "MAX_LISTED_IDS"):
        monkeypatch.setattr(joins, limit_name, 0)
    assert expected
    assert_rows(query(spark, awkward_dir), expected)
