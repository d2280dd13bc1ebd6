"""Test search and crawl ingestion with in-process transports and synthetic recorded responses."""

import json
from datetime import date
from functools import partial
from urllib.parse import parse_qs, urlsplit

import pytest

from tests import awkward, by_hand
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_stored_rows,
    utc,
    write_tables,
)
from tickertone import cli, schemas
from tickertone.news.page_store import PageStore
from tickertone.plans import collect, corpus, queries, scheduled, sql
from tickertone.search.pages import decode_pages
from tickertone.search.paging import parse_next_cursor
from tickertone.search.runs import list_request_urls
from tickertone.search.services import LiveSearchService, RecordedSearch
from tickertone.sources.datasets import read_table
from tickertone.sources.files import Folder
from tickertone.sources.frontier import CrawlPolicy
from tickertone.sources.transport import Response
from tickertone.sources.web import LivePageSource

TEST_POLITENESS = CrawlPolicy(requests_per_second=1_000, n_tasks=2)


@pytest.fixture
def with_stops(monkeypatch):
    """Interrupt a job after a write to each given table, retrying until it completes."""
    original_publish = Folder.publish

    def run(job, *tables):
        def publish_and_interrupt(folder, name, write):
            original_publish(folder, name, write)
            if folder.path.endswith(tables):
                raise InterruptedError

        monkeypatch.setattr(Folder, "publish", publish_and_interrupt)
        while True:
            try:
                return job()
            except InterruptedError:
                tables = tables[1:]

    return run


def expected_crawled_articles(data_dir):
    crawler = by_hand.ReferenceCrawler(data_dir, by_hand.load_recorded_pages(data_dir))
    pages = [
        (day, url, by_hand.ReferencePageParser(crawler.html(url)))
        for _, day, _, url in crawler.links
    ]
    articles = [(day, url, page.article()) for day, url, page in pages]
    return [(day, url, *article) for day, url, article in articles if article]


def test_search_runs_paginate_to_completion(spark, tmp_path):
    def fake_transport(request):
        params = parse_qs(urlsplit(request["url"]).query)
        page_no = int(params.get("pagination_token", ["1"])[0])
        if params["query"] == ["fails & stops"] and page_no == 2:
            return Response(429, "", b"slow down")
        meta = {"next_token": str(page_no + 1)} if page_no < 3 else {}
        return Response(200, "application/json", json.dumps({"meta": meta}).encode())

    start = utc("2024-01-30")
    rows = [
        (1, start, "all", True),
        (2, start, "first", False),
        (3, start, "fails & stops", True),
    ]
    runs = spark.createDataFrame(rows, schemas.SEARCH_RUNS)
    responses = collect.response_table(spark, str(tmp_path))
    for name in ("first", "first", "second"):
        collect.land_responses(
            runs, responses, LiveSearchService(fake_transport, TEST_POLITENESS), name
        )
        assert_rows(
            responses.read().select("run_id", "page_no", "request_token", "status"),
            [(run_id, 1, None, 200) for run_id in (1, 2, 3)]
            + [(1, 2, "2", 200), (1, 3, "3", 200), (3, 2, "2", 429)],
        )


def test_spark_job_count_does_not_scale_with_page_count(spark, tmp_path):
    def fake_transport(request):
        params = parse_qs(urlsplit(request["url"]).query)
        page_no = int(params.get("pagination_token", ["1"])[0])
        meta = (
            {"next_token": str(page_no + 1)}
            if page_no < int(params["query"][0])
            else {}
        )
        return Response(
            200, "", json.dumps({"meta": meta, "url": request["url"]}).encode()
        )

    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    n_jobs = []
    for n_pages in (2, 280):
        runs = spark.createDataFrame(
            [(1, utc("2024-01-30"), n_pages, True)], schemas.SEARCH_RUNS
        )
        responses = collect.response_table(spark, str(tmp_path / str(n_pages)))
        n_jobs_before = scheduler.numTotalJobs()
        ingested_df = collect.land_responses(
            runs, responses, LiveSearchService(fake_transport, TEST_POLITENESS), "all"
        )
        n_jobs.append(scheduler.numTotalJobs() - n_jobs_before)
    assert n_jobs[1] <= n_jobs[0] + 3
    sent_requests = [
        (page.page_no, json.loads(page.body)["url"]) for page in ingested_df.collect()
    ]
    assert len(sent_requests) == 280
    assert_rows(
        list_request_urls(runs, ingested_df).select("page_no", "url"), sent_requests
    )


@pytest.mark.parametrize(
    ("pages_per_landing", "max_answers_in_row"), [(80, 2_000), (10**6, 2)]
)
def test_small_batch_and_chunk_sizes_ingest_the_same_pages(
    spark, awkward_dir, monkeypatch, pages_per_landing, max_answers_in_row
):
    service_factory = partial(RecordedSearch, max_answers_in_row=max_answers_in_row)
    monkeypatch.setattr(queries, "RecordedSearch", service_factory)
    monkeypatch.setattr(queries, "_RECORDED_PAGES_PER_LANDING", pages_per_landing)
    ingested_df = queries.collect_search_responses(spark, awkward_dir)
    assert_matches_sql(ingested_df, awkward_dir, sql.RESUMED_PAGES)


def test_cursor_parser_accepts_only_cursors_that_spark_parses(spark, awkward_dir):
    valid_body = '{"meta": {"next_token": "a"}, "data": 1}'
    # Deliberately corrupted in ways that a lenient parser would accept.
    malformed_bodies = [
        valid_body.replace("1", value) for value in ("NaN", "01", "'x'", '"\t"', "1,")
    ]
    malformed_bodies += [
        valid_body + "x",
        f"[{valid_body}]",
        "\ufeff" + valid_body,
        valid_body.replace('"a"', "5"),
        '{"meta": []}',
    ]
    pages = [
        (row["status"], row["body"])
        for row in read_stored_rows(awkward_dir, "search_answers")
    ]
    pages += [(200, body) for body in [valid_body, *malformed_bodies]]
    rows = [(*page, parse_next_cursor(*page)) for page in pages]
    decoded_df = decode_pages(
        spark.createDataFrame(rows, "status INT, body STRING, own STRING"), [], []
    )
    assert_rows(
        decoded_df.filter("NOT own <=> next_token").select("own", "next_token"),
        [(None, "5")],
    )


def test_crawl_ingests_pages_and_retries_only_failures(spark, tmp_path):
    def fake_transport(request):
        if "archivelist" in request["url"]:
            return Response(
                200, "text/html", b'<a href="/markets/up"><a href="/markets/down">'
            )
        if request["url"].endswith("down"):
            raise TimeoutError("no answer")
        return Response(
            200, "text/html; charset=latin-1", b'<div class="artSyn">Synopsis B\xf6rse'
        )

    request = (1, "https://a.example", "2012-01-01", "2012-01-02", utc("2024-01-30"))
    requests = spark.createDataFrame([request], schemas.CRAWL_REQUESTS)
    page_store = PageStore(spark, str(tmp_path))
    source = LivePageSource(fake_transport, TEST_POLITENESS)
    for _ in range(2):
        collect.crawl_sites(requests, page_store, source, source)

    timeout = (None, "TimeoutError: no answer")
    outcomes = [(200, None), (200, None), timeout, (200, None), timeout]
    expected = [(fetch_id, *outcome) for fetch_id, outcome in enumerate(outcomes, 1)]
    assert_rows(page_store.read().select("fetch_id", "status", "error"), expected)
    news_corpus = corpus.build_corpus(requests, page_store, str(tmp_path / "corpus"))
    assert_rows(
        news_corpus.rows.select("dt", "news"),
        [(date(2012, 1, day), "Börse") for day in (1, 2)],
    )


def test_interrupted_crawl_keeps_committed_pages(spark, tmp_path, monkeypatch):
    def fake_transport(_request):
        return Response(200, "text/html", b"<p>No news today")

    def append_and_interrupt(rows, batch):
        PageStore.append(page_store, rows, batch)
        raise InterruptedError("stopped")

    request = (1, "https://a.example", "2012-01-01", "2012-01-30", utc("2024-01-30"))
    requests = spark.createDataFrame([request], schemas.CRAWL_REQUESTS)
    page_store = PageStore(spark, str(tmp_path))
    source = LivePageSource(fake_transport, TEST_POLITENESS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(page_store, "append", append_and_interrupt)
        collect.crawl_sites(requests, page_store, source, source, pages_per_landing=10)
    assert 0 < page_store.read().count() < 30

    collect.crawl_sites(requests, page_store, source, source, pages_per_landing=10)
    assert_rows(page_store.read().select("fetch_id"), zip(range(1, 31)))
    assert page_store.read().select("url").distinct().count() == 30


def test_fetched_pages_match_recorded_responses(spark, data_dir):
    crawler = by_hand.ReferenceCrawler(data_dir)
    responses = by_hand.load_recorded_pages(data_dir)
    targets = [(day, "archive", url) for _, day, url in crawler.days]
    targets += [(day, "article", href) for _, day, _, href in crawler.links]
    first_seen_dates = {
        (kind, url): day for day, kind, url in sorted(targets, reverse=True)
    }
    max_fetch_id = max((fetch["fetch_id"] for fetch in crawler.fetches), default=0)
    expected = []
    for fetch_id, ((kind, url), day) in enumerate(
        sorted(first_seen_dates.items()), max_fetch_id + 1
    ):
        status, html = (responses.get(url, {}).get(name) for name in ("status", "html"))
        errors = {None: "no_response", 200: "no_body" if html is None else None}
        expected.append(
            (kind, url, day, fetch_id, status, html, errors.get(status, "bad_status"))
        )
    assert_rows(queries.fetch_pages(spark, data_dir), expected)


def test_archives_and_articles_have_separate_rate_limits(spark, awkward_dir, tmp_path):
    rates = {"archives_per_second": 20.0, "articles_per_second": 2.0}
    fetched_df = queries.fetch_pages(spark, awkward_dir, **rates, output=str(tmp_path))
    single_host_df = fetched_df.filter("url LIKE 'https://a.example/%'")
    ingested_df = single_host_df.join(
        read_table(spark, str(tmp_path), "page_store"), "fetch_id"
    )
    fetch_times = ingested_df.selectExpr("kind", "double(fetched_at)").collect()
    for kind, rate in zip(("archive", "article"), rates.values()):
        timestamps = [
            fetched_at for page_kind, fetched_at in fetch_times if page_kind == kind
        ]
        assert (
            0.9
            <= (max(timestamps) - min(timestamps)) * rate / (len(timestamps) - 1)
            < 5
        )


def expected_refreshed_articles(data_dir):
    def extract_articles(crawler):
        parsed_pages = {
            (day, url): by_hand.ReferencePageParser(crawler.html(url))
            for _, day, _, url in crawler.links
        }
        return {
            link: page.article() for link, page in parsed_pages.items() if page.blocks
        }

    initial_crawler = by_hand.ReferenceCrawler(data_dir)
    responses = by_hand.load_recorded_pages(data_dir)
    stored_pages, fresh_pages = (
        {
            row["url"]: row
            for row in rows
            if row["status"] == 200 and row["html"] is not None
        }
        for rows in (initial_crawler.fetches, responses.values())
    )
    refetched_archives = {
        url: fresh_pages[url] for *_, url in initial_crawler.days if url in fresh_pages
    }
    existing = extract_articles(initial_crawler)
    refreshed = extract_articles(
        by_hand.ReferenceCrawler(
            data_dir, fresh_pages | stored_pages | refetched_archives
        )
    )
    model = by_hand.ReferenceModel(data_dir, "finance", by_hand.NEWS_LABELS)
    return [
        (*key, *article, *model.scores(article[1]), key not in existing)
        for key, article in (refreshed | existing).items()
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_refresh_adds_new_articles_from_archives(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows(
        queries.refresh_scored_news(spark, data_dir),
        expected_refreshed_articles(data_dir),
    )


def test_refresh_is_resumable_and_idempotent(spark, awkward_dir, tmp_path, with_stops):
    job = partial(queries.refresh_scored_news, spark, awkward_dir, output=str(tmp_path))
    expected = expected_refreshed_articles(awkward_dir)
    assert {row[-1] for row in expected} == {False, True}
    assert_rows(with_stops(job, "scored_news.parquet", "page_store.parquet"), expected)
    fetches = read_table(spark, str(tmp_path), "page_store")
    successful_fetches = fetches.filter("status = 200 AND html IS NOT NULL")
    assert (
        successful_fetches.count()
        == successful_fetches.select("url").distinct().count()
    )
    assert_rows(job(run_name="2"), [(*row[:-1], False) for row in expected])


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_crawl_builds_corpus_from_scratch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows(
        queries.crawl_news_sites(spark, data_dir), expected_crawled_articles(data_dir)
    )


def test_crawl_produces_same_corpus_after_interruptions(
    spark, awkward_dir, tmp_path, with_stops
):
    corpus_df = with_stops(
        lambda: queries.crawl_news_sites(spark, awkward_dir, output=str(tmp_path)),
        *["page_store.parquet", "corpus"],
    )
    assert expected_crawled_articles(awkward_dir)
    assert_rows(corpus_df, expected_crawled_articles(awkward_dir))
    fetches = read_table(spark, str(tmp_path), "page_store")
    successful_fetches = fetches.filter("status = 200 AND html IS NOT NULL")
    assert (
        successful_fetches.count()
        == successful_fetches.select("url").distinct().count()
    )


def test_commands_bootstrap_empty_directory_and_resume_failed_search(spark, tmp_path):
    def make_search_response(text, **meta):
        post = {"id": "7", "text": text, "created_at": "2024-01-30T08:00:00Z"}
        return 200, json.dumps({"data": [post], "meta": meta})

    site = "https://a.example"
    archive_path = "/archivelist/year-2012,month-1,starttime-40909.cms"
    responses_dir = write_tables(
        tmp_path / "answers",
        model_weights=awkward.TOKEN_WEIGHTS,
        search_answers=[
            (1, "", *make_search_response("gain")),
            (2, "", *make_search_response("loss", next_token="a")),
        ],
        web_answers=[
            (site + archive_path, 200, None, b'<a href="/markets/up">'),
            (site + "/markets/up", 200, None, b'<div class="artSyn">Synopsis Up'),
        ],
    )
    data_dir = str(tmp_path / "new")
    search_args = ["--query", "DAX", "--query", "FTSE", "--run-at", "2024-01-30T12:00"]
    cli.main(["start_search", data_dir, *search_args, "--answers", responses_dir])
    labelled_df = read_table(spark, data_dir, "polar_tweets")
    assert_rows(
        labelled_df.select("id", "tweet", "polarity"), [(1, "gain", "positive")]
    )

    retry_responses_dir = write_tables(
        tmp_path / "mended", search_answers=[(2, "a", *make_search_response("flat"))]
    )
    scheduled.collect(spark, data_dir, answers=retry_responses_dir)
    responses = read_table(spark, data_dir, "search_responses").select(
        "run_id", "page_no", "status"
    )
    assert_rows(responses, [(1, 1, 200), (2, 1, 200), (2, 2, 200)])

    date_args = ["--start-date", "2012-01-01", "--end-date", "2012-01-02"]
    output_dir = str(tmp_path / "saved")
    cli.main(
        [
            "start_crawl",
            data_dir,
            "--site",
            site,
            *date_args,
            "--answers",
            responses_dir,
            "--save",
            output_dir,
        ]
    )
    assert_rows(
        spark.read.parquet(output_dir),
        [(date(2012, 1, 1), site + "/markets/up", "Up", "Up")],
    )

    pages = [(site + archive_path, b'<a href="/markets/up"><a href="/markets/down">')]
    pages += [(site + "/markets/down", b'<div class="artSyn">Synopsis loss')]
    refresh_responses = [(url, 200, None, body) for url, body in pages]
    refresh_responses = write_tables(
        tmp_path / "later",
        model_weights=awkward.TOKEN_WEIGHTS,
        web_answers=refresh_responses,
    )
    new_articles = scheduled.refresh_news(
        spark, data_dir, run_name="next", answers=refresh_responses
    )
    assert_rows(
        new_articles.select("href", "label"), [(site + "/markets/down", "negative")]
    )
