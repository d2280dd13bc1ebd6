"""Scheduled jobs. Unlike the named queries, these write to the data folder itself.

`answers` is a folder whose `search_answers`, `web_answers` and `model_weights` replace the search
service, the news sites and the data folder's own model.
`database` (a JDBC URL) or `namespace` (a catalog namespace) sets where the raw and labelled tables
are stored. Scores from a `model_folder` are cached in the `text_scores` table.
"""

import hashlib
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickertone.models import choice
from tickertone.models.score_table import ScoreTable
from tickertone.news.crawl import stage_counts
from tickertone.news.page_store import PageStore
from tickertone.plans import collect as collecting
from tickertone.plans import workflows
from tickertone.plans.daily import run_day
from tickertone.plans.labelling import label_missing
from tickertone.plans.refresh import refresh_corpus, scored_corpus
from tickertone.plans.store import PostStore
from tickertone.search.runs import count_retrieved_by_run
from tickertone.search.services import LiveSearchService, RecordedSearch, SearchService
from tickertone.sources.datasets import read_responses, read_table, table_path
from tickertone.sources.files import Folder
from tickertone.sources.frontier import CrawlPolicy
from tickertone.sources.tables import new_batch_name
from tickertone.sources.transport import HttpTransport
from tickertone.sources.web import (
    LivePageSource,
    PageSource,
    HostBackoffTracker,
    RecordedPageSource,
)

# One failed page rejects its whole search run, so transient errors are worth retrying.
_RETRIES = 3
_DEFAULT_REQUESTS_PER_SECOND = CrawlPolicy.requests_per_second


def start_search(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Sequence[str],
    run_at: datetime,
    first_page_only: bool = False,
    endpoint: str | None = None,
    token_file: str | None = None,
    answers: str | None = None,
    requests_per_second: float = _DEFAULT_REQUESTS_PER_SECOND,
    model_folder: str | None = None,
    database: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Search the 24 hours before `run_at` for each query, then store and label the posts found.

    A naive `run_at` is treated as UTC. Rerunning with the same queries and time resumes the job.
    """
    run_at = run_at.astimezone(UTC) if run_at.tzinfo else run_at.replace(tzinfo=UTC)
    rows = [(run_at, query_text, not first_page_only) for query_text in query]
    policy = CrawlPolicy(requests_per_second, retries=_RETRIES)
    return workflows.search_and_label(
        spark.createDataFrame(
            rows, "run_at TIMESTAMP, query_text STRING, all_results BOOLEAN"
        ),
        _build_search_service(spark, endpoint, token_file, answers, policy),
        PostStore(spark, data_dir, database=database, namespace=namespace),
        choice.load_post_model(
            spark,
            answers or data_dir,
            model_folder,
            _score_cache_path(data_dir, model_folder),
        ),
        run_at.date(),
        _hash_arguments(rows),
    ).labelled


def collect(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoint: str | None = None,
    token_file: str | None = None,
    answers: str | None = None,
    requests_per_second: float = _DEFAULT_REQUESTS_PER_SECOND,
    tasks: int = CrawlPolicy.tasks_per_host,
    retries: int = _RETRIES,
) -> DataFrame:
    """Resume every unfinished or failed search run and return the retrieval counts per run."""
    policy = CrawlPolicy(requests_per_second, retries=retries, tasks_per_host=tasks)
    service = _build_search_service(spark, endpoint, token_file, answers, policy)
    runs = read_table(spark, data_dir, "search_runs")
    responses = collecting.response_table(spark, data_dir)
    collecting.land_responses(runs, responses, service, new_batch_name())
    return count_retrieved_by_run(runs, responses.read())


def daily(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date,
    run_name: str | None = None,
    landed: str | None = None,
    model_folder: str | None = None,
    database: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Ingest a day's search responses and label all recent posts, resuming an interrupted run.

    `landed` is a folder of JSON Lines files to read instead of the stored responses.
    `model_folder` holds a pretrained model to use instead of the stored one.
    """
    model = choice.load_post_model(
        spark, data_dir, model_folder, _score_cache_path(data_dir, model_folder)
    )
    runs = read_table(spark, data_dir, "search_runs")
    responses = read_responses(spark, data_dir, landed)
    store = PostStore(spark, data_dir, database=database, namespace=namespace)
    return run_day(runs, responses, store, model, run_date, run_name).labelled


def catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    database: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Backfill labels for posts of any age left unlabelled by failed or missed daily runs."""
    model = choice.load_post_model(
        spark, data_dir, model_folder, _score_cache_path(data_dir, model_folder)
    )
    return label_missing(
        PostStore(spark, data_dir, database=database, namespace=namespace), model
    )


def start_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    site: Sequence[str],
    start_date: str | None = None,
    end_date: str | None = None,
    answers: str | None = None,
    archives_per_second: float = _DEFAULT_REQUESTS_PER_SECOND,
    articles_per_second: float = _DEFAULT_REQUESTS_PER_SECOND,
) -> DataFrame:
    """Crawl each site's archive over a date range and write a CSV corpus under `corpus`.

    The range defaults to the archive's first day through today. Rerunning with the same arguments
    resumes the crawl.
    """
    now = datetime.now(UTC)
    crawl_ranges = [
        (site_url, start_date, end_date or now.date().isoformat()) for site_url in site
    ]
    schema = "site STRING, start_date STRING, end_date STRING, requested_at TIMESTAMP"
    return workflows.crawl_corpus(
        spark.createDataFrame(
            [(*crawl_range, now) for crawl_range in crawl_ranges], schema
        ),
        *_build_page_sources(
            spark, answers, [archives_per_second, articles_per_second]
        ),
        data_dir,
        _hash_arguments(crawl_ranges),
    ).rows


def crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    answers: str | None = None,
    requests_per_second: float = _DEFAULT_REQUESTS_PER_SECOND,
    tasks: int = CrawlPolicy.n_tasks,
    retries: int = _RETRIES,
    pages_per_landing: int = collecting.PAGES_PER_COMMIT,
) -> DataFrame:
    """Fetch the pending pages for all crawl requests and report each crawl's progress."""
    requests = read_table(spark, data_dir, "crawl_requests")
    page_store = PageStore(spark, data_dir)
    sources = _build_page_sources(
        spark, answers, [requests_per_second] * 2, tasks, retries
    )
    collecting.crawl_sites(requests, page_store, *sources, pages_per_landing)
    return stage_counts(requests, page_store)


def refresh_news(
    spark: SparkSession,
    data_dir: str,
    *,
    run_name: str,
    answers: str | None = None,
    archives_per_second: float = _DEFAULT_REQUESTS_PER_SECOND,
    articles_per_second: float = _DEFAULT_REQUESTS_PER_SECOND,
    model_folder: str | None = None,
) -> DataFrame:
    """Recrawl the archives, append new articles to `scored_news`, and return the new rows.

    Rerunning with the same `run_name` resumes the run.
    """
    return refresh_corpus(
        read_table(spark, data_dir, "crawl_requests"),
        PageStore(spark, data_dir),
        scored_corpus(spark, data_dir),
        *_build_page_sources(
            spark, answers, [archives_per_second, articles_per_second]
        ),
        choice.load_news_model(
            spark,
            answers or data_dir,
            model_folder,
            _score_cache_path(data_dir, model_folder),
        ),
        run_name,
    ).rows.filter("is_new")


def compact(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Compact small files in the post, page and score tables and return the superseded paths.

    A table's initial files are rewritten into the same layout as the rest, and the post tables in
    `namespace` are also compacted. Nothing is deleted: a superseded path is safe to remove once no
    running query or stream still needs to read it.
    """
    store, superseded = PostStore(spark, data_dir), []
    table_factories = {
        "raw_tweets": lambda: store.raw,
        "polar_tweets": lambda: store.labelled,
        "page_store": lambda: PageStore(spark, data_dir),
        "text_scores": lambda: ScoreTable(spark, table_path(data_dir, "text_scores")),
    }
    for name, get_table in table_factories.items():
        if Folder(spark, table_path(data_dir, name)).matching("*"):
            get_table().compact(with_loose_files=True)
            superseded += [(name, path) for path in get_table().superseded()]
    if namespace:
        catalog_store = PostStore(spark, data_dir, namespace=namespace)
        for table in (catalog_store.raw, catalog_store.labelled):
            table.compact()
            superseded += [(table.name, path) for path in table.superseded()]
    return spark.createDataFrame(superseded, "table_name STRING, superseded STRING")


def _score_cache_path(data_dir: str, model_folder: str | None) -> str | None:
    """Return a cache path only for a `model_folder`; stored models score faster than a lookup."""
    return model_folder and table_path(data_dir, "text_scores")


def _build_search_service(
    spark: SparkSession,
    endpoint: str | None,
    token_file: str | None,
    answers: str | None,
    politeness: CrawlPolicy,
) -> SearchService:
    if answers:
        return RecordedSearch(read_table(spark, answers, "search_answers"))
    if not (endpoint and token_file):
        raise ValueError(
            "Give the service's endpoint and a token file, or a folder of answers"
        )
    transport = HttpTransport(
        {"Authorization": f"Bearer {Path(token_file).read_text().strip()}"}
    )
    return LiveSearchService(transport, politeness, endpoint)


def _build_page_sources(
    spark: SparkSession,
    answers: str | None,
    rates: Sequence[float],
    tasks: int = CrawlPolicy.n_tasks,
    retries: int = _RETRIES,
) -> list[PageSource]:
    if answers:
        return [RecordedPageSource(read_table(spark, answers, "web_answers"))] * len(
            rates
        )
    backoff_tracker = HostBackoffTracker()
    policies = [CrawlPolicy(rate, tasks, retries=retries) for rate in rates]
    return [
        LivePageSource(politeness=policy, pauses=backoff_tracker) for policy in policies
    ]


def _hash_arguments(arguments: list[tuple]) -> str:
    return hashlib.sha256(repr(arguments).encode()).hexdigest()[:16]
