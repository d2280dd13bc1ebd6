"""Collection jobs that fetch and store search responses and news site pages."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tickertone import schemas
from tickertone.news import crawl
from tickertone.news.page_store import PageStore, fetch_failure_reason
from tickertone.operators.dedupe import last_per_key
from tickertone.operators.joins import filter_by_ids, lookup_join
from tickertone.operators.numbering import number_rows
from tickertone.operators.parts import in_parts
from tickertone.search.runs import (
    build_page_requests,
    get_follow_up_requests,
    find_resume_points,
)
from tickertone.search.services import SearchService
from tickertone.sources.datasets import table_path
from tickertone.sources.tables import AppendTable, new_batch_name
from tickertone.sources.web import PageSource
from tickertone.workspace import checkpoint, checkpoint_with_metrics

# At the default rate limit, this many requests to one host take about 15 minutes.
PAGES_PER_COMMIT = 10_000

_CURSOR = ["run_id", "request_token"]


def response_table(
    spark: SparkSession, folder: str, base: str | None = None
) -> AppendTable:
    """Return the `search_responses` landing table in `folder`."""
    path = table_path(folder, "search_responses")
    key_columns = schemas.RESPONSE_KEY
    return AppendTable(
        spark, path, schemas.SEARCH_RESPONSES, base, identity=key_columns
    )


def land_responses(
    runs: DataFrame,
    responses: AppendTable,
    service: SearchService,
    batch_prefix: str,
    pages_per_landing: int = PAGES_PER_COMMIT,
) -> DataFrame:
    """Paginate all unfinished and failed search runs in parallel and return the stored responses.

    Each run resumes from its first missing page, superseding its existing rows from that page on.
    It stops at its last cursor, at a cursor this job has already sent, or at a failed request,
    which is also stored.

    Each iteration splits `pages_per_landing` across the pending runs, follows their cursors up to
    that limit, and commits one batch. Rerunning with the same `batch_prefix` resumes after the
    last committed batch. A new prefix retries the failed runs.
    """

    def fetch_responses(pending: DataFrame, n_runs: int) -> DataFrame:
        pages_per_run = max(1, pages_per_landing // max(n_runs, 1))
        return service(build_page_requests(pending, service.endpoint, pages_per_run))

    batches = [f"{batch_prefix}-1"]
    if not responses.has_batch(batches[0]):
        pending, superseded = _get_resume_requests(
            runs, filter_by_ids(responses.read(), runs, "run_id")
        )
        pending, metrics = checkpoint_with_metrics(pending, n=count("*"))
        responses.append(
            fetch_responses(pending, metrics["n"]), batches[0], retracting=superseded
        )
    while responses.has_batch(batch := f"{batch_prefix}-{len(batches) + 1}"):
        batches.append(batch)

    sent_cursors = responses.read_batch(*batches).select(*_CURSOR)
    while True:
        last_pages = last_per_key(
            responses.read_batch(batches[-1]), ["run_id"], ["page_no"]
        )
        next_requests = get_follow_up_requests(runs, last_pages).withColumn(
            "request_token", col("token")
        )
        pending, metrics = checkpoint_with_metrics(
            next_requests.join(sent_cursors, _CURSOR, "anti"), n=count("*")
        )
        if not metrics["n"]:
            return responses.read_batch(*batches)
        batches.append(f"{batch_prefix}-{len(batches) + 1}")
        fetched = _truncate_at_repeated_cursor(
            fetch_responses(pending, metrics["n"]), sent_cursors
        )
        appended = responses.append(fetched, batches[-1])
        sent_cursors = checkpoint(
            sent_cursors.join(pending, "run_id", "left_semi").union(
                appended.select(*_CURSOR)
            )
        )


def _get_resume_requests(
    runs: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return unfinished runs with their next `page_no` and `token`, and the rows to supersede."""
    if stored.isEmpty():
        return (
            runs.withColumns({"page_no": expr("1L"), "token": expr("string(NULL)")}),
            None,
        )
    resume_points = checkpoint(find_resume_points(runs, stored).drop("n_posts_done"))
    pending = resume_points.withColumnsRenamed(
        {"next_page_no": "page_no", "resume_token": "token"}
    )
    superseded = lookup_join(stored, resume_points, ["run_id"], "inner").filter(
        "page_no >= next_page_no"
    )
    return pending.join(runs, "run_id"), superseded


def _truncate_at_repeated_cursor(
    responses: DataFrame, sent_cursors: DataFrame
) -> DataFrame:
    """Truncate each run at the first page whose cursor was already sent in an earlier batch."""
    repeated_pages = responses.join(sent_cursors, _CURSOR, "left_semi")
    cutoffs = repeated_pages.groupBy("run_id").agg(F.min("page_no").alias("cut"))
    return lookup_join(responses, cutoffs, ["run_id"]).filter(
        "cut IS NULL OR page_no < cut"
    )


def land_pages(
    urls: DataFrame,
    page_store: PageStore,
    source: PageSource,
    batch_prefix: str,
    pages_per_landing: int = PAGES_PER_COMMIT,
) -> DataFrame:
    """Fetch each row's `url`, append the results to the page store, and return them.

    Pages are committed in batches of about `pages_per_landing`, so an interruption loses only the
    current batch. Rerunning with the same URLs and `batch_prefix` skips the committed batches.
    """
    if pages_per_landing < 1:
        raise ValueError(f"A landing takes at least one page, not {pages_per_landing}")
    urls, metrics = checkpoint_with_metrics(urls.select("url"), n=count("*"))
    batches = [
        f"{batch_prefix}-{i + 1}"
        for i in range(math.ceil(metrics["n"] / pages_per_landing))
    ]
    # Hash-partition by URL so that every batch spreads its requests across all hosts.
    with in_parts(urls, "url", len(batches)) as partitions:
        for batch, batch_urls in zip(batches, partitions):
            if not page_store.has_batch(batch):
                numbered = number_rows(
                    batch_urls, ["url"], "fetch_id", page_store.largest_id() + 1
                )
                columns = {"html": col("body"), "n_fetches": lit(1)}
                page_store.append(source(numbered).withColumns(columns), batch)
    return page_store.read_batch(*batches)


def land_crawl_pages(
    requests: DataFrame,
    archive_pages: crawl.Pages,
    page_store: PageStore,
    archive_source: PageSource,
    article_source: PageSource,
    pages_per_landing: int = PAGES_PER_COMMIT,
) -> DataFrame:
    """Fetch the crawls' archive URLs and the articles linked from `archive_pages`, once each.

    Returns (kind, url, first_dt, fetch_id, status, html, error) for each URL.
    """

    def fetch_and_store(
        urls: DataFrame, source: PageSource, batch_prefix: str
    ) -> DataFrame:
        urls = checkpoint(urls)
        fetches = land_pages(urls, page_store, source, batch_prefix, pages_per_landing)
        return urls.join(fetches, "url").select(
            *urls.columns,
            "fetch_id",
            "status",
            "html",
            fetch_failure_reason().alias("error"),
        )

    article_urls = crawl.article_urls(requests, archive_pages)
    archive_fetches = fetch_and_store(
        crawl.archive_urls(requests), archive_source, "wanted-archives"
    )
    return archive_fetches.union(
        fetch_and_store(article_urls, article_source, "wanted-articles")
    )


def crawl_sites(
    requests: DataFrame,
    page_store: PageStore,
    archive_source: PageSource,
    article_source: PageSource,
    pages_per_landing: int = PAGES_PER_COMMIT,
) -> None:
    """Fetch the crawls' missing archive pages, then the articles they link to.

    Archives and articles use separate sources, each with its own rate limit. URLs whose latest
    fetch succeeded are skipped, so a second call retries failures.
    """

    def fetch_pending(urls: DataFrame, source: PageSource) -> None:
        pending_urls = crawl.filter_pending_urls(urls, page_store)
        land_pages(
            pending_urls, page_store, source, new_batch_name(), pages_per_landing
        )

    fetch_pending(crawl.archive_urls(requests), archive_source)
    fetch_pending(crawl.article_urls(requests, page_store), article_source)
