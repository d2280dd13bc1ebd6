"""Entry points for the two workflows: searching and labelling posts, and crawling a news corpus.

Each workflow stores all its tables in one folder, which may start empty. Runs are idempotent by
name: rerunning with the same name resumes the remaining steps and skips the completed ones.
"""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tickertone import schemas
from tickertone.models.base import SentimentModel
from tickertone.news.page_store import PageStore
from tickertone.operators.numbering import number_rows
from tickertone.plans import collect
from tickertone.plans.corpus import WrittenCorpus, build_corpus
from tickertone.plans.daily import DailyRun, run_day
from tickertone.plans.store import PostStore
from tickertone.search.services import SearchService
from tickertone.sources.corpus_csv import read_corpus
from tickertone.sources.datasets import table_path
from tickertone.sources.files import Folder
from tickertone.sources.tables import AppendTable
from tickertone.sources.web import PageSource

log = logging.getLogger(__name__)


def search_and_label(
    searches: DataFrame,
    service: SearchService,
    store: PostStore,
    model: SentimentModel,
    run_date: date,
    name: str,
    pages_per_commit: int = collect.PAGES_PER_COMMIT,
) -> DailyRun:
    """Record one UTC date's searches, ingest their result pages, then store and label the posts.

    `searches` has columns (run_at, query_text, all_results) and an optional `run_id`. Each search
    covers the 24 hours before its `run_at`. Failed searches are quarantined; the rest continue.
    """
    runs = _append_batch(searches, store.folder, "search_runs", "run_id", name)
    response_table = collect.response_table(store.spark, store.folder)
    responses = collect.land_responses(
        runs, response_table, service, name, pages_per_commit
    )
    run = replace(
        run_day(runs, responses, store, model, run_date, name),
        n_pages=responses.count(),
    )
    log.info("The searches of %s have retrieved %d pages", name, run.n_pages)
    return run


def crawl_corpus(
    crawls: DataFrame,
    archive_source: PageSource,
    article_source: PageSource,
    folder: str,
    name: str,
    pages_per_commit: int = collect.PAGES_PER_COMMIT,
) -> WrittenCorpus:
    """Record crawl requests, ingest their pages, and write a CSV corpus to `<folder>/corpus/<name>`.

    `crawls` has columns (site, start_date, end_date, requested_at) and an optional `crawl_id`. A
    completed corpus is never overwritten; it is returned unchanged, with empty counts.
    """
    spark, counts = crawls.sparkSession, {}
    requests = _append_batch(crawls, folder, "crawl_requests", "crawl_id", name)
    corpora = Folder(spark, f"{folder}/corpus")
    if not corpora.has(name):
        pages = PageStore(spark, folder)
        collect.crawl_sites(
            requests, pages, archive_source, article_source, pages_per_commit
        )
        corpora.publish(
            name, lambda path: counts.update(build_corpus(requests, pages, path).counts)
        )
    return WrittenCorpus(read_corpus(spark, corpora.child(name)), counts)


def _append_batch(
    df: DataFrame, folder: str, table_name: str, id_col: str, batch: str
) -> DataFrame:
    """Append `df` as one batch and return it, continuing the table's ids if `id_col` is missing."""
    path = table_path(folder, table_name)
    schema = schemas.TABLES[table_name]
    table = AppendTable(df.sparkSession, path, schema, serial=id_col)
    if id_col not in df.columns and not table.has_batch(batch):
        df = number_rows(df, df.columns, id_col, table.largest_id() + 1)
    return table.append(df, batch)
