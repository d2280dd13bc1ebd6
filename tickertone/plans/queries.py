"""Named jobs that run against a data folder.

Jobs treat the data folder as read-only and write under `output`, which defaults to a new folder
in the cluster's shared folder. Rerunning a post job with the same `output` resumes it.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickertone import schemas
from tickertone.functions.times import utc_day, utc_midnight
from tickertone.models import choice
from tickertone.models.export import export_model
from tickertone.models.score_table import ScoreTable
from tickertone.models.token_weights import post_model
from tickertone.news import crawl, scoring
from tickertone.news.page_store import PageStore
from tickertone.operators.joins import lookup_join
from tickertone.plans import collect, corpus, refresh, workflows
from tickertone.plans.text_scores import score_posts_and_articles
from tickertone.posts.stored import look_up, get_lookback_start_date
from tickertone.search.pages import PAGE_KEY, deduplicate_pages
from tickertone.search.services import RecordedSearch
from tickertone.sources.corpus_csv import parse_export_files, read_export, write_corpus
from tickertone.sources.database import DatabaseTable, get_embedded_database_url
from tickertone.sources.datasets import read_responses, read_table, table_path
from tickertone.sources.frontier import NO_DELAY_POLICY
from tickertone.sources.tables import new_batch_name
from tickertone.sources.web import RecordedPageSource
from tickertone.workspace import resolve_output_dir

# Recorded responses have no network latency, so batches can be large.
_RECORDED_PAGES_PER_LANDING = 100_000_000

_REPLAYED_DATES = ()


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _load_crawl_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PageStore]:
    return read_table(spark, data_dir, "crawl_requests"), PageStore.existing(
        spark, data_dir
    )


def _recorded_sites(
    spark: SparkSession, data_dir: str, *rates: float
) -> list[RecordedPageSource]:
    recorded = read_table(spark, data_dir, "web_answers")
    return [
        RecordedPageSource(recorded, replace(NO_DELAY_POLICY, requests_per_second=rate))
        for rate in rates
    ]


def collect_search_responses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Resume unfinished and failed runs against recorded responses and return all their pages.

    `is_new` flags the pages written by this job.
    """
    runs, recorded = _read_tables(spark, data_dir, "search_runs", "search_answers")
    base_path = table_path(data_dir, "search_responses")
    responses = collect.response_table(
        spark, resolve_output_dir(spark, output), base_path
    )
    appended = collect.land_responses(
        runs,
        responses,
        RecordedSearch(recorded),
        "resumed",
        _RECORDED_PAGES_PER_LANDING,
    )
    resume_points = appended.groupBy("run_id").agg(F.min("page_no").alias("first_new"))
    pages = deduplicate_pages(
        lookup_join(responses.read(), resume_points, ["run_id"], "inner")
    )
    is_new = (col("page_no") >= col("first_new")).alias("is_new")
    return pages.select(*PAGE_KEY, "request_token", "status", "body", is_new)


def plan_archive_urls(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return one archive URL per day of each valid crawl. Rejected requests go to `output`."""
    requests = read_table(spark, data_dir, "crawl_requests")
    corpus.report_rejected(requests, resolve_output_dir(spark, output))
    return crawl.archive_days(requests).drop("site")


def resume_news_crawl(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return the archive and article URLs that still need to be fetched."""
    return corpus.write_remaining_urls(
        *_load_crawl_inputs(spark, data_dir), resolve_output_dir(spark, output)
    )


def fetch_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    archives_per_second: float = math.inf,
    articles_per_second: float = math.inf,
    output: str | None = None,
) -> DataFrame:
    """Fetch every crawl URL from recorded responses and store the results."""
    return collect.land_crawl_pages(
        *_load_crawl_inputs(spark, data_dir),
        PageStore(
            spark, resolve_output_dir(spark, output), table_path(data_dir, "page_store")
        ),
        *_recorded_sites(spark, data_dir, archives_per_second, articles_per_second),
        _RECORDED_PAGES_PER_LANDING,
    )


def crawl_news_sites(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run all crawls from scratch on recorded responses and read back the cleaned CSV corpus."""
    requests, recorded = _read_tables(spark, data_dir, "crawl_requests", "web_answers")
    page_source = RecordedPageSource(recorded)
    output_dir = resolve_output_dir(spark, output)
    return workflows.crawl_corpus(
        requests,
        page_source,
        page_source,
        output_dir,
        "all",
        _RECORDED_PAGES_PER_LANDING,
    ).rows


def refresh_scored_news(
    spark: SparkSession,
    data_dir: str,
    *,
    run_name: str = "1",
    archives_per_second: float = math.inf,
    articles_per_second: float = math.inf,
    model_folder: str | None = None,
    scores: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Recrawl the archives from recorded responses and append new articles to a scored corpus.

    `is_new` flags the rows added by the run named `run_name`.
    """
    output_dir = resolve_output_dir(spark, output)
    return refresh.refresh_corpus(
        read_table(spark, data_dir, "crawl_requests"),
        PageStore(spark, output_dir, table_path(data_dir, "page_store")),
        refresh.scored_corpus(spark, output_dir),
        *_recorded_sites(spark, data_dir, archives_per_second, articles_per_second),
        choice.load_news_model(spark, data_dir, model_folder, scores),
        run_name,
        _RECORDED_PAGES_PER_LANDING,
    ).rows


def build_news_corpus(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the cleaned CSV corpus of all crawls from the page store, and read it back."""
    return corpus.build_corpus(
        *_load_crawl_inputs(spark, data_dir), resolve_output_dir(spark, output)
    ).rows


def clean_articles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clean extracted text blocks into a synopsis and a body, and write them as CSV."""
    raw_articles = read_table(spark, data_dir, "raw_articles")
    return corpus.export_cleaned(raw_articles, resolve_output_dir(spark, output)).rows


def recompress_corpus(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the stored corpus as CSV, compress it with gzip, and read the copy back."""
    output_dir = resolve_output_dir(spark, output)
    write_corpus(read_table(spark, data_dir, "news_corpus"), f"{output_dir}/plain")
    return corpus.compress_corpus(spark, f"{output_dir}/plain", f"{output_dir}/gzip")


def shard_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str | None = None,
    min_shards: int = 8,
    output: str | None = None,
) -> DataFrame:
    """Split a CSV corpus with files of any size into evenly sized gzip shards and read them back.

    `export` is the input folder or file. If omitted, the stored corpus is exported first.
    """
    output_dir = resolve_output_dir(spark, output)
    if export is None:
        write_corpus(
            read_table(spark, data_dir, "news_corpus"), export := f"{output_dir}/plain"
        )
    return corpus.shard_corpus(spark, export, f"{output_dir}/shards", min_shards)


def read_corpus_files(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read the articles of an exported CSV corpus, quarantining malformed records in `output`.

    Reads from the `export` folder if given, otherwise from the data folder's `corpus_files` table.
    """
    if export:
        records = read_export(spark, export)
    else:
        records = parse_export_files(read_table(spark, data_dir, "corpus_files"))
    return corpus.import_records(records, resolve_output_dir(spark, output))


def score_csv_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str | None = None,
    model_folder: str | None = None,
    scores: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the label and class probabilities of every article in an exported CSV corpus."""
    articles = read_corpus_files(spark, data_dir, export=export, output=output).drop(
        "synopsis"
    )
    model = choice.load_news_model(spark, data_dir, model_folder, scores)
    return scoring.with_scores(
        model.balanced(articles, "file_name", "dt", "href"), model
    )
