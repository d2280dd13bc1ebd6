"""Incremental news job that recrawls the archives and appends new articles to a scored corpus."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tickertone import schemas
from tickertone.functions.scores import POLARITIES
from tickertone.models.base import SentimentModel
from tickertone.news import crawl
from tickertone.news.articles import ARTICLE_KEY
from tickertone.news.page_store import PageStore, fetch_failure_reason
from tickertone.news.scoring import with_scores
from tickertone.operators.joins import lookup_join
from tickertone.plans.collect import PAGES_PER_COMMIT, land_pages
from tickertone.sources.datasets import table_path
from tickertone.sources.tables import AppendTable, new_batch_name
from tickertone.sources.web import PageSource
from tickertone.workspace import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

_INITIAL_LOAD_BATCH = "first-rows"


@dataclass(frozen=True)
class Refresh:
    """A refresh run's metrics and the full corpus, with `is_new` flagging the rows it appended.

    Request counts exclude article requests sent before an interruption, and are zero if the run
    had already completed.
    """

    rows: DataFrame
    n_requests: int
    n_failed: int
    n_appended: int


def scored_corpus(spark: SparkSession, folder: str) -> AppendTable:
    """Return the `scored_news` table in `folder`, with one scored article per date and URL."""
    return AppendTable(
        spark, table_path(folder, "scored_news"), schemas.SCORED_ARTICLES
    )


def refresh_corpus(
    requests: DataFrame,
    page_store: PageStore,
    corpus: AppendTable,
    archive_source: PageSource,
    article_source: PageSource,
    model: SentimentModel,
    run_name: str,
    pages_per_landing: int = PAGES_PER_COMMIT,
) -> Refresh:
    """Refetch all archive pages, fetch missing linked articles, then score and append new ones.

    An empty corpus is first seeded from the page store. Each URL uses its latest successful fetch,
    so a failed refetch loses no links. Rerunning with the same `run_name` resumes the run.
    """
    if not corpus.has_batch(_INITIAL_LOAD_BATCH):
        _append_new_articles(
            crawl.market_links(requests, page_store),
            page_store,
            corpus,
            model,
            _INITIAL_LOAD_BATCH,
        )

    batch = f"run-{run_name}"
    n_requests = 0
    n_failed = 0
    if not corpus.has_batch(batch):
        archive_urls = crawl.archive_urls(requests)
        archive_fetches = land_pages(
            archive_urls, page_store, archive_source, batch, pages_per_landing
        )
        successful_fetches = crawl.SuccessfulFetches(page_store)
        links = checkpoint(crawl.market_links(requests, successful_fetches))
        pending_urls = crawl.filter_pending_urls(
            crawl.linked_article_urls(links), successful_fetches
        )
        article_fetches = land_pages(
            pending_urls,
            page_store,
            article_source,
            new_batch_name(),
            pages_per_landing,
        )
        counts = archive_fetches.union(article_fetches).agg(
            count("*"), count(fetch_failure_reason())
        )
        n_requests, n_failed = counts.first()
        _append_new_articles(links, successful_fetches, corpus, model, batch)

    corpus_df = (
        corpus.read().withColumn("is_new", col("added_by") == batch).drop("added_by")
    )
    result = Refresh(corpus_df, n_requests, n_failed, corpus.read_batch(batch).count())
    message = (
        "Refresh %s sent %d requests, of which %d failed, and appended %d articles"
    )
    log.info(message, run_name, n_requests, n_failed, result.n_appended)
    return result


def _append_new_articles(
    links: DataFrame,
    pages: crawl.Pages,
    corpus: AppendTable,
    model: SentimentModel,
    batch: str,
) -> None:
    """Read, score and append only the linked articles that are not already in the corpus."""
    existing_keys = corpus.read().select(*ARTICLE_KEY)
    new_keys = lookup_join(
        links.select(*ARTICLE_KEY).distinct(), existing_keys, ARTICLE_KEY, "left_anti"
    )
    new_keys, metrics = checkpoint_with_metrics(new_keys, n=count("*"))
    new_articles = checkpoint(
        crawl.with_articles(new_keys, pages, metrics["n"]).filter("has_article")
    )
    model_input = new_articles.select(
        *ARTICLE_KEY, "synopsis", "news", col("news").alias("body")
    )
    scored = with_scores(model.balanced(model_input, *ARTICLE_KEY), model)
    null_probs = {
        f"p_{label}": lit(None) for label in POLARITIES if label not in model.labels
    }
    columns = null_probs | {"news": col("body"), "added_by": lit(batch)}
    corpus.append(scored.withColumns(columns).hint("rebalance"), batch)
