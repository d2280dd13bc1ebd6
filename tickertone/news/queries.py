"""Named queries over the crawl requests, web pages and articles in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.models import choice
from tickertone.models.export import export_model
from tickertone.models.token_weights import news_model
from tickertone.news import articles, crawl, scoring, summaries
from tickertone.news.page_store import PageStore
from tickertone.sources.datasets import read_table
from tickertone.workspace import resolve_output_dir


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_store")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_requests")


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_corpus")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the stored pages, for auditing the crawl's link filters."""
    return crawl.page_links(_read_pages(spark, data_dir))


def collect_market_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links to markets articles on each crawled day's archive page."""
    return crawl.market_links(
        _read_requests(spark, data_dir), PageStore.existing(spark, data_dir)
    )


def crawl_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days, links, pages and articles in each crawl."""
    return crawl.stage_counts(
        _read_requests(spark, data_dir), PageStore.existing(spark, data_dir)
    )


def extract_article_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the summary and body text blocks from every stored web page."""
    return articles.explode_blocks(_read_pages(spark, data_dir))


def article_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Find articles whose text changed between fetches, with their sentiment before and after."""
    model = choice.load_cached_news_model(spark, data_dir, model_folder, scores)
    return articles.find_revisions(_read_pages(spark, data_dir), model)


def score_news(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Predict the label and class probabilities of every stored article."""
    model = choice.load_news_model(spark, data_dir, model_folder, scores)
    bodies = _read_corpus(spark, data_dir).drop("synopsis")
    return scoring.with_scores(model.balanced(bodies, "article_id"), model)


def rank_news_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Rank each article's sentiment classes by descending probability."""
    model = choice.load_cached_news_model(spark, data_dir, model_folder, scores)
    return scoring.class_ranking(_read_corpus(spark, data_dir), model)


def score_news_pretrained(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Score each full article with a pretrained transformer and rank its class probabilities.

    Each distinct text is scored once and cached in the `scores` table. If `model_folder` is not
    set, the stored model is exported and used instead of the transformer.
    """
    model_folder = model_folder or export_model(news_model(spark, data_dir))
    model = choice.load_news_model(
        spark, data_dir, model_folder, resolve_output_dir(spark, scores)
    )
    return scoring.class_ranking(
        model.balanced(_read_corpus(spark, data_dir), "article_id"), model
    )


def score_long_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article in 512-token chunks to detect sentiment changes within it."""
    return scoring.score_in_chunks(
        _read_corpus(spark, data_dir), news_model(spark, data_dir)
    )


def summarize_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a two-sentence summary of every article, including those without a synopsis."""
    return summaries.summarize(_read_corpus(spark, data_dir))
