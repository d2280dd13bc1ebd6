"""Named queries over the search runs and responses in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickertone.models import choice
from tickertone.search import authors, cursors, posts, runs, sightings
from tickertone.search.pages import DecodedPages, decode_pages, deduplicate_pages
from tickertone.sources.datasets import read_table


def _read_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_responses")


def _read_search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_runs")


def _read_author_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_pages(
        decode_pages(_read_search_responses(spark, data_dir), post_fields=[])
    )


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts from successful search pages as typed rows, with their positions."""
    pages = decode_pages(_read_search_responses(spark, data_dir), author_fields=[])
    return posts.extract_page_posts(
        deduplicate_pages(pages.filter(col("failure").isNull()))
    )


def flatten_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all author records from successful search pages, with their positions."""
    return authors.explode_authors(_read_author_pages(spark, data_dir))


def first_seen_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each author in each run."""
    return authors.get_first_seen_authors(_read_author_pages(spark, data_dir))


def author_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's username and verification history, with validity periods."""
    return authors.build_author_history(_read_author_pages(spark, data_dir))


def engaged_search_posts(
    spark: SparkSession, data_dir: str, *, min_likes: int = 20
) -> DataFrame:
    """Return posts with a verified author or at least `min_likes` likes from error-free runs."""
    pages = DecodedPages.of(_read_search_responses(spark, data_dir))
    page_posts = posts.extract_page_posts(pages.of_faultless_runs())
    return posts.join_engaged_posts_to_run_authors(page_posts, pages.rows, min_likes)


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collected post fields that are missing or invalid for the raw table."""
    return posts.validate_post_fields(
        DecodedPages.of(_read_search_responses(spark, data_dir)).rows
    )


def search_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time window and URL of each run's initial and follow-up requests."""
    return runs.list_request_urls(
        _read_search_runs(spark, data_dir), _read_search_responses(spark, data_dir)
    )


def search_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages, posts and authors retrieved by each run."""
    return runs.count_retrieved_by_run(
        _read_search_runs(spark, data_dir), _read_search_responses(spark, data_dir)
    )


def resume_search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete runs with the page number and cursor to resume from."""
    return runs.find_resume_points(
        _read_search_runs(spark, data_dir), _read_search_responses(spark, data_dir)
    )


def follow_search_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested page's hop count along its run's cursor chain, or null if unreachable."""
    return cursors.compute_cursor_hops(_read_search_responses(spark, data_dir))


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's like growth rate across the runs that returned it."""
    return sightings.compute_like_growth(_read_search_responses(spark, data_dir))


def annotation_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Aggregate post sentiment by the search service's topic annotations."""
    model = choice.load_cached_post_model(spark, data_dir, model_folder, scores)
    return sightings.aggregate_sentiment_by_topic(
        _read_search_responses(spark, data_dir), model
    )
