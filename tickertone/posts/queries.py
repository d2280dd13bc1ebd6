"""Named queries over the stored and scraped posts of a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tickertone.models import choice
from tickertone.posts import mentions, scans, stored
from tickertone.sources.datasets import read_table


def _read_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_tweets")


def _read_scraped_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scraped_posts")


def mask_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask mentions and links in every stored post to prepare it for a sentiment model."""
    return stored.mask_texts(_read_raw_posts(spark, data_dir))


def engaged_labelled_posts(
    spark: SparkSession, data_dir: str, *, min_likes: int = 10
) -> DataFrame:
    """Return labelled posts with a verified author or at least `min_likes` likes, renumbered."""
    return stored.filter_engaged_posts(
        read_table(spark, data_dir, "polar_tweets"), min_likes
    )


def rescore_labelled_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Predict class probabilities for every labelled row."""
    model = choice.load_cached_post_model(spark, data_dir, model_folder, scores)
    return stored.predict_post_probabilities(
        read_table(spark, data_dir, "polar_tweets"), model
    )


def score_map(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Return each stored post's label probabilities as a JSON object, highest first."""
    model = choice.load_cached_post_model(spark, data_dir, model_folder, scores)
    return stored.predict_ranked_scores(_read_raw_posts(spark, data_dir), model)


def lookup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored original of every scraped retweet, with its author."""
    original_ids = _read_scraped_posts(spark, data_dir).select(
        col("retweet_of").alias("tweet_id")
    )
    return stored.look_up(_read_raw_posts(spark, data_dir), original_ids)


def union_post_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and scraped posts under one schema, flagging those present in both."""
    return stored.combine_sources(
        _read_raw_posts(spark, data_dir), _read_scraped_posts(spark, data_dir)
    )


def rank_posts_by_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scraped posts by like count."""
    return scans.rank_by_likes(_read_scraped_posts(spark, data_dir))


def most_liked_posts(
    spark: SparkSession, data_dir: str, *, size: int = 100, skip: int = 0
) -> DataFrame:
    """Return one page of the most-liked scraped posts, by default the top 100."""
    return scans.paginate_by_likes(_read_scraped_posts(spark, data_dir), size, skip)


def select_influential_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: int = scans.SelectionConfig.target,
    budget: int = scans.SelectionConfig.budget,
    most_liked_first: bool = False,
) -> DataFrame:
    """Select each scan's primary-tier posts, backfilling to `target` from the reserve tier."""
    config = scans.SelectionConfig(target, budget, most_liked_first)
    return scans.get_influential_posts(_read_scraped_posts(spark, data_dir), config)


def engagement_tier_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: int = scans.SelectionConfig.target,
    budget: int = scans.SelectionConfig.budget,
) -> DataFrame:
    """Count each scan's primary, reserve, dropped and backfill posts."""
    return scans.count_by_tier(
        _read_scraped_posts(spark, data_dir), scans.SelectionConfig(target, budget)
    )


def influential_sentiment_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    phrase: str = scans.SearchFilter.phrase,
    lang: str = scans.SearchFilter.lang,
    target: int = scans.SelectionConfig.target,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Return each scan's influential posts that match `phrase`, with their polarity."""
    return scans.build_sentiment_digest(
        _read_scraped_posts(spark, data_dir),
        choice.load_cached_post_model(spark, data_dir, model_folder, scores),
        scans.SearchFilter(phrase, lang),
        scans.SelectionConfig(target, most_liked_first=True),
    )


def mention_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the mention graph."""
    return mentions.influence(_read_raw_posts(spark, data_dir))


def mention_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by mutual mentions."""
    return mentions.find_mutual_mention_components(_read_raw_posts(spark, data_dir))
