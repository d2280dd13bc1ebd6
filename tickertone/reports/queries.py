"""Named reports over a data directory.

Reports that score text accept a pretrained `model_folder` to override the stored model, and a
`scores` cache table that is shared with other reports and with the labelling jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from tickertone.models import choice
from tickertone.reports import audits, authors, estimates, press, terms, tickers, trends
from tickertone.sources.datasets import read_table


def _read_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_tweets")


def _read_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "polar_tweets")


def _read_news_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_corpus")


def daily_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily market sentiment index with its daily change and rolling seven-day value."""
    return trends.compute_daily_index(_read_labelled_posts(spark, data_dir))


def hourly_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sentiment: unweighted, engagement-weighted and with equal weight per author."""
    return trends.compute_hourly_weighted_sentiment(
        _read_labelled_posts(spark, data_dir)
    )


def sentiment_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sentiment by engagement tier, with subtotals."""
    return trends.aggregate_by_week_and_tier(_read_labelled_posts(spark, data_dir))


def top_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-liked posts per day and polarity."""
    return trends.get_most_liked_by_day(_read_labelled_posts(spark, data_dir))


def negative_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which negative posts spike above the previous week's baseline."""
    return trends.detect_negative_spikes(_read_labelled_posts(spark, data_dir))


def author_sentiment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's activity, sentiment and number of sentiment reversals."""
    return authors.build_author_profiles(_read_labelled_posts(spark, data_dir))


def cashtag_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sentiment and share of tagged posts for each ticker mentioned in posts."""
    return tickers.aggregate_daily_by_cashtag(_read_labelled_posts(spark, data_dir))


def ticker_news_reaction(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Return post sentiment for each ticker just before and after it is mentioned in the news."""
    model = choice.load_cached_news_model(spark, data_dir, model_folder, scores)
    return tickers.compute_news_reaction(
        _read_labelled_posts(spark, data_dir), _read_news_corpus(spark, data_dir), model
    )


def news_sentiment_by_section(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Return monthly news sentiment for each markets section."""
    model = choice.load_cached_news_model(spark, data_dir, model_folder, scores)
    return press.aggregate_monthly_by_section(_read_news_corpus(spark, data_dir), model)


def posts_versus_news_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Compare daily post sentiment with daily news sentiment."""
    model = choice.load_cached_news_model(spark, data_dir, model_folder, scores)
    return press.compare_daily_posts_and_news(
        _read_labelled_posts(spark, data_dir), _read_news_corpus(spark, data_dir), model
    )


def sentiment_lead_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Correlate post and news sentiment at lags of up to a week to show which one leads."""
    model = choice.load_cached_news_model(spark, data_dir, model_folder, scores)
    return press.compute_lagged_correlations(
        _read_labelled_posts(spark, data_dir), _read_news_corpus(spark, data_dir), model
    )


def shared_article_reactions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Compare the sentiment of each shared article with that of the posts linking to it."""
    model = choice.load_cached_news_model(spark, data_dir, model_folder, scores)
    return press.summarize_shared_articles(
        _read_labelled_posts(spark, data_dir), _read_news_corpus(spark, data_dir), model
    )


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that best distinguish each polarity from the other two."""
    return terms.find_distinctive_terms(_read_labelled_posts(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms in each year's market news."""
    return terms.find_frequent_terms_by_year(read_table(spark, data_dir, "news_corpus"))


def label_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and labelled tables by day, reporting duplicates, gaps and conflicts."""
    return audits.compute_label_coverage(
        _read_raw_posts(spark, data_dir), _read_labelled_posts(spark, data_dir)
    )


def stored_label_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Compare the current model's labels with the stored labels."""
    model = choice.load_cached_post_model(spark, data_dir, model_folder, scores)
    return audits.compare_stored_and_model_labels(
        _read_labelled_posts(spark, data_dir), model
    )


def synopsis_body_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Measure how often an article's synopsis and body receive the same label."""
    model = choice.load_cached_news_model(spark, data_dir, model_folder, scores)
    return audits.compare_synopsis_and_body_labels(
        _read_news_corpus(spark, data_dir), model
    )


def evaluate_news_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
) -> DataFrame:
    """Compute the news model's precision and recall against human-annotated labels."""
    model = choice.load_cached_news_model(spark, data_dir, model_folder, scores)
    true_labels = read_table(spark, data_dir, "news_labels")
    return audits.compute_classification_metrics(
        _read_news_corpus(spark, data_dir), true_labels, model
    )


def approx_daily_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posts and authors per day, and distinct authors over the trailing week."""
    return estimates.estimate_daily_reach(_read_raw_posts(spark, data_dir))


def approx_like_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly like count quantiles, for tuning the engagement thresholds."""
    return estimates.estimate_weekly_like_quantiles(_read_raw_posts(spark, data_dir))
