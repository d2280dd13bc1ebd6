"""Reports on news sentiment and how it compares with post sentiment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_add,
    explode,
    regexp_extract,
    signum,
    stddev_pop,
    trunc,
    try_divide,
    when,
)

from tickertone.functions import scores
from tickertone.functions.text import extract_urls
from tickertone.models.base import SentimentModel
from tickertone.news.articles import get_latest_articles
from tickertone.operators.columns import explode_offsets
from tickertone.operators.dedupe import last_per_key
from tickertone.operators.joins import prefilter_by_keys
from tickertone.posts.stored import get_latest_labelled_posts
from tickertone.reports.trends import count_daily_polarities, total_likes
from tickertone.workspace import checkpoint_with_metrics


def score_article_tones(corpus: DataFrame, model: SentimentModel) -> DataFrame:
    """Return each article's latest row if it has a body, with the body's predicted `tone`.

    Duplicates are rare, so articles are scored before deduplication to avoid shuffling text.
    """
    return get_latest_articles(model.with_tone(corpus, "news")).filter(
        col("tone").isNotNull()
    )


def extract_section(href: Column) -> Column:
    """Extract the directory after the first `/markets/` in a URL, defaulting to `other`."""
    section = regexp_extract(href, r"/markets/(?:([^/]*)/)?", 1)
    return when(section != "", section).otherwise("other")


def aggregate_monthly_by_section(corpus: DataFrame, model: SentimentModel) -> DataFrame:
    """Aggregate article label counts and mean probabilities by month and section."""
    logits = col("logits")
    probabilities = scores.probabilities(logits, model.labels)
    scored = model.with_logits(corpus, "news").withColumns(
        {
            "tone": scores.polarity_to_tone(scores.top_label(logits, model.labels)),
            "p_positive": probabilities["positive"],
            "p_negative": probabilities["negative"],
        }
    )
    return (
        get_latest_articles(scored)
        .filter(col("tone").isNotNull())
        .groupBy(
            trunc("dt", "month").alias("month"),
            extract_section(col("href")).alias("section"),
        )
        .agg(
            count("*").alias("n_articles"),
            *scores.polarity_counts(*scores.POLARITIES),
            avg("tone").alias("net"),
            avg("p_positive").alias("mean_p_positive"),
            avg("p_negative").alias("mean_p_negative"),
        )
    )


def _build_daily_series(
    labelled: DataFrame, corpus: DataFrame, model: SentimentModel
) -> tuple[DataFrame, DataFrame]:
    posts = count_daily_polarities(labelled).select(
        "day", "n_posts", col("net").alias("post_net")
    )
    news = (
        score_article_tones(corpus, model)
        .groupBy(col("dt").alias("day"))
        .agg(count("*").alias("n_articles"), avg("tone").alias("news_net"))
    )
    return posts, news


def compare_daily_posts_and_news(
    labelled: DataFrame, corpus: DataFrame, model: SentimentModel
) -> DataFrame:
    """Compare daily net tone in posts and news, flagging opposite signs as `opposed`."""
    posts, news = _build_daily_series(labelled, corpus, model)
    has_opposite_signs = signum("post_net") * signum("news_net") < 0
    daily_tones = posts.join(news, "day", "full").fillna(0, ["n_posts", "n_articles"])
    return daily_tones.withColumn("opposed", has_opposite_signs)


def compute_lagged_correlations(
    labelled: DataFrame, corpus: DataFrame, model: SentimentModel, max_lag_days: int = 7
) -> DataFrame:
    """Correlate daily post tone with news tone `lag_days` later, for each lag."""
    posts, news = _build_daily_series(labelled, corpus, model)
    posts_vary, news_varies = (
        F.min(net) < F.max(net) for net in ("post_net", "news_net")
    )
    stddev_product = stddev_pop("post_net") * stddev_pop("news_net")
    correlation = scores.zero_if_negligible(
        try_divide(covar_pop("post_net", "news_net"), stddev_product)
    )
    is_defined = (count("*") >= 3) & posts_vary & news_varies
    by_lag = (
        explode_offsets(posts, -max_lag_days, max_lag_days)
        .withColumn("day", date_add("day", "offset"))
        .join(news, "day")
        .groupBy(col("offset").alias("lag_days"))
        .agg(
            count("*").alias("n_days"),
            when(is_defined, correlation).alias("correlation"),
        )
    )
    lag_range = labelled.sparkSession.range(
        -max_lag_days, max_lag_days + 1, numPartitions=1
    )
    all_lags = lag_range.select(col("id").cast("int").alias("lag_days"))
    return all_lags.join(by_lag, "lag_days", "left").fillna(0, "n_days")


def summarize_shared_articles(
    labelled: DataFrame, corpus: DataFrame, model: SentimentModel
) -> DataFrame:
    """Return each linked article's label, with the sentiment and engagement of the linking posts."""
    posts = get_latest_labelled_posts(
        labelled.withColumn("links", extract_urls(col("tweet")))
    )
    link_stats = (
        posts.withColumn("href", explode("links"))
        .groupBy("href")
        .agg(
            count("*").alias("n_posts"),
            *scores.polarity_counts("negative", "positive"),
            total_likes(),
            F.min("created_at").alias("first_shared_at"),
        )
    )
    link_stats, metrics = checkpoint_with_metrics(link_stats, n=count("*"))
    candidate_articles = prefilter_by_keys(corpus, link_stats, "href", metrics["n"])
    scored = model.with_label(candidate_articles, "news", "news_label")
    labels = last_per_key(scored, ["href"], ["article_id"]).select("href", "news_label")
    return labels.join(link_stats, "href")
