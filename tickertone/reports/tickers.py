"""Per-company sentiment, based on cashtags in posts and ticker symbols in articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    posexplode,
    when,
)

from tickertone.functions.scores import net_tone, polarity_counts
from tickertone.functions.text import cashtags, extract_article_tickers
from tickertone.functions.times import utc_day
from tickertone.models.base import SentimentModel
from tickertone.operators.columns import explode_offsets
from tickertone.operators.joins import with_group_totals
from tickertone.posts.stored import get_latest_labelled_posts
from tickertone.reports.press import score_article_tones


def _explode_tickers(labelled: DataFrame) -> DataFrame:
    """Return one row per post and distinct ticker; `place` is the ticker's zero-based position."""
    posts = get_latest_labelled_posts(
        labelled.withColumn("tickers", cashtags(col("tweet")))
    )
    day = utc_day(col("created_at")).alias("day")
    return posts.select(
        day, "username", "tone", posexplode("tickers").alias("place", "ticker")
    )


def aggregate_daily_by_cashtag(labelled: DataFrame) -> DataFrame:
    """Compute each ticker's daily tone and its `share` of that day's posts with any cashtag."""
    count_cols = ["n_posts", "n_negative", "n_positive"]
    by_ticker = (
        _explode_tickers(labelled)
        .groupBy("day", "ticker", "username")
        .agg(
            count("*").alias("n_posts"),
            *polarity_counts("negative", "positive"),
            count_if(col("place") == 0).alias("n_leading"),
        )
        .groupBy("day", "ticker")
        .agg(
            *[F.sum(name).alias(name) for name in [*count_cols, "n_leading"]],
            count("username").alias("n_authors"),
        )
    )
    return with_group_totals(by_ticker, ["day"], n_tagged=F.sum("n_leading")).select(
        "day",
        "ticker",
        *count_cols,
        "n_authors",
        net_tone(col("n_posts")).alias("net"),
        (col("n_posts") / col("n_tagged")).alias("share"),
    )


def compute_news_reaction(
    labelled: DataFrame, corpus: DataFrame, model: SentimentModel, window_days: int = 3
) -> DataFrame:
    """Compute post tone for each ticker before and after each day it is mentioned in the news.

    The "after" window includes the day of the mention.
    """
    articles = score_article_tones(
        corpus.withColumn("tickers", extract_article_tickers(col("news"))), model
    )
    daily_news = (
        articles.select(explode("tickers").alias("ticker"), "dt", "tone")
        .groupBy("ticker", "dt")
        .agg(count("*").alias("n_articles"), avg("tone").alias("news_net"))
    )
    daily_posts = (
        _explode_tickers(labelled)
        .groupBy("ticker", "day")
        .agg(count("*").alias("n_posts"), F.sum("tone").alias("tone"))
    )

    def build_window_aggs(suffix: str, in_window: Column) -> list[Column]:
        n_posts, tone = (
            F.sum(when(in_window, col(name))) for name in ("n_posts", "tone")
        )
        return [n_posts.alias(f"n_{suffix}"), (tone / n_posts).alias(f"net_{suffix}")]

    is_before_news = col("offset") > 0
    window_stats = (
        explode_offsets(daily_posts, 1 - window_days, window_days)
        .groupBy("ticker", date_add("day", "offset").alias("dt"))
        .agg(
            *build_window_aggs("before", is_before_news),
            *build_window_aggs("after", ~is_before_news),
        )
    )
    return daily_news.join(window_stats, ["ticker", "dt"], "left").fillna(
        0, ["n_before", "n_after"]
    )
