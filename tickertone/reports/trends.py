"""Sentiment time series for labelled posts.

Every report takes the labelled table and deduplicates it to the latest stored row per post.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from tickertone.functions.engagement import EngagementTiers
from tickertone.functions.scores import (
    POLARITIES,
    net_tone,
    polarity_counts,
    zero_if_negligible,
)
from tickertone.functions.times import (
    HOUR_SECONDS,
    period_number,
    period_start,
    utc_day,
    utc_week,
)
from tickertone.operators.columns import value_at_offset, explode_offsets
from tickertone.operators.joins import filter_by_ids
from tickertone.operators.numbering import top_per_key
from tickertone.posts.stored import get_latest_labelled_posts
from tickertone.workspace import checkpoint

WEEK_DAYS = 7
WEEK_HOURS = 168


def total_likes() -> Column:
    """Return the `total_likes` aggregate, treating null counts as 0."""
    return F.sum(coalesce("like_cnt", lit(0))).alias("total_likes")


def count_daily_polarities(labelled: DataFrame) -> DataFrame:
    """Count posts by polarity and compute their `net` tone for each day that has posts."""
    return (
        get_latest_labelled_posts(labelled)
        .groupBy(utc_day(col("created_at")).alias("day"))
        .agg(count("*").alias("n_posts"), *polarity_counts(*POLARITIES))
        .withColumn("net", net_tone(col("n_posts")))
    )


def compute_daily_index(labelled: DataFrame) -> DataFrame:
    """Compute each calendar day's net tone, day-over-day change and trailing seven-day net tone."""
    daily_counts = checkpoint(count_daily_polarities(labelled))
    count_cols = ["n_posts", *[f"n_{polarity}" for polarity in POLARITIES]]
    net_count = col("n_positive") - col("n_negative")
    trend = (
        explode_offsets(daily_counts, 0, WEEK_DAYS - 1)
        .groupBy(date_add("day", "offset").alias("day"))
        .agg(
            *[value_at_offset(name, 0).alias(name) for name in [*count_cols, "net"]],
            (value_at_offset("net", 0) - value_at_offset("net", 1)).alias("net_change"),
            (F.sum(net_count) / F.sum("n_posts")).alias("net_7d"),
        )
    )
    date_range = daily_counts.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    return (
        date_range.select(explode("days").alias("day"))
        .join(trend, "day", "left")
        .fillna(0, count_cols)
    )


def compute_hourly_weighted_sentiment(labelled: DataFrame) -> DataFrame:
    """Compute hourly net tone: unweighted, engagement-weighted and with equal weight per author."""
    likes, retweets = (greatest(name, lit(0)) for name in ("like_cnt", "retweet_cnt"))
    weight = likes.cast("bigint") + retweets + 1
    hour = period_start(col("created_at"), HOUR_SECONDS).alias("hour_start")
    author_totals = (
        get_latest_labelled_posts(labelled)
        .groupBy(hour, "username")
        .agg(
            count("*").alias("n"),
            F.sum("tone").alias("tone"),
            F.sum(weight).alias("weight"),
            F.sum(weight * col("tone")).alias("weighted_tone"),
        )
    )
    author_mean_tone = when(col("username").isNotNull(), col("tone") / col("n"))
    return author_totals.groupBy("hour_start").agg(
        F.sum("n").alias("n_posts"),
        F.sum("weight").alias("total_weight"),
        zero_if_negligible(F.sum("tone") / F.sum("n")).alias("net"),
        zero_if_negligible(F.sum("weighted_tone") / F.sum("weight")).alias(
            "weighted_net"
        ),
        zero_if_negligible(avg(author_mean_tone)).alias("author_net"),
    )


def aggregate_by_week_and_tier(
    labelled: DataFrame, tiers: EngagementTiers = EngagementTiers()
) -> DataFrame:
    """Aggregate tone by week and engagement tier (`other` if none), with subtotals under `all`."""
    week = utc_week(col("created_at")).alias("week")
    tier = coalesce(tiers.tier(), lit("other")).alias("tier")
    by_week_and_tier = (
        get_latest_labelled_posts(labelled)
        .groupBy(week, tier)
        .agg(
            count("*").alias("n_posts"),
            *polarity_counts("negative", "positive"),
            total_likes(),
        )
    )
    count_cols = ["n_posts", "n_negative", "n_positive"]
    totals = by_week_and_tier.cube("week", "tier").agg(
        *[F.sum(name).alias(name) for name in [*count_cols, "total_likes"]]
    )
    return totals.select(
        coalesce(col("week").cast("string"), lit("all")).alias("week"),
        coalesce("tier", lit("all")).alias("tier"),
        *count_cols,
        net_tone(col("n_posts")).alias("net"),
        "total_likes",
    )


def get_most_liked_by_day(labelled: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most-liked posts per day and polarity.

    Posts are ranked without their text, which is then joined back for the top posts only.
    """
    day = utc_day(col("created_at")).alias("day")
    posts = get_latest_labelled_posts(labelled).select(
        day, "polarity", "id", "tweet_id", "like_cnt"
    )
    order_by = [desc_nulls_last("like_cnt"), "tweet_id"]
    top_posts = checkpoint(
        top_per_key(posts, ["day", "polarity"], order_by, n, "like_rank")
    )
    texts = filter_by_ids(labelled.select("id", "username", "tweet"), top_posts, "id")
    return top_posts.join(texts, "id").select(
        "day", "polarity", "like_rank", "tweet_id", "username", "like_cnt", "tweet"
    )


def detect_negative_spikes(
    labelled: DataFrame, factor: int = 5, min_posts: int = 3
) -> DataFrame:
    """Find hours whose negative post count exceeds `factor` times the previous week's hourly mean.

    Hours with less than a full week of history are skipped.
    """
    likes = col("like_cnt").cast("bigint")
    sort_key = when(col("tone") < 0, struct(likes.isNull(), -likes, "tweet_id"))
    hourly_counts = checkpoint(
        get_latest_labelled_posts(labelled)
        .groupBy(period_number(col("created_at"), HOUR_SECONDS).alias("hour"))
        .agg(
            count("*").alias("n_posts"),
            *polarity_counts("negative"),
            min_by("tweet_id", sort_key).alias("top_tweet_id"),
        )
    )
    n_prior_negative = when(col("offset") > 0, col("n_negative")).otherwise(0)
    n_negative = col("n_negative")
    return (
        explode_offsets(hourly_counts, 0, WEEK_HOURS)
        .groupBy((col("hour") + col("offset")).alias("hour"))
        .agg(
            *[
                value_at_offset(name, 0).alias(name)
                for name in ("n_posts", "n_negative", "top_tweet_id")
            ],
            F.sum(n_prior_negative).alias("n_before"),
        )
        .filter(col("hour") >= hourly_counts.agg(F.min("hour") + WEEK_HOURS).scalar())
        .filter(
            (n_negative >= min_posts)
            & (n_negative * WEEK_HOURS > factor * col("n_before"))
        )
        .select(
            timestamp_seconds(col("hour") * HOUR_SECONDS).alias("hour_start"),
            "n_posts",
            "n_negative",
            (col("n_before") / WEEK_HOURS).alias("baseline"),
            "top_tweet_id",
        )
    )
