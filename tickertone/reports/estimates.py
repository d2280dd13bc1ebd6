"""Sketch-based estimates over the raw table, for when exact aggregation is too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tickertone.functions.times import utc_day, utc_week
from tickertone.operators.columns import value_at_offset, explode_offsets
from tickertone.posts.stored import get_latest_posts
from tickertone.reports.trends import WEEK_DAYS

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_daily_reach(stored: DataFrame) -> DataFrame:
    """Estimate distinct posts and authors per day, and distinct authors over the trailing week.

    The weekly estimate merges the daily HyperLogLog sketches, so the table is read only once.
    """
    daily_sketches = (
        stored.filter(col("created_at").isNotNull())
        .groupBy(utc_day(col("created_at")).alias("day"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_estimate(hll_sketch_agg("tweet_id", _SKETCH_BITS)).alias(
                "approx_posts"
            ),
            hll_sketch_agg("username", _SKETCH_BITS).alias("authors"),
        )
        .withColumn("approx_authors", hll_sketch_estimate("authors"))
    )
    daily_aggs = [
        value_at_offset(name, 0).alias(name)
        for name in ("n_rows", "approx_posts", "approx_authors")
    ]
    return (
        explode_offsets(daily_sketches, 0, WEEK_DAYS - 1)
        .groupBy(date_add("day", "offset").alias("day"))
        .agg(
            *daily_aggs,
            hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors_7d"),
        )
        .filter(col("n_rows").isNotNull())
    )


def estimate_weekly_like_quantiles(stored: DataFrame) -> DataFrame:
    """Estimate weekly like-count quantiles for verified and unverified authors."""
    is_verified = col("verified").eqNullSafe(True).alias("is_verified")
    estimates = percentile_approx(
        "like_cnt", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_latest_posts(stored)
        .dropna(subset=["created_at", "like_cnt"])
        .groupBy(utc_week(col("created_at")).alias("week"), is_verified)
        .agg(
            count("*").alias("n_posts"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
            F.max("like_cnt").alias("max_likes"),
        )
    )
