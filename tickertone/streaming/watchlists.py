"""Incrementally maintained watchlists of posts.

Each watchlist is a streaming aggregation keyed by post. A micro-batch upserts the rows of the
affected posts and deletes those that no longer qualify.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, when

from tickertone.functions.engagement import EngagementTiers
from tickertone.functions.scores import POLARITIES
from tickertone.sources.tables import DELETED, UPDATED, KeyedTable
from tickertone.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    StreamingTable,
    Trigger,
    start_merge_stream,
)


def start_influential_posts(
    raw_df: DataFrame,
    path: str,
    tiers: EngagementTiers = EngagementTiers(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Maintain a table of posts whose latest raw row qualifies for an engagement tier."""
    schema = """
        tweet_id BIGINT, tier STRING, like_cnt INT, username STRING, first_qualified_id BIGINT,
        last_id BIGINT"""
    table = KeyedTable(raw_df.sparkSession, path, schema, ["tweet_id"])
    has_tier = col("tier").isNotNull()
    posts_df = (
        raw_df.filter(col("tweet_id").isNotNull())
        .withColumn("tier", tiers.tier())
        .groupBy("tweet_id")
        .agg(
            *[
                max_by(name, "id").alias(name)
                for name in ("tier", "like_cnt", "username")
            ],
            F.min(when(has_tier, col("id"))).alias("first_qualified_id"),
            F.max("id").alias("last_id"),
        )
    )
    ever_qualified_df = posts_df.filter(col("first_qualified_id").isNotNull())
    return _start_watchlist_merge(ever_qualified_df, has_tier, table, trigger)


def start_label_backlog(
    raw_df: DataFrame,
    labelled_df: DataFrame,
    path: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Maintain a table of raw posts with no valid label. A label may arrive before or after its post."""
    keys = ["tweet_id", "created_at"]
    schema = (
        "tweet_id BIGINT, created_at TIMESTAMP, first_raw_id BIGINT, n_raw_rows BIGINT"
    )
    table = KeyedTable(raw_df.sparkSession, path, schema, keys)
    labelled_keys_df = labelled_df.filter(col("polarity").isin(*POLARITIES)).select(
        *keys
    )
    posts_df = (
        raw_df.select(*keys, col("id").alias("raw_id"))
        .unionByName(labelled_keys_df, allowMissingColumns=True)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.min("raw_id").alias("first_raw_id"),
            count("raw_id").alias("n_raw_rows"),
            bool_or(col("raw_id").isNull()).alias("is_labelled"),
        )
    )
    return _start_watchlist_merge(
        posts_df.filter(col("n_raw_rows") > 0), ~col("is_labelled"), table, trigger
    )


def _start_watchlist_merge(
    posts_df: DataFrame, include_condition: Column, table: KeyedTable, trigger: Trigger
) -> StreamingTable:
    action = when(include_condition, UPDATED).otherwise(DELETED)
    return start_merge_stream(
        posts_df, table, lambda batch_df: batch_df.withColumn("action", action), trigger
    )
