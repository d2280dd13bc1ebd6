"""Streaming sessionization of posts by author.

Spark's session windows require a watermark, which would drop late posts, and shuffle all of an
author's posts to one task. Instead, each batch pre-aggregates its new posts into one interval per
author and time bucket, where the bucket size equals the session gap. Those intervals are then
merged with nearby stored sessions, so an author has at most two rows per bucket regardless of
post volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from tickertone.functions.times import period_number
from tickertone.sources.tables import DELETED, UPDATED, KeyedTable
from tickertone.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    StreamingTable,
    Trigger,
    deduplicate_stream,
    start_merge_stream,
)
from tickertone.workspace import checkpoint_with_metrics

_SESSIONS_SCHEMA = (
    "username STRING, first_at TIMESTAMP, last_at TIMESTAMP, n_posts BIGINT"
)


def start_author_sessions(
    raw_df: DataFrame,
    path: str,
    gap_seconds: int = 1_800,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Maintain sessions per author, splitting where consecutive posts are over `gap_seconds` apart."""
    table = KeyedTable(
        raw_df.sparkSession, path, _SESSIONS_SCHEMA, ["username", "first_at"]
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        buckets_df, metrics = checkpoint_with_metrics(
            _bucket_posts_by_time(batch_df, gap_seconds),
            reach=unix_seconds(F.min("first_at")) - gap_seconds,
        )
        recent_df = table.read().filter(
            col("last_at") >= timestamp_seconds(lit(metrics["reach"]))
        )
        candidates_df = _find_merge_candidates(recent_df, buckets_df, gap_seconds)
        merged_df = _merge_intervals(buckets_df.unionByName(candidates_df), gap_seconds)
        # A stored session's key is stale if the session now starts earlier or was merged into another.
        stale_df = candidates_df.join(merged_df, table.keys, "left_anti")
        return merged_df.withColumn("action", lit(UPDATED)).unionByName(
            stale_df.withColumn("action", lit(DELETED))
        )

    new_posts_df = deduplicate_stream(raw_df, ["username", "tweet_id", "created_at"])
    return start_merge_stream(new_posts_df, table, compute_changes, trigger)


def _is_within_gap(
    later: Column | str, earlier: Column | str, gap_seconds: int
) -> Column:
    return unix_micros(later) - unix_micros(earlier) <= gap_seconds * 1_000_000


def _bucket_posts_by_time(posts_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate posts into one interval per author and time bucket.

    An author's posts in one bucket are less than `gap_seconds` apart, so they always share a session.
    """
    bucket = period_number(col("created_at"), gap_seconds).alias("slot")
    return (
        posts_df.groupBy("username", bucket)
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("n_posts"),
        )
        .drop("slot")
    )


def _find_merge_candidates(
    sessions_df: DataFrame, buckets_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions within `gap_seconds` of the time span of their author's new posts."""
    spans_df = buckets_df.groupBy("username").agg(
        F.min("first_at").alias("span_start"), F.max("last_at").alias("span_end")
    )
    return (
        sessions_df.join(spans_df, "username")
        .filter(_is_within_gap("span_start", "last_at", gap_seconds))
        .filter(_is_within_gap("first_at", "span_end", gap_seconds))
        .select(*sessions_df.columns)
    )


def _merge_intervals(intervals_df: DataFrame, gap_seconds: int) -> DataFrame:
    author_window = Window.partitionBy("username").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~_is_within_gap(
        "first_at", max_previous_end, gap_seconds
    ).eqNullSafe(True)
    return (
        intervals_df.withColumn("starts", is_session_start)
        .withColumn("session_no", count_if("starts").over(author_window))
        .groupBy("username", "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_posts").alias("n_posts"),
        )
        .drop("session_no")
    )
