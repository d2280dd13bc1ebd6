"""Author profiles built from the labelled posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    max_by,
    min_by,
    when,
)

from tickertone.functions.scores import tone_to_polarity
from tickertone.operators.sequences import with_chunk_runs
from tickertone.posts.stored import get_latest_labelled_posts
from tickertone.reports.trends import total_likes


def build_author_profiles(labelled: DataFrame) -> DataFrame:
    """Compute each author's activity, net tone, stance reversals and longest polarity streak.

    The data is skewed: one account may have written a third of all posts. Each author's history
    is therefore aggregated to one row per chunk, and those rows are then merged in order.
    """
    posts = get_latest_labelled_posts(labelled).filter(col("username").isNotNull())
    author_window = Window.partitionBy("username").orderBy("chunk")

    # A chunk's last streak either starts in that chunk or carries over from the previous one.
    continues_streak = col("first_tone").eqNullSafe(
        lag("last_tone").over(author_window)
    )
    running_count = F.sum("n_posts").over(author_window)
    starts_in_chunk = ~col("goes_on") | (col("last_streak") < col("n_posts"))
    streak_offset = when(starts_in_chunk, col("posts_so_far") - col("last_streak"))
    preceding = author_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_length = (
        col("posts_so_far") - col("n_posts") - F.max(streak_offset).over(preceding)
    )
    previous_stance = last("last_view", ignorenulls=True).over(preceding)
    return (
        _summarize_chunks(posts)
        .withColumns({"goes_on": continues_streak, "posts_so_far": running_count})
        .withColumns(
            {
                "joined_streak": when(
                    col("goes_on"), carried_length + col("first_streak")
                ),
                "turns_at_start": col("first_view") != previous_stance,
            }
        )
        .groupBy("username")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("total_likes").alias("total_likes"),
            (F.sum("total_tone") / F.sum("n_posts")).alias("net"),
            tone_to_polarity(max_by("last_tone", "chunk")).alias("last_polarity"),
            (F.sum("n_turns") + count_if("turns_at_start")).alias("n_turns"),
            F.max(greatest("longest_streak", "joined_streak")).alias("longest_streak"),
        )
    )


def _summarize_chunks(posts: DataFrame) -> DataFrame:
    """Aggregate each chunk of an author's posts, keeping the boundary values needed to merge it.

    A stance (`first_view`, `last_view`) is a non-neutral tone.
    """
    streaks = (
        with_chunk_runs(posts, ["username"], ["created_at", "tweet_id"], ["tone"])
        .groupBy("username", "chunk", "piece", "tone")
        .agg(
            count("*").alias("n_posts"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            total_likes(),
        )
    )
    stance = when(col("tone") != 0, col("tone"))
    stance_streak_id = when(col("tone") != 0, col("piece"))
    chunk_window = Window.partitionBy("username", "chunk").orderBy("piece")
    preceding = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        streaks.withColumn(
            "turns", stance != last(stance, ignorenulls=True).over(preceding)
        )
        .groupBy("username", "chunk")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("total_likes").alias("total_likes"),
            F.sum(col("tone") * col("n_posts")).alias("total_tone"),
            count_if("turns").alias("n_turns"),
            F.max("n_posts").alias("longest_streak"),
            min_by("n_posts", "piece").alias("first_streak"),
            max_by("n_posts", "piece").alias("last_streak"),
            min_by("tone", "piece").alias("first_tone"),
            max_by("tone", "piece").alias("last_tone"),
            min_by("tone", stance_streak_id).alias("first_view"),
            max_by("tone", stance_streak_id).alias("last_view"),
        )
    )
