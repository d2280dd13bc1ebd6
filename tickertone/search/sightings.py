"""Analyze snapshots of the same post across multiple search runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    max_by,
    min_by,
    posexplode,
    unix_micros,
    when,
)

from tickertone.functions.numbers import parse_count, parse_id
from tickertone.functions.scores import net_tone, polarity_counts
from tickertone.functions.times import HOUR_SECONDS
from tickertone.models.base import SentimentModel
from tickertone.operators.dedupe import first_per_key, last_per_key
from tickertone.search.pages import decode_pages
from tickertone.search.posts import POST_POSITION_KEY, extract_page_posts, explode_posts

# A page ingested twice yields identical post snapshots, which every function here already
# deduplicates, so page-level deduplication is skipped to avoid a shuffle.


def get_latest_post_snapshots(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched snapshot of each post."""
    pages = decode_pages(responses, author_fields=[])
    posts = extract_page_posts(pages, signed_ids=True).drop("auth_id", "lang")
    return last_per_key(
        posts.dropna(subset="tweet_id"),
        ["tweet_id"],
        ["fetched_at", *POST_POSITION_KEY],
    )


def compute_like_growth(responses: DataFrame) -> DataFrame:
    """Compute likes gained per hour from first to last snapshot for posts with multiple fetch times."""
    snapshots = explode_posts(
        decode_pages(responses, ["id", "public_metrics"], [])
    ).select(
        parse_id(col("post.id"), signed=True).alias("tweet_id"),
        "fetched_at",
        parse_count(col("post.public_metrics.like_count")).alias("likes"),
    )
    likes_by_fetch_time = snapshots.groupBy("tweet_id", "fetched_at").agg(
        F.max("likes").alias("likes")
    )
    elapsed_micros = unix_micros("last_seen_at") - unix_micros("first_seen_at")
    likes_gained = col("last_likes").cast("bigint") - col("first_likes")
    return (
        likes_by_fetch_time.dropna()
        .groupBy("tweet_id")
        .agg(
            count("*").alias("n_sightings"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            min_by("likes", "fetched_at").alias("first_likes"),
            max_by("likes", "fetched_at").alias("last_likes"),
        )
        .filter(col("n_sightings") >= 2)
        .withColumn(
            "likes_per_hour", likes_gained / (elapsed_micros / (HOUR_SECONDS * 1e6))
        )
    )


def aggregate_sentiment_by_topic(
    responses: DataFrame, model: SentimentModel
) -> DataFrame:
    """Aggregate sentiment by topic, using the annotations on each post's first snapshot."""
    entities = col("post.context_annotations.entity")
    pages = decode_pages(responses, ["id", "text", "context_annotations"], [])
    snapshots = explode_posts(pages).select(
        col("post.id").alias("id"),
        *POST_POSITION_KEY,
        entities.alias("entities"),
        when(array_size(entities) > 0, col("post.text")).alias("text"),
    )
    posts = first_per_key(
        snapshots.dropna(subset="id"), ["id"], POST_POSITION_KEY
    ).dropna(subset="text")

    # Any annotation can supply the topic name, but only the first per post and topic counts for tone.
    is_first_occurrence = (
        array_position("entities.id", col("entity.id")) == col("place") + 1
    )
    annotations = (
        model.with_tone(posts, "text")
        .select("entities", "tone", posexplode("entities").alias("place", "entity"))
        .select("entity.*", when(is_first_occurrence, col("tone")).alias("tone"))
    )
    return (
        annotations.dropna(subset="id")
        .groupBy(col("id").alias("entity_id"))
        .agg(
            F.min("name").alias("entity_name"),
            count("tone").alias("n_posts"),
            *polarity_counts("negative", "positive"),
        )
        .withColumn("net", net_tone(col("n_posts")))
    )
