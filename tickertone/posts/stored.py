"""Queries over the append-only post tables, where reruns leave multiple rows per post."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    to_json,
    when,
)

from tickertone.functions.engagement import is_engaged
from tickertone.functions.scores import (
    tone_to_polarity,
    probability_columns,
    score_map,
    polarity_to_tone,
)
from tickertone.functions.text import count_masked_links, count_masked_mentions, mask
from tickertone.models.base import SentimentModel
from tickertone.operators.dedupe import last_per_key
from tickertone.operators.joins import filter_by_sparse_ids, lookup_join
from tickertone.operators.numbering import number_rows
from tickertone.schemas import MAX_LENGTHS
from tickertone.workspace import checkpoint_with_metrics


def get_lookback_start_date(run_date: date) -> date:
    """Return the previous day. A run looks back to its start, covering one to two days."""
    return run_date - timedelta(days=1)


def length_violation(columns: Collection[str] = tuple(MAX_LENGTHS)) -> Column:
    """Return the first max-length violation in `columns`, such as `lang_too_long`, or null."""
    violations = [
        when(length(name) > limit, f"{name}_too_long")
        for name, limit in MAX_LENGTHS.items()
        if name in columns
    ]
    return coalesce(*violations)


def get_latest_posts(stored: DataFrame) -> DataFrame:
    """Return the latest stored row for each post, dropping rows with a null `tweet_id`."""
    return last_per_key(
        stored.filter(col("tweet_id").isNotNull()), ["tweet_id"], ["id"]
    )


def get_latest_labelled_posts(labelled: DataFrame) -> DataFrame:
    """Return each post's latest row if it has a timestamp and a valid polarity, adding `tone`."""
    # Encode polarity as a number before the shuffle, so reports that read no string column use
    # hash aggregation instead of sort aggregation.
    posts = get_latest_posts(
        labelled.withColumn("tone", polarity_to_tone(col("polarity")))
    )
    valid_posts = posts.filter(col("created_at").isNotNull() & col("tone").isNotNull())
    return valid_posts.withColumn("polarity", tone_to_polarity(col("tone")))


def filter_engaged_posts(stored: DataFrame, min_likes: int) -> DataFrame:
    """Keep rows with a verified author or at least `min_likes` likes, numbered from 0 by `id`."""
    return number_rows(stored.filter(is_engaged(min_likes)), ["id"], "row_no", start=0)


def mask_texts(stored: DataFrame) -> DataFrame:
    """Mask each row's mentions and links for a social media model, and count them."""
    tweet = col("tweet")
    return stored.select(
        "id",
        mask(tweet).alias("masked"),
        count_masked_mentions(tweet).alias("n_mentions"),
        count_masked_links(tweet).alias("n_links"),
    )


def predict_post_probabilities(stored: DataFrame, model: SentimentModel) -> DataFrame:
    """Predict class probabilities for every row."""
    columns = probability_columns(col("logits"), model.labels)
    return model.with_logits(stored, "tweet").select("id", "tweet_id", *columns)


def predict_ranked_scores(stored: DataFrame, model: SentimentModel) -> DataFrame:
    """Return each row's class probabilities as a JSON object, most probable label first."""
    scores = to_json(score_map(col("logits"), model.labels)).alias("scores")
    return model.with_logits(stored, "tweet").select("id", "tweet_id", scores)


def look_up(stored: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the latest row and request count for each distinct `tweet_id` in `requested_ids`.

    Post tables have Bloom filters on `tweet_id`, so a small lookup reads only a few row groups.
    """
    ids = requested_ids.filter(col("tweet_id").isNotNull())
    request_counts = ids.groupBy("tweet_id").agg(count("*").alias("n_requests"))
    requests, metrics = checkpoint_with_metrics(request_counts, n=count("*"))
    matches = get_latest_posts(
        filter_by_sparse_ids(stored, requests, "tweet_id", metrics["n"])
    )
    found = col("id").isNotNull().alias("found")
    return requests.join(matches, "tweet_id", "left").select(
        "tweet_id", "n_requests", found, "created_at", "tweet", "username", "verified"
    )


def combine_sources(stored: DataFrame, scraped: DataFrame) -> DataFrame:
    """Union stored and scraped rows under the raw table's columns, flagging posts in both."""
    stored = stored.drop("id")
    renamed = scraped.withColumnsRenamed(
        {"posted_at": "created_at", "content": "tweet"}
    )
    scraped = renamed.select("*", "author.*").select(*stored.columns)
    combined = stored.select(lit("stored").alias("source"), "*").union(
        scraped.select(lit("scraped"), "*")
    )
    is_stored = col("source") == "stored"
    common_ids = (
        combined.groupBy("tweet_id")
        .agg((bool_or(is_stored) & bool_or(~is_stored)).alias("in_both"))
        .filter("in_both")
    )
    in_both = col("in_both").isNotNull().alias("in_both")
    return lookup_join(combined, common_ids, ["tweet_id"]).select(
        *combined.columns, in_both
    )
