"""Streaming windowed counts that exclude duplicates from reruns.

Posts are deduplicated in the streaming state. Each micro-batch counts its new posts and adds
them to the stored counts of the affected windows, regardless of window age.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, window

from tickertone.functions.scores import (
    POLARITIES,
    net_tone,
    polarity_counts,
    polarity_to_tone,
)
from tickertone.functions.text import cashtags
from tickertone.sources.tables import UPDATED, KeyedTable
from tickertone.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    StreamingTable,
    Trigger,
    deduplicate_stream,
    start_merge_stream,
)


def stream_windowed_sentiment(
    labelled_df: DataFrame,
    path: str,
    window_duration: str = "5 minutes",
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Maintain post counts by polarity and the net tone for each tumbling window."""
    count_cols = [f"n_{polarity}" for polarity in POLARITIES]
    schema = f"window_start TIMESTAMP, {', '.join(f'{name} BIGINT' for name in count_cols)}, net DOUBLE"
    table = KeyedTable(labelled_df.sparkSession, path, schema, ["window_start"])

    def compute_totals(batch_df: DataFrame) -> DataFrame:
        window_start = window("created_at", window_duration)["start"].alias(
            "window_start"
        )
        batch_counts_df = batch_df.groupBy(window_start).agg(
            *polarity_counts(*POLARITIES)
        )
        n_posts = sum(col(name) for name in count_cols)
        return _add_to_stored_counts(table, batch_counts_df, count_cols).withColumn(
            "net", net_tone(n_posts)
        )

    tone_df = labelled_df.withColumn("tone", polarity_to_tone(col("polarity")))
    new_posts_df = deduplicate_stream(tone_df, ["tweet_id", "created_at", "tone"])
    return start_merge_stream(new_posts_df, table, compute_totals, trigger)


def stream_sliding_cashtag_counts(
    raw_df: DataFrame,
    path: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Maintain the number of posts mentioning each ticker for each sliding window."""
    schema = "window_start TIMESTAMP, ticker STRING, n_posts BIGINT"
    table = KeyedTable(raw_df.sparkSession, path, schema, ["window_start", "ticker"])

    def compute_totals(batch_df: DataFrame) -> DataFrame:
        window_start = window("created_at", window_duration, slide_duration)[
            "start"
        ].alias("window_start")
        batch_counts_df = batch_df.groupBy(window_start, "ticker").agg(
            count("*").alias("n_posts")
        )
        return _add_to_stored_counts(table, batch_counts_df, ["n_posts"])

    mentions_df = raw_df.withColumn("ticker", explode(cashtags(col("tweet"))))
    new_mentions_df = deduplicate_stream(
        mentions_df, ["tweet_id", "created_at", "ticker"]
    )
    return start_merge_stream(new_mentions_df, table, compute_totals, trigger)


def _add_to_stored_counts(
    table: KeyedTable, batch_counts_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    stored_df = table.read().select(*table.keys, struct(*count_cols).alias("stored"))
    totals = {
        name: col(name) + coalesce(f"stored.{name}", lit(0)) for name in count_cols
    }
    return batch_counts_df.join(stored_df, table.keys, "left").withColumns(
        {**totals, "action": lit(UPDATED)}
    )
