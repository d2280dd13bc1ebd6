"""Named streaming queries over a data directory.

Each query processes the available files and returns its result table, stored under `output`.
Rerunning with the same `output` resumes from the checkpoint and processes only new files. If
`every` is set to an interval such as "5 minutes", the query polls for files until it is stopped.

Labelling queries accept a pretrained model in `model_folder`. It scores only the texts missing
from the `scores` cache table, which by default is stored next to the stream's checkpoint, so a
replayed batch is not rescored.
"""

from pyspark.sql import DataFrame, SparkSession

from tickertone.models import choice
from tickertone.sources.datasets import stream_table
from tickertone.streaming import counts, landing, sessions, watchlists
from tickertone.streaming.runner import build_trigger
from tickertone.workspace import resolve_output_dir


def _resolve_scores_path(
    output_dir: str, model_folder: str | None, scores_path: str | None
) -> str | None:
    return scores_path or model_folder and f"{output_dir}/_model/text_scores"


def stream_ingest_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the posts from each search page exactly once as responses arrive."""
    responses_df = stream_table(spark, data_dir, "search_responses")
    output_dir = resolve_output_dir(spark, output)
    return landing.ingest_pages(
        responses_df, output_dir, trigger=build_trigger(every)
    ).finish()


def stream_label_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Label each raw row exactly once as it is ingested."""
    raw_df = stream_table(spark, data_dir, "raw_tweets")
    output_dir = resolve_output_dir(spark, output)
    model = choice.load_post_model(
        spark,
        data_dir,
        model_folder,
        _resolve_scores_path(output_dir, model_folder, scores),
    )
    return landing.label_posts(
        raw_df, model, output_dir, trigger=build_trigger(every)
    ).finish()


def stream_news_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    model_folder: str | None = None,
    scores: str | None = None,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean, label and upsert the latest valid version of each article as pages arrive."""
    pages_df = stream_table(spark, data_dir, "page_store")
    output_dir = resolve_output_dir(spark, output)
    model = choice.load_news_model(
        spark,
        data_dir,
        model_folder,
        _resolve_scores_path(output_dir, model_folder, scores),
    )
    return landing.upsert_latest_articles(
        pages_df, model, output_dir, trigger=build_trigger(every)
    ).finish()


def stream_five_minute_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain sentiment counts per five-minute window, excluding duplicates from reruns."""
    labelled_df = stream_table(spark, data_dir, "polar_tweets")
    output_dir = resolve_output_dir(spark, output)
    return counts.stream_windowed_sentiment(
        labelled_df, output_dir, trigger=build_trigger(every)
    ).finish()


def stream_trailing_day_cashtags(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain post counts per ticker over 24-hour windows that slide every six hours."""
    raw_df = stream_table(spark, data_dir, "raw_tweets")
    output_dir = resolve_output_dir(spark, output)
    return counts.stream_sliding_cashtag_counts(
        raw_df, output_dir, trigger=build_trigger(every)
    ).finish()


def stream_influential_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the list of influential posts based on their latest engagement counts."""
    raw_df = stream_table(spark, data_dir, "raw_tweets")
    output_dir = resolve_output_dir(spark, output)
    return watchlists.start_influential_posts(
        raw_df, output_dir, trigger=build_trigger(every)
    ).finish()


def stream_label_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the backlog of raw posts that have not been labelled yet."""
    raw_df = stream_table(spark, data_dir, "raw_tweets")
    labelled_df = stream_table(spark, data_dir, "polar_tweets")
    output_dir = resolve_output_dir(spark, output)
    return watchlists.start_label_backlog(
        raw_df, labelled_df, output_dir, trigger=build_trigger(every)
    ).finish()


def stream_author_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain activity sessions per author to help detect accounts that spam the topic."""
    raw_df = stream_table(spark, data_dir, "raw_tweets")
    output_dir = resolve_output_dir(spark, output)
    return sessions.start_author_sessions(
        raw_df, output_dir, trigger=build_trigger(every)
    ).finish()
