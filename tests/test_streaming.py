"""Tests that streaming output is independent of arrival order, batch size, restarts and replays."""

import time
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests import by_hand
from tests.support import assert_matches_sql, assert_rows, utc, write_tables
from tickertone.functions.text import mask
from tickertone.models.export import export_model
from tickertone.models.token_weights import news_model, post_model
from tickertone.sources.datasets import read_table
from tickertone.sources.files import Folder
from tickertone.streaming import queries, sql

STREAMED_TABLES = ["search_responses", "raw_tweets", "polar_tweets", "page_store"]
N_BATCHES = 3

CASES = [
    (queries.stream_ingest_posts, sql.STORED_PAGE_POSTS),
    (queries.stream_label_posts, sql.EVERY_ROW_LABELLED),
    (queries.stream_five_minute_sentiment, sql.FIVE_MINUTE_SENTIMENT),
    (queries.stream_trailing_day_cashtags, sql.TRAILING_DAY_CASHTAGS),
    (queries.stream_influential_posts, sql.INFLUENTIAL_LIST),
    (queries.stream_label_backlog, sql.LABEL_BACKLOG),
    (queries.stream_author_sessions, sql.AUTHOR_SESSIONS),
]


@pytest.fixture
def run_in_deliveries(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that lands the input in random batches and restarts the stream after each.

    The second run crashes after writing to the sink, which forces a replay of that batch.
    """
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    original_publish = Folder.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise ConnectionError("lost before the batch was recorded")

    def write_batch(name, batch_index, n_batches):
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        row_indices = Random(1).sample(range(len(table)), len(table))[
            batch_index::n_batches
        ]
        (landing_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(row_indices),
            landing_dir / f"{name}.parquet" / f"{batch_index}.parquet",
        )

    def run(query):
        write_batch("model_weights", 0, 1)
        for batch_index in range(N_BATCHES):
            for name in STREAMED_TABLES:
                write_batch(name, batch_index, N_BATCHES)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Folder, "publish", publish_and_crash)
                    query(spark, str(landing_dir), output=output_dir)
            else:
                result_df = query(spark, str(landing_dir), output=output_dir)
        return result_df

    return run


@pytest.mark.parametrize(
    ("query", "expected"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_final_table_matches_reference_sql(
    run_in_deliveries, awkward_dir, query, expected
):
    assert_matches_sql(run_in_deliveries(query), awkward_dir, expected)


def test_stream_scores_each_text_once_with_pretrained_model(
    spark, run_in_deliveries, awkward_dir, n_texts_scored
):
    model_dir = export_model(post_model(spark, awkward_dir))
    labelled_df = run_in_deliveries(
        partial(queries.stream_label_posts, model_folder=model_dir)
    )
    assert_matches_sql(labelled_df, awkward_dir, sql.EVERY_ROW_LABELLED)
    assert (
        n_texts_scored()
        == labelled_df.select(mask(col("tweet"))).dropna().distinct().count()
    )


@pytest.mark.parametrize("is_pretrained", [False, True])
def test_article_stream_keeps_latest_versions(
    spark, run_in_deliveries, awkward_dir, is_pretrained
):
    model_dir = export_model(news_model(spark, awkward_dir)) if is_pretrained else None
    stream = partial(queries.stream_news_articles, model_folder=model_dir)
    model = by_hand.ReferenceModel(awkward_dir, "finance", by_hand.NEWS_LABELS)
    latest_versions = {
        version[0]: version
        for version in by_hand.ReferenceCrawler(awkward_dir).versions()
    }
    expected = [
        (*version, model.label(version[3])) for version in latest_versions.values()
    ]
    assert_rows(run_in_deliveries(stream), expected)


def test_article_stream_state_size_is_independent_of_text_length(spark, tmp_path):
    def measure_state_bytes(text_size):
        html = f"<div class=artSyn>Synopsis {Random(1).randbytes(text_size).hex()}"
        page = (1, "https://a.example", utc("2024-01-30"), 200, html)
        data_dir = write_tables(tmp_path / f"in-{text_size}", page_store=[page])
        output_dir = tmp_path / f"out-{text_size}"
        assert (
            queries.stream_news_articles(
                spark, data_dir, output=str(output_dir)
            ).count()
            == 1
        )
        return sum(
            file.stat().st_size
            for file in output_dir.glob("_progress/state/**/*.changelog")
        )

    assert 0 < measure_state_bytes(10) == measure_state_bytes(100_000)


def test_valid_batch_creates_no_quarantine_directory(spark, tmp_path):
    response = (1, 1, utc("2024-01-30"), None, 200, '{"data": [{"id": "1"}]}')
    data_dir = write_tables(tmp_path / "in", search_responses=[response])
    assert (
        queries.stream_ingest_posts(
            spark, data_dir, output=str(tmp_path / "out")
        ).count()
        == 1
    )
    assert not list(tmp_path.glob("out/quarantine/*/*"))
