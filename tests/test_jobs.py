"""Tests for job outputs, including after interruptions and reruns."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from tests import by_hand
from tickertone.models import choice
from tickertone.models.base import SentimentModel
from tickertone.models.token_weights import POST_LABELS
from tickertone.plans import corpus, queries, sql
from tickertone.sources.datasets import read_table
from tickertone.streaming.sql import EVERY_ROW_LABELLED


class FailingModel(SentimentModel):
    def _with_logits(self, df, text_col, output_col):
        return df.withColumn(
            output_col, raise_error("the model is down").cast("ARRAY<DOUBLE>")
        )


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "job",
    [queries.build_news_corpus, queries.clean_articles, queries.recompress_corpus],
)
def test_existing_output_directory_is_not_overwritten(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, output=str(tmp_path / "out"))
    headers = {file.read_text().partition("\n")[0] for file in tmp_path.rglob("*.csv")}
    assert headers == {"Dt,href,Synopsis,News"}
    with pytest.raises(FileExistsError, match="already exists"):
        job(spark, awkward_dir, output=str(tmp_path / "out"))


def test_build_corpus_reports_stage_counts(spark, data_dir, tmp_path):
    requests_df = read_table(spark, data_dir, "crawl_requests")
    pages_df = read_table(spark, data_dir, "page_store")
    result = corpus.build_corpus(requests_df, pages_df, str(tmp_path / "corpus"))
    crawler = by_hand.ReferenceCrawler(data_dir)
    assert result.counts == {
        "n_links": len(crawler.links),
        "n_fetched": sum(crawler.html(link[-1]) is not None for link in crawler.links),
        "n_cleaned": result.rows.count(),
        "n_rejected_requests": len(crawler.requests)
        - len({day[0] for day in crawler.days}),
    }
