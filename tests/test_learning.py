"""Tests for trained model quality on held-out data and the error of approximate aggregates."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.awkward import TOKEN_WEIGHTS
from tests.support import (
    assert_rows,
    generate_terms,
    collect_rows,
    run_sql,
    read_stored_rows,
    utc,
    write_tables,
)
from tickertone.learning import queries
from tickertone.models.sql import scoring_subquery
from tickertone.models.token_weights import post_model
from tickertone.news.sql import CURRENT_ARTICLES
from tickertone.posts.sql import LABELLED, RAW
from tickertone.reports import queries as reports
from tickertone.sources.datasets import read_table


def accuracy(predictions, label_col):
    labelled_rows = [row for row in predictions if row[label_col]]
    return sum(row.predicted == row[label_col] for row in labelled_rows) / len(
        labelled_rows
    )


def assert_valid_probabilities(predictions):
    for row in predictions:
        probabilities = row.p_negative, row.p_neutral, row.p_positive
        assert sum(probabilities) == pytest.approx(1) and min(probabilities) >= 0
        assert row[f"p_{row.predicted}"] == max(probabilities)


def test_calibrated_temperature_minimizes_log_loss(spark, data_dir):
    sql = f"""WITH {LABELLED} SELECT l_negative, l_neutral, l_positive, tone + 1
              FROM {scoring_subquery("posts", "tweet", "social")} WHERE tweet IS NOT NULL"""
    samples = np.array(collect_rows(run_sql(data_dir, sql)))
    (fit,) = queries.calibrate_post_model(spark, data_dir).collect()
    if not len(samples):
        assert fit == (0, None, None, None)
        return

    def loss(temperature):
        logits = samples[:, :3] / temperature
        true_class_logits = logits[np.arange(len(samples)), samples[:, 3].astype(int)]
        return np.mean(np.logaddexp.reduce(logits, axis=1) - true_class_logits)

    assert fit.n_posts == len(samples)
    assert fit.temperature == pytest.approx(
        min(np.geomspace(0.1, 100, 5_000), key=loss), rel=0.005
    )
    assert (fit.loss_before, fit.loss_after) == pytest.approx(
        (loss(1), loss(fit.temperature))
    )


@pytest.mark.parametrize(
    ("tweet", "temperature"),
    [("unknown words", 1.0), ("gain", 0.1), ("loss " * 2_000, 100.0)],
    ids=["constant loss", "always right", "always wrong"],
)
def test_temperature_calibration_edge_cases(spark, tmp_path, tweet, temperature):
    posts = [(1, 1, utc("2024-01-01"), tweet, "positive", 0, 0, None, None)]
    data_dir = write_tables(tmp_path, polar_tweets=posts, model_weights=TOKEN_WEIGHTS)
    fit = queries.calibrate_post_model(spark, data_dir).first()
    assert fit.temperature == pytest.approx(temperature)
    assert 0 <= fit.loss_after <= fit.loss_before < float("inf")


def test_fitted_weights_load_as_accurate_model(spark, sample_dir, tmp_path):
    queries.fit_token_weights(spark, sample_dir, name="mine", output=str(tmp_path))
    posts_df = read_table(spark, sample_dir, "polar_tweets")
    scored_df = post_model(spark, str(tmp_path), "mine").with_label(
        posts_df, "tweet", "predicted"
    )
    assert accuracy(scored_df.collect(), "polarity") > 0.75


def test_topic_terms_come_from_assigned_articles(spark, data_dir):
    sql = f"WITH {CURRENT_ARTICLES} SELECT article_id, news FROM current_articles"
    bodies = dict(
        collect_rows(run_sql(data_dir, sql + " WHERE regexp_matches(news, '[A-Za-z]')"))
    )
    actual = queries.cluster_news_topics(spark, data_dir).collect()
    assert sorted(row.article_id for row in actual) == sorted(bodies)
    words_by_topic = defaultdict(set)
    for row in actual:
        words = re.findall("[A-Za-z]+", bodies[row.article_id])
        words_by_topic[row.topic, row.topic_terms].update(map(str.lower, words))
    assert len({topic for topic, _ in words_by_topic}) == len(words_by_topic)
    for (topic, terms), words in words_by_topic.items():
        assert (
            topic in range(8)
            and 1 <= len(terms.split()) <= 10
            and set(terms.split()) <= words
        )
    assert len({(bodies[row.article_id], row.topic) for row in actual}) == len(
        set(bodies.values())
    )


def test_topic_clustering_uses_rare_terms_in_large_vocabulary(spark, tmp_path):
    bodies = ["cobalt smelter", "barley harvest"] * 2 + [
        " ".join(generate_terms(60_000))
    ] * 3
    corpus = [
        (n, date(2024, 1, 1), str(n), None, news) for n, news in enumerate(bodies)
    ]
    topics_df = queries.cluster_news_topics(
        spark, write_tables(tmp_path, news_corpus=corpus)
    )
    topic_terms_df = topics_df.filter("article_id < 4").select(
        "article_id", "topic_terms"
    )
    assert_rows(topic_terms_df, enumerate(bodies[:4]))


def test_topics_align_with_site_sections(spark, sample_dir):
    hrefs = {
        row["article_id"]: row["href"]
        for row in read_stored_rows(sample_dir, "news_corpus")
    }
    section_counts = defaultdict(Counter)
    for row in queries.cluster_news_topics(spark, sample_dir).collect():
        section_counts[row.topic].update(
            re.findall("/markets/([^/]+)/", hrefs[row.article_id])
        )
    n_in_top_section = sum(
        max(counts.values(), default=0) for counts in section_counts.values()
    )
    assert (
        n_in_top_section / sum(counts.total() for counts in section_counts.values())
        > 0.7
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows_by_day = defaultdict(list)
    for row in read_stored_rows(data_dir, "raw_tweets"):
        if row["created_at"]:
            rows_by_day[row["created_at"].date()].append(row)

    def expect_distinct_count(column, day, n_days):
        rows = [
            row
            for lag in range(n_days)
            for row in rows_by_day.get(day - timedelta(lag), [])
        ]
        return pytest.approx(
            len({row[column] for row in rows} - {None}), rel=0.05, abs=2
        )

    actual = reports.approx_daily_authors(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (day, len(rows_by_day[day])) for day in sorted(rows_by_day)
    ]
    for row in actual:
        assert row.approx_posts == expect_distinct_count("tweet_id", row.day, 1)
        assert row.approx_authors == expect_distinct_count("username", row.day, 1)
        assert row.approx_authors_7d == expect_distinct_count("username", row.day, 7)


def test_approx_quantiles_are_within_tolerance(spark, data_dir):
    sql = f"""WITH {RAW}
        SELECT date_trunc('week', created_at)::DATE, verified IS TRUE, list(like_cnt)
        FROM current_raw WHERE created_at IS NOT NULL AND like_cnt IS NOT NULL GROUP BY ALL"""
    likes_by_group = {
        row[:2]: np.array(row[2]) for row in collect_rows(run_sql(data_dir, sql))
    }
    actual = reports.approx_like_quantiles(spark, data_dir).collect()
    assert len(actual) == len(likes_by_group)
    for row in actual:
        likes = likes_by_group[row.week, row.is_verified]
        assert (row.n_posts, row.max_likes) == (len(likes), likes.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in likes
            assert (likes < estimate).sum() <= (quantile + 0.002) * len(likes) + 1
            assert (likes <= estimate).sum() >= (quantile - 0.002) * len(likes) - 1
