"""Tests for per-model score caching across runs. All posts and weights are synthetic."""

import inspect
from functools import partial

import pytest

from tests.support import assert_matches_sql, assert_rows, collect_rows
from tickertone.cli import discover_commands
from tickertone.functions.text import mask
from tickertone.models import choice
from tickertone.models.export import export_model
from tickertone.models.pretrained import PretrainedModel
from tickertone.models.score_table import RememberingModel, ScoreTable
from tickertone.models.token_weights import (
    POST_LABELS,
    TokenModel,
    news_model,
    post_model,
)
from tickertone.news import queries as news
from tickertone.plans import scheduled, sql
from tickertone.plans.text_scores import score_posts_and_articles
from tickertone.posts.queries import (
    influential_sentiment_digest,
    rescore_labelled_posts,
)
from tickertone.reports import queries as reports
from tickertone.reports import sql as reports_sql
from tickertone.search import queries as search
from tickertone.session import run_concurrently
from tickertone.sources.datasets import read_table


def test_reports_return_same_rows_with_pretrained_model(
    spark, awkward_dir, monkeypatch
):
    def assert_same_rows(report, model_folder):
        actual_df = report(spark, awkward_dir, model_folder=model_folder)
        assert_rows(actual_df, collect_rows(report(spark, awkward_dir)))

    # The token model scores each text in full, so max_tokens must cover the longest text.
    monkeypatch.setattr(
        choice, "PretrainedModel", partial(PretrainedModel, max_tokens=10_000)
    )
    social_dir, finance_dir = (
        export_model(load(spark, awkward_dir)) for load in (post_model, news_model)
    )
    post_reports = reports.stored_label_agreement, search.annotation_sentiment
    post_reports += influential_sentiment_digest, rescore_labelled_posts
    news_reports = (
        reports.synopsis_body_agreement,
        reports.ticker_news_reaction,
        news.article_revisions,
    )
    checks = [partial(assert_same_rows, report, social_dir) for report in post_reports]
    run_concurrently(
        spark,
        *checks,
        *[partial(assert_same_rows, report, finance_dir) for report in news_reports],
    )


def test_reports_share_cached_scores(spark, awkward_dir, tmp_path, n_texts_scored):
    model_dir = export_model(news_model(spark, awkward_dir))
    options = {"model_folder": model_dir, "scores": str(tmp_path / "scores")}
    comparison_df = reports.posts_versus_news_daily(spark, awkward_dir, **options)
    assert_matches_sql(comparison_df, awkward_dir, reports_sql.DAILY_POSTS_VS_NEWS)
    metrics_df = reports.evaluate_news_model(spark, awkward_dir, **options)
    assert_matches_sql(metrics_df, awkward_dir, reports_sql.CLASSIFICATION_METRICS)
    bodies_df = read_table(spark, awkward_dir, "news_corpus").select("news").dropna()
    assert n_texts_scored() == bodies_df.distinct().count()


def test_queries_with_model_folder_accept_scores_option():
    for name, command in discover_commands().items():
        options = inspect.signature(command).parameters
        if "model_folder" in options and command.__module__ != scheduled.__name__:
            assert "scores" in options, name


def test_rerun_rescores_only_when_model_changes(spark, awkward_dir, tmp_path):
    input_dfs = [
        read_table(spark, awkward_dir, name) for name in ("raw_tweets", "news_corpus")
    ]
    social = post_model(spark, awkward_dir)
    finance = news_model(spark, awkward_dir)
    table = ScoreTable(spark, str(tmp_path))
    first_run, second_run = (
        score_posts_and_articles(*input_dfs, social, finance, table, run_no)
        for run_no in (1, 2)
    )
    assert (first_run.n_reused, second_run.n_scored) == (0, 0)
    assert first_run.n_scored == second_run.n_reused == table.read().count()
    assert_rows(second_run.rows, collect_rows(first_run.rows))

    updated_model = TokenModel(
        social.weights.replace(1.0, 0.5), POST_LABELS, masks_text=True
    )
    third_run_df = score_posts_and_articles(
        *input_dfs, updated_model, finance, table, 3
    ).rows.select("source", "scored_in")
    assert_rows(third_run_df.dropna().distinct(), [("post", 3), ("article", 1)])


def test_interrupted_run_resumes_from_cached_scores(spark, awkward_dir, tmp_path):
    def append_and_interrupt(rows, batch):
        ScoreTable.append(failing_table, rows, batch)
        raise InterruptedError

    posts_df = read_table(spark, awkward_dir, "raw_tweets")
    model = post_model(spark, awkward_dir)
    failing_table, table = (ScoreTable(spark, str(tmp_path)) for _ in range(2))
    failing_table.append = append_and_interrupt
    with pytest.raises(InterruptedError):
        RememberingModel(model, failing_table, texts_per_batch=150).with_logits(
            posts_df, "tweet"
        )
    n_stored = table.read().count()
    resumed_model = RememberingModel(model, table, texts_per_batch=150)
    assert_rows(
        resumed_model.with_logits(posts_df, "tweet"),
        collect_rows(model.with_logits(posts_df, "tweet")),
    )
    assert 0 < n_stored == resumed_model.n_reused < resumed_model.n_scored


def test_digest_depends_only_on_model_definition(spark, awkward_dir):
    weights_df = post_model(spark, awkward_dir).weights
    weight_variants = weights_df, weights_df.repartition(3), weights_df.limit(2)
    model, repartitioned, truncated = (
        TokenModel(df, POST_LABELS) for df in weight_variants
    )
    pretrained_models = [
        PretrainedModel(spark, export_model(m))
        for m in (model, repartitioned, truncated)
    ]
    assert (model.digest, pretrained_models[0].digest) == (
        repartitioned.digest,
        pretrained_models[1].digest,
    )
    distinct_models = [
        *[model, truncated, pretrained_models[0], pretrained_models[2]],
        TokenModel(weights_df, POST_LABELS[::-1]),
        TokenModel(weights_df, POST_LABELS, bias=[0.0, 1.0, 0.0]),
        PretrainedModel(spark, export_model(model), max_tokens=64),
    ]
    assert len({m.digest for m in distinct_models}) == len(distinct_models)
    with pytest.raises(ValueError, match="no bias"):
        export_model(distinct_models[-2])
