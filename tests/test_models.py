"""Tests for token-weight and pretrained models. The test network sums fixed token weights."""

import json
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from tests import by_hand
from tests.support import assert_rows, get_final_plan, collect_rows
from tickertone.functions.arrow_text import tokenize_batch
from tickertone.models.export import export_model
from tickertone.models.pretrained import PretrainedModel, WindowedClassifier
from tickertone.models.token_weights import (
    POST_LABELS,
    TokenModel,
    news_model,
    post_model,
)
from tickertone.news import queries as news
from tickertone.plans import queries as plans
from tickertone.posts import queries
from tickertone.sources.datasets import read_table
from tickertone.streaming.sql import EVERY_ROW_LABELLED

# The padding token has a large weight so that unmasked padding visibly changes the scores.
EMBEDDING = {
    "<s>": [0, 0],
    "<pad>": [0, 99],
    "<unk>": [0, 0],
    "up": [0, 1],
    "down": [1, 0],
}


class SummingNetwork:
    def __init__(self, *_args):
        self.vectors = np.array(list(EMBEDDING.values()), np.float32)

    def get_inputs(self):
        return [SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")]

    def run(self, _output_names, inputs):
        ids = inputs["input_ids"]
        mask = inputs["attention_mask"]
        assert ids.shape[1] <= 4 and ids.size <= 8 and (ids[:, 0] == 0).all()
        return [(self.vectors[ids] * mask[..., None]).sum(axis=1)]


def test_long_text_is_scored_in_windows_without_truncation(tmp_path, monkeypatch):
    tokenizer = Tokenizer(
        models.WordLevel({t: n for n, t in enumerate(EMBEDDING)}, "<unk>")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        "<s> $A", special_tokens=[("<s>", 0)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "config.json").write_text(json.dumps({"pad_token_id": 1}))
    monkeypatch.setattr(onnxruntime, "InferenceSession", SummingNetwork)

    classifier = WindowedClassifier(str(tmp_path), max_tokens=4, tokens_per_batch=8)
    probs = np.exp(
        classifier(np.array(["up", "", "up up up what down down down", "down down"]))
    )

    def sigmoid(logit):
        return 1 / (1 + np.exp(-logit))

    weighted_mean = (3 * sigmoid(3) + 3 * sigmoid(-2) + sigmoid(-1)) / 7
    assert probs[:, 1] == pytest.approx([sigmoid(1), 0.5, weighted_mean, sigmoid(-2)])
    assert probs.sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_tokenize_batch_handles_sliced_arrays(kind):
    tokens, row_indices = tokenize_batch(
        pa.array(["skip", "Up2é", None, "", "a B", "skip"], kind)[1:5]
    )
    pairs = [
        pair for pair in zip(tokens.to_pylist(), row_indices.to_pylist()) if pair[0]
    ]
    assert pairs == [("up", 0), ("a", 3), ("b", 3)]


def test_scores_match_when_vocabulary_exceeds_broadcast_limit(spark, data_dir):
    weights = post_model(spark, data_dir).weights
    posts = read_table(spark, data_dir, "raw_tweets")
    broadcast_df, non_broadcast_df = (
        TokenModel(weights, POST_LABELS, True, [0.5, 0.0, -1.0], limit).with_logits(
            posts, "tweet"
        )
        for limit in (10_000, 2)
    )
    assert_rows(non_broadcast_df, collect_rows(broadcast_df))
    assert "Exchange" not in get_final_plan(broadcast_df)


def test_label_filter_evaluates_scoring_udf_once(spark, sample_dir):
    posts_df = read_table(spark, sample_dir, "raw_tweets")
    scored_df = post_model(spark, sample_dir).with_label(posts_df, "tweet", "polarity")
    assert (
        get_final_plan(scored_df.filter("polarity = 'negative'")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_score_map_lists_predicted_label_first(spark, data_dir):
    model = by_hand.ReferenceModel(data_dir, "social", by_hand.POST_LABELS)
    masked_texts = dict(
        queries.mask_post_text(spark, data_dir).select("id", "masked").collect()
    )
    scores_by_id = dict(
        queries.score_map(spark, data_dir).select("id", "scores").collect()
    )
    assert scores_by_id.keys() == masked_texts.keys()
    for row_id, text in masked_texts.items():
        label, *probs = model.scores(text)
        scores = json.loads(scores_by_id[row_id] or "{}")
        assert next(iter(scores), None) == label
        assert [scores.get(name) for name in model.labels] == probs


@pytest.fixture
def post_folder(spark, sample_dir, tmp_path):
    return export_model(post_model(spark, sample_dir), str(tmp_path))


@pytest.fixture
def news_folder(spark, sample_dir, tmp_path):
    return export_model(news_model(spark, sample_dir), str(tmp_path))


def test_pretrained_model_scores_long_articles_in_chunks(
    spark, sample_dir, news_folder
):
    scores = {
        row.article_id: row
        for row in news.score_long_articles(spark, sample_dir).collect()
    }
    assert max(row.n_pieces for row in scores.values()) > 1
    ranked = news.score_news_pretrained(
        spark, sample_dir, model_folder=news_folder
    ).collect()
    assert len(ranked) == news.rank_news_classes(spark, sample_dir).count()
    for row in ranked:
        expected = (
            scores[row.article_id][f"p_{row.label}"]
            if row.article_id in scores
            else 1 / 3
        )
        assert row.probability == pytest.approx(expected, abs=6e-5)


@pytest.mark.parametrize(
    "query", [queries.score_map, queries.rescore_labelled_posts, plans.score_csv_corpus]
)
def test_scoring_jobs_use_model_folder(spark, sample_dir, awkward_dir, tmp_path, query):
    folder = export_model(post_model(spark, awkward_dir), str(tmp_path))
    custom, default = (
        collect_rows(query(spark, sample_dir, model_folder=path))
        for path in (folder, None)
    )
    assert len(custom) == len(default) and set(custom) != set(default)


def test_pretrained_model_repartitions_by_rows_per_task(spark, post_folder):
    model = PretrainedModel(spark, post_folder, rows_per_task=10)
    assert model.balanced(spark.range(5_000), "id").rdd.getNumPartitions() == 500


def test_unknown_labels_fail_fast_without_valid_override(spark, tmp_path):
    config = {"id2label": {"0": "LABEL_0", "1": "LABEL_1"}}
    (tmp_path / "config.json").write_text(json.dumps(config))
    for labels in (None, ["negative"], ["negative", "negative"]):
        with pytest.raises(ValueError, match="outputs must be"):
            PretrainedModel(spark, str(tmp_path), labels=labels)
    valid_labels = ("negative", "positive")
    assert (
        PretrainedModel(spark, str(tmp_path), labels=valid_labels).labels
        == valid_labels
    )
