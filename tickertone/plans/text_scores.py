"""Score all posts and articles, running inference only on texts that are not already cached."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickertone.functions.scores import (
    POLARITIES,
    round_probability,
    probabilities,
    top_label,
)
from tickertone.models.base import SentimentModel
from tickertone.models.score_table import RememberingModel, ScoreTable


@dataclass(frozen=True)
class ScoringRun:
    """Scores for every row, with counts of distinct texts newly scored and read from the cache."""

    rows: DataFrame
    n_scored: int
    n_reused: int


def score_posts_and_articles(
    posts: DataFrame,
    articles: DataFrame,
    post_model: SentimentModel,
    news_model: SentimentModel,
    score_table: ScoreTable,
    run_no: int,
) -> ScoringRun:
    """Score every row as (source, row_id, label, p_negative, p_neutral, p_positive, scored_in).

    `scored_in` is the number of the run that first scored the text. Null texts get null scores.
    """
    models = [
        RememberingModel(model, score_table, run_no)
        for model in (post_model, news_model)
    ]
    post_scores = _score_texts("post", posts.select("id", "tweet"), models[0])
    article_scores = _score_texts(
        "article", articles.select("article_id", "news"), models[1]
    )
    return ScoringRun(
        post_scores.union(article_scores),
        sum(model.n_scored for model in models),
        sum(model.n_reused for model in models),
    )


def _score_texts(source: str, texts: DataFrame, model: RememberingModel) -> DataFrame:
    logits = col("logits")
    null_prob = lit(None).cast("double")
    class_probs = probabilities(logits, model.labels)
    return model.with_scores(texts.toDF("row_id", "text"), "text").select(
        lit(source).alias("source"),
        "row_id",
        top_label(logits, model.labels).alias("label"),
        *[
            round_probability(class_probs.get(label, null_prob)).alias(f"p_{label}")
            for label in POLARITIES
        ],
        "scored_in",
    )
