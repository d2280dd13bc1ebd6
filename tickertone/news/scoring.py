"""Sentiment scoring for article bodies. Each score depends only on the article's own text."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
)

from tickertone.functions import scores
from tickertone.models.base import SentimentModel

# Maximum input length of common transformer models.
CHUNK_TOKENS = 512


def with_scores(articles: DataFrame, model: SentimentModel) -> DataFrame:
    """Replace `news` with its predicted `label` and a `p_<label>` probability for each class."""
    logits = col("logits")
    label = scores.top_label(logits, model.labels).alias("label")
    scored = model.with_logits(articles, "news")
    other_cols = [name for name in articles.columns if name != "news"]
    return scored.select(
        *other_cols, label, *scores.probability_columns(logits, model.labels)
    )


def class_ranking(corpus: DataFrame, model: SentimentModel) -> DataFrame:
    """Return one row per article and class, ranked by descending probability."""
    classes = posexplode(scores.rank_classes(col("logits"), model.labels))
    return (
        model.with_logits(corpus, "news")
        .select("article_id", classes.alias("place", "class"))
        .select("article_id", (col("place") + 1).alias("class_rank"), "class.*")
        .drop("logit")
    )


def score_in_chunks(
    corpus: DataFrame, model: SentimentModel, chunk_tokens: int = CHUNK_TOKENS
) -> DataFrame:
    """Score articles in consecutive chunks and average the scores, weighted by token count.

    `n_differing` counts the chunks whose label differs from the first chunk's.
    """
    pattern = lit(f"(?:[A-Za-z]++[^A-Za-z]*+){{1,{chunk_tokens}}}+")
    chunks = corpus.select(
        "article_id",
        posexplode(regexp_extract_all("news", pattern, 0)).alias("place", "piece"),
    )
    logits, n_tokens = col("logits"), col("size")
    scored = model.with_logits(chunks, "piece").withColumns(
        {
            "size": regexp_count("piece", lit("[A-Za-z]+")),
            "label": scores.top_label(logits, model.labels),
        }
    )
    weighted_means = [
        (F.sum(probability * n_tokens) / F.sum(n_tokens)).alias(f"p_{label}")
        for label, probability in scores.probabilities(logits, model.labels).items()
    ]
    first_label_counts = [
        count_if(has_label) * count_if(has_label & (col("place") == 0))
        for has_label in (col("label") == label for label in model.labels)
    ]
    return scored.groupBy("article_id").agg(
        F.sum(n_tokens).alias("n_tokens"),
        count("*").alias("n_pieces"),
        *weighted_means,
        (count("*") - reduce(add, first_label_counts)).alias("n_differing"),
    )
