"""Naive Bayes token-weight classifiers, fitted in a single aggregation over the training texts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count_if,
    explode,
    get,
    lit,
    log,
    posexplode_outer,
    sort_array,
    when,
)

from tickertone.functions.scores import POLARITIES, probabilities, top_label
from tickertone.functions.text import mask, tokens
from tickertone.models.token_weights import TokenModel
from tickertone.posts.stored import get_latest_labelled_posts
from tickertone.workspace import checkpoint_with_metrics

# Sentinel added once to every text. Real tokens are never empty, so its row holds the class sizes.
_ALL_TEXTS_TOKEN = ""


def fit_likelihood_weights(labelled: DataFrame, min_posts: int = 5) -> DataFrame:
    """Fit add-one smoothed log-likelihoods per polarity for tokens in at least `min_posts` posts."""
    words = col("words")
    is_first_in_post = ~col("token").eqNullSafe(get(words, col("place") - 1))
    counts = (
        get_latest_labelled_posts(labelled)
        .select("polarity", sort_array(tokens(mask(col("tweet")))).alias("words"))
        .select("polarity", words, posexplode_outer(words).alias("place", "token"))
        .groupBy("token")
        .agg(
            count_if(is_first_in_post).alias("n_posts"),
            *_count_by_label("polarity", POLARITIES),
        )
        .filter(col("n_posts") >= max(1, min_posts))
    )
    counts, totals = checkpoint_with_metrics(
        counts, **{name: F.sum(col(name) + 1) for name in POLARITIES}
    )
    weights = [
        log((col(name) + 1) / lit(totals[name])).alias(f"w_{name}")
        for name in POLARITIES
    ]
    return counts.select("token", "n_posts", *weights)


def _count_by_label(label_col: str, labels: Sequence[str]) -> list[Column]:
    return [count_if(col(label_col) == name).alias(name) for name in labels]


def fit_classifier(
    examples: DataFrame,
    text_col: str,
    label_col: str,
    labels: Sequence[str] = POLARITIES,
    masks_text: bool = False,
    smoothing: float = 9.0,
) -> TokenModel:
    """Fit Naive Bayes on token presence and return a model that any labelling job can use.

    A token's weight for a class is the log ratio of its observed to expected frequency in that
    class. Weights are shrunk according to the token's chi-squared statistic, and tokens at or below
    the noise level are dropped, so that the many uninformative tokens in a long text cannot
    outweigh the few informative ones.
    """
    input_text = mask(col(text_col)) if masks_text else col(text_col)
    distinct_tokens = array_union(tokens(input_text), array(lit(_ALL_TEXTS_TOKEN)))
    by_token = examples.select(
        label_col, explode(distinct_tokens).alias("token")
    ).groupBy("token")
    is_word = col("token") != _ALL_TEXTS_TOKEN
    counts, totals = checkpoint_with_metrics(
        by_token.agg(*_count_by_label(label_col, labels)),
        words=array(*[F.sum(when(is_word, col(name))) for name in labels]),
        texts=array(*[F.sum(when(~is_word, col(name))) for name in labels]),
    )

    n_texts = sum(col(name) for name in labels)
    proportions = dict(zip(labels, _smoothed_proportions(totals["words"])))
    chi_squared = sum(
        (col(n) - n_texts * p) ** 2 / (n_texts * p) for n, p in proportions.items()
    )
    degrees_of_freedom = len(labels) - 1
    shrinkage_factor = 1 - degrees_of_freedom / col("chi_squared")
    lifts = [
        (col(name) / proportions[name] + smoothing) / (n_texts + smoothing)
        for name in labels
    ]
    weights = [
        (shrinkage_factor * log(lift)).alias(f"w_{name}")
        for name, lift in zip(labels, lifts)
    ]
    informative_df = counts.withColumn("chi_squared", chi_squared).filter(
        col("chi_squared") > degrees_of_freedom
    )
    bias = [math.log(prior) for prior in _smoothed_proportions(totals["texts"])]
    return TokenModel(
        informative_df.filter(is_word).select("token", *weights),
        labels,
        masks_text,
        bias,
    )


def _smoothed_proportions(totals: Sequence[int | None]) -> list[float]:
    smoothed = [(total or 0) + 1 for total in totals]
    return [total / sum(smoothed) for total in smoothed]


def with_prediction(df: DataFrame, text_col: str, model: TokenModel) -> DataFrame:
    """Replace `text_col` with `predicted` and the unrounded probability of each class."""
    logits = col("logits")
    prob_columns = {
        f"p_{name}": value
        for name, value in probabilities(logits, model.labels).items()
    }
    columns = {"predicted": top_label(logits, model.labels), **prob_columns}
    return model.with_logits(df, text_col).withColumns(columns).drop(text_col, "logits")
