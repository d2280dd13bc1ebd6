"""Temperature scaling: fit a single divisor for a model's logits against the stored labels."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    when,
)

from tickertone.models.base import SentimentModel
from tickertone.posts.stored import get_latest_labelled_posts
from tickertone.workspace import checkpoint_with_metrics

# Two passes at this grid size narrow a 1,000-fold search range to under 0.7%.
_GRID_POINTS = 33
_SEARCH_PASSES = 2


def fit_temperature(
    labelled: DataFrame, model: SentimentModel, lower: float = 0.1, upper: float = 100.0
) -> DataFrame:
    """Return one row with the optimal temperature and the log loss before and after scaling.

    The loss is convex in the inverse temperature, so the sign of its gradient gives the direction
    of the optimum. Each pass over the data evaluates a whole grid of temperatures.
    """
    margins, metrics = checkpoint_with_metrics(
        _aggregate_logit_margins(labelled, model),
        varies=bool_or(array_max("margins") > array_min("margins")),
    )
    best_temperature = 1.0
    if metrics["varies"]:
        for _ in range(_SEARCH_PASSES):
            grid = np.geomspace(lower, upper, _GRID_POINTS).clip(lower, upper).tolist()
            n_too_low = _count_below_optimum(margins, grid, len(model.labels))
            lower = grid[max(n_too_low - 1, 0)]
            upper = grid[min(n_too_low, _GRID_POINTS - 1)]
        best_temperature = (lower + upper) / 2

    n_posts = F.sum("count")

    def mean_loss(temperature: float) -> Column:
        log_sum = log(
            sum(_unnormalized_probabilities(lit(temperature), len(model.labels)))
        )
        return (
            F.sum(col("count") * (array_max("margins") / temperature + log_sum))
            / n_posts
        )

    return margins.agg(
        coalesce(n_posts, lit(0)).alias("n_posts"),
        when(n_posts > 0, best_temperature).alias("temperature"),
        mean_loss(1.0).alias("loss_before"),
        mean_loss(best_temperature).alias("loss_after"),
    )


def _aggregate_logit_margins(labelled: DataFrame, model: SentimentModel) -> DataFrame:
    """Count posts per distinct margin vector (the logits minus the stored polarity's logit)."""
    posts = get_latest_labelled_posts(labelled).filter(col("tweet").isNotNull())
    logits = [col("logits")[index] for index in range(len(model.labels))]
    target_logit = coalesce(
        *[when(col("polarity") == n, v) for n, v in zip(model.labels, logits)]
    )
    margins = array(*[logit - target_logit for logit in logits]).alias("margins")
    return model.with_logits(posts, "tweet").groupBy(margins).count()


def _unnormalized_probabilities(temperature: Column, n_labels: int) -> list[Column]:
    """Return the unnormalized probability of each class, scaled so that the largest is 1."""
    max_margin = array_max("margins")
    return [
        exp((col("margins")[index] - max_margin) / temperature)
        for index in range(n_labels)
    ]


def _count_below_optimum(margins: DataFrame, grid: list[float], n_labels: int) -> int:
    """Count the grid points at which the loss is still decreasing with temperature."""
    weights = _unnormalized_probabilities(col("trial"), n_labels)
    gradient = sum(
        weight * col("margins")[index] for index, weight in enumerate(weights)
    ) / sum(weights)
    gradients = (
        margins.withColumn("trial", explode(lit(grid)))
        .groupBy("trial")
        .agg(F.sum(col("count") * gradient))
    )
    return sum(total > 0 for _, total in gradients.collect())
