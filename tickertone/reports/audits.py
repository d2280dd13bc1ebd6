"""Audits of label coverage and of agreement between models and labels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from tickertone.functions.scores import (
    POLARITIES,
    probabilities,
    polarity_to_tone,
    top_label,
)
from tickertone.functions.times import utc_day
from tickertone.models.base import SentimentModel
from tickertone.news.articles import get_latest_articles
from tickertone.posts.stored import get_latest_labelled_posts


def compute_label_coverage(stored: DataFrame, labelled: DataFrame) -> DataFrame:
    """Count each day's raw and labelled rows, and its unlabelled, conflicting and orphaned posts."""
    key_cols = ["tweet_id", utc_day(col("created_at")).alias("day")]
    combined = stored.select(
        *key_cols, lit(True).alias("is_raw"), lit(None).alias("tone")
    ).union(labelled.select(*key_cols, lit(False), polarity_to_tone(col("polarity"))))
    posts = (
        combined.dropna(subset=["tweet_id", "day"])
        .groupBy("day", "tweet_id")
        .agg(
            count_if("is_raw").alias("n_raw"),
            count_if(~col("is_raw")).alias("n_labels"),
            F.min("tone").alias("lowest_tone"),
            F.max("tone").alias("highest_tone"),
        )
    )
    is_stored = col("n_raw") > 0
    return posts.groupBy("day").agg(
        F.sum("n_raw").alias("n_raw_rows"),
        F.sum("n_labels").alias("n_label_rows"),
        count_if(is_stored).alias("n_posts"),
        count_if(is_stored & col("lowest_tone").isNull()).alias("n_unlabelled"),
        count_if(col("lowest_tone") < col("highest_tone")).alias("n_conflicting"),
        count_if(~is_stored).alias("n_orphans"),
    )


def compare_stored_and_model_labels(
    labelled: DataFrame, model: SentimentModel
) -> DataFrame:
    """Build a confusion matrix of stored versus predicted labels, with mean model confidence."""
    logits = col("logits")
    posts = get_latest_labelled_posts(labelled).filter(col("tweet").isNotNull())
    predictions = model.with_logits(posts, "tweet").select(
        col("polarity").alias("stored_label"),
        top_label(logits, model.labels).alias("model_label"),
        greatest(*probabilities(logits, model.labels).values()).alias("confidence"),
    )
    mean = avg("confidence")
    return _build_confusion_matrix(
        predictions, "stored_label", "model_label", "n_posts", mean_confidence=mean
    )


def compare_synopsis_and_body_labels(
    corpus: DataFrame, model: SentimentModel
) -> DataFrame:
    """Build a confusion matrix of the labels predicted for article bodies and their synopses."""
    synopsis, news = col("synopsis"), col("news")
    flagged = corpus.withColumn(
        "has_both", (synopsis != "") & (news != "") & (synopsis != news)
    )
    scored = model.with_label(flagged, "news", "news_label")
    scored = model.with_label(scored, "synopsis", "synopsis_label")
    predictions = get_latest_articles(scored).filter("has_both")
    return _build_confusion_matrix(
        predictions, "news_label", "synopsis_label", "n_articles"
    )


def compute_classification_metrics(
    corpus: DataFrame, annotations: DataFrame, model: SentimentModel
) -> DataFrame:
    """Compute the model's per-label precision, recall and F1 against human annotations."""
    ground_truth = annotations.filter(col("label").isin(*POLARITIES))
    articles = corpus.filter(col("news").isNotNull()).join(ground_truth, "article_id")
    predictions = model.with_label(articles, "news", "predicted")
    matrix = _build_confusion_matrix(
        predictions.withColumnRenamed("label", "truth"), "truth", "predicted", "n"
    )

    is_true = col("truth") == col("label")
    is_predicted = col("predicted") == col("label")
    conditions = {
        "n_true": is_true,
        "n_predicted": is_predicted,
        "n_correct": is_true & is_predicted,
    }
    n_true, n_predicted, n_correct = (col(name) for name in conditions)
    return (
        matrix.withColumn("label", _explode_polarities())
        .groupBy("label")
        .agg(
            *[
                F.sum(when(cond, col("n"))).alias(name)
                for name, cond in conditions.items()
            ]
        )
        .withColumns(
            {
                "precision": try_divide(n_correct, n_predicted),
                "recall": try_divide(n_correct, n_true),
                "f1": try_divide(2 * n_correct, n_true + n_predicted),
            }
        )
    )


def _explode_polarities() -> Column:
    return explode(lit(list(POLARITIES)))


def _build_polarity_grid(spark: SparkSession, row_dim: str, col_dim: str) -> DataFrame:
    one_row = spark.range(0, 1, numPartitions=1)
    return one_row.select(_explode_polarities().alias(row_dim)).withColumn(
        col_dim, _explode_polarities()
    )


def _build_confusion_matrix(
    df: DataFrame, row_dim: str, col_dim: str, count_col: str, **extra_aggs: Column
) -> DataFrame:
    """Count all nine label pairs, including empty cells, with each cell's `share` of its row."""
    counts = df.groupBy(row_dim, col_dim).agg(
        count("*").alias(count_col),
        *[agg.alias(name) for name, agg in extra_aggs.items()]
    )
    cells = _build_polarity_grid(df.sparkSession, row_dim, col_dim).join(
        counts, [row_dim, col_dim], "left"
    )
    share = try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(row_dim))
    ).alias("share")
    return cells.fillna(0, count_col).select(
        row_dim, col_dim, count_col, share, *extra_aggs
    )
