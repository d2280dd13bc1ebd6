"""Named model training jobs that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tickertone.learning import (
    calibration,
    classifiers,
    engagement,
    naive_bayes,
    topics,
)
from tickertone.models.token_weights import post_model
from tickertone.sources.datasets import read_table, table_path
from tickertone.sources.files import write_parquet
from tickertone.workspace import resolve_output_dir


def fit_token_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "learned",
    output: str | None = None
) -> DataFrame:
    """Fit and save token weights from stored labels; load with `post_model(spark, output, name)`."""
    weights = naive_bayes.fit_likelihood_weights(
        read_table(spark, data_dir, "polar_tweets")
    )
    model_weights = weights.select(lit(name).alias("model_name"), "*").drop("n_posts")
    write_parquet(
        model_weights, table_path(resolve_output_dir(spark, output), "model_weights")
    )
    return weights


def calibrate_post_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature that calibrates the post model's probabilities to the stored labels."""
    labelled = read_table(spark, data_dir, "polar_tweets")
    return calibration.fit_temperature(labelled, post_model(spark, data_dir))


def cluster_news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster market news into eight topics by text alone and list each topic's top terms."""
    return topics.cluster_topics(read_table(spark, data_dir, "news_corpus"))
