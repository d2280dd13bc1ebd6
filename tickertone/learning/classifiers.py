"""Time-based holdout: train on data before a cutoff date and predict from that date onward."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from tickertone.functions.scores import POLARITIES
from tickertone.functions.times import utc_midnight
from tickertone.learning.naive_bayes import fit_classifier, with_prediction
from tickertone.posts.stored import get_latest_labelled_posts
from tickertone.workspace import checkpoint


def predict_holdout_posts(labelled: DataFrame, cutoff: date) -> DataFrame:
    """Train on posts before `cutoff`; return each holdout post's stored and predicted polarity."""
    is_train = (col("created_at") < utc_midnight(cutoff)).alias("is_earlier")
    posts_with_text = get_latest_labelled_posts(labelled).filter(
        col("tweet").isNotNull()
    )
    posts = checkpoint(
        posts_with_text.select("tweet_id", "polarity", "tweet", is_train)
    )
    model = fit_classifier(
        posts.filter("is_earlier"), "tweet", "polarity", masks_text=True
    )
    return with_prediction(
        posts.filter(~col("is_earlier")).drop("is_earlier"), "tweet", model
    )


def predict_holdout_articles(
    corpus: DataFrame, annotations: DataFrame, cutoff: date
) -> DataFrame:
    """Train on articles before `cutoff`; return holdout predictions, with labels where present."""
    articles = (
        corpus.filter(col("news").isNotNull())
        .join(annotations.filter(col("label").isin(*POLARITIES)), "article_id", "left")
        .select(
            "article_id",
            "dt",
            "label",
            concat_ws(" ", "synopsis", "news").alias("text"),
        )
    )
    train_df = articles.filter((col("dt") < cutoff) & col("label").isNotNull())
    model = fit_classifier(train_df, "text", "label")
    return with_prediction(
        articles.filter(col("dt") >= cutoff).drop("dt"), "text", model
    )
