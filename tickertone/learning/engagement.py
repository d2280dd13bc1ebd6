"""Predict post engagement (likes) from features available at posting time.

A logistic regression combines three features: author history, verified status and a text score.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    tanh,
    when,
)

from tickertone.functions.times import utc_midnight
from tickertone.learning.naive_bayes import fit_classifier
from tickertone.models.token_weights import TokenModel
from tickertone.operators.joins import lookup_join
from tickertone.posts.stored import get_latest_posts
from tickertone.session import run_concurrently
from tickertone.workspace import checkpoint, checkpoint_with_metrics

# Smooth each author's mean lift with a prior equivalent to this many average posts.
_PRIOR_POSTS = 2.0


def predict_engagement(
    stored_posts: DataFrame, cutoff: date, min_likes: int = 20
) -> DataFrame:
    """Train on posts before `cutoff` and return (tweet_id, engaged, p_engaged) for the rest."""
    posts = _with_lift(stored_posts, cutoff, min_likes)
    train_df = posts.filter(col("lift").isNotNull())
    holdout_df = posts.filter(col("lift").isNull())

    # The text model's scores are over-optimistic on its own training data. To avoid leakage, fit
    # it on half of the training posts and fit the regression on the other half.
    in_text_split = F.hash("tweet_id") >= 0
    outcome = when(col("engaged"), "liked").otherwise("ignored")
    text_train_df = train_df.filter(in_text_split).withColumn("outcome", outcome)
    totals = train_df.groupBy("username").agg(
        F.sum("lift").alias("total"), count("*").alias("n")
    )
    author_stats, text_model = run_concurrently(
        stored_posts.sparkSession,
        lambda: checkpoint(totals),
        lambda: fit_classifier(
            text_train_df, "tweet", "outcome", ["ignored", "liked"], masks_text=True
        ),
    )

    examples = _with_features(train_df.filter(~in_text_split), author_stats, text_model)
    p_engaged = _fit_engagement_probability(examples).alias("p_engaged")
    return _with_features(holdout_df, author_stats, text_model).select(
        "tweet_id", "engaged", p_engaged
    )


def _with_lift(stored_posts: DataFrame, cutoff: date, min_likes: int) -> DataFrame:
    """Return each post's latest version, with `lift` (mean-centred log-likes) if before `cutoff`."""
    is_train = col("created_at") < utc_midnight(cutoff)
    posts, metrics = checkpoint_with_metrics(
        get_latest_posts(stored_posts)
        .dropna(subset=["created_at", "like_cnt"])
        .select(
            "tweet_id",
            "username",
            "verified",
            coalesce("tweet", lit("")).alias("tweet"),
            (col("like_cnt") >= min_likes).alias("engaged"),
            when(is_train, log1p(greatest("like_cnt", lit(0)))).alias("log_likes"),
        ),
        mean=avg("log_likes"),
    )
    return posts.withColumn("lift", col("log_likes") - lit(metrics["mean"]))


def _with_features(
    posts: DataFrame, author_stats: DataFrame, text_model: TokenModel
) -> DataFrame:
    # Leave-one-out: exclude each training post from its author's stats, as holdout posts are.
    other_lift = col("total") - coalesce("lift", lit(0.0))
    n_others = col("n") - col("lift").isNotNull().cast("int")
    features = array(
        coalesce(other_lift / (n_others + _PRIOR_POSTS), lit(0.0)),
        col("verified").eqNullSafe(True).cast("double"),
        tanh(
            col("logits")[1]
            - col("logits")[0]
            - (text_model.bias[1] - text_model.bias[0])
        ),
    )
    enriched_df = lookup_join(
        text_model.with_logits(posts, "tweet"), author_stats, ["username"]
    )
    return enriched_df.select("tweet_id", "engaged", features.alias("features"))


def _fit_engagement_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression and return P(engaged) as an expression over `features`."""
    labelled = examples.select(
        array_to_vector(col("features")), col("engaged").cast("double")
    )
    labelled, metrics = checkpoint_with_metrics(
        labelled.toDF("features", "label"), n=count("*")
    )
    if not metrics["n"]:
        return lit(0.5)
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(labelled)
    weights = model.coefficients.toArray().tolist()
    logit = model.intercept + sum(
        w * col("features")[index] for index, w in enumerate(weights)
    )
    return 1 / (1 + exp(-logit))
