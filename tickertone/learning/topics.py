"""Topic clustering for market news, using k-means on TF-IDF vectors."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    struct,
)

from tickertone.functions.text import tokens
from tickertone.news.articles import get_latest_articles
from tickertone.operators.numbering import top_per_key
from tickertone.workspace import checkpoint, checkpoint_with_metrics

# Hashing terms into this many features bounds the size of the centroids that each task holds.
N_DIMENSIONS = 2**15


def cluster_topics(
    corpus: DataFrame, n_topics: int = 8, n_terms: int = 10
) -> DataFrame:
    """Return (article_id, topic, topic_terms) for each latest article whose body has a token."""
    nonempty_articles = get_latest_articles(corpus).filter(
        col("news").rlike("[A-Za-z]")
    )
    terms = nonempty_articles.select("article_id", tokens(col("news")).alias("terms"))
    articles, metrics = checkpoint_with_metrics(terms, n=count("*"))
    assignments = (
        _assign_topics(articles, n_topics)
        if metrics["n"]
        else articles.withColumn("topic", lit(0))
    )
    assignments = checkpoint(assignments.withColumn("terms", array_distinct("terms")))
    # Safe to broadcast: there is only one small row per topic.
    topic_terms = broadcast(_extract_topic_terms(assignments, n_terms))
    return assignments.join(topic_terms, "topic").select(
        "article_id", "topic", "topic_terms"
    )


def _assign_topics(articles: DataFrame, n_topics: int) -> DataFrame:
    """Add a `topic` column by clustering the articles' TF-IDF vectors on cosine distance."""
    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=N_DIMENSIONS),
        IDF(inputCol="counts", outputCol="weighted", minDocFreq=2),
        VectorAssembler(inputCols=["weighted", "floor"], outputCol="features"),
        KMeans(
            k=n_topics,
            distanceMeasure="cosine",
            predictionCol="topic",
            tol=1e-3,
            seed=1,
        ),
    ]
    # Without this constant feature, an article with only very rare or very common terms would have
    # a zero vector, for which cosine distance is undefined.
    input_df = articles.withColumn("floor", lit(1e-3))
    model = Pipeline(stages=stages).fit(input_df)
    return model.transform(input_df).select(*articles.columns, "topic")


def _extract_topic_terms(assignments: DataFrame, n_terms: int) -> DataFrame:
    """Return each topic's top terms: those frequent in its articles and rare in other topics."""
    term_counts = (
        assignments.withColumn("term", explode("terms"))
        .groupBy("topic", "term")
        .count()
    )
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("term"))
    scored_terms = term_counts.withColumn("score", exclusivity**2 * col("count"))
    top_terms = top_per_key(
        scored_terms, ["topic"], [desc("score"), "term"], n_terms, "rank"
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        array_join(sorted_terms, " ").alias("topic_terms")
    )
