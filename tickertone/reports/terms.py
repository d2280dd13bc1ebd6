"""Term frequency reports for labelled posts and news articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, desc, explode, year

from tickertone.functions.scores import POLARITIES, polarity_counts
from tickertone.functions.text import mask, tokens
from tickertone.news.articles import get_latest_articles
from tickertone.operators.joins import with_group_totals
from tickertone.operators.numbering import top_per_key
from tickertone.posts.stored import get_latest_labelled_posts


def find_distinctive_terms(
    labelled: DataFrame, n: int = 25, min_posts: int = 5
) -> DataFrame:
    """Return the top `n` terms per polarity, by post count relative to the other polarities."""
    terms = explode(array_distinct(tokens(mask(col("tweet"))))).alias("term")
    candidates = (
        get_latest_labelled_posts(labelled)
        .select("tone", terms)
        .groupBy("term")
        .agg(count("*").alias("n_posts"), *polarity_counts(*POLARITIES))
        .toDF("term", "n_posts", *POLARITIES)
        .unpivot(["term", "n_posts"], list(POLARITIES), "polarity", "n_with")
        .filter(col("n_with") >= min_posts)
        .withColumn("n_other", col("n_posts") - col("n_with"))
        .withColumn("ratio", (col("n_with") + 1) / (col("n_other") + 1))
    )
    ranked = top_per_key(
        candidates, ["polarity"], [desc("ratio"), "term"], n, "term_rank"
    )
    return ranked.select("polarity", "term_rank", "term", "n_with", "n_other", "ratio")


def find_frequent_terms_by_year(
    corpus: DataFrame, min_share: float = 0.0045, min_term_length: int = 4
) -> DataFrame:
    """Return the terms that make up at least `min_share` of each year's news tokens.

    The counts are exact: for a natural-language vocabulary, partial aggregation before the
    shuffle is as cheap as an approximate sketch.
    """
    counts = (
        get_latest_articles(corpus)
        .select(year("dt").alias("year"), explode(tokens(col("news"), min_term_length)))
        .toDF("year", "term")
        .groupBy("year", "term")
        .agg(count("*").alias("approx_count"))
    )
    with_totals = with_group_totals(counts, ["year"], n_terms=F.sum("approx_count"))
    return with_totals.filter(col("approx_count") >= min_share * col("n_terms"))
