"""Build and analyse the graph of mentions between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, count, explode, greatest, least

from tickertone.functions.text import ascii_lower, extract_mentions
from tickertone.operators.components import connected_components
from tickertone.operators.joins import with_group_totals
from tickertone.operators.pagerank import pagerank
from tickertone.posts.stored import get_latest_posts
from tickertone.workspace import checkpoint


def build_mention_edges(stored: DataFrame) -> DataFrame:
    """Return (source, target) mention edges for each deduplicated post, excluding self-mentions."""
    mentions = extract_mentions(col("tweet")).alias("names")
    posts = get_latest_posts(stored.select("id", "tweet_id", "username", mentions))
    source = ascii_lower(col("username")).alias("source")
    edges = posts.select(source, explode("names").alias("target"))
    return edges.filter(col("source") != col("target"))


def influence(stored: DataFrame) -> DataFrame:
    """Compute each account's PageRank, weighting edges by the number of mentioning posts."""
    edges = (
        build_mention_edges(stored)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return pagerank(edges).toDF("account", "n_mentioners", "influence")


def find_mutual_mention_components(stored: DataFrame) -> DataFrame:
    """Find connected components of mutual mentions, each identified by its first account."""
    is_forward = col("source") < col("target")
    mutual_edges = checkpoint(
        build_mention_edges(stored)
        .groupBy(least("source", "target"), greatest("source", "target"))
        .agg((bool_or(is_forward) & bool_or(~is_forward)).alias("mutual"))
        .filter("mutual")
        .drop("mutual")
        .toDF("node", "neighbour")
    )
    endpoints = mutual_edges.select(explode(array("node", "neighbour")).alias("node"))
    degrees = endpoints.groupBy("node").agg(count("*").alias("n_partners"))
    members = degrees.join(connected_components(mutual_edges), "node")
    return with_group_totals(members, ["component"], circle_size=count("*")).select(
        col("node").alias("account"),
        "n_partners",
        col("component").alias("circle"),
        "circle_size",
    )
