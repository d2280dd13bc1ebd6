"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, when

from tickertone.operators.joins import lookup_join
from tickertone.workspace import ScratchDirectory, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected edges (node, neighbour).

    Each component is identified by its smallest node.
    """
    edges = edges.select(
        greatest("node", "neighbour").alias("high"),
        least("node", "neighbour").alias("low"),
    )
    with ScratchDirectory(edges.sparkSession) as scratch:
        while True:
            min_neighbours, metrics = checkpoint_with_metrics(
                _smallest_neighbours(edges), n_unsettled=count_if("unsettled")
            )
            if not metrics["n_unsettled"]:
                return min_neighbours.select("node", col("smallest").alias("component"))
            edges = scratch.table(_small_star(_large_star(edges, min_neighbours)))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Find the minimum of each node and its neighbours. At convergence, no node is `unsettled`."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    min_id = F.min("neighbour")
    max_id = F.max("neighbour")
    return adjacency.groupBy("node").agg(
        least(min_id, col("node")).alias("smallest"),
        ((min_id < col("node")) & (min_id < max_id)).alias("unsettled"),
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(
        edges, min_neighbours.withColumnRenamed("node", "low"), ["low"]
    )
    return joined.select("high", col("smallest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, ["high"])
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()
