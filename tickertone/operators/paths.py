"""Unweighted single-source shortest paths in a directed graph made mostly of long chains.

Breadth-first search would need one Spark job per hop of the longest chain. Instead, one incoming
edge is selected per node, pointer doubling computes the resulting path lengths in a logarithmic
number of joins, and edges are relaxed until no shorter path is found.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last, row_number, struct, when

from tickertone.operators.dedupe import first_per_key
from tickertone.operators.joins import lookup_join
from tickertone.operators.sequences import with_chunks
from tickertone.workspace import ScratchDirectory, checkpoint, checkpoint_with_metrics


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return (node, hops) for every node reachable through edges (parent, node, guess).

    A null parent marks an edge from the source. `guess` is a hint for the expected traversal
    order; a good hint reduces runtime but never changes the result.
    """
    edges = checkpoint(
        edges.groupBy("parent", "node").agg(F.min("guess").alias("guess"))
    )
    candidates = edges.withColumn("is_inner", col("parent").isNotNull())
    parent_edges = first_per_key(candidates, ["node"], ["is_inner", "guess"]).drop(
        "is_inner"
    )
    while True:
        parent_edges = checkpoint(parent_edges)
        hops = _path_lengths(parent_edges)
        updates, metrics = checkpoint_with_metrics(
            _relax_edges(edges, hops), n=count("*")
        )
        if not metrics["n"]:
            return hops
        parent_edges = parent_edges.join(updates, "node", "left_anti").unionByName(
            updates
        )


def _initial_pointer_jumps(parent_edges: DataFrame) -> DataFrame:
    """Return (node, parent, hops), compressing chains of edges consecutive in `guess` order."""
    window = Window.partitionBy("chunk").orderBy("guess", "node")
    continues_chain = (col("parent") == lag("node").over(window)).eqNullSafe(True)
    flagged = with_chunks(parent_edges, ["guess", "node"]).withColumns(
        {"follows": continues_chain, "place": row_number().over(window).cast("bigint")}
    )
    chain_head = last(when(~col("follows"), struct("parent", "place")), True).over(
        window
    )
    hops = (col("place") - col("head.place") + 1).alias("hops")
    return flagged.withColumn("head", chain_head).select("node", "head.parent", hops)


def _path_lengths(parent_edges: DataFrame) -> DataFrame:
    """Return (node, hops) for nodes whose parent edges lead back to the source."""
    is_resolved = col("parent").isNull()
    with ScratchDirectory(parent_edges.sparkSession) as scratch:
        jumps, n_resolved = scratch.table(_initial_pointer_jumps(parent_edges)), None
        while True:
            parents = jumps.toDF("parent", "grandparent", "further_hops")
            doubled = lookup_join(
                jumps.filter(~is_resolved), parents, ["parent"], "inner"
            ).select("node", "grandparent", col("hops") + col("further_hops"))
            jumps = scratch.table(jumps.filter(is_resolved).union(doubled))
            prev_n_resolved, n_resolved = n_resolved, jumps.filter(is_resolved).count()
            # Path lengths are contiguous, so if doubling resolves no new node, only cycles remain.
            if n_resolved == prev_n_resolved:
                return checkpoint(jumps.filter(is_resolved).select("node", "hops"))


def _relax_edges(edges: DataFrame, hops: DataFrame) -> DataFrame:
    """Return the best incoming edge for each node whose current distance can be improved."""
    candidates = lookup_join(
        edges, hops.toDF("parent", "parent_hops"), ["parent"], "inner"
    )
    best = first_per_key(candidates, ["node"], ["parent_hops", "parent"]).join(
        hops, "node", "left"
    )
    is_shorter = col("hops").isNull() | (col("parent_hops") + 1 < col("hops"))
    return best.filter(is_shorter).select(*edges.columns)
