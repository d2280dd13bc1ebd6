"""Weighted PageRank using iterative joins."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from tickertone.operators.joins import lookup_join
from tickertone.workspace import ScratchDirectory, checkpoint, checkpoint_with_metrics

MAX_LINKS_PER_TASK = 2_000_000
_MIN_LINKS_PER_TASK = 50_000
_STEPS_PER_CHECKPOINT = 6


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    links_per_task: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Return (node, in_degree, rank) for distinct edges (source, target, weight).

    Edges must not include self-loops. Ranks sum to 1, and each is within the relative `tolerance`
    of its limit. Dangling nodes (no outgoing edges) distribute their rank evenly to all nodes.

    The iteration solves `mass = 1 + damping * inflow`, which gives unnormalized ranks, so no step
    needs a global sum. Masses increase monotonically, and once no mass grows by more than some
    epsilon in an iteration, the relative error of every mass is at most that epsilon.
    """
    edges = checkpoint(edges)
    nodes, metrics = checkpoint_with_metrics(
        _build_nodes(edges, links_per_task),
        n_links=F.sum(col("in_degree") + 1),
        has_hubs=bool_or(col("n_slices") > 1),
    )
    keys = ["id", "slice"] if metrics["has_hubs"] else ["id"]
    spark = edges.sparkSession
    iter_session = _create_iteration_session(
        spark, metrics["n_links"] or 0, links_per_task
    )
    with ScratchDirectory(spark) as scratch, ScratchDirectory(
        iter_session
    ) as iter_scratch:
        iter_nodes = iter_scratch.table(nodes.select("id", "n_slices"))
        links = (
            iter_scratch.table(_build_links(edges, nodes)).repartition(*keys).persist()
        )
        try:
            masses, total = _converge(
                iter_nodes, links, keys, damping, tolerance / (1 + tolerance)
            )
        finally:
            links.unpersist()
        rank = (col("mass") / lit(total)).alias("rank")
        return checkpoint(
            nodes.join(scratch.table(masses), "id").select("node", "in_degree", rank)
        )


def _create_iteration_session(
    spark: SparkSession, n_links: int, links_per_task: int
) -> SparkSession:
    """Create a dedicated session in which every iteration uses the same static plan.

    The links are then shuffled only once, each iteration's sums are co-partitioned with them,
    and all iterations reuse the same generated code.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_links // _MIN_LINKS_PER_TASK
    )
    n_partitions = max(2, parallelism, math.ceil(n_links / links_per_task))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.codegen.useIdInClassName", False)
    session.conf.set("spark.sql.constraintPropagation.enabled", False)
    return session


def _build_nodes(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Assign each node an integer `id` and enough salt buckets (`n_slices`) for its out-edges."""
    endpoints = edges.select(col("source").alias("node"), "weight").unionByName(
        edges.select(col("target").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        count_if(col("weight").isNull()).alias("in_degree"),
        F.sum("weight").alias("out_weight"),
        (floor(count("weight") / links_per_task) + 1).cast("int").alias("n_slices"),
    )
    return nodes.withColumn("id", monotonically_increasing_id())


def _build_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Normalize edge weights and add zero-weight self-loops so no iteration drops a node."""
    with_source = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    )
    targets = nodes.select("node", "id").toDF("target", "to")
    transitions = lookup_join(with_source, targets, ["target"]).select(
        "id",
        pmod(F.hash("to"), col("n_slices")).alias("slice"),
        "to",
        (col("weight") / col("out_weight")).alias("share"),
    )
    return transitions.union(nodes.select("id", lit(0), "id", lit(0.0)))


def _converge(
    nodes: DataFrame, links: DataFrame, keys: list[str], damping: float, max_rise: float
) -> tuple[DataFrame, float | None]:
    """Iterate until convergence and return each node's (id, mass) and the total mass."""
    is_self_loop = col("id") == col("to")
    aggregates = [
        (1 + damping * F.sum(col("share") * col("mass"))).alias("mass"),
        F.max(when(is_self_loop, col("mass"))).alias("mass_before"),
        F.max(when(is_self_loop, col("n_slices"))).alias("n_slices"),
    ]
    salts = explode(sequence(lit(0), col("n_slices") - 1))
    n_unconverged = count_if(col("mass") - col("mass_before") > max_rise)

    masses = nodes.select("id", "n_slices", lit(1.0).alias("mass"))
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            if "slice" in keys:
                masses = masses.withColumn("slice", salts)
            contributions = links.join(masses.hint("shuffle_hash"), keys)
            masses = contributions.groupBy(col("to").alias("id")).agg(*aggregates)
        masses, metrics = checkpoint_with_metrics(
            masses, n_rising=n_unconverged, total=F.sum("mass")
        )
        if not metrics["n_rising"]:
            return masses.select("id", "mass"), metrics["total"]
