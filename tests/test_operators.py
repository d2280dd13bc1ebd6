"""Test the generic operators against pure-Python references, with skewed keys and long chains."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from tests import by_hand
from tests.support import assert_rows, get_final_plan
from tickertone.operators import joins
from tickertone.operators.components import connected_components
from tickertone.operators.dedupe import first_per_key, last_per_key
from tickertone.operators.numbering import number_rows, top_per_key
from tickertone.operators.pagerank import pagerank
from tickertone.operators.paths import shortest_hops
from tickertone.operators.sequences import collapse_runs
from tickertone.session import overriding


def make_skewed_df(spark, n_rows=30_000):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    return spark.range(n_rows, numPartitions=16).select(
        "id", key, sha2(F.hex("id"), 256)
    )


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = spark.createDataFrame(
        [(1, 1, 2, None), (1, 2, 1, "x"), (1, 3, 1, None)], list("kabv")
    )
    assert_rows(first_per_key(df, ["k"], ["a"], n=count("*")), [(1, 1, 2, None, 3)])
    assert_rows(last_per_key(df, ["k"], ["a"]), [(1, 3, 1, None)])
    assert_rows(first_per_key(df, ["k"], ["b", "a"]), [(1, 2, 1, "x")])


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    df = number_rows(
        make_skewed_df(spark).select("key", "id"), [desc("key"), "id"], "n", 100
    )
    sort_keys = sorted((-(row_id % 3 and row_id), row_id) for row_id in range(30_000))
    assert_rows(
        df, [(n, -key, row_id) for n, (key, row_id) in enumerate(sort_keys, 100)]
    )
    max_partition_rows = (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 5_000


def test_top_per_key_applies_limit_before_shuffle(spark):
    plan = get_final_plan(
        top_per_key(make_skewed_df(spark), ["key"], ["id"], 1_000, "rank")
    )
    assert "1000, Partial" in plan.split("Exchange")[1]


def test_top_per_key_applies_large_limit_per_task_first(spark, many_partitions):
    df = make_skewed_df(spark, 60_000).select("id", "key")
    top_df = top_per_key(df, ["key"], [desc("id")], 1_001, "rank")
    hot_key_rows = [
        (i, 0, rank) for rank, i in enumerate(range(59_997, -1, -3)[:1_001], 1)
    ]
    assert_rows(top_df, hot_key_rows + [(i, i, 1) for i in range(60_000) if i % 3])
    first_shuffle = get_final_plan(top_df).split("Exchange")[-1].splitlines()[0]
    assert "_task" in first_shuffle


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_allows_aqe_skew_join(spark, how):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = make_skewed_df(spark)
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"], how)
    aggregated_df = joined_df.groupBy("key").agg(F.max(struct(*joined_df.columns)))
    with overriding(spark, skew_conf):
        assert "skew=true" in get_final_plan(aggregated_df)


@pytest.mark.parametrize(
    ("join", "kept"),
    [
        (
            lambda df, ids: joins.size_aware_lookup_join(
                df, ids, ["key"], 800, "inner"
            ),
            range(100),
        ),
        (
            lambda df, ids: joins.size_aware_lookup_join(df, ids, ["key"], 800),
            range(200),
        ),
        (lambda df, ids: joins.semi_join_ids(df, ids, "key", 100), range(100)),
        (lambda df, ids: joins.anti_join_ids(df, ids, "key", 100), range(100, 200)),
    ],
    ids=["inner", "left", "left_semi", "left_anti"],
)
def test_measured_size_prevents_broadcast_despite_low_estimate(
    spark, monkeypatch, join, kept
):
    def make_exploded_keys(n_rows):
        return spark.range(1).select(
            explode(sequence("id", lit(n_rows - 1))).alias("key")
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 799)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 99)
    joined_df = join(make_exploded_keys(200), make_exploded_keys(100))
    assert "Broadcast" not in get_final_plan(joined_df)
    assert_rows(joined_df, [(key,) for key in kept])


def test_skew_join_is_used_when_lookup_exceeds_broadcast_limit(spark):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = make_skewed_df(spark)
    n_bytes = joins.MAX_BROADCAST_BYTES + 1
    joined_df = joins.size_aware_lookup_join(
        df, df.groupBy("key").count(), ["key"], n_bytes
    )
    with overriding(spark, skew_conf):
        assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (2, False)])
def test_ids_are_broadcast_only_within_limit(spark, monkeypatch, limit, is_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    df = spark.range(6)
    ids = spark.createDataFrame([(1,), (4,), (4,), (None,)], "id BIGINT")
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = joins.filter_by_ids(df, ids, "id")
        assert ("Broadcast" in get_final_plan(filtered_df)) == is_broadcast
        assert_rows(filtered_df, [(1,), (4,)])
        assert_rows(joins.anti_join_ids(df, ids, "id", 3), [(0,), (2,), (3,), (5,)])


def test_collapse_runs_merges_across_chunks(spark, many_partitions):
    rng = Random(1)
    run_values = rng.choices([None, 1, 2], k=90)
    histories = {
        "busy": [value for value in run_values for _ in range(rng.choice([1, 9]))],
        "steady": [1] * 300 + [2] + [1] * 200,
        **{
            f"quiet{length}": rng.choices([None, 1], k=length) for length in range(1, 9)
        },
    }
    expected = []
    for key, values in histories.items():
        start = 0
        for run_no, (value, run) in enumerate(groupby(values), 1):
            end = start + len(list(run))
            prev_row = {"at": start - 1, "value": values[start - 1]} if start else None
            next_row = {"at": end} if end < len(values) else None
            expected.append(
                (key, run_no, value, end - start, {"at": start}, prev_row, next_row)
            )
            start = end
    rows = [
        (key, pos, v)
        for key, values in histories.items()
        for pos, v in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "key STRING, at INT, value INT")
    assert_rows(collapse_runs(df, ["key"], ["at"], ["value"]), expected)


@pytest.mark.parametrize("links_per_task", [1_000_000, 60])
def test_pagerank_with_hubs_cycles_and_dangling_nodes(spark, links_per_task):
    rng = Random(1)
    edges = Counter(tuple(rng.sample(range(80), 2)) for _ in range(90))
    edges.update([(0, n) for n in range(1, 100)] + [(n, 1) for n in range(40, 90)] * 5)
    edges.update([(200, 201), (201, 200), (1, 200)])
    rows = [(*edge, weight) for edge, weight in edges.items()]
    edges_df = spark.createDataFrame(rows, ["source", "target", "weight"])
    ranks = pagerank(edges_df, links_per_task=links_per_task).collect()
    assert {row.node: row.rank for row in ranks} == pytest.approx(
        by_hand.pagerank(edges), rel=0.01
    )
    assert sum(row.rank for row in ranks) == pytest.approx(1)


def test_connected_components_of_shuffled_chain_star_and_pair(spark):
    chain = Random(1).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, n) for n in range(500, 600)],
        (700, 701),
        (701, 700),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, ["node", "neighbour"])
    )
    assert_rows(
        result_df,
        [
            (node, min(component))
            for node, component in by_hand.find_connected_components(edges).items()
        ],
    )


@pytest.mark.parametrize("n_guesses", [1, 7])
def test_shortest_hops_recovers_from_wrong_initial_guesses(spark, n_guesses):
    chain = [
        (None, 0, 0),
        *[(node, node + 1, 1 + node % n_guesses) for node in range(300)],
    ]
    shortcuts_and_cycles = [
        (3, 200, 9),
        (11, 10, 0),
        (300, 300, 0),
        (500, 501, 0),
        (501, 500, 0),
    ]
    edges = spark.createDataFrame(
        chain + shortcuts_and_cycles, "parent INT, node INT, guess INT"
    )
    expected = [(node, node + 1 if node < 200 else node - 195) for node in range(301)]
    assert_rows(shortest_hops(edges), expected)
