"""Traverse each run's pagination cursors from its first page to find unreachable pages."""

from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    struct,
    when,
)

from tickertone.operators.joins import anti_join_ids, filter_by_ids, lookup_join
from tickertone.operators.paths import shortest_hops
from tickertone.search.pages import PAGE_KEY, decode_pages
from tickertone.workspace import checkpoint, checkpoint_with_metrics

# Maximum number of pages per run to collect into a single row (a few megabytes).
MAX_PAGES_PER_ROW = 50_000

_TRAVERSAL_SCHEMA = "ARRAY<STRUCT<page_no: BIGINT, hops: INT, dangling: BOOLEAN>>"


def compute_cursor_hops(
    responses: DataFrame, max_pages_in_row: int = MAX_PAGES_PER_ROW
) -> DataFrame:
    """Return (run_id, page_no, hops, dangling) for every ingested page.

    `hops` is the length of the shortest cursor path from an initial request to the page, or null
    if the page is unreachable. A `dangling` page returned a cursor that its run never used. Nearly
    all runs are short enough to traverse in one pass; the few longer ones are traversed with joins.
    """
    return compute_decoded_cursor_hops(
        decode_pages(responses, [], []), max_pages_in_row
    )


def compute_decoded_cursor_hops(
    decoded: DataFrame, max_pages_in_row: int = MAX_PAGES_PER_ROW
) -> DataFrame:
    """Like `compute_cursor_hops`, for pages whose `next_token` is already decoded."""
    pages = checkpoint(
        decoded.select(*PAGE_KEY, "request_token", "next_token").distinct()
    )
    long_runs, metrics = checkpoint_with_metrics(
        pages.groupBy("run_id").count().filter(col("count") > max_pages_in_row),
        n=count("*"),
    )
    page_hops = _traverse_short_runs(
        anti_join_ids(pages, long_runs, "run_id", metrics["n"])
    )
    if metrics["n"]:
        page_hops = page_hops.unionByName(
            _traverse_long_runs(filter_by_ids(pages, long_runs, "run_id"))
        )
    return page_hops


def _traverse_short_runs(pages: DataFrame) -> DataFrame:
    element_type = pa.struct(
        [("page_no", pa.int64()), ("hops", pa.int32()), ("dangling", pa.bool_())]
    )

    @arrow_udf(_TRAVERSAL_SCHEMA)
    def traverse_runs(runs: pa.Array) -> pa.Array:
        return pa.array(
            [_bfs_cursors(run) for run in runs.to_pylist()], pa.list_(element_type)
        )

    run_pages = collect_list(struct("page_no", "request_token", "next_token")).alias(
        "run"
    )
    return (
        pages.groupBy("run_id")
        .agg(run_pages)
        .select("run_id", inline(traverse_runs("run")))
    )


def _bfs_cursors(run_pages: list[dict]) -> list[tuple[int, int | None, bool]]:
    """Traverse one run's cursors breadth-first. The cursor of an initial request is None."""
    adjacency = defaultdict(list, {None: []})
    for page in run_pages:
        adjacency[page["request_token"]].append(page["next_token"])
    hops, queue = {None: 0}, deque([None])
    while queue:
        token = queue.popleft()
        for next_token in adjacency.get(token, ()):
            if next_token not in hops:
                hops[next_token] = hops[token] + 1
                queue.append(next_token)
    return [
        (
            page["page_no"],
            hops.get(page["request_token"]),
            page["next_token"] not in adjacency,
        )
        for page in run_pages
    ]


def _traverse_long_runs(pages: DataFrame) -> DataFrame:
    def build_cursor_key(token_col: str) -> Column:
        return concat(col("run_id").cast("string"), lit(":"), token_col)

    edges = pages.select(
        *PAGE_KEY,
        build_cursor_key("request_token").alias("parent"),
        build_cursor_key("next_token").alias("node"),
    )
    node_hops = shortest_hops(
        edges.dropna(subset="node").withColumn("guess", struct(*PAGE_KEY))
    )
    used_cursors = edges.select(
        col("parent").alias("node"), lit(True).alias("used")
    ).distinct()
    page_hops = lookup_join(
        lookup_join(edges, node_hops.toDF("parent", "hops"), ["parent"]),
        used_cursors,
        ["node"],
    )
    return page_hops.select(
        *PAGE_KEY,
        when(col("parent").isNull(), 0)
        .otherwise(col("hops"))
        .cast("int")
        .alias("hops"),
        (col("node").isNotNull() & col("used").isNull()).alias("dangling"),
    )
