"""Consecutive global row numbering and top-N rows per group."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tickertone.workspace import checkpoint_with_metrics

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits,
# and the partition id in the upper bits.
_ROW_INDEX_BITS = 33

# `approx_top_k` counts are exact for up to this many distinct items.
_MAX_RANGES = 1_000_000

# Config key for the largest rank limit that Spark pushes down before a window's shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Prepend a column `name` of consecutive row numbers from `start`, ordered by `order_by`.

    An unpartitioned window would sort the whole table in one task. Instead, each range partition
    is sorted and numbered by its own task, and only the partition sizes are collected. The
    checkpoint fixes the sampled range boundaries, so the numbers are stable across reads.
    """
    return number_rows_with_metrics(df, order_by, name, start)[0]


def number_rows_with_metrics(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 1,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `number_rows`, but also return `n_rows` and `aggregates` computed in the same pass."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partition_id = shiftright("_place", _ROW_INDEX_BITS).cast("int")
    indexed, metrics = checkpoint_with_metrics(
        sorted_df.withColumn("_place", monotonically_increasing_id()),
        sizes=call_function(
            "approx_top_k", partition_id, lit(_MAX_RANGES), lit(_MAX_RANGES)
        ),
        n_rows=count("*"),
        **aggregates,
    )
    partition_sizes = dict(metrics.pop("sizes"))
    if sum(partition_sizes.values()) != metrics["n_rows"]:
        raise ValueError(f"Rows can be numbered in at most {_MAX_RANGES} partitions")
    counts = (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0)))
    offsets = from_json(
        lit(json.dumps([*accumulate(counts, initial=start)])), "ARRAY<BIGINT>"
    )
    row_number = offsets[partition_id] + col("_place") % 2**_ROW_INDEX_BITS
    return indexed.select(row_number.alias(name), *df.columns), metrics


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `rank_col`.

    To limit skew, each task sends at most `n` rows per key to the final window. Spark does this
    automatically for small `n`; for larger `n`, rows are first ranked within each partition.
    """

    def take_top_n(candidates: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("_task", spark_partition_id())
        df = take_top_n(with_partition_id, *keys, "_task").drop("_task", rank_col)
    return take_top_n(df, *keys)
