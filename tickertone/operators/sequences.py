"""Find runs of equal values (gaps and islands) in per-key histories too large for one task.

Rows are range-partitioned by key and sort order into similarly sized chunks. Each chunk is
processed independently, and only its first and last runs are compared across a key's chunks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)


def with_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` into task-sized chunks and add the partition id as `chunk`.

    Range boundaries are resampled on every execution, so reference the result only once.
    """
    return df.repartitionByRange(*order_by).withColumn("chunk", spark_partition_id())


def with_chunk_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `chunk`, increasing in sort order, and `piece`, the run number per key and chunk."""
    chunked = with_chunks(df, [*keys, *order_by])
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(*order_by)
    value = struct(*value_cols)
    flagged = chunked.withColumn(
        "_starts", ~value.eqNullSafe(lag(value).over(chunk_window))
    )
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return flagged.withColumn("piece", count_if("_starts").over(running_window)).drop(
        "_starts"
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive rows with equal values (null-safe) into one row per run.

    The output has the key and value columns, `run_no` (from 1), `n_rows`, and structs of the
    `order_by` columns: `first` for the run's first row, `previous` for the row before the run
    (including that row's values) and `next` for the row after the run.
    """
    chunk_runs = (
        with_chunk_runs(df, keys, order_by, value_cols)
        .groupBy(*keys, "chunk", "piece", *value_cols)
        .agg(
            count("*").alias("n_rows"),
            F.min(struct(*order_by)).alias("first"),
            F.max(struct(*order_by, *value_cols)).alias("last"),
        )
    )
    return (
        _merge_runs_across_chunks(chunk_runs, keys, value_cols)
        .groupBy(*keys, "run_no", *value_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first").alias("first"),
            min_by("previous", "chunk").alias("previous"),
            max_by("next", "chunk").alias("next"),
        )
    )


def _merge_runs_across_chunks(
    runs: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add `run_no`, `previous` and `next` to each partial run, resolved across chunk boundaries."""
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy("piece")
    runs = runs.withColumns(
        {
            "previous": lag("last").over(chunk_window),
            "next": lead("first").over(chunk_window),
        }
    )

    # A key's boundary runs share one window partition; interior runs stay partitioned by chunk.
    is_first = col("previous").isNull()
    is_last = col("next").isNull()
    runs = runs.withColumn("_inner_of", when(~is_first & ~is_last, col("chunk")))
    boundary_window = Window.partitionBy(*keys, "_inner_of").orderBy("chunk", "piece")
    value = struct(*value_cols)
    changed = ~value.eqNullSafe(lag(value).over(boundary_window))
    runs = runs.withColumns(
        {
            "_new_runs": when(is_first, changed.cast("long")).otherwise(
                col("piece") - 1
            ),
            "previous": coalesce("previous", lag("last").over(boundary_window)),
            "next": coalesce("next", lead("first").over(boundary_window)),
        }
    ).withColumn("_runs_so_far", F.sum("_new_runs").over(boundary_window))

    return runs.withColumn(
        "run_no", first("_runs_so_far").over(chunk_window) + col("piece") - 1
    )
