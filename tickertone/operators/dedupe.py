"""Deduplication to one row per key.

Uses aggregations instead of windows: partial aggregation reduces each key to one row per task
before the shuffle, so even a key with billions of duplicates causes no skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, preserving nulls, plus per-key `aggregates`.

    The `order_by` columns must be non-null, and rows that tie within a key must be identical.
    """
    return _pick_per_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`. See `first_per_key` for details."""
    return _pick_per_key(max_by, df, keys, order_by, aggregates)


def _pick_per_key(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [c for c in df.columns if c not in keys]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Aggregate each column separately so the optimizer can prune unused ones.
        deduped = grouped.agg(
            *[agg_fn(c, order_by[0]).alias(c) for c in value_cols], *extra_aggs
        )
    else:
        row = agg_fn(struct(*value_cols), struct(*order_by)).alias("_row")
        deduped = grouped.agg(row, *extra_aggs).select(*keys, "_row.*", *aggregates)
    return deduped.select(*df.columns, *aggregates)
