"""Skew-tolerant joins, where a single key may hold a third of the left side's rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from tickertone.workspace import checkpoint

# Maximum number of integer ids to broadcast (tens of megabytes as a hash table).
MAX_BROADCAST_IDS = 2_000_000

# Maximum size of a broadcast table, measured in bytes of row data.
MAX_BROADCAST_BYTES = 64 * 2**20

# Maximum number of ids to inline in an IN predicate, which a scan can test against Bloom filters.
MAX_LISTED_IDS = 5_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with few rows per key, allowing Spark to split skewed keys.

    Adaptive execution splits a skewed partition only if both sides come straight from a shuffle
    and no later step relies on the join's partitioning. Neither holds for a plain join to an
    aggregate on the same key. Adding a hash of the key to the join keys satisfies both, and gives
    the sort a fixed-width prefix when keys are long strings with a common prefix.
    """
    lookup = lookup.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    key_hash = xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def shuffle_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join, regardless of Spark's size estimates.

    Spark's estimates assume an exploded array yields one row. Without the hint, it could
    collect millions of rows on the driver to broadcast them.
    """
    return lookup_join(df, lookup.hint("merge"), keys, how)


def size_aware_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    n_bytes: float,
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table of at most `n_bytes`, broadcasting it if small to avoid a shuffle."""
    if n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(keys), how)
    return shuffle_lookup_join(df, lookup, keys, how)


def filter_by_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer `key` is in `ids`, using the id range to prune the scan."""
    n_ids, min_id, max_id = ids.agg(count(key), F.min(key), F.max(key)).first()
    in_range = df.filter(col(key).between(lit(min_id), lit(max_id)))
    return semi_join_ids(in_range, ids, key, n_ids)


def filter_by_sparse_ids(
    df: DataFrame, ids: DataFrame, key: str, n_ids: int
) -> DataFrame:
    """Like `filter_by_ids`, but for sparse ids. Small sets are pushed down as an IN predicate."""
    if n_ids > MAX_LISTED_IDS:
        return filter_by_ids(df, ids, key)
    return df.filter(
        isin_ids(key, (row[key] for row in ids.select(key).dropna().collect()))
    )


def isin_ids(key: str, ids: Iterable[int]) -> Column:
    """Build an IN predicate for integer ids, avoiding the JVM call per value that `isin` makes."""
    literals = ", ".join(f"{value:d}L" for value in ids)
    return F.expr(f"`{key}` IN ({literals})") if literals else lit(False)


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str, n_ids: int) -> DataFrame:
    """Keep rows whose integer `key` is in `ids`. `n_ids` is the precomputed id count."""
    return _join_ids(df, ids, key, n_ids, "left_semi")


def anti_join_ids(df: DataFrame, ids: DataFrame, key: str, n_ids: int) -> DataFrame:
    """Drop rows whose integer `key` is in `ids`. `n_ids` is the precomputed id count."""
    return _join_ids(df, ids, key, n_ids, "left_anti") if n_ids else df


def _join_ids(
    df: DataFrame, ids: DataFrame, key: str, n_ids: int, how: str
) -> DataFrame:
    ids = ids.select(key).filter(col(key).isNotNull())
    if n_ids <= MAX_BROADCAST_IDS:
        return df.join(broadcast(ids), key, how)
    return shuffle_lookup_join(df, ids.distinct(), [key], how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Drop rows whose `key` hash has no match in `keys_df`, ahead of expensive processing.

    Key hashes are broadcast, or shuffle-joined if `n_keys` exceeds the broadcast limit. Hash
    collisions can produce false positives, so an exact join must follow.
    """
    key_hashes = keys_df.select(xxhash64(key).alias("_wanted"))
    hashed = df.withColumn("_wanted", xxhash64(key))
    return semi_join_ids(hashed, key_hashes, "_wanted", n_keys).drop("_wanted")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window that runs each group in one task."""
    df = checkpoint(df)
    group_totals = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup_join(df, group_totals, keys)
