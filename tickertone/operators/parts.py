"""Split slow work into batches so a job can write each one before starting the next."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickertone.workspace import ScratchDirectory


@contextmanager
def in_parts(rows: DataFrame, key: str, n_parts: int) -> Iterator[Iterator[DataFrame]]:
    """Hash-partition `rows` by `key` into batches that are readable within the `with` block.

    Each batch is written to separate files, so reading one does not scan the others.
    """
    if n_parts <= 1:
        yield iter([rows] * n_parts)
        return
    partitioned = rows.withColumn("part_no", pmod(xxhash64(key), lit(n_parts)))
    with ScratchDirectory(rows.sparkSession) as scratch:
        staged = scratch.table(partitioned.hint("rebalance", "part_no"), "part_no")
        yield (
            staged.filter(col("part_no") == i).drop("part_no") for i in range(n_parts)
        )
