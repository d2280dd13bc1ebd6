"""Column and partitioning helpers for building query plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, when
from pyspark.sql.types import StructType

_MIN_SPLIT_BYTES = 4 * 2**20


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    The optimizer inlines a regular column's expression into every filter that references it,
    but never inlines the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types. Raise if any is missing."""
    return df.select(*schema.names).to(schema)


def explode_offsets(df: DataFrame, start: int, end: int) -> DataFrame:
    """Repeat each row for every `offset` from `start` to `end`, inclusive.

    Shifting a period's totals by the offset and regrouping computes rolling sums and lags
    with a regular aggregation, avoiding a range join or a window over the whole series.
    """
    return df.withColumn("offset", explode(sequence(lit(start), lit(end))))


def value_at_offset(column: str, offset: int) -> Column:
    """Return an aggregate that selects `column` at `offset`. Use after `explode_offsets`."""
    return F.max(when(col("offset") == offset, col(column)))


def repartition_if_small(df: DataFrame, *keys: str, by_file: bool = False) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive per-row work.

    Skip the shuffle if the input is large enough for Spark to create a split per core or, with
    `by_file`, if it has at least one file per core.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if by_file and len(df.inputFiles()) >= n_cores:
        return df
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = int(str(n_bytes)) < n_cores * _MIN_SPLIT_BYTES
    return df.repartition(n_cores, *keys) if is_small else df
