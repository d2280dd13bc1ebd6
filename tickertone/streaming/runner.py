"""Helpers for writing streams to tables with exactly-once semantics across restarts and replays."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tickertone.session import overriding
from tickertone.sources.tables import AppendTable, KeyedTable
from tickertone.workspace import is_local_mode

# Keyword arguments for `DataStreamWriter.trigger`, such as {"processingTime": "5 minutes"}.
Trigger = Mapping[str, Any]

# Process all available input, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Rows can arrive days late and must not be dropped, so there is no watermark to evict state.
# RocksDB keeps the state on disk, allowing it to grow beyond executor memory.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_trigger(interval: str | None) -> Trigger:
    """Return a processing-time trigger for `interval` (e.g. "5 minutes"), or available-now if unset."""
    return {"processingTime": interval} if interval else AVAILABLE_NOW_TRIGGER


@dataclass(frozen=True)
class StreamingTable:
    """A table and the streaming query that keeps it up to date."""

    table: AppendTable | KeyedTable
    query: StreamingQuery

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the table's rows."""
        self.query.awaitTermination()
        return self.table.read()


def start_foreach_batch(
    stream_df: DataFrame,
    table: AppendTable | KeyedTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingTable:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    The checkpoint is stored inside the table's directory, so the table stays in sync with the
    batch IDs already processed.
    """
    spark = stream_df.sparkSession
    default_conf = dict(_STATE_STORE_CONFIG)
    if is_local_mode(spark):
        # State partitions are never coalesced, and 200 state stores are excessive on one machine.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_conf = {
        key: value
        for key, value in default_conf.items()
        if spark.conf.get(key, None) is None
    }
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with overriding(spark, missing_conf):
        return StreamingTable(
            table, writer.start(checkpointLocation=table.folder.child("_progress"))
        )


def start_merge_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    compute_changes: Callable[[DataFrame], DataFrame],
    trigger: Trigger,
) -> StreamingTable:
    """Merge each micro-batch's changes into the table, using the batch ID as the table version."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table_version = table.version()
        if table_version is None or table_version < batch_id:
            table.merge(compute_changes(batch_df), batch_id)
        else:
            # The batch is already merged, but must still be evaluated to advance the streaming state.
            batch_df.write.save(format="noop", mode="append")

    return start_foreach_batch(stream_df, table, merge_batch, trigger)


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the batch where it first arrives.

    Rows with a null in any of the columns are dropped.

    `dropDuplicates` would shuffle every duplicate of a row to one task. Partial aggregation
    collapses duplicates before the shuffle; a row is new if its first and last batch are the same.
    """
    timestamped_df = (
        stream_df.select(*columns).dropna().withColumn("_batch", current_timestamp())
    )
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return (
        timestamped_df.groupBy(*columns).agg(is_new).filter("_is_new").drop("_is_new")
    )
