"""Group billions of small records by packing many into each Spark row.

Deduplication needs a record for every word in the corpus. As individual Spark rows, these would be
several times the size of the corpus. Instead, a task serializes its records for each bucket into
one row of compressed columns, Spark shuffles those rows, and the reducer reads one bucket at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2

from tickertone.llm.text_blocks import run_starts, group_batches_by, mix64
from tickertone.workspace import checkpoint_with_metrics

BUCKET_BYTES = 32 * 2**20

# Maximum number of buckets a block is split into per shuffle. Larger bucket counts use additional
# shuffles, so each row still holds many records regardless of corpus size.
MAX_FAN_OUT = 4096

# Beyond this many buckets each task handles several, which bounds Spark's shuffle block index.
MAX_TASKS = 2**15

# At nine bytes per frequent key and one per slot, this caps the broadcast at 26 MB.
MAX_FREQUENT_KEYS = 2**21
_SLOTS_PER_KEY = 4
_MIN_SLOTS = 2**20

Partitioner = Callable[[np.ndarray], np.ndarray]
Combiner = Callable[[np.ndarray], np.ndarray]


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a record array with the length of the first given field. Omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def by_document(records: np.ndarray) -> np.ndarray:
    """Partition records by a hash of `doc_id`."""
    return mix64(records["doc_id"])


def by_key_until_settled(records: np.ndarray) -> np.ndarray:
    """Partition by `key`, but distribute `settled` records by document as they need no co-location."""
    return np.where(records["settled"], by_document(records), records["key"])


@dataclass(frozen=True)
class Records:
    """A lazy collection of record arrays, generated by `produce` from each partition of `source`.

    Steps between two shuffles run in one Python worker. Partitions are sorted before they are
    read, so a task retried after executor loss writes identical rows.
    """

    source: DataFrame
    produce: Callable[[Iterable[pa.RecordBatch]], Iterable]

    @classmethod
    def read(cls, documents: DataFrame, produce: Callable) -> "Records":
        """Create records from a DataFrame with one row per `doc_id`."""
        return cls(documents.sortWithinPartitions("doc_id"), produce)

    def map(self, step: Callable) -> "Records":
        """Apply a function to every block."""
        return self.flat_map(lambda block: [step(block)])

    def flat_map(self, step: Callable[..., Iterable]) -> "Records":
        """Apply a function that maps each block to zero or more blocks."""
        produce = self.produce
        return Records(
            self.source,
            lambda batches: (out for block in produce(batches) for out in step(block)),
        )

    def to_frame(self, schema: str) -> DataFrame:
        """Convert the blocks, which must be Arrow batches, to a DataFrame."""
        produce = self.produce
        return self.source.mapInArrow(lambda batches: iter(produce(batches)), schema)

    def regroup(
        self,
        dtype: np.dtype,
        partitioner: Partitioner,
        n_expected: float,
        combine: Combiner | None = None,
    ) -> "Records":
        """Shuffle records into blocks of about `BUCKET_BYTES`, co-locating equal partition keys.

        `combine` runs on every block before and after each shuffle. Use it to resolve duplicates
        of a hot key on the map side, so they never reach that key's bucket.
        """
        min_buckets = int(
            self.source.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_buckets = max(
            min_buckets, math.ceil(n_expected * dtype.itemsize / BUCKET_BYTES)
        )
        strides = [1]
        while strides[0] * MAX_FAN_OUT < n_buckets:
            strides.insert(0, strides[0] * MAX_FAN_OUT)
        n_buckets = math.ceil(n_buckets / strides[0]) * strides[0]

        records = self.map(combine) if combine else self
        for stride in strides:
            records = records._shuffled(dtype, partitioner, n_buckets, stride)
            records = records.map(combine) if combine else records
        return records

    def _shuffled(
        self, dtype: np.dtype, partitioner: Partitioner, n_buckets: int, stride: int
    ) -> "Records":
        """Shuffle each record into the range of `stride` buckets that contains its final bucket."""
        produce = self.produce

        def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for block_index, block in enumerate(filter(len, produce(batches))):
                buckets = (
                    (partitioner(block) >> 32) * np.uint64(n_buckets) >> 32
                ).astype(np.int32)
                targets = (
                    buckets - buckets % stride + (partition_id + block_index) % stride
                )
                yield _serialize_block(
                    block, targets, origin=(partition_id << 32) + block_index
                )

        def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (
                _deserialize_bucket(list(bucket), dtype)
                for bucket in group_batches_by(batches, "target")
            )

        fields = ", ".join(f"`{name}` BINARY" for name in dtype.names)
        serialized = self.source.mapInArrow(
            serialize, f"target INT, origin LONG, n_records LONG, {fields}"
        )
        shuffled = serialized.repartitionById(min(n_buckets, MAX_TASKS), "target")
        return Records(shuffled.sortWithinPartitions("target", "origin"), deserialize)


def _serialize_block(
    block: np.ndarray, targets: np.ndarray, origin: int
) -> pa.RecordBatch:
    order = np.sort(targets.astype(np.int64) << 32 | np.arange(len(block))).astype(
        np.uint32
    )
    targets = targets[order]
    bucket_starts = np.flatnonzero(run_starts(targets))
    columns = {
        "target": targets[bucket_starts],
        "origin": np.full(len(bucket_starts), origin),
        "n_records": np.diff(bucket_starts, append=len(block)),
    }
    codec = pa.Codec("zstd")
    for name in block.dtype.names:
        chunks = np.split(block[name].take(order, axis=0), bucket_starts[1:])
        compressed = [
            codec.compress(_encode_byte_planes(name, chunk), asbytes=True)
            for chunk in chunks
        ]
        columns[name] = pa.array(compressed, pa.binary())
    return pa.record_batch(columns)


def _encode_byte_planes(name: str, values: np.ndarray) -> bytes:
    """Apply byte-stream-split encoding, grouping bytes by position. Delta-encode `doc_id` first."""
    if name == "doc_id":
        values = np.diff(values, prepend=0)
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _deserialize_bucket(batches: list[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    bucket = np.empty(
        sum(batch["n_records"].to_numpy().sum() for batch in batches), dtype
    )
    codec, offset = pa.Codec("zstd"), 0
    for batch in batches:
        for row, n_records in enumerate(batch["n_records"].to_pylist()):
            for name in dtype.names:
                field = bucket[name][offset : offset + n_records]
                raw = codec.decompress(
                    batch[name][row].as_buffer(), field.nbytes, asbytes=True
                )
                planes = np.frombuffer(raw, np.uint8).reshape(field.itemsize, -1)
                values = planes.T.copy().view(field.dtype).reshape(field.shape)
                field[:] = np.cumsum(values) if name == "doc_id" else values
            offset += n_records
    return bucket


@dataclass(frozen=True)
class FrequentKeys:
    """A size-bounded broadcast lookup of very frequent hashes, identical for every task.

    It is only used to mitigate skew from hot keys and does not affect results. If too many keys are
    frequent, the threshold is doubled until they fit. Each omitted key then accounts for a tiny
    fraction of all occurrences.
    """

    listing: Broadcast

    @classmethod
    def among(cls, keys: Records, min_count: int) -> "FrequentKeys":
        """Find keys that occur at least `min_count` times, counting only blocks where they repeat."""

        def count_repeated_keys(hashes: np.ndarray) -> pa.RecordBatch:
            values, counts = np.unique(hashes, return_counts=True)
            return pa.record_batch(
                {"key": values[counts > 1].view(np.int64), "n": counts[counts > 1]}
            )

        counts = keys.map(count_repeated_keys).to_frame("key LONG, n LONG")
        frequent = (
            counts.groupBy("key")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") >= min_count)
        )
        key_magnitudes = frequent.select(
            "key", floor(log2("n")).cast("byte").alias("magnitude")
        )
        key_magnitudes, metrics = checkpoint_with_metrics(key_magnitudes, n=count("*"))
        if metrics["n"] > MAX_FREQUENT_KEYS:
            levels, sizes = zip(
                *sorted(
                    key_magnitudes.groupBy("magnitude").count().collect(), reverse=True
                )
            )
            n_retained_levels = sum(n <= MAX_FREQUENT_KEYS for n in accumulate(sizes))
            key_magnitudes = key_magnitudes.filter(
                col("magnitude") > levels[n_retained_levels]
            )
        sorted_keys, magnitudes = (
            column.to_numpy() for column in key_magnitudes.toArrow().sort_by("key")
        )
        slots = np.zeros(
            max(_MIN_SLOTS, _SLOTS_PER_KEY << (len(sorted_keys) - 1).bit_length()), bool
        )
        slots[sorted_keys & (len(slots) - 1)] = True
        return cls(
            counts.sparkSession.sparkContext.broadcast((slots, sorted_keys, magnitudes))
        )

    def magnitude(self, keys: np.ndarray) -> np.ndarray:
        """Return floor(log2(count)) for each frequent key, and 0 for all other keys."""
        (slots, sorted_keys, magnitudes), keys = self.listing.value, keys.view(np.int64)
        candidates = np.flatnonzero(slots[keys & (len(slots) - 1)])
        result = np.zeros(len(keys), np.int8)
        indices = np.minimum(
            np.searchsorted(sorted_keys, keys[candidates]), len(sorted_keys) - 1
        )
        result[candidates] = magnitudes[indices] * (
            sorted_keys[indices] == keys[candidates]
        )
        return result
