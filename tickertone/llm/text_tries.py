"""Exact duplicate detection with radix tries. Full texts are compared, never just their hashes.

Texts are range-partitioned into ranges of roughly equal size. Each boundary is the shortest prefix
that separates two ranges: a byte or two where texts are sparse, and longer where many share a
prefix. Each range is then inserted into one compressed trie, whose terminal nodes store the
smallest id for their text.

Each task deduplicates its own rows before the shuffle to limit skew. Even a text that makes up a
third of the corpus is sent to its range only once per block, and its other copies are shuffled
without their text.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from tickertone.llm.text_blocks import group_batches_by, mix64, small_batches
from tickertone.operators.numbering import number_rows
from tickertone.workspace import checkpoint_with_metrics

RANGE_BYTES = 32 * 2**20

# Range boundaries are broadcast. At 64 bytes each, this limit caps the broadcast at 64 MB.
MAX_RANGES = 2**20
MAX_TASKS = 2**15

_PREFIX_BYTES = 56
_SAMPLES_PER_RANGE = 32

# Per-row memory overhead in a trie, excluding the text.
_ROW_BYTES = 256


class _Node:
    """A trie node with incoming edge `label`. `first` is the smallest id of a text ending here."""

    __slots__ = ("label", "children", "first")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.first: int | None = None


class RadixTrie:
    """A compressed trie that maps each distinct byte string to its smallest inserted id."""

    def __init__(self):
        self._root = _Node(b"")

    def insert(self, text: bytes, doc_id: int) -> None:
        """Insert a text, splitting an edge if the text matches only part of its label."""
        node, offset = self._root, 0
        while offset < len(text):
            child = node.children.get(text[offset])
            if child is None:
                child = node.children[text[offset]] = _Node(text[offset:])
            elif not text.startswith(child.label, offset):
                prefix_length = _common_prefix_length(child.label, text, offset)
                split_node = _Node(child.label[:prefix_length])
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = node.children[text[offset]] = split_node
            node, offset = child, offset + len(child.label)
        if node.first is None or doc_id < node.first:
            node.first = doc_id

    def firsts(self) -> Iterator[int]:
        """Yield the smallest id of each distinct text."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            if node.first is not None:
                yield node.first


def _common_prefix_length(label: bytes, text: bytes, at: int) -> int:
    """Return the length in bytes of the common prefix of `label` and `text[at:]`."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = min((low + high + 1) // 2, 2 * low + 8)
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def flag_duplicates(df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Replace `text` with `is_duplicate`, true if a row with a smaller `doc_id` has the same text.

    Ids must be unique, and both ids and texts must be non-null. All other columns are shuffled
    with the texts, so keep them to a minimum.
    """
    min_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sample_range_boundaries(df, range_bytes, min_ranges)
    bounds_bc = df.sparkSession.sparkContext.broadcast(bounds)
    n_ranges = len(bounds) + 1

    def deduplicate_locally(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _blocks(small_batches(batches), range_bytes):
            for batch, is_duplicate in zip(block, _duplicate_masks(block)):
                key_range = [
                    bisect_right(bounds_bc.value, key)
                    for key in batch["key"].to_pylist()
                ]
                hash_range = mix64(batch["doc_id"].to_numpy()) % np.uint64(n_ranges)
                candidate_indices = pa.array(np.arange(len(batch)), mask=is_duplicate)
                yield pa.record_batch(
                    {
                        "range": np.where(is_duplicate, hash_range, key_range).astype(
                            np.int32
                        ),
                        "doc_id": batch["doc_id"],
                        "text": batch["text"].take(candidate_indices),
                        "row": batch["row"],
                    }
                )

    row = struct(*[name for name in df.columns if name != "text"]).alias("row")
    text = col("text").cast("binary")
    keyed_df = df.select(
        col("doc_id").cast("long"), text, _sort_key().alias("key"), row
    )
    row_type = keyed_df.schema["row"].dataType.simpleString()
    # Sort so that a retried task builds the same blocks and writes the same rows.
    ranged_df = keyed_df.sortWithinPartitions("doc_id").mapInArrow(
        deduplicate_locally, f"range INT, doc_id LONG, text BINARY, row {row_type}"
    )
    shuffled_df = ranged_df.repartitionById(
        min(n_ranges, MAX_TASKS), "range"
    ).sortWithinPartitions("range")
    flagged_df = shuffled_df.mapInArrow(
        _flag_duplicates_by_range, f"row {row_type}, is_duplicate BOOLEAN"
    )
    return flagged_df.select("row.*", "is_duplicate")


def sample_range_boundaries(
    df: DataFrame, range_bytes: int, min_ranges: int
) -> list[bytes]:
    """Return the shortest prefixes that split the distinct texts into similarly sized ranges.

    Texts are sampled with probability proportional to their size. The sample affects only load
    balancing, not which rows are flagged as duplicates.
    """
    weight = octet_length("text").cast("long") + _ROW_BYTES
    n_bytes = df.agg(F.sum(weight)).first()[0] or 0
    n_ranges = min(max(min_ranges, math.ceil(n_bytes / range_bytes)), MAX_RANGES)
    bytes_per_sample = max(1, n_bytes // (n_ranges * _SAMPLES_PER_RANGE))
    sample_df = df.filter(pmod(xxhash64("text"), lit(bytes_per_sample)) < weight)
    keys_df, metrics = checkpoint_with_metrics(
        sample_df.select(_sort_key().alias("key")).distinct(), n=count("*")
    )
    step = max(2, math.ceil(metrics["n"] / n_ranges))
    ranked_df = number_rows(keys_df, ["key"], "rank").filter(col("rank") % step < 2)
    key_pairs = (
        ranked_df.groupBy(floor(col("rank") / step))
        .agg(F.min("key"), F.max("key"))
        .collect()
    )
    return sorted(
        bytes(upper_key[: len(commonprefix([lower_key, upper_key])) + 1])
        for _, lower_key, upper_key in key_pairs
        if lower_key != upper_key
    )


def _sort_key() -> Column:
    """Return the text's prefix plus its hash, so texts sharing a template can span ranges."""
    prefix = col("text").cast("binary").substr(1, _PREFIX_BYTES)
    return concat(prefix, unhex(F.hex(xxhash64("text"))))


def _blocks(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    block, block_bytes = [], 0
    for batch in batches:
        block.append(batch)
        block_bytes += batch["text"].nbytes + len(batch) * _ROW_BYTES
        if block_bytes >= n_bytes:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def _duplicate_masks(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    """Return a duplicate mask per batch, comparing across all batches. Null texts are flagged."""
    trie, batch_ids = RadixTrie(), []
    for batch in batches:
        batch_ids.append(batch["doc_id"].to_numpy().copy())
        for doc_id, text in zip(batch_ids[-1].tolist(), batch["text"].to_pylist()):
            if text is not None:
                trie.insert(text, doc_id)
    is_duplicate = ~np.isin(
        np.concatenate(batch_ids), np.fromiter(trie.firsts(), np.int64), kind="sort"
    )
    return np.split(
        is_duplicate, np.cumsum([len(ids) for ids in batch_ids[:-1]], dtype=np.int64)
    )


def _flag_duplicates_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag duplicates one range at a time, keeping only one copy of each text in memory."""

    def buffer_rows(
        range_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in range_batches:
            row_arrays.append(pa.concat_arrays([batch["row"]]))
            yield batch

    for range_batches in group_batches_by(batches, "range"):
        row_arrays: list[pa.Array] = []
        for is_duplicate, rows in zip(
            _duplicate_masks(buffer_rows(range_batches)), row_arrays
        ):
            yield pa.record_batch({"row": rows, "is_duplicate": is_duplicate})
