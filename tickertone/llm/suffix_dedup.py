"""Deduplicate byte substrings using a sparse suffix array.

Sorting the suffix at every byte would shuffle a hundred times the corpus size. Instead, each window
of `length` bytes selects a content-defined anchor (a minimizer): its half-length substring with the
smallest hash. Identical windows select the same anchor at the same offset, and adjacent windows
usually share one, which leaves about one anchor per quarter window.

1. Count anchors across the corpus. An anchor that occurs once cannot be part of a duplicate.
2. Shuffle the remaining anchors, with their surrounding bytes, into buckets by anchor key.
3. In each bucket, use `suffix_sort` to sort the suffixes after the anchors and the reversed
   prefixes before them. Two windows are equal if and only if their common prefixes are long enough
   in both orders.

An anchor in a very common line is a hot key that would fill its bucket with distinct contexts. Its
windows are partitioned by a hash of all their bytes instead, so a key can only be hot when its
records are identical, and those are resolved map-side by the task that extracts them.

Hashes are only used for partitioning and filtering. Every removal is verified by byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, octet_length, substring

from tickertone.llm.corpus import Corpus, let
from tickertone.llm.records import (
    FrequentKeys,
    Records,
    by_document,
    by_key_until_settled,
    make_records,
)
from tickertone.llm.spans import (
    SPAN_DTYPE,
    slice_between_spans,
    merge_spans_by_document,
    with_spans,
)
from tickertone.llm.suffix_sort import suffix_array
from tickertone.llm.text_blocks import (
    TextBlock,
    occurrence_counts,
    concat_ranges,
    rolling_hashes,
    run_starts,
    slices_by_size,
    small_batches,
    text_block,
    text_blocks,
)
from tickertone.workspace import ScratchDirectory

MATCH_BYTES = 100
MAX_ANCHOR_COUNT = 1024

# The `n_windows` consecutive windows from `start` share the anchor at `start + offset`. `settled`
# flags an anchor that is known to occur more than once.
_ANCHOR_FIELDS = [
    ("key", "u8"),
    ("doc_id", "i8"),
    ("start", "i4"),
    ("n_windows", "i2"),
    ("offset", "i2"),
    ("settled", "?"),
]
_ANCHOR = np.dtype(_ANCHOR_FIELDS)
_ANCHOR_BASE = 0x9E3779B1

# Batch sizes, in bytes, for scanning for anchors and for sorting their contexts.
_SCAN_BYTES = 2**15
_SORT_BYTES = 2**21


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = MATCH_BYTES,
    max_anchor_count: int = MAX_ANCHOR_COUNT,
) -> DataFrame:
    """Remove duplicate substrings and return (doc_id, n_bytes, kept, spans, n_removed).

    A byte of UTF-8 encoded text is removed if it is part of `length` consecutive bytes that also
    occur earlier, either in a document with a smaller id or at an earlier, possibly overlapping,
    position in the same document. `spans` holds the removed intervals. `kept` is binary because a
    span boundary may split a character. `max_anchor_count` only affects partitioning.

    Null texts are treated as empty, and texts shorter than `length` are unchanged. Texts of any
    length are processed in full. See `Corpus.of` for how null and duplicate ids are handled. Other
    columns are ignored, and empty input produces an empty result.
    """
    corpus = Corpus.of(documents)
    df = with_spans(corpus.texts, repeated_spans(corpus, length, max_anchor_count))

    def remove_spans(data: Column) -> Column:
        segments = slice_between_spans(
            col("spans"),
            F.length(data),
            lambda pos, n: substring(data, pos, n).cast("string"),
        )
        return array_join(segments, "").cast("binary")

    return df.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        let(col("text").cast("binary"), remove_spans).alias("kept"),
        "spans",
        "n_removed",
    )


def repeated_spans(
    corpus: Corpus, length: int = MATCH_BYTES, max_anchor_count: int = MAX_ANCHOR_COUNT
) -> DataFrame:
    """Return (doc_id, spans) for documents with duplicate substrings, as merged byte intervals."""
    if not 2 <= length < _SCAN_BYTES:
        raise ValueError(f"The length must be from 2 to {_SCAN_BYTES - 1} bytes")
    shape = _WindowShape(length)
    n_anchors = 2 * corpus.n_bytes / (shape.reach + 2)
    blocks = Records.read(corpus.texts, text_blocks)
    keys = blocks.map(lambda block: _anchors(block, shape)["key"])
    frequent = FrequentKeys.among(keys, max_anchor_count)

    shared_anchors = (
        blocks.map(partial(_anchors, shape=shape, frequent=frequent))
        .regroup(
            _ANCHOR, by_key_until_settled, n_anchors, combine=_resolve_shared_anchors
        )
        .map(lambda anchors: anchors.compress(anchors["settled"]))
        .regroup(_ANCHOR, by_document, n_anchors)
        .map(_anchors_by_document)
    )
    with ScratchDirectory(corpus.documents.sparkSession) as scratch:
        anchors_df = scratch.table(
            shared_anchors.to_frame("doc_id LONG, n_anchors LONG, anchors BINARY")
        )
        n_shared = anchors_df.agg(F.sum("n_anchors")).first()[0] or 0
        spans = (
            Records.read(corpus.texts.join(anchors_df, "doc_id"), small_batches)
            .flat_map(partial(_attach_contexts, shape=shape))
            .regroup(
                shape.dtype,
                by_key_until_settled,
                n_shared,
                partial(_mark_duplicate_windows, shape=shape),
            )
            .map(partial(_marked_spans, shape=shape))
        )
        return merge_spans_by_document(spans, n_shared)


@dataclass(frozen=True)
class _WindowShape:
    """Layout of a window of `length` bytes relative to its anchor."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        return self.length // 2

    @property
    def reach(self) -> int:
        """Maximum byte offset of an anchor within its window."""
        return self.length - self.anchor_bytes

    @property
    def dtype(self) -> np.dtype:
        """Record dtype for an anchor, its context bytes and a bitmask of duplicate windows."""
        marks = (self.reach // 8 + 1,)
        context = (self.reach + self.length,)
        return np.dtype(
            [*_ANCHOR_FIELDS, ("marks", "u1", marks), ("context", "u1", context)]
        )

    def covered(self, anchors: np.ndarray, n_extra: int = 0) -> np.ndarray:
        """Return a mask of each context's window starts and the `n_extra` positions after them."""
        positions = np.arange(self.reach + 1 + n_extra, dtype=np.int32)
        first = (self.reach - anchors["offset"].astype(np.int32))[:, None]
        return (positions >= first) & (
            positions < first + anchors["n_windows"][:, None] + n_extra
        )

    def marked(self, anchors: np.ndarray) -> np.ndarray:
        """Return a mask of the positions in each context where a duplicate window starts."""
        return np.unpackbits(anchors["marks"], axis=1, count=self.reach + 1).view(bool)


def _minimizer_positions(data: np.ndarray, shape: _WindowShape) -> np.ndarray:
    """Return the anchor position for the window at each byte, choosing the leftmost on ties."""
    positions = np.zeros(len(data), np.uint32)
    for start in range(0, len(data) - shape.length + 1, _SCAN_BYTES):
        chunk = data[start : start + _SCAN_BYTES + shape.length - 1].astype(np.uint32)
        hashes = rolling_hashes(chunk, shape.anchor_bytes, _ANCHOR_BASE) * np.uint32(
            _ANCHOR_BASE
        )
        minima = hashes.astype(np.uint64) << 32 | np.arange(
            start, start + len(hashes), dtype="u8"
        )
        width = 1
        while step := min(width, shape.reach + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions[start : start + len(minima)] = minima
    return positions


def _anchors(
    block: TextBlock, shape: _WindowShape, frequent: FrequentKeys | None = None
) -> np.ndarray:
    """Return one record for each run of consecutive windows that share an anchor.

    Runs with a frequent anchor are keyed by a hash of all their bytes, so they are only grouped
    with identical runs. The first occurrence of each such run in the block also emits one record
    per window, so that partial matches with other runs are still found.
    """
    positions = _minimizer_positions(block.data, shape)
    stops = np.maximum(block.bounds[1:] - shape.length + 1, block.bounds[:-1])
    is_boundary = np.append(run_starts(positions), True)
    is_boundary[block.bounds], is_boundary[stops] = True, True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    in_bounds = starts < stops[np.searchsorted(block.bounds, starts, side="right") - 1]
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    keys = block.hashes(positions[starts], np.full(len(starts), shape.anchor_bytes))

    if frequent:
        hot_runs = np.flatnonzero(frequent.magnitude(keys))
        keys[hot_runs] = block.hashes(
            starts[hot_runs], counts[hot_runs] + shape.length - 1, seed=1
        )
        first_runs = hot_runs[np.sort(np.unique(keys[hot_runs], return_index=True)[1])]
        window_starts = concat_ranges(starts[first_runs], counts[first_runs])
        keys = np.append(
            keys, block.hashes(window_starts, np.full(len(window_starts), shape.length))
        )
        starts = np.append(starts, window_starts)
        counts = np.append(counts, np.ones_like(window_starts))

    doc_indices = np.searchsorted(block.bounds, starts, side="right") - 1
    return make_records(
        _ANCHOR,
        key=keys,
        doc_id=block.doc_ids[doc_indices],
        start=starts - block.bounds[doc_indices],
        n_windows=counts,
        offset=positions[starts] - starts,
    )


def _resolve_shared_anchors(anchors: np.ndarray) -> np.ndarray:
    """Mark anchors whose key occurs more than once in this batch as `settled`.

    Emits a placeholder with no windows for each such key, so other batches can still match it.
    """
    unresolved = np.flatnonzero(~anchors["settled"])
    shared = unresolved[occurrence_counts(anchors["key"][unresolved]) > 1]
    anchors["settled"][shared] = True
    placeholders = make_records(_ANCHOR, key=np.unique(anchors["key"][shared]))
    return np.append(
        anchors.compress(~anchors["settled"] | (anchors["n_windows"] > 0)), placeholders
    )


def _anchors_by_document(anchors: np.ndarray) -> pa.RecordBatch:
    anchors = anchors.take(np.lexsort((anchors["start"], anchors["doc_id"])))
    doc_starts = np.flatnonzero(run_starts(anchors["doc_id"]))
    packed = pa.array(
        [group.tobytes() for group in np.split(anchors, doc_starts[1:])], pa.binary()
    )
    counts = np.diff(doc_starts, append=len(anchors))
    return pa.record_batch(
        {
            "doc_id": anchors["doc_id"][doc_starts],
            "n_anchors": counts,
            "anchors": packed,
        }
    )


def _attach_contexts(
    batch: pa.RecordBatch, shape: _WindowShape
) -> Iterator[np.ndarray]:
    """Attach the bytes of each anchor's windows, aligned on the anchor and zero-padded."""
    block = text_block(batch)
    anchors = np.frombuffer(b"".join(batch["anchors"].to_pylist()), _ANCHOR)
    text_starts = np.repeat(block.bounds[:-1], batch["n_anchors"].to_numpy())
    positions = text_starts + anchors["start"] + anchors["offset"]
    padded = np.pad(block.data, (shape.reach, shape.length))
    contexts = sliding_window_view(padded, shape.reach + shape.length)
    for rows in slices_by_size(
        np.full(len(anchors), contexts.shape[1]), 8 * _SORT_BYTES
    ):
        chunk = anchors[rows]
        context = contexts[positions[rows]] * shape.covered(chunk, shape.length - 1)
        fields = {name: chunk[name] for name in _ANCHOR.names if name != "settled"}
        yield make_records(shape.dtype, **fields, context=context)


def _mark_duplicate_windows(anchors: np.ndarray, shape: _WindowShape) -> np.ndarray:
    """Mark windows that duplicate an earlier window in this batch.

    An anchor is flagged as `settled` once all its windows are duplicates.
    """
    unresolved = np.flatnonzero(~anchors["settled"])
    shared = unresolved[occurrence_counts(anchors["key"][unresolved]) > 1]
    shared = shared[
        np.lexsort([anchors[name][shared] for name in ("start", "doc_id", "key")])
    ]
    boundaries = np.append(
        np.flatnonzero(run_starts(anchors["key"][shared])), len(shared)
    )
    for groups in slices_by_size(np.diff(boundaries) * shape.length, _SORT_BYTES):
        rows = shared[boundaries[groups.start] : boundaries[groups.stop]]
        chunk = anchors.take(rows)
        is_duplicate = _find_duplicate_windows(chunk, shape) | shape.marked(chunk)
        anchors["marks"][rows] = np.packbits(is_duplicate, axis=1)
        resolved = rows[is_duplicate.sum(axis=1) == chunk["n_windows"]]
        anchors["settled"][resolved] = True
        anchors["key"][resolved], anchors["context"][resolved] = 0, 0
    return anchors


def _find_duplicate_windows(anchors: np.ndarray, shape: _WindowShape) -> np.ndarray:
    """Return a mask of the windows that also occur in an earlier row.

    `anchors` must be sorted by key and then by corpus position.
    """
    context = anchors["context"]
    covered = shape.covered(anchors)
    forward = _LcpIntervals(context[:, shape.reach :], anchors["key"])
    backward = _LcpIntervals(context[:, shape.reach - 1 :: -1], anchors["key"])
    is_duplicate = covered.copy()
    for position in range(shape.reach + 1):
        rows = np.flatnonzero(covered[:, position])
        n_before = shape.reach - position
        n_after = shape.length - n_before
        class_ids = backward.classes(rows, n_before) << 32 | forward.classes(
            rows, n_after
        )
        _, first_indices = np.unique(class_ids, return_index=True)
        is_duplicate[rows[first_indices], position] = False
    return is_duplicate


class _LcpIntervals:
    """Longest common prefix (LCP) intervals of a suffix array."""

    def __init__(self, suffixes: np.ndarray, groups: np.ndarray):
        order, self._shared = suffix_array(np.ascontiguousarray(suffixes), groups)
        self._ranks = np.argsort(order)

    def classes(self, rows: np.ndarray, n_bytes: int) -> np.ndarray:
        """Return each row's equivalence class id, based on its group and first `n_bytes` bytes."""
        return np.cumsum(self._shared < n_bytes)[self._ranks[rows]]


def _marked_spans(anchors: np.ndarray, shape: _WindowShape) -> np.ndarray:
    """Return the byte span covered by each run of duplicate windows."""
    rows, positions = np.nonzero(
        np.diff(shape.marked(anchors), prepend=False, append=False)
    )
    rows = rows[::2]
    context_starts = anchors["start"][rows] + anchors["offset"][rows] - shape.reach
    starts = context_starts + positions[::2]
    ends = context_starts + positions[1::2] - 1 + shape.length
    return make_records(
        SPAN_DTYPE, doc_id=anchors["doc_id"][rows], start=starts, end=ends
    )
