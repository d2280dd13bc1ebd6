"""Helpers for merging the spans to remove from documents and extracting the remaining content."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    sequence,
    transform,
)

from tickertone.llm.records import Records, by_document, make_records
from tickertone.llm.text_blocks import run_starts
from tickertone.workspace import ScratchDirectory, checkpoint

# Spans are zero-based, half-open intervals: [start, end).
SPAN_DTYPE = np.dtype([("doc_id", np.int64), ("start", np.int32), ("end", np.int32)])
SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def merged(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them sorted by document and start."""
    spans = spans.take(np.lexsort((spans["start"], spans["doc_id"])))
    doc_offsets = np.cumsum(run_starts(spans["doc_id"])) << 32
    running_max_end = np.maximum.accumulate(spans["end"] + doc_offsets)
    is_start = np.ones(len(spans), bool)
    is_start[1:] = (spans["start"] + doc_offsets)[1:] > running_max_end[:-1]
    ends = (running_max_end - doc_offsets)[np.roll(is_start, -1)]
    return make_records(
        SPAN_DTYPE,
        doc_id=spans["doc_id"][is_start],
        start=spans["start"][is_start],
        end=ends,
    )


def merge_spans_by_document(spans: Records, n_expected: float) -> DataFrame:
    """Return (doc_id, spans) with the merged, sorted spans of each document that has any."""
    span_lists = spans.regroup(SPAN_DTYPE, by_document, n_expected, combine=merged).map(
        _to_span_lists
    )
    with ScratchDirectory(spans.source.sparkSession) as scratch:
        return checkpoint(
            scratch.table(span_lists.to_frame(f"doc_id LONG, spans {SPANS_TYPE}"))
        )


def _to_span_lists(spans: np.ndarray) -> pa.RecordBatch:
    doc_starts = np.flatnonzero(run_starts(spans["doc_id"]))
    pairs = pa.StructArray.from_arrays([spans["start"], spans["end"]], ["start", "end"])
    span_lists = pa.ListArray.from_arrays(np.append(doc_starts, len(spans)), pairs)
    return pa.record_batch({"doc_id": spans["doc_id"][doc_starts], "spans": span_lists})


def with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's `spans` (empty if it has none) and their total length as `n_removed`."""
    # Force a sort-merge join: spans compress so well that Spark would otherwise underestimate the
    # table's size and broadcast it.
    joined = df.join(spans.hint("merge"), "doc_id", "left")
    filled = joined.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))
    total = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return filled.withColumn("n_removed", total)


def slice_between_spans(
    spans: Column, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of the segments before each span and after the last one.

    Each segment is extracted with `slice_fn(position, length)`, where `position` is one-based.
    """

    def slice_segment(index: Column) -> Column:
        start = coalesce(get(spans, index - 1).end, lit(0))
        return slice_fn(start + 1, coalesce(get(spans, index).start, size) - start)

    return transform(sequence(lit(0), F.size(spans)), slice_segment)
