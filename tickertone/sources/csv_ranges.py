"""Parallel reads of large CSV files that may contain multiline records.

Spark splits a file into line-aligned byte ranges, and each line starts either inside or outside a
quoted field. Each line, and therefore each range, defines a transition from its starting quote
state to its ending one. A first pass computes this transition for every range. Composing the
transitions in file order gives each range its actual starting state. Each range then assembles its
own lines into records, so only records that cross a range boundary are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickertone.sources.files import Folder
from tickertone.workspace import checkpoint

RANGE_BYTES = 128 * 2**20

# The range size grows to cap the range count at twice this. A few bytes per range are broadcast.
MAX_RANGES = 2**19

# A quote opens only at the start of a field. Inside quotes, a backslash escapes the next character.
_QUOTED_TEXT_PATTERN = r'"(?:[^"\\]++|\\.?)*+'
FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"?)?+[^,\n]*+'
UNCLOSED_QUOTE_PATTERN = rf"(?s)\A(?:{FIELD_PATTERN},)*+{_QUOTED_TEXT_PATTERN}\z"

_RANGE_KEY_SCHEMA = "file_name STRING, start LONG"
_TRANSITIONS_SCHEMA = f"{_RANGE_KEY_SCHEMA}, range_id LONG, opens BOOLEAN, stays BOOLEAN, has_text BOOLEAN"
_FRAGMENTS_SCHEMA = (
    f"{_RANGE_KEY_SCHEMA}, text BINARY, begins BOOLEAN, ends BOOLEAN, is_header BOOLEAN"
)


@dataclass(frozen=True)
class LargeCsvFiles:
    """The uncompressed `.csv` files under a path that are larger than `range_bytes`."""

    spark: SparkSession
    path: str
    range_bytes: int

    @classmethod
    def under(cls, spark: SparkSession, path: str, range_bytes: int) -> Self | None:
        """Create an instance for `path`, or return None if the total file size fits in one range."""
        total_bytes = sum(Folder(spark, path).sizes().values())
        range_bytes = max(range_bytes, math.ceil(total_bytes / MAX_RANGES))
        return cls(spark, path, range_bytes) if total_bytes > range_bytes else None

    def hold_row(self) -> Column:
        """Return a predicate matching rows from these files. Spark uses it to prune the file list."""
        is_uncompressed = col("_metadata.file_name").endswith(".csv")
        return is_uncompressed & (col("_metadata.file_size") > self.range_bytes)

    def records(self, header: bool) -> DataFrame:
        """Return the raw records as (file_name, record) rows, skipping empty lines."""
        lines_df = self._lines()
        transitions_df = (
            _with_transitions(lines_df)
            .withColumn("has_text", col("line") != "")
            .drop("line")
        )
        ranges_df = checkpoint(
            _resolve_range_states(
                transitions_df.mapInArrow(
                    _compute_range_transitions, _TRANSITIONS_SCHEMA
                ),
                header,
            )
        )

        def read_fragments(selected_ranges_df: DataFrame) -> DataFrame:
            range_lines_df = _with_transitions(
                lines_df.join(broadcast(selected_ranges_df), "range_id")
            )
            range_lines_df = range_lines_df.withColumn(
                "line", col("line").cast("binary")
            )
            fragments_df = range_lines_df.mapInArrow(
                _extract_record_fragments, _FRAGMENTS_SCHEMA
            )
            return fragments_df.withColumn("text", col("text").cast("string"))

        complete_df = (
            read_fragments(ranges_df)
            .filter("begins AND ends")
            .select("file_name", "text", "is_header")
        )
        partial_df = read_fragments(
            ranges_df.filter("starts_inside OR ends_inside")
        ).filter("NOT (begins AND ends)")
        records_df = complete_df.union(_merge_record_fragments(partial_df)).filter(
            "text != '' AND NOT is_header"
        )
        return records_df.select("file_name", col("text").alias("record"))

    def _lines(self) -> DataFrame:
        # Use a separate session so every pass gets the same file splits regardless of cluster size.
        session = self.spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", self.range_bytes)
        session.conf.set("spark.sql.files.openCostInBytes", self.range_bytes)
        lines_df = session.read.text(self.path, lineSep="\n", recursiveFileLookup=True)
        file_name = col("_metadata.file_path")
        start = col("_metadata.file_block_start")
        range_lines_df = lines_df.filter(self.hold_row()).select(
            file_name, start, xxhash64(file_name, start), "value"
        )
        return range_lines_df.toDF("file_name", "start", "range_id", "line")


def _with_transitions(lines_df: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes if it starts outside (`opens`) or inside (`stays`)."""
    line = col("line")
    opens_quote, stays_quoted = (
        text.rlike(UNCLOSED_QUOTE_PATTERN) for text in (line, concat(lit('"'), line))
    )
    has_quote = line.contains('"')
    return lines_df.withColumns(
        {"opens": has_quote & opens_quote, "stays": ~has_quote | stays_quoted}
    )


def _resolve_range_states(transitions_df: DataFrame, header: bool) -> DataFrame:
    """Resolve each range's start and end quote states (see `_states`) and flag where the header begins."""
    file_window = Window.partitionBy("file_name").orderBy("start")
    opens_quote = col("opens")
    stays_quoted = col("stays")
    n_toggles = col("n_swaps")
    parity_offset = last(
        when(opens_quote == stays_quoted, opens_quote.cast("int") + n_toggles), True
    ).over(file_window)
    ends_inside = (coalesce(parity_offset, lit(0)) + n_toggles) % 2 == 1
    is_first_nonempty = col("has_text") & (count_if("has_text").over(file_window) == 1)
    return (
        transitions_df.withColumn(
            "n_swaps", count_if(opens_quote & ~stays_quoted).over(file_window)
        )
        .withColumn("ends_inside", ends_inside)
        .select(
            "range_id",
            lag("ends_inside", 1, False).over(file_window).alias("starts_inside"),
            "ends_inside",
            (is_first_nonempty & lit(header)).alias("has_header"),
        )
    )


def _merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file_name").orderBy("start", "begins")
    text = array_join(sort_array(collect_list(struct("start", "text")))["text"], "\n")
    numbered_df = fragments_df.withColumn(
        "record_no", count_if("begins").over(file_window)
    )
    records_df = numbered_df.groupBy("file_name", "record_no").agg(
        text, bool_or("is_header")
    )
    return records_df.drop("record_no")


def _states(batch: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes.

    A line either preserves the quote state, toggles it, or resets it to a fixed value. The state is
    therefore determined by the most recent reset and the parity of the toggles since then.
    """
    opens_quote, stays_quoted = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    n_toggles = np.cumsum(opens_quote & ~stays_quoted)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(len(batch)), -1)
    )
    parity_offsets = np.where(
        last_reset >= 0, (opens_quote + n_toggles)[last_reset], starts_inside
    )
    return (parity_offsets + n_toggles) % 2 == 1


def _group_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Yield each range's first row and an iterator over all of its line batches."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            range_ids = batch["range_id"].to_numpy()
            boundaries = [
                0,
                *(np.flatnonzero(range_ids[1:] != range_ids[:-1]) + 1).tolist(),
                len(range_ids),
            ]
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    for _, range_batches in groupby(
        split_batches(), lambda batch: batch["range_id"][0].as_py()
    ):
        first_batch = next(range_batches)
        yield first_batch[:1].to_pylist()[0], chain([first_batch], range_batches)


def _compute_range_transitions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for first_row, range_batches in _group_by_range(batches):
        opens_quote, stays_quoted, has_text = False, True, False
        for batch in range_batches:
            opens_quote, stays_quoted = (
                bool(_states(batch, state)[-1]) for state in (opens_quote, stays_quoted)
            )
            has_text = has_text or batch["has_text"].true_count > 0
        transition = {"opens": opens_quote, "stays": stays_quoted, "has_text": has_text}
        yield pa.RecordBatch.from_pylist([first_row | transition])


def _extract_record_fragments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each range's record fragments, flagging whether the record `begins` and `ends` there."""
    for first_row, range_batches in _group_by_range(batches):
        is_continuation = first_row["starts_inside"]
        header_pending = first_row["has_header"]
        for fragments, is_terminated in _join_lines_into_records(
            range_batches, first_row["starts_inside"]
        ):
            n_nonempty = np.cumsum(pc.binary_length(fragments).to_numpy() > 0)
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(first_row["file_name"], len(fragments)),
                    "start": pa.repeat(first_row["start"], len(fragments)),
                    "text": fragments,
                    "begins": np.arange(len(fragments)) >= is_continuation,
                    "ends": pa.repeat(is_terminated, len(fragments)),
                    "is_header": (n_nonempty == 1) & header_pending,
                }
            )
            is_continuation = False
            header_pending = header_pending and not n_nonempty[-1]


def _join_lines_into_records(
    range_batches: Iterable[pa.RecordBatch], in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Concatenate one range's lines up to each record boundary. The last record may be unterminated."""
    buffer: list[pa.Array] = []
    for batch in range_batches:
        states = _states(batch, in_quotes)
        in_quotes = states[-1]
        end_offsets = np.flatnonzero(~states) + 1 + sum(map(len, buffer))
        buffer.append(batch["line"])
        if len(end_offsets):
            lines = pa.concat_arrays(buffer)
            buffer = [lines[end_offsets[-1] :]]
            yield _concat_lines(lines, end_offsets), True
    if in_quotes:
        yield _concat_lines(pa.concat_arrays(buffer), [sum(map(len, buffer))]), False


def _concat_lines(lines: pa.Array, end_offsets: Iterable[int]) -> pa.Array:
    lines_by_record = pa.ListArray.from_arrays(
        np.append(0, end_offsets).astype(np.int32), lines
    )
    return pc.binary_join(lines_by_record, pa.scalar(b"\n", lines.type))
