"""Split large third-party WARC files into spans without reading a whole file in one task.

A payload may itself contain WARC records, so a record boundary can only be verified by scanning
from the start of the file. Each task therefore guesses the first boundary in its byte range, scans
from there, and reports its end offset. If no scan started at that offset, another pass starts one.
Only the contiguous chain of scans from byte 0 is kept; all others are discarded.

A wrong guess costs a rescan of one range and never affects the result.
"""

import io
import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Row, SparkSession

from tickertone.llm.warc_records import read_records
from tickertone.llm.warc_source import SPAN_BYTES, Span, resolve_file_system, list_spans
from tickertone.sources.files import Folder

# The range size grows to keep the count within twice this value. Each range collects one small row.
MAX_RANGES = 2**19

_RANGE_SCHEMA = (
    "file STRING, size LONG, start LONG, stop LONG, is_guess BOOLEAN, task INT"
)
_SCAN_SCHEMA = (
    "file STRING, start LONG, end LONG, record_types ARRAY<STRING>, damage STRING"
)
_SCAN_ARROW_TYPES = (
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.list_(pa.string()),
    pa.string(),
)

# Magic bytes of an uncompressed record or a gzip member.
_RECORD_MAGIC = re.compile(rb"WARC/|\x1f\x8b\x08")
_RECORD_MAGIC_BYTES = 5
_SEARCH_BYTES = 2**20


def index_warc(
    spark: SparkSession, path: str, index_path: str, range_bytes: int = SPAN_BYTES
) -> None:
    """Write a new index at `index_path` so `read_warc` can split the large files under `path`.

    The index lists spans of about `range_bytes` and their record types, so scans can also prune
    spans by type. The archives are never modified and may be uncompressed or gzip-compressed.

    Spans align with record boundaries, so a record or gzip member is never split, however large.
    Files that are small or already have a span manifest are skipped, and with no files the index is
    empty. A corrupt file fails the job with an error naming the file.
    """
    if range_bytes < 1:
        raise ValueError(f"A range takes at least one byte, not {range_bytes}")
    Folder(spark, index_path).require_absent()
    unindexed = [span for span in list_spans(path) if span.record_types is None]
    range_bytes = max(range_bytes, sum(span.end for span in unindexed) // MAX_RANGES)
    sizes = {span.file: span.end for span in unindexed if span.end > range_bytes}

    scans: dict[tuple[str, int], Row] = {}
    pending = {
        (file, offset)
        for file, size in sizes.items()
        for offset in range(0, size, range_bytes)
    }
    while pending:
        ranges = [
            (
                file,
                sizes[file],
                offset,
                offset - offset % range_bytes + range_bytes,
                offset > 0 and not scans,
                task_id,
            )
            for task_id, (file, offset) in enumerate(pending)
        ]
        ranges_df = spark.createDataFrame(ranges, _RANGE_SCHEMA).repartitionById(
            len(ranges), "task"
        )
        new_scans = ranges_df.mapInArrow(
            partial(_scan_ranges, path=path), _SCAN_SCHEMA
        ).collect()
        scans |= {(scan.file, scan.start): scan for scan in new_scans}
        end_offsets = {(scan.file, scan.end) for scan in new_scans if not scan.damage}
        pending = {
            (file, offset)
            for file, offset in end_offsets - scans.keys()
            if offset < sizes[file]
        }

    spans = [
        vars(span)
        for file, size in sizes.items()
        for span in _chain_spans(scans, file, size)
    ]
    folder, name = posixpath.split(index_path)
    Folder(spark, folder or ".").write_bytes(name, json.dumps(spans).encode())


def _chain_spans(
    scans: dict[tuple[str, int], Row], file: str, size: int
) -> Iterator[Span]:
    offset = 0
    while offset < size:
        scan = scans[file, offset]
        if scan.damage:
            raise ValueError(f"{file} is damaged: {scan.damage}")
        yield Span(file, scan.start, scan.end, scan.record_types)
        offset = scan.end


def _scan_ranges(
    batches: Iterable[pa.RecordBatch], path: str
) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve_file_system(path)
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with io.BufferedReader(
            fs.open_input_file(byte_range["file"]), _SEARCH_BYTES
        ) as file:
            scan_fn = _first_valid_scan if byte_range["is_guess"] else _scan_headers
            scan = scan_fn(
                file,
                byte_range["start"],
                min(byte_range["stop"], byte_range["size"]),
                byte_range["size"],
            )
        if scan:
            row = {"file": byte_range["file"], **scan}
            yield pa.RecordBatch.from_pylist(
                [row], pa.schema(zip(row, _SCAN_ARROW_TYPES))
            )


def _first_valid_scan(
    file: io.BufferedReader, start: int, stop: int, size: int
) -> dict | None:
    """Return the first error-free scan in the range, resuming the search after each failed scan."""
    resume_offset = start
    for chunk_start in range(start, stop, _SEARCH_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_SEARCH_BYTES, stop - chunk_start) + _RECORD_MAGIC_BYTES)
        for match in _RECORD_MAGIC.finditer(chunk):
            if resume_offset <= (offset := chunk_start + match.start()) < stop:
                scan = _scan_headers(file, offset, stop, size)
                if not scan["damage"]:
                    return scan
                resume_offset = scan["end"] + 1
    return None


def _scan_headers(file: io.BufferedReader, start: int, stop: int, size: int) -> dict:
    """Read headers up to the first record at or after `stop`.

    On a parse error, `end` is the offset of the last record read.
    """
    record_types = set()
    end = start
    error_message = None
    try:
        for record in read_records(file, start, size):
            if (end := record.offset) >= stop:
                break
            record_types.add(record.headers.get("warc-type"))
        else:
            end = size
    except (ValueError, zlib.error) as error:
        error_message = str(error)
    return {
        "start": start,
        "end": end,
        "record_types": sorted(record_types, key=str),
        "damage": error_message,
    }
