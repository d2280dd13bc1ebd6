"""Spark data source for WARC archives.

Scans are planned as spans (byte ranges) of files. Files written by this source have a manifest of
their spans and the record types in each, so they can be split across tasks and pruned by record
type. Any other file is a single span unless `warc_index` has indexed it. Header filters are
evaluated before the payload is read.

Files are opened through Arrow, so a path may be local or an HDFS or object store URI.
Writing requires a file system that supports directory renames.
"""

import io
import json
import operator
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    map_entries,
    replace,
    spark_partition_id,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.llm.warc_records import Record, gzip_member, read_records
from tickertone.sources.files import local_path

# Spark pushes filters down to a Python data source only when this setting is enabled.
PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

SPAN_BYTES = 64 * 2**20
FILE_BYTES = 2**30

_MIN_TASK_BYTES = 2**20
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 8 * 2**20
_ROW_BYTES = 2**10
_GZIP_LEVEL = 4
_SPAN_MANIFEST = "_spans.json"


def _header_getter(name: str) -> Callable[[Record], str | None]:
    return lambda record: record.headers.get(name)


def _captured_at(record: Record) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(record.headers.get("warc-date", ""))
    except ValueError:
        return None
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def _media_type(record: Record) -> str | None:
    return (
        record.http[1].get("content-type", "").partition(";")[0].strip().lower() or None
    )


# Each column's SQL type and getter, ordered by increasing read cost.
_COLUMNS: dict[str, tuple[str, Callable[[Record], Any]]] = {
    "record_type": ("STRING", _header_getter("warc-type")),
    "record_id": ("STRING", _header_getter("warc-record-id")),
    "target_uri": ("STRING", _header_getter("warc-target-uri")),
    "content_type": ("STRING", _header_getter("content-type")),
    "payload_digest": ("STRING", _header_getter("warc-payload-digest")),
    "refers_to": ("STRING", _header_getter("warc-refers-to")),
    "content_length": ("LONG", operator.attrgetter("length")),
    "captured_at": ("TIMESTAMP", _captured_at),
    "headers": ("MAP<STRING, STRING>", operator.attrgetter("headers")),
    "http_status": ("INT", lambda record: record.http[0]),
    "media_type": ("STRING", _media_type),
    "payload": ("BINARY", operator.attrgetter("payload")),
}
COLUMNS = tuple(_COLUMNS)

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, values: value in values or (None if None in values else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_NULL_TESTS = {
    ds.IsNull: lambda value, _: value is None,
    ds.IsNotNull: lambda value, _: value is not None,
    ds.EqualNullSafe: operator.eq,
}


def read_warc(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    columns: Sequence[str] = COLUMNS,
    task_bytes: int = 2 * SPAN_BYTES,
    index: str | None = None,
) -> DataFrame:
    """Read records from a file, or from all `.warc` and `.warc.gz` files under a directory.

    `condition` may reference any of `columns`. Predicates on header columns are pushed down to the
    reader if `PUSHDOWN_SETTING` is enabled in the session and stays enabled. Payloads are decoded
    only if `payload` is selected. An `index` from `index_warc` makes large third-party files
    splittable; a file that is missing from it, or has grown since indexing, is read by one task.

    Missing or unparseable headers are null, records are never truncated, and a directory with no
    archives returns no rows. A corrupt file fails the scan with an error naming the file.
    """
    spark.dataSource.register(WarcSource)
    reader = spark.read.format(WarcSource.name()).options(
        pushdown=spark.conf.get(PUSHDOWN_SETTING).lower(),
        task_bytes=task_bytes,
        index=index or "",
        min_tasks=spark.sparkContext.defaultParallelism,
    )
    # Spark caches one reader per loaded table, with the most recently pushed filters, and reuses it
    # for every query on that table. The nondeterministic filter blocks pushdown of later filters.
    return (
        reader.load(path, schema=_ddl(columns))
        .where(condition)
        .where(spark_partition_id() >= 0)
    )


def write_warc(
    records: DataFrame,
    path: str,
    span_bytes: int = SPAN_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Atomically append (headers, block) rows to `path` as a subdirectory of gzip files.

    `headers` is a map, and Content-Length is added automatically. Null values are omitted, and line
    breaks, tabs and NUL bytes in values are percent-encoded. A null block is written as empty.
    """
    block = coalesce(col("block").cast("binary"), lit(b""))
    header_lines = transform(
        map_entries("headers"),
        lambda header: concat(
            header["key"], lit(": "), _ensure_single_line(header["value"])
        ),
    )
    length_header = concat(lit("Content-Length: "), length(block))
    warc_header = concat_ws(
        "\r\n", lit("WARC/1.1"), header_lines, length_header, lit("\r\n")
    ).cast("binary")
    serialized = records.select(
        concat(warc_header, block, lit(b"\r\n\r\n")).alias("record")
    )
    records.sparkSession.dataSource.register(WarcSource)
    writer = serialized.write.options(span_bytes=span_bytes, file_bytes=file_bytes)
    writer.save(path, WarcSource.name(), "append")


class WarcSource(ds.DataSource):
    """The `warc` data source. Use it through `read_warc` and `write_warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _ddl(COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        reader_cls = (
            FilteringReader if self.options.get("pushdown") == "true" else WarcReader
        )
        task_bytes = int(self.options.get("task_bytes", 2 * SPAN_BYTES))
        min_tasks = int(self.options.get("min_tasks", 1))
        return reader_cls(
            self.options["path"],
            schema,
            task_bytes,
            min_tasks,
            self.options.get("index"),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are added to, and never written over")
        span_bytes = int(self.options.get("span_bytes", SPAN_BYTES))
        file_bytes = int(self.options.get("file_bytes", FILE_BYTES))
        return WarcWriter(self.options["path"], span_bytes, file_bytes)


@dataclass
class Span:
    """A byte range of a file, aligned to record boundaries, with its record types if known."""

    file: str
    start: int
    end: int
    record_types: list[str | None] | None = None


@dataclass
class SpanGroup(ds.InputPartition, ds.WriterCommitMessage):
    """The spans read or written by a single task."""

    spans: list[Span] = field(default_factory=list)


class WarcReader(ds.DataSourceReader):
    """Reads the columns in its schema from records that match all `conditions`."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        task_bytes: int,
        min_tasks: int,
        index: str | None = None,
    ):
        self._path = path
        self._index = index
        self._schema = to_arrow_schema(schema)
        self._task_bytes = task_bytes
        self._min_tasks = min_tasks
        self.conditions: list[tuple[str, ds.Filter]] = []

    def partitions(self) -> list[SpanGroup]:
        """Prune spans by record type and pack the rest into partitions of roughly equal size."""
        spans = list(filter(self._may_match, list_spans(self._path, self._index)))
        bytes_per_task = sum(span.end - span.start for span in spans) // self._min_tasks
        target_bytes = min(self._task_bytes, max(bytes_per_task, _MIN_TASK_BYTES))
        partitions, partition_bytes = [SpanGroup()], 0
        for span in spans:
            if (
                partition_bytes
                and partition_bytes + span.end - span.start > target_bytes
            ):
                partitions.append(SpanGroup())
                partition_bytes = 0
            partitions[-1].spans.append(span)
            partition_bytes += span.end - span.start
        return partitions

    def read(self, partition: SpanGroup) -> Iterator[pa.RecordBatch]:
        fs, _ = resolve_file_system(self._path)
        rows, batch_bytes = [], 0
        for span in partition.spans:
            for row, n_bytes in self._rows(fs, span):
                rows.append(row)
                batch_bytes += n_bytes + _ROW_BYTES
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), self._schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), self._schema)

    def _rows(self, fs: FileSystem, span: Span) -> Iterator[tuple[list, int]]:
        """Yield each matching record's column values and the number of block bytes read."""
        filters = [
            (_COLUMNS[name][1], condition) for name, condition in self.conditions
        ]
        getters = [_COLUMNS[name][1] for name in self._schema.names]
        with io.BufferedReader(fs.open_input_file(span.file), _BUFFER_BYTES) as file:
            try:
                for record in read_records(file, span.start, span.end):
                    if all(
                        _evaluate_filter(condition, getter(record))
                        for getter, condition in filters
                    ):
                        yield [
                            getter(record) for getter in getters
                        ], record.length - record.n_unread
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{span.file} is damaged: {error}") from error

    def _may_match(self, span: Span) -> bool:
        type_filters = [
            condition for name, condition in self.conditions if name == "record_type"
        ]
        return span.record_types is None or any(
            all(_evaluate_filter(condition, record_type) for condition in type_filters)
            for record_type in span.record_types
        )


class FilteringReader(WarcReader):
    """A reader that supports filter pushdown on WARC and HTTP header columns."""

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        unsupported = []
        for condition in filters:
            predicate = condition.child if isinstance(condition, ds.Not) else condition
            is_supported = (
                type(predicate) in _COMPARISONS or type(predicate) in _NULL_TESTS
            )
            if is_supported and predicate.attribute[0] not in ("headers", "payload"):
                self.conditions.append((predicate.attribute[0], condition))
            else:
                unsupported.append(condition)
        self.conditions.sort(key=lambda pair: COLUMNS.index(pair[0]))
        return unsupported


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes to a hidden staging directory, which is renamed once all tasks succeed."""

    def __init__(self, path: str, span_bytes: int, file_bytes: int):
        self._path = path
        self._span_bytes = span_bytes
        self._file_bytes = file_bytes
        self._name = uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> SpanGroup:
        records = (
            record for batch in iterator for record in batch["record"].to_pylist()
        )
        spans: list[Span] = []
        for first_record in records:
            fs, staging_dir = self._pending()
            spans.append(Span(f"part-{uuid.uuid4().hex}.warc.gz", 0, 0, []))
            path = f"{staging_dir}/{spans[-1].file}"
            with fs.open_output_stream(path, None, _BUFFER_BYTES) as file:
                self._add(first_record, file, spans)
                while spans[-1].end < self._file_bytes and (
                    record := next(records, None)
                ):
                    self._add(record, file, spans)
        return SpanGroup(spans)

    def commit(self, messages: list[SpanGroup]) -> None:
        fs, staging_dir = self._pending()
        spans = [span for message in messages for span in message.spans]
        committed_files = {span.file for span in spans}
        for file_info in fs.get_file_info(FileSelector(staging_dir)):
            if file_info.base_name not in committed_files:
                fs.delete_file(file_info.path)
        with fs.open_output_stream(f"{staging_dir}/{_SPAN_MANIFEST}") as manifest:
            manifest.write(json.dumps(list(map(vars, spans))).encode())
        fs.move(staging_dir, f"{posixpath.dirname(staging_dir)}/archive-{self._name}")

    def _add(self, record: bytes, file: pa.NativeFile, spans: list[Span]) -> None:
        if (span := spans[-1]).end - span.start >= self._span_bytes:
            spans.append(span := Span(span.file, span.end, span.end, []))
        span.end += file.write(gzip_member(record, _GZIP_LEVEL))
        record_type = Record(io.BytesIO(record), 0).headers.get("warc-type")
        if record_type not in span.record_types:
            span.record_types.append(record_type)

    def _pending(self) -> tuple[FileSystem, str]:
        fs, root = resolve_file_system(self._path)
        fs.create_dir(staging_dir := f"{root}/_pending-{self._name}")
        return fs, staging_dir


def _evaluate_filter(condition: ds.Filter, value: Any) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, value)
        return None if child_result is None else not child_result
    if type(condition) in _NULL_TESTS:
        return _NULL_TESTS[type(condition)](value, getattr(condition, "value", None))
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def list_spans(path: str, index: str | None = None) -> list[Span]:
    """List the spans of all archives under `path`, using manifests or the index where available."""

    def is_visible(file_info: FileInfo) -> bool:
        return not any(
            name.startswith(("_", "."))
            for name in file_info.path[len(root) :].split("/")
        )

    def is_archive(file_info: FileInfo) -> bool:
        return file_info.path == root or file_info.path.endswith((".warc", ".warc.gz"))

    fs, root = resolve_file_system(path)
    root_info = fs.get_file_info(root)
    listing = (
        [root_info]
        if root_info.is_file
        else fs.get_file_info(FileSelector(root, recursive=True))
    )
    spans = {
        file_info.path: [Span(file_info.path, 0, file_info.size)]
        for file_info in listing
        if file_info.is_file and is_archive(file_info) and is_visible(file_info)
    }
    indexed_spans = _read_span_manifest(*resolve_file_system(index)) if index else {}
    for file_info in listing:
        if file_info.base_name == _SPAN_MANIFEST:
            indexed_spans |= _read_span_manifest(
                fs, file_info.path, posixpath.dirname(file_info.path)
            )
    for file in spans.keys() & indexed_spans.keys():
        if indexed_spans[file][-1].end >= spans[file][-1].end:
            spans[file] = indexed_spans[file]
    return [span for file in sorted(spans) for span in spans[file]]


def _read_span_manifest(
    fs: FileSystem, manifest_path: str, base_dir: str = ""
) -> dict[str, list[Span]]:
    spans_by_file: dict[str, list[Span]] = {}
    with fs.open_input_stream(manifest_path) as manifest:
        for entry in json.loads(manifest.read()):
            file = posixpath.join(base_dir, entry["file"])
            spans_by_file.setdefault(file, []).append(Span(**entry | {"file": file}))
    return spans_by_file


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    if local := local_path(path):
        return LocalFileSystem(), str(local.absolute())
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1).rstrip("/"))


def _ensure_single_line(value: Column) -> Column:
    for character in "\0\t\n\r":
        value = replace(value, lit(character), lit(f"%{ord(character):02X}"))
    return value


def _ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} {_COLUMNS[name][0]}" for name in columns)
