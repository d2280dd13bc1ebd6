"""Test writing and reading WARC archives. All pages and records are synthetic."""

import gzip
import hashlib
import io
import re
import zlib
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, md5, when
from pyspark.sql.types import StructType

from tests.support import assert_rows, collect_rows
from tickertone.llm import queries, warc_source
from tickertone.llm.page_archive import archive_pages, describe_pages, restore_pages
from tickertone.llm.warc_index import index_warc
from tickertone.llm.warc_records import gzip_member, read_records
from tickertone.llm.warc_source import PUSHDOWN_SETTING, read_warc, write_warc
from tickertone.operators import joins
from tickertone.session import overriding, run_concurrently

# The last two column names deliberately collide with the operator's internal columns.
PAGES_SCHEMA = "page_id LONG, url STRING, html STRING, digest INT, payload INT"

ENCODINGS = {
    "plain": b"".join,
    "one member": lambda records: gzip.compress(b"".join(records)),
    "members": lambda records: b"".join(map(gzip.compress, records)),
    "members with lengths": lambda records: b"".join(
        gzip_member(record, 6) for record in records
    ),
}


@pytest.fixture(autouse=True)
def pushdown(spark):
    with overriding(spark, {PUSHDOWN_SETTING: "true"}):
        yield


def make_warc_record(record_type, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-TYPE: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_response_record(uri, status, body, *http_headers, date="2024-01-30T12:00:00Z"):
    header_bytes = "\r\n".join(
        [f"HTTP/1.1 {status} Text", *http_headers, "", ""]
    ).encode()
    content_type = "Content-Type: application/http;\r\n  msgtype=response"
    return make_warc_record(
        "response",
        header_bytes + body,
        f"WARC-Target-URI: {uri}",
        f"WARC-Date: {date}",
        content_type,
    )


def make_crawl_records():
    compressed = gzip.compress(b"packed")
    chunked = b"2;x\r\nch\r\n3\r\nunk\r\n0\r\n"
    return [
        make_warc_record("warcinfo", b"software: none"),
        make_response_record(
            "http://a/", 200, b"<p>a", "Content-Type: Text/HTML; charset=utf-8"
        ),
        make_response_record("http://b/é", 404, chunked, "Transfer-Encoding: chunked"),
        make_response_record(
            "https://c/",
            200,
            compressed,
            "Content-Encoding: gzip",
            date="2020-01-01T00:00:00Z",
        ),
        make_response_record(
            "http://d/", 200, b"neither", "Content-Encoding: gzip", date="soon"
        ),
        make_warc_record(
            "resource",
            make_warc_record("response", b"inside"),
            "WARC-Target-URI: file:e.warc",
        ),
    ]


PAYLOADS = [b"software: none", b"<p>a", b"chunk", b"packed", b"neither"]


def make_reader(
    path,
    *filters,
    columns="record_type STRING, payload BINARY",
    task_bytes=2**20,
    index=None,
):
    reader = warc_source.FilteringReader(
        str(path), StructType.fromDDL(columns), task_bytes, 1, index
    )
    assert not reader.pushFilters(list(filters))
    return reader


def read_all(reader):
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_round_trips_edge_case_pages_and_deduplicates_payloads(
    spark, tmp_path, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    shared = "é" * 50
    short = "x" * 99
    long = "😀\0\r\n\r\nWARC/1.1\r\n" * 200_000
    htmls = [
        shared,
        shared,
        short,
        short,
        None,
        "",
        long,
        long,
        shared + " ",
        *[shared] * 200,
    ]
    pages = [(n - 1, f"http://a/{n}", html) for n, html in enumerate(htmls)]
    pages += [
        pages[0],
        pages[1],
        (None, None, shared),
        (300, "http://a/\r\nWARC-Type: x", short),
    ]
    pages_df = spark.createDataFrame([(*page, 0, 0) for page in pages], PAGES_SCHEMA)
    archive_pages(pages_df, str(tmp_path))

    def expected_metadata(page_id, html):
        payload = (html or "").encode()
        canonical_id = min(
            i
            for i, _, other in pages
            if i is not None and (other or "") == (html or "")
        )
        refers_to = (
            canonical_id
            if len(payload) >= 100 and page_id not in (None, canonical_id)
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )

    metadata_df, restored_df = run_concurrently(
        spark,
        *[
            partial(read, spark, str(tmp_path))
            for read in (describe_pages, restore_pages)
        ],
    )
    assert_rows(
        metadata_df, [expected_metadata(page_id, html) for page_id, _, html in pages]
    )
    sanitized_urls = {None: "about:blank", pages[-1][1]: "http://a/%0D%0AWARC-Type: x"}
    assert_rows(
        restored_df,
        [(i, sanitized_urls.get(url, url), html or "") for i, url, html in pages],
    )

    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert archive_bytes.count(long.encode()) == 1
    record_ids = re.findall(
        rb"\r\nWARC-Record-ID: <urn:uuid:([0-9a-f-]{36})>\r\n", archive_bytes
    )
    assert (len(record_ids), len(set(record_ids))) == (len(pages), len(set(pages)))


def test_empty_input_produces_empty_archive(spark, empty_corpus):
    assert queries.warc_round_trip(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_reads_third_party_archives(tmp_path, encoding):
    (tmp_path / "a.warc").write_bytes(ENCODINGS[encoding](make_crawl_records()))
    for ignored in ("_hidden.warc", "notes.txt"):
        (tmp_path / ignored).write_bytes(b"no archive")
    payloads = [payload for _, payload in read_all(make_reader(tmp_path))]
    assert payloads == [*PAYLOADS, make_warc_record("response", b"inside")]
    not_found_reader = make_reader(
        tmp_path / "a.warc", ds.EqualTo(("http_status",), 404)
    )
    assert read_all(not_found_reader) == [("response", b"chunk")]


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("columns", ["record_type STRING", "payload BINARY"])
def test_corrupt_file_error_includes_filename(tmp_path, encoding, columns):
    valid_bytes = ENCODINGS[encoding](make_crawl_records())
    # Deliberately corrupted: one copy is truncated and the other has trailing garbage.
    for corrupt_bytes in (valid_bytes[:-20], valid_bytes + b"junk"):
        (tmp_path / "broken.warc").write_bytes(corrupt_bytes)
        with pytest.raises(ValueError, match="broken.warc is damaged"):
            read_all(make_reader(tmp_path, columns=columns))


def test_skipped_payload_is_not_decompressed():
    member = bytearray(
        gzip_member(make_warc_record("resource", bytes(range(256)) * 4000), 0)
    )
    # Corrupt bytes well past the headers, so only decompressing the payload detects it.
    member[60_000:70_000] = bytes(10_000)
    archive_bytes = bytes(member) + gzip_member(
        make_warc_record("response", b"wanted"), 6
    )

    def read_payloads(*record_types):
        records = read_records(
            io.BufferedReader(io.BytesIO(archive_bytes)), 0, len(archive_bytes)
        )
        return [
            record.payload
            for record in records
            if record.headers["warc-type"] in record_types
        ]

    assert read_payloads("response") == [b"wanted"]
    with pytest.raises(zlib.error):
        read_payloads("resource")


def test_filter_pushdown_matches_spark_semantics(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(ENCODINGS["members"](make_crawl_records()))
    columns = [name for name in warc_source.COLUMNS if name != "headers"]
    unfiltered_df = spark.createDataFrame(
        read_warc(spark, str(tmp_path), columns=columns).toArrow()
    )
    conditions = [
        "record_type IN ('response', 'resource') AND target_uri NOT LIKE 'https%'",
        "http_status != 404 AND content_length > 40 AND target_uri LIKE '%/'",
        "NOT media_type <=> 'text/html' AND refers_to IS NULL AND target_uri LIKE '%:%'",
        col("captured_at") >= datetime(2024, 1, 30, 12, tzinfo=UTC),
    ]

    def check(condition):
        filtered_df = read_warc(spark, str(tmp_path), condition, columns)
        assert (
            0
            < len(expected := collect_rows(unfiltered_df.filter(condition)))
            < len(make_crawl_records())
        )
        assert_rows(filtered_df, expected)
        plan = filtered_df._jdf.queryExecution().executedPlan()
        assert plan.collectLeaves().head().metrics().apply(
            "numOutputRows"
        ).value() == len(expected)

    run_concurrently(spark, *[partial(check, condition) for condition in conditions])


def test_filters_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(make_crawl_records()))
    records = read_warc(spark, str(tmp_path), "record_type = 'response'")
    assert records.filter("http_status = 404").count() == 1
    assert records.count() == 4


def test_splits_large_files_and_prunes_spans_by_record_type(spark, tmp_path):
    record_type = when(col("id") < 990, "resource").otherwise("metadata")
    headers = create_map(lit("WARC-Type"), record_type).alias("headers")
    records = spark.range(1000, numPartitions=1).select(
        headers, md5(F.hex("id")).alias("block")
    )
    write_warc(records, str(tmp_path), span_bytes=5_000, file_bytes=70_000)
    assert len(list(tmp_path.rglob("*.warc.gz"))) == 2

    full_reader = make_reader(tmp_path, task_bytes=5_000)
    assert (
        len(full_reader.partitions()) > 20 and len(set(read_all(full_reader))) == 1000
    )
    filtered_reader = make_reader(
        tmp_path, ds.Not(ds.EqualTo(("record_type",), "resource")), task_bytes=5_000
    )
    assert (
        len(filtered_reader.partitions()) <= 2 and len(read_all(filtered_reader)) == 10
    )


def make_nested_archive_records():
    """Build records with valid or corrupt archives as payloads, creating false record boundaries."""
    nested_archive = b"".join(make_crawl_records())
    huge_length_header = b"WARC/1.0\r\nContent-Length: " + b"9" * 30 + b"\r\n\r\n"
    blocks = [
        nested_archive,
        nested_archive[:-30],
        ENCODINGS["members"](make_crawl_records()),
        huge_length_header * 20,
        b"",
        b"x" * 3000,
    ]
    return [
        *make_crawl_records(),
        *[make_warc_record("resource", block) for block in blocks],
        make_warc_record("metadata", b"end"),
    ]


@pytest.mark.parametrize("range_bytes", [450, 1700])
def test_index_makes_third_party_archives_splittable(spark, tmp_path, range_bytes):
    crawl_dir = tmp_path / "crawl"
    index = str(tmp_path / "index.json")
    crawl_dir.mkdir()
    uncompressed = {
        "stored": lambda records: b"".join(
            gzip.compress(record, 0) for record in records
        )
    }
    for name, encode in (ENCODINGS | uncompressed).items():
        (crawl_dir / f"{name}.warc").write_bytes(encode(make_nested_archive_records()))
    (crawl_dir / "empty.warc").touch()
    index_warc(spark, str(crawl_dir), index, range_bytes)

    indexed_df = read_warc(
        spark, str(crawl_dir), "true", ["record_type", "payload"], 4000, index
    )
    assert_rows(indexed_df, read_all(make_reader(crawl_dir)))
    for name in ("plain.warc", "stored.warc"):
        assert (
            len(make_reader(crawl_dir / name, task_bytes=1, index=index).partitions())
            > 3
        )
        filtered_reader = make_reader(
            crawl_dir / name, ds.EqualTo(("record_type",), "metadata"), index=index
        )
        (partition,) = filtered_reader.partitions()
        assert len(partition.spans) == 1 and partition.spans[0].start > 0
        assert read_all(filtered_reader) == [("metadata", b"end")]

    with (crawl_dir / "plain.warc").open("ab") as archive_file:
        archive_file.write(make_warc_record("metadata", b"later"))
    assert read_all(make_reader(crawl_dir, index=index)) == read_all(
        make_reader(crawl_dir)
    )


def test_indexing_reports_corrupt_file_and_accepts_empty_directory(spark, tmp_path):
    index_warc(spark, str(tmp_path), index := str(tmp_path / "index.json"))
    assert read_all(make_reader(tmp_path, index=index)) == []
    with pytest.raises(FileExistsError):
        index_warc(spark, str(tmp_path), index)
    # Insert garbage mid-file, where a byte range's search for a record boundary would skip it.
    (tmp_path / "broken.warc").write_bytes(
        b"".join([*make_crawl_records(), b"junk", *make_crawl_records()])
    )
    with pytest.raises(ValueError, match="broken.warc is damaged"):
        index_warc(spark, str(tmp_path), str(tmp_path / "other.json"), 500)


def test_commits_only_successful_task_attempts(tmp_path):
    writer = warc_source.WarcWriter(str(tmp_path), 2**20, 2**20)
    batch = pa.record_batch({"record": make_crawl_records()[:1]})
    _, retry_commit_message = (writer.write(iter([batch])) for _ in range(2))
    assert read_all(make_reader(tmp_path)) == []
    writer.commit([retry_commit_message])
    assert read_all(make_reader(tmp_path)) == [("warcinfo", PAYLOADS[0])]
