"""Store web pages in a WARC archive with deduplicated payloads.

Each page is written as a `response` record unless it duplicates an earlier page's payload. A
duplicate becomes a `revisit` record, which holds only headers and references the original response.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    when,
)

from tickertone.llm.warc_source import read_warc, write_warc
from tickertone.operators.joins import (
    lookup_join,
    size_aware_lookup_join,
    prefilter_by_keys,
)
from tickertone.workspace import checkpoint, checkpoint_with_metrics

RESPONSE, REVISIT = "response", "revisit"

# Below this size, a payload is smaller than the revisit headers needed to reference it.
MIN_DEDUP_BYTES = 100

_BYTES_PER_ORIGINAL = 200
_DIGEST_PREFIX = "sha256:"
_PAGE_ID_HEADER = "Page-Id"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_dedup_bytes: int = MIN_DEDUP_BYTES,
) -> None:
    """Append a record per (page_id, url, html) row to the archive. `captured_at` defaults to now.

    Among rows with identical payloads of at least `min_dedup_bytes`, the one with the smallest id
    becomes the response and the rest become revisits. Rows tied for that id and rows with a null id
    are always responses. Duplicate rows produce duplicate records.

    Null html is stored as an empty payload, and html is never truncated. A null or blank url
    becomes `about:blank`. Other columns are ignored, and empty input produces an empty archive.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce(nullif(trim("url"), lit("")), lit("about:blank"))
    normalized = pages.select(
        col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    normalized = normalized.withColumn("digest", sha2("payload", 256))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_warc(
        _to_warc_records(_with_originals(normalized, min_dedup_bytes), lit(date)), path
    )


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read (page_id, url, html) for every archived page, resolving revisits to their payloads."""
    html = col("payload").cast("string")
    return _resolve_revisits(spark, path, html=html).select("page_id", "url", "html")


def describe_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) for every page.

    Size and SHA-256 are computed from the payload, not read from the headers. A revisit reports the
    values of its response, whose page id is `refers_to`, or nulls if that response is missing.
    """
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    return _resolve_revisits(spark, path, **payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def _with_originals(pages: DataFrame, min_dedup_bytes: int) -> DataFrame:
    """Add an `original` column holding the page with the smallest id for each duplicated payload."""
    eligible = pages.filter(
        (length("payload") >= min_dedup_bytes) & col("page_id").isNotNull()
    )
    aggregations = F.min(struct("page_id", "url")).alias("original"), F.max(
        "page_id"
    ).alias("last")
    duplicated = (
        eligible.groupBy("digest").agg(*aggregations).filter("original.page_id < last")
    )
    originals, metrics = checkpoint_with_metrics(
        duplicated.drop("last"),
        n_bytes=F.sum(octet_length("original.url") + _BYTES_PER_ORIGINAL),
    )
    return size_aware_lookup_join(pages, originals, ["digest"], metrics["n_bytes"] or 0)


def _to_warc_records(pages: DataFrame, date: Column) -> DataFrame:
    is_revisit = col("page_id") > col("original.page_id")
    headers = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _derive_record_id(col("page_id"), col("url"), date),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit(_DIGEST_PREFIX), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit,
            _derive_record_id(col("original.page_id"), col("original.url"), date),
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        _PAGE_ID_HEADER: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    header_map = map_from_arrays(lit(list(headers)), array(*headers.values()))
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    return pages.select(header_map.alias("headers"), block.alias("block"))


def _derive_record_id(page_id: Column, url: Column, date: Column) -> Column:
    """Derive a deterministic UUIDv8 from the record's fields, so a revisit can recompute it."""
    record_hash = sha2(concat_ws(" ", "digest", date, page_id, url), 256)
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(record_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _resolve_revisits(
    spark: SparkSession, path: str, **payload_cols: Column
) -> DataFrame:
    """Read each page's record and add `payload_cols`. Revisits take them from their response."""

    def read_records(record_type: str, *extra_cols: str) -> DataFrame:
        columns = ["record_type", "target_uri", "headers", *extra_cols]
        page_id = (
            col("headers")[_PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
        )
        records = read_warc(spark, path, col("record_type") == record_type, columns)
        return records.select(
            page_id, col("target_uri").alias("url"), "record_type", *extra_cols
        )

    responses = checkpoint(
        read_records(RESPONSE, "record_id", "payload")
        .withColumns(payload_cols)
        .drop("payload")
    )
    revisits, metrics = checkpoint_with_metrics(
        read_records(REVISIT, "refers_to").withColumnRenamed("refers_to", "record_id"),
        n=count("*"),
    )
    originals = prefilter_by_keys(
        responses, revisits, "record_id", metrics["n"]
    ).dropDuplicates(["record_id"])
    originals = originals.select(
        "record_id", col("page_id").alias("refers_to"), *payload_cols
    )
    return responses.unionByName(
        lookup_join(revisits, originals, ["record_id"]), allowMissingColumns=True
    )
