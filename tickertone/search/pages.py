"""Validate and decode search responses.

A page is valid if its status is 200 and its body is a single complete JSON object. Rows with the
same run ID and page number are duplicates.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    first,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tickertone.operators.columns import repartition_if_small, with_column_once
from tickertone.operators.joins import anti_join_ids
from tickertone.workspace import checkpoint_with_metrics

PAGE_KEY = ["run_id", "page_no"]

# Counts keep their JSON type and all other values are decoded as strings, so that a malformed
# value does not affect other fields.
_FIELD_TYPES = {
    "public_metrics": "STRUCT<retweet_count: VARIANT, like_count: VARIANT>",
    "context_annotations": "ARRAY<STRUCT<entity: STRUCT<id: STRING, name: STRING>>>",
}
POST_FIELDS = ("id", "author_id", "created_at", "text", "lang", "public_metrics")
AUTHOR_FIELDS = ("id", "username", "verified")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}

_BYTES_PER_ENTRY = 100

# Number of hash buckets for page keys. Keeps the list of buckets small regardless of page count.
_PAGE_SLOTS = 1_000_000

# A random key, so a response body cannot close its envelope early and forge the end sentinel.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def decode_pages(
    responses: DataFrame,
    post_fields: Sequence[str] = POST_FIELDS,
    author_fields: Sequence[str] = AUTHOR_FIELDS,
) -> DataFrame:
    """Replace `body` with `posts`, `authors` and `next_token`, decoding only the given fields.

    For an invalid page these columns are null, `failure` is `no_response`, `bad_status` or
    `bad_json`, and `error_body` holds the original body.
    """
    page, status = col("_page"), col("status")
    failure = (
        when(status.isNull(), "no_response")
        .when(status != 200, "bad_status")
        .when(page.isNull(), "bad_json")
    )
    columns = {
        "failure": failure,
        "error_body": when(page.isNull(), col("body")),
        "next_token": page["meta"]["next_token"],
    }
    ddl_fields = ["meta: STRUCT<next_token: STRING>"]
    if post_fields:
        ddl_fields.append(f"data: {_struct_array_type(post_fields)}")
        columns["posts"] = page["data"]
    if author_fields:
        ddl_fields.append(
            f"includes: STRUCT<users: {_struct_array_type(author_fields)}>"
        )
        columns["authors"] = page["includes"]["users"]
    decoded = _with_decoded_page(
        responses, StructType.fromDDL(f"STRUCT<{', '.join(ddl_fields)}>")
    )
    return decoded.withColumns(columns).drop("body", "_page")


def _struct_array_type(fields: Sequence[str]) -> str:
    ddl = ", ".join(f"{name}: {_FIELD_TYPES.get(name, 'STRING')}" for name in fields)
    return f"ARRAY<STRUCT<{ddl}>>"


def _with_decoded_page(responses: DataFrame, page_schema: StructType) -> DataFrame:
    """Add a `_page` column with the decoded body, or null if the page is invalid.

    Spark's JSON parser stops after the first value and ignores trailing text. Wrapping the body
    in an array, followed by a sentinel, forces it to read the entire body.

    The parser cannot distinguish malformed JSON from a schema mismatch, so the few corrupt records
    are parsed again: once with an empty schema to validate the syntax, and once element by element.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        "body",
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    strict_result = _parse_envelope(when(col("status") == 200, envelope), page_schema)
    parsed = col("_read")
    corrupt_record = col("_read.unfit")
    lenient_page = get(
        _parse_envelope(corrupt_record, _with_raw_array_types(page_schema))[
            _SENTINEL_FIELD
        ],
        0,
    )
    page = when(_is_fully_parsed(parsed), get(parsed[_SENTINEL_FIELD], 0)).when(
        _is_fully_parsed(_parse_envelope(corrupt_record, StructType())),
        _decode_array_elements(lenient_page, page_schema),
    )
    parsed_responses = with_column_once(responses, "_read", strict_result)
    return with_column_once(parsed_responses, "_page", page).drop("_read")


def _parse_envelope(envelope: Column, page_schema: StructType) -> Column:
    element_ddl = (
        StructType([*page_schema]).add(_SENTINEL_FIELD, "boolean").simpleString()
    )
    return from_json(
        envelope,
        f"{_SENTINEL_FIELD} ARRAY<{element_ddl}>, unfit STRING",
        _STRICT_JSON_OPTIONS,
    )


def _is_fully_parsed(parsed: Column) -> Column:
    elements = parsed[_SENTINEL_FIELD]
    return (
        parsed["unfit"].isNull()
        & (array_size(elements) == 2)
        & get(elements, 1)[_SENTINEL_FIELD]
    )


def _with_raw_array_types(kind: DataType) -> DataType:
    """Replace array element types with strings, so one bad element cannot fail the whole array."""
    if isinstance(kind, StructType):
        return StructType(
            [StructField(f.name, _with_raw_array_types(f.dataType)) for f in kind]
        )
    return ArrayType(StringType()) if isinstance(kind, ArrayType) else kind


def _decode_array_elements(value: Column, kind: DataType) -> Column:
    """Individually decode the array elements that `_with_raw_array_types` left as strings."""
    if isinstance(kind, ArrayType):
        lenient_type = _with_raw_array_types(kind.elementType)
        return transform(
            value,
            lambda raw_json: _decode_array_elements(
                from_json(raw_json, lenient_type), kind.elementType
            ),
        )
    for field in kind:
        if _with_raw_array_types(field.dataType) != field.dataType:
            value = value.withField(
                field.name, _decode_array_elements(value[field.name], field.dataType)
            )
    return value


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page, with the number of times it was ingested in `n_landed`."""
    first_values = [
        first(name).alias(name) for name in pages.columns if name not in PAGE_KEY
    ]
    return pages.groupBy(*PAGE_KEY).agg(*first_values, F.count("*").alias("n_landed"))


def split_possible_duplicates(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into known unique rows and possible duplicates, shuffling only their keys.

    Any row in the same hash bucket as a duplicated page is a possible duplicate, so all copies of
    that page end up in the second DataFrame.
    """
    bucket = pmod(xxhash64(*PAGE_KEY), _PAGE_SLOTS)
    duplicate_keys = responses.groupBy(*PAGE_KEY).count().filter(col("count") > 1)
    duplicate_buckets = broadcast(
        duplicate_keys.select(bucket.alias("_slot")).distinct()
    )
    same_bucket = bucket == col("_slot")
    return responses.join(duplicate_buckets, same_bucket, "anti"), responses.join(
        duplicate_buckets, same_bucket, "semi"
    )


@dataclass(frozen=True)
class DecodedPages:
    """Deduplicated pages, decoded once and checkpointed, for jobs that read them several times.

    `author_bytes` is the estimated size of a hash table holding all their author entries.
    """

    rows: DataFrame
    n_pages: int
    n_failed: int
    author_bytes: int

    @classmethod
    def of(cls, responses: DataFrame) -> Self:
        """Eagerly decode the responses. Only possible duplicates are shuffled for deduplication."""
        unique_pages, possible_duplicates = (
            decode_pages(repartition_if_small(df, *PAGE_KEY, by_file=True)).drop(
                "request_token", "next_token"
            )
            for df in split_possible_duplicates(responses)
        )
        author_text_bytes = octet_length(
            concat_ws("", "authors.id", "authors.username")
        )
        rows, metrics = checkpoint_with_metrics(
            unique_pages.withColumn("n_landed", lit(1)).unionByName(
                deduplicate_pages(possible_duplicates)
            ),
            n_pages=F.count("*"),
            n_failed=F.count("failure"),
            author_bytes=F.sum(
                author_text_bytes
                + array_size("authors").cast("long") * _BYTES_PER_ENTRY
            ),
        )
        return cls(rows, **{name: count or 0 for name, count in metrics.items()})

    def failed(self) -> DataFrame:
        """Return the pages that failed validation."""
        return self.rows.filter(col("failure").isNotNull())

    def of_faultless_runs(self) -> DataFrame:
        """Return the pages from runs with no failed pages."""
        return anti_join_ids(self.rows, self.failed(), "run_id", self.n_failed)


def classify_pages(responses: DataFrame) -> DataFrame:
    """Return each page's `verdict` (its failure reason, `ok` or `empty`) and post count."""
    n_posts = coalesce(array_size("posts"), lit(0))
    classified = decode_pages(responses, ["id"], []).select(
        *PAGE_KEY,
        "status",
        coalesce("failure", when(n_posts > 0, "ok").otherwise("empty")).alias(
            "verdict"
        ),
        when(col("failure").isNull(), n_posts).alias("n_posts"),
        "error_body",
    )
    columns = [*PAGE_KEY, "status", "n_landed", "verdict", "n_posts", "error_body"]
    return deduplicate_pages(classified).select(*columns)
