"""Read and write the news corpus as four-column CSV, with backslash escapes in quoted fields."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    from_csv,
    inline,
    lit,
    posexplode_outer,
    regexp_extract_all,
    when,
)

from tickertone import schemas
from tickertone.functions.times import parse_date
from tickertone.operators.columns import repartition_if_small, with_column_once
from tickertone.sources.csv_ranges import (
    UNCLOSED_QUOTE_PATTERN,
    FIELD_PATTERN,
    RANGE_BYTES,
    LargeCsvFiles,
)
from tickertone.sources.files import Folder

# Maps each corpus column to its name in the CSV header.
HEADER = {"dt": "Dt", "href": "href", "synopsis": "Synopsis", "news": "News"}

# A fixed line separator keeps the parser from rewriting carriage returns inside values.
_CSV_OPTIONS = {"quote": '"', "escape": "\\", "lineSep": "\n", "encoding": "UTF-8"}

_RECORD_PATTERN = rf"(?s)(?=[^\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


def write_corpus(
    articles_df: DataFrame, path: str, header: bool = True, compression: str = "none"
) -> None:
    """Write the articles as CSV to a new directory, failing if it already exists."""
    Folder(articles_df.sparkSession, path).require_absent()
    writer = (
        articles_df.select(*HEADER).toDF(*HEADER.values()).write.options(**_CSV_OPTIONS)
    )
    writer.csv(
        path,
        mode="errorifexists",
        header=header,
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_corpus(
    spark: SparkSession, path: str, header: bool = True, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the output of `write_corpus` losslessly, preserving nulls and empty strings.

    Uncompressed files larger than `range_bytes` are split into ranges of that size, one per task.
    """
    # An unquoted empty field is always null. Setting `nullValue` to a sentinel that never occurs
    # in the data stops the reader from converting quoted empty strings to null as well.
    options = _CSV_OPTIONS | {"multiLine": "true", "nullValue": uuid.uuid4().hex}
    reader = spark.read.schema(schemas.ARTICLE).options(**options)
    df = reader.csv(path, header=header, recursiveFileLookup=True)
    if not (large_files := LargeCsvFiles.under(spark, path, range_bytes)):
        return df
    fields = from_csv("record", schemas.ARTICLE, options)
    large_files_df = large_files.records(header).select(inline(array(fields)))
    return df.filter(~large_files.hold_row()).union(large_files_df)


def read_export(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the `.csv` files under a directory, producing the same records as `parse_export_files`.

    Files larger than `range_bytes` are split into ranges of that size, one per task. The rest use
    Spark's CSV reader. That reader silently accepts unclosed quotes, so it is given a single-field
    schema, which makes it return the raw text of each record.
    """
    reader = spark.read.schema("only_field STRING, unfit STRING").options(
        **_CSV_OPTIONS
    )
    raw_df = reader.csv(
        path,
        header=True,
        multiLine=True,
        columnNameOfCorruptRecord="unfit",
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    large_files = LargeCsvFiles.under(spark, path, range_bytes)
    small_files_df = raw_df.filter(~large_files.hold_row()) if large_files else raw_df
    records_df = small_files_df.select(
        "_metadata.file_path", coalesce("unfit", "only_field")
    )
    records_df = (
        records_df.union(large_files.records(True)) if large_files else records_df
    ).toDF("file_name", "record")
    return _parse_fields(records_df.withColumn("record", btrim("record", lit("\n"))))


def parse_export_files(files_df: DataFrame) -> DataFrame:
    """Parse exported `.csv` files, given as (file_name, content) rows, into records.

    The first record of each file is skipped as its header. Empty fields become null. Malformed
    records have an error code in `problem` and keep their raw text in `record`.
    """
    records_df = (
        repartition_if_small(
            files_df.filter(col("file_name").endswith(".csv")), "file_name"
        )
        .select(
            "file_name",
            regexp_extract_all("content", lit(_RECORD_PATTERN), 0).alias("records"),
        )
        .withColumn("last_no", array_size("records") - 1)
        .select(
            "file_name",
            "last_no",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .filter(col("record_no") > 0)
    )
    return _parse_fields(records_df, col("record_no") == col("last_no"))


def _parse_fields(
    records_df: DataFrame, check_unclosed_quote: Column | bool = True
) -> DataFrame:
    string_schema = ", ".join(f"{name} STRING" for name in [*HEADER, "unfit"])
    options = {"escape": _CSV_OPTIONS["escape"], "columnNameOfCorruptRecord": "unfit"}
    records_df = with_column_once(
        records_df, "fields", from_csv("record", string_schema, options)
    )

    parsed_date = parse_date(col("fields.dt"))
    error_code = (
        when(
            lit(check_unclosed_quote) & col("record").rlike(UNCLOSED_QUOTE_PATTERN),
            "open_quote",
        )
        .when(col("fields").isNull() | col("fields.unfit").isNotNull(), "field_count")
        .when(col("fields.dt").isNotNull() & parsed_date.isNull(), "bad_date")
    )
    return records_df.withColumn("problem", error_code).select(
        "file_name",
        parsed_date.alias("dt"),
        "fields.href",
        "fields.synopsis",
        "fields.news",
        "problem",
        when(col("problem").isNotNull(), col("record")).alias("record"),
    )
