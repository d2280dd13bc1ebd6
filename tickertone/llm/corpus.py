"""Corpus table access and document handling shared by all operators."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    crc32,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
)

from tickertone.operators.joins import anti_join_ids
from tickertone.sources.datasets import table_path
from tickertone.workspace import checkpoint_with_metrics

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in the data directory, such as `documents` or `pages`."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words(text: Column, pattern: str = WORD) -> Column:
    """Extract the text's words in order. By default, words are delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def is_held_out() -> Column:
    """Flag the deterministic 20% holdout, whose labels no model trains on. Includes null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return (doc_id, label), ignoring non-binary labels and documents with conflicting labels."""
    valid_df = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    bounds = valid_df.groupBy("doc_id").agg(
        F.min(label_col).alias("low"), F.max(label_col).alias("high")
    )
    return bounds.filter("low = high").select(
        "doc_id", col("low").cast("int").alias("label")
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with one row per `doc_id`, as required by operators that compare documents."""

    documents: DataFrame

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Deduplicate documents by `doc_id`. If the ids are unique, only that column is scanned.

        Rows with a null `doc_id` are dropped. Among rows that share a `doc_id`, the one with the
        lexicographically greatest text is kept.
        """
        documents = documents.filter(col("doc_id").isNotNull())
        (max_rows_per_id,) = (
            documents.groupBy("doc_id").count().agg(F.max("count")).first()
        )
        if (max_rows_per_id or 0) > 1:
            sort_key = struct("row.text", col("row").cast("string"))
            deduped_df = (
                nest_rows(documents)
                .groupBy("doc_id")
                .agg(max_by("row", sort_key).alias("row"))
            )
            documents = deduped_df.select("row.*")
        return cls(documents)

    @cached_property
    def n_bytes(self) -> int:
        """Total size of all texts in bytes."""
        return self.documents.agg(F.sum(octet_length("text"))).first()[0] or 0

    @property
    def texts(self) -> DataFrame:
        """The (doc_id, text) columns, with null texts replaced by empty strings."""
        return self.documents.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Anti-join the documents against `excluded_df` on `doc_id`, keeping all their columns."""
        ids, metrics = checkpoint_with_metrics(
            excluded_df.select("doc_id"), n=count("*")
        )
        return anti_join_ids(
            nest_rows(self.documents), ids, "doc_id", metrics["n"]
        ).select("row.*")


def nest_rows(documents: DataFrame) -> DataFrame:
    """Return (doc_id, row), nesting the input columns so they cannot collide with added ones."""
    return documents.select("doc_id", struct("*").alias("row"))
