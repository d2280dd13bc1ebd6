"""Jobs that build, export and import the news corpus."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tickertone.news import crawl
from tickertone.news.articles import clean_articles
from tickertone.sources.corpus_csv import HEADER, read_corpus, write_corpus
from tickertone.sources.csv_ranges import RANGE_BYTES
from tickertone.sources.files import Folder, coalesce_sparse_rows, write_parquet
from tickertone.workspace import checkpoint, checkpoint_with_metrics, observe_metrics

log = logging.getLogger(__name__)

_MIN_SHARD_BYTES = 2**12


@dataclass(frozen=True)
class WrittenCorpus:
    """The articles written by a job and the row counts at each stage."""

    rows: DataFrame
    counts: dict[str, int]


def report_rejected(requests: DataFrame, path: str) -> int:
    """Write crawl requests with invalid date ranges, including the reason, and return the count."""
    rejected = crawl.validate_requests(requests).filter(col("rejection").isNotNull())
    rejected, observation = observe_metrics(
        coalesce_sparse_rows(rejected), n=count("*")
    )
    write_parquet(rejected, path)
    n_rejected = observation.get["n"]
    log.info("%d crawl requests were rejected; the reasons are in %s", n_rejected, path)
    return n_rejected


def write_remaining_urls(
    requests: DataFrame, pages: crawl.Pages, path: str
) -> DataFrame:
    """Write and return the crawls' pending URLs as input for the next fetch."""
    pending_urls = crawl.remaining_urls(requests, pages)
    write_parquet(pending_urls, path)
    return requests.sparkSession.read.schema(pending_urls.schema).parquet(path)


def build_corpus(requests: DataFrame, pages: crawl.Pages, path: str) -> WrittenCorpus:
    """Write the cleaned articles of all valid crawls as CSV to the new folder `path`.

    Rejected requests are written to the `_rejected` subfolder, which CSV readers ignore.
    """
    Folder(requests.sparkSession, path).require_absent()
    linked_articles, observation = observe_metrics(
        crawl.linked_articles(requests, pages),
        n_links=count("*"),
        n_fetched=count_if("has_page"),
        n_cleaned=count_if("has_article"),
    )
    write_corpus(linked_articles.filter("has_article"), path)
    counts = dict(observation.get)
    counts["n_rejected_requests"] = report_rejected(
        requests, f"{path}/_rejected/requests"
    )
    log.info("Built the corpus in %s: %s", path, counts)
    return WrittenCorpus(read_corpus(requests.sparkSession, path), counts)


def export_cleaned(raw_articles: DataFrame, path: str) -> WrittenCorpus:
    """Clean extracted articles and write them as CSV to the new folder `path`."""
    Folder(raw_articles.sparkSession, path).require_absent()
    extracted, input_observation = observe_metrics(raw_articles, n_extracted=count("*"))
    cleaned, output_metrics = checkpoint_with_metrics(
        clean_articles(extracted), n_cleaned=count("*")
    )
    write_corpus(cleaned, path)
    counts = input_observation.get | output_metrics
    log.info("Wrote cleaned articles to %s: %s", path, counts)
    return WrittenCorpus(cleaned, counts)


def compress_corpus(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite a CSV corpus to a new folder as gzip without a header, and read it back."""
    write_corpus(read_corpus(spark, source), target, header=False, compression="gzip")
    return read_corpus(spark, target, header=False)


def shard_corpus(
    spark: SparkSession, source: str, target: str, min_shards: int
) -> DataFrame:
    """Rewrite a CSV corpus as gzip shards, each with a header, and read them back.

    Gzip is not splittable, so large files must be sharded. Each shard holds one byte range of
    the source, and only records that cross a range boundary are shuffled.
    """
    n_bytes = sum(Folder(spark, source).sizes().values())
    range_bytes = min(
        max(math.ceil(n_bytes / min_shards), _MIN_SHARD_BYTES), RANGE_BYTES
    )
    write_corpus(
        read_corpus(spark, source, range_bytes=range_bytes), target, compression="gzip"
    )
    return read_corpus(spark, target)


def import_records(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Return valid articles and write malformed records to the new folder `quarantine_path`."""
    records = checkpoint(records)
    is_valid = col("problem").isNull()
    write_parquet(
        coalesce_sparse_rows(records.filter(~is_valid).drop(*HEADER)), quarantine_path
    )
    return records.filter(is_valid).select("file_name", *HEADER)
