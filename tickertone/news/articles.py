"""Extract text blocks from pages and parse them into an article synopsis and body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    get,
    length,
    lit,
    posexplode,
    sha2,
    substr,
    unhex,
    when,
    xxhash64,
)

from tickertone.functions.markup import extract_text_blocks
from tickertone.functions.text import collapse_space, is_blank, trim_space
from tickertone.models.base import SentimentModel
from tickertone.operators.columns import with_column_once
from tickertone.operators.dedupe import last_per_key
from tickertone.operators.joins import filter_by_ids
from tickertone.operators.sequences import collapse_runs
from tickertone.workspace import checkpoint

# The site's article markup: the elements that contain the text, the heading that precedes the
# synopsis, and the placeholder for a body that failed to render.
BLOCK_TAG = "div"
BLOCK_CLASSES = ("artText", "artSyn")
SYNOPSIS_HEADING = "Synopsis"
FAILED_BODY = "ERR-RTF"

ARTICLE_KEY = ["dt", "href"]


def _drop_blank_blocks(blocks: Column) -> Column:
    return F.filter(blocks, lambda block: ~is_blank(block))


def extract_blocks(pages: DataFrame) -> DataFrame:
    """Replace `html` with `blocks`, the page's non-blank article text blocks."""
    parsed_df = pages.withColumn(
        "blocks", extract_text_blocks(col("html"), BLOCK_TAG, BLOCK_CLASSES)
    )
    return parsed_df.withColumn("blocks", _drop_blank_blocks(col("blocks"))).drop(
        "html"
    )


def explode_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per block of each fetch, numbered from 0."""
    exploded_blocks = posexplode("blocks").alias("block_no", "block_text")
    return extract_blocks(pages).select("fetch_id", "url", exploded_blocks)


def clean_articles(articles: DataFrame) -> DataFrame:
    """Replace `blocks` with `synopsis` and `news`, dropping rows that have only blank blocks."""
    cleaned_df = with_column_once(articles, "blocks", _drop_blank_blocks(col("blocks")))
    return with_synopsis_and_news(cleaned_df.filter(array_size("blocks") > 0))


def with_synopsis_and_news(articles: DataFrame) -> DataFrame:
    """Replace `blocks` (assumed non-blank) with `synopsis` and `news`, both null if it is empty.

    Blocks are identified by position. The first is the synopsis, minus a prefix the length of the
    heading. The second is the body, which falls back to the synopsis if missing or not rendered.
    """
    synopsis_block = get("blocks", 0)
    body_block = get("blocks", 1)
    synopsis = trim_space(substr(synopsis_block, lit(len(SYNOPSIS_HEADING) + 1)))
    news = when(body_block != FAILED_BODY, collapse_space(body_block)).otherwise(
        col("synopsis")
    )
    return (
        articles.withColumn("synopsis", synopsis)
        .withColumn("news", news)
        .drop("blocks")
    )


def get_latest_articles(corpus: DataFrame) -> DataFrame:
    """Return the most recently stored row for each date and URL."""
    return last_per_key(corpus, ARTICLE_KEY, ["article_id"])


def versions(pages: DataFrame) -> DataFrame:
    """Return (url, fetch_id, synopsis, news) for each successful fetch containing an article."""
    return clean_articles(
        extract_blocks(
            pages.filter(col("status") == 200).select("url", "fetch_id", "html")
        )
    )


def find_revisions(pages: DataFrame, model: SentimentModel) -> DataFrame:
    """Return the versions whose text differs from the previous one, with the old and new labels.

    Only URLs with multiple successful fetches are parsed, and their texts are compared by
    SHA-256 digest.
    """
    successful_fetches = pages.filter(col("status") == 200).withColumn(
        "url_hash", xxhash64("url")
    )
    refetched_urls = checkpoint(
        successful_fetches.groupBy("url_hash").count().filter(col("count") > 1)
    )
    candidates = versions(filter_by_ids(successful_fetches, refetched_urls, "url_hash"))
    digest_input = concat_ws(":", length("synopsis"), "synopsis", "news")
    summaries = model.with_label(candidates, "news", "label").select(
        "url",
        "fetch_id",
        unhex(sha2(digest_input, 256)).alias("digest"),
        length("news").alias("length"),
        "label",
    )
    content_cols = ["digest", "length", "label"]
    version_runs = collapse_runs(
        checkpoint(summaries), ["url"], ["fetch_id"], content_cols
    )
    return version_runs.filter(col("run_no") > 1).select(
        "url",
        "first.fetch_id",
        col("previous.fetch_id").alias("previous_fetch_id"),
        (col("length") - col("previous.length")).alias("length_change"),
        col("previous.label").alias("old_label"),
        col("label").alias("new_label"),
    )
