"""Streaming ingestion of posts from search pages, post labels, and news articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, struct

from tickertone import schemas
from tickertone.models.base import SentimentModel
from tickertone.news.articles import versions
from tickertone.operators.dedupe import last_per_key
from tickertone.plans.store import PostStore
from tickertone.posts.stored import length_violation
from tickertone.search.pages import PAGE_KEY, decode_pages
from tickertone.search.posts import with_first_page_author
from tickertone.session import run_concurrently
from tickertone.sources.files import coalesce_sparse_rows
from tickertone.sources.tables import UPDATED, AppendTable, KeyedTable
from tickertone.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    StreamingTable,
    Trigger,
    deduplicate_stream,
    start_foreach_batch,
    start_merge_stream,
)
from tickertone.workspace import checkpoint


def ingest_pages(
    responses_df: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingTable:
    """Append each search page's posts to `<output_dir>/posts` exactly once, even if redelivered.

    A stream cannot wait for a run to end, so authors are resolved from the post's own page and a
    failed page does not affect other pages. Failed pages and posts that exceed the length limits
    go to `<output_dir>/quarantine`.

    The streaming state holds the page keys seen so far, so no batch has to read the table.
    A failed page may still arrive successfully later, when its run is resumed.
    """
    spark = responses_df.sparkSession
    table = AppendTable(spark, f"{output_dir}/posts", schemas.PAGE_POSTS)
    post_store = PostStore(spark, output_dir)

    decoded_df = decode_pages(responses_df).withColumn(
        "is_good", col("failure").isNull()
    )
    dedupe_keys = [*PAGE_KEY, "is_good"]
    deliveries_df = decoded_df.select(*dedupe_keys, struct("*").alias("page"))
    new_keys_df = deduplicate_stream(decoded_df, dedupe_keys).withColumn(
        "is_new", lit(True)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def quarantine(quarantine_table: AppendTable, rejected_df: DataFrame) -> None:
            if not rejected_df.isEmpty():
                quarantine_table.append(
                    coalesce_sparse_rows(rejected_df), f"stream-{batch_id}"
                )

        deduped_df = batch_df.groupBy(*dedupe_keys).agg(
            first("page", True).alias("page"), F.max("is_new").alias("new")
        )
        pages_df = checkpoint(deduped_df.filter("new").select("page.*"))
        posts_df = with_first_page_author(pages_df).withColumn(
            "problem", length_violation()
        )
        is_valid = col("problem").isNull()
        run_concurrently(
            spark,
            lambda: table.append(posts_df.filter(is_valid), f"stream-{batch_id}"),
            lambda: quarantine(post_store.rejected_posts, posts_df.filter(~is_valid)),
            lambda: quarantine(
                post_store.rejected_pages, pages_df.filter(~col("is_good"))
            ),
        )

    combined_df = deliveries_df.unionByName(new_keys_df, allowMissingColumns=True)
    return start_foreach_batch(combined_df, table, write_batch, trigger)


def label_posts(
    raw_df: DataFrame,
    model: SentimentModel,
    path: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Label each raw row with its polarity and append it to the table at `path` exactly once."""
    table = AppendTable(
        raw_df.sparkSession, path, f"raw_id BIGINT, {schemas.LABELLED_POST}"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = model.with_label(
            batch_df.withColumnRenamed("id", "raw_id"), "tweet", "polarity"
        )
        table.append(labelled_df, f"stream-{batch_id}")

    return start_foreach_batch(raw_df, table, write_batch, trigger)


def upsert_latest_articles(
    pages_df: DataFrame,
    model: SentimentModel,
    path: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingTable:
    """Upsert the cleaned and labelled text from the latest successful fetch of each URL."""
    schema = "url STRING, fetch_id BIGINT, synopsis STRING, news STRING, label STRING"
    table = KeyedTable(pages_df.sparkSession, path, schema, ["url"])

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        flagged_df = batch_df.withColumn("has_text", col("news").isNotNull())
        # Checkpoint to avoid reparsing the pages, since a model may scan its input several times.
        latest_df = checkpoint(
            last_per_key(flagged_df, ["url"], ["fetch_id", "has_text"]).filter(
                "has_text"
            )
        )
        return model.with_label(latest_df, "news", "label").withColumn(
            "action", lit(UPDATED)
        )

    # The streaming state holds only the max fetch ID per URL. Each batch receives it alongside its
    # own versions, which avoids both storing article text in the state and reading the table.
    versions_df = versions(pages_df)
    max_fetch_ids_df = versions_df.groupBy("url").agg(
        F.max("fetch_id").alias("fetch_id")
    )
    combined_df = versions_df.unionByName(max_fetch_ids_df, allowMissingColumns=True)
    return start_merge_stream(combined_df, table, compute_changes, trigger)
