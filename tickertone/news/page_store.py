"""Storage for fetched pages, partitioned by page kind and URL hash."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tickertone import schemas
from tickertone.operators.dedupe import last_per_key
from tickertone.operators.joins import lookup_join
from tickertone.sources.datasets import table_path
from tickertone.sources.files import Folder
from tickertone.sources.hashed import HashPartitionedTable
from tickertone.sources.partitioned import FileSizeConfig
from tickertone.workspace import checkpoint_with_metrics

ARCHIVE, ARTICLE = "archive", "article"

# URL path segment that identifies a daily archive page.
ARCHIVE_FOLDER = "/archivelist/"

# At 20 KB per compressed page, a bucket holds at most about 160 MB.
PAGES_PER_BUCKET = 8_192


def page_kind() -> Column:
    """Classify `url` as an `archive` or `article` page."""
    return when(col("url").contains(ARCHIVE_FOLDER), ARCHIVE).otherwise(ARTICLE)


def fetch_failure_reason() -> Column:
    """Return `no_response`, `bad_status` or `no_body`, or null for a successful fetch."""
    return (
        when(col("status").isNull(), "no_response")
        .when(col("status") != 200, "bad_status")
        .when(col("html").isNull(), "no_body")
    )


class PageStore(HashPartitionedTable):
    """A folder's `page_store` table, created if missing. Retains the full fetch history."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        base: str | None = None,
        pages_per_bucket: int = PAGES_PER_BUCKET,
        sizes: FileSizeConfig = FileSizeConfig(),
    ):
        path = table_path(folder, "page_store")
        schema = schemas.FETCHED_PAGES
        kind_partition = "kind", page_kind()
        super().__init__(
            spark,
            path,
            schema,
            base,
            "fetch_id",
            kind_partition,
            "url",
            pages_per_bucket,
            sizes,
        )

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> Self:
        """Open an existing store, which may be a plain Parquet table. Raise if it is missing."""
        if not Folder(spark, path := table_path(folder, "page_store")).exists():
            raise FileNotFoundError(f"There is no page store at {path}")
        return cls(spark, folder)

    def look_up(self, urls_df: DataFrame) -> DataFrame:
        """Return only the stored fetches whose `url` appears in `urls_df`."""
        urls, metrics = checkpoint_with_metrics(
            urls_df.select("url").distinct(), n=count("*")
        )
        matched = lookup_join(
            self.narrowed_to(urls, metrics["n"]), urls, ["url"], "left_semi"
        )
        return matched.select(*self.schema.names)


def latest_fetches(store: PageStore) -> DataFrame:
    """Return the latest fetch per URL by `fetch_id`, with the total fetch count in `n_fetches`."""
    fetches = store.read().withColumnRenamed("n_fetches", "n_before")
    n_fetches = F.sum(coalesce("n_before", lit(1)))
    return last_per_key(fetches, ["url"], ["fetch_id"], n_fetches=n_fetches).drop(
        "n_before"
    )
