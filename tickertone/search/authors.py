"""Extract author records from search pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, posexplode, when

from tickertone.operators.dedupe import first_per_key
from tickertone.operators.sequences import collapse_runs
from tickertone.search.pages import PAGE_KEY

RUN_AUTHOR_KEY = ["run_id", "auth_id"]


def author_details(author: Column) -> list[Column]:
    """Return the `username` and `verified` columns of a decoded author entry."""
    raw_verified = author["verified"]
    verified = when(raw_verified.isin("true", "false"), raw_verified == "true")
    return [author["username"].alias("username"), verified.alias("verified")]


def explode_authors(pages: DataFrame) -> DataFrame:
    """Return one row per author entry that has an ID, with its page and position (`author_pos`)."""
    entries = pages.select("*", posexplode("authors").alias("author_pos", "author"))
    return entries.select(
        *PAGE_KEY,
        "fetched_at",
        "author_pos",
        col("author.id").alias("auth_id"),
        *author_details(col("author")),
    ).filter(col("auth_id").isNotNull())


def get_first_seen_authors(pages: DataFrame) -> DataFrame:
    """Return the first entry and the entry count for each author in each run."""
    entries = explode_authors(pages).drop("fetched_at")
    first_seen = first_per_key(
        entries, RUN_AUTHOR_KEY, ["page_no", "author_pos"], n_entries=count("*")
    )
    return first_seen.select(
        *RUN_AUTHOR_KEY,
        "username",
        "verified",
        col("page_no").alias("first_page_no"),
        "n_entries",
    )


def build_author_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's username and verified status."""
    order_by = ["fetched_at", *PAGE_KEY, "author_pos"]
    versions = collapse_runs(
        explode_authors(pages), ["auth_id"], order_by, ["username", "verified"]
    )
    return versions.select(
        "auth_id",
        col("run_no").alias("version_no"),
        "username",
        "verified",
        col("first.fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
        col("n_rows").alias("n_entries"),
    )
