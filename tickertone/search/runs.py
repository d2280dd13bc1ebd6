"""Request building, retrieval counts and resume points for search runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tickertone.functions.text import percent_encode
from tickertone.functions.times import DAY_SECONDS, format_timestamp, utc_day
from tickertone.operators.dedupe import first_per_key
from tickertone.operators.joins import lookup_join
from tickertone.search.pages import PAGE_KEY, decode_pages, deduplicate_pages
from tickertone.workspace import checkpoint

# Search API endpoint, page size, cursor query parameter and requested response fields.
ENDPOINT = "https://search.example/recent"
PAGE_SIZE = 10
CURSOR_PARAMETER = "pagination_token"
REQUESTED_FIELDS = (
    "tweet.fields=context_annotations,created_at,lang,public_metrics"
    "&expansions=author_id&user.fields=verified"
)


def build_search_url(endpoint: str = ENDPOINT, page_size: int = PAGE_SIZE) -> Column:
    """Build the base URL shared by a run's requests, including its query and time window."""
    return concat_ws(
        "&",
        concat(lit(f"{endpoint}?query="), percent_encode(col("query_text"))),
        concat(lit("start_time="), _start_time()),
        lit(f"max_results={page_size}"),
    )


def build_page_url(base_url: Column, token: Column) -> Column:
    """Build the full request URL from the result of `build_search_url` and a nullable cursor."""
    cursor_param = concat(lit(f"{CURSOR_PARAMETER}="), token)
    return concat_ws("&", base_url, cursor_param, lit(REQUESTED_FIELDS))


def build_page_requests(
    pending_runs: DataFrame, endpoint: str, max_pages: int
) -> DataFrame:
    """Build (run_id, page_no, request_token, search_url, url, n_pages) rows from each run's next
    `page_no` and `token`. Runs with `all_results` set may fetch up to `max_pages` pages.
    """
    base_url = build_search_url(endpoint)
    return pending_runs.select(
        *PAGE_KEY,
        col("token").alias("request_token"),
        base_url.alias("search_url"),
        build_page_url(base_url, col("token")).alias("url"),
        when(col("all_results"), max_pages).otherwise(1).cast("long").alias("n_pages"),
    )


def _start_time() -> Column:
    """Return the formatted start of the search window, 24 hours before `run_at`."""
    return format_timestamp(timestamp_seconds(unix_seconds("run_at") - DAY_SECONDS))


def _next_requests(pages: DataFrame) -> DataFrame:
    """Return the next page number and cursor for each successful page."""
    return pages.filter(col("failure").isNull()).select(
        "run_id",
        (col("page_no") + 1).alias("page_no"),
        col("next_token").alias("token"),
    )


def get_follow_up_requests(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the run columns, `page_no` and `token` for each cursor of an `all_results` run."""
    cursors = _next_requests(decode_pages(responses, [], [])).dropna().distinct()
    return lookup_join(cursors, runs.filter("all_results"), ["run_id"], "inner")


def list_request_urls(
    runs: DataFrame, responses: DataFrame, endpoint: str = ENDPOINT
) -> DataFrame:
    """Return the time window and URL of each run's initial and follow-up requests."""
    initial_requests = runs.withColumn("page_no", lit(1))
    requests = get_follow_up_requests(runs, responses).unionByName(
        initial_requests, allowMissingColumns=True
    )
    return requests.select(
        *PAGE_KEY,
        utc_day(col("run_at")).alias("run_date"),
        _start_time().alias("start_time"),
        build_page_url(build_search_url(endpoint), col("token")).alias("url"),
    )


def count_retrieved_by_run(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the pages, posts and authors retrieved by each run, defaulting to zero."""

    def tag_ids(kind: str, ids: Column) -> Column:
        return struct(lit(kind).alias("kind"), ids.alias("ids"))

    def sum_for_kind(kind: str, value: Column) -> Column:
        return coalesce(F.sum(when(col("kind") == kind, value)), lit(0))

    # Put each page in the same array as its posts and authors, using `failure` as its ID, so
    # that two aggregations produce all six counts.
    tagged_ids = array(
        tag_ids("page", array("failure")),
        tag_ids("post", col("posts.id")),
        tag_ids("author", col("authors.id")),
    )
    id_counts = (
        deduplicate_pages(decode_pages(responses, ["id"], ["id"]))
        .select("run_id", inline(tagged_ids))
        .select("run_id", "kind", explode("ids").alias("id"))
        .groupBy("run_id", "kind", "id")
        .count()
    )
    occurrences = col("count")
    has_id = col("id").isNotNull().cast("int")
    run_counts = id_counts.groupBy("run_id").agg(
        sum_for_kind("page", occurrences).alias("n_pages"),
        sum_for_kind("page", occurrences * has_id).alias("n_bad_pages"),
        sum_for_kind("post", occurrences).alias("n_posts"),
        sum_for_kind("post", has_id).alias("n_distinct_posts"),
        sum_for_kind("author", occurrences).alias("n_author_entries"),
        sum_for_kind("author", has_id).alias("n_authors"),
    )
    return runs.select("run_id").join(run_counts, "run_id", "left").fillna(0)


def find_resume_points(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Find each incomplete run's first missing or failed page and the cursor to request it with."""
    n_posts = array_size("posts").alias("n_posts")
    page_metadata = decode_pages(responses, ["id"], []).select(
        *PAGE_KEY, "failure", "next_token", n_posts
    )
    pages = checkpoint(deduplicate_pages(page_metadata))

    expected_pages = _next_requests(pages).union(
        runs.select("run_id", lit(1), lit(None))
    )
    is_successful = col("failure").isNull().alias("is_good")
    gaps = expected_pages.join(
        pages.select(*PAGE_KEY, is_successful), PAGE_KEY, "left"
    ).filter(~col("is_good").eqNullSafe(True))
    should_resume = (col("page_no") == 1) | (
        col("all_results") & col("token").isNotNull()
    )
    resume_points = checkpoint(
        first_per_key(gaps, ["run_id"], ["page_no"])
        .join(runs, "run_id")
        .filter(should_resume)
        .select(
            "run_id",
            col("page_no").alias("next_page_no"),
            col("token").alias("resume_token"),
            when(col("is_good").isNull(), "missing")
            .otherwise("failed")
            .alias("reason"),
        )
    )
    fetched_post_counts = (
        lookup_join(pages, resume_points, ["run_id"], "inner")
        .filter(col("page_no").between(1, col("next_page_no") - 1))
        .groupBy("run_id")
        .agg(F.sum("n_posts").alias("n_posts_done"))
    )
    return resume_points.join(fetched_post_counts, "run_id", "left").fillna(
        0, "n_posts_done"
    )
