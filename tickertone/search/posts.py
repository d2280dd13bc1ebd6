"""Extract posts from search pages and join them to their authors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    inline,
    length,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from tickertone.functions.engagement import is_engaged
from tickertone.functions.numbers import parse_count, parse_id
from tickertone.functions.times import parse_instant
from tickertone.operators.joins import size_aware_lookup_join, shuffle_lookup_join
from tickertone.schemas import MAX_LENGTHS
from tickertone.search.authors import (
    RUN_AUTHOR_KEY,
    author_details,
    explode_authors,
    get_first_seen_authors,
)
from tickertone.search.pages import PAGE_KEY, DecodedPages

# Identifies a post's position in the search results. Sorting by it gives the collection order.
POST_POSITION_KEY = [*PAGE_KEY, "pos"]


def explode_posts(pages: DataFrame) -> DataFrame:
    """Return one row per post with the page's columns, the index `pos` and the decoded `post`."""
    return pages.select("*", posexplode("posts").alias("pos", "post")).drop("posts")


def _post_columns(signed_ids: bool = False) -> list[Column]:
    """Return the typed columns of a decoded post. Missing or unparseable values become null."""
    return [
        parse_id(col("post.id"), signed_ids).alias("tweet_id"),
        parse_instant(col("post.created_at")).alias("created_at"),
        col("post.text").alias("tweet"),
        col("post.lang").alias("lang"),
        parse_count(col("post.public_metrics.retweet_count")).alias("retweet_cnt"),
        parse_count(col("post.public_metrics.like_count")).alias("like_cnt"),
    ]


def extract_page_posts(pages: DataFrame, signed_ids: bool = False) -> DataFrame:
    """Flatten pages into typed post rows, including each post's position and author ID."""
    author_id = col("post.author_id").alias("auth_id")
    columns = _post_columns(signed_ids)
    return explode_posts(pages).select(
        *POST_POSITION_KEY, "fetched_at", author_id, *columns
    )


def extract_post_stubs(pages: DataFrame) -> DataFrame:
    """Extract only the columns that determine whether a post is stored, and under which author."""
    id_columns = col("post.author_id").alias("auth_id"), parse_id(col("post.id")).alias(
        "tweet_id"
    )
    return explode_posts(pages).select(*POST_POSITION_KEY, *id_columns, "post.lang")


def with_first_run_author(posts: DataFrame, pages: DecodedPages) -> DataFrame:
    """Left join each row from `extract_post_stubs` to its author's first record in the same run."""
    authors = get_first_seen_authors(pages.rows).select(
        *RUN_AUTHOR_KEY, "username", "verified"
    )
    return size_aware_lookup_join(
        posts, authors, RUN_AUTHOR_KEY, pages.author_bytes
    ).drop("auth_id")


def _matching_page_authors() -> Column:
    return F.filter("authors", lambda author: author["id"] == col("post.author_id"))


def with_first_page_author(pages: DataFrame) -> DataFrame:
    """Return one row per post with the first matching author record on its page, without a shuffle."""
    posts = explode_posts(pages).withColumn("author", get(_matching_page_authors(), 0))
    return posts.select(
        *POST_POSITION_KEY, *_post_columns(), *author_details(col("author"))
    )


def with_all_page_authors(pages: DataFrame) -> DataFrame:
    """Return one row per post and matching author record on its page, keeping unmatched posts."""
    matching_authors = posexplode_outer(_matching_page_authors()).alias(
        "author_pos", "author"
    )
    return (
        explode_posts(pages)
        .select("*", matching_authors)
        .select(
            *POST_POSITION_KEY,
            "author_pos",
            *_post_columns(),
            *author_details(col("author")),
        )
    )


def join_engaged_posts_to_run_authors(
    posts: DataFrame, pages: DataFrame, min_likes: int
) -> DataFrame:
    """Left join `extract_page_posts` rows to their run's author records and filter by engagement.

    Duplicate author records are counted before the join and expanded again after the filter, so a
    prolific author's posts join to only a few distinct records and only qualifying rows are
    replicated. Adaptive query execution cannot predict this fan-out, so rows are repartitioned first.
    """
    author_counts = (
        explode_authors(pages).groupBy(*RUN_AUTHOR_KEY, "username", "verified").count()
    )
    engaged_posts = shuffle_lookup_join(posts, author_counts, RUN_AUTHOR_KEY).filter(
        is_engaged(min_likes)
    )
    copy_index = explode(sequence(lit(1), coalesce("count", lit(1))))
    columns_to_drop = ["auth_id", "page_no", "pos", "fetched_at", "count", "copy"]
    n_partitions = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        engaged_posts.repartition(n_partitions, *POST_POSITION_KEY)
        .withColumn("copy", copy_index)
        .drop(*columns_to_drop)
    )


def validate_post_fields(pages: DataFrame) -> DataFrame:
    """Return one row per post and field that is `missing`, `unreadable`, `too_long` or `unlisted`."""
    post = col("post")
    metrics = col("post.public_metrics")

    def check_field(field: str, value: Column, error: Column) -> Column:
        field_error = when(value.cast("string").isNull(), "missing").otherwise(error)
        return struct(lit(field).alias("field"), field_error.alias("problem"))

    parsers = [
        ("id", post, parse_id),
        ("created_at", post, parse_instant),
        ("retweet_count", metrics, parse_count),
        ("like_count", metrics, parse_count),
    ]
    length_error = when(length(post["lang"]) > MAX_LENGTHS["lang"], "too_long")
    checks = array(
        *[
            check_field(
                field, parent[field], when(parse(parent[field]).isNull(), "unreadable")
            )
            for field, parent, parse in parsers
        ],
        *[
            check_field(field, post[field], lit(None))
            for field in ("author_id", "text")
        ],
        check_field("lang", post["lang"], length_error),
    )
    posts = explode_posts(pages)
    field_errors = posts.select(*POST_POSITION_KEY, inline(checks)).filter(
        col("problem").isNotNull()
    )

    author_refs = posts.select(
        *POST_POSITION_KEY, post["author_id"].alias("auth_id")
    ).dropna()
    known_authors = explode_authors(pages).select(*RUN_AUTHOR_KEY).distinct()
    unmatched_refs = shuffle_lookup_join(
        author_refs, known_authors, RUN_AUTHOR_KEY, "left_anti"
    )
    return field_errors.union(
        unmatched_refs.select(*POST_POSITION_KEY, lit("author_id"), lit("unlisted"))
    )
