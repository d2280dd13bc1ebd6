"""Crawl a site's daily archive using the page store.

A crawl reads only the `PageStore` files that contain its URLs, and parses only its own pages.
Pages are reduced to their links or cleaned text before being joined to the archive days and links
that reference them.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    format_string,
    lit,
    month,
    posexplode,
    sequence,
    when,
    year,
)

from tickertone.functions.markup import anchors
from tickertone.functions.times import parse_date, utc_day
from tickertone.news.articles import extract_blocks, with_synopsis_and_news
from tickertone.news.page_store import (
    ARCHIVE,
    ARCHIVE_FOLDER,
    ARTICLE,
    PageStore,
    fetch_failure_reason,
)
from tickertone.operators.columns import repartition_if_small
from tickertone.operators.dedupe import last_per_key
from tickertone.operators.joins import lookup_join, prefilter_by_keys
from tickertone.workspace import checkpoint_with_metrics

# The archive's first day and its serial number, the URL template for a daily page, and the path
# fragments that identify markets news (included) and stock tips (excluded).
FIRST_DAY = date(2008, 1, 1)
FIRST_SERIAL = 39448
ARCHIVE_PAGE = "year-%d,month-%d,starttime-%d.cms"
INCLUDED_SECTION = "/markets"
EXCLUDED_SECTION = "/markets/stocks/recos"


@dataclass(frozen=True)
class SuccessfulFetches:
    """A page store view that excludes failed fetches, so they never supersede an earlier page."""

    store: PageStore

    def narrowed_to(self, urls: DataFrame, n_urls: int) -> DataFrame:
        """Delegate to `PageStore.narrowed_to` and filter out failed fetches."""
        return self.store.narrowed_to(urls, n_urls).filter(
            fetch_failure_reason().isNull()
        )


# A plain DataFrame of fetches is also accepted, but requires a full scan.
Pages = PageStore | SuccessfulFetches | DataFrame


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each crawl's `first_day` and `last_day`, and a `rejection` reason for invalid ranges.

    A crawl without dates runs from the archive's first day to the day it was requested.
    """
    start = col("start_date")
    end = col("end_date")
    parsed_df = requests.withColumns(
        {
            "first_day": when(start.isNull(), FIRST_DAY).otherwise(parse_date(start)),
            "last_day": when(end.isNull(), utc_day(col("requested_at"))).otherwise(
                parse_date(end)
            ),
        }
    )
    first_day = col("first_day")
    last_day = col("last_day")
    return parsed_df.withColumn(
        "rejection",
        when(first_day.isNull(), "unreadable_start")
        .when(last_day.isNull(), "unreadable_end")
        .when(first_day < FIRST_DAY, "starts_before_archive")
        .when(last_day < first_day, "ends_before_start"),
    )


def archive_days(requests: DataFrame) -> DataFrame:
    """Return (crawl_id, site, dt, serial, url) for every day of every valid crawl."""
    days = (
        validate_requests(repartition_if_small(requests, "crawl_id"))
        .filter(col("rejection").isNull())
        .select(
            "crawl_id", "site", explode(sequence("first_day", "last_day")).alias("dt")
        )
        .withColumn("serial", datediff("dt", lit(FIRST_DAY)) + FIRST_SERIAL)
    )
    page_name = format_string(ARCHIVE_PAGE, year("dt"), month("dt"), "serial")
    return days.withColumn("url", concat("site", lit(ARCHIVE_FOLDER), page_name))


def page_links(pages: DataFrame) -> DataFrame:
    """Return the raw links of each fetch, numbered from 1, with their attribute counts."""
    exploded_anchors = posexplode(anchors(col("html"))).alias("place", "anchor")
    link_no = (col("place") + 1).alias("link_no")
    return pages.select("fetch_id", "url", exploded_anchors).select(
        "fetch_id", "url", link_no, "anchor.*"
    )


def _filter_fetches(urls: DataFrame, n_urls: int, pages: Pages) -> DataFrame:
    if isinstance(pages, DataFrame):
        return prefilter_by_keys(pages, urls, "url", n_urls)
    return pages.narrowed_to(urls, n_urls)


def _with_has_page(pages: DataFrame) -> DataFrame:
    return pages.select(
        "url", "fetch_id", "html", col("html").isNotNull().alias("has_page")
    )


def _days_with_links(requests: DataFrame, pages: Pages) -> DataFrame:
    """Return the archive days, each with `has_page` and the `paths` of its markets links.

    Unlike story links, menus and teasers have attributes besides `href`.
    """
    story_links = F.filter(
        "anchors",
        lambda anchor: (anchor["n_attributes"] == 1)
        & anchor["href"].contains(INCLUDED_SECTION)
        & ~anchor["href"].contains(EXCLUDED_SECTION),
    )
    days, metrics = checkpoint_with_metrics(archive_days(requests), n=count("*"))
    archive_pages = _filter_fetches(days, metrics["n"], pages).filter(
        col("url").contains(ARCHIVE_FOLDER)
    )
    listings = (
        _with_has_page(archive_pages)
        .withColumn("anchors", anchors(col("html")))
        .select("url", "fetch_id", "has_page", story_links["href"].alias("paths"))
    )
    latest_df = last_per_key(listings, ["url"], ["fetch_id"]).drop("fetch_id")
    # Without the hint, Spark would estimate `days` to be as small as `requests` and broadcast it.
    return lookup_join(days.hint("merge"), latest_df, ["url"])


def _explode_links(days: DataFrame) -> DataFrame:
    return days.select("*", posexplode("paths").alias("place", "path")).select(
        "crawl_id",
        "dt",
        (col("place") + 1).alias("link_no"),
        concat("site", "path").alias("href"),
    )


def market_links(requests: DataFrame, pages: Pages) -> DataFrame:
    """Return (crawl_id, dt, link_no, href) for links on each crawled day's latest archive page."""
    return _explode_links(_days_with_links(requests, pages))


def _resolve_days_and_links(
    requests: DataFrame, pages: Pages
) -> tuple[DataFrame, DataFrame]:
    """Return the archive days and their links, each link joined to its latest fetched content."""
    days, metrics = checkpoint_with_metrics(
        _days_with_links(requests, pages).drop("url", "serial"),
        n=F.sum(array_size("paths")),
    )
    return days, with_articles(_explode_links(days), pages, metrics["n"] or 0)


def with_articles(links: DataFrame, pages: Pages, n_links: int) -> DataFrame:
    """Add `has_page`, `has_article`, `synopsis` and `news` from each `href`'s latest fetch."""
    fetches = _with_has_page(
        _filter_fetches(links.select(col("href").alias("url")), n_links, pages)
    )
    articles = with_synopsis_and_news(
        extract_blocks(fetches.withColumnRenamed("url", "href"))
    )
    latest_df = last_per_key(articles, ["href"], ["fetch_id"]).drop("fetch_id")
    return lookup_join(
        links,
        latest_df.withColumn("has_article", col("synopsis").isNotNull()),
        ["href"],
    )


def linked_articles(requests: DataFrame, pages: Pages) -> DataFrame:
    """Return every link with `has_page`, `has_article`, and the article's `synopsis` and `news`."""
    return _resolve_days_and_links(requests, pages)[1]


def stage_counts(requests: DataFrame, pages: Pages) -> DataFrame:
    """Count the days, links, pages and articles per crawl. Rejected crawls get zero counts."""
    days, links = _resolve_days_and_links(requests, pages)
    day_counts = days.groupBy("crawl_id").agg(
        count("*").alias("n_days"), count_if("has_page").alias("n_archive_pages")
    )
    occurrences = col("count")
    link_counts = (
        links.groupBy("crawl_id", "href", "has_page", "has_article")
        .count()
        .groupBy("crawl_id")
        .agg(
            F.sum(occurrences).alias("n_links"),
            count("*").alias("n_distinct_links"),
            F.sum(when(col("has_page"), occurrences)).alias("n_fetched"),
            F.sum(when(col("has_article"), occurrences)).alias("n_articles"),
        )
    )
    is_accepted = col("rejection").isNull().alias("accepted")
    return (
        validate_requests(requests)
        .select("crawl_id", is_accepted)
        .join(day_counts, "crawl_id", "left")
        .join(link_counts, "crawl_id", "left")
        .fillna(0)
    )


def archive_urls(requests: DataFrame) -> DataFrame:
    """Return (kind, url, first_dt) for each archive page required by any crawl."""
    return _first_date_per_url(ARCHIVE, archive_days(requests))


def article_urls(requests: DataFrame, pages: Pages) -> DataFrame:
    """Return (kind, url, first_dt) for each article linked from the stored archive pages."""
    return linked_article_urls(market_links(requests, pages))


def linked_article_urls(links: DataFrame) -> DataFrame:
    """Return (kind, url, first_dt) for each article in a `market_links` result."""
    return _first_date_per_url(ARTICLE, links.withColumnRenamed("href", "url"))


def _first_date_per_url(kind: str, df: DataFrame) -> DataFrame:
    return df.groupBy(lit(kind).alias("kind"), "url").agg(F.min("dt").alias("first_dt"))


def remaining_urls(requests: DataFrame, pages: Pages) -> DataFrame:
    """Return the pending archive and article URLs; see `filter_pending_urls`."""
    return filter_pending_urls(
        archive_urls(requests).union(article_urls(requests, pages)), pages
    )


def filter_pending_urls(urls: DataFrame, pages: Pages) -> DataFrame:
    """Return the URLs that were never fetched or whose latest fetch failed, with attempt counts."""
    urls, metrics = checkpoint_with_metrics(urls, n=count("*"))
    fetches = _filter_fetches(urls, metrics["n"], pages)
    is_successful = fetch_failure_reason().isNull()
    outcomes = fetches.select("url", "fetch_id", "status", is_successful.alias("done"))
    latest_attempts = last_per_key(outcomes, ["url"], ["fetch_id"], n=count("*"))
    return (
        lookup_join(urls, latest_attempts, ["url"])
        .filter(~col("done").eqNullSafe(True))
        .select(
            "kind",
            "url",
            "first_dt",
            coalesce("n", lit(0)).alias("n_attempts"),
            col("status").alias("last_status"),
        )
    )
