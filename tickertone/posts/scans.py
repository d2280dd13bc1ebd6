"""Search the scraper's unfiltered scans and select the influential posts from each."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from tickertone.functions.engagement import PRIMARY, RESERVE, EngagementTiers
from tickertone.functions.text import contains_phrase
from tickertone.functions.times import utc_midnight
from tickertone.models.base import SentimentModel
from tickertone.operators.dedupe import first_per_key
from tickertone.operators.joins import lookup_join
from tickertone.operators.numbering import number_rows, top_per_key
from tickertone.workspace import checkpoint

_WORD_BITS = 64

# Maximum offset + limit for which full rows are collected in a single task.
MAX_TOP_ROWS = 10_000


@dataclass(frozen=True)
class SearchFilter:
    """Filter criteria for market-related posts. `since` is inclusive and `until` is exclusive."""

    phrase: str = "S&P500"
    lang: str = "en"
    since: date | None = None
    until: date | None = None
    with_retweets: bool = False


@dataclass(frozen=True)
class SelectionConfig:
    """Settings for selecting a scan's influential posts.

    The first `budget` rows are examined. Every primary post is kept, and a scan with fewer than
    `target` is backfilled from its reserve tier, least-liked first unless `most_liked_first`.
    """

    target: int = 10
    budget: int = 1_000
    most_liked_first: bool = False
    tiers: EngagementTiers = EngagementTiers()


def _flatten_author(scraped: DataFrame) -> DataFrame:
    return scraped.select("*", "author.*").drop("author")


def filter_matching_posts(scraped: DataFrame, search: SearchFilter) -> DataFrame:
    """Return the rows that match the search filter, with the author struct flattened."""
    predicate = col("lang") == search.lang
    if not search.with_retweets:
        predicate &= col("retweet_of").isNull()
    if search.since:
        predicate &= col("posted_at") >= utc_midnight(search.since)
    if search.until:
        predicate &= col("posted_at") < utc_midnight(search.until)
    return _flatten_author(
        scraped.filter(predicate & contains_phrase(col("content"), search.phrase))
    )


def _like_rank_order() -> list:
    return [desc_nulls_last("like_cnt"), "scan_id", "seq"]


def rank_by_likes(scraped: DataFrame) -> DataFrame:
    """Rank all rows globally by like count, breaking ties by collection order."""
    posts = scraped.select("scan_id", "seq", "tweet_id", "like_cnt")
    return number_rows(posts, _like_rank_order(), "like_rank")


def paginate_by_likes(scraped: DataFrame, size: int, skip: int = 0) -> DataFrame:
    """Return one page of full post rows, ordered by descending like count.

    Early pages use a per-partition top-N. Deeper pages use a semi join on the global ranks.
    """
    posts = _flatten_author(scraped)
    if skip + size <= MAX_TOP_ROWS:
        return posts.orderBy(*_like_rank_order()).offset(skip).limit(size)
    page_ranks = rank_by_likes(scraped).filter(
        col("like_rank").between(skip + 1, skip + size)
    )
    page = posts.join(page_ranks, ["scan_id", "seq"], "left_semi")
    return page.select(*posts.columns).orderBy(*_like_rank_order())


def _find_budget_cutoffs(scraped: DataFrame, budget: int) -> DataFrame:
    """Return `last_seq`, the last `seq` within budget, for scans with at least `budget` rows.

    `seq` is unique within a scan, so values are packed into 64-bit bitmap words before the
    shuffle. At most `budget` words per scan reach the cumulative count window.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("seq", lit(_WORD_BITS))
    )
    word_no = floor(col("seq") / _WORD_BITS).alias("word_no")
    bitmaps = scraped.groupBy("scan_id", word_no).agg(bit_or(bit).alias("bits"))
    running_count = F.sum(bit_count("bits")).over(
        Window.partitionBy("scan_id").orderBy("word_no")
    )
    cutoff_words = (
        top_per_key(bitmaps, ["scan_id"], ["word_no"], budget, "rank")
        .withColumn("excess", (running_count - budget).cast("int"))
        .filter(col("excess").between(0, bit_count("bits") - 1))
    )
    positions_desc = sequence(lit(_WORD_BITS - 1), lit(0))
    set_positions = F.filter(positions_desc, lambda pos: getbit("bits", pos) == 1)
    last_seq = col("word_no") * _WORD_BITS + get(set_positions, "excess")
    return cutoff_words.select("scan_id", last_seq.alias("last_seq"))


def _filter_tiered_within_budget(
    scraped: DataFrame, config: SelectionConfig
) -> DataFrame:
    """Return tiered rows within the budget. Only this small subset is shuffled with its text."""
    tiers = config.tiers
    tiered = _flatten_author(scraped.filter(tiers.may_qualify())).withColumn(
        "tier", tiers.tier()
    )
    cutoffs = _find_budget_cutoffs(scraped, config.budget)
    in_budget = col("last_seq").isNull() | (col("seq") <= col("last_seq"))
    return lookup_join(
        tiered.filter(col("tier").isNotNull()), cutoffs, ["scan_id"]
    ).filter(in_budget)


def _top_up_order(config: SelectionConfig) -> list:
    """Return sort keys with primary posts first, so reserve posts backfill the top `target`."""
    if config.most_liked_first:
        return [col("tier") == RESERVE, desc("like_cnt"), asc("seq")]
    return [col("tier") == RESERVE, asc("like_cnt"), desc("seq")]


def get_influential_posts(
    scraped: DataFrame, config: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Select each scan's posts, numbered from 0: primary in scan order, then reserve by likes."""
    # The budget bounds the partition size of these windows.
    scan_window = Window.partitionBy("scan_id")
    selection_rank = row_number().over(scan_window.orderBy(*_top_up_order(config)))
    reserve_likes = when(col("tier") == RESERVE, col("like_cnt"))
    list_no = (
        row_number().over(scan_window.orderBy(reserve_likes.desc_nulls_first(), "seq"))
        - 1
    )
    post_cols = [
        "posted_at",
        "tweet_id",
        "username",
        "verified",
        "retweet_cnt",
        "like_cnt",
        "content",
    ]
    return (
        _filter_tiered_within_budget(scraped, config)
        .withColumn("turn", selection_rank)
        .filter((col("tier") == PRIMARY) | (col("turn") <= config.target))
        .select("scan_id", "seq", list_no.alias("list_no"), "tier", *post_cols)
    )


def count_by_tier(
    scraped: DataFrame, config: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Count each scan's examined rows by tier and compute its backfill size."""
    scan_sizes = scraped.groupBy("scan_id").agg(count("*").alias("n_posts"))
    tier_aggs = [
        count_if(col("tier") == tier).alias(f"n_{tier}") for tier in (PRIMARY, RESERVE)
    ]
    tier_counts = (
        _filter_tiered_within_budget(scraped, config).groupBy("scan_id").agg(*tier_aggs)
    )
    n_examined = least("n_posts", lit(config.budget))
    shortfall = greatest(config.target - col("n_primary"), lit(0))
    return (
        scan_sizes.join(tier_counts, "scan_id", "left")
        .fillna(0)
        .select(
            "scan_id",
            "n_posts",
            n_examined.alias("n_examined"),
            "n_primary",
            "n_reserve",
            (n_examined - col("n_primary") - col("n_reserve")).alias("n_dropped"),
            least("n_reserve", shortfall).alias("n_backfill"),
        )
    )


def build_sentiment_digest(
    scraped: DataFrame,
    model: SentimentModel,
    search: SearchFilter = SearchFilter(),
    config: SelectionConfig = SelectionConfig(most_liked_first=True),
) -> DataFrame:
    """Return each scan's influential posts that match the search, with their polarity.

    Deduplicates to each post's first match in a scan. `config.budget` is ignored.
    """
    tier = config.tiers.tier()
    # Deduplication must see every match, but only rows with a tier need their text.
    text_cols = [
        when(tier.isNotNull(), col(name)).alias(name)
        for name in ("username", "content")
    ]
    matches = filter_matching_posts(scraped, search).select(
        "scan_id", "tweet_id", "seq", "like_cnt", tier.alias("tier"), *text_cols
    )
    deduplicated = first_per_key(matches, ["scan_id", "tweet_id"], ["seq"])
    tiered = checkpoint(deduplicated.filter(col("tier").isNotNull()))
    top_posts = top_per_key(
        tiered, ["scan_id"], _top_up_order(config), config.target, "turn"
    )
    selected = tiered.filter(col("tier") == PRIMARY).union(
        top_posts.filter(col("tier") == RESERVE).drop("turn")
    )
    columns = ["scan_id", "tweet_id", "tier", "username", "like_cnt", "content"]
    return model.with_label(selected.select(*columns), "content", "polarity")
