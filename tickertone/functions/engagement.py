"""Post engagement filters and tiers based on the `verified` and `like_cnt` columns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

PRIMARY = "primary"
RESERVE = "reserve"


def is_engaged(min_likes: int) -> Column:
    """Check whether a post has a verified author or at least `min_likes` likes.

    If one column is null, the post can still match on the other.
    """
    return col("verified") | (col("like_cnt") >= min_likes)


@dataclass(frozen=True)
class EngagementTiers:
    """Like-count thresholds for classifying a post as influential."""

    primary_likes: int = 10
    reserve_likes: int = 100

    def tier(self) -> Column:
        """Return the post's engagement tier, or null if it does not qualify.

        Posts by verified authors with at least `primary_likes` likes are `primary`. Other posts
        with at least `reserve_likes` likes are `reserve`.
        """
        likes = col("like_cnt")
        return when(col("verified") & (likes >= self.primary_likes), PRIMARY).when(
            likes >= self.reserve_likes, RESERVE
        )

    def may_qualify(self) -> Column:
        """Return a coarse prefilter for `tier` that supports Parquet predicate pushdown."""
        return col("like_cnt") >= min(self.primary_likes, self.reserve_likes)
