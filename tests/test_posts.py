"""Tests for post selection, the mention graph and skewed key handling."""

from collections import Counter

import pytest

from tests import by_hand
from tests.support import assert_matches_sql, assert_rows
from tickertone import schemas
from tickertone.posts import queries, scans
from tickertone.reports import queries as reports
from tickertone.reports.sql import AUTHOR_PROFILES
from tickertone.search import queries as search
from tickertone.search.cursors import compute_cursor_hops
from tickertone.search.sql import AUTHOR_HISTORY, CURSOR_HOPS
from tickertone.sources.datasets import read_table


@pytest.mark.parametrize(
    ("selection", "listed"),
    [
        (scans.SelectionConfig(target=1), [1, 7]),
        (scans.SelectionConfig(target=3), [1, 7, 8]),
        (scans.SelectionConfig(target=4), [1, 7, 4, 8]),
        (scans.SelectionConfig(target=10), [1, 7, 3, 5, 4, 8]),
        (scans.SelectionConfig(target=4, most_liked_first=True), [1, 7, 3, 5]),
        (scans.SelectionConfig(target=2, budget=4), [1, 4]),
    ],
)
def test_selection_fills_target_from_reserve_tier(spark, selection, listed):
    likes = {1: 10, 2: 9, 3: 500, 4: 100, 5: 300, 6: 99, 7: 200, 8: 100}
    rows = [
        (1, seq, seq, None, ("ann", seq in (1, 2, 7)), "", "en", None, 0, like_cnt)
        for seq, like_cnt in likes.items()
    ]
    selected_df = scans.get_influential_posts(
        spark.createDataFrame(rows, schemas.SCRAPED_POSTS), selection
    )
    assert_rows(selected_df.select("list_no", "seq"), enumerate(listed))


def test_influence_rank_matches_reference_pagerank(spark, data_dir):
    edges = by_hand.build_mention_edges(data_dir)
    rows = queries.mention_influence_rank(spark, data_dir).collect()
    ranks = {row.account: row.influence for row in rows}
    assert ranks == pytest.approx(by_hand.pagerank(edges), rel=0.01)
    in_degrees = Counter(target for _, target in edges)
    assert all(row.n_mentioners == in_degrees[row.account] for row in rows)


def test_mention_circles_match_connected_components(spark, data_dir):
    edges = by_hand.build_mention_edges(data_dir)
    mutual_edges = [
        (source, target) for source, target in edges if (target, source) in edges
    ]
    degrees = Counter(source for source, _ in mutual_edges)
    components = by_hand.find_connected_components(mutual_edges)
    expected = [
        (name, degrees[name], min(group), len(group))
        for name, group in components.items()
    ]
    assert_rows(queries.mention_circles(spark, data_dir), expected)


def test_profiles_when_authors_span_many_chunks(spark, data_dir, many_partitions):
    profiles_df = reports.author_sentiment_profiles(spark, data_dir)
    assert_matches_sql(profiles_df, data_dir, AUTHOR_PROFILES)


def test_history_when_authors_span_many_chunks(spark, data_dir, many_partitions):
    assert_matches_sql(search.author_history(spark, data_dir), data_dir, AUTHOR_HISTORY)


def test_cursor_hops_when_runs_exceed_max_pages_in_row(spark, data_dir):
    hops_df = compute_cursor_hops(
        read_table(spark, data_dir, "search_responses"), max_pages_in_row=2
    )
    assert_matches_sql(hops_df, data_dir, CURSOR_HOPS)
