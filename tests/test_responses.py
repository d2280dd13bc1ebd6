"""Tests for search response decoding on hand-written cases. All response bodies are synthetic."""

import json

import pytest

from tests.support import assert_rows, collect_rows, utc, write_tables
from tickertone import schemas
from tickertone.search import pages
from tickertone.search import queries as search

NOON = utc("2024-01-30 12:00")


def write_landed_responses(folder, *bodies):
    """Write a data directory with one single-page run per body, fetched at hourly intervals."""
    rows = [
        (n, 1, NOON.replace(hour=n), None, 200, body) for n, body in enumerate(bodies)
    ]
    return write_tables(folder, search_responses=rows)


@pytest.mark.parametrize("n_slots", [1, 7, 1_000_000])
def test_deduplicates_pages_regardless_of_slot_collisions(spark, monkeypatch, n_slots):
    monkeypatch.setattr(pages, "_PAGE_SLOTS", n_slots)
    valid_body = '{"data":[{"id":"1"},{"id":"1","text":null}]}'
    page_specs = [
        (1, 1, valid_body, 1),
        (1, 2, valid_body, 300),
        (2, 1, None, 2),
        (2, 2, "{", 1),
        (3, None, valid_body, 2),
        (4, None, valid_body, 1),
        (None, 3, valid_body, 1),
        (None, None, "{}", 3),
    ]
    rows = [
        (*key, NOON, None, 200, body)
        for *key, body, n_copies in page_specs
        for _ in range(n_copies)
    ]
    responses_df = spark.createDataFrame(rows, schemas.SEARCH_RESPONSES)
    decoded = pages.DecodedPages.of(responses_df)

    columns = [*pages.PAGE_KEY, "n_landed", "failure", "error_body", "posts.id"]
    expected_df = pages.deduplicate_pages(pages.decode_pages(responses_df)).select(
        *columns
    )
    assert_rows(decoded.rows.select(*columns), collect_rows(expected_df))
    assert (decoded.n_pages, decoded.n_failed) == (len(page_specs), 2)
    assert pages.DecodedPages.of(responses_df.limit(0)).n_pages == 0
