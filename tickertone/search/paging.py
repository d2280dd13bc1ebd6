"""Cursor pagination within the Spark task that sends a run's requests.

The next cursor is only known once a page has been fetched, so a run's requests are sequential. Each
task paginates many runs concurrently, as fast as the service allows, with no Spark job between pages.
"""

import json

from pyspark.sql import DataFrame

from tickertone.search.pages import PAGE_KEY
from tickertone.search.runs import CURSOR_PARAMETER, REQUESTED_FIELDS
from tickertone.sources.frontier import FetchResult, CrawlPolicy
from tickertone.sources.transport import Request, Transport
from tickertone.sources.web import HostBackoffTracker, fetch


def fetch_paginated(
    requests: DataFrame,
    transport: Transport,
    crawl_policy: CrawlPolicy,
    backoff_tracker: HostBackoffTracker,
) -> DataFrame:
    """Send each request from `build_page_requests` once and paginate up to `n_pages` pages in total.

    Pagination also stops on a failed page, a missing cursor or a cursor that was already requested.
    """
    passthrough_columns = [*PAGE_KEY, "request_token", "url"]
    responses = fetch(
        backoff_tracker.added_to(requests),
        passthrough_columns,
        transport,
        crawl_policy,
        _build_next_request,
    )
    return backoff_tracker.noted_in(responses)


def parse_next_cursor(status: int | None, body: str | None) -> str | None:
    """Return the next cursor of a successful response if it is a printable string, else None.

    Any other cursor stops pagination in this task. The collector's next pass decodes the page in
    Spark and resumes from there.
    """
    if status != 200 or body is None:
        return None
    try:
        cursor = json.loads(body, parse_constant=_reject_json_constant)["meta"][
            "next_token"
        ]
    except (ValueError, TypeError, KeyError, RecursionError):
        return None
    return cursor if isinstance(cursor, str) and cursor.isprintable() else None


def _build_next_request(request: Request, outcome: FetchResult) -> Request | None:
    seen_cursors = request.get("sent") or {request["request_token"]}
    cursor = (
        parse_next_cursor(outcome.status, outcome.body)
        if request["n_pages"] > 1
        else None
    )
    if cursor is None or cursor in seen_cursors:
        return None
    seen_cursors.add(cursor)
    return {
        **request,
        "page_no": request["page_no"] + 1,
        "request_token": cursor,
        "url": f"{request['search_url']}&{CURSOR_PARAMETER}={cursor}&{REQUESTED_FIELDS}",
        "n_pages": request["n_pages"] - 1,
        "sent": seen_cursors,
    }


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
