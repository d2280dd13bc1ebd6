"""Search backends that call the live API or replay a table of recorded responses."""

from bisect import bisect_left
from dataclasses import dataclass, field
from operator import itemgetter
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from tickertone.operators.joins import (
    anti_join_ids,
    semi_join_ids,
    filter_by_ids,
    lookup_join,
)
from tickertone.search.cursors import compute_decoded_cursor_hops
from tickertone.search.pages import PAGE_KEY, decode_pages
from tickertone.search.paging import fetch_paginated
from tickertone.search.runs import (
    CURSOR_PARAMETER,
    ENDPOINT,
    REQUESTED_FIELDS,
    build_page_url,
)
from tickertone.sources.frontier import NO_DELAY_POLICY, CrawlPolicy
from tickertone.sources.transport import Request, Response, Transport
from tickertone.sources.web import HostBackoffTracker
from tickertone.workspace import checkpoint, checkpoint_with_metrics


class SearchService(Protocol):
    """Interface for a backend that handles search requests sent to its `endpoint`."""

    endpoint: str

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Return responses for one `build_page_requests` row per run and its follow-up requests."""


@dataclass(frozen=True)
class LiveSearchService:
    """Sends requests to the live search API."""

    transport: Transport
    politeness: CrawlPolicy = CrawlPolicy()
    endpoint: str = ENDPOINT
    pauses: HostBackoffTracker = field(default_factory=HostBackoffTracker)

    def __call__(self, requests: DataFrame) -> DataFrame:
        return fetch_paginated(requests, self.transport, self.politeness, self.pauses)


@dataclass(frozen=True)
class RecordedSearch:
    """Replays responses from a table like `search_answers`, where initial requests have an empty token.

    Each request row includes its run's recorded responses for the task that paginates it. Runs with
    more than `max_answers_in_row` responses are first split into chunks handled by separate tasks.
    """

    answers: DataFrame
    max_answers_in_row: int = 2_000
    endpoint: str = ENDPOINT

    def __call__(self, requests: DataFrame) -> DataFrame:
        responses = filter_by_ids(self.answers, requests, "run_id")
        large_run_counts = (
            responses.groupBy("run_id")
            .count()
            .filter(col("count") > self.max_answers_in_row)
        )
        large_runs, metrics = checkpoint_with_metrics(large_run_counts, n=count("*"))
        large_run_args = large_runs, "run_id", metrics["n"]
        responses_by_run = (
            anti_join_ids(responses, *large_run_args)
            .groupBy("run_id")
            .agg(_collect_recorded_responses())
        )
        replay_requests = anti_join_ids(requests, *large_run_args).join(
            responses_by_run, "run_id", "left"
        )
        if metrics["n"]:
            large_run_dfs = [
                semi_join_ids(df, *large_run_args) for df in (requests, responses)
            ]
            replay_requests = replay_requests.unionByName(
                self._stretches(*large_run_dfs)
            )
        return fetch_paginated(
            replay_requests, _replay_response, NO_DELAY_POLICY, HostBackoffTracker()
        )

    def _stretches(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        """Chunk each run's reachable pages and return one request per chunk, with its responses."""
        start_token = col("request_token").alias("start")
        run_start_tokens = requests.select(
            "run_id", start_token, coalesce(start_token, lit("")).alias("token")
        )
        responses = responses.dropDuplicates(["run_id", "token"])
        first_pages = run_start_tokens.join(responses, ["run_id", "token"], "left")
        other_pages = lookup_join(
            responses, run_start_tokens.drop("token"), ["run_id"]
        ).filter("NOT token <=> start")
        other_pages = other_pages.withColumn("request_token", col("token"))
        pages = other_pages.unionByName(first_pages, allowMissingColumns=True)
        pages = checkpoint(pages.withColumn("page_no", monotonically_increasing_id()))
        reachable_pages = pages.join(
            compute_decoded_cursor_hops(decode_pages(pages, [], [])).dropna(), PAGE_KEY
        )

        chunks = reachable_pages.groupBy(
            "run_id", floor(col("hops") / self.max_answers_in_row)
        ).agg(
            F.min("hops").alias("n_before"),
            min_by(coalesce("request_token", "start"), "hops").alias("request_token"),
            _collect_recorded_responses(),
        )
        chunk_requests = lookup_join(chunks, requests.drop("request_token"), ["run_id"])
        column_updates = {
            "page_no": col("page_no") + col("n_before"),
            "n_pages": least(size("answers"), col("n_pages") - col("n_before")),
            "url": build_page_url(col("search_url"), col("request_token")),
        }
        return (
            chunk_requests.withColumns(column_updates)
            .filter("n_pages > 0")
            .select(*requests.columns, "answers")
        )


def _collect_recorded_responses() -> Column:
    return sort_array(collect_list(struct("token", "status", "body"))).alias("answers")


def _replay_response(request: Request) -> Response:
    """Simulate the live API by returning the recorded response for the cursor in the request URL."""
    cursor_param = (
        request["url"]
        .removeprefix(request["search_url"])
        .removesuffix(f"&{REQUESTED_FIELDS}")
    )
    cursor = cursor_param.removeprefix(f"&{CURSOR_PARAMETER}=")
    responses = request["answers"] or []
    index = bisect_left(responses, cursor, key=itemgetter("token"))
    if index == len(responses) or responses[index]["token"] != cursor:
        raise ConnectionError("No answer is recorded")
    status = responses[index]["status"]
    body = responses[index]["body"]
    # Decoding strips one byte order mark (BOM), so prepend one to preserve any BOM in the body.
    return Response(
        status, "application/json", None if body is None else body.encode("utf-8-sig")
    )
