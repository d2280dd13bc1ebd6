"""Fetch a DataFrame of URLs on the executors, with per-host rate limits and per-row errors."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, pmod, regexp_extract, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.operators.joins import lookup_join
from tickertone.sources.frontier import (
    NO_DELAY_POLICY,
    CrawlFrontier,
    FetchResult,
    CrawlPolicy,
)
from tickertone.sources.transport import HttpTransport, Request, Response, Transport
from tickertone.workspace import checkpoint_with_metrics

_FETCH_RESULT_SCHEMA = "fetched_at TIMESTAMP, status INT, body STRING, error STRING, paused_until TIMESTAMP"

# Number of pages a task buffers in memory before emitting a batch.
_PAGES_PER_BATCH = 256

# Returns the follow-up request for a result, if any. It must target the same host.
NextRequestFn = Callable[[Request, FetchResult], Request | None]

# Takes (fetch_id, url), fetches each row once, and adds the `FetchResult` columns.
PageSource = Callable[[DataFrame], DataFrame]


def fetch(
    requests_df: DataFrame,
    passthrough_cols: Sequence[str],
    transport: Transport,
    politeness: CrawlPolicy,
    next_request_fn: NextRequestFn | None = None,
) -> DataFrame:
    """Fetch each row's `url` and return `passthrough_cols` plus the `FetchResult` columns.

    Requests are partitioned by host, so one task enforces that host's rate limit and backoff. With
    `next_request_fn`, the same task also sends follow-up requests and emits a row for each.

    Every action on the result resends the requests, so materialize it once and read that output.
    """
    schema = StructType(
        [
            *requests_df.select(*passthrough_cols).schema,
            *StructType.fromDDL(_FETCH_RESULT_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        frontier = CrawlFrontier(transport, politeness)
        for request, result in frontier.outcomes(_iter_requests(batches)):
            if next_request_fn and (next_request := next_request_fn(request, result)):
                frontier.add_next(next_request)
            yield *(request[name] for name in passthrough_cols), *result

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = fetch_rows(batches)
        while chunk := list(islice(rows, _PAGES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    with_host_df = requests_df.withColumn("host", _extract_host())
    return _repartition_by_host(with_host_df, politeness).mapInArrow(
        fetch_partition, schema
    )


class HostBackoffTracker:
    """Tracks per-host Retry-After pauses across the fetches of a job."""

    def __init__(self):
        self._noted: list[tuple[float, DataFrame]] = []

    def added_to(self, requests_df: DataFrame) -> DataFrame:
        """Join each host's `paused_until` onto the requests if any pause is still active."""
        self._noted = [
            (expiry, df) for expiry, df in self._noted if expiry > time.time()
        ]
        if not self._noted:
            return requests_df
        pauses_df = reduce(DataFrame.union, [df for _, df in self._noted]).dropna()
        expiries_df = pauses_df.groupBy("host").agg(
            F.max("paused_until").alias("paused_until")
        )
        return lookup_join(
            requests_df.withColumn("host", _extract_host()), expiries_df, ["host"]
        )

    def noted_in(self, df: DataFrame) -> DataFrame:
        """Eagerly checkpoint a `fetch` result, which must include `url`, and record its pauses."""
        df, metrics = checkpoint_with_metrics(
            df, end=F.max("paused_until").cast("double")
        )
        if metrics["end"]:
            self._noted.append(
                (metrics["end"], df.select(_extract_host(), "paused_until"))
            )
        return df


@dataclass(frozen=True)
class LivePageSource:
    """A page source that sends live requests. Sources in the same job should share `pauses`."""

    transport: Transport = HttpTransport()
    politeness: CrawlPolicy = CrawlPolicy()
    pauses: HostBackoffTracker = field(default_factory=HostBackoffTracker)

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        df = self.pauses.added_to(requests_df)
        passthrough_cols = ["fetch_id", "url"]
        return self.pauses.noted_in(
            fetch(df, passthrough_cols, self.transport, self.politeness)
        )


@dataclass(frozen=True)
class RecordedPageSource:
    """A page source that replays recorded responses from a table such as `web_answers`."""

    answers: DataFrame
    politeness: CrawlPolicy = NO_DELAY_POLICY

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            requests_df.select("fetch_id", "url"), self.answers, ["url"]
        )
        return LivePageSource(_replay_response, self.politeness)(joined_df)


def _replay_response(request: Request) -> Response:
    if request["status"] is None and request["body"] is None:
        raise ConnectionError("No answer is recorded")
    return Response(request["status"], request["content_type"] or "", request["body"])


def _extract_host() -> Column:
    host = regexp_extract(coalesce("url", lit("")), "://(?:[^/?#]*@)?([^/?#:]*)", 1)
    return lower(host).alias("host")


def _repartition_by_host(df: DataFrame, politeness: CrawlPolicy) -> DataFrame:
    """Repartition requests by host and interleave hosts round-robin within each partition.

    Even for a skewed host, the rate limit caps any gain from more tasks. Without a rate limit no
    coordination is needed, so the shuffle is skipped.
    """
    if math.isinf(politeness.requests_per_second):
        return df
    salted_df = df.withColumn(
        "_lane", pmod(F.hash("url"), lit(politeness.tasks_per_host))
    )
    rank = row_number().over(Window.partitionBy("host", "_lane").orderBy("url"))
    ranked_df = salted_df.repartition(politeness.n_tasks, "host", "_lane").withColumn(
        "_turn", rank
    )
    return ranked_df.sortWithinPartitions("_turn").drop("_lane", "_turn")


def _iter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Request]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            yield from batch.slice(start, _PAGES_PER_BATCH).to_pylist()
