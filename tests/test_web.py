"""Tests for HTTP fetching with in-process transports. All hosts and responses are synthetic."""

import codecs
import time
from collections import defaultdict
from datetime import UTC, datetime
from encodings.aliases import aliases
from io import BytesIO
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import col, format_string

from tests.support import assert_rows
from tickertone.sources import frontier
from tickertone.sources.frontier import CrawlFrontier, CrawlPolicy
from tickertone.sources.transport import (
    HttpTransport,
    Response,
    decode_body,
    parse_retry_after,
)
from tickertone.sources.web import LivePageSource, fetch


@pytest.mark.parametrize(
    ("content_type", "body", "text"),
    [
        ("", "ö".encode(), "ö"),
        ('text/html; Charset="ISO-8859-1"', b"\xf6", "ö"),
        ("text/html", b"<meta charset=cp1252>\x80", "<meta charset=cp1252>€"),
        ("text/html; charset=latin-1", codecs.BOM_UTF8 + "ö".encode(), "ö"),
        ("text/html; charset=ISO-8859-1", b"\x93up\x94 \x80", "“up” €"),
        ("text/html; charset=latin-1", "ö😀".encode("utf-16"), "ö😀"),
        ("", codecs.BOM_UTF16_BE + "ö".encode("utf-16-be"), "ö"),
        ("", "<meta charset=utf-16>ö".encode(), "<meta charset=utf-16>ö"),
        (
            "text/html; charset=none",
            b"<meta charset=latin-1>\xf6",
            "<meta charset=latin-1>ö",
        ),
        *[
            ("", f"{prefix}ö".encode(charset), f"{prefix}ö")
            for prefix, charset in [
                (
                    "<!-- <meta charset=latin-1> --><meta name=a content='charset=latin-1'>",
                    "utf-8",
                ),
                (" " * 2000 + "<meta charset=none><META CHARSET='EUC-JP'>", "euc-jp"),
                (
                    '<meta http-equiv=Content-Type content="text/html; charset=latin-1">',
                    "latin-1",
                ),
            ]
        ],
        ("text/html; charset=base64", "ö".encode(), "ö"),
        ("text/html; charset=utf-7", b"+2AA-", "\N{REPLACEMENT CHARACTER}"),
        ("text/html; charset=unheard-of", b"\xff", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: repr(value)[:30],
)
def test_decodes_body_with_declared_charset(content_type, body, text):
    assert decode_body(Response(200, content_type, body)) == text


def test_fetch_tolerates_any_declared_charset(spark):
    def fake_transport(request):
        # Deliberately corrupt: a lone surrogate in two encodings, followed by every byte value.
        body = b"+2AA- \\ud800" + bytes(range(256))
        return Response(200, f"text/html; charset={request['charset']}", body)

    charsets = sorted(
        {*aliases.values(), "raw_unicode_escape", "idna", "punycode", "undefined"}
    )
    rows = [("https://a.example", charset) for charset in charsets]
    requests_df = spark.createDataFrame(rows, "url STRING, charset STRING")
    responses_df = fetch(
        requests_df, ["charset"], fake_transport, CrawlPolicy(10_000, n_tasks=2)
    )
    assert_rows(responses_df.filter("body != ''").select("charset"), zip(charsets))


def test_retries_only_transient_errors_with_backoff(spark):
    request_times = {}

    def fake_transport(request):
        attempt_times = request_times.setdefault(request["url"], [])
        attempt_times.append(time.monotonic())
        status = request["script"][len(attempt_times) - 1]
        if status is None:
            raise TimeoutError("no answer")
        return Response(status, "", repr(attempt_times[-1] - attempt_times[0]).encode())

    status_sequences = [
        [200],
        [404],
        [429, None, 200],
        [503, 503, 502],
        [500, None, None],
    ]
    rows = [
        (f"https://a.example/{i}", statuses)
        for i, statuses in enumerate(status_sequences)
    ]
    requests_df = spark.createDataFrame(rows, "url STRING, script ARRAY<INT>")
    policy = CrawlPolicy(1_000, n_tasks=2, retries=2, backoff_seconds=0.1)
    responses = sorted(fetch(requests_df, ["url"], fake_transport, policy).collect())
    assert [response.status for response in responses] == [
        statuses[-1] for statuses in status_sequences
    ]
    assert [response.error for response in responses] == [None] * 4 + [
        "TimeoutError: no answer"
    ]
    assert float(responses[2].body) >= 0.1 + 0.2


@pytest.mark.parametrize(
    "header, seconds",
    [
        (" 120 ", 120),
        ("Tue, 30 Jan 2024 12:01:30 GMT", 90),
        ("Tue Jan 30 12:00:05 2024", 5),
        ("Mon, 29 Jan 2024 12:00:00 GMT", 0),
        *[
            (invalid, 0)
            for invalid in ("", "-5", "soon", "Tue, 99 Jan 2024 12:00:00 GMT")
        ],
    ],
)
def test_parses_retry_after_as_seconds_or_date(header, seconds):
    assert parse_retry_after(header, datetime(2024, 1, 30, 12, tzinfo=UTC)) == seconds


def test_waits_for_retry_after_or_gives_up_when_too_long(spark):
    first_request_times = {}

    def fake_transport(request):
        if request["url"] in first_request_times:
            elapsed = time.monotonic() - first_request_times[request["url"]]
            return Response(200, "", repr(elapsed).encode())
        first_request_times[request["url"]] = time.monotonic()
        return Response(429, "", b"", request["pause"])

    rows = [("https://a.example/", "1"), ("https://b.example/", "86400")]
    requests_df = spark.createDataFrame(rows, "url STRING, pause STRING")
    policy = CrawlPolicy(1_000, n_tasks=1, retries=2, backoff_seconds=0.01)
    retried, abandoned = sorted(
        fetch(requests_df, ["url"], fake_transport, policy).collect()
    )
    assert (retried.status, abandoned.status) == (200, 429) and float(retried.body) >= 1


@pytest.mark.parametrize(
    "setting", [{"requests_per_second": -1}, {"n_tasks": 0}, {"retries": -1}]
)
def test_rejects_invalid_crawl_policy(setting):
    with pytest.raises(ValueError):
        CrawlPolicy(**setting)


def test_enforces_per_host_rate_limit(spark):
    def fake_transport(_request):
        return Response(200, "", repr(time.time()).encode())

    requests_df = spark.range(30).select(
        format_string("https://a.example/%d", "id").alias("url")
    )
    responses = fetch(
        requests_df, ["url"], fake_transport, CrawlPolicy(20, n_tasks=2)
    ).collect()
    request_times = sorted(float(response.body) for response in responses)
    assert (
        len(request_times) == 30
        and request_times[-1] - request_times[0] >= (30 - 3) / 20
    )


def test_http_error_becomes_response_and_headers_are_not_redirected(monkeypatch):
    # Dummy token for this test.
    headers = {"Authorization": "Bearer not-a-token"}

    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (
            "https://a.example/b%C3%B6rse?q=a%26b",
            5,
        )
        assert (request.headers, request.unredirected_hdrs) == ({}, headers)
        response_headers = {"Content-Type": "text/plain", "Retry-After": "30"}
        raise HTTPError(request.full_url, 429, "", response_headers, BytesIO(b"wait"))

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    response = HttpTransport(headers, 5)({"url": "https://a.example/börse?q=a%26b"})
    assert response == (429, "text/plain", b"wait", "30")


def test_rejects_non_http_and_malformed_urls(spark):
    requests_df = spark.createDataFrame(
        [("file:///etc/hostname",), ("http://[",)], "url STRING"
    )
    responses = fetch(requests_df, ["url"], HttpTransport(), CrawlPolicy()).collect()
    assert [(r.status, r.body, r.error[:10]) for r in responses] == [
        (None, None, "ValueError")
    ] * 2


def test_retry_after_pauses_only_throttled_host_across_job(spark):
    throttle_times = []

    def fake_transport(request):
        if request["host"] == "h0.example" and not throttle_times:
            throttle_times.append(time.time())
            return Response(429, "", repr(time.time()).encode(), "2")
        return Response(200, "", repr(time.time()).encode())

    url = format_string("https://H%d.example/%d", col("id") % 8, "id").alias("url")
    requests_df = spark.range(160, numPartitions=8).select(url)
    times_by_host = defaultdict(list)
    policy = CrawlPolicy(50, n_tasks=2, connections_per_task=2, backoff_seconds=0)
    responses = fetch(requests_df, ["url"], fake_transport, policy).collect()
    for response in responses:
        times_by_host[response.url[9]].append(float(response.body))
    assert sorted(response.status for response in responses) == [200] * 159 + [429]
    throttled_at, resumed_at, *_ = sorted(times_by_host.pop("0"))
    assert resumed_at - throttled_at >= 1.99
    assert all(max(times) - min(times) < 1.9 for times in times_by_host.values())


def test_long_retry_after_persists_across_fetches(spark):
    def fake_transport(request):
        n_sent.add(1)
        return Response(
            429 if request["host"] == "h0.example" else 200, "", b"", "9" * 400
        )

    n_sent = spark.sparkContext.accumulator(0)
    url = format_string("https://h%d.example/%d", col("id") % 2, "id").alias("url")
    requests_df = spark.range(10).select(col("id").alias("fetch_id"), url)
    source = LivePageSource(
        fake_transport, CrawlPolicy(1_000, n_tasks=2, connections_per_task=1, retries=3)
    )
    for status_counts in ([(429, 1), (None, 4)], [(None, 5)]):
        assert_rows(
            source(requests_df).groupBy("status").count(), [(200, 5), *status_counts]
        )
    assert n_sent.value == 11


@pytest.mark.parametrize("n_connections", [1, 4])
def test_frontier_bounds_read_ahead_and_completes_all_requests(
    monkeypatch, n_connections
):
    def generate_requests():
        for i in range(300):
            consumed.append(i)
            yield {"host": str(i % 3), "number": i}

    monkeypatch.setattr(frontier, "MAX_WAITING", 20)
    consumed, completed = [], []
    policy = CrawlPolicy(2_000, connections_per_task=n_connections)
    for request, _ in CrawlFrontier(lambda _: Response(200, "", b""), policy).outcomes(
        generate_requests()
    ):
        completed.append(request["number"])
        assert len(consumed) - len(completed) <= 20 + n_connections
    assert sorted(completed) == consumed == list(range(300))
