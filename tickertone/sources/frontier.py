"""The order and pace in which one task sends its requests.

Each host has a queue and a time from which it may be asked again. A heap of those times tells
which host is next, so a host that has asked for a pause holds up no other and ties up no thread.
"""

import heapq
import math
import time
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from http.client import HTTPException
from typing import NamedTuple

from tickertone.sources.transport import (
    Request,
    Transport,
    decode_body,
    parse_retry_after,
)

# Requests that a task reads ahead while the hosts that it knows all have to wait.
MAX_WAITING = 100_000

# Statuses after which the same request may succeed: timeouts, rate limits and server faults.
_RETRYABLE_STATUS_CODES = frozenset({408, 429, 500, 502, 503, 504})
_TOO_MANY_REQUESTS = 429
_YEAR_SECONDS = 365 * 86_400


@dataclass(frozen=True)
class CrawlPolicy:
    """How hard the job as a whole may press any one host, and how its work is spread.

    A request that gets no answer, or meets a passing fault, is sent up to `retries` more times.
    The job first leaves that host alone for `backoff_seconds`, and twice as long each next time.
    A longer pause that the host asks for is kept. If it asks for over `max_pause_seconds`, it is
    sent nothing more, and its other requests fail, for a later job to take up.

    One task sends all requests to a host. For a host that grants a higher rate than one task can
    use, raise `tasks_per_host`; a pause then holds at once only in the task that was asked for it.
    """

    requests_per_second: float = 10.0
    n_tasks: int = 8
    connections_per_task: int = 8
    retries: int = 0
    backoff_seconds: float = 2.0
    max_pause_seconds: float = 900.0
    tasks_per_host: int = 1

    def __post_init__(self) -> None:
        sizes = self.n_tasks, self.connections_per_task, self.tasks_per_host
        if min(self.requests_per_second, *sizes) <= 0:
            raise ValueError(
                f"The rate, tasks and connections must be positive: {self}"
            )
        if min(self.retries, self.backoff_seconds, self.max_pause_seconds) < 0:
            raise ValueError(f"Retries and their pauses cannot be negative: {self}")


# For answers that are at hand.
NO_DELAY_POLICY = CrawlPolicy(math.inf, connections_per_task=1, backoff_seconds=0)


class FetchResult(NamedTuple):
    """How a request ended. `error` tells why there was no answer."""

    fetched_at: datetime
    status: int | None = None
    body: str | None = None
    error: str | None = None
    paused_until: datetime | None = None


class _Attempt(NamedTuple):
    request: Request
    n_failures: int = 0


@dataclass
class _HostState:
    waiting: deque[_Attempt] = field(default_factory=deque)
    next_turn: float = 0.0
    closed_until: datetime | None = None


class CrawlFrontier:
    """Sends requests that name their `host`, and any `paused_until` that it asked for earlier."""

    def __init__(self, transport: Transport, politeness: CrawlPolicy):
        self._transport = transport
        self._politeness = politeness
        self._interval = politeness.tasks_per_host / politeness.requests_per_second
        self._hosts: dict[str, _HostState] = defaultdict(_HostState)
        self._turns: list[tuple[float, str]] = []
        self._n_waiting = 0

    def add_next(self, request: Request) -> None:
        """Put a request at the head of its host's queue, also while `outcomes` is being read."""
        self._queue(request["host"]).appendleft(_Attempt(request))

    def outcomes(
        self, requests: Iterable[Request]
    ) -> Iterator[tuple[Request, FetchResult]]:
        """Every request with its last outcome, in the order in which they end."""
        for attempt, outcome, may_pass in self._answers(iter(requests)):
            host = attempt.request["host"]
            self._keep_pause(host, outcome.paused_until)
            has_retries = attempt.n_failures < self._politeness.retries
            retry = may_pass and has_retries and not self._hosts[host].closed_until
            if retry or outcome.status == _TOO_MANY_REQUESTS:
                self._hold(
                    host, self._politeness.backoff_seconds * 2**attempt.n_failures
                )
            if retry:
                self._queue(host).appendleft(
                    _Attempt(attempt.request, attempt.n_failures + 1)
                )
            else:
                yield attempt.request, outcome

    def _answers(
        self, requests: Iterator[Request]
    ) -> Iterator[tuple[_Attempt, FetchResult, bool]]:
        n_connections = self._politeness.connections_per_task
        sent = set[Future]()
        with ThreadPoolExecutor(n_connections) as pool:
            while True:
                while len(sent) < n_connections and (attempt := self._due(requests)):
                    if n_connections == 1:
                        yield self._ask(attempt)
                    else:
                        sent.add(pool.submit(self._ask, attempt))
                idle = (
                    max(self._turns[0][0] - time.monotonic(), 0)
                    if self._turns
                    else None
                )
                if sent:
                    timeout = idle if len(sent) < n_connections else None
                    ended, sent = wait(sent, timeout, FIRST_COMPLETED)
                    yield from (answer.result() for answer in ended)
                elif idle is None:
                    return
                else:
                    time.sleep(idle)

    def _due(self, requests: Iterator[Request]) -> _Attempt | None:
        """An attempt whose host may be asked now. Reads on in the requests only to find one."""
        while True:
            now = time.monotonic()
            if self._turns and self._turns[0][0] <= now:
                _, name = heapq.heappop(self._turns)
                host, attempt = self._hosts[name], None
                if host.closed_until or host.next_turn <= now:
                    attempt, self._n_waiting = (
                        host.waiting.popleft(),
                        self._n_waiting - 1,
                    )
                    host.next_turn = now if host.closed_until else now + self._interval
                if host.waiting:
                    heapq.heappush(self._turns, (host.next_turn, name))
                if attempt:
                    return attempt
            elif self._n_waiting < MAX_WAITING and (request := next(requests, None)):
                self._keep_pause(request["host"], request.get("paused_until"))
                self._queue(request["host"]).append(_Attempt(request))
            else:
                return None

    def _ask(self, attempt: _Attempt) -> tuple[_Attempt, FetchResult, bool]:
        """The attempt, its outcome, and whether another might end better."""
        if until := self._hosts[attempt.request["host"]].closed_until:
            reason = "Not sent, as the host has asked for a long pause"
            return (
                attempt,
                FetchResult(datetime.now(UTC), error=reason, paused_until=until),
                False,
            )
        try:
            response = self._transport(attempt.request)
        except (OSError, HTTPException, ValueError) as error:
            failure = FetchResult(
                datetime.now(UTC), error=f"{type(error).__name__}: {error}"
            )
            return attempt, failure, not isinstance(error, ValueError)
        now = datetime.now(UTC)
        may_pass = response.status in _RETRYABLE_STATUS_CODES
        asked = may_pass and min(
            parse_retry_after(response.retry_after, now), _YEAR_SECONDS
        )
        until = now + timedelta(seconds=asked) if asked else None
        body = None if response.body is None else decode_body(response)
        return (
            attempt,
            FetchResult(now, response.status, body, paused_until=until),
            may_pass,
        )

    def _queue(self, name: str) -> deque[_Attempt]:
        """The host's queue, made ready to take one more attempt."""
        host, self._n_waiting = self._hosts[name], self._n_waiting + 1
        if not host.waiting:
            heapq.heappush(self._turns, (host.next_turn, name))
        return host.waiting

    def _keep_pause(self, name: str, until: datetime | None) -> None:
        seconds = (until - datetime.now(UTC)).total_seconds() if until else 0
        if seconds > self._politeness.max_pause_seconds:
            self._hosts[name].closed_until = until
        elif seconds > 0:
            self._hold(name, seconds)

    def _hold(self, name: str, seconds: float) -> None:
        host = self._hosts[name]
        host.next_turn = max(host.next_turn, time.monotonic() + seconds)
