"""Spark session setup, temporary config overrides and concurrent actions."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and cleanup settings. Query results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs generate more classes than the default codegen cache holds, many of them near-duplicates.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.python.filterPushdown.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by active overrides in the order applied.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("tickertone")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit.

    Contexts in different threads may exit in any order. Overrides are visible to all queries in the
    session, so use a separate session for settings that could interfere with other queries.
    """
    override_id = object()
    try:
        with _conf_overrides_lock:
            for key, value in settings.items():
                _conf_overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )[override_id] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _conf_overrides_lock:
            for key in settings:
                if override_id in _conf_overrides.get((spark, key), ()):
                    _remove_override(spark, key, override_id)


def _remove_override(spark: SparkSession, key: str, override_id: object) -> None:
    overrides = _conf_overrides[spark, key]
    del overrides[override_id]
    *_, value = overrides.values()
    if len(overrides) == 1:
        del _conf_overrides[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


@contextmanager
def running(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run a Spark action in a background thread. On exit, wait for it and propagate any exception."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    This lets small auxiliary jobs, such as a quarantine write, share the executors with the main job
    instead of leaving them idle.
    """
    with ExitStack() as stack:
        futures = [stack.enter_context(running(spark, action)) for action in actions]
        return [future.result() for future in futures]
