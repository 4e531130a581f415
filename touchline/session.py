"""SparkSession creation and concurrent execution of independent Spark actions."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with defaults tuned for the jobs. Job results do not depend on these defaults."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.checkpoint.compress": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("touchline").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on each item concurrently, so that short stages don't leave the cluster idle.

    The threads only submit jobs and wait. They inherit the caller's job group, so cancelling it stops them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


class WeightedSemaphore:
    """Limits the combined weight of concurrent actions. An action that exceeds the total capacity runs alone."""

    def __init__(self) -> None:
        self._taken = 0
        self._returned = threading.Condition()

    @contextmanager
    def taking(self, weight: int, capacity: int) -> Iterator[None]:
        """Acquire ``weight`` units of ``capacity``, blocking until they are available, and release them on exit."""
        with self._returned:
            self._returned.wait_for(
                lambda: self._taken == 0 or self._taken + weight <= capacity
            )
            self._taken += weight
        try:
            yield
        finally:
            with self._returned:
                self._taken -= weight
                self._returned.notify_all()
