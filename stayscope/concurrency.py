"""Submit independent Spark actions concurrently, so short jobs share the cluster."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run the actions in a thread pool and return their results in order.

    Every thread inherits the caller's job group and tags. The first failure is raised, and
    actions that have not yet started are cancelled.
    """
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda action: action(), wrapped_actions))


class ResourceBudget:
    """A weighted semaphore for a resource, such as memory, shared by concurrent actions."""

    def __init__(self, capacity: int) -> None:
        self._total = self._free = capacity
        self._changed = threading.Condition()

    @contextmanager
    def taking(self, requested: int) -> Iterator[None]:
        """Block until ``requested`` units can be reserved. A request over capacity runs alone."""
        amount = min(requested, self._total)
        with self._changed:
            self._changed.wait_for(lambda: self._free >= amount)
            self._free -= amount
        try:
            yield
        finally:
            with self._changed:
                self._free += amount
                self._changed.notify_all()
