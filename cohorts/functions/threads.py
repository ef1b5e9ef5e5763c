"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 6


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` and return their results in order. Threads inherit the caller's job group, tags and scratch space."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def once(method: Callable[[Any], Any]) -> property:
    """Cache a property like ``functools.cached_property``, with a lock so concurrent threads compute it only once."""
    cache_key = method.__qualname__

    @wraps(method)
    def getter(self: Any) -> Any:
        with vars(self).setdefault(f"{cache_key} lock", Lock()):
            if cache_key not in vars(self):
                vars(self)[cache_key] = method(self)
            return vars(self)[cache_key]

    return property(getter)
