"""Helpers for submitting independent Spark jobs concurrently, so small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run actions concurrently in the caller's job group. Wait for all, then return or raise in submission order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """Thread-safe cached property for values that trigger a Spark job. Concurrent callers wait for the first."""

    def __get__(self, instance: object, owner: type | None = None) -> Any:
        if instance is None:
            return self
        key = f"_pending_{self.attrname}"
        new_future = Future()
        shared_future = vars(instance).setdefault(key, new_future)
        if shared_future is new_future:
            try:
                new_future.set_result(super().__get__(instance, owner))
            except BaseException as error:
                # Propagate the error to waiting threads without caching it, so later callers retry.
                del vars(instance)[key]
                new_future.set_exception(error)
        return shared_future.result()
