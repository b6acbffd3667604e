"""Tests for concurrent job submission and thread-safe caching."""

from __future__ import annotations

import time

import pytest

from linkloom.concurrency import locked_cached_property, run_concurrently


class FlakyComputation:
    """A slow computation that fails on its first `failures` attempts."""

    def __init__(self, failures):
        self.failures, self.calls = failures, 0

    @locked_cached_property
    def value(self):
        self.calls += 1
        time.sleep(0.1)
        if self.calls <= self.failures:
            raise OSError("not yet")
        return self.calls


def test_cached_property_is_computed_once_across_threads(spark):
    computation = FlakyComputation(failures=0)
    assert run_concurrently(spark, *[lambda: computation.value] * 4) == [1, 1, 1, 1]


def test_failed_computation_is_retried_on_next_access():
    computation = FlakyComputation(failures=1)
    with pytest.raises(OSError, match="not yet"):
        assert computation.value
    assert (computation.value, computation.value) == (2, 2)


def test_concurrent_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert (
            run_concurrently(
                spark, *[lambda: sc.getLocalProperty("spark.jobGroup.id")] * 2
            )
            == ["nightly"] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
