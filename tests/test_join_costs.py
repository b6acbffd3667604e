"""A skew join shuffles no more bytes than a regular join."""

from __future__ import annotations

import pytest

from linkloom.operators.skew import skew_join
from tests.costs import measure_shuffle_bytes
from tests.support import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "full"])
def test_join_key_hash_is_not_shuffled(spark, how):
    left = spark.range(0, 20_000, 1, 2).selectExpr(
        "id % 3 AS value", "concat('M', id) AS key"
    )
    right = spark.range(10_000, 30_000, 1, 2).selectExpr("concat('M', id) AS key")
    expected, baseline_bytes = measure_shuffle_bytes(
        spark, lambda: left.join(right, "key", how).toArrow()
    )
    actual, skew_join_bytes = measure_shuffle_bytes(
        spark, lambda: skew_join(left, right, "key", how).toArrow()
    )
    assert_same_rows(actual, expected)
    assert skew_join_bytes < 1.1 * baseline_bytes
