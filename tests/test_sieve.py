"""Tests for pre-filtering rows that cannot match a join."""

from __future__ import annotations

import pytest

from linkloom.operators import sieve, similarity
from linkloom.operators.frames import create_local_df
from tests.costs import get_broadcast_join_keys
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("blocks", [1, sieve.BLOCKS])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(sieve, "BLOCKS", blocks)
    left_df = spark.range(3000).selectExpr(
        "nullif(string(id % 1500), '20') AS key", "id"
    )
    right_df = spark.range(0, 2000, 10).selectExpr(
        "nullif(string(id), '30') AS key", "id AS value"
    )
    assert_same_rows(
        sieve.sparse_left_join(left_df, right_df, "key"),
        left_df.join(right_df, "key", "left"),
    )
    assert_same_rows(
        sieve.bloom_filter_many_keys(left_df, right_df.select("key")).join(
            right_df, "key"
        ),
        left_df.join(right_df, "key"),
    )


def test_small_table_signatures_are_not_broadcast(spark):
    texts_df = create_local_df(
        spark, [("Pellam",), ("Varnish",)], "mention_text string"
    )
    entities_df = create_local_df(
        spark, [("e", "Pelham")], "entity_id string, entity_name string"
    )
    matches_df = similarity.find_one_edit_matches(texts_df, entities_df)
    assert "signature" not in get_broadcast_join_keys(matches_df)
    assert collect_sorted_rows(matches_df) == [("Pellam", "e")]
