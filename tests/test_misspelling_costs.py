"""False-positive signature matches between mention texts and entity names are filtered out before the shuffle."""

from __future__ import annotations

from itertools import product

from linkloom.operators import similarity
from linkloom.operators.frames import create_local_df
from tests.costs import measure_shuffle_rows
from tests.support import collect_sorted_rows


def test_pairs_at_edit_distance_two_are_not_shuffled(spark):
    texts = [
        "Pell" + "".join(suffix) for suffix in product("abcdefghijklm", repeat=2)
    ] + ["V\U0001d49crnish"]
    names = [
        "Pell" + "".join(suffix) for suffix in product("nopqrstuvwxyz", repeat=2)
    ] + ["Varnish"]
    input_dfs = (
        create_local_df(spark, zip(texts), "mention_text string"),
        create_local_df(
            spark, zip(names, names), "entity_id string, entity_name string"
        ),
    )
    actual, shuffle_rows = measure_shuffle_rows(
        spark, lambda: collect_sorted_rows(similarity.find_one_edit_matches(*input_dfs))
    )
    assert actual == [(texts[-1], "Varnish")]
    assert shuffle_rows < len(texts) * len(names)
