"""Mention types are shuffled only once when joined to links."""

from __future__ import annotations

from linkloom.plans import refinement
from tests.costs import measure_shuffle_rows
from tests.support import collect_sorted_rows

N_MENTIONS = 5000


def test_merged_types_are_not_shuffled_again(spark, inputs):
    data_dir = inputs(
        mention=[(f"M{n}", "S1", "d", "Pell") for n in range(N_MENTIONS)],
        mention_feature_type=[(f"M{n}", "PERSON") for n in range(N_MENTIONS)],
        entity=[("e", "Pell")],
        entity_feature=[("e", "type_formatted", "PERSON")],
    )
    links = refinement.consistent_type_links(spark, data_dir)
    actual, shuffle_rows = measure_shuffle_rows(
        spark, lambda: collect_sorted_rows(links)
    )
    assert actual == sorted((f"M{n}", "e") for n in range(N_MENTIONS))
    assert shuffle_rows < 3.5 * N_MENTIONS
