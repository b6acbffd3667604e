"""Full-corpus refinement avoids unnecessary shuffles of mentions and their surface-form links."""

from __future__ import annotations

import pytest

from linkloom.dataset import Dataset
from linkloom.linker import Linker
from linkloom.operators import skew
from linkloom.plans import diagnostics
from linkloom.rules.catalog import REFINED_RULES
from tests.costs import measure_shuffle_rows
from tests.support import assert_same_rows, collect_sorted_rows

N_MENTIONS = 10_000


def test_context_lookup_does_not_shuffle_mentions_without_context(spark, inputs):
    data_dir = inputs(
        mention=[
            *((f"M{n}", "S1", f"d{n}", "Pell, Ohra") for n in range(N_MENTIONS)),
            ("Q", "S2", "d0", "Ohra"),
        ],
        entity=[("town", "Pell, Ohra")],
    )
    precision_rows, shuffle_rows = measure_shuffle_rows(
        spark, lambda: collect_sorted_rows(diagnostics.rule_precision(spark, data_dir))
    )
    assert {name: n_links for name, n_links, *_ in precision_rows if n_links} == {
        "believe_first_round": 2 * N_MENTIONS + 1,
        "context": 1,
        "everything_nil": N_MENTIONS + 1,
        "exact_str_match": N_MENTIONS,
    }
    assert shuffle_rows < 3.5 * N_MENTIONS


def test_nil_surface_form_evidence_is_merged_into_single_nil_link(spark, inputs):
    data_dir = inputs(
        mention=[
            ("M1", "S1", "d", "nobody"),
            ("M2", "S1", "d", "Ann"),
            ("M3", "S1", "d", None),
        ],
        page_link=[("e", "NIL0000", "nobody"), ("e", "NIL0000", "no one")],
    )
    evidence = Linker(Dataset(spark, data_dir), REFINED_RULES).evidence()
    assert collect_sorted_rows(
        evidence.select("mention_id", "entity_id", "everything_nil", "wiki_link")
    ) == [
        ("M1", "NIL0000", True, True),
        ("M2", "NIL0000", True, False),
        ("M3", "NIL0000", True, False),
    ]


@pytest.mark.parametrize("rows_per_piece", [20, 10_000])
def test_details_are_joined_to_every_split_of_a_hot_key(spark, rows_per_piece):
    left = spark.range(120).selectExpr("id % 4 AS key", "id AS left_no")
    right = spark.range(60).selectExpr("id % 3 AS key", "id AS right_no")
    details = spark.range(1, 6).selectExpr("id AS key", "-id AS detail")
    (hot_keys,) = skew.hot_keys((left, right, "key"), rows_per_piece=rows_per_piece)
    expected = left.join(right, "key").join(details, "key", "left")
    assert_same_rows(
        skew.detailed_join(left, right, details, "key", hot_keys), expected
    )
