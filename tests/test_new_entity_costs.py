"""Mention types are looked up only for clusters that become new entities."""

from __future__ import annotations

from linkloom.operators import curation
from linkloom.operators.frames import create_local_df
from tests.costs import measure_shuffle_rows
from tests.support import collect_sorted_rows

N_PHRASES = 20_000


def test_unrelated_mention_types_are_not_shuffled(spark):
    rows = [
        ("M1", "M1", "a", "Ada Pell"),
        ("M1", "M2", "b", "Ada Pell"),
        ("M3", "M3", "a", "Varn"),
    ]
    clustered_df = create_local_df(
        spark, rows, "cluster_id string, mid string, doc_id string, mention_text string"
    )
    types_df = spark.range(N_PHRASES).selectExpr(
        "concat('M', id) AS mid", "'PERSON' AS mention_type"
    )
    known_aliases_df = create_local_df(spark, [("Pell",)], "alias_text string")
    actual, shuffle_rows = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(
            curation.create_entities_from_clusters(
                clustered_df, types_df, known_aliases_df
            )[0]
        ),
    )
    assert actual == [("NEW:M1", "Ada Pell", "PERSON", 0, 2, 2)]
    assert shuffle_rows < N_PHRASES / 10
