"""Test that NIL cluster scoring shuffles only mentions with a numbered NIL label in the answer key."""

from __future__ import annotations

from linkloom.dataset import Dataset
from linkloom.operators import diagnostics
from linkloom.operators.answer_files import AnswerKey
from tests.costs import measure_shuffle_rows
from tests.support import collect_sorted_rows

N_MENTIONS = 20_000


def test_clusters_of_unlabelled_mentions_are_not_shuffled(spark, inputs):
    answer_key = AnswerKey(
        Dataset(
            spark, inputs(answer_key=[(1, "EL0 NIL1"), (2, "EL1 NIL1"), (3, "EL2 E1")])
        )["answer_key"]
    )
    clusters = spark.range(N_MENTIONS).selectExpr(
        "concat('M', id) AS mention_id", "string(id DIV 5) AS cluster_id"
    )
    query_mentions = spark.range(3).selectExpr(
        "concat('EL', id) AS query_id", "concat('M', id) AS mention_id"
    )
    actual, n_shuffled = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(
            diagnostics.nil_cluster_quality(clusters, query_mentions, answer_key)
        ),
    )
    assert actual == [(2, 0, 1, 1, 1.0, 1.0, 1.0)]
    assert n_shuffled < N_MENTIONS / 10
