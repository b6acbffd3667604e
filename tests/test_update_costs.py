"""A knowledge base update shuffles only the affected mentions."""

from __future__ import annotations

from linkloom.dataset import Dataset
from linkloom.operators.frames import create_local_df
from linkloom.plans.maintenance import AnnotatedCorpus
from linkloom.sources.store import TableStore
from tests.costs import measure_shuffle_rows
from tests.support import collect_sorted_rows

N_MENTIONS = 10_000


def test_unaffected_mentions_are_not_shuffled(spark, inputs, tmp_path):
    data_dir = inputs(
        mention=[
            (f"M{n}", "S1", "d", "Varn" if n else "Pell") for n in range(N_MENTIONS)
        ],
        entity=[("p", "Pell"), ("v", "Varn"), ("w", "Wick")],
    )
    corpus = AnnotatedCorpus(
        Dataset(spark, data_dir), TableStore(spark, tmp_path / "output")
    )
    corpus.create()
    redirects_df = create_local_df(
        spark, [("p", "Pell")], "entity_id string, title string"
    )
    deleted_entities_df = create_local_df(spark, [("w",)], "entity_id string")
    actual, shuffle_rows = measure_shuffle_rows(
        spark,
        lambda: collect_sorted_rows(corpus.update(redirects_df, deleted_entities_df)),
    )
    assert actual == [("M0", "NIL0000", "p", 2.8, 4.0)]
    assert shuffle_rows < N_MENTIONS / 10
