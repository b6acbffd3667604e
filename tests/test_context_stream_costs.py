"""The context stream links only mentions that have a candidate entity with a qualifier."""

from __future__ import annotations

from linkloom.dataset import Dataset
from linkloom.sources.store import TableStore
from linkloom.streaming.mentions import ContextLinkStream
from tests.costs import measure_shuffle_rows
from tests.support import collect_sorted_rows

N_MENTIONS = 10_000


def test_only_id_hash_is_shuffled_for_mentions_without_qualified_candidates(
    spark, inputs, tmp_path
):
    data_dir = inputs(
        mention=[
            (f"M{n}", f"S{n}", "d", text)
            for n, text in enumerate(["Pell, Wick", "Wick", *["Varn"] * N_MENTIONS])
        ],
        entity=[("p", "Pell, Wick"), ("v", "Varn")],
    )
    data = Dataset(spark, data_dir)
    stream = ContextLinkStream(data, "", TableStore(spark, tmp_path / "output"))
    _, shuffle_rows = measure_shuffle_rows(
        spark, lambda: stream.apply_batch(data["mention"], 0)
    )
    assert collect_sorted_rows(stream.result()) == [("M0", "p")]
    assert shuffle_rows < 1.5 * N_MENTIONS
