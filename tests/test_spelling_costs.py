"""Selecting the best entity for each distinct mention text shuffles one row per text."""

from __future__ import annotations

from linkloom.dataset import Dataset
from linkloom.linker import Linker
from tests.costs import measure_shuffle_rows
from tests.support import collect_sorted_rows

N_NAMES = 5000


def test_nil_links_add_no_shuffle_rows(spark, inputs):
    data_dir = inputs(
        entity=[(f"e{n}", f"Pell {n}") for n in range(N_NAMES)],
        page_link=[
            ("e0", "e1", "Pell 1"),
            ("e0", "e2", "Pell 2"),
            ("e0", "NIL0000", "Pell 2"),
        ],
    )
    proposals = Linker(Dataset(spark, data_dir)).proposals
    proposals.prepare()
    best_df, shuffle_rows = measure_shuffle_rows(spark, lambda: proposals.best_by_text)
    expected = sorted(
        (f"Pell {n}", "e1" if n == 1 else "NIL0000", n in (1, 2), 1)
        for n in range(N_NAMES)
    )
    expected.insert(0, ("NIL0000", "NIL0000", False, 0))
    assert (
        collect_sorted_rows(
            best_df.select("mention_text", "entity_id", "wiki_link", "n_candidates")
        )
        == expected
    )
    assert shuffle_rows < 1.1 * N_NAMES
