"""Jobs avoid shuffling a corpus's candidate links, which far outnumber its mentions."""

from __future__ import annotations

import pytest

from linkloom.plans import application, diagnostics, linking, refinement
from linkloom.plans.sql import statement
from tests.costs import measure_shuffle_rows
from tests.support import assert_same_rows, run_duckdb_query

MENTIONS, MEANINGS = 500, 100


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (linking.joint_marginals, "joint_marginals"),
        (diagnostics.calibration_table, "calibration_table"),
        (refinement.consistent_type_links, "consistent_type_links"),
        (application.resume_linking_run, "link_queries"),
    ],
)
def test_corpus_candidate_links_are_not_shuffled(spark, inputs, job, name):
    data_dir = inputs(
        mention=[
            (f"M{n}", "S1", "d", text)
            for n, text in enumerate([*["Pell"] * MENTIONS, None, "", "M0#EL0"])
        ],
        mention_feature_type=[(f"M{n}", "PERSON") for n in range(0, MENTIONS, 2)],
        asquery=[("M0", "EL0", "Pell")],
        eval_query=[("EL0", "d", "Pell")],
        answer_key=[(1, "EL0 NIL")],
        entity=[(str(n), "Pell") for n in range(MEANINGS)],
        entity_feature=[
            ("1", "type_formatted", "PERSON"),
            ("1", "popularity", "80"),
            ("2", "popularity", "3"),
        ],
    )
    actual, shuffle_rows = measure_shuffle_rows(
        spark, lambda: job(spark, data_dir).toArrow()
    )
    assert_same_rows(actual, run_duckdb_query(statement(name), data_dir))
    assert shuffle_rows < MENTIONS * MEANINGS / 2
