"""Tests for the scorer, its reports and the holdout split."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from linkloom.errors import InputError
from linkloom.operators.bootstrap import accuracy_intervals
from linkloom.operators.diagnostics import assign_holdout
from linkloom.operators.frames import create_local_df
from linkloom.plans import diagnostics, scoring
from linkloom.sources.store import TableStore
from tests.support import assert_same_rows, collect_sorted_rows

ANSWER_KEY_LINES = [
    "# comment",
    "EL1 E1",
    "EL2 E1",
    "EL3 E2 E3",
    "EL4 NIL7",
    "EL5 NIL",
    "EL6 E4",
    "EL7 E1",
    "EL8 NIL",
    "EL10 E5",
]
SUBMISSION_LINES = [
    "EL1 E1",
    "EL2 NIL",
    "EL3 E3",
    "EL4 NIL",
    "EL5 NIL5",
    "EL7 E1",
    "EL8 NIL",
    "EL9 E1",
]


def make_answer_tables(key_lines, **runs):
    lines = [(name, line) for name, run in runs.items() for line in run]
    return {
        "answer_key": list(enumerate(key_lines, 1)),
        "submission_line": [(n, *line) for n, line in enumerate(lines, 1)],
    }


def test_reports_accuracy_and_rejects_malformed_runs(spark, inputs, tmp_path, caplog):
    data_dir = inputs(
        **make_answer_tables(
            [*ANSWER_KEY_LINES, " EL11 E1"],
            good=SUBMISSION_LINES,
            bad=["EL1 E1", "EL2 E1 E2", ""],
        )
    )
    scoring.score_submissions(spark, data_dir, tmp_path)
    assert [
        line.split("\t")
        for (line,) in collect_sorted_rows(spark.read.text(f"{tmp_path}/accuracy.tsv"))
    ] == [
        ["good", "macro", "ALL", "5", "0.6333"],
        ["good", "macro", "KB", "3", "0.5556"],
        ["good", "macro", "NIL", "2", "0.7500"],
        ["good", "micro", "ALL", "9", "0.5556"],
        ["good", "micro", "KB", "5", "0.6000"],
        ["good", "micro", "NIL", "3", "0.6667"],
    ]
    store = TableStore(spark, tmp_path)
    assert collect_sorted_rows(store.load("refused_runs")) == [
        ("bad", 10, "EL2 E1 E2", "extra_answer", 2)
    ]
    assert [row[-1] for row in collect_sorted_rows(store.load("malformed_lines"))] == [
        "bad_query_id",
        "extra_answer",
        "blank",
    ]
    assert "run 'bad' is refused at line 10" in caplog.text


@pytest.mark.parametrize("job", [scoring.read_answer_key, scoring.score_submissions])
def test_strict_mode_reports_first_malformed_answer_key_line(spark, inputs, job):
    assert (
        job(
            spark,
            inputs(**make_answer_tables(ANSWER_KEY_LINES, run=SUBMISSION_LINES)),
            strict=True,
        ).count()
        > 0
    )
    with pytest.raises(
        InputError, match=r"line 2 of the answer key is malformed \(no_answer\)"
    ):
        job(
            spark,
            inputs(**make_answer_tables(["EL1 E1", "EL2", ""], run=SUBMISSION_LINES)),
            strict=True,
        )


def test_confidence_intervals_match_entity_level_bootstrap(spark):
    rng = random.Random(0)
    runs = {
        "mixed": [rng.choice([0.0, 1.0, 1.0, 0.5, rng.random()]) for _ in range(400)],
        "few": [0.0, 1.0, 1 / 3],
        "one": [0.25],
        "perfect": [1.0] * 40,
    }
    rows = [(name, accuracy) for name, run in runs.items() for accuracy in run]
    accuracies_df = create_local_df(spark, rows, "run_name string, accuracy double")
    intervals = collect_sorted_rows(accuracy_intervals(accuracies_df))
    assert intervals == collect_sorted_rows(
        accuracy_intervals(accuracies_df.repartition(5))
    )
    for name, n, accuracy, lower, upper in intervals:
        means = np.random.default_rng(1).choice(runs[name], (20_000, n)).mean(axis=1)
        assert (n, accuracy) == (len(runs[name]), pytest.approx(np.mean(runs[name])))
        assert [lower, upper] == pytest.approx(
            np.quantile(means, [0.025, 0.975]), abs=0.2 * means.std() + 1e-12
        )
        assert 0 <= lower <= accuracy <= upper <= 1


def test_confidence_intervals_contain_macro_accuracy(spark, small_dir):
    report_df = scoring.score_submissions(spark, small_dir).where(
        "average = 'macro' AND scope = 'ALL'"
    )
    intervals_df = scoring.accuracy_intervals(spark, small_dir).where(
        "lower_bound < accuracy AND accuracy < upper_bound"
    )
    assert_same_rows(
        intervals_df.select("run_name", "n", "accuracy"),
        report_df.select("run_name", "n", "accuracy"),
    )


def test_holdout_set_grows_with_fraction(spark):
    queries_df = spark.range(4000).selectExpr("concat('EL', id) AS query_id")

    def get_holdout(fraction, seed=1):
        return set(
            collect_sorted_rows(
                assign_holdout(queries_df, fraction, seed).where("held_out")
            )
        )

    assert (
        set() == get_holdout(0) < get_holdout(0.25) < get_holdout(0.5) < get_holdout(1)
        and len(get_holdout(1)) == 4000
    )
    assert abs(len(get_holdout(0.25)) - 1000) <= 2 * math.sqrt(4000)
    assert get_holdout(0.25) != get_holdout(0.25, seed=2)


def test_holdout_split_groups_links_by_query(spark, tangled_dir):
    split_df = diagnostics.holdout_split(spark, tangled_dir)
    assert_same_rows(
        split_df.drop("held_out"), diagnostics.label_links(spark, tangled_dir)
    )
    assignments = set(collect_sorted_rows(split_df.select("query_id", "held_out")))
    assert len(assignments) == len(dict(assignments)) and set(
        dict(assignments).values()
    ) == {True, False}
