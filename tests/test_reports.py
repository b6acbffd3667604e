"""Tests for the diagnostic and corpus reports, using ten queries with hand-computed expected values.

| Query | Text | Links besides NIL (2.8)         | Answer | Key  |
| 0     | Ann  | a 4                             | Ea     | Ea   |
| 1     | Zed  |                                 | NIL    | NIL1 |
| 2     | Ann  | a 4, but in another document    | NIL    | Ea   |
| 3     | Ann  | a 4                             | Ea     | NIL1 |
| 4     | Zed  |                                 | NIL    | Ez   |
| 5     | Bo   | b 2                             | NIL    | Eb   |
| 6     | Cy   | c 4, which is unmapped; d 2     | NIL    | Ed   |
| 7     | Eve  | e 4; f 4                        | Ee     | Ef   |
| 8     | Gus  | g 4, a film; h 2                | Eg     | Eh   |
| 9     | Iv   | i 3, the top search hit         | Ei     | Ei   |
"""

from __future__ import annotations

import math
from datetime import UTC, datetime

import pytest

from linkloom import DEFAULT_RULES
from linkloom.plans import diagnostics, knowledge_base, linking, preparation
from tests.support import collect_sorted_rows, write_tables

TEXTS = "Ann Zed Ann Ann Zed Bo Cy Eve Gus Iv".split()
ANSWER_KEY = "Ea NIL1 Ea NIL1 Ez Eb Ed Ef Eh Ei".split()


def day_timestamp(day_offset):
    return datetime(2024, 1, 1 + day_offset, tzinfo=UTC)


def approx_sigmoid(score):
    return pytest.approx(1 / (1 + math.exp(-score)))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        mention=[
            (f"M{n}", f"S{n}", "d", text, day_timestamp(n))
            for n, text in enumerate(TEXTS)
        ],
        asquery=[(f"M{n}", f"EL{n}", text) for n, text in enumerate(TEXTS)],
        eval_query=[
            (f"EL{n}", "other" if n == 2 else "d", text) for n, text in enumerate(TEXTS)
        ],
        answer_key=[(n, f"EL{n} {answer}") for n, answer in enumerate(ANSWER_KEY)],
        mention_feature_type=[(mid, "PERSON") for mid in ("M0", "M5", "M7")]
        + [("M5", "LOCATION"), ("M8", "LOCATION")],
        entity=list(
            zip("abcdefghi", "Ann Bo Cy Dee Eve Eve Gus Hal Ivy".split(), strict=True)
        ),
        entity_feature=[
            ("d", "wikiredirect", "Cy"),
            ("f", "type_formatted", "PERSON"),
            ("g", "type", "/base/wfilmbase/film"),
        ],
        page_link=[
            ("i", *link)
            for link in zip(
                "acefggh", "Ann Cy Eve Eve Gus Gus Gus".split(), strict=True
            )
        ],
        search_result=[("Iv", "i", "1")],
        id_map=[(f"E{entity}", entity) for entity in "abdefghi"],
    )


def test_classifies_all_seven_error_causes(spark, data_dir):
    assert collect_sorted_rows(diagnostics.error_causes(spark, data_dir)) == [
        ("EL2", "NIL", "no_mention"),
        ("EL3", "Ea", "false_link"),
        ("EL4", "NIL", "no_candidate"),
        ("EL5", "NIL", "lost_to_nil"),
        ("EL6", "NIL", "unmapped_winner"),
        ("EL7", "Ee", "lost_tie"),
        ("EL8", "Eg", "outranked"),
    ]


def test_refinement_penalizes_single_name_breaks_tie_and_rejects_film(spark, data_dir):
    assert collect_sorted_rows(diagnostics.refinement_changes(spark, data_dir)) == [
        ("EL0", "Ea", "NIL", "broken"),
        ("EL7", "Ee", "Ef", "fixed"),
        ("EL8", "Eg", "NIL", "both_wrong"),
    ]


def test_calibration(spark, data_dir):
    buckets = collect_sorted_rows(diagnostics.calibration_table(spark, data_dir))
    non_empty_buckets = [row for row in buckets if row[2]]
    assert len(buckets) == 20
    assert [row[:5] for row in non_empty_buckets] == [
        (1, 8, 3, 3, 3),
        (1, 9, 18, 16, 5),
        (2, 1, 1, 1, 0),
        (2, 8, 16, 14, 7),
        (2, 9, 4, 4, 1),
    ]
    assert non_empty_buckets[0][5:] == (approx_sigmoid(2), 1.0) and buckets[0][5:] == (
        None,
        None,
    )


def test_rule_precision(spark, data_dir):
    rows = collect_sorted_rows(diagnostics.rule_precision(spark, data_dir))
    assert len(rows) == 18
    assert [row for row in rows if row[1]] == [
        ("believe_first_round", 21, 19, 8, 8 / 19, 1),
        ("bing_result", 1, 1, 1, 1, 1 / 8),
        ("consistent_types", 1, 1, 1, 1, 1 / 8),
        ("dont_trust_single_name", 3, 3, 0, 0, 0),
        ("everything_nil", 10, 9, 2, 2 / 9, 2 / 8),
        ("exact_str_match", 8, 7, 3, 3 / 7, 3 / 8),
        ("no_film", 1, 1, 0, 0, 0),
        ("top_bing_result", 1, 1, 1, 1, 1 / 8),
        ("wiki_link", 8, 7, 3, 3 / 7, 3 / 8),
        ("wiki_redirect", 1, 1, 1, 1, 1 / 8),
    ]


def test_rule_ablation(spark, data_dir):
    assert collect_sorted_rows(diagnostics.rule_ablation(spark, data_dir)) == [
        ("bing_result", 1, 10, 2, 0.2),
        ("everything_nil", 1, 10, 4, 0.4),
        ("exact_str_match", 4, 10, 3, 0.3),
        ("none", 0, 10, 3, 0.3),
        ("top_bing_result", 1, 10, 2, 0.2),
        ("wiki_link", 4, 10, 3, 0.3),
        ("wiki_redirect", 0, 10, 3, 0.3),
    ]


def test_nil_weight_sweep(spark, data_dir):
    sweep = collect_sorted_rows(
        diagnostics.nil_weight_sweep(spark, data_dir).select(
            "step_no", "n_nil", "n_correct"
        )
    )
    assert sweep == [
        (0, 4, 4),
        (1, 4, 4),
        (2, 5, 3),
        (3, 6, 2),
        *((step, 10, 2) for step in range(4, 10)),
    ]


def test_quality_by_mention_type(spark, data_dir):
    assert collect_sorted_rows(
        diagnostics.quality_by_mention_type(spark, data_dir)
    ) == [
        ("ALL", 10, 3 / 10, 5, 2, 8, 2 / 5, 2 / 8, 4 / 13),
        ("LOCATION", 1, 0, 1, 0, 1, 0, 0, 0),
        ("OTHER", 7, 2 / 7, 2, 1, 5, 1 / 2, 1 / 5, 2 / 7),
        ("PERSON", 2, 1 / 2, 2, 1, 2, 1 / 2, 1 / 2, 1 / 2),
    ]


def test_candidate_source_recall(spark, data_dir):
    assert collect_sorted_rows(
        diagnostics.candidate_source_recall(spark, data_dir, DEFAULT_RULES)
    ) == [
        ("bing_result", 1, 1, 0, 1 / 8),
        ("exact_str_match", 7, 3, 1, 3 / 8),
        ("top_bing_result", 1, 1, 0, 1 / 8),
        ("wiki_link", 7, 3, 1, 3 / 8),
        ("wiki_redirect", 1, 1, 1, 1 / 8),
    ]


def test_incorrectly_linked_nil_query_lowers_cluster_recall(spark, data_dir):
    assert collect_sorted_rows(diagnostics.nil_cluster_quality(spark, data_dir)) == [
        (2, 1, 1, 1, 1.0, 0.5, 2 / 3)
    ]


def test_best_probability_reports_ties_and_runner_up(spark, data_dir):
    stats_by_query = {
        row[0]: row[1:]
        for row in collect_sorted_rows(linking.best_probability(spark, data_dir))
    }
    assert "EL2" not in stats_by_query
    assert stats_by_query["EL1"] == (approx_sigmoid(2.8), None, 1, 1)
    assert stats_by_query["EL7"] == (approx_sigmoid(4), approx_sigmoid(4), 3, 2)
    assert stats_by_query["EL9"] == (approx_sigmoid(3), approx_sigmoid(2.8), 2, 1)


def test_explain_top_candidates(spark, data_dir):
    assert collect_sorted_rows(
        linking.explain_top_candidates(spark, data_dir).where(
            "query_id IN ('EL6', 'EL9')"
        )
    ) == [
        ("EL6", 1, "c", "Cy", 4.0, "exact_str_match,wiki_link"),
        ("EL6", 2, "NIL0000", "NIL0000", 2.8, "everything_nil"),
        ("EL6", 3, "d", "Dee", 2.0, "wiki_redirect"),
        ("EL9", 1, "i", "Ivy", 3.0, "bing_result,top_bing_result"),
        ("EL9", 2, "NIL0000", "NIL0000", 2.8, "everything_nil"),
    ]


def test_alias_dictionary(spark, data_dir):
    assert collect_sorted_rows(
        knowledge_base.alias_dictionary(spark, data_dir).where(
            "alias_text IN ('Bo', 'Cy', 'Gus')"
        )
    ) == [
        ("Bo", "b", True, False, False, 0, None, 1),
        ("Cy", "c", True, False, False, 1, 1.0, 2),
        ("Cy", "d", False, True, False, 0, 0.0, 2),
        ("Gus", "g", True, False, False, 2, 2 / 3, 2),
        ("Gus", "h", False, False, False, 1, 1 / 3, 2),
    ]


def test_fuzzy_matching_links_names_missed_by_exact_matching(spark, inputs):
    texts = [
        "Marshal Quill",
        "GQA",
        "Great Quill Agency",
        "marshall quill",
        "Unheard Of",
    ]
    data_dir = inputs(
        mention=[(f"M{n}", "S1", "d", text) for n, text in enumerate(texts)],
        asquery=[(f"M{n}", f"EL{n}", text) for n, text in enumerate(texts)],
        eval_query=[(f"EL{n}", "d", text) for n, text in enumerate(texts)],
        entity=[("m", "Marshall Quill"), ("g", "Great Quill Agency")],
        id_map=[("Em", "m"), ("Eg", "g")],
    )
    assert [
        answer
        for _, answer in collect_sorted_rows(
            linking.link_queries_fuzzy(spark, data_dir)
        )
    ] == ["Em", "Eg", "Eg", "Em", "NIL"]


def test_constraint_violations_are_counted(spark, inputs):
    data_dir = inputs(
        entity=[("a", "Ann"), (" a", "Ann"), ("a", None), (None, "Bo")],
        page_link=[
            ("x", "a ", "Ann"),
            ("a", "x", "Ann"),
            ("a", "x", "Ann"),
            ("a", None, "Ann"),
        ],
    )
    assert collect_sorted_rows(
        preparation.check_constraints(spark, data_dir).where("violations > 0")
    ) == [
        ("entity", "eid1", "not_null", 1),
        ("entity", "eid1", "unique", 2),
        ("entity", "word2", "not_null", 1),
        ("page_link", "target_eid", "reference", 2),
    ]
