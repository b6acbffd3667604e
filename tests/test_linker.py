"""Tests for the linker's rules, probabilities and decisions against hand-computed results."""

from __future__ import annotations

import pytest

from linkloom import (
    DEFAULT_RULES,
    KNOWN_RULES,
    REFINED_RULES,
    SEARCH_FREE_RULES,
    Dataset,
    Kind,
    Linker,
    Rule,
    RuleSet,
)
from linkloom.errors import InputError
from linkloom.operators import inference
from linkloom.operators.candidates import as_links
from linkloom.operators.evidence import rule_links
from linkloom.operators.frames import create_local_df
from linkloom.rules.storage import load_rules, save_rules
from tests.support import assert_same_rows, collect_sorted_rows


def make_query_tables(*texts):
    """Build input tables where query n targets the n-th text, a mention in sentence n of a single document."""
    return {
        "mention": [
            (f"M{n}", f"S{n}", "DOC_d.sgm", text) for n, text in enumerate(texts)
        ],
        "asquery": [(f"M{n}", f"EL{n}", text) for n, text in enumerate(texts)],
        "eval_query": [(f"EL{n}", "d", text.upper()) for n, text in enumerate(texts)],
    }


def collect_answers(linker):
    return [
        answer
        for _, answer in collect_sorted_rows(
            linker.answers().select("query_id", "answer")
        )
    ]


def test_decisions(spark, inputs):
    cases = {
        "name only": "NIL",
        "name and anchor": "E2",
        "one anchor twice": "NIL",
        "top hit": "E3",
        "hit 01": "NIL",
        "tie": "E4a",
        "unmapped winner": "NIL",
        "unknown target": "NIL",
    }
    data_dir = inputs(
        **make_query_tables(*cases),
        entity=list(
            zip(
                "123456",
                [
                    "name only",
                    "name and anchor",
                    "other",
                    "tie",
                    "tie",
                    "unmapped winner",
                ],
            )
        ),
        page_link=[
            *[
                ("1", "2", " name and anchor "),
                ("1", "1", "one anchor twice"),
                ("2", "1", "one anchor twice"),
            ],
            *[
                ("1", "5", "tie"),
                ("1", "4", "tie"),
                ("1", "6", "unmapped winner"),
                ("1", "7", "unknown target"),
            ],
        ],
        search_result=[
            ("top hit", "3", " 1 "),
            ("hit 01", "3", "01"),
            ("unmapped winner", "3", "1"),
            ("unknown target", "7", "1"),
        ],
        id_map=[
            *((f"E{entity}", entity) for entity in "1237"),
            ("E4b", "4"),
            ("E4a", "4"),
            ("E0", "5"),
            ("E6", " 6"),
        ],
    )
    assert collect_answers(Linker(Dataset(spark, data_dir))) == list(cases.values())


def test_refinement_rules(spark, inputs):
    tables = make_query_tables("Pell", "Ohra", "Marsh", "Nobody")
    tables["mention"] += [("M8", "S1", "other", "Pell"), ("M9", "S1", "other", "Ohra")]
    data_dir = inputs(
        **tables,
        entity=[
            ("town", "Pell, Ohra"),
            ("film", "Pell"),
            ("ann", "Marsh"),
            ("bo", "Marsh"),
        ],
        page_link=[("film", "town", "Pell")],
        entity_feature=[
            *[
                ("town", "type", "/location/citytown"),
                ("film", "type", "/base/wfilmbase/film"),
            ],
            ("town", "wikidisambiguation", "Ohra"),
            *[("ann", "type_formatted", "PERSON"), ("bo", "type_formatted", "PERSON ")],
            *[(entity, "popularity", "80") for entity in ("ann", "town", "film")],
            ("bo", "popularity", "80.0"),
        ],
        mention_feature_type=[("M2", " PERSON"), ("M3", "PERSON")],
        word_list=[("usstate", "Ohra "), ("ambcode", "Nobody"), ("ambcode", "Marsh ")],
    )
    rule_names = [rule.name for rule in REFINED_RULES.refinement_rules if rule.facts]
    assert collect_sorted_rows(
        rule_links(
            Linker(Dataset(spark, data_dir), REFINED_RULES).evidence(), rule_names
        )
    ) == [
        ("M0#EL0", "film", "no_film"),
        ("M0#EL0", "town", "context"),
        ("M1#EL1", "NIL0000", "city_town_ambiguous"),
        ("M2#EL2", "NIL0000", "dont_trust_single_name"),
        ("M2#EL2", "ann", "consistent_types"),
        ("M2#EL2", "ann", "entity_popularity"),
        ("M3#EL3", "NIL0000", "state_ambiguous"),
        ("M8", "film", "no_film"),
    ]


@pytest.mark.parametrize(
    ("weights", "as_candidate", "refined"),
    [
        ((2.8, 2, 0), 0.903242, 0.843952),
        ((4, 6, 0), 0.964747, 0.979988),
        ((4, 2, 2), 0.880797, 0.5),
        ((4, 2, 10), 0.787042, 0.106743),
        ((2000, 1000, 0), 1.0, 1.0),
        ((-2000, 0, 5), 0.0, 0.5),
    ],
)
def test_probabilities(spark, weights, as_candidate, refined):
    rules = RuleSet(
        "one_of_each",
        tuple(
            Rule(name, kind, weight) for name, kind, weight in zip("abc", Kind, weights)
        ),
    )
    link = inference.marginals(
        spark.sql("SELECT true AS a, true AS b, true AS c"), rules
    ).first()
    assert (link.round1_probability, link.probability) == pytest.approx(
        (as_candidate, refined), abs=1e-6
    )


def test_equal_weight_sums_tie_despite_floating_point_error(spark):
    rules = RuleSet(
        "tenths",
        tuple(Rule(name, Kind.CANDIDATE, w) for name, w in zip("abc", (0.1, 0.2, 0.3))),
    )
    evidence = create_local_df(
        spark,
        [(True, True, False), (False, False, True)],
        "a boolean, b boolean, c boolean",
    )
    assert collect_sorted_rows(
        inference.marginals(evidence, rules).select("score")
    ) == [(0.3,), (0.3,)]


@pytest.mark.parametrize(
    "rules",
    [
        DEFAULT_RULES.without("everything_nil"),
        DEFAULT_RULES.reweighted(wiki_link=-3, everything_nil=0.5),
        DEFAULT_RULES.only("everything_nil", "bing_result"),
        DEFAULT_RULES.only("everything_nil"),
        DEFAULT_RULES.plus(KNOWN_RULES["normalized_name"]),
        DEFAULT_RULES.plus(KNOWN_RULES["misspelled_name"]),
        SEARCH_FREE_RULES,
    ],
    ids=[
        "no NIL",
        "negative weight",
        "no spelling",
        "only NIL",
        "link table",
        "misspellings",
        "refined",
    ],
)
def test_plain_mention_lookup_matches_aggregation(spark, tangled_dir, rules):
    data = Dataset(spark, tangled_dir)
    linker = Linker(data, rules)
    aggregated = linker.best_links(data.mention_rows)
    assert_same_rows(linker.marginals(), linker.marginals(data.mention_rows))
    assert_same_rows(linker.best_links(), aggregated)
    assert_same_rows(
        linker.annotated_rows().select(*aggregated.columns).distinct(), aggregated
    )


def test_user_defined_rules(spark, inputs):
    data_dir = inputs(
        **make_query_tables("ann-marsh", "the boss", "Bo"),
        entity=[("ann", "Ann Marsh"), ("bo", "Bo")],
        id_map=[("E1", "ann"), ("E2", "bo")],
    )
    curated_links = create_local_df(
        spark,
        [("M1#EL1", "ann"), ("M1#EL1", "absent")],
        "phrase string, meaning string",
    )
    rules = KNOWN_RULES.configured(
        "mine", {"everything_nil": 1, "normalized_name": 2, "believe_first_round": 2}
    ).plus(
        Rule(
            "curated",
            Kind.CANDIDATE,
            5,
            lambda scope: as_links(curated_links, "phrase", "meaning"),
        ),
        Rule(
            "no_short_names",
            Kind.PENALTY,
            5,
            lambda scope: scope.data.entities,
            where="length(entity_name) < 3",
        ),
    )
    assert collect_answers(Linker(Dataset(spark, data_dir), rules)) == [
        "E1",
        "E1",
        "NIL",
    ]


def test_entity_rule_can_match_nil(spark, inputs):
    rule = Rule(
        "distrust_nil",
        Kind.PENALTY,
        1,
        lambda scope: scope.data.entities,
        where="entity_id = 'NIL0000'",
    )
    evidence = Linker(
        Dataset(spark, inputs(**make_query_tables("Ann"))), DEFAULT_RULES.plus(rule)
    ).evidence()
    assert collect_sorted_rows(rule_links(evidence, [rule.name])) == [
        ("M0#EL0", "NIL0000", rule.name)
    ]


def test_rule_count_can_exceed_bitmask_width(spark, inputs):
    def get_entity_names(scope):
        return scope.data.entities.withColumnRenamed("entity_name", "mention_text")

    candidate_rules = [
        Rule(
            f"rule{n}",
            Kind.CANDIDATE,
            1,
            get_entity_names,
            where=f"entity_id = '{n % 2}'",
        )
        for n in range(70)
    ]
    rules = RuleSet("many", (*candidate_rules, DEFAULT_RULES["everything_nil"]))
    tables = make_query_tables("Ann")
    tables["mention"] += [("M8", "S1", "d", "Ann"), ("M9", "S1", "d", "Zed")]
    links = rule_links(
        Linker(
            Dataset(spark, inputs(**tables, entity=[("1", "Ann")])), rules
        ).evidence(),
        rules.names,
    )
    expected = [
        (mention, "1", rule.name)
        for mention in ("M0#EL0", "M8")
        for rule in candidate_rules[1::2]
    ]
    assert collect_sorted_rows(links) == sorted(
        expected
        + [(mention, "NIL0000", "everything_nil") for mention in ("M0#EL0", "M8", "M9")]
    )


def test_candidate_rule_without_link_keys_is_rejected(spark, tangled_dir):
    rules = DEFAULT_RULES.plus(
        Rule("vague", Kind.CANDIDATE, 1, lambda scope: scope.data.entities)
    )
    with pytest.raises(ValueError, match="rule 'vague' gives"):
        Linker(Dataset(spark, tangled_dir), rules).candidates()


@pytest.mark.parametrize("name", KNOWN_RULES.names)
def test_rule_requires_only_declared_input_tables(spark, tangled_dir, name):
    rules = KNOWN_RULES.only("everything_nil", name)
    full_data = Dataset(spark, tangled_dir)
    data = Dataset(
        spark,
        tables={
            table: full_data[table]
            for table in {"mention", "asquery", "entity", *rules.inputs}
        },
    )
    linker = Linker(data, rules)
    assert (
        name
        in linker.refine(
            lambda: linker.candidates(data.mention_rows), data.mention_rows
        ).columns
    )


def test_rule_sets_reject_invalid_configuration():
    with pytest.raises(InputError, match="unknown rules .'wiki_lnik'."):
        KNOWN_RULES.configured("typo", {"wiki_lnik": 1})
    with pytest.raises(InputError, match="unknown rules"):
        DEFAULT_RULES.without("context")
    with pytest.raises(InputError, match="needs a candidate rule"):
        REFINED_RULES.only("context")
    with pytest.raises(InputError, match="twice"):
        DEFAULT_RULES.plus(DEFAULT_RULES["wiki_link"])
    with pytest.raises(InputError, match="finite"):
        DEFAULT_RULES.reweighted(wiki_link=float("inf"))
    with pytest.raises(InputError, match="cannot name"):
        Rule("score", Kind.CANDIDATE, 1)


def test_rule_set_save_and_load_round_trip(spark, tmp_path):
    save_rules(spark, SEARCH_FREE_RULES, f"{tmp_path}/rules.json")
    assert load_rules(spark, f"{tmp_path}/rules.json") == SEARCH_FREE_RULES
    with pytest.raises(InputError, match="no rule set"):
        load_rules(spark, f"{tmp_path}/absent.json")
    (tmp_path / "bare.json").write_text('{"wiki_link": 2}')
    with pytest.raises(InputError, match="a name and numeric weights"):
        load_rules(spark, f"{tmp_path}/bare.json")
