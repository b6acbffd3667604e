"""Tests for the trained models and the mention tagger: held-out accuracy and absence of label leakage."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from linkloom import DEFAULT_RULES, KNOWN_RULES, REFINED_RULES, Dataset, Linker
from linkloom.concurrency import run_concurrently
from linkloom.learning.weights import fit_weights
from linkloom.plans import diagnostics, features, learning
from linkloom.plans.sql import prepend_ctes
from linkloom.rules.storage import load_rules
from linkloom.sources.store import TableStore
from tests.support import assert_same_rows, collect_sorted_rows, run_duckdb_query
from tests.tangled import generate_edge_case_tables


def load_held_out_queries(data_dir):
    query = "SELECT query_id, accepted, answer AS default_answer FROM judged_queries JOIN link_queries USING (query_id)"
    return run_duckdb_query(
        prepend_ctes(f"{query} WHERE query_id[-1] IN ('8', '9')"), data_dir
    ).to_pandas()


@pytest.mark.parametrize("folder", ["small_dir", "tangled_dir", "empty_dir"])
def test_learned_weights_minimize_the_loss(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    learned = (
        learning.learn_rule_weights(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("rule_name")
    )
    assert sorted(learned.index) == sorted(DEFAULT_RULES.names)
    examples = """
        SELECT any_value(is_correct) AS label, list(rule_name) AS rules
        FROM label_links JOIN candidate_factors USING (mention_id, entity_id) GROUP BY query_id, mention_id, entity_id
    """
    examples = run_duckdb_query(prepend_ctes(examples), data_dir).to_pydict()
    feature_matrix = np.array(
        [name in rules for rules in examples["rules"] for name in learned.index]
    ).reshape(-1, len(learned))
    weights = learned.weight.to_numpy()
    gradient = (
        feature_matrix.T
        @ (1 / (1 + np.exp(-(feature_matrix @ weights))) - examples["label"])
        + weights
    )
    assert np.abs(gradient).max() < 1e-4
    assert learned.n_examples.tolist() == feature_matrix.sum(axis=0).tolist()
    assert (
        load_rules(spark, f"{tmp_path}/rules.json").weights == learned.weight.to_dict()
    )


def test_learned_refinement_weights_lower_the_held_out_loss(
    spark, medium_dir, tmp_path
):
    learning.learn_refined_weights(spark, medium_dir, tmp_path)
    losses = []
    for rules in (load_rules(spark, f"{tmp_path}/rules.json"), REFINED_RULES):
        data = Dataset(spark, medium_dir)
        results = (
            Linker(data, rules)
            .query_results()
            .select("*", learning.is_held_out("query_id"))
        )
        links = diagnostics.add_labels(results, data).toPandas()
        held_out = links[links.held_out]
        losses.append(log_loss(held_out.probability, held_out.is_correct))
    assert losses[0] < min(
        losses[1],
        0.9 * log_loss(links[~links.held_out].is_correct.mean(), held_out.is_correct),
    )


def log_loss(probability, label):
    return -np.log(np.where(label, probability, 1 - probability)).mean()


def test_learned_linker_outperforms_default_rules(spark, medium_dir):
    queries = (
        learning.learned_query_linker(spark, medium_dir)
        .toPandas()
        .merge(load_held_out_queries(medium_dir))
    )
    learned_accuracy = np.mean(
        [
            answer in accepted
            for answer, accepted in zip(queries.answer, queries.accepted)
        ]
    )
    default_accuracy = np.mean(
        [
            answer in accepted
            for answer, accepted in zip(queries.default_answer, queries.accepted)
        ]
    )
    assert queries.held_out.all() and learned_accuracy >= default_accuracy + 0.01


def test_nil_detector_meets_auc_and_brier_score_thresholds(spark, medium_dir):
    queries = (
        learning.learned_nil_detector(spark, medium_dir)
        .toPandas()
        .merge(load_held_out_queries(medium_dir))
    )
    nil_probability = queries.nil_probability.to_numpy()
    is_nil = np.array(["NIL" in accepted for accepted in queries.accepted])
    assert np.mean(nil_probability[is_nil, None] > nil_probability[~is_nil]) >= 0.9
    assert np.mean((nil_probability - is_nil) ** 2) < is_nil.var() / 2


def test_learned_types_agree_with_the_tagger(spark, medium_dir, tmp_path):
    predictions = learning.learned_mention_types(spark, medium_dir, tmp_path).toPandas()
    held_out = predictions[predictions.held_out & predictions.given_type.notna()]
    assert (held_out.predicted_type == held_out.given_type).mean() >= 0.8
    untyped = predictions[predictions.given_type.isna()]
    stored_types = TableStore(spark, tmp_path).load("predicted_types")
    assert collect_sorted_rows(stored_types) == sorted(
        zip(untyped.mid, untyped.predicted_type)
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.learn_refined_weights,
        learning.learned_query_linker,
        learning.learned_nil_detector,
    ],
)
def test_held_out_answers_do_not_leak_into_training(spark, inputs, tangled_dir, job):
    tables = generate_edge_case_tables(seed=1)
    training_answers = [
        (line_number, line)
        for line_number, line in tables["answer_key"]
        if not re.match(r"EL\d*[89]\s", line)
    ]
    modified_dir = inputs(
        **tables
        | {
            "answer_key": training_answers
            + [(-n, f"EL{n}8 NIL E1 E2 E3") for n in range(1, 7)]
        }
    )
    assert_same_rows(
        *run_concurrently(
            spark, lambda: job(spark, tangled_dir), lambda: job(spark, modified_dir)
        )
    )


def test_held_out_types_do_not_leak_into_training(spark, inputs):
    mention = [
        ("M1", "S", "d1", "Ann Marsh"),
        ("M2", "S", "d1", "Port Pell"),
        ("M3", "S", "d8", "Ann Quill"),
    ]
    mention += [
        ("M4", "S", "d9", "Port Ohra"),
        ("M4", "S", "d2", "Port Ohra"),
        ("M5", "S", "d1", None),
    ]
    types = [("M1", "PERSON"), ("M1", "MISC"), (" M2", "LOCATION "), ("M3", "LOCATION")]
    types += [("M4", "PERSON"), ("M4", "LOCATION"), ("M6", "PERSON")]
    predictions = collect_sorted_rows(
        learning.learned_mention_types(
            spark, inputs(mention=mention, mention_feature_type=types)
        )
    )
    assert predictions[:4] == [
        ("M1", False, "PERSON", "PERSON"),
        ("M2", False, "LOCATION", "LOCATION"),
        ("M3", True, "LOCATION", "PERSON"),
        ("M4", False, None, "LOCATION"),
    ]
    assert len(predictions) == 5 and predictions[4][3] in (
        "PERSON",
        "LOCATION",
        "ORGANIZATION",
    )


def test_type_prediction_uses_all_texts_of_a_mention(spark, inputs):
    texts_by_mid = {
        "M1": ["", "Ann Marsh"],
        "M2": ["Port Pell", "Lake Tesk"],
        "M3": ["Quill Corp"],
        "M4": [" ", "Ann Marsh"],
    }
    mention = [
        (mid, "S", "d1", text)
        for mid, texts in (
            texts_by_mid | {"M5": ["Port Pell"], "M6": ["Lake Tesk"]}
        ).items()
        for text in texts
    ]
    types = [("M1", "PERSON"), ("M2", "LOCATION"), ("M3", "ORGANIZATION")]
    predictions = collect_sorted_rows(
        learning.learned_mention_types(
            spark, inputs(mention=mention, mention_feature_type=types)
        )
    )
    assert [row[3] for row in predictions[3:]] == ["PERSON", "LOCATION", "LOCATION"]


def test_all_known_rules_can_be_fitted(spark, tangled_dir):
    learned = learning.learn_refined_weights(spark, tangled_dir, rules=KNOWN_RULES)
    assert sorted(row.rule_name for row in learned.collect()) == sorted(
        KNOWN_RULES.names
    )


def test_distributed_and_driver_aggregation_give_the_same_weights(spark):
    flags = (
        f"pmod(hash(id, {index}), 3) = 0 AS {name}"
        for index, name in enumerate(DEFAULT_RULES.names)
    )
    labelled = spark.range(2000).selectExpr(
        *flags, "wiki_link OR id % 5 = 0 AND NOT everything_nil AS is_correct"
    )
    driver_fit, distributed_fit = (
        fit_weights(labelled, DEFAULT_RULES, 50.0, collect_threshold)
        for collect_threshold in (64, 0)
    )
    assert (
        distributed_fit[0].weights == pytest.approx(driver_fit[0].weights, abs=1e-6)
        and distributed_fit[1] == driver_fit[1]
    )


def test_models_train_without_labels(spark, inputs):
    data_dir = inputs(
        eval_query=[("EL1", "d", "Ann")], mention=[("M1", "S1", "d", "Ann")]
    )
    jobs = (
        learning.learned_query_linker,
        learning.learned_nil_detector,
        learning.learned_mention_types,
    )
    answers, nil_probabilities, types = run_concurrently(
        spark,
        *(lambda job=job: collect_sorted_rows(job(spark, data_dir)) for job in jobs),
    )
    assert answers == [("EL1", False, None, "NIL")]
    assert nil_probabilities == [("EL1", False, 0.5)]
    assert len(types) == 1


def test_tagged_names_are_typed_and_ready_for_linking(spark, inputs, tmp_path):
    # The people, locations and organizations in these texts are fictional.
    documents = [
        (
            1,
            "Yesterday Dr. Ann K. Marsh left Ohra. The bank said nothing yesterday.\nOhra lies near Lake Tesk!",
        ),
        (
            2,
            'The McVarn Corp hired Élo O\'Quill, who lives in Ohra. "Nothing," said Marsh to the GQA.',
        ),
        (3, "Write to Ann@Example.org or see example.org/Path."),
        *[(4, None), (5, ""), (6, "x" * 50_000 + " Echo" * 20_000)],
    ]
    data_dir = inputs(
        documents=documents, entity=[("e", "Ohra")], page_link=[("e", "e", "Ohra")]
    )
    tagged = features.tag_mentions_in_text(spark, data_dir, tmp_path)
    assert [row[1:] for row in collect_sorted_rows(tagged)] == [
        ("1", "S1", "Ann K. Marsh", "PERSON"),
        ("1", "S1", "Ohra", "LOCATION"),
        ("1", "S3", "Ohra", "LOCATION"),
        ("1", "S3", "Lake Tesk", "LOCATION"),
        ("2", "S1", "McVarn Corp", "ORGANIZATION"),
        ("2", "S1", "Élo O'Quill", "PERSON"),
        ("2", "S1", "Ohra", "LOCATION"),
        ("2", "S2", "Marsh", "PERSON"),
        ("2", "S2", "GQA", "ORGANIZATION"),
        ("6", "S1", " ".join(["Echo"] * 20_000), "LOCATION"),
    ]
    stored_data = Dataset(spark, tmp_path)
    stored_data.verify("mention", "mention_feature_type")
    links = Linker(
        Dataset(spark, data_dir).replace(mention=stored_data["mention"])
    ).best_links()
    assert (links.count(), links.where("entity_id = 'e'").count()) == (10, 3)


def test_tagger_extracts_full_name_spans(spark, inputs):
    # These sentences are made up for the test.
    sentences = {
        "He left the Bank of England for the University of Michigan.": [
            ("Bank of England", "ORGANIZATION"),
            ("University of Michigan", "ORGANIZATION"),
        ],
        "On Monday Ludwig van Beethoven wrote a new piece, due in March.": [
            ("Ludwig van Beethoven", "PERSON")
        ],
        "New York is large.": [("New York", "LOCATION")],
        "She joined AT&T. Later, later on, she joined Marks & Spencer.": [
            ("AT&T", "ORGANIZATION"),
            ("Marks & Spencer", "ORGANIZATION"),
        ],
        "Ask John Smith/Mary Jones of Leeds, or ask anyone.": [
            ("John Smith", "PERSON"),
            ("Mary Jones", "PERSON"),
            ("Leeds", "LOCATION"),
        ],
        "Obama spoke.": [("Obama", "PERSON")],
        "Walla Walla is far from Bora Bora.": [
            ("Walla Walla", "LOCATION"),
            ("Bora Bora", "LOCATION"),
        ],
        "Red Rock has red, red sand. We met in Red Rock.": [("Red Rock", "LOCATION")]
        * 2,
    }
    tagged = features.tag_mentions_in_text(
        spark, inputs(documents=list(enumerate(sentences)))
    )
    assert [row[3:] for row in collect_sorted_rows(tagged)] == [
        name for names in sentences.values() for name in names
    ]


@pytest.mark.parametrize(
    ("gap", "least_recall"),
    [(r" [a-z]+ (?=[a-z])", 0.9), (r"[a-z]{2}\. (?=[A-Z])", 0.6)],
    ids=["inside", "opening"],
)
def test_tagger_detects_and_classifies_names_injected_into_text(
    spark, small_dir, inputs, gap, least_recall
):
    data = Dataset(spark, small_dir)
    rng = random.Random(0)
    entities = [
        row
        for row in collect_sorted_rows(data.real_entities)
        if not re.search(r"[,(]", row[1]) and row[1][:1].isupper()
    ]
    documents = []
    injected = {}
    types = dict(collect_sorted_rows(data.coarse_types))
    for (doc_id, text), (entity_id, name) in zip(
        collect_sorted_rows(data["documents"]), entities
    ):
        if offsets := [match.end() for match in re.finditer(gap, text)]:
            offset = rng.choice(offsets)
            documents.append(
                (
                    doc_id,
                    f"{text[:offset]}{name} {text[offset].lower()}{text[offset + 1 :]}",
                )
            )
            injected[str(doc_id), name] = types.get(entity_id)
    tagged = features.tag_mentions_in_text(spark, inputs(documents=documents))
    predicted = {
        (row.doc_id, row.mention_text): row.mention_type for row in tagged.collect()
    }
    true_positives = predicted.keys() & injected.keys()
    type_matches = [
        predicted[key] == injected[key] for key in true_positives if injected[key]
    ]
    assert len(true_positives) >= least_recall * len(injected) > 80
    assert len(true_positives) >= 0.7 * len(predicted)
    assert np.mean(type_matches) >= 0.7
