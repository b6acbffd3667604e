"""Test the graph, similarity and probability algorithms against brute-force results on synthetic data."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from linkloom.operators import similarity
from linkloom.operators.components import assign_clusters
from linkloom.operators.cooccurrence import entity_cooccurrence
from linkloom.operators.frames import create_local_df
from linkloom.operators.knowledge_base import page_graph
from linkloom.operators.link_rank import link_rank
from linkloom.operators.numbering import number_rows
from linkloom.plans import knowledge_base
from tests.support import assert_same_rows, collect_sorted_rows, settings

MANY_SMALL_TASKS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


def test_row_numbers_are_consecutive_with_many_duplicates(spark):
    values = [None, "S10", "S2", "é", "Z", *["copy"] * 500]
    with settings(spark, MANY_SMALL_TASKS):
        numbered = number_rows(
            create_local_df(spark, zip(values), "value string").repartition(5),
            ["value"],
            "n",
        )
    assert collect_sorted_rows(numbered) == list(
        enumerate([None, *sorted(values[1:])], 1)
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    nodes = rng.sample(
        [f"{prefix}{number}" for prefix in ("n", "é", "😀") for number in range(400)],
        1200,
    )
    chain = nodes[:500]
    sorted_chain = sorted(nodes[500:800])
    star = nodes[800:1100]
    cycle, isolated = nodes[1100:1190], nodes[1190:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(sorted_chain, sorted_chain[1:]),
        *((star[0], node) for node in star),
    ]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    with settings(spark, MANY_SMALL_TASKS):
        actual = assign_clusters(
            create_local_df(spark, zip(nodes), "node string"),
            create_local_df(
                spark, rng.sample(edges, len(edges)), "node string, parent string"
            ),
        )
    components = [chain, sorted_chain, star, cycle, *([node] for node in isolated)]
    assert collect_sorted_rows(actual) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


@pytest.mark.parametrize(("seed", "hub_degree"), [(0, 1000), (1, 1)])
def test_link_rank_is_within_one_percent_of_exact_pagerank(
    spark, monkeypatch, seed, hub_degree
):
    monkeypatch.setattr("linkloom.operators.link_rank.HUB_DEGREE", hub_degree)
    rng, n = random.Random(seed), 200
    edges = {
        (rng.randrange(20, 150), rng.choice([0, 20, rng.randrange(190)]))
        for _ in range(600 * seed + 30)
    }
    edges |= {
        (0, 1),
        (1, 0),
        *((2 + step, 2 + (step + 1) % 7) for step in range(7)),
        (21, 2),
    }
    edges = [edge for edge in edges if edge[0] != edge[1]]
    adjacency = np.zeros((n, n))
    adjacency[tuple(zip(*edges))] = 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / n
    )
    expected = np.linalg.solve(np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15))

    ranks = link_rank(
        spark.range(n).toDF("node"),
        create_local_df(spark, edges, "source long, target long"),
    )
    _, in_degrees, out_degrees, scores = map(list, zip(*collect_sorted_rows(ranks)))
    assert (in_degrees, out_degrees) == (
        adjacency.sum(axis=0).tolist(),
        adjacency.sum(axis=1).tolist(),
    )
    assert scores == pytest.approx(expected, rel=0.01)


def test_page_graph_has_only_distinct_edges_between_known_entities(
    spark, inputs, empty_dir
):
    links = [
        ("a", " b", "x"),
        ("a", "b", "y"),
        ("a", "a"),
        ("b", "unknown"),
        (None, "a"),
        ("NIL0000", "a"),
    ]
    data_dir = inputs(
        entity=[("a", "A"), ("a ", "Ah"), ("b", "B"), ("c", None)], page_link=links
    )
    a, b = collect_sorted_rows(knowledge_base.entity_link_rank(spark, data_dir))
    assert (a, b) == (
        ("a", 0, 1, pytest.approx(2 / 2.85, rel=0.01)),
        ("b", 1, 0, pytest.approx(3.7 / 2.85, rel=0.01)),
    )
    assert knowledge_base.entity_link_rank(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("short_document", [0, 8, 1000])
def test_cooccurrence_is_exact_for_any_document_size_threshold(spark, short_document):
    rng = random.Random(0)
    entities = [f"e{number}" for number in range(120)]
    documents = [
        {entities[0], *rng.sample(entities, size)}
        for size in [100, 60, 30, 12, *[1, 2, 4] * 15]
    ]
    documents += [documents[2]] * 3
    doc_freq = Counter(entity for document in documents for entity in document)
    pair_counts = Counter(
        pair for document in documents for pair in combinations(sorted(document), 2)
    )
    expected = [
        (a, b, n, n * len(documents) / (doc_freq[a] * doc_freq[b]))
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]

    rows = [
        (f"d{number}", entity)
        for number, document in enumerate(documents)
        for entity in document
    ]
    actual = entity_cooccurrence(
        create_local_df(spark, rows * 2, "doc_id string, entity_id string"),
        short_document,
    )
    assert_same_rows(actual, create_local_df(spark, expected, actual.schema))


def make_join_inputs(spark, texts, names):
    entities = create_local_df(
        spark, [(name, name) for name in names], "entity_id string, entity_name string"
    )
    return create_local_df(spark, zip([*texts, None]), "mention_text string"), entities


def brute_force_similar_pairs(texts, names, tokenize, threshold):
    tokens = {text: tokenize(text) for text in [*texts, *names]}
    pairs = product(set(texts), set(names))
    jaccard_scores = (
        (t, n, Fraction(len(tokens[t] & tokens[n]), len(tokens[t] | tokens[n]) or 1))
        for t, n in pairs
    )
    return sorted(
        (text, name, float(score))
        for text, name, score in jaccard_scores
        if score >= threshold
    )


def apply_random_edits(rng, items, alphabet, n_edits=1):
    items = list(items)
    for _ in range(n_edits):
        position = rng.randint(0, len(items))
        items[position : position + rng.randint(0, 1)] = rng.sample(
            alphabet, rng.randint(0, 1)
        )
    return items


def test_finds_all_pairs_at_edit_distance_one(spark):
    rng, alphabet = random.Random(0), "abA 😀"
    names = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(8), 31, 32, 33, 47, 48, 49, 700] * 3
    ]
    texts = [
        "".join(apply_random_edits(rng, name, alphabet, rng.choice([1, 1, 2])))
        for name in names * 12
    ]
    texts += [
        text for name in names for text in (name[1:], name[:-1], f"x{name}", f"{name}x")
    ]

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return len(longer) == len(shorter) + 1 and any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )

    expected = sorted(
        {
            pair
            for pair in product(texts, names)
            if is_one_edit_apart(*sorted(pair, key=len))
        }
    )
    assert (
        collect_sorted_rows(
            similarity.find_one_edit_matches(*make_join_inputs(spark, texts, names))
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(2, 3), Fraction(1, 2), Fraction(9, 10)])
def test_finds_all_pairs_meeting_word_jaccard_threshold(spark, threshold):
    rng = random.Random(0)
    words = [f"w{number}" for number in range(70)]
    names = [
        " ".join(rng.sample(words[: 3 * size + 2], size))
        for size in [*range(15), 60] * 4
    ]
    texts = [
        "\t".join(
            apply_random_edits(
                rng, name.upper().split(), [*words, "new"], rng.randint(0, 8)
            )
        )
        for name in names * 8
    ]
    expected = brute_force_similar_pairs(
        texts, names, lambda text: set(text.lower().split()), threshold
    )
    assert (
        collect_sorted_rows(
            similarity.find_word_overlap_matches(
                *make_join_inputs(spark, texts, names), threshold
            )
        )
        == expected
    )


def assert_nearly_all_found(actual, expected):
    missing = set(expected) - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= set(expected)
    assert len(missing) <= math.ceil(len(expected) / 20) and all(
        score < 1 for *_, score in missing
    )


def test_finds_trigram_matches_among_names_with_long_common_suffix(spark):
    rng = random.Random(0)
    alphabet = "abcdefghijklmnop😀"
    names = [
        "".join(rng.choices(alphabet, k=7)) + " International Holdings"
        for _ in range(400)
    ] + ["", "ab", "abc"]
    texts = [
        "".join(apply_random_edits(rng, name.upper(), alphabet, rng.randint(0, 3)))
        for name in names
    ]

    def extract_trigrams(text):
        return {text.lower()[start : start + 3] for start in range(len(text) - 2)}

    actual = collect_sorted_rows(
        similarity.find_trigram_matches(*make_join_inputs(spark, texts, names))
    )
    assert_nearly_all_found(
        actual,
        brute_force_similar_pairs(texts, names, extract_trigrams, Fraction(7, 10)),
    )
