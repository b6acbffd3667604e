import random
from collections import Counter
from itertools import combinations

import pytest

from linkloom.llm import near_copies
from linkloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from linkloom.llm.minhash import (
    MinHasher,
    choose_rows_per_band,
    estimate_jaccard,
    minhash_clusters,
)
from linkloom.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    brute_force_similar_pairs,
    documents,
    replace_words,
    make_near_duplicate_texts,
    make_numbered_documents,
    generate_text,
    shingles,
    label_connected_components,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows, settings

# Simulate a distributed run, where the edges of one component span many files and are read by many tasks.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "1m",
}


def expected_components(texts, length, threshold):
    labels = label_connected_components(
        len(texts), brute_force_similar_pairs(texts, length, threshold)
    )
    return [
        (doc_id, len(shingles(text, length)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("length", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_jaccard_components_match_brute_force(spark, length, threshold):
    texts = make_near_duplicate_texts()
    with settings(spark, MULTI_PARTITION_SETTINGS):
        actual = jaccard_components(
            make_numbered_documents(spark, texts), length, float(threshold)
        )
    assert collect_sorted_rows(
        actual.select("doc_id", "n_shingles", "component_id")
    ) == expected_components(texts, length, threshold)


def test_pairs_and_degrees_are_exact_without_rare_shingles(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(0, 12))) for _ in range(200)
    ]
    texts += [f"a b c d e f g h i j k l own{i % 3}" for i in range(5)]
    expected_edges = brute_force_similar_pairs(texts, 1, "0.75")
    membership, pairs = (
        df.collect()
        for df in jaccard_pairs(make_numbered_documents(spark, texts), 1, 0.75)
    )

    degrees = Counter(node for edge in expected_edges for node in edge)
    assert {row.doc_id: row.n_links for row in membership} == {
        doc_id: degrees[doc_id] for doc_id in range(len(texts))
    }
    class_ids = {row.doc_id: row.class_id for row in membership}
    class_edges = [frozenset(pair[:2]) for pair in pairs]
    assert len(set(class_edges)) == len(class_edges)
    unequal_pairs = [
        (left, right)
        for left, right in combinations(class_ids, 2)
        if texts[left] != texts[right]
    ]
    doc_edges = {
        tuple(sorted(pair))
        for pair in unequal_pairs
        if frozenset(map(class_ids.get, pair)) in set(class_edges)
    }
    assert doc_edges == {
        (left, right) for left, right in expected_edges if texts[left] != texts[right]
    }


def test_similarity_threshold_is_inclusive(spark):
    words_a = words("one", 102)
    words_b = words("other", 102)
    texts = [
        " ".join(tokens) for tokens in (words_a, words_a[:92], words_b, words_b[:91])
    ]
    actual = jaccard_components(make_numbered_documents(spark, texts), 3, 0.9)
    assert collect_sorted_rows(actual.select("doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("cluster", [jaccard_components, minhash_clusters])
def test_large_cluster_has_bounded_comparisons_per_document(
    spark, monkeypatch, cluster
):
    rng = random.Random(5)
    base = generate_text("base", 300)
    pair_counts = []
    texts = [
        replace_words(base, *rng.sample(range(300), 2), tag=i) for i in range(1500)
    ]
    original_verify = near_copies._verified
    monkeypatch.setattr(
        near_copies,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    assert collect_sorted_rows(
        cluster(make_numbered_documents(spark, texts)).select("first.doc_id").distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 40 * len(texts)


def test_large_group_below_threshold_skips_pairwise_join(spark, monkeypatch):
    rng = random.Random(5)
    base = generate_text("base", 300)
    texts = [
        replace_words(base, *rng.sample(range(2, 298, 3), 7), tag=i) for i in range(500)
    ]
    monkeypatch.delattr(near_copies, "grid_join")
    assert jaccard_components(make_numbered_documents(spark, texts), 3, 0.9).where(
        "doc_id = component_id"
    ).count() == len(texts)


def test_deduplicating_edge_case_rows_keeps_one_row_per_cluster(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.schema == docs.schema
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (1, 3, 5)]
    assert sorted((row[:5] for row in deduplicated.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_minhash_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    actual = minhash_clusters(make_numbered_documents(spark, texts)).select(
        "doc_id", "n_shingles", "cluster_id"
    )
    assert collect_sorted_rows(actual) == expected_components(texts, 5, "0.8")


def test_minhash_clusters_handle_edge_case_rows(spark):
    actual = minhash_clusters(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).select("doc_id", "cluster_id")
    expected = [
        (row[0], 1 if i in (3, 5) else row[0]) for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    assert Counter(map(tuple, actual.collect())) == Counter(expected)
    assert minhash_clusters(documents(spark, [])).collect() == []


def test_minhash_estimate_approximates_jaccard_similarity(spark):
    tokens = words("stream", 800)
    pairs = [
        (" ".join(tokens[:400]), " ".join(tokens[shift : shift + 400]))
        for shift in range(0, 401, 20)
    ]
    pairs += [(None, ""), ("", " \n"), ("A b", "a\tB"), ("", "a"), ("a", "b")]
    hasher = MinHasher(permutations=256, seed=-1)
    pairs_df = create_local_df(spark, pairs, "one string, other string")
    estimates = [
        row[0]
        for row in pairs_df.select(
            estimate_jaccard(hasher.fingerprint("one"), hasher.fingerprint("other"))
        ).collect()
    ]
    sets = [(shingles(left, 5), shingles(right, 5)) for left, right in pairs[:-5]]
    assert estimates[:-5] == pytest.approx(
        [len(left & right) / len(left | right) for left, right in sets], abs=0.1
    )
    assert estimates[-5:] == [1, 1, 1, 0, 0]


def test_rows_per_band_is_maximized_within_false_negative_rate():
    assert [
        choose_rows_per_band(128, 0.8),
        choose_rows_per_band(128, 0.8, 0.06),
        choose_rows_per_band(128, 1.0),
        choose_rows_per_band(4, 0.5),
    ] == [5, 8, 128, 1]
