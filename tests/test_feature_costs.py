"""Computing link features shuffles only the documents and surface forms referenced by queries."""

from __future__ import annotations

from linkloom.dataset import Dataset
from linkloom.learning.link_features import enrich_query_results
from linkloom.linker import Linker
from tests.costs import measure_shuffle_rows
from tests.support import collect_sorted_rows

N_ANCHORS = 10_000
N_MENTIONS = 10_000


def test_mentions_in_unqueried_documents_are_not_shuffled(spark, inputs):
    data_dir = inputs(
        mention=[(f"M{n}", "S1", f"d{n}", "Pell") for n in range(N_MENTIONS)],
        asquery=[("M0", "EL0", "Pell")],
        eval_query=[("EL0", "d0", "Pell")],
        entity=[("a", "Pell"), ("b", "Pell")],
    )
    features_df, shuffle_rows = measure_shuffle_rows(
        spark, lambda: enrich_query_results(Linker(Dataset(spark, data_dir)))
    )
    actual = collect_sorted_rows(
        features_df.select("entity_id", "exact_str_match", "named_in_document")
    )
    assert actual == [("NIL0000", False, 0.0), ("a", True, 0.5), ("b", True, 0.5)]
    assert shuffle_rows < N_MENTIONS / 10


def test_unqueried_anchors_are_not_shuffled(spark, inputs):
    unqueried_anchors = [("b", "a", f"Other {n}") for n in range(N_ANCHORS)]
    data_dir = inputs(
        mention=[("M0", "S1", "d0", "Pell")],
        asquery=[("M0", "EL0", "Pell")],
        eval_query=[("EL0", "d0", " Pell")],
        entity=[("a", "Pell"), ("b", "Tesk")],
        page_link=[
            ("b", "a", "Pell"),
            ("b", "a", "PELL!"),
            ("b", "a", " pell"),
            ("a", "b", "P.E.L.L."),
            *unqueried_anchors,
        ],
    )
    features_df, shuffle_rows = measure_shuffle_rows(
        spark, lambda: enrich_query_results(Linker(Dataset(spark, data_dir)))
    )
    actual = collect_sorted_rows(
        features_df.select("entity_id", "wiki_link", "anchor_links", "anchor_share")
    )
    assert actual == [("NIL0000", False, 0, 0.0), ("a", True, 3, 0.75)]
    assert shuffle_rows < N_ANCHORS / 10


def test_named_in_document_deduplicates_names_and_splits_weight_with_non_candidates(
    spark, inputs
):
    data_dir = inputs(
        mention=[
            ("M0", "S1", "d0", "Ann"),
            ("M1", "S2", "d0", "Ann Pell"),
            ("M2", "S3", "d0", "Ann Pell"),
        ],
        asquery=[("M0", "EL0", "Ann")],
        eval_query=[("EL0", "d0", "Ann")],
        entity=[("a", "Ann Pell"), ("a", "Ann Pell"), ("b", "Ann Pell")],
        page_link=[("b", "a", "Ann")],
    )
    features_df = enrich_query_results(Linker(Dataset(spark, data_dir)))
    assert collect_sorted_rows(
        features_df.select("entity_id", "named_in_document")
    ) == [("NIL0000", 0.0), ("a", 0.5)]
