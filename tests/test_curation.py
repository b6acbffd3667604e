"""Tests for jobs that produce inputs for later runs: side tables, query mentions and a curated knowledge base."""

from __future__ import annotations

from pathlib import Path

import pytest

from linkloom import Dataset, Linker
from linkloom.errors import InputError
from linkloom.operators.curation import ID_COLUMNS
from linkloom.operators.frames import create_local_df
from linkloom.plans import curation, knowledge_base, linking, preparation
from linkloom.plans.sql import statement
from linkloom.sources.schemas import SIDE_SCHEMAS
from linkloom.sources.store import TableStore
from tests.support import assert_same_rows, collect_sorted_rows, run_duckdb_query
from tests.tangled import generate_edge_case_tables


def test_stored_side_tables_give_the_same_answers_without_page_links(
    spark, tangled_dir, inputs, tmp_path
):
    knowledge_base.build_side_tables(spark, tangled_dir, f"{tmp_path}/side")
    data_dir = inputs(**generate_edge_case_tables(seed=1))
    Path(data_dir, "page_link.parquet").unlink()
    answers = linking.link_from_side_tables(
        spark, data_dir, side_dir=f"{tmp_path}/side"
    )
    assert_same_rows(
        answers, run_duckdb_query(statement("link_from_side_tables"), tangled_dir)
    )


def test_curated_side_tables_override_data_derived_from_raw_tables(
    spark, inputs, tmp_path
):
    texts = ["Ann", "Bo", "Pell", "Ohra"]
    data_dir = inputs(
        mention=[(f"M{n}", f"S{n}", "d", text) for n, text in enumerate(texts)],
        asquery=[(f"M{n}", f"EL{n}", text) for n, text in enumerate(texts)],
        eval_query=[(f"EL{n}", "d", text) for n, text in enumerate(texts[:3])],
        entity=[("a", "Ann"), ("b", "Bo"), ("p", "Pell")],
        page_link=[("a", "b", "Bo")],
        id_map=[("Ea", "a"), ("Eb", "b"), ("Ep", "p")],
    )
    side_store = TableStore(spark, tmp_path / "side")
    side_store.save(
        "anchors",
        create_local_df(
            spark,
            [(" a", "Ann ", 0), (None, "Bo", 1), ("x", "Bo", 9)],
            SIDE_SCHEMAS["anchors"],
        ),
    )
    side_store.save(
        "qualifiers",
        create_local_df(spark, [("p ", " Ohra")] * 2, SIDE_SCHEMAS["qualifiers"]),
    )
    with pytest.raises(InputError, match="table 'qualified_entities' is missing"):
        linking.link_from_side_tables(spark, data_dir, side_dir=side_store.folder)
    side_store.save(
        "qualified_entities",
        create_local_df(spark, [], SIDE_SCHEMAS["qualified_entities"]),
    )
    answers = linking.link_from_side_tables(spark, data_dir, side_dir=side_store.folder)
    assert collect_sorted_rows(answers) == [
        ("EL0", "Ea", "Ea"),
        ("EL1", "NIL", "NIL"),
        ("EL2", "NIL", "Ep"),
    ]


def test_locate_query_mentions_writes_asquery_table(spark, inputs):
    data_dir = inputs(
        mention=[
            ("M1", "S1", "DOC_d.sgm", " ANN"),
            ("M2", "S2", "d", "Ann"),
            ("M3", "S1", "D", "Ann"),
            ("M4", "S1", "d", None),
        ],
        eval_query=[
            ("EL1", " d", "ann "),
            ("EL2", "DOC_d.sgm", "Ann"),
            ("EL3", "d", ""),
        ],
    )
    Path(data_dir, "asquery.parquet").unlink()
    preparation.locate_query_mentions(spark, data_dir, data_dir)
    assert collect_sorted_rows(Linker(Dataset(spark, data_dir)).query_mentions) == [
        ("EL1", "M1#EL1"),
        ("EL1", "M2#EL1"),
    ]
    assert collect_sorted_rows(
        TableStore(spark, data_dir).load("unmatched_queries").select("query_id")
    ) == [("EL2",), ("EL3",)]


def test_entity_merge_remaps_rows_to_canonical_id_and_is_idempotent(
    spark, inputs, tmp_path
):
    data_dir = inputs(
        entity=[("a", "Ann"), (" b", "Anna"), ("c", "Ann "), (" z", "Zed")],
        page_link=[("b ", "c", "Ann"), (None, "x", "Ann")],
        id_map=[("E2", "a"), ("E2", "b"), ("E1", "b"), ("E1", "c"), ("E0", " c")],
    )
    merge_report = curation.merge_duplicate_entities(
        spark, data_dir, f"{tmp_path}/once"
    )
    assert collect_sorted_rows(merge_report) == [
        ("a", 2, 2, 0, 0, 1, 1, "E1"),
        ("z", 0, 1, 0, 0, 0, 0, None),
    ]
    merged_data = Dataset(spark, f"{tmp_path}/once")
    assert collect_sorted_rows(merged_data["entity"]) == [
        (" z", "Zed"),
        ("a", "Ann"),
        ("a", "Ann "),
        ("a", "Anna"),
    ]
    assert collect_sorted_rows(merged_data["page_link"]) == [
        ("a", "a", "Ann"),
        (None, "x", "Ann"),
    ]
    curation.merge_duplicate_entities(spark, merged_data.folder, f"{tmp_path}/twice")
    for name in ID_COLUMNS:
        assert_same_rows(Dataset(spark, f"{tmp_path}/twice")[name], merged_data[name])


def test_recurring_unknown_name_creates_entity_and_links_its_mentions(
    spark, inputs, tmp_path
):
    occurrences = [
        ("d1", "Ann Quill"),
        ("d2", "Ann Quill"),
        ("d2", "Quill"),
        ("d1", "Bo Marsh"),
        ("d1", "PORT-PELL x"),
        ("d2", "PORT-PELL x"),
    ]
    data_dir = inputs(
        mention=[
            (f"M{n}", "S1", *occurrence) for n, occurrence in enumerate(occurrences)
        ],
        mention_feature_type=[
            ("M0", "PERSON"),
            ("M1", "PERSON"),
            *[("M2", "LOCATION")] * 3,
        ],
        entity=[("p", "Port Pell X")],
    )
    assert collect_sorted_rows(
        curation.populate_knowledge_base(spark, data_dir, tmp_path)
    ) == [("NEW:M0", "Ann Quill", "PERSON", 1, 3, 2)]
    populated_data = Dataset(spark, tmp_path)
    assert collect_sorted_rows(populated_data["entity"]) == [
        ("NEW:M0", "Ann Quill"),
        ("p", "Port Pell X"),
    ]
    assert collect_sorted_rows(populated_data["entity_feature"]) == [
        ("NEW:M0", "type_formatted", "PERSON"),
        ("NEW:M0", "wikiredirect", "Quill"),
    ]
    annotations = collect_sorted_rows(TableStore(spark, tmp_path).load("annotations"))
    assert [entity_id for _, entity_id in annotations] == ["NEW:M0"] * 3 + [
        "NIL0000"
    ] * 3
