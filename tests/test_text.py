"""Tests for text features, identifiers and user-defined extractors."""

from __future__ import annotations

import sys

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from linkloom.functions import text
from linkloom.functions.identifiers import clean_doc_id
from linkloom.operators.extractors import OUTPUT_BATCH_ROWS, apply_extractor
from linkloom.operators.features import text_features, unigrams
from linkloom.operators.frames import create_local_df
from linkloom.plans import features
from linkloom.sources.store import TableStore
from tests.support import collect_sorted_rows


def mentions(spark, *texts):
    return create_local_df(
        spark,
        [("m", value) for value in texts],
        "mention_id string, mention_text string",
    )


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (
            "McVarn & Élo Corp.",
            ("MVC", "mcvarn & élo corp.", "McVarnÉloCorp", "mcvarnélocorp", 4),
        ),
        ("U.S. Army", ("USA", "u.s. army", "USArmy", "usarmy", 2)),
        ("new  new\tYork", ("Y", "new  new\tyork", "newnewYork", "newnewyork", 3)),
        ("E\u0301lo\u00a0½", ("E", "e\u0301lo\u00a0½", "Elo½", "elo½", 2)),
        ("İ ΟΔΟΣ", ("", "i\u0307 οδος", "İΟΔΟΣ", "i\u0307οδος", 2)),
        ("", ("", "", "", "", 0)),
        ("\t", ("", "\t", "", "", 0)),
    ],
)
def test_text_features(spark, value, expected):
    assert collect_sorted_rows(text_features(mentions(spark, value, None))) == [
        ("m", value, *expected)
    ]


def test_unigrams_keep_duplicates_and_skip_blank_text(spark):
    unigrams_df = unigrams(mentions(spark, "new new, new", " ", None))
    assert [token for _, token in collect_sorted_rows(unigrams_df)] == [
        "new",
        "new",
        "new,",
    ]


def test_tokenize_matches_python_split(spark):
    """The built-in extractor tokenizes in Python, so Spark and Python must agree on every code point."""
    all_characters = "x".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    assert (
        mentions(spark, all_characters).select(text.tokenize("mention_text")).first()[0]
        == all_characters.split()
    )


def test_trigrams_count_code_points(spark):
    rows = (
        mentions(spark, "A😀b\n", "aaaa", "ab")
        .select(text.trigram_set("mention_text"))
        .collect()
    )
    assert [row[0] for row in rows] == [["a😀b", "😀b\n"], ["aaa"], []]


def test_clean_doc_id_strips_prefixes_suffixes_and_padding(spark):
    raw_ids = [" DOC_a.sgm ", "DOC_DOC_a.sgm.sgm", "a.sDOC_gm", "doc_a.SGM"]
    cleaned_ids = (
        spark.range(1).select(*(clean_doc_id(lit(value)) for value in raw_ids)).first()
    )
    assert list(cleaned_ids) == ["a", "a", "a", "doc_a.SGM"]


def test_feature_tables_are_overwritten_and_exclude_nulls(spark, inputs, tmp_path):
    data_dir = inputs(mention=[("M1", "S1", "d", "Ann Marsh"), ("M2", "S1", "d", None)])
    for _ in range(2):
        features.extract_mention_features(spark, data_dir, tmp_path)
    expected = {
        "abbreviation": ["AM"],
        "text_lc": ["ann marsh"],
        "alphanumeric": ["AnnMarsh"],
        "alphanumeric_lc": ["annmarsh"],
        "unigrams": ["Ann", "Marsh"],
        "num_words": [2],
    }
    for name, values in expected.items():
        assert collect_sorted_rows(
            TableStore(spark, tmp_path).load(f"feature_{name}")
        ) == [("M1", value) for value in values]


def test_extractor_can_yield_any_number_of_rows(spark):
    sizes_df = create_local_df(spark, [(0,), (1,), (3 * OUTPUT_BATCH_ROWS,)], "n int")
    assert (
        apply_extractor(
            sizes_df, lambda row: zip(range(row["n"])), "value long"
        ).count()
        == 3 * OUTPUT_BATCH_ROWS + 1
    )


@pytest.mark.parametrize("output", [(1, 2), "1", ("one",), (1.5,), (2**40,), (None,)])
def test_extractor_schema_mismatch_fails_job(spark, output):
    with pytest.raises(PythonException, match="does not fit"):
        apply_extractor(
            mentions(spark, "a"), lambda row: [output], "value int not null"
        ).collect()


def test_extractor_exception_fails_job(spark):
    with pytest.raises(PythonException, match="KeyError"):
        apply_extractor(
            mentions(spark, "a"), lambda row: [(row["absent"],)], "value int"
        ).collect()
