"""Tests for the corpus jobs and pipeline, using the sample tables and generated input directories."""

import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from linkloom.llm import jobs, statements
from linkloom.llm.documents import read_table
from linkloom.llm.tokenizer import Tokenizer, read_ranks
from linkloom.operators.frames import create_local_df
from linkloom.sources.filesystem import matching
from linkloom.sources.scratch import materialize, get_checkpoint_dir
from linkloom.sources.store import TableStore
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    replace_words,
    generate_text,
    unpack_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def write_corpus(spark, output_dir, rows, items=()):
    tables = {
        "documents": documents(spark, rows),
        "benchmark": create_local_df(
            spark, enumerate(items), "item_id long, text string"
        ),
        "labels": create_local_df(spark, [], "doc_id long, quality int"),
        "pages": create_local_df(spark, [], "page_id long, url string"),
    }
    TableStore(spark, output_dir).save_all(tables)
    return str(output_dir)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [], [generate_text("item", 20)]
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
        (jobs.url_verdicts, statements.URL_VERDICTS_SQL),
        (jobs.source_mix, statements.MIX_TARGETS_SQL),
    ],
    ids=["similar_documents", "url_verdicts", "source_mix"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{medium_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(statement))
    assert_same_rows(job(spark, medium_dir).select(expected.schema.names), expected)


def test_language_prediction_accuracy_on_holdout_set(spark, medium_dir):
    rows = (
        jobs.document_languages(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 200


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_contamination,
        jobs.document_quality,
        jobs.document_shards,
        jobs.document_fingerprints,
        jobs.packed_tokens,
    ],
    ids=lambda job: job.__name__,
)
def test_job_returns_no_rows_for_empty_corpus(spark, no_documents, job):
    assert job(spark, no_documents).collect() == []


def test_pipeline_applies_every_stage_and_retains_only_final_checkpoint(
    spark, tmp_path
):
    item = generate_text("item", 30)
    languages = [*SYLLABLES] * 10
    clean_rows = [
        (n, generate_text(n, 200, language), language, "abb"[n % 3])
        for n, language in enumerate(languages)
    ]
    rejected_texts = [
        "12 34 ++",
        clean_rows[0][1],
        replace_words(clean_rows[3][1], 100),
        f"{generate_text('head', 90)} {item} {generate_text('tail', 80)}",
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows
        + [(100 + n, text, "aa", "a") for n, text in enumerate(rejected_texts)],
        [item],
    )

    existing_dirs = set(matching(spark, f"{get_checkpoint_dir(spark)}/*/work-*"))
    sequences = corpus_pipeline.run(spark, data_dir).collect()
    assert (
        len(
            set(matching(spark, f"{get_checkpoint_dir(spark)}/*/work-*"))
            - existing_dirs
        )
        == 1
    )
    copy_counts = Counter(
        document[:2]
        for document in unpack_documents(sequences, Tokenizer(read_ranks()))
    )
    assert set(copy_counts) == {row[:2] for row in clean_rows}
    # Of the 45 output documents, source a (weight 3) is capped at twice its 10 inputs, so source b gets the other 25.
    assert Counter((row[3], copy_counts[row[:2]]) for row in clean_rows) == {
        ("a", 2): 10,
        ("b", 2): 5,
        ("b", 1): 15,
    }


def test_stages_handle_edge_case_rows_with_conflicting_columns(spark, no_documents):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs, input_docs = materialize(stage(spark, docs, no_documents)), docs
        assert docs.dtypes == input_docs.dtypes and set(docs.collect()) <= set(
            input_docs.collect()
        )
    texts = {
        text
        for _, text, _ in unpack_documents(
            pack(spark, docs, no_documents).collect(), Tokenizer(read_ranks())
        )
    }
    assert texts == {
        row[1] for row in EDGE_CASE_ROWS if re.search("[a-z]", row[1] or "")
    }


def test_pipeline_handles_empty_corpus(spark, no_documents):
    assert corpus_pipeline.run(spark, no_documents).collect() == []
