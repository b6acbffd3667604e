"""Test the persisted outputs, failure handling and resumption of end-to-end jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from linkloom import DEFAULT_RULES, REFINED_RULES, Dataset
from linkloom.errors import StepError
from linkloom.plans import application, linking, loading, preparation
from linkloom.plans.application import StagedRun
from linkloom.plans.sql import statement
from linkloom.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    settings,
    run_duckdb_query,
    write_tables,
)
from tests.tangled import generate_edge_case_tables


class SpyTableStore(TableStore):
    """A TableStore that records save calls and can simulate a failure after writing one row of a table."""

    def __init__(self, spark, root_dir, fail_at=None):
        super().__init__(spark, root_dir)
        self.fail_at, self.saved = fail_at, set()

    def save(self, name, rows, partition_by=()):
        self.saved.add(name)
        if name == self.fail_at:
            super().save(name, rows.limit(1))
            raise OSError("the disk is gone")
        return super().save(name, rows, partition_by)


@pytest.mark.parametrize(
    ("fail_at", "redone"),
    [
        ("mentions", {"mentions", "candidates", "marginals", "answers"}),
        ("candidates", {"candidates", "marginals", "answers"}),
        ("marginals", {"marginals", "answers"}),
        ("answers", {"answers"}),
    ],
)
def test_run_resumes_from_failed_stage(spark, tangled_dir, tmp_path, fail_at, redone):
    with pytest.raises(StepError, match="the disk is gone"):
        StagedRun(
            Dataset(spark, tangled_dir), SpyTableStore(spark, tmp_path, fail_at)
        ).run(resume=True)
    for expected in (redone, set()):
        store = SpyTableStore(spark, tmp_path)
        answers = StagedRun(Dataset(spark, tangled_dir), store).run(resume=True)
        assert (
            store.saved & {"mentions", "candidates", "marginals", "answers"} == expected
        )
        assert_same_rows(
            answers, run_duckdb_query(statement("link_queries"), tangled_dir)
        )
        assert_same_rows(
            store.load("marginals"),
            run_duckdb_query(statement("link_marginals"), tangled_dir),
        )


def test_stages_are_recomputed_when_inputs_or_rules_change(spark, tmp_path):
    def assert_resumed_run_matches_sql(rules, query_name):
        answers = application.resume_linking_run(
            spark, data_dir, f"{tmp_path}/run", rules
        )
        assert_same_rows(
            answers,
            run_duckdb_query(statement(query_name), data_dir).select(
                ["query_id", "answer"]
            ),
        )

    for seed in (2, 3):
        data_dir = write_tables(tmp_path / "inputs", **generate_edge_case_tables(seed))
        assert_resumed_run_matches_sql(DEFAULT_RULES, "link_queries")
    assert_resumed_run_matches_sql(REFINED_RULES, "link_queries_refined")


def test_missing_input_fails_before_any_write(spark, tangled_dir, tmp_path):
    full_dataset = Dataset(spark, tangled_dir)
    partial_dataset = Dataset(
        spark,
        tmp_path / "none",
        {name: full_dataset[name] for name in (*preparation.BASE_INPUTS, "page_link")},
    )
    with pytest.raises(StepError, match="table 'search_result' is missing"):
        StagedRun(partial_dataset, TableStore(spark, tmp_path / "run")).run(
            resume=False
        )
    assert not (tmp_path / "run").exists()


def test_invalid_rows_are_quarantined_with_rejection_reason(spark, inputs, tmp_path):
    data_dir = inputs(
        entity=[("1", ""), ("2", None)],
        mention=[(None, None, "d", "Ann"), ("M1", "S1", "d", None)],
    )
    preparation.setup_linking_tables(spark, data_dir, tmp_path)
    store = TableStore(spark, tmp_path)
    assert collect_sorted_rows(store.load("rejected_entities")) == [
        ("2", None, "missing word2")
    ]
    assert collect_sorted_rows(store.load("rejected_mentions")) == [
        (None, None, "d", "Ann", None, "missing mid1, sentid2")
    ]
    with pytest.raises(
        StepError, match="step 'check the required fields' failed: missing word2"
    ):
        preparation.setup_linking_tables(spark, data_dir, strict=True)


def snapshot_files(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_constraint_violation_fails_setup_and_preserves_existing_tables(
    spark, inputs, tmp_path
):
    preparation.setup_linking_tables(
        spark, inputs(eval_query=[("EL1", "d", "a")]), tmp_path / "base"
    )
    before = snapshot_files(tmp_path / "base")
    with pytest.raises(
        StepError, match="step 'verify the keys' failed: queries.query_id"
    ):
        preparation.setup_linking_tables(
            spark,
            inputs(eval_query=[("EL1", "d", "a"), ("EL1", "d", "b")]),
            tmp_path / "base",
        )
    invalid_id_map = spark.sql("SELECT 'E1' AS external_id, string(NULL) AS entity_id")
    with pytest.raises(StepError, match="id_map.entity_id breaks its not_null check"):
        preparation.write_base_tables(
            Dataset(spark, inputs(), {"id_map": invalid_id_map}),
            TableStore(spark, tmp_path / "base"),
        )
    assert snapshot_files(tmp_path / "base") == before


def test_linking_runs_from_persisted_base_tables(spark, tangled_dir, inputs, tmp_path):
    preparation.setup_linking_tables(spark, tangled_dir, tmp_path / "base")
    no_corpus_dir = inputs(
        **generate_edge_case_tables(seed=1) | {"mention": [], "entity": []}
    )
    marginals = linking.link_marginals(
        spark, no_corpus_dir, setup_dir=tmp_path / "base"
    )
    assert_same_rows(
        marginals, run_duckdb_query(statement("link_marginals"), tangled_dir)
    )


def test_rerun_writes_one_partition_per_rule_and_drops_stale_partitions(
    spark, inputs, tmp_path
):
    data_dir = inputs(
        mention=[("M1", "S1", "d", "Ann")],
        entity=[("a", "Ann")],
        page_link=[("a", "a", "Ann")],
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for rules in (
            DEFAULT_RULES,
            DEFAULT_RULES.only("exact_str_match", "wiki_redirect"),
        ):
            linking.link_marginals(spark, data_dir, tmp_path / "run", rules)
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("run/rule_links.parquet/*=*")
    }
    assert row_counts == {"rule_name=exact_str_match": 1, "rule_name=wiki_redirect": 0}


def test_raw_files_are_scored_and_malformed_input_preserves_previous_results(
    spark, tmp_path
):
    file_contents = dict.fromkeys(loading.DUMPED_TABLES, "") | {
        "mention": "M1\tS1\td\tAnn\t\\N\n",
        "asquery": "M1\tEL1\tAnn\n",
        "entity": "a\tAnn\n",
        "page_link": "a\ta\tAnn\n",
        "id_map": "E1,a\r\n",
        "eval_query": "EL1\td\tAnn\n",
        "answer_key": "# judged\nEL1 E1\n\nEL2 E2\n EL3 E3\n",
    }
    input_dir = tmp_path / "delivery"
    output_dir = tmp_path / "run"
    input_dir.mkdir()
    for name, text in file_contents.items():
        (input_dir / name).write_bytes(text.encode())
    report = application.run_from_delivered_files(spark, input_dir, output_dir)
    assert ("micro", "ALL", 2, 0.5, 2) in collect_sorted_rows(report)
    assert collect_sorted_rows(
        TableStore(spark, output_dir).load("malformed_key_lines").select("line_no")
    ) == [(3,), (5,)]

    before = snapshot_files(output_dir)
    with pytest.raises(StepError, match="line 3 of the answer key is malformed"):
        application.run_from_delivered_files(spark, input_dir, output_dir, strict=True)
    (input_dir / "entity").write_text("a\n")
    with pytest.raises(StepError, match="(?s)write entity.*expected 2 fields"):
        application.run_from_delivered_files(spark, input_dir, output_dir)
    assert snapshot_files(output_dir) == before


def test_setup_does_not_overwrite_inputs(spark, inputs):
    data_dir = inputs(id_map=[("E1", "1")])
    with pytest.raises(StepError, match="another folder"):
        preparation.setup_linking_tables(spark, data_dir, f"file:{data_dir}/")
    assert Path(data_dir, "id_map.parquet").is_file()
