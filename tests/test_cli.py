"""Test the command-line interface."""

from __future__ import annotations

import json

import pytest

from linkloom import cli
from linkloom.plans.sql import statement
from tests.support import assert_same_rows, run_duckdb_query


def test_discovers_jobs_and_excludes_helpers():
    assert {
        "link_and_score_run",
        "load_id_map",
        "stream_link_mentions",
        "merge_new_documents",
    } <= set(cli.discover_jobs())
    assert not {
        "write_report",
        "materialize",
        "write_tsv",
        "read_tsv",
        "statement",
    } & set(cli.discover_jobs())
    assert "score_submissions" in cli.build_parser().format_help()


def test_runs_job_with_rules_preset(spark, tangled_dir, tmp_path):
    cli.main(
        [
            "link_queries_custom_rules",
            tangled_dir,
            "--rules",
            "refined",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    expected = run_duckdb_query(statement("link_queries_refined"), tangled_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_prints_result_to_stdout(spark, tangled_dir, capsys):
    cli.main(["holdout_split", tangled_dir, "--fraction", "1"])
    stdout = capsys.readouterr().out
    assert "held_out" in stdout and "true|\n" in stdout and "false|\n" not in stdout


def test_rejects_unknown_rule_before_running_job(spark, tmp_path):
    (tmp_path / "rules.json").write_text(
        json.dumps({"name": "typo", "weights": {"wiki_lnik": 1}})
    )
    with pytest.raises(SystemExit, match="unknown rules"):
        cli.main(
            [
                "link_queries",
                f"{tmp_path}/no inputs",
                "--rules",
                f"{tmp_path}/rules.json",
            ]
        )
