"""Streams, merges and knowledge-base updates produce the same results as a full recompute."""

from __future__ import annotations

import os
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from linkloom import REFINED_RULES, Dataset
from linkloom.errors import InputError
from linkloom.operators.frames import create_local_df
from linkloom.plans import linking, maintenance, streams
from linkloom.plans.maintenance import AnnotatedCorpus, LinkTable
from linkloom.plans.sql import statement, prepend_ctes
from linkloom.sources.schemas import INPUT_SCHEMAS
from linkloom.sources.store import TableStore
from linkloom.streaming.mentions import (
    ContextLinkStream,
    DailyEntityCountStream,
    MentionLinkStream,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    settings,
    run_duckdb_query,
    write_rows,
)
from tests.tangled import generate_edge_case_tables

TABLES = generate_edge_case_tables(seed=1)


def split_into_batches(rows, count=3):
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[start::count] for start in range(count)]


def run_incrementally(job, spark, data_dir, work_dir, table, batches, **job_kwargs):
    """Write each batch as an input file, rerun the streaming job after each one, and return the final result."""
    for batch_id, rows in enumerate(batches):
        write_rows(work_dir / "incoming" / f"{batch_id}.parquet", table, rows)
        result = job(
            spark, data_dir, f"{work_dir}/incoming", f"{work_dir}/output", **job_kwargs
        )
    return result


def test_streamed_links_match_batch_results(spark, tangled_dir, tmp_path):
    batches = split_into_batches(TABLES["mention"])
    links = run_incrementally(
        streams.stream_link_mentions,
        spark,
        tangled_dir,
        tmp_path,
        "mention",
        [*batches, batches[0]],
    )
    assert_same_rows(
        links,
        run_duckdb_query(statement("link_all_mentions"), tangled_dir).drop_columns(
            "n_candidates"
        ),
    )
    rejected = MentionLinkStream(
        Dataset(spark), "", TableStore(spark, tmp_path / "output")
    ).history.rejected
    assert rejected.read(before=3).count() == sum(
        None in row[:3] for row in TABLES["mention"]
    )


def test_running_stream_updates_link_when_new_row_arrives(spark, inputs, tmp_path):
    data_dir = inputs(entity=[("e", "Pell")], page_link=[("e", "e", "Port Pell")])
    (tmp_path / "incoming").mkdir()
    stream = MentionLinkStream(
        Dataset(spark, data_dir),
        f"{tmp_path}/incoming",
        TableStore(spark, tmp_path / "output"),
    )
    query = stream.start()
    try:
        for text, expected in [
            ("Pell", ("M1", "NIL0000", 2.8)),
            ("Port Pell", ("M1", "e", 4.0)),
        ]:
            write_rows(tmp_path / "next.parquet", "mention", [("M1", "S1", "d", text)])
            (tmp_path / "next.parquet").rename(
                tmp_path / "incoming" / f"{text}.parquet"
            )
            query.processAllAvailable()
            assert collect_sorted_rows(stream.result().drop("probability")) == [
                expected
            ]
    finally:
        query.stop()


def test_streamed_context_links_are_written_exactly_once(spark, tangled_dir, tmp_path):
    batches = split_into_batches(TABLES["mention"])
    links = run_incrementally(
        streams.stream_context_links,
        spark,
        tangled_dir,
        tmp_path,
        "mention",
        [*batches, batches[0]],
    )
    assert_same_rows(links, run_duckdb_query(statement("context_links"), tangled_dir))


def test_daily_counts_include_late_rows_and_skip_duplicates(spark, inputs, tmp_path):
    data_dir = inputs(
        entity=[("b", "Pell"), ("a", "Pell"), ("c", "Name only")],
        page_link=[("c", "a", "Pell"), ("c", "b", "Pell"), ("c", "NIL0000", "NIL0000")],
    )
    older_ts = datetime(2020, 1, 1, 23, 59, tzinfo=UTC)
    newer_ts = datetime(2024, 1, 2, tzinfo=UTC)
    batches = [
        [
            ("M1", "S1", "DOC_x.sgm", "Pell", newer_ts),
            ("M2", "S1", "x", "Name only", newer_ts),
        ],
        [("M3", "S1", "x", "NIL0000", newer_ts)],
        [],
        [
            (" M1", "S1", "x", "Pell ", newer_ts),
            ("M4", "S1", "x", "Pell", newer_ts),
            ("M5", None, "y", "Pell", newer_ts),
        ],
        [
            ("M6", "S1", "y", "Pell", older_ts),
            ("M7", "S1", "z", "Pell", newer_ts),
            ("M8", "S1", "y", "Pell", None),
        ],
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        counts = run_incrementally(
            streams.stream_daily_entity_counts,
            spark,
            data_dir,
            tmp_path,
            "mention",
            batches,
        )
    assert collect_sorted_rows(counts) == [
        (older_ts.date(), "a", 1, 1),
        (newer_ts.date(), "a", 3, 2),
    ]


def test_streamed_queries_are_answered_exactly_once(spark, tangled_dir, tmp_path):
    linking.link_marginals(spark, tangled_dir, tmp_path / "links")
    batches = split_into_batches(TABLES["eval_query"])
    job_kwargs = {"marginals_dir": tmp_path / "links"}
    answers = run_incrementally(
        streams.stream_answer_queries,
        spark,
        tangled_dir,
        tmp_path,
        "eval_query",
        batches,
        **job_kwargs,
    )
    assert_same_rows(
        answers,
        run_duckdb_query(statement("query_winners"), tangled_dir).select(
            answers.columns
        ),
    )


def test_final_leaderboard_matches_micro_accuracy(spark, tangled_dir, tmp_path):
    lines = TABLES["submission_line"]
    leaderboard = run_incrementally(
        streams.stream_score_submissions,
        spark,
        tangled_dir,
        tmp_path,
        "submission_line",
        split_into_batches(lines),
    )
    expected_sql = """
        SELECT run_name, accuracy FROM score_submissions WHERE average = 'micro' AND scope = 'ALL'
        UNION ALL SELECT 'broken', NULL
    """
    assert_same_rows(
        leaderboard.select("run_name", "accuracy"),
        run_duckdb_query(prepend_ctes(expected_sql), tangled_dir),
    )
    malformed = run_duckdb_query(
        prepend_ctes("SELECT * FROM malformed_lines WHERE file_kind = 'run'"),
        tangled_dir,
    )
    assert collect_sorted_rows(leaderboard.groupBy().sum("n_lines", "n_malformed")) == [
        (len(lines), len(malformed))
    ]


def test_file_with_old_modification_time_is_ingested(spark, tangled_dir, tmp_path):
    run_incrementally(
        streams.stream_score_submissions,
        spark,
        tangled_dir,
        tmp_path,
        "submission_line",
        [[(1, "run", "EL1 E1")]],
    )
    write_rows(
        tmp_path / "incoming" / "old.parquet", "submission_line", [(2, "run", "EL2 E1")]
    )
    os.utime(tmp_path / "incoming" / "old.parquet", (1e9, 1e9))
    leaderboard = streams.stream_score_submissions(
        spark, tangled_dir, f"{tmp_path}/incoming", f"{tmp_path}/output"
    )
    assert leaderboard.first().n_lines == 2


@pytest.mark.parametrize(
    "kind", [MentionLinkStream, ContextLinkStream, DailyEntityCountStream]
)
def test_stream_auto_compacts_history_and_still_handles_late_rows(
    spark, tangled_dir, tmp_path, kind
):
    def process_batches(name, batches):
        stream = kind(
            Dataset(spark, tangled_dir), "", TableStore(spark, tmp_path / name)
        )
        for batch_id, rows in enumerate(batches):
            stream.apply_batch(
                create_local_df(spark, rows, INPUT_SCHEMAS["mention"]).coalesce(1),
                batch_id,
            )
        return stream.result()

    batches = split_into_batches(TABLES["mention"], count=5)
    incremental_df = process_batches(
        "gradual", [*batches[:-1], batches[-1] + batches[0]]
    )
    assert any("/from=0-to=3/" in path for path in incremental_df.inputFiles())
    assert_same_rows(incremental_df, process_batches("at once", [TABLES["mention"]]))


@pytest.mark.parametrize(
    "kind", [MentionLinkStream, ContextLinkStream, DailyEntityCountStream]
)
def test_stream_recovers_from_crash_before_or_after_batch_write(
    spark, tangled_dir, tmp_path, kind
):
    def create_stream(name):
        return kind(
            Dataset(spark, tangled_dir),
            f"{tmp_path}/incoming",
            TableStore(spark, tmp_path / name),
        )

    def simulate_crash(after_writing):
        failing_stream = create_stream("crashing")
        original_write = failing_stream.output.write

        def write_and_fail(rows, batch):
            if after_writing:
                original_write(rows, batch)
            raise OSError("the machine is gone")

        failing_stream.output.write = write_and_fail
        with pytest.raises(StreamingQueryException, match="the machine is gone"):
            failing_stream.catch_up()

    for batch_id, rows in enumerate(split_into_batches(TABLES["mention"], count=2)):
        write_rows(tmp_path / "incoming" / f"{batch_id}.parquet", "mention", rows)
        simulate_crash(after_writing=batch_id == 0)
    for name in ("crashing", "at once"):
        create_stream(name).catch_up()
    assert create_stream("at once").result().count() > 0
    assert_same_rows(
        create_stream("crashing").result(), create_stream("at once").result()
    )


def test_knowledge_base_update_matches_full_recompute(
    spark, tangled_dir, inputs, tmp_path
):
    redirects = [(eid, name) for eid, name in TABLES["entity"][::2]] + [
        ("/e/absent", "Pell")
    ]
    withdrawn = ["/e/3", "/e/4", "/e/7", "/e/12", "/e/20", "NIL0000"]
    TableStore(spark, tmp_path / "update").save_all(
        {
            "redirects": create_local_df(
                spark, redirects, "entity_id string, title string"
            ),
            "withdrawn": create_local_df(spark, zip(withdrawn), "entity_id string"),
        }
    )
    updated_tables = TABLES | {
        "entity": [
            (eid, name)
            for eid, name in TABLES["entity"]
            if (eid or "").strip() not in withdrawn
        ],
        "entity_feature": TABLES["entity_feature"]
        + [(eid, "wikiredirect", title) for eid, title in redirects],
    }
    before, after = (
        run_duckdb_query(statement("link_all_mentions"), folder)
        for folder in (tangled_dir, inputs(**updated_tables))
    )
    row_pairs = zip(
        collect_sorted_rows(before), collect_sorted_rows(after), strict=True
    )
    changes = [
        (old[0], old[1], new[1], old[2], new[2])
        for old, new in row_pairs
        if old[:3] != new[:3]
    ]
    assert changes

    for expected in (changes, []):
        report = maintenance.relink_after_kb_update(
            spark, tangled_dir, tmp_path / "kb", tmp_path / "update"
        )
        assert collect_sorted_rows(report) == expected
        assert_same_rows(
            AnnotatedCorpus(
                Dataset(spark), TableStore(spark, tmp_path / "kb")
            ).annotations.read(),
            after,
        )


def test_incremental_jobs_reject_context_dependent_rules(spark):
    with pytest.raises(InputError, match="cannot apply the rules .*'context'"):
        LinkTable(Dataset(spark), TableStore(spark), REFINED_RULES)
