"""Tests for text file I/O, the table store, and batch append and upsert tables."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from linkloom import Dataset
from linkloom.errors import InputError, StepError
from linkloom.operators.frames import create_local_df
from linkloom.plans import linking, loading, scoring
from linkloom.sources.batches import AppendTable, UpsertTable
from linkloom.sources.filesystem import matching
from linkloom.sources.schemas import INPUT_SCHEMAS
from linkloom.sources.scratch import (
    materialize,
    materialize_all,
    get_checkpoint_dir,
    short_lived_tables,
)
from linkloom.sources.store import TableStore
from linkloom.sources.text_files import (
    read_csv,
    read_numbered_lines,
    read_tsv,
    write_csv,
    write_tsv,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings

# Synthetic values that text formats often corrupt.
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded ",
        '"',
        '""',
        '"quoted" start',
        "a,b",
        "#comment",
        "null",
        "\\",
        "\\N",
        "\\n",
        "\\\\n",
    ),
    *(
        "a\tb",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "ends\r",
        "\x00",
        "\ufeffa",
        "É😀\u00a0\u2028",
        "x" * 70_000,
    ),
]
PAIR_SCHEMA = "a string, b string"
FORMATS = pytest.mark.parametrize(
    ("write", "read"),
    [(write_tsv, read_tsv), (write_csv, read_csv)],
    ids=["tsv", "csv"],
)


@FORMATS
def test_text_formats_round_trip_edge_cases(spark, tmp_path, write, read):
    df = create_local_df(
        spark,
        [(a, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS[:-1]] * 2,
        PAIR_SCHEMA,
    )
    write(df, f"{tmp_path}/out")
    assert_same_rows(read(spark, f"{tmp_path}/out", df.schema), df)


@FORMATS
@hypothesis_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text('\\ntN",\t\r\n #é', max_size=5)] * 2),
        min_size=40,
        max_size=100,
    )
)
def test_text_formats_round_trip_random_rows(
    spark, tmp_path_factory, write, read, values
):
    df = create_local_df(spark, values, PAIR_SCHEMA)
    path = f"{tmp_path_factory.mktemp('text')}/out"
    write(df, path)
    assert_same_rows(read(spark, path, df.schema), df)


def test_raw_dumps_load_into_readable_dataset(spark, tangled_dir, tmp_path):
    source = Dataset(spark, tangled_dir)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        for name in loading.DUMPED_TABLES:
            write_tsv(source[name].repartition(3), f"{tmp_path}/dumps/{name}")
    for _ in range(2):
        profile_df = loading.load_raw_dumps(
            spark, f"{tmp_path}/dumps", f"{tmp_path}/tables"
        )
    for name in loading.DUMPED_TABLES:
        assert_same_rows(Dataset(spark, f"{tmp_path}/tables")[name], source[name])
    names = [name for _, name in collect_sorted_rows(source["entity"])]
    n_chars = sum(len(name or "") for name in names)
    expected = (
        "entity",
        "word2",
        len(names),
        names.count(None),
        names.count(""),
        n_chars,
    )
    assert expected in collect_sorted_rows(profile_df)


def test_load_error_includes_table_name(spark, tmp_path):
    (tmp_path / "entity").mkdir()
    (tmp_path / "entity" / "part").write_text("/e/1\tAnn\n/e/2\n")
    with pytest.raises(StepError, match="open the dump of asquery"):
        loading.load_raw_dumps(spark, str(tmp_path), tables=["entity", "asquery"])
    with pytest.raises(StepError, match="(?s)write entity.*expected 2 fields"):
        loading.load_raw_dumps(spark, str(tmp_path), tables=["entity"])


@pytest.mark.parametrize(
    ("load", "content", "complaint"),
    [
        (loading.load_id_map, "E1,a\nE2\n", "expected 2 fields"),
        (loading.load_id_map, "E1,a,b\n", "expected 2 fields"),
        (loading.load_id_map, 'E1,"a"b\n', "expected 2 fields"),
        (loading.load_id_map, 'E1,"a\nE2,b\n', "a quote is not closed"),
        (loading.load_id_map, "E1,\n", "null entity_id"),
        (loading.load_queries, "EL1\td\n", "expected 3 fields"),
        (loading.load_queries, "EL1\td\t\\N\n", "null query_text"),
        (
            loading.load_queries,
            "EL1\td\ta\nEL1\td\tb\n",
            "query_id breaks its unique check 1",
        ),
    ],
)
def test_invalid_records_fail_load_and_preserve_existing_table(
    spark, tmp_path, load, content, complaint
):
    (tmp_path / "good").write_text("E0\tx\t,y\n")
    (tmp_path / "bad").write_text(content)
    valid_df = load(spark, f"{tmp_path}/good", f"{tmp_path}/tables")
    with pytest.raises(StepError, match=complaint):
        load(spark, f"{tmp_path}/bad", f"{tmp_path}/tables")
    assert len(valid_df.collect()) == 1


@FORMATS
def test_leading_bom_character_in_first_value_is_preserved(
    spark, tmp_path, write, read
):
    df = create_local_df(spark, [("\ufeffa", "\ufeff")], PAIR_SCHEMA)
    write(df, f"{tmp_path}/out")
    assert_same_rows(read(spark, f"{tmp_path}/out", df.schema), df)


def test_crlf_terminates_record_unless_quoted(spark, tmp_path):
    (tmp_path / "file").write_bytes(
        '\ufeffE1,a\r\nE2,"b\r\nc"\r\n"E3\r",d\r\n'.encode()
    )
    assert collect_sorted_rows(loading.load_id_map(spark, f"{tmp_path}/file")) == [
        ("E1", "a"),
        ("E2", "b\r\nc"),
        ("E3\r", "d"),
    ]


@pytest.mark.parametrize(
    "values",
    [["plain", 'a "quote"'], ["plain", '"\n' * 3, "x,y\n" * 700]],
    ids=["lines", "records"],
)
def test_single_csv_file_is_read_into_multiple_partitions(spark, tmp_path, values):
    df = create_local_df(
        spark,
        [
            (str(n), values[min(n % 200, len(values)) - 1 if n % 200 < 4 else 0])
            for n in range(3000)
        ],
        PAIR_SCHEMA,
    )
    write_csv(df.coalesce(1), f"{tmp_path}/out")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loaded_df = read_csv(spark, f"{tmp_path}/out", df.schema)
        assert loaded_df.rdd.getNumPartitions() > 8
        assert_same_rows(loaded_df, df)


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines = [f"line {n % 7}\r" if n % 5 else "" for n in range(3000)]
    (tmp_path / "file").write_bytes("\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert collect_sorted_rows(
            read_numbered_lines(spark, f"{tmp_path}/file").drop("file")
        ) == list(enumerate(lines, 1))


def test_scores_answers_directly_from_text_files(spark, tmp_path):
    (tmp_path / "runs").mkdir()
    (tmp_path / "key").write_text("EL1 E1\nEL2 NIL\n")
    (tmp_path / "runs" / "half right").write_text("EL1\tE1\nEL2\tE1\n")
    (tmp_path / "runs" / "all+right").write_text("EL1\tE1\r\nEL2\tNIL\r\n")
    report_df = scoring.score_answer_files(spark, f"{tmp_path}/key", f"{tmp_path}/runs")
    report_df = report_df.where("average = 'micro' AND scope = 'ALL'")
    assert collect_sorted_rows(report_df.select("run_name", "accuracy")) == [
        ("all+right", 1.0),
        ("half right", 0.5),
    ]


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_reads_non_parquet_inputs(spark, tangled_dir, tmp_path, file_format):
    source = Dataset(spark, tangled_dir)
    TableStore(spark, tmp_path, file_format).save("entity", source["entity"])
    assert_same_rows(
        Dataset(spark, tmp_path, file_format=file_format).entities, source.entities
    )


def test_inputs_are_validated_against_schema(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    with pytest.raises(InputError, match="table 'entity' is missing"):
        dataset.verify("entity")
    TableStore(spark, tmp_path).save("entity", spark.sql("SELECT 1 AS eid1"))
    with pytest.raises(InputError, match="lacks eid1:string, word2:string"):
        dataset.verify("entity")


def test_only_job_output_is_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    (tmp_path / "table.parquet").write_text("mine")
    with pytest.raises(InputError, match="is not the output of a job"):
        write_tsv(spark.range(1), str(tmp_path))
    with pytest.raises(StepError, match="is not the output of a job"):
        TableStore(spark, tmp_path).save("table", spark.range(1))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine", "mine"]


@pytest.mark.parametrize("foreign", ["notes.txt", "rule=a/notes.txt", ".git"])
def test_unexpected_file_among_many_part_files_blocks_overwrite(
    spark, tmp_path, foreign
):
    table_dir = tmp_path / "table.parquet"
    (table_dir / "rule=a").mkdir(parents=True)
    for name in [*(f"part-{n}" for n in range(1000)), foreign]:
        (table_dir / name).touch()
    with pytest.raises(StepError, match=f"{foreign} is not the output of a job"):
        TableStore(spark, tmp_path).save("table", spark.range(1))
    assert (table_dir / foreign).exists()


def test_missing_column_fails_job_with_table_name(spark, inputs):
    data_dir = inputs(
        eval_query=[("EL1", "d", "Ann")], mention=[("M1", "S1", "d", "Ann")]
    )
    renamed = pq.read_table(f"{data_dir}/mention.parquet").rename_columns(
        {"word4": "phrase"}
    )
    pq.write_table(renamed, f"{data_dir}/mention.parquet")
    with pytest.raises(InputError, match="table 'mention' lacks word4"):
        linking.link_queries(spark, data_dir)


def test_upsert_table_returns_latest_committed_row_per_key(spark, tmp_path):
    table = UpsertTable(TableStore(spark, tmp_path), "table", PAIR_SCHEMA, ["a"])
    assert collect_sorted_rows(table.read()) == []
    for batch, rows in [
        (0, ["x0", "y0", "z0"]),
        (2, ["y2", "w2"]),
        (10, ["y?"]),
        (10, ["y9", "v9"]),
    ]:
        table.write(create_local_df(spark, rows, PAIR_SCHEMA), batch)
    create_local_df(spark, ["x!"], PAIR_SCHEMA).write.parquet(f"{table.path}/batch=11")

    latest_rows = [("v", "9"), ("w", "2"), ("x", "0"), ("y", "9"), ("z", "0")]
    assert (collect_sorted_rows(table.read()), table.next_batch()) == (latest_rows, 11)
    assert (
        collect_sorted_rows(table.read(keys=create_local_df(spark, "yyzq", "a string")))
        == latest_rows[-2:]
    )
    table.compact()
    assert collect_sorted_rows(table.read()) == latest_rows and all(
        "from=0-to=10" in path for path in table.read().inputFiles()
    )
    assert collect_sorted_rows(table.read(before=10)) == [
        ("w", "2"),
        ("x", "0"),
        ("y", "2"),
        ("z", "0"),
    ]
    table.write(create_local_df(spark, ["z1"], PAIR_SCHEMA), 11)
    assert collect_sorted_rows(table.read()) == [*latest_rows[:-1], ("z", "1")]


def test_late_key_lookup_cost_stays_bounded_as_history_grows(spark, tmp_path):
    table = AppendTable(TableStore(spark, tmp_path), "table", PAIR_SCHEMA)
    scan_costs = []
    for batch in range(20):
        late_keys = ["00-007", f"{max(batch - 1, 0):02}-150"]
        batch_df = create_local_df(
            spark,
            [
                (key, str(batch))
                for key in [*late_keys, *(f"{batch:02}-{n:03}" for n in range(200))]
            ],
            PAIR_SCHEMA,
        )
        stored_df = table.write(batch_df.coalesce(1), batch)
        if batch in (3, 7, 15, 19):
            matched_df = table.read(before=batch, keys=stored_df)
            assert_same_rows(
                matched_df, table.read(before=batch).where(col("a").isin(late_keys))
            )
            scanned_files = set(matched_df.inputFiles()) - set(stored_df.inputFiles())
            scan_costs.append(
                (len(scanned_files), spark.read.parquet(*scanned_files).count())
            )
    assert (
        all(n_files <= 6 and n_rows <= 5 * 202 for n_files, n_rows in scan_costs)
        and scan_costs[-1][0] <= scan_costs[1][0]
    )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "from=0-to=15",
        *(f"batch={n}" for n in range(16, 20)),
    }
    assert table.read().count() == 20 * 202


def test_batch_write_is_idempotent(spark, tmp_path):
    table = AppendTable(TableStore(spark, tmp_path), "table", INPUT_SCHEMAS["mention"])
    df = create_local_df(
        spark, [("M1", "S1", "d", None, datetime(2024, 1, 1, tzinfo=UTC))], table.schema
    )
    for batch in (0, 1, 1):
        table.write(df, batch)
    assert_same_rows(table.read(), df.union(df))


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_tables_deletes_only_tables_created_in_context(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_tables():
        scoped_dfs = materialize_all(outer_df, spark.range(2))
    dfs = [outer_df, *scoped_dfs, materialize(outer_df)]
    assert [bool(matching(spark, df.inputFiles()[0])) for df in dfs] == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
