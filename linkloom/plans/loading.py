"""Jobs that ingest raw text files into input tables. Their output directory is the other jobs' input directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.concurrency import run_concurrently
from linkloom.errors import step
from linkloom.operators.constraints import (
    enforce_constraints,
    profile_text_columns,
    unique,
)
from linkloom.sources.schemas import INPUT_SCHEMAS
from linkloom.sources.scratch import short_lived_tables
from linkloom.sources.store import TableStore
from linkloom.sources.text_files import read_csv, read_numbered_lines, read_tsv

DUMPED_TABLES = (
    "mention",
    "asquery",
    "mention_feature_type",
    "entity",
    "entity_feature",
    "page_link",
    "search_result",
    "word_list",
)


def load_raw_dumps(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = DUMPED_TABLES,
) -> DataFrame:
    """Load the TSV files in `<dump_dir>/<table>/` into tables, and profile their text columns.

    A missing directory or a malformed record fails that table's step, in which case no table is overwritten.
    """

    def read_dump(name: str) -> DataFrame:
        with step(f"open the dump of {name}"):
            return read_tsv(spark, f"{dump_dir}/{name}", INPUT_SCHEMAS[name])

    dumps = run_concurrently(spark, *(partial(read_dump, name) for name in tables))
    store = TableStore(spark, output_dir)
    with store.draft() as staging:
        staging.save_all(dict(zip(tables, dumps, strict=True)))
    return profile_text_columns({name: store.load(name) for name in tables})


@short_lived_tables()
def load_id_map(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV mapping of external ids to entity ids into the `id_map` table."""
    with step("open the delivery of id_map"):
        id_map = read_csv(spark, path, INPUT_SCHEMAS["id_map"])
    return TableStore(spark, output_dir).save("id_map", id_map)


def load_queries(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load the evaluation queries from TSV into the `eval_query` table, failing on duplicate query ids."""
    with step("check the delivery of eval_query"):
        queries = read_tsv(spark, path, INPUT_SCHEMAS["eval_query"])
        enforce_constraints({"eval_query": queries}, [unique("eval_query", "query_id")])
    return TableStore(spark, output_dir).save("eval_query", queries)


@short_lived_tables()
def load_answer_key(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ground-truth file into the `answer_key` table, with line numbers to preserve its order."""
    with step("open the delivery of answer_key"):
        lines = read_numbered_lines(spark, path).drop("file")
    return TableStore(spark, output_dir).save("answer_key", lines)


@short_lived_tables()
def load_submissions(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory with one answer file per run into `submission_line`, using file names as run names."""
    # File paths are URLs, so escape plus signs to keep them from being decoded as spaces.
    run_name = expr(
        "url_decode(replace(substring_index(file, '/', -1), '+', '%2B')) AS run_name"
    )
    lines = read_numbered_lines(spark, path).select("line_no", run_name, "line_text")
    return TableStore(spark, output_dir).save("submission_line", lines)
