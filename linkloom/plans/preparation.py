"""Jobs that validate the raw tables and build the linker's base tables from them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from linkloom.concurrency import run_concurrently
from linkloom.dataset import Dataset
from linkloom.errors import InputError, step
from linkloom.operators import prepare
from linkloom.operators.constraints import (
    Check,
    count_violations,
    enforce_constraints,
    not_null,
    foreign_key,
    unique,
)
from linkloom.operators.decisions import match_queries_to_phrases
from linkloom.operators.frames import union_all
from linkloom.operators.numbering import number_rows
from linkloom.operators.skew import anti_join
from linkloom.sources.schemas import INPUT_SCHEMAS
from linkloom.sources.scratch import short_lived_tables
from linkloom.sources.store import TableStore

BASE_INPUTS = ("mention", "asquery", "entity", "entity_feature", "eval_query", "id_map")
BASE_TABLES = ("entities", "entity_types", "mentions", "id_map", "queries")

BASE_TABLE_CHECKS = (
    *(not_null("id_map", column) for column in INPUT_SCHEMAS["id_map"].names),
    *(not_null("queries", column) for column in INPUT_SCHEMAS["eval_query"].names),
    unique("queries", "query_id"),
    foreign_key("entity_types", "entity_id", "entities", "entity_id"),
)

RAW_TABLE_CHECKS = (
    *(not_null("entity", column) for column in prepare.ENTITY_REQUIRED_COLUMNS),
    *(not_null("mention", column) for column in prepare.MENTION_REQUIRED_COLUMNS),
    *(
        not_null(table, column)
        for table in ("id_map", "eval_query")
        for column in INPUT_SCHEMAS[table].names
    ),
    unique("entity", "eid1"),
    unique("mention", "mid1"),
    unique("eval_query", "query_id"),
    foreign_key("asquery", "mid1", "mention", "mid1"),
    foreign_key("mention_feature_type", "mid1", "mention", "mid1"),
    foreign_key("asquery", "qid2", "eval_query", "query_id"),
    foreign_key("entity_feature", "eid1", "entity", "eid1"),
    foreign_key("page_link", "target_eid", "entity", "eid1"),
    foreign_key("search_result", "eid2", "entity", "eid1"),
    foreign_key("id_map", "entity_id", "entity", "eid1"),
)


def check_constraints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checks: tuple[Check, ...] = RAW_TABLE_CHECKS,
) -> DataFrame:
    """Count not-null, unique and foreign key violations in the raw tables and save the counts as `violations`."""
    return TableStore(spark, output_dir).save(
        "violations", count_violations(Dataset(spark, data_dir), checks)
    )


def build_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the entities and add NIL. Rows missing an id or a name are saved as `rejected_entities`."""
    data = Dataset(spark, data_dir)
    TableStore(spark, output_dir).save(
        "rejected_entities", _get_rejected_entities(data)
    )
    return data.entities


def build_entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entity's fine types to its coarse types, keeping entities that are missing either."""
    data = Dataset(spark, data_dir)
    return prepare.build_entity_types(data["entity"], data["entity_feature"])


def build_mentions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the mentions and join them to their queries. Rows missing an id are saved as `rejected_mentions`."""
    data = Dataset(spark, data_dir)
    TableStore(spark, output_dir).save(
        "rejected_mentions", _get_rejected_mentions(data)
    )
    return data.mention_rows.drop("doc_time")


def locate_query_mentions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match queries to phrases. Save the matches as `asquery` and the remaining queries as `unmatched_queries`."""
    data = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    matches = match_queries_to_phrases(data["eval_query"], data.phrases)
    with store.draft() as staging:
        asquery = staging.save(
            "asquery",
            matches.selectExpr(
                "mid AS mid1", "query_id AS qid2", "search_text AS word3"
            ),
        )
        staging.save(
            "unmatched_queries",
            anti_join(data["eval_query"], asquery.selectExpr("qid2 AS query_id")),
        )
    return store.load("asquery").selectExpr(
        "qid2 AS query_id", "mid1 AS mid", "word3 AS search_text"
    )


def assign_mention_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive ids to the prepared mention rows."""
    mentions = Dataset(spark, data_dir).mention_rows.select(
        "mention_id", "doc_id", "sentence_id", "mention_text"
    )
    return number_rows(
        mentions, ["doc_id", "sentence_id", "mention_id", "mention_text"], "serial_id"
    )


def setup_linking_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the base tables and return each table's counts of written rows and rejected raw rows."""
    saved_tables = write_base_tables(
        Dataset(spark, data_dir), TableStore(spark, output_dir), strict
    )

    def count_rows(name: str) -> DataFrame:
        rejected = saved_tables.get(f"rejected_{name}")
        n_rejected = (
            lit(0).cast("long")
            if rejected is None
            else rejected.select(count("*")).scalar()
        )
        counts = saved_tables[name].select(
            lit(name).alias("table_name"), count("*").alias("n_rows")
        )
        return counts.withColumn("n_rejected", n_rejected)

    return union_all(map(count_rows, BASE_TABLES))


@short_lived_tables()
def write_base_tables(
    data: Dataset, store: TableStore, strict: bool = False
) -> dict[str, DataFrame]:
    """Write and validate `BASE_TABLES`, and save the rejected rows with their rejection reason.

    A failed check, or a rejected row in strict mode, fails the job before any table is overwritten.
    """
    with step("check the inputs"):
        data.require_apart_from(store)
        data.verify(*BASE_INPUTS)
    rejected = {
        "rejected_entities": _get_rejected_entities(data),
        "rejected_mentions": _get_rejected_mentions(data),
    }
    if strict:
        with step("check the required fields"):
            for df in rejected.values():
                if row := df.first():
                    raise InputError(f"{row.reason}: {row}")

    def write_constrained_tables(staging: TableStore) -> None:
        tables = {
            "entities": data.entities,
            "entity_types": prepare.build_entity_types(
                data["entity"], data["entity_feature"]
            ),
            "id_map": data["id_map"],
            "queries": data["eval_query"],
        }
        saved_tables = staging.save_all(tables)
        with step("verify the keys"):
            enforce_constraints(saved_tables, BASE_TABLE_CHECKS)

    def write_unconstrained_tables(staging: TableStore) -> None:
        staging.save_all(
            {
                "mentions": prepare.build_marked_mentions(
                    data["mention"], data["asquery"]
                ),
                **rejected,
            }
        )

    with store.draft() as staging:
        run_concurrently(
            data.spark,
            partial(write_constrained_tables, staging),
            partial(write_unconstrained_tables, staging),
        )
    return {name: store.load(name) for name in (*BASE_TABLES, *rejected)}


def _get_rejected_entities(data: Dataset) -> DataFrame:
    return prepare.get_rejected_rows(data["entity"], prepare.ENTITY_REQUIRED_COLUMNS)


def _get_rejected_mentions(data: Dataset) -> DataFrame:
    return prepare.get_rejected_rows(data["mention"], prepare.MENTION_REQUIRED_COLUMNS)
