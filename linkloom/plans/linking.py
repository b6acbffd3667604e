"""Jobs that score candidate links and select the best ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkloom.concurrency import run_concurrently
from linkloom.dataset import Dataset
from linkloom.errors import step
from linkloom.linker import Linker
from linkloom.operators import decisions, inference
from linkloom.operators.evidence import LINK, rule_links
from linkloom.plans.knowledge_base import build_side_tables
from linkloom.rules.catalog import (
    DEFAULT_RULES,
    FUZZY_RULES,
    REFINED_RULES,
    SEARCH_FREE_RULES,
)
from linkloom.rules.model import RuleSet
from linkloom.session import temporary_settings
from linkloom.sources.database import Database
from linkloom.sources.schemas import INPUT_SCHEMAS
from linkloom.sources.scratch import materialize, materialize_all, short_lived_tables
from linkloom.sources.store import TableStore
from linkloom.sources.text_files import write_tsv

DATABASE_INPUTS = ("entity", "eval_query", "id_map")
ANSWER_EXPORT = "answers.tsv"


@short_lived_tables()
def link_queries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RuleSet = DEFAULT_RULES,
    setup_dir: str | None = None,
) -> DataFrame:
    """Answer each query with the external id of its best entity, or NIL, and write the `answers` table.

    `setup_dir` is the output directory of `setup_linking_tables`. If omitted, the raw tables are prepared first.
    """
    answers = Linker(_load_inputs(spark, data_dir, setup_dir), rules).answers()
    return TableStore(spark, output_dir).save(
        "answers", answers.select("query_id", "answer")
    )


@short_lived_tables()
def link_from_side_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    side_dir: str | None = None,
    rules: RuleSet = REFINED_RULES,
) -> DataFrame:
    """Answer each query before and after refinement using precomputed anchors and qualifiers, and write `answers`.

    `side_dir` contains the output of `build_side_tables`, which may have been curated since. These tables are not
    modified, and the page links are not needed. If `side_dir` is omitted, the side tables are built first.
    """
    store = TableStore(spark, output_dir)
    if not side_dir:
        build_side_tables(spark, data_dir, side_dir := store.path("side_tables"))
    linker = Linker(
        Dataset(spark, data_dir).with_side_tables(TableStore(spark, side_dir)), rules
    )
    refined = materialize(linker.query_results())
    unrefined = inference.marginals(refined, RuleSet(rules.name, rules.candidate_rules))
    before, after = (
        linker.answers(results).selectExpr("query_id", f"answer AS {name}")
        for name, results in {
            "round1_answer": unrefined,
            "round2_answer": refined,
        }.items()
    )
    return store.save("answers", before.join(after.distinct(), "query_id"))


def link_queries_refined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each query after refining its candidates with type, popularity, context and place ambiguity rules."""
    return link_queries_custom_rules(spark, data_dir, output_dir, REFINED_RULES)


def link_queries_fuzzy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each query with fuzzy name matches as additional evidence: case, typos, word overlap and abbreviations."""
    return link_queries(spark, data_dir, output_dir, FUZZY_RULES)


@short_lived_tables()
def link_queries_custom_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RuleSet = SEARCH_FREE_RULES,
) -> DataFrame:
    """Answer each query using the given rule set, write `answers` with entity ids, and export the submission."""
    store = TableStore(spark, output_dir)
    answers = Linker(Dataset(spark, data_dir), rules).answers()
    saved_answers = store.save(
        "answers", answers.select("query_id", "entity_id", "answer")
    )
    export_answers(saved_answers, store)
    return saved_answers


@short_lived_tables()
def link_marginals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RuleSet = DEFAULT_RULES,
    setup_dir: str | None = None,
) -> DataFrame:
    """Score every candidate link in the corpus, and write `candidates`, `rule_links` and `marginals`."""
    store = TableStore(spark, output_dir)
    with store.draft() as staging:
        write_marginals(
            write_evidence(
                Linker(_load_inputs(spark, data_dir, setup_dir), rules), staging
            ),
            rules,
            staging,
        )
    return store.load("marginals")


def joint_marginals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `link_marginals` with `REFINED_RULES`, and return each link's probability before and after refinement."""
    return link_marginals(spark, data_dir, output_dir, REFINED_RULES).select(
        *LINK, "round1_probability", "probability"
    )


@short_lived_tables()
def link_all_mentions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RuleSet = DEFAULT_RULES,
    setup_dir: str | None = None,
) -> DataFrame:
    """Select the best entity, or NIL, for every mention in the corpus, and write the `annotations` table."""
    annotations = Linker(_load_inputs(spark, data_dir, setup_dir), rules).best_links()
    return TableStore(spark, output_dir).save("annotations", annotations)


def query_results(
    spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return the scored candidate links for each query."""
    return (
        Linker(Dataset(spark, data_dir), rules)
        .query_results()
        .select("query_id", *LINK, "score", "probability")
    )


def best_probability(
    spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Return each query's top two probabilities, to identify ties and narrow margins."""
    return decisions.runner_up_stats(query_results(spark, data_dir, rules))


def explain_top_candidates(
    spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES, top: int = 3
) -> DataFrame:
    """Return each query's top candidate entities, with their names and matching rules."""
    data = Dataset(spark, data_dir)
    return decisions.top_candidates(
        Linker(data, rules).query_results(), data.entities, rules.names, top
    )


@short_lived_tables()
def write_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    marginals_dir: str | None = None,
) -> DataFrame:
    """Write the submission file from saved link probabilities, and return its lines.

    `marginals_dir` is the output directory of `link_marginals`. If omitted, the marginals are computed and saved first.
    """
    store = TableStore(spark, output_dir)
    linker = Linker(Dataset(spark, data_dir))
    if marginals_dir:
        marginals = TableStore(spark, marginals_dir).load("marginals")
    else:
        marginals = store.save(
            "marginals", linker.marginals().drop(*linker.rules.names)
        )
    answers = linker.answers(
        decisions.query_results_of_corpus(linker.query_mentions, marginals)
    )
    return spark.read.text(export_answers(answers, store)).toDF("line_text")


def link_queries_in_database(
    spark: SparkSession,
    data_dir: str,
    database: Database,
    answer_table: str = "answers",
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Answer the queries with `DATABASE_INPUTS` read from a database, and overwrite its `answer_table`."""
    with step("read the database"):
        # Snapshot each table once to avoid repeated database scans and give all steps the same rows.
        tables = [
            database.read(spark, name).select(INPUT_SCHEMAS[name].names)
            for name in DATABASE_INPUTS
        ]
        snapshots = materialize_all(*tables)
    data = Dataset(spark, data_dir, dict(zip(DATABASE_INPUTS, snapshots, strict=True)))
    answers = materialize(Linker(data, rules).answers().select("query_id", "answer"))
    with step("write the answers to the database"):
        database.write(answers, answer_table)
    return answers


def write_evidence(linker: Linker, store: TableStore) -> DataFrame:
    """Write `candidates` and `refined_candidates`, and return the table that has all the rule columns.

    If there are no refinement rules, `refined_candidates` is written empty to clear stale output from earlier runs.
    """
    candidates = store.save("candidates", linker.candidates())
    if linker.rules.refinement_rules:
        return store.save("refined_candidates", linker.evidence())
    store.save("refined_candidates", candidates.limit(0))
    return candidates


def write_marginals(
    evidence: DataFrame, rules: RuleSet, store: TableStore
) -> DataFrame:
    """Write `marginals` from saved evidence, and each rule's links to the `rule_links/rule_name=<rule>` partition."""
    # With fewer concurrent writers than rules, each task would sort and spill all its links to partition them by rule.
    with temporary_settings(
        store.spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(len(rules.names) + 1)},
    ):
        marginals, _ = run_concurrently(
            store.spark,
            partial(
                store.save,
                "marginals",
                inference.marginals(evidence, rules).drop(*rules.names),
            ),
            partial(
                store.save,
                "rule_links",
                rule_links(evidence, rules.names),
                ["rule_name"],
            ),
        )
    store.add_empty_partitions("rule_links", "rule_name", rules.names)
    return marginals


def export_answers(answers: DataFrame, store: TableStore) -> str:
    """Write the submission as a TSV file with one (query_id, answer) row per query, and return its path."""
    with step("export the answers"):
        write_tsv(answers.select("query_id", "answer"), store.path(ANSWER_EXPORT))
    return store.path(ANSWER_EXPORT)


def _load_inputs(spark: SparkSession, data_dir: str, setup_dir: str | None) -> Dataset:
    data = Dataset(spark, data_dir)
    return data.with_base_tables(TableStore(spark, setup_dir)) if setup_dir else data
