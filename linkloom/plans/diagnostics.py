"""Jobs that evaluate the linker against the answer key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.dataset import Dataset, Scope
from linkloom.linker import Linker
from linkloom.operators import decisions, diagnostics, inference
from linkloom.operators.answer_files import AnswerKey
from linkloom.operators.corpus import nil_clusters
from linkloom.operators.evidence import LINK, pack_bits, unpack_bits
from linkloom.operators.skew import skew_join
from linkloom.rules.catalog import DEFAULT_RULES, FUZZY_RULES, REFINED_RULES
from linkloom.rules.model import RuleSet
from linkloom.sources.scratch import materialize

NIL_WEIGHTS = tuple(step + 0.8 for step in range(10))


def label_links(
    spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Label the candidate links of each query in the answer key as correct or incorrect."""
    data = Dataset(spark, data_dir)
    return add_labels(
        Linker(data, rules).query_results().select("query_id", *LINK), data
    )


def holdout_split(
    spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 1
) -> DataFrame:
    """Hold out the labelled links of a reproducible random fraction of the queries as a test set."""
    return diagnostics.assign_holdout(label_links(spark, data_dir), fraction, seed)


def calibration_table(
    spark: SparkSession, data_dir: str, buckets: int = 10
) -> DataFrame:
    """Compare link probabilities with the observed fraction of correct links, without (1) and with (2) refinement."""
    patterns = _compute_rule_patterns(Linker(Dataset(spark, data_dir), REFINED_RULES))
    calibration = diagnostics.calibration(
        patterns, [DEFAULT_RULES, REFINED_RULES], buckets
    )
    return calibration.withColumnRenamed("model_no", "round_no")


def rule_precision(
    spark: SparkSession, data_dir: str, rules: RuleSet = REFINED_RULES
) -> DataFrame:
    """Compute each rule's match frequency and precision. For penalty rules, lower precision is better."""
    patterns = materialize(
        _compute_rule_patterns(Linker(Dataset(spark, data_dir), rules))
    )
    return diagnostics.rule_precision(patterns, rules.names)


def candidate_source_recall(
    spark: SparkSession, data_dir: str, rules: RuleSet = FUZZY_RULES
) -> DataFrame:
    """Compute each candidate source's recall, and count the queries whose true entity only that source finds."""
    data = Dataset(spark, data_dir)
    sources = [rule.name for rule in rules.candidate_rules if rule.find]
    answer_key = AnswerKey(data["answer_key"])
    results, omitted = Linker(data, rules).abridged_results(
        diagnostics.true_entities(data["id_map"], answer_key)
    )
    return diagnostics.source_recall(
        add_labels(results, data), sources, answer_key, omitted
    )


def nil_cluster_quality(
    spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Evaluate NIL mention clusters against the answer key's numbered NIL ids, before they become entities."""
    data = Dataset(spark, data_dir)
    clusters = nil_clusters(Linker(data, rules).annotated_rows())
    return diagnostics.nil_cluster_quality(
        clusters, _get_corpus_query_mentions(data), AnswerKey(data["answer_key"])
    )


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each candidate rule's contribution by answering all queries without it."""
    variants = {"none": DEFAULT_RULES} | {
        name: DEFAULT_RULES.without(name) for name in DEFAULT_RULES.names
    }
    return (
        _compare_rule_sets(Dataset(spark, data_dir), variants)
        .withColumnRenamed("variant", "dropped_rule")
        .drop("n_nil")
    )


def nil_weight_sweep(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = NIL_WEIGHTS
) -> DataFrame:
    """Sweep the NIL rule's weight to tune how often the linker predicts NIL."""
    variants = {
        step: DEFAULT_RULES.reweighted(everything_nil=weight)
        for step, weight in enumerate(weights)
    }
    weight_col = lit([float(weight) for weight in weights])[col("variant")].alias(
        "nil_weight"
    )
    report = _compare_rule_sets(Dataset(spark, data_dir), variants)
    return report.select(
        col("variant").alias("step_no"),
        weight_col,
        "n_nil",
        "n_judged",
        "n_correct",
        "accuracy",
    )


def refinement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the queries whose answer the refinement rules change, and whether each change is an improvement."""
    linker = Linker(Dataset(spark, data_dir), REFINED_RULES)
    refined = materialize(linker.query_results())
    before = linker.answers(inference.marginals(refined, DEFAULT_RULES))
    after = linker.answers(refined)
    changes = diagnostics.answer_changes(
        before, after, AnswerKey(linker.data["answer_key"])
    )
    return changes.withColumnsRenamed(
        {"before": "round1_answer", "after": "round2_answer"}
    )


def error_causes(
    spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Attribute each wrong answer to a pipeline stage: matching, candidate generation, ranking or id mapping."""
    data = Dataset(spark, data_dir)
    linker = Linker(data, rules)
    results = materialize(linker.query_results().drop(*rules.names))
    return diagnostics.error_causes(
        linker.answers(results),
        add_labels(results, data),
        AnswerKey(data["answer_key"]),
    )


def quality_by_mention_type(
    spark: SparkSession, data_dir: str, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Report the linker's accuracy, precision, recall and F1 for people, places and organizations."""
    data = Dataset(spark, data_dir)
    linker = Linker(data, rules)
    query_types = skew_join(
        linker.query_mentions,
        Scope(data, data.queried_mentions).mention_types,
        "mention_id",
    )
    return diagnostics.quality_by_type(
        linker.answers(), query_types, AnswerKey(data["answer_key"])
    )


def add_labels(results: DataFrame, data: Dataset) -> DataFrame:
    """Add ground-truth labels from the dataset's answer key to query results."""
    return diagnostics.label_links(
        results, data["id_map"], AnswerKey(data["answer_key"])
    )


def _get_corpus_query_mentions(data: Dataset) -> DataFrame:
    """Return the equivalent of `Linker.query_mentions` for jobs that already materialize all mentions."""
    return decisions.query_mentions(data["eval_query"], data.mentions)


def _compute_rule_patterns(linker: Linker) -> DataFrame:
    data, names = linker.data, linker.rules.names
    evidence = materialize(pack_bits(linker.evidence(), names))
    results = decisions.query_results_of_corpus(
        materialize(_get_corpus_query_mentions(data)), evidence
    )
    return diagnostics.rule_patterns(
        unpack_bits(evidence, names),
        unpack_bits(add_labels(results, data), names),
        names,
    )


def _compare_rule_sets(data: Dataset, variants: dict) -> DataFrame:
    results = Linker(data).query_results()
    answer_key = AnswerKey(data["answer_key"])
    return diagnostics.compare_rule_sets(
        results, data["eval_query"], data["id_map"], answer_key, variants
    )
