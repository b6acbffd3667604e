"""Evaluate the linker against the answer key: labelling, calibration, per-rule metrics and error analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    nullifzero,
    struct,
    try_divide,
    when,
)

from linkloom.functions.identifiers import NIL_ANSWER, is_nil_entity, stable_fraction
from linkloom.functions.probability import logistic
from linkloom.operators.answer_files import AnswerKey
from linkloom.operators.decisions import external_ids
from linkloom.operators.evidence import matched_rule_names
from linkloom.operators.frames import explode_rows, create_local_df, total
from linkloom.operators.inference import SCORE_DECIMALS, log_odds, ranking_score
from linkloom.operators.prepare import COARSE_TYPES
from linkloom.operators.sieve import bloom_filter
from linkloom.operators.skew import skew_join, skew_left_join
from linkloom.rules.model import RuleSet
from linkloom.sources.scratch import materialize

LINK_COUNTS = ("n_links", "n_labelled", "n_correct")


def label_links(
    results: DataFrame, id_map: DataFrame, answer_key: AnswerKey
) -> DataFrame:
    """Filter results to the queries in the answer key and add an `is_correct` label.

    A NIL link is correct if the answer key accepts NIL. Any other link is correct if the answer key accepts
    the external id the linker would return for it, so links to unmapped entities are always incorrect.
    """
    judged = skew_join(
        results, answer_key.queries.select("query_id", "accepts_nil"), "query_id"
    )
    evaluated = answer_key.mark_accepted(
        skew_join(judged, external_ids(id_map), "entity_id", "left"), "external_id"
    )
    is_correct = when(is_nil_entity(), col("accepts_nil")).otherwise(col("correct"))
    return evaluated.select(*results.columns, is_correct.alias("is_correct"))


def true_entities(id_map: DataFrame, answer_key: AnswerKey) -> DataFrame:
    """Return (query_id, entity_id) pairs where the answer key accepts the linker's external id for the entity."""
    accepted = answer_key.accepted.withColumnRenamed("answer", "external_id")
    return skew_join(accepted, external_ids(id_map), "external_id").select(
        "query_id", "entity_id"
    )


def assign_holdout(
    labelled: DataFrame, fraction: float = 0.0, seed: int = 0
) -> DataFrame:
    """Flag a deterministic random sample of queries as `held_out`. Increasing `fraction` only adds queries."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the held-out fraction must lie between 0 and 1, not {fraction}"
        )
    return labelled.withColumn("held_out", stable_fraction("query_id", seed) < fraction)


def rule_patterns(
    evidence: DataFrame, labelled: DataFrame, rule_names: Sequence[str]
) -> DataFrame:
    """Compute `LINK_COUNTS` per observed rule combination. Links with the same combination share a probability."""
    links = evidence.selectExpr(
        *rule_names, "1 AS n_links", "0 AS n_labelled", "0 AS n_correct"
    )
    labels = labelled.selectExpr(*rule_names, "0", "1", "int(is_correct)")
    return (
        links.union(labels)
        .groupBy(*rule_names)
        .agg(*(F.sum(name).alias(name) for name in LINK_COUNTS))
    )


def calibration(
    patterns: DataFrame, models: Sequence[RuleSet], n_buckets: int = 10
) -> DataFrame:
    """Compare predicted and observed accuracy per model and probability bucket, including empty buckets.

    Returns (model_no, bucket_no, *LINK_COUNTS, mean_probability, accuracy); `model_no` is 1-based.
    """
    predictions = explode_rows(
        {"model_no": index, "probability": logistic(log_odds(rules))}
        for index, rules in enumerate(models, 1)
    )
    bucket = least(
        floor(F.round("probability", SCORE_DECIMALS) * n_buckets), lit(n_buckets - 1)
    )
    bucketed = patterns.select(predictions, *LINK_COUNTS).withColumn(
        "bucket_no", bucket.cast("int")
    )
    bucket_keys = [
        (index + 1, bucket_no)
        for index in range(len(models))
        for bucket_no in range(n_buckets)
    ]
    all_buckets = create_local_df(
        patterns.sparkSession, bucket_keys, "model_no int, bucket_no int"
    )
    return (
        bucketed.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("model_no", "bucket_no")
        .agg(
            *(total(name).alias(name) for name in LINK_COUNTS),
            try_divide(
                F.sum(col("probability") * col("n_links")), F.sum("n_links")
            ).alias("mean_probability"),
            try_divide(F.sum("n_correct"), F.sum("n_labelled")).alias("accuracy"),
        )
    )


def rule_precision(patterns: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """Return (rule_name, *LINK_COUNTS, link_precision, link_recall) per rule, including rules that never match."""
    rule_matches = patterns.select(
        explode(matched_rule_names(rule_names)).alias("rule_name"), *LINK_COUNTS
    )
    all_rules = create_local_df(
        patterns.sparkSession, zip(rule_names), "rule_name string"
    )
    grouped = rule_matches.unionByName(all_rules, allowMissingColumns=True).groupBy(
        "rule_name"
    )
    return grouped.agg(*(total(name).alias(name) for name in LINK_COUNTS)).withColumns(
        {
            "link_precision": try_divide("n_correct", "n_labelled"),
            "link_recall": try_divide(
                "n_correct", patterns.select(F.sum("n_correct")).scalar()
            ),
        }
    )


def source_recall(
    labelled: DataFrame,
    rule_names: Sequence[str],
    answer_key: AnswerKey,
    omitted_counts: DataFrame | None = None,
) -> DataFrame:
    """Return (rule_name, n_links, n_found, n_found_alone, recall) for each candidate source.

    `n_links` counts the source's labelled non-NIL links, `n_found` the queries where one of them is correct, and
    `n_found_alone` those found by no other source. Recall is over answer key queries with a knowledge base entity.
    `omitted_counts` holds counts of additional links, all incorrect, as returned by `Linker.abridged_results`.
    """
    links = labelled.where(~is_nil_entity()).selectExpr(
        "query_id", *rule_names, "1L AS n", "is_correct"
    )
    if omitted_counts is not None:
        judged = skew_join(
            omitted_counts, answer_key.queries.select("query_id"), "query_id"
        )
        links = links.union(
            judged.selectExpr("query_id", *rule_names, "n_links", "false")
        )
    links = links.withColumn("rule_name", explode(matched_rule_names(rule_names)))
    per_rule = links.groupBy("query_id", "rule_name").agg(
        expr("sum(n) AS n"), expr("any(is_correct) AS found")
    )
    # Each query has one row per rule here, so the window partitions are small.
    with_source_counts = per_rule.selectExpr(
        "*", "count_if(found) OVER (PARTITION BY query_id) AS finders"
    )
    all_rules = create_local_df(
        labelled.sparkSession, zip(rule_names), "rule_name string"
    )
    counts = (
        with_source_counts.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_name")
        .agg(
            total("n").alias("n_links"),
            expr("count_if(found) AS n_found"),
            expr("count_if(found AND finders = 1) AS n_found_alone"),
        )
    )
    return counts.withColumn(
        "recall",
        try_divide("n_found", answer_key.queries.select(count_if("in_kb")).scalar()),
    )


def nil_cluster_quality(
    clusters: DataFrame, query_mentions: DataFrame, answer_key: AnswerKey
) -> DataFrame:
    """Return one row with the B-cubed precision, recall and F1 (Bagga and Baldwin, 1998) of the NIL clusters.

    Evaluates queries whose first id in the answer key is a numbered NIL. A query whose mentions span several
    clusters is weighted equally across them. A query with no clustered mention is treated as a singleton and
    counted in `n_unclustered`. Both metrics are derived from the contingency table of clusters and true ids,
    which avoids pairwise comparisons.
    """
    nil_queries = answer_key.queries.where(
        col("canonical").rlike(rf"\A{NIL_ANSWER}[0-9]+\z")
    ).select("query_id", "canonical")
    nil_queries = materialize(nil_queries)
    nil_mentions = materialize(
        skew_join(query_mentions, nil_queries, "query_id", "left_semi")
    )
    query_clusters = skew_join(
        nil_mentions,
        bloom_filter(clusters, nil_mentions.select("mention_id")),
        "mention_id",
    )
    query_clusters = materialize(
        query_clusters.select("query_id", "cluster_id").distinct()
    )
    assignments = materialize(skew_left_join(nil_queries, query_clusters, "query_id"))
    weighted = skew_join(
        assignments,
        assignments.groupBy("query_id").agg((1 / count("*")).alias("share")),
        "query_id",
    )
    cluster_key = expr(
        "struct(cluster_id, if(cluster_id IS NULL, query_id, NULL)) AS cluster"
    )
    overlaps = materialize(
        weighted.groupBy(cluster_key, "canonical").agg(F.sum("share").alias("count"))
    )

    def compute_b_cubed(group_col: str) -> Column:
        group_scores = overlaps.groupBy(group_col).agg(
            expr("sum(pow(count, 2)) / sum(count) AS credit")
        )
        return try_divide(group_scores.select(F.sum("credit")).scalar(), "n_queries")

    counts = assignments.select(
        count_distinct("query_id").alias("n_queries"),
        count_if(isnull("cluster_id")).alias("n_unclustered"),
        count_distinct("cluster_id").alias("n_clusters"),
        count_distinct("canonical").alias("n_true_clusters"),
    )
    metrics = counts.withColumns(
        {
            "b3_precision": compute_b_cubed("cluster"),
            "b3_recall": compute_b_cubed("canonical"),
        }
    )
    return metrics.selectExpr(
        "*", "2 * b3_precision * b3_recall / (b3_precision + b3_recall) AS b3_f1"
    )


def compare_rule_sets(
    results: DataFrame,
    queries: DataFrame,
    id_map: DataFrame,
    answer_key: AnswerKey,
    variants: Mapping[str | int, RuleSet],
) -> DataFrame:
    """Evaluate each rule set on all queries, returning (variant, n_nil, n_changed, n_judged, n_correct, accuracy).

    `results` must contain the evidence for every rule used. `n_changed` is relative to the first variant.
    A single aggregation selects each query's best link for all variants, so extra variants add no shuffles.
    """
    nil = lit(NIL_ANSWER)
    mapped = skew_join(results, external_ids(id_map), "entity_id", "left")
    links = answer_key.mark_accepted(
        mapped.withColumn("answer", coalesce("external_id", nil))
    )

    best_link_aggs, report_rows = [], []
    for index, (variant, rules) in enumerate(variants.items()):
        is_candidate = expr(
            " OR ".join(f"`{rule.name}`" for rule in rules.candidate_rules)
        )
        link = struct(-ranking_score(rules), "entity_id", "answer", "correct")
        best_link_aggs.append(F.min(when(is_candidate, link)).alias(f"winner_{index}"))
        answer = coalesce(f"winner_{index}.answer", nil)
        report_rows.append(
            dict(
                variant=variant,
                n_nil=count_if(answer == nil),
                n_changed=count_if(answer != coalesce("winner_0.answer", nil)),
                n_judged=count("accepts_nil"),
                n_correct=count_if(coalesce(f"winner_{index}.correct", "accepts_nil")),
            )
        )
    answers = queries.join(
        links.groupBy("query_id").agg(*best_link_aggs), "query_id", "left"
    )
    report = answers.join(answer_key.queries, "query_id", "left").select(
        explode_rows(report_rows)
    )
    return report.withColumn("accuracy", try_divide("n_correct", "n_judged"))


def answer_changes(
    before: DataFrame, after: DataFrame, answer_key: AnswerKey
) -> DataFrame:
    """Return (query_id, before, after, effect) for each query whose answer differs between the two sets."""
    joined = before.selectExpr("query_id", "answer AS before").join(
        after.selectExpr("query_id", "answer AS after"), "query_id"
    )
    changed = joined.where("before != after").join(
        answer_key.queries, "query_id", "left"
    )
    evaluated = answer_key.mark_accepted(
        answer_key.mark_accepted(changed, "before", "was_right"), "after", "is_right"
    )
    was_correct = col("was_right")
    is_correct = col("is_right")
    effect = (
        when(isnull("accepts_nil"), "unjudged")
        .when(was_correct & is_correct, "both_right")
        .when(is_correct, "fixed")
        .when(was_correct, "broken")
        .otherwise("both_wrong")
    )
    return evaluated.select("query_id", "before", "after", effect.alias("effect"))


def error_causes(
    answers: DataFrame, labelled: DataFrame, answer_key: AnswerKey
) -> DataFrame:
    """Return (query_id, answer, cause) for each incorrect answer, attributed to the earliest stage that failed."""
    incorrect = answer_key.mark_accepted(
        answers.join(answer_key.queries, "query_id")
    ).where("NOT correct")
    best_true_scores = (
        labelled.where("is_correct")
        .groupBy("query_id")
        .agg(F.max("score").alias("true_score"))
    )
    cause = (
        when(isnull("entity_id"), "no_mention")
        .when(col("accepts_nil"), "false_link")
        .when(isnull("true_score"), "no_candidate")
        .when(is_nil_entity(), "lost_to_nil")
        .when(isnull("external_id"), "unmapped_winner")
        .when(col("true_score") == col("score"), "lost_tie")
        .otherwise("outranked")
    )
    return incorrect.join(best_true_scores, "query_id", "left").select(
        "query_id", "answer", cause.alias("cause")
    )


def quality_by_type(
    answers: DataFrame, query_types: DataFrame, answer_key: AnswerKey
) -> DataFrame:
    """Compute accuracy, plus precision, recall and F1 of non-NIL answers, per mention type and overall ('ALL').

    `query_types` has (query_id, mention_type). A query without exactly one coarse type counts as 'OTHER'.
    """
    type_names = [*COARSE_TYPES, "OTHER"]
    other_index = lit(len(type_names))
    type_index = coalesce(
        nullifzero(array_position(lit(type_names), col("mention_type"))), other_index
    )
    resolved_types = query_types.groupBy("query_id").agg(
        when(F.min(type_index) == F.max(type_index), F.min(type_index)).alias("no")
    )
    evaluated = answer_key.mark_accepted(
        answers.join(answer_key.queries, "query_id").join(
            resolved_types, "query_id", "left"
        )
    )
    query_type = element_at(lit(type_names), coalesce("no", other_index).cast("int"))
    exploded = evaluated.withColumn(
        "mention_type", explode(array(query_type, lit("ALL")))
    )
    overall_placeholder = create_local_df(
        answers.sparkSession, [("ALL",)], "mention_type string"
    )

    is_linked = col("answer") != NIL_ANSWER
    counts = (
        exploded.unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("mention_type")
        .agg(
            count("query_id").alias("n"),
            avg(col("correct").cast("int")).alias("accuracy"),
            count_if(is_linked).alias("n_linked"),
            count_if(is_linked & col("correct")).alias("n_hit"),
            count_if("in_kb").alias("n_in_kb"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_hit, n_linked) AS link_precision",
        "try_divide(n_hit, n_in_kb) AS link_recall",
        "try_divide(2 * n_hit, n_linked + n_in_kb) AS f1",
    )
