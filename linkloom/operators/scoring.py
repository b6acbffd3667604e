"""Evaluate predictions against the answer key and compute accuracy metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    lit,
    min_by,
    sort_array,
    try_divide,
    when,
)

from linkloom.functions.identifiers import NIL_ANSWER
from linkloom.operators.answer_files import AnswerKey
from linkloom.operators.frames import explode_rows, total
from linkloom.operators.skew import skew_join
from linkloom.sources.scratch import materialize


def evaluate_predictions(predictions: DataFrame, answer_key: AnswerKey) -> DataFrame:
    """Add `correct`, `is_nil` and `canonical` to predictions with `query_id` and `answer` columns.

    Predictions for queries missing from the answer key are marked incorrect and non-NIL, with an empty canonical id.
    """
    joined = skew_join(
        answer_key.mark_accepted(predictions), answer_key.queries, "query_id", "left"
    )
    evaluated = joined.fillna({"is_nil": False, "canonical": ""})
    return evaluated.select(*predictions.columns, "correct", "is_nil", "canonical")


def compute_entity_accuracy(
    evaluated: DataFrame, per: Sequence[str] = ("run_name",)
) -> DataFrame:
    """Return (*per, canonical, n, n_correct, accuracy) for each ground-truth entity."""
    counts = evaluated.groupBy(*per, "canonical").agg(
        F.count("*").alias("n"), count_if("correct").alias("n_correct")
    )
    return counts.withColumn("accuracy", col("n_correct") / col("n"))


def build_accuracy_report(
    evaluated: DataFrame, answer_key: AnswerKey, per: Sequence[str] = ()
) -> DataFrame:
    """Return micro and macro accuracy for ALL, KB and NIL queries as (*per, average, scope, n, accuracy).

    Micro averages weight predictions equally; macro averages weight ground-truth entities equally. Micro ALL
    divides by the number of well-formed answer key lines, so unanswered queries count as incorrect. All other
    metrics cover only the submitted predictions. KB and NIL rows with no predictions are omitted.
    """
    entity_counts = evaluated.groupBy(*per, "canonical").agg(
        F.count("*").alias("n"),
        count_if("correct").alias("right"),
        count_if("is_nil").alias("n_nil"),
        count_if(col("is_nil") & col("correct")).alias("right_nil"),
    )
    n, n_correct, n_nil, n_correct_nil = (
        col(name) for name in ("n", "right", "n_nil", "right_nil")
    )
    is_nil_group = col("canonical").rlike(f"(?i){NIL_ANSWER}")

    def build_metric(average: str, scope: str, count: Column, score: Column) -> dict:
        return dict(
            average=average, scope=scope, n=count, credit=total(score).cast("double")
        )

    metrics = [
        build_metric("micro", "ALL", total(n), n_correct),
        build_metric("micro", "KB", total(n - n_nil), n_correct - n_correct_nil),
        build_metric("micro", "NIL", total(n_nil), n_correct_nil),
        build_metric("macro", "ALL", F.count("*"), n_correct / n),
        build_metric(
            "macro", "KB", count_if(~is_nil_group), when(~is_nil_group, n_correct / n)
        ),
        build_metric(
            "macro", "NIL", count_if(is_nil_group), when(is_nil_group, n_correct / n)
        ),
    ]
    is_overall = col("scope") == "ALL"
    n_key_lines = answer_key.well_formed.select(F.count("*")).scalar()
    return (
        entity_counts.groupBy(*per)
        .agg(explode_rows(metrics))
        .where(is_overall | (n > 0))
        .withColumn(
            "n",
            when(is_overall & (col("average") == "micro"), n_key_lines).otherwise(n),
        )
        .select(
            *per, "average", "scope", "n", try_divide("credit", "n").alias("accuracy")
        )
    )


def compare_runs(predictions: DataFrame, answer_key: AnswerKey) -> DataFrame:
    """Return McNemar's test for each pair of runs: (run_a, run_b, both_right, only_a, only_b, both_wrong, chi_square).

    Each run is scored on its first line for each query in the answer key. Queries are pre-aggregated by the set of
    runs that answer them correctly, so pairs are generated per distinct set rather than per query. Each set has
    at most one entry per run, regardless of run size.
    """
    by_run_and_query = answer_key.mark_accepted(predictions).groupBy(
        "run_name", "query_id"
    )
    correct_predictions = by_run_and_query.agg(
        min_by("correct", "line_no").alias("correct")
    ).where("correct")
    run_set = sort_array(collect_set("run_name")).alias("runs")
    outcomes = (
        correct_predictions.groupBy("query_id").agg(run_set).groupBy("runs").count()
    )
    # Add a zero-count row containing all runs so that every pair appears in the output.
    outcomes = materialize(outcomes.union(predictions.select(run_set, lit(0))))

    exploded_runs = outcomes.withColumn("run_a", explode("runs"))
    pairs = exploded_runs.withColumn("run_b", explode("runs")).where("run_a < run_b")
    contingency = pairs.groupBy("run_a", "run_b").agg(
        F.sum("count").alias("both_right")
    )
    correct_per_run = exploded_runs.groupBy("run_a").agg(F.sum("count"))
    for side in "ab":
        contingency = contingency.join(
            correct_per_run.toDF(f"run_{side}", "right"), f"run_{side}"
        )
        contingency = contingency.withColumn(
            f"only_{side}", col("right") - col("both_right")
        ).drop("right")
    n_discordant = col("only_a") + col("only_b")
    return contingency.select(
        "run_a",
        "run_b",
        "both_right",
        "only_a",
        "only_b",
        (
            answer_key.queries.select(F.count("*")).scalar()
            - col("both_right")
            - n_discordant
        ).alias("both_wrong"),
        try_divide(F.pow(col("only_a") - col("only_b"), 2), n_discordant).alias(
            "chi_square"
        ),
    )
