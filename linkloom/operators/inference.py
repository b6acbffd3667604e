"""Compute scores and probabilities from evidence and rule weights. None of these operations shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from linkloom.functions.probability import (
    candidate_log_odds,
    logistic,
    refined_log_odds,
)
from linkloom.operators.evidence import rule_links
from linkloom.rules.model import Kind, Rule, RuleSet

# Scores that are equal to this many decimal places count as ties.
SCORE_DECIMALS = 9


def summed_weight(rules: Iterable[Rule]) -> Column:
    """Sum the weights of the matching rules using fixed-point arithmetic, so 0.1 + 0.2 ties with 0.3."""
    scale = 10**SCORE_DECIMALS
    terms = " + ".join(
        f"if(`{rule.name}`, {round(rule.weight * scale)}L, 0L)" for rule in rules
    )
    return expr(f"({terms or 0}) / {scale}D")


def log_odds(rules: RuleSet) -> Column:
    """Return a link's score: its refined log-odds, or its candidate log-odds if there are no refinement rules."""
    if not rules.refinement_rules:
        return summed_weight(rules)
    return refined_log_odds(*_weight_totals(rules))


def ranking_score(rules: RuleSet) -> Column:
    """Return the score used to rank links, with floating-point noise removed."""
    return (
        F.round(log_odds(rules), SCORE_DECIMALS)
        if rules.refinement_rules
        else log_odds(rules)
    )


def marginals(evidence: DataFrame, rules: RuleSet) -> DataFrame:
    """Add each link's `score` and `probability`.

    With refinement rules, these describe the refined link, and `round1_probability` is added for the
    candidate. Links are scored independently, so a mention's probabilities need not sum to 1.
    """
    if not rules.refinement_rules:
        return evidence.withColumn("score", log_odds(rules)).withColumn(
            "probability", logistic(col("score"))
        )
    # Intermediate columns avoid duplicating each subexpression everywhere it is used.
    totals = dict(
        zip(("_prior", "_support", "_penalty"), _weight_totals(rules), strict=True)
    )
    scored_df = evidence.withColumns(totals).withColumn(
        "_refined", refined_log_odds(*map(col, totals))
    )
    columns = {
        "score": F.round("_refined", SCORE_DECIMALS),
        "probability": logistic(col("_refined")),
        "round1_probability": logistic(candidate_log_odds(*map(col, totals))),
    }
    return scored_df.withColumns(columns).drop("_refined", *totals)


def build_factors(evidence: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(mention_id, entity_id, rule_name, factor_kind, weight) for each link and rule that holds for it."""
    rule_names = [rule.name for rule in rules]

    def lookup_by_rule(values: list) -> Column:
        return map_from_arrays(lit(rule_names), lit(values))[col("rule_name")]

    return rule_links(evidence, rule_names).withColumns(
        {
            "factor_kind": lookup_by_rule([rule.kind.value for rule in rules]),
            "weight": lookup_by_rule([float(rule.weight) for rule in rules]),
        }
    )


def _weight_totals(rules: RuleSet) -> list[Column]:
    return [
        summed_weight(rules.of_kind(kind))
        for kind in (Kind.CANDIDATE, Kind.SUPPORT, Kind.PENALTY)
    ]
