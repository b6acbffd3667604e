"""Jobs that list the links matched by the refinement rules across the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.dataset import Dataset, Scope
from linkloom.linker import Linker
from linkloom.operators import inference
from linkloom.operators.candidates import nil_links
from linkloom.operators.evidence import LINK, refine, rule_links
from linkloom.rules.catalog import PENALTY_RULES, REFINED_RULES
from linkloom.rules.model import RuleSet
from linkloom.sources.scratch import materialize


def consistent_type_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate links whose mention and entity share a coarse type."""
    return _get_rule_links("consistent_types", Dataset(spark, data_dir))


def popular_entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the links to top-popularity entities whose mention also has a less popular candidate."""
    return _get_rule_links("entity_popularity", Dataset(spark, data_dir))


def single_name_nil_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the NIL links of single-word person mentions, since a first or last name alone is weak evidence."""
    return _get_rule_links("dont_trust_single_name", Dataset(spark, data_dir))


def context_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the links whose entity's title qualifier is mentioned in another sentence of the document."""
    return _get_rule_links("context", Dataset(spark, data_dir))


def ambiguous_city_nil_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the NIL links of mentions whose query text matches both a state and a town."""
    return _get_rule_nil_links("city_town_ambiguous", Dataset(spark, data_dir))


def ambiguous_state_nil_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the NIL links of mentions whose query text is an ambiguous place name or code."""
    return _get_rule_nil_links("state_ambiguous", Dataset(spark, data_dir))


def excluded_type_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the links to social network users, events, family names, given names and films, per penalty rule."""
    evidence = Linker(Dataset(spark, data_dir)).refine_corpus(PENALTY_RULES)
    return rule_links(evidence, [rule.name for rule in PENALTY_RULES])


def refinement_factors(
    spark: SparkSession, data_dir: str, rules: RuleSet = REFINED_RULES
) -> DataFrame:
    """List the weighted refinement evidence for and against every candidate link."""
    return inference.build_factors(
        Linker(Dataset(spark, data_dir), rules).evidence(), rules.refinement_rules
    )


def _get_rule_links(rule_name: str, data: Dataset) -> DataFrame:
    return (
        Linker(data)
        .refine_corpus([REFINED_RULES[rule_name]])
        .where(rule_name)
        .select(*LINK)
    )


def _get_rule_nil_links(rule_name: str, data: Dataset) -> DataFrame:
    """Like `_get_rule_links`, for a rule that needs only the mention ids and their NIL links."""
    mention_ids = materialize(data.mention_ids)
    scope = Scope(data, mention_ids, lambda: nil_links(mention_ids).distinct())
    return refine([REFINED_RULES[rule_name]], scope).where(rule_name).select(*LINK)
