"""Numeric features for queries and their candidate links. None are derived from the answer key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit, trim

from linkloom.concurrency import run_concurrently
from linkloom.dataset import Dataset
from linkloom.functions.identifiers import is_nil_entity
from linkloom.functions.text import capitals, normal_form, word_count
from linkloom.linker import Linker
from linkloom.operators.decisions import external_ids
from linkloom.operators.evidence import pack_bits, unpack_bits
from linkloom.operators.inference import marginals, summed_weight
from linkloom.operators.knowledge_base import anchor_frequencies
from linkloom.operators.sieve import bloom_filter, sparse_left_join
from linkloom.operators.skew import semi_join, skew_join
from linkloom.rules.model import RuleSet
from linkloom.sources.scratch import materialize

# Candidate strength features beyond the rule flags. Each is also compared with the query's best mapped candidate.
STRENGTH_FEATURES = (
    "score",
    "prior",
    "anchor_links",
    "anchor_share",
    "popularity",
    "named_in_document",
)

_CANDIDATE_STAT_COLUMNS = (
    *(f"best_{name}" for name in STRENGTH_FEATURES),
    "best_unmapped_prior",
    "n_candidates",
)
QUERY_FEATURES = (
    *_CANDIDATE_STAT_COLUMNS,
    "has_mention",
    "n_words",
    "n_chars",
    "n_capitals",
    "n_similar_names",
)


def link_feature_names(rules: RuleSet) -> list[str]:
    """Return the `link_features` columns that can be used as model inputs."""
    margin_cols = (f"{name}_margin" for name in STRENGTH_FEATURES)
    return [
        *rules.names,
        *STRENGTH_FEATURES,
        *_CANDIDATE_STAT_COLUMNS,
        *margin_cols,
        "is_nil",
        "is_mapped",
        "n_words",
    ]


def enrich_query_results(linker: Linker) -> DataFrame:
    """Materialize query results with `STRENGTH_FEATURES`, `is_nil`, `is_mapped` and `n_words`, without `mention_id`."""
    data, rules = linker.data, linker.rules
    queries = data["eval_query"].select(
        "query_id",
        trim("doc_id").alias("doc_id"),
        normal_form("query_text").alias("form"),
        word_count("query_text").alias("n_words"),
    )
    results, anchor_stats = run_concurrently(
        data.spark,
        linker.query_results,
        lambda: materialize(_anchor_shares(data, queries.select("form"))),
    )
    # Keep rows narrow: derive scores from the rule flags after the joins, and drop document ids and texts early.
    links = pack_bits(
        results.select("query_id", "entity_id", *rules.names), rules.names
    )
    links = materialize(
        skew_join(
            skew_join(links, _entity_attributes(data), "entity_id", "left"),
            queries,
            "query_id",
        )
    )
    name_scores = materialize(
        _document_name_scores(data, links.select("doc_id", "entity_id"))
    )
    links = sparse_left_join(links, name_scores, ["doc_id", "entity_id"]).drop("doc_id")
    links = marginals(
        unpack_bits(
            skew_join(links, anchor_stats, ["form", "entity_id"], "left"), rules.names
        ),
        rules,
    )
    links = links.withColumns(
        {"prior": summed_weight(rules.candidate_rules), "is_nil": is_nil_entity()}
    )
    return materialize(links.drop("form").fillna(0).fillna(False))


def link_features(enriched_results: DataFrame) -> DataFrame:
    """Add per-query candidate statistics and per-link margins to the output of `enrich_query_results`."""
    links_with_stats = skew_join(
        enriched_results, _aggregate_candidate_stats(enriched_results), "query_id"
    )
    return links_with_stats.selectExpr(
        "*", *(f"{name} - best_{name} AS {name}_margin" for name in STRENGTH_FEATURES)
    )


def query_features(enriched_results: DataFrame, data: Dataset) -> DataFrame:
    """Return (query_id, *QUERY_FEATURES) for every query, including those without a mention."""
    queries = data["eval_query"].select(
        "query_id",
        normal_form("query_text").alias("form"),
        word_count("query_text").alias("n_words"),
        length("query_text").alias("n_chars"),
        length(capitals("query_text")).alias("n_capitals"),
    )
    mapped_entities = semi_join(data.real_entities, data["id_map"].select("entity_id"))
    name_counts = mapped_entities.groupBy(normal_form("entity_name").alias("form")).agg(
        count("*").alias("n_similar_names")
    )
    candidate_stats = _aggregate_candidate_stats(enriched_results).withColumn(
        "has_mention", lit(1)
    )
    joined = skew_join(queries, name_counts, "form", "left").join(
        candidate_stats, "query_id", "left"
    )
    return joined.select("query_id", *QUERY_FEATURES).fillna(0)


def _aggregate_candidate_stats(enriched_results: DataFrame) -> DataFrame:
    max_exprs = (
        f"zeroifnull(max(if(is_mapped, {name}, NULL))) AS best_{name}"
        for name in STRENGTH_FEATURES
    )
    extra_exprs = (
        "max(if(is_mapped OR is_nil, 0, prior)) AS best_unmapped_prior",
        "count_if(NOT is_nil) AS n_candidates",
    )
    return enriched_results.groupBy("query_id").agg(
        *map(expr, (*max_exprs, *extra_exprs))
    )


def _anchor_shares(data: Dataset, normalized_texts: DataFrame) -> DataFrame:
    """Compute each entity's count and share of page links for the anchor texts in `normalized_texts`."""
    page_links = bloom_filter(
        data["page_link"].withColumn("form", normal_form("anchor")), normalized_texts
    )
    frequencies = anchor_frequencies(page_links.withColumn("anchor", col("form")))
    counts = frequencies.selectExpr(
        "anchor AS form", "entity_id", "frequency AS anchor_links"
    )
    counts_with_totals = skew_join(
        counts, counts.groupBy("form").agg(F.sum("anchor_links").alias("total")), "form"
    )
    return counts_with_totals.selectExpr(
        "form", "entity_id", "anchor_links", "anchor_links / total AS anchor_share"
    )


def _entity_attributes(data: Dataset) -> DataFrame:
    popularity = data.popularity.groupBy("entity_id").agg(
        expr("max(try_cast(popularity AS INT)) AS popularity")
    )
    mapped_entities = external_ids(data["id_map"]).selectExpr(
        "entity_id", "true AS is_mapped"
    )
    return popularity.join(mapped_entities, "entity_id", "full")


def _document_name_scores(data: Dataset, candidate_pairs: DataFrame) -> DataFrame:
    """Score matches of an entity's name or redirects in a document, down-weighting ambiguous aliases.

    Scores are only valid for the materialized (doc_id, entity_id) `candidate_pairs`. The few Bloom filter false
    positives match no link in the downstream join.
    """
    titles = data.redirects.select("entity_id", trim("title"))
    aliases = data.real_entities.union(titles).toDF("entity_id", "mention_text")
    candidate_aliases = materialize(
        bloom_filter(aliases, candidate_pairs.select("entity_id")).distinct()
    )
    doc_phrases = bloom_filter(
        data.phrases, data["eval_query"].selectExpr("trim(doc_id) AS doc_id")
    )
    doc_phrases = bloom_filter(
        doc_phrases.select("doc_id", "mention_text"),
        candidate_aliases.select("mention_text"),
    )
    matches = materialize(
        bloom_filter(
            skew_join(doc_phrases, candidate_aliases, "mention_text"), candidate_pairs
        ).distinct()
    )
    entity_counts = (
        bloom_filter(aliases, matches.select("mention_text"))
        .distinct()
        .groupBy("mention_text")
        .count()
    )
    grouped_matches = skew_join(matches, entity_counts, "mention_text").groupBy(
        "doc_id", "entity_id"
    )
    return grouped_matches.agg(
        F.round(F.sum(1 / col("count")), 6).alias("named_in_document")
    )
