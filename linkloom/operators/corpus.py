"""Corpus-level mention reports. `annotated` is the output of `Linker.annotated_rows`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trim,
    xxhash64,
)

from linkloom.functions.dates import utc_month
from linkloom.functions.identifiers import clean_doc_id, is_nil_entity
from linkloom.functions.text import lowercase, tokenize
from linkloom.operators.components import assign_clusters, edges_from_shared_keys
from linkloom.operators.frames import drop_nulls
from linkloom.operators.prepare import deduplicate_mentions
from linkloom.operators.skew import semi_join, skew_left_join
from linkloom.sources.scratch import materialize

# 2 ** 14 registers give a standard error of 0.8%; small counts are exact and use little memory.
SKETCH_BITS = 14
PERCENTILE_ACCURACY = 10_000


def entity_profiles(annotated: DataFrame) -> DataFrame:
    """Return (entity_id, n_mids, n_docs, n_texts, top_text, first_seen, last_seen) for each linked entity."""
    linked = annotated.where(~is_nil_entity())
    mentions = materialize(
        linked.select("entity_id", "mid", "doc_id", "mention_text", "doc_time")
    )
    entity_stats = mentions.groupBy("entity_id").agg(
        count_distinct("mid").alias("n_mids"),
        count_distinct("doc_id").alias("n_docs"),
        F.min("doc_time").alias("first_seen"),
        F.max("doc_time").alias("last_seen"),
    )
    text_groups = drop_nulls(mentions, "mention_text").groupBy(
        "entity_id", "mention_text"
    )
    text_stats = (
        text_groups.agg(count_distinct("mid").alias("n"))
        .groupBy("entity_id")
        .agg(
            count("*").alias("n_texts"),
            expr("min_by(mention_text, struct(-n, mention_text)) AS top_text"),
        )
    )
    profiles = entity_stats.join(text_stats, "entity_id", "left").fillna({"n_texts": 0})
    return profiles.select(
        "entity_id",
        "n_mids",
        "n_docs",
        "n_texts",
        "top_text",
        "first_seen",
        "last_seen",
    )


def unlinked_names(annotated: DataFrame) -> DataFrame:
    """Return (mention_text, n_mentions, n_unlinked, n_without_candidate, n_docs) for each text with a NIL mention."""
    columns = (
        "mention_text",
        "mention_id",
        "is_plain",
        "doc_id",
        "n_candidates",
        is_nil_entity().alias("unlinked"),
    )
    mentions = materialize(drop_nulls(annotated, "mention_text").select(*columns))
    mention_counts = (
        deduplicate_mentions(mentions.drop("doc_id"))
        .groupBy("mention_text")
        .agg(
            count("*").alias("n_mentions"),
            count_if("unlinked").alias("n_unlinked"),
            count_if(col("n_candidates") == 0).alias("n_without_candidate"),
        )
    )
    doc_counts = (
        mentions.where("unlinked")
        .groupBy("mention_text")
        .agg(count_distinct("doc_id").alias("n_docs"))
    )
    return mention_counts.join(doc_counts, "mention_text")


def nil_clusters(annotated: DataFrame) -> DataFrame:
    """Cluster NIL mentions that likely refer to the same entity, returning (mention_id, cluster_id, cluster_size).

    Two mentions match if they have the same sequence of two or more tokens, or if one is a single token equal
    to the other's last token in the same document, e.g. 'Smith' and 'John Smith'. Matching is case-insensitive.
    """
    words = tokenize(lowercase("mention_text")).alias("words")
    unlinked = annotated.where(is_nil_entity())
    mentions = materialize(
        unlinked.select(col("mention_id").alias("node"), "is_plain", "doc_id", words)
    )
    full_name_keys = mentions.where("size(words) >= 2").selectExpr(
        "node", "array_join(words, ' ') AS key"
    )
    # Tokens never contain tabs, so these keys cannot collide with each other or with the full-name keys.
    suffix_keys = mentions.where("size(words) >= 1").withColumn(
        "key", concat_ws("\t", element_at("words", -1), "doc_id")
    )
    short_name_keys = semi_join(
        suffix_keys.select("node", "key"),
        suffix_keys.where("size(words) = 1").select("key"),
    )
    clusters = assign_clusters(
        deduplicate_mentions(mentions.select("node", "is_plain")),
        edges_from_shared_keys(full_name_keys.union(short_name_keys)),
    )
    return clusters.withColumnRenamed("node", "mention_id")


def candidate_count_quantiles(
    best_links: DataFrame,
    mention_types: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Summarize candidate counts as (mention_type, n_mentions, mean_size, max_size, p<percentile>...).

    A mention is counted once per type, or as 'UNTYPED' if it has none. Only the percentiles are approximate.
    """
    candidate_counts = materialize(best_links.select("mention_id", "n_candidates"))
    typed_counts = skew_left_join(
        candidate_counts, mention_types.distinct(), "mention_id"
    )
    quantiles = percentile_approx(
        "n_candidates", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return typed_counts.groupBy(
        coalesce("mention_type", lit("UNTYPED")).alias("mention_type")
    ).agg(
        count("*").alias("n_mentions"),
        avg("n_candidates").alias("mean_size"),
        F.max("n_candidates").alias("max_size"),
        *(quantiles[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)),
    )


def name_reach(raw_mentions: DataFrame) -> DataFrame:
    """Aggregate raw mentions into (mention_text, time_span, n_rows, n_docs) per UTC month and overall ('ALL').

    `n_docs` is a HyperLogLog estimate. The monthly sketches are merged, so the corpus is scanned once.
    """
    monthly = (
        drop_nulls(raw_mentions, "word4", "docid3").groupBy(
            trim("word4").alias("mention_text"), utc_month("doc_time").alias("month")
        )
        # Hash the id first, because the sketch ignores empty strings.
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64(clean_doc_id("docid3")), SKETCH_BITS).alias("docs"),
        )
    )
    spans = monthly.withColumn("time_span", explode(array("month", lit("ALL")))).where(
        "time_span IS NOT NULL"
    )
    return spans.groupBy("mention_text", "time_span").agg(
        F.sum("n").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("docs")).alias("n_docs"),
    )


def frequent_names(
    raw_mentions: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return (mention_text, estimated_rows, total_rows) for texts in at least 1 / `support_denominator` of raw rows.

    Map-side partial aggregation makes exact counts affordable.
    """
    texts = drop_nulls(raw_mentions, "word4").select(
        trim("word4").alias("mention_text")
    )
    counts = texts.groupBy("mention_text").agg(count("*").alias("estimated_rows"))
    counts = counts.withColumn("total_rows", texts.select(count("*")).scalar())
    return counts.where(
        col("estimated_rows") * support_denominator >= col("total_rows")
    )
