"""Select the best entity for each mention or query and map it to an answer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    lit,
    sort_array,
    struct,
    trim,
    when,
)

from linkloom.functions.identifiers import NIL_ANSWER, is_nil_entity
from linkloom.functions.probability import logistic
from linkloom.functions.text import lowercase
from linkloom.operators.evidence import matched_rule_names
from linkloom.operators.frames import drop_nulls
from linkloom.operators.sieve import bloom_filter
from linkloom.operators.skew import first_per_group, grid_join, skew_join

QUERY_KEY = ["query_id", "doc_id", "text_lc"]

# Sort links by descending score, breaking ties by ascending entity id.
BEST_FIRST_ORDER = "-score, entity_id"


def best_links(links: DataFrame, per: str = "mention_id") -> DataFrame:
    """Return each mention's top-scoring link, possibly NIL, with its count of non-NIL links as `n_candidates`."""
    return first_per_group(
        links, [per], BEST_FIRST_ORDER, count_if(~is_nil_entity()).alias("n_candidates")
    )


def query_join_keys(queries: DataFrame) -> DataFrame:
    """Return the `QUERY_KEY` columns for each query. The document id is trimmed but not otherwise cleaned."""
    return queries.select(
        "query_id", trim("doc_id"), lowercase(trim("query_text"))
    ).toDF(*QUERY_KEY)


def mention_join_keys(mentions: DataFrame) -> DataFrame:
    """Return (*QUERY_KEY, mention_id) for each mention row."""
    return mentions.select(
        "query_id", "doc_id", lowercase("mention_text"), "mention_id"
    ).toDF(*QUERY_KEY, "mention_id")


def query_mentions(queries: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return distinct (query_id, mention_id) pairs matched on query id, document and case-insensitive text."""
    matched = skew_join(
        mention_join_keys(mentions), query_join_keys(queries), QUERY_KEY
    )
    return matched.select("query_id", "mention_id").distinct()


def match_queries_to_phrases(queries: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join queries to phrases on document and case-insensitive text; return distinct (query_id, mid, search_text)."""
    query_texts = drop_nulls(queries).select(
        "query_id", trim("doc_id").alias("doc_id"), trim("query_text").alias("text")
    )
    phrase_texts = drop_nulls(phrases, "mention_text").withColumnRenamed(
        "mention_text", "text"
    )
    join_key = struct("doc_id", lowercase("text").alias("text")).alias("place")
    matched = grid_join(
        phrase_texts.select("mid", join_key),
        query_texts.select("query_id", "text", join_key),
        "place",
    )
    return matched.selectExpr("query_id", "mid", "text AS search_text").distinct()


def query_results(query_mentions: DataFrame, marginals: DataFrame) -> DataFrame:
    """Return the scored links for each query's mentions, with `query_id` as the first column."""
    return skew_join(marginals, query_mentions, "mention_id").selectExpr(
        "query_id", "* EXCEPT (query_id)"
    )


def query_results_of_corpus(
    query_mentions: DataFrame, marginals: DataFrame
) -> DataFrame:
    """Compute `query_results` from corpus-wide links, using a Bloom filter to avoid shuffling unqueried links."""
    return query_results(
        query_mentions, bloom_filter(marginals, query_mentions.select("mention_id"))
    )


def external_ids(id_map: DataFrame) -> DataFrame:
    """Return (entity_id, external_id) with the minimum external id of each mapped entity."""
    return id_map.groupBy("entity_id").agg(F.min("external_id").alias("external_id"))


def best_links_with_external_ids(
    results: DataFrame, id_map: DataFrame, per: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Return (*per, entity_id, score, probability, external_id) for each query's best link."""
    links = results.selectExpr(*per, "entity_id", "score", "probability")
    return skew_join(
        first_per_group(links, per, BEST_FIRST_ORDER),
        external_ids(id_map),
        "entity_id",
        "left",
    )


def answer_queries(queries: DataFrame, top_links: DataFrame) -> DataFrame:
    """Join each query to its top link and add `answer`. `queries` must contain only the key columns of `top_links`.

    The answer is NIL if the query has no link or its top link has no external id. There is no score threshold
    and no fallback to the runner-up.
    """
    joined = queries.join(top_links, queries.columns, "left")
    return joined.withColumn("answer", coalesce("external_id", lit(NIL_ANSWER)))


def runner_up_stats(results: DataFrame) -> DataFrame:
    """Return (query_id, probability, runner_up_probability, n_entities, n_best), counting each entity once."""
    entity_scores = results.groupBy("query_id", "entity_id").agg(
        F.max("score").alias("score")
    )
    # A query has at most one distinct score per rule combination, regardless of its candidate count.
    score_counts = entity_scores.groupBy("query_id", "score").agg(count("*").alias("n"))
    query_scores = score_counts.groupBy("query_id").agg(
        sort_array(collect_list(struct("score", "n")), asc=False).alias("levels"),
        F.sum("n").alias("n_entities"),
    )
    best = get("levels", 0)
    second = get("levels", 1)
    runner_up_score = when(best["n"] > 1, best["score"]).otherwise(second["score"])
    return query_scores.select(
        "query_id",
        logistic(best["score"]).alias("probability"),
        logistic(runner_up_score).alias("runner_up_probability"),
        "n_entities",
        best["n"].alias("n_best"),
    )


def top_candidates(
    results: DataFrame, entities: DataFrame, rule_names: Sequence[str], top_k: int
) -> DataFrame:
    """Return (query_id, rank_no, entity_id, entity_name, score, rule_names) for each query's `top_k` entities."""
    matched_rules = array_join(matched_rule_names(sorted(rule_names)), ",").alias(
        "rule_names"
    )
    links = results.select(
        "query_id", "entity_id", "mention_id", "score", matched_rules
    )
    # Spark pushes the row_number limit down into each task, ahead of the shuffle.
    ranked = (
        first_per_group(links, ["query_id", "entity_id"], "-score, mention_id")
        .withColumn(
            "rank_no",
            expr(
                f"row_number() OVER (PARTITION BY query_id ORDER BY {BEST_FIRST_ORDER})"
            ),
        )
        .where(col("rank_no") <= top_k)
    )
    entity_names = entities.groupBy("entity_id").agg(
        F.min("entity_name").alias("entity_name")
    )
    with_names = skew_join(ranked, entity_names, "entity_id", "left")
    return with_names.select(
        "query_id", "rank_no", "entity_id", "entity_name", "score", "rule_names"
    )
