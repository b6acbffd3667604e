"""Candidate generation for each candidate rule.

A proposal is a DataFrame with `entity_id` and one join key that identifies the matching mentions: `mention_id`,
`mention_text` or `search_text`. Most rules therefore produce a lookup table the size of the knowledge base, and
`operators.evidence` matches the corpus against all of them in a single join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, trim

from linkloom.functions.identifiers import NIL_ENTITY
from linkloom.functions.text import normal_form
from linkloom.operators.frames import drop_nulls
from linkloom.operators.skew import Grids, grid_join, salted_join, skew_join
from linkloom.sources.scratch import materialize, materialize_all


def as_links(
    rows: DataFrame,
    mention_column: str = "mention_id",
    entity_column: str = "entity_id",
) -> DataFrame:
    """Select non-null (mention_id, entity_id) links, which a rule may return as its proposal."""
    return rows.select(
        col(mention_column).alias("mention_id"), col(entity_column).alias("entity_id")
    ).dropna()


def nil_links(mentions: DataFrame) -> DataFrame:
    """Return a NIL link for each mention row."""
    return mentions.select("mention_id", lit(NIL_ENTITY).alias("entity_id"))


def exact_match_links(aliases: DataFrame, text_column: str) -> DataFrame:
    """Generate candidates whose name, anchor or title in `text_column` exactly matches the mention text."""
    return aliases.selectExpr(f"trim({text_column}) AS mention_text", "entity_id")


def search_hits(search_result: DataFrame) -> DataFrame:
    """Generate candidates from search results, keyed by `search_text`.

    `rank` remains a string, so '01' is not the top hit. Rows with a null rank are dropped.
    """
    hits = drop_nulls(search_result)
    return hits.selectExpr(
        "trim(query1) AS search_text", "trim(eid2) AS entity_id", "trim(rank3) AS rank"
    )


def search_texts(
    mentions: DataFrame, query_texts: DataFrame, hot_mids: Grids
) -> DataFrame:
    """Return (mention_id, search_text) for every query text used for the mention's phrase."""
    texts = query_texts.withColumn("search_text", trim("search_text")).distinct()
    return salted_join(
        mentions.select("mid", "mention_id").distinct(), texts, "mid", hot_mids
    ).drop("mid")


def normalized_spellings(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """Return (mention_text, entity_id, is_exact) for name matches, ignoring case, whitespace and punctuation."""
    names = entities.select(
        normal_form("entity_name").alias("form"), "entity_id", "entity_name"
    ).distinct()
    normalized_texts = (
        texts.select("mention_text")
        .distinct()
        .withColumn("form", normal_form("mention_text"))
    )
    normalized_texts, names = materialize_all(normalized_texts, names)
    matches = grid_join(normalized_texts, names.where(col("form") != ""), "form")
    return materialize(
        matches.selectExpr(
            "mention_text", "entity_id", "mention_text = entity_name AS is_exact"
        )
    )


def normalized_name_links(mentions: DataFrame, spellings: DataFrame) -> DataFrame:
    """(mention_id, entity_id, is_new) from `normalized_spellings`. A link is new if no exact match gives it."""
    links = grid_join(
        mentions.select("mention_id", "mention_text").distinct(),
        spellings,
        "mention_text",
    )
    return links.groupBy("mention_id", "entity_id").agg(
        (~bool_or("is_exact")).alias("is_new")
    )


def abbreviation_links(
    mentions: DataFrame, expansions: DataFrame, entities: DataFrame
) -> DataFrame:
    """Link each abbreviation to the entities whose name matches its expansion in the same document."""
    matches = skew_join(
        expansions.withColumnRenamed("long_text", "entity_name"),
        entities,
        "entity_name",
    )
    candidates = matches.selectExpr(
        "doc_id", "short_text AS mention_text", "entity_id"
    ).distinct()
    return as_links(skew_join(mentions, candidates, ["doc_id", "mention_text"]))
