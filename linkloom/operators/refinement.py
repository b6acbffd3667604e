"""Entity, phrase and document facts used by the refinement rules. See `rules.model.Facts` for the format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linkloom.operators.sieve import bloom_filter
from linkloom.operators.skew import broadcast_if_small, hot_keys, salted_join, skew_join
from linkloom.sources.scratch import materialize

# The highest popularity value (compared as a string) and the entity types that the rules match on.
TOP_POPULARITY = "80"
PERSON_TYPE = "PERSON"
TOWN_TYPE = "/location/citytown"


def classify_popularity(
    popularity: DataFrame, top_value: str = TOP_POPULARITY
) -> DataFrame:
    """Return (entity_id, is_top, is_lesser) for each popularity value. An entity may have values of both kinds."""
    is_top = col("popularity") == top_value
    return popularity.select(
        "entity_id", is_top.alias("is_top"), (~is_top).alias("is_lesser")
    )


def qualifier_spans(phrases: DataFrame, qualifiers: DataFrame) -> DataFrame:
    """Return (doc_id, qualifier, first, last) with the min and max sentence id of each qualifier in a document."""
    occurrences = phrases.select(
        "doc_id", "sentence_id", col("mention_text").alias("word")
    )
    return (
        _filter_by_words(
            occurrences,
            materialize(qualifiers.selectExpr("qualifier AS word").distinct()),
        )
        .groupBy("doc_id", col("word").alias("qualifier"))
        .agg(F.min("sentence_id").alias("first"), F.max("sentence_id").alias("last"))
    )


def find_supported_qualifiers(
    candidates: DataFrame,
    mentions: DataFrame,
    spans: DataFrame,
    join_key: str = "mention_id",
) -> DataFrame:
    """Return the candidate (mention_id, qualifier) pairs whose qualifier occurs in another sentence of the document.

    `candidates` has (`join_key`, qualifier), where `join_key` is a column of `mentions` that need not be unique.
    A qualifier occurs outside a sentence if and only if an endpoint of its span does, which avoids a self-join
    on mentions. `spans` is read twice, so it should be materialized.
    """
    candidates = materialize(candidates.distinct()).hint("merge")
    positions = mentions.select(
        *dict.fromkeys([join_key, "mention_id", "doc_id", "sentence_id"])
    )
    positions = bloom_filter(positions, candidates.select(join_key))
    joined_df = salted_join(
        candidates, positions, join_key, *hot_keys((candidates, positions, join_key))
    )
    joined_df = bloom_filter(joined_df, spans.select("doc_id", "qualifier"))
    matches = skew_join(joined_df, spans, ["doc_id", "qualifier"]).where(
        "first != sentence_id OR last != sentence_id"
    )
    return matches.select("mention_id", "qualifier")


def find_ambiguous_states(
    states: DataFrame,
    disambiguations: DataFrame,
    fine_types: DataFrame,
    qualified_ids: DataFrame,
) -> DataFrame:
    """Find the states whose disambiguation page lists a town with a qualified title.

    The result is materialized and has a single `word` column.
    """
    pages = _filter_by_words(
        disambiguations.withColumnRenamed("title", "word"),
        states.select(F.trim("word").alias("word")),
    )
    towns = fine_types.where(col("raw_type") == TOWN_TYPE).selectExpr(
        "entity_id", "true AS is_town"
    )
    entity_flags = towns.union(qualified_ids.selectExpr("entity_id", "false"))
    flagged_pages = skew_join(
        entity_flags, broadcast_if_small(materialize(pages.distinct())), "entity_id"
    )
    aggregated_df = flagged_pages.groupBy("entity_id", "word").agg(
        expr("min(is_town) != max(is_town) AS has_both")
    )
    return materialize(aggregated_df.where("has_both").select("word"))


def find_mids_by_query_text(
    query_texts: DataFrame, words: DataFrame, *, trim: bool
) -> DataFrame:
    """Return the `mid` of each phrase whose query text is in `words`, regardless of the phrase's own text."""
    queries = query_texts.select(
        "mid", (F.trim("search_text") if trim else col("search_text")).alias("word")
    )
    return _filter_by_words(queries, words).select("mid")


def _filter_by_words(rows: DataFrame, words: DataFrame) -> DataFrame:
    return skew_join(
        rows, broadcast_if_small(words.select("word")), "word", "left_semi"
    )
