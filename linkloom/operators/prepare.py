"""Build the linker's base tables (entities, entity types and mentions) from the raw dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
    trim,
    when,
)

from linkloom.functions.identifiers import (
    NIL_ENTITY,
    QUERY_SEPARATOR,
    clean_doc_id,
    mention_id,
)
from linkloom.operators.frames import short_hash, drop_nulls
from linkloom.operators.sieve import bloom_anti_filter, bloom_filter
from linkloom.operators.skew import (
    anti_join,
    grid_join,
    semi_join,
    repeat_rows,
    skew_join,
    skew_left_join,
)
from linkloom.sources.scratch import materialize

ENTITY_REQUIRED_COLUMNS = ("eid1", "word2")
MENTION_REQUIRED_COLUMNS = ("mid1", "sentid2", "docid3")

# Feature names that identify each dump in the entity feature table.
FINE_TYPE = "type"
COARSE_TYPE = "type_formatted"
POPULARITY = "popularity"
REDIRECT = "wikiredirect"
DISAMBIGUATION = "wikidisambiguation"

COARSE_TYPES = ("PERSON", "LOCATION", "ORGANIZATION")


def get_rejected_rows(raw_df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return the raw rows with nulls in required columns, adding a `reason` that lists those columns."""
    missing_cols = concat_ws(
        ", ", *(when(col(name).isNull(), name) for name in required_cols)
    )
    return raw_df.where(missing_cols != "").withColumn(
        "reason", concat(lit("missing "), missing_cols)
    )


def build_entities(entity: DataFrame) -> DataFrame:
    """Return trimmed (entity_id, entity_name) rows plus a NIL row.

    Duplicates are kept, and an id may have multiple names.
    """
    entities = drop_nulls(entity, *ENTITY_REQUIRED_COLUMNS).selectExpr(
        "trim(eid1) AS entity_id", "trim(word2) AS entity_name"
    )
    nil_df = entity.sparkSession.range(1, numPartitions=1).select(
        lit(NIL_ENTITY), lit(NIL_ENTITY)
    )
    return entities.union(nil_df)


def _select_raw_feature(
    entity_feature: DataFrame, feature: str, value_col: str
) -> DataFrame:
    return entity_feature.where(f"feature_name = '{feature}'").selectExpr(
        "eid1", f"featurevalue2 AS {value_col}"
    )


def get_feature_values(
    entity_feature: DataFrame, feature: str, value_col: str
) -> DataFrame:
    """Return the non-null (entity_id, `value_col`) rows for one feature. Values are not trimmed."""
    return drop_nulls(
        _select_raw_feature(entity_feature, feature, value_col)
    ).selectExpr("trim(eid1) AS entity_id", value_col)


def build_entity_types(entity: DataFrame, entity_feature: DataFrame) -> DataFrame:
    """Return (entity_id, raw_type, coarse_type) for each combination of entity row, fine type and coarse type.

    If an entity has no fine or no coarse types, that side contributes a single null. The dumps are joined on
    untrimmed ids, so ids that differ in whitespace do not match.
    """
    entities = drop_nulls(entity, *ENTITY_REQUIRED_COLUMNS).selectExpr(
        "eid1", "NULL AS feature_name", "NULL AS featurevalue2"
    )
    types = drop_nulls(entity_feature, "eid1").where(
        col("feature_name").isin(FINE_TYPE, COARSE_TYPE)
    )
    # Collapse duplicates into counts and expand them at the end, so the joins process each value only once.
    value_counts = materialize(
        types.unionByName(entities).groupBy(*entities.columns).count()
    )
    entity_stats = materialize(
        value_counts.groupBy("eid1")
        .agg(
            expr("sum(count) FILTER (WHERE feature_name IS NULL) AS n_rows"),
            collect_set("feature_name").alias("has"),
        )
        .where("n_rows > 0")
    )

    def get_type_counts(feature: str, type_col: str) -> DataFrame:
        type_counts = value_counts.where(col("feature_name") == feature).drop(
            "feature_name"
        )
        missing_df = entity_stats.where(~array_contains("has", feature)).selectExpr(
            "eid1", "NULL", "1"
        )
        return type_counts.union(missing_df).toDF("eid1", type_col, f"n_{type_col}")

    type_pairs = grid_join(
        get_type_counts(FINE_TYPE, "raw_type"),
        get_type_counts(COARSE_TYPE, "coarse_type"),
        "eid1",
    )
    entity_types = skew_join(type_pairs, entity_stats.drop("has"), "eid1").selectExpr(
        "trim(eid1) AS entity_id",
        "raw_type",
        "coarse_type",
        "n_rows * n_raw_type * n_coarse_type AS times",
    )
    return repeat_rows(entity_types, "times")


def build_type_features(entity: DataFrame, entity_feature: DataFrame) -> DataFrame:
    """Return the fine and coarse types of `build_entity_types` as unpaired feature table rows."""
    types = drop_nulls(entity_feature).where(
        col("feature_name").isin(FINE_TYPE, COARSE_TYPE)
    )
    return semi_join(types, drop_nulls(entity, *ENTITY_REQUIRED_COLUMNS).select("eid1"))


def clean_phrases(mention: DataFrame, *extra_cols: str) -> DataFrame:
    """Return (mid, doc_id, sentence_id, mention_text, *extra_cols, doc_time) for raw rows with all required ids."""
    return drop_nulls(mention, *MENTION_REQUIRED_COLUMNS).select(
        trim("mid1").alias("mid"),
        clean_doc_id("docid3").alias("doc_id"),
        trim("sentid2").alias("sentence_id"),
        trim("word4").alias("mention_text"),
        *extra_cols,
        "doc_time",
    )


def build_mentions(mention: DataFrame, asquery: DataFrame) -> DataFrame:
    """Return cleaned (mention_id, mid, doc_id, sentence_id, mention_text, query_id, doc_time) rows.

    Each raw row appears once per `asquery` row with the same untrimmed id, or once with a null query id if
    unmatched. Duplicates are kept, so a mention may have several rows, even with different texts. A rule
    matches a mention if it matches any of its rows.
    """
    queries = asquery.selectExpr("mid1", "trim(qid2) AS query_id")
    return _to_mentions(
        skew_left_join(drop_nulls(mention, *MENTION_REQUIRED_COLUMNS), queries, "mid1")
    )


def build_marked_mentions(mention: DataFrame, asquery: DataFrame) -> DataFrame:
    """Return the rows of `build_mentions` with an `is_plain` flag.

    A plain row is a single-row mention with no query: its `mid` is unique, absent from `asquery`, and does not
    contain the query separator. Ids are counted by hash and the rows are then split with a Bloom filter, so
    plain rows are never shuffled. A collision only leaves a plain row unflagged, which does not affect results.
    """
    mid_hash = f"{short_hash('trim(mid1)')} AS mid_hash"
    hashed_df = drop_nulls(mention, *MENTION_REQUIRED_COLUMNS).selectExpr("*", mid_hash)
    mention_hashes = mention.selectExpr(
        mid_hash, f"if(contains(mid1, '{QUERY_SEPARATOR}'), 2, 1) AS uses"
    )
    hash_counts = (
        mention_hashes.union(asquery.selectExpr(mid_hash, "2"))
        .groupBy("mid_hash")
        .agg(expr("sum(uses) AS uses"))
    )
    non_plain_hashes = materialize(hash_counts.where("uses > 1").select("mid_hash"))
    plain_df = _to_mentions(
        bloom_anti_filter(hashed_df, non_plain_hashes).withColumn("query_id", lit(None))
    )
    non_plain_df = materialize(
        clean_phrases(bloom_filter(hashed_df, non_plain_hashes), "mid1")
    )
    unqueried_ids = (
        anti_join(non_plain_df.select("mid1"), asquery.select("mid1"))
        .distinct()
        .selectExpr("mid1", "NULL")
    )
    queries = asquery.selectExpr("mid1", "trim(qid2) AS query_id").union(unqueried_ids)
    non_plain_df = _add_mention_id(skew_join(non_plain_df, queries, "mid1"))
    return non_plain_df.withColumn("is_plain", lit(False)).union(
        plain_df.withColumn("is_plain", lit(True))
    )


def build_queried_mentions(mention: DataFrame, asquery: DataFrame) -> DataFrame:
    """Build the `queried_mentions` subset of `build_mentions` with one inner join, deduplicating `asquery`."""
    ids_with_separator = mention.select("mid1").where(
        col("mid1").contains(QUERY_SEPARATOR)
    )
    unqueried_ids = anti_join(ids_with_separator, asquery.select("mid1")).selectExpr(
        "mid1", "NULL"
    )
    target_ids = materialize(
        asquery.selectExpr("mid1", "trim(qid2) AS query_id")
        .union(unqueried_ids)
        .distinct()
    )
    return _to_mentions(
        skew_join(bloom_filter(mention, target_ids.select("mid1")), target_ids, "mid1")
    )


def build_mention_ids(mention: DataFrame, asquery: DataFrame) -> DataFrame:
    """Return only the (mention_id, mid) columns of `build_mentions`, deduplicating phrases before the join."""
    phrases = drop_nulls(mention, *MENTION_REQUIRED_COLUMNS).select("mid1").distinct()
    joined_df = skew_left_join(phrases, asquery.select("mid1", "qid2"), "mid1")
    return joined_df.select(
        mention_id(trim("mid1"), trim("qid2")).alias("mention_id"),
        trim("mid1").alias("mid"),
    )


def _to_mentions(rows: DataFrame) -> DataFrame:
    return _add_mention_id(clean_phrases(rows, "query_id"))


def _add_mention_id(phrases: DataFrame) -> DataFrame:
    columns = ("mid", "doc_id", "sentence_id", "mention_text", "query_id", "doc_time")
    return phrases.select(mention_id("mid", "query_id").alias("mention_id"), *columns)


def deduplicate_mentions(mentions: DataFrame) -> DataFrame:
    """Deduplicate mentions without shuffling the plain rows. The columns must include the id and `is_plain`."""
    return mentions.where("is_plain").union(mentions.where("NOT is_plain").distinct())


def queried_mentions(mentions: DataFrame) -> DataFrame:
    """Return all rows of the mentions that a query can reference, usually a small subset of the corpus.

    A row without a query can share its mention id with a queried row only if its `mid` contains the separator.
    """
    return mentions.where(f"query_id IS NOT NULL OR contains(mid, '{QUERY_SEPARATOR}')")


def mention_types(mention_feature_type: DataFrame) -> DataFrame:
    """Return the tagger's (mid, mention_type) rows, trimmed. Duplicates are kept."""
    types = drop_nulls(mention_feature_type)
    return types.selectExpr("trim(mid1) AS mid", "trim(featurevalue2) AS mention_type")


def query_texts(asquery: DataFrame) -> DataFrame:
    """Return (mid, search_text) rows with the untrimmed query texts of each phrase."""
    valid_df = drop_nulls(asquery, "mid1", "word3")
    return valid_df.selectExpr("trim(mid1) AS mid", "word3 AS search_text")
