"""Knowledge base curation: merge duplicate entities and create new ones from unlinked names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    trim,
)

from linkloom.functions.text import normal_form, word_count
from linkloom.operators.frames import union_all, drop_nulls
from linkloom.operators.prepare import COARSE_TYPES
from linkloom.operators.sieve import bloom_semi_join, bloom_filter
from linkloom.operators.skew import anti_join, first_per_group, semi_join, skew_join
from linkloom.sources.scratch import materialize, materialize_all

NEW_ENTITY_PREFIX = "NEW:"

# Entity id columns in each raw table.
ID_COLUMNS = {
    "entity": ("eid1",),
    "entity_feature": ("eid1",),
    "page_link": ("source_eid", "target_eid"),
    "search_result": ("eid2",),
    "id_map": ("entity_id",),
}


def remap_retired_ids(table: str, rows: DataFrame, retired_ids: DataFrame) -> DataFrame:
    """Replace each `retired_id` in a raw table with its `surviving_id`, leaving all other values unchanged."""
    columns = rows.columns
    for column in ID_COLUMNS[table]:
        rows = skew_join(
            rows.withColumn("retired_id", _normalized_id(table, column)),
            retired_ids,
            "retired_id",
            "left",
        )
        rows = rows.withColumn(column, coalesce("surviving_id", column)).select(columns)
    return rows


def referenced_entity_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every `entity_id` in the tables of `ID_COLUMNS`, including duplicates."""
    return union_all(
        tables[table].select(_normalized_id(table, column).alias("entity_id"))
        for table, columns in ID_COLUMNS.items()
        for column in columns
    )


def entity_inventory(
    entity_ids: DataFrame, tables: Mapping[str, DataFrame], retired_ids: DataFrame
) -> DataFrame:
    """Return the external id and counts of retired ids, names, features, search texts and links per `entity_id`."""

    def flag_distinct_values(table: str, flag_col: str, *value_cols: str) -> DataFrame:
        trimmed = drop_nulls(tables[table], *value_cols).select(
            *map(trim, (*ID_COLUMNS[table], *value_cols))
        )
        return (
            trimmed.toDF("entity_id", *value_cols)
            .distinct()
            .selectExpr("entity_id", f"1 AS {flag_col}")
        )

    flag_dfs = [
        retired_ids.selectExpr("surviving_id AS entity_id", "1 AS n_retired"),
        flag_distinct_values("entity", "n_names", "word2"),
        flag_distinct_values(
            "entity_feature", "n_features", "feature_name", "featurevalue2"
        ),
        flag_distinct_values("search_result", "n_search_texts", "query1"),
        tables["page_link"].selectExpr(
            "trim(target_eid) AS entity_id", "1 AS n_links_in"
        ),
        tables["page_link"].selectExpr(
            "trim(source_eid) AS entity_id", "1 AS n_links_out"
        ),
    ]
    combined = union_all(
        [*flag_dfs, tables["id_map"], entity_ids.withColumn("is_listed", lit(True))],
        fill=True,
    )
    counts = (count(df.columns[1]).alias(df.columns[1]) for df in flag_dfs)
    totals = combined.groupBy("entity_id").agg(
        *counts, *(F.min(name).alias(name) for name in ("external_id", "is_listed"))
    )
    return totals.where("is_listed").drop("is_listed")


def create_entities_from_clusters(
    clustered: DataFrame, phrase_types: DataFrame, known_texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build new entities and their (entity_id, alias) rows from mention rows with a `cluster_id`.

    A cluster's name and type are its most frequent text and type by phrase count, with ties broken by the smallest
    value. It becomes an entity if it spans at least two documents and its name is not in the single-column
    `known_texts`, ignoring case, spacing and punctuation.
    """
    entity_id = concat(lit(NEW_ENTITY_PREFIX), "cluster_id").alias("entity_id")
    rows = materialize(clustered.select(entity_id, "mid", "doc_id", "mention_text"))
    texts = rows.where(word_count("mention_text") > 0).groupBy(
        "entity_id", col("mention_text").alias("entity_name")
    )
    multi_doc_flags = rows.groupBy("entity_id").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("recurs")
    )
    multi_doc_clusters, texts = materialize_all(
        multi_doc_flags.where("recurs").select("entity_id"),
        texts.agg(count_distinct("mid").alias("count")),
    )
    names = first_per_group(
        texts, ["entity_id"], "-count, entity_name", (count("*") - 1).alias("n_aliases")
    )
    candidates = (
        multi_doc_clusters.join(names, "entity_id")
        .withColumn("form", normal_form("entity_name"))
        .where("form != ''")
    )
    new_entities = anti_join(
        candidates,
        known_texts.select(normal_form(known_texts.columns[0]).alias("form")),
    )
    new_entities = materialize(new_entities.drop("form"))

    # Few clusters become entities, so filter to their phrases before computing counts and types.
    mentions = materialize(
        bloom_semi_join(rows.drop("mention_text"), new_entities.select("entity_id"))
    )
    counts = mentions.groupBy("entity_id").agg(
        count_distinct("mid").alias("n_mids"), count_distinct("doc_id").alias("n_docs")
    )
    types = bloom_filter(
        phrase_types.where(col("mention_type").isin(*COARSE_TYPES)),
        mentions.select("mid"),
    )
    types = skew_join(
        mentions.select("entity_id", "mid").distinct(), types.distinct(), "mid"
    )
    types = types.groupBy("entity_id", col("mention_type").alias("coarse_type")).count()
    types = first_per_group(types, ["entity_id"], "-count, coarse_type")
    enriched = new_entities.join(counts, "entity_id").join(types, "entity_id", "left")
    entities = materialize(
        enriched.select(
            "entity_id", "entity_name", "coarse_type", "n_aliases", "n_mids", "n_docs"
        )
    )
    aliases = anti_join(
        semi_join(texts, entities.select("entity_id")),
        entities.select("entity_id", "entity_name"),
    )
    return entities, aliases.selectExpr("entity_id", "entity_name AS alias")


def _normalized_id(table: str, column: str) -> Column:
    """Normalize an id column as the linker does: trim it in every table except `id_map`."""
    return col(column) if table == "id_map" else trim(column)
