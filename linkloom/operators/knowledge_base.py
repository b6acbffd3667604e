"""Lookup tables derived from the knowledge base's entity names, page links and features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    trim,
    try_divide,
)

from linkloom.functions.text import lowercase
from linkloom.operators.frames import union_all, drop_nulls
from linkloom.operators.skew import semi_join, skew_join


def title_qualifiers(entities: DataFrame) -> DataFrame:
    """Return distinct (entity_id, qualifier) pairs, where the qualifier is the text after a title's first comma."""
    qualifier = trim(regexp_extract("entity_name", "(?s),(.*)", 1)).alias("qualifier")
    return (
        entities.select("entity_id", qualifier).where(col("qualifier") != "").distinct()
    )


def lowercase_names(entities: DataFrame) -> DataFrame:
    """Return distinct (entity_id, name_lc) pairs with `n_entities`, the number of entities that share the name."""
    names = entities.select(
        "entity_id", lowercase("entity_name").alias("name_lc")
    ).distinct()
    entity_counts = names.groupBy("name_lc").agg(count("*").alias("n_entities"))
    return skew_join(names, entity_counts, "name_lc").select(
        "entity_id", "name_lc", "n_entities"
    )


def anchors(page_link: DataFrame) -> DataFrame:
    """Return (entity_id, anchor) for each page link with a non-null target and anchor text."""
    links = drop_nulls(page_link, "target_eid", "anchor")
    return links.selectExpr("trim(target_eid) AS entity_id", "trim(anchor) AS anchor")


def anchor_frequencies(page_link: DataFrame) -> DataFrame:
    """Return (entity_id, anchor, frequency). Duplicate rows count as separate links, and unknown targets are kept."""
    return (
        anchors(page_link)
        .groupBy("entity_id", "anchor")
        .agg(count("*").alias("frequency"))
    )


def page_graph(page_link: DataFrame, entity_ids: DataFrame) -> DataFrame:
    """Return the distinct (source, target) page links between entities in `entity_ids`, excluding self-loops."""
    edges = page_link.select(
        trim("source_eid").alias("source"), trim("target_eid").alias("target")
    )
    edges = edges.where(col("source") != col("target")).distinct()
    for endpoint in edges.columns:
        edges = semi_join(edges, entity_ids.toDF(endpoint))
    return edges


def disambiguation_counts(disambiguations: DataFrame) -> DataFrame:
    """Aggregate (entity_id, title) rows into (title, n_links, n_entities) per disambiguation page."""
    return disambiguations.groupBy(trim("title").alias("title")).agg(
        count("*").alias("n_links"), count_distinct("entity_id").alias("n_entities")
    )


def derive_coarse_types(
    fine_types: DataFrame, mapping: DataFrame, curated: DataFrame
) -> DataFrame:
    """Map fine types to distinct (entity_id, coarse_type) pairs, with `is_new` set for those missing from `curated`.

    `fine_types` has (entity_id, raw_type), `mapping` has (raw_type, coarse_type), and `curated` has
    (entity_id, coarse_type). All values are trimmed before comparison.
    """

    def clean(df: DataFrame) -> DataFrame:
        return drop_nulls(df).select(*(trim(name).alias(name) for name in df.columns))

    derived_types = skew_join(
        clean(fine_types), clean(mapping).distinct(), "raw_type"
    ).drop("raw_type")
    existing_types = clean(curated).distinct().withColumn("is_new", lit(False))
    return (
        derived_types.distinct()
        .join(existing_types, ["entity_id", "coarse_type"], "left")
        .fillna({"is_new": True})
    )


def spellings_by_source(
    entities: DataFrame,
    page_link: DataFrame,
    redirects: DataFrame,
    disambiguations: DataFrame,
) -> DataFrame:
    """Return (alias_text, entity_id, source) for every name, title and page link, including unknown entity ids."""
    sources = {
        "name": (entities, "entity_name"),
        "redirect": (redirects, "title"),
        "disambiguation": (disambiguations, "title"),
        "anchor": (anchors(page_link), "anchor"),
    }
    return union_all(
        df.select(
            trim(text_col).alias("alias_text"), "entity_id", lit(source).alias("source")
        )
        for source, (df, text_col) in sources.items()
    )


def alias_dictionary(
    entities: DataFrame,
    page_link: DataFrame,
    redirects: DataFrame,
    disambiguations: DataFrame,
) -> DataFrame:
    """Return every non-empty alias of each entity in `entities`.

    Each (alias_text, entity_id) has one row with its source flags, its page link count, its share of all
    links with that text, and the number of entities the text can refer to.
    """
    spellings = spellings_by_source(entities, page_link, redirects, disambiguations)
    flags = [
        bool_or(col("source") == name).alias(f"is_{name}")
        for name in ("name", "redirect", "disambiguation")
    ]
    aliases = (
        spellings.where(col("alias_text") != "")
        .groupBy("alias_text", "entity_id")
        .agg(*flags, count_if(col("source") == "anchor").alias("n_links"))
    )
    aliases = semi_join(aliases, entities.select("entity_id"))
    totals = aliases.groupBy("alias_text").agg(
        F.sum("n_links").alias("all_links"), count("*").alias("n_entities")
    )
    return skew_join(aliases, totals, "alias_text").select(
        *aliases.columns,
        try_divide("n_links", "all_links").alias("link_share"),
        "n_entities",
    )
