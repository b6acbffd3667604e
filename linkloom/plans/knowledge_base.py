"""Jobs that derive the knowledge base's side tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from linkloom.concurrency import run_concurrently
from linkloom.dataset import Dataset
from linkloom.operators import knowledge_base, prepare
from linkloom.operators.components import assign_clusters, edges_from_shared_keys
from linkloom.operators.frames import union_all
from linkloom.operators.link_rank import link_rank
from linkloom.operators.skew import semi_join
from linkloom.sources.schemas import SIDE_SCHEMAS
from linkloom.sources.scratch import keeps_only_result
from linkloom.sources.store import TableStore


def build_side_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `anchors`, `qualifiers` and `qualified_entities` for `link_from_side_tables`, and return row counts."""
    store = TableStore(spark, output_dir)
    with store.draft() as staging:
        run_concurrently(
            spark,
            *(
                partial(job, spark, data_dir, staging.folder)
                for job in (anchor_frequencies, title_qualifiers)
            ),
        )
    return union_all(
        store.load(name, schema).select(
            lit(name).alias("table_name"), count("*").alias("n_rows")
        )
        for name, schema in SIDE_SCHEMAS.items()
    )


def title_qualifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the text after the comma in titles to `qualifiers`, and the distinct entity ids to `qualified_entities`."""
    store = TableStore(spark, output_dir)
    qualifiers = store.save(
        "qualifiers", knowledge_base.title_qualifiers(Dataset(spark, data_dir).entities)
    )
    store.save("qualified_entities", qualifiers.select("entity_id").distinct())
    return qualifiers


def entity_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercase entity names and the number of entities that share each."""
    return knowledge_base.lowercase_names(Dataset(spark, data_dir).real_entities)


def anchor_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each entity's incoming page links by anchor text, and write the counts to `anchors`."""
    frequencies = knowledge_base.anchor_frequencies(
        Dataset(spark, data_dir)["page_link"]
    )
    return TableStore(spark, output_dir).save("anchors", frequencies)


def disambiguation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links on each disambiguation page, as a measure of how ambiguous its title is."""
    return knowledge_base.disambiguation_counts(
        Dataset(spark, data_dir).disambiguations
    )


def coarse_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map fine-grained types to coarse types using the `type_map` word list, and flag those not yet curated."""
    data = Dataset(spark, data_dir)
    fine_types = prepare.get_feature_values(
        data["entity_feature"], prepare.FINE_TYPE, "raw_type"
    )
    curated_types = prepare.get_feature_values(
        data["entity_feature"], prepare.COARSE_TYPE, "coarse_type"
    )
    return knowledge_base.derive_coarse_types(
        fine_types,
        data.word_list("type_map").toDF("raw_type", "coarse_type"),
        curated_types,
    )


def alias_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `aliases`: every surface form of an entity, with its sources, ambiguity and share of page links."""
    data = Dataset(spark, data_dir)
    aliases = knowledge_base.alias_dictionary(
        data.real_entities, data["page_link"], data.redirects, data.disambiguations
    )
    return TableStore(spark, output_dir).save("aliases", aliases)


@keeps_only_result
def entity_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entity popularity from the page link graph, for knowledge bases that lack popularity scores."""
    data = Dataset(spark, data_dir)
    nodes = _get_entity_nodes(data)
    return link_rank(
        nodes, knowledge_base.page_graph(data["page_link"], nodes)
    ).withColumnRenamed("node", "entity_id")


@keeps_only_result
def duplicate_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities into connected components, linked directly or transitively by shared external ids."""
    data = Dataset(spark, data_dir)
    nodes = _get_entity_nodes(data)
    node_keys = semi_join(
        data["id_map"].selectExpr("entity_id AS node", "external_id AS key"), nodes
    )
    return assign_clusters(nodes, edges_from_shared_keys(node_keys)).withColumnRenamed(
        "node", "entity_id"
    )


def _get_entity_nodes(data: Dataset) -> DataFrame:
    return data.real_entities.selectExpr("entity_id AS node").distinct()
