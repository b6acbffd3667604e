"""Jobs that publish a curated knowledge base as drop-in replacements for the raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from linkloom.concurrency import run_concurrently
from linkloom.dataset import Dataset
from linkloom.errors import InputError, step
from linkloom.functions.identifiers import is_nil_entity
from linkloom.linker import Linker
from linkloom.operators import curation
from linkloom.operators.corpus import nil_clusters
from linkloom.operators.frames import union_all
from linkloom.operators.knowledge_base import spellings_by_source
from linkloom.operators.prepare import COARSE_TYPE, REDIRECT, deduplicate_mentions
from linkloom.operators.sieve import bloom_semi_join, sparse_left_join
from linkloom.operators.skew import broadcast_if_small, semi_join, skew_join
from linkloom.plans.knowledge_base import duplicate_entity_clusters
from linkloom.sources.scratch import materialize, short_lived_tables
from linkloom.sources.store import TableStore


@short_lived_tables()
def merge_duplicate_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each cluster of duplicates into its smallest id, write the tables, and return a per-entity inventory.

    `retired_ids` maps the other ids to their surviving ids. Nothing is published unless row counts are unchanged
    and no retired id is still referenced.
    """
    data = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    data.require_apart_from(store)
    data.verify(*curation.ID_COLUMNS)
    duplicates = duplicate_entity_clusters(spark, data_dir).where(
        "entity_id != cluster_id"
    )
    with store.draft() as staging:
        retired_ids = staging.save(
            "retired_ids",
            duplicates.selectExpr(
                "entity_id AS retired_id", "cluster_id AS surviving_id"
            ),
        )
        retired_ids = broadcast_if_small(retired_ids)
        merged = staging.save_all(
            {
                name: curation.remap_retired_ids(name, data[name], retired_ids)
                for name in curation.ID_COLUMNS
            }
        )
        with step("verify the merged tables"):
            if stale_ref := skew_join(
                curation.referenced_entity_ids(merged).toDF("retired_id"),
                retired_ids,
                "retired_id",
            ).first():
                raise InputError(
                    f"the retired id {stale_ref.retired_id!r} is still in use"
                )
            run_concurrently(
                spark,
                *(
                    partial(_require_same_size, name, data[name], merged[name])
                    for name in merged
                ),
            )
    published = Dataset(spark, store.folder)
    return curation.entity_inventory(
        published.real_entities.select("entity_id"),
        published,
        store.load("retired_ids"),
    )


@short_lived_tables()
def populate_knowledge_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and return `new_entities` from unknown names that recur across documents.

    Writes `entity` and `entity_feature` with the new names, types and aliases appended. Also writes `annotations`
    for all mentions, with mentions of a new entity linked to it instead of NIL.
    """
    data = Dataset(spark, data_dir)
    store = TableStore(spark, output_dir)
    data.require_apart_from(store)
    annotated = (
        Linker(data)
        .annotated_rows()
        .select("mention_id", "entity_id", "is_plain", "mid", "doc_id", "mention_text")
    )
    annotated = materialize(annotated)
    clusters = materialize(nil_clusters(annotated))
    known_aliases = spellings_by_source(
        data.real_entities, data["page_link"], data.redirects, data.disambiguations
    )
    known_aliases = semi_join(
        known_aliases.select("entity_id", "alias_text").distinct(),
        data.real_entities.select("entity_id"),
    )
    nil_mentions = skew_join(annotated.where(is_nil_entity()), clusters, "mention_id")
    entities, aliases = curation.create_entities_from_clusters(
        nil_mentions, data.phrase_types, known_aliases.select("alias_text")
    )

    features = (
        data["entity_feature"],
        entities.where("coarse_type IS NOT NULL").select(
            "entity_id", lit(COARSE_TYPE), "coarse_type"
        ),
        aliases.select("entity_id", lit(REDIRECT), "alias"),
    )
    proposed_links = clusters.select(
        "mention_id",
        concat(lit(curation.NEW_ENTITY_PREFIX), "cluster_id").alias("new_id"),
    )
    new_links = materialize(
        bloom_semi_join(proposed_links, entities.selectExpr("entity_id AS new_id"))
    )
    best_links = deduplicate_mentions(
        annotated.select("mention_id", "entity_id", "is_plain")
    )
    best_links = sparse_left_join(best_links, new_links, "mention_id")
    tables = {
        "new_entities": entities,
        "entity": data["entity"].union(entities.select("entity_id", "entity_name")),
        "entity_feature": union_all(
            df.toDF(*data["entity_feature"].columns) for df in features
        ),
        "annotations": best_links.selectExpr(
            "mention_id", "coalesce(new_id, entity_id) AS entity_id"
        ),
    }
    with store.draft() as staging:
        staging.save_all(tables)
    return store.load("new_entities")


def _require_same_size(name: str, before: DataFrame, after: DataFrame) -> None:
    if (n_before := before.count()) != (n_after := after.count()):
        raise InputError(f"table '{name}' has {n_after} rows instead of {n_before}")
