"""Entity co-occurrence across documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sort_array,
    xxhash64,
    zeroifnull,
)

from linkloom.operators.skew import grid_join, skew_join
from linkloom.sources.scratch import materialize

SHORT_DOCUMENT_THRESHOLD = 32


def entity_cooccurrence(
    doc_entities: DataFrame, short_doc_threshold: int = SHORT_DOCUMENT_THRESHOLD
) -> DataFrame:
    """Return exact (entity_a, entity_b, n_docs, lift) for pairs that co-occur in at least two documents.

    `doc_entities` has (doc_id, entity_id). Enumerating a document's pairs is quadratic in its size, so each
    pair is instead generated from the entity with the higher document frequency (`reach`), using the cheaper
    of two strategies per document (after Chiba and Nishizeki, 1985). If the document's entity count is at most
    that frequency or `short_doc_threshold`, the entity is joined to all entities in the document. Otherwise the
    document is *long* for that entity and is only added to its `long_docs` list. Entities that share only long
    documents are found by joining on document pairs from those lists. The cost of a single very large document
    is therefore linear in its row count.
    """
    doc_entities = materialize(doc_entities.distinct())
    doc_freqs = materialize(
        doc_entities.groupBy("entity_id")
        .agg(count("*").alias("reach"))
        .where("reach >= 2")
    )
    doc_sizes = materialize(
        doc_entities.groupBy("doc_id").agg(count("*").alias("size"))
    )
    postings = skew_join(
        skew_join(doc_entities, doc_freqs, "entity_id"), doc_sizes, "doc_id"
    )
    postings = materialize(
        postings.withColumn(
            "is_long", col("size") > greatest("reach", lit(short_doc_threshold))
        )
    )

    # An entity with k long documents implies k documents of more than k rows each, so list length is
    # bounded by the square root of the table's row count.
    long_docs = sort_array(collect_list("doc_id")).alias("long_docs")
    long_doc_lists = materialize(
        postings.where("is_long").groupBy("entity_id", "reach").agg(long_docs)
    )

    short_doc_pairs = grid_join(
        _alias_join_side(postings.where("NOT is_long"), "a", "doc_id"),
        _alias_join_side(postings, "b", "doc_id"),
        "doc_id",
    )
    pairs = (
        short_doc_pairs.unionByName(
            _pairs_sharing_long_docs(long_doc_lists), allowMissingColumns=True
        )
        .where("(reach_a, entity_a) > (reach_b, entity_b)")
        .groupBy("entity_a", "entity_b", "reach_a", "reach_b")
        .agg(count("doc_id").alias("n_seen"))
    )
    for side in "ab":
        side_lists = long_doc_lists.selectExpr(
            f"entity_id AS entity_{side}", f"long_docs AS long_{side}"
        )
        pairs = skew_join(pairs, side_lists, f"entity_{side}", "left").where(
            f"n_seen >= 2 OR long_{side} IS NOT NULL"
        )

    n_docs = col("n_seen") + zeroifnull(array_size(array_intersect("long_a", "long_b")))
    total_docs = doc_sizes.select(count("*").cast("double")).scalar()
    return pairs.where(n_docs >= 2).select(
        least("entity_a", "entity_b").alias("entity_a"),
        greatest("entity_a", "entity_b").alias("entity_b"),
        n_docs.alias("n_docs"),
        (n_docs * total_docs / (col("reach_a").cast("double") * col("reach_b"))).alias(
            "lift"
        ),
    )


def _alias_join_side(rows: DataFrame, side: str, join_key: str) -> DataFrame:
    return rows.selectExpr(
        join_key, f"entity_id AS entity_{side}", f"reach AS reach_{side}"
    )


def _pairs_sharing_long_docs(long_doc_lists: DataFrame) -> DataFrame:
    """Return the entity pairs that share at least two long documents.

    Identical lists, such as those produced by duplicate documents, are deduplicated before the join.
    """
    hashed_lists = long_doc_lists.where("size(long_docs) >= 2").withColumn(
        "list", xxhash64("long_docs")
    )
    doc_pairs = materialize(
        hashed_lists.select("list", "long_docs")
        .distinct()
        .selectExpr("*", "posexplode(long_docs) AS (place, first)")
        .selectExpr(
            "list",
            "first",
            "explode(slice(long_docs, place + 2, size(long_docs))) AS second",
        )
    )
    join_sides = (
        doc_pairs.selectExpr(f"list AS list_{side}", "struct(first, second) AS docs")
        for side in "ab"
    )
    pairs = grid_join(*join_sides, "docs").select("list_a", "list_b").distinct()
    for side in "ab":
        pairs = grid_join(
            materialize(pairs),
            _alias_join_side(hashed_lists, side, f"list AS list_{side}"),
            f"list_{side}",
        )
    return pairs.drop("list_a", "list_b")
