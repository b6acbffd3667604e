"""Collective entity linking within each document, favouring entities whose pages link to one another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from linkloom.functions.identifiers import is_nil_entity
from linkloom.operators.decisions import BEST_FIRST_ORDER
from linkloom.operators.prepare import deduplicate_mentions
from linkloom.operators.sieve import bloom_anti_filter, bloom_filter
from linkloom.operators.skew import anti_join, first_per_group, semi_join, skew_join
from linkloom.sources.scratch import (
    drop_materialized,
    keeps_only_result,
    materialize,
    materialize_all,
)

SCATTERED_MENTION_THRESHOLD = 100
# Documents with more candidates and related pairs than this are distributed across tasks.
LONG_DOCUMENT_THRESHOLD = 50_000

# Virtual document and phrase ids for a scattered mention. Real ids never start with a space, so these cannot collide.
_OWN_DOC_ID = "concat(' ', mention_id) AS doc_id"
_OWN_MID = "' ' AS mid"


def relink_documents(
    annotated: DataFrame,
    marginals: DataFrame,
    page_graph: DataFrame,
    bonus: float = 2.0,
    passes: int = 3,
    scattered_threshold: int = SCATTERED_MENTION_THRESHOLD,
    long_document: int = LONG_DOCUMENT_THRESHOLD,
) -> DataFrame:
    """(mention_id, entity_id, score, changed) after some passes in which all mentions choose anew at once.

    Mentions start with the choice in `annotated`. A link earns the `bonus`, once, if a page link joins its
    entity to the last choice of another phrase of the document. So a new choice is either the first one or
    a supported link, and the passes only handle the *contenders*: the links that would win if supported.

    A document that shares no mention with another needs nothing from outside, so it is shuffled once for all
    passes. Only the others, and very long ones, are joined anew in each pass.

    An id that is used in very many documents would bring all its contenders into each of them. Such a
    *scattered* mention gets one document of its own instead, which sees the choices made in its real ones.
    """
    columns = (
        "mention_id",
        "doc_id",
        "mid",
        "is_plain",
        "entity_id AS start",
        "score AS start_score",
    )
    rows, page_graph = materialize_all(
        deduplicate_mentions(annotated.selectExpr(*columns)), page_graph
    )
    scattered, edges = materialize_all(
        _scattered_rows(rows, scattered_threshold), _orient_edges_by_degree(page_graph)
    )
    has_scattered = not scattered.isEmpty()
    candidates = materialize(
        _viable_candidates(
            marginals,
            _collapse_scattered_rows(rows, scattered) if has_scattered else rows,
            bonus,
        )
    )

    # In documents without scattered mentions, every assignment is one of the document's own candidates. Their
    # related pairs are therefore static across passes, and candidates that appear in no pair can be pruned.
    scattered_doc_ids = scattered.select("doc_id").union(
        scattered.selectExpr(_OWN_DOC_ID)
    )
    static_links = (
        anti_join(candidates, scattered_doc_ids) if has_scattered else candidates
    )
    static_pairs = _related_in_documents(static_links, edges)
    distributed_ids = materialize(
        _distributed_document_ids(rows, static_links, static_pairs, long_document)
    )
    local_winners, static_links, static_pairs = materialize_all(
        _winners_within_documents(
            bloom_anti_filter(static_links, distributed_ids),
            bloom_anti_filter(static_pairs, distributed_ids),
            passes,
        ),
        bloom_filter(static_links, distributed_ids),
        bloom_filter(static_pairs, distributed_ids),
    )
    static_links = semi_join(static_links, static_pairs.select("doc_id", "entity_id"))
    all_candidates = candidates
    dynamic_links = semi_join(candidates, scattered_doc_ids)
    candidates = materialize(
        static_links.union(dynamic_links) if has_scattered else static_links
    )
    drop_materialized(all_candidates, page_graph)

    @keeps_only_result
    def run_pass(winners: DataFrame) -> DataFrame:
        assignments = _current_choices(candidates, winners)
        pairs = static_pairs
        if has_scattered:
            context = semi_join(assignments, scattered_doc_ids).union(
                _current_choices(scattered, winners)
            )
            context = materialize(_with_virtual_documents(context, scattered))
            doc_entities = semi_join(candidates, scattered_doc_ids).unionByName(
                context, allowMissingColumns=True
            )
            assignments = assignments.union(context)
            pairs = pairs.union(_related_in_documents(doc_entities, edges))
        return _supported_winners(candidates, pairs, assignments)

    winners = candidates.select("mention_id", "entity_id", "score").where(lit(False))
    for _ in range(0 if candidates.isEmpty() else passes):
        winners, previous_winners = run_pass(winners), winners
        drop_materialized(previous_winners)

    initial_assignments = deduplicate_mentions(rows.drop("mid", "doc_id"))
    return initial_assignments.join(
        winners.union(local_winners), "mention_id", "left"
    ).selectExpr(
        "mention_id",
        "coalesce(entity_id, start) AS entity_id",
        "coalesce(score, start_score) AS score",
        "coalesce(entity_id != start, false) AS changed",
    )


def _viable_candidates(
    marginals: DataFrame, rows: DataFrame, bonus: float
) -> DataFrame:
    """Return the links that would win with the bonus, with the boosted score, for each document of their mention."""
    links = marginals.where(~is_nil_entity()).select(
        "mention_id", "entity_id", (col("score") + bonus).alias("score")
    )
    is_viable = "score > start_score OR (score = start_score AND entity_id <= start)"
    return skew_join(links, rows, "mention_id").where(is_viable)


def _orient_edges_by_degree(page_graph: DataFrame) -> DataFrame:
    """Return distinct (entity_id, neighbour) edges, directed from the lower-degree to the higher-degree endpoint.

    Hubs keep very few outgoing edges, and out-degree is bounded by roughly the square root of the edge count.
    """
    edges = page_graph.select("source", "target").where("source != target")
    degrees = (
        edges.selectExpr("explode(array(source, target)) AS entity_id")
        .groupBy("entity_id")
        .count()
    )
    for endpoint in edges.columns:
        edges = skew_join(edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint)
    is_ascending = "(source_degree, source) < (target_degree, target)"
    oriented = edges.selectExpr(
        f"if({is_ascending}, source, target) AS entity_id",
        f"if({is_ascending}, target, source) AS neighbour",
    )
    return oriented.distinct()


@keeps_only_result
def _related_in_documents(present: DataFrame, edges: DataFrame) -> DataFrame:
    """Return related (doc_id, entity_id, neighbour) pairs in both directions, using edges to avoid a cross join."""
    present = materialize(present.select("doc_id", "entity_id").distinct())
    endpoints = present.toDF("doc_id", "neighbour")
    candidate_pairs = bloom_filter(skew_join(present, edges, "entity_id"), endpoints)
    pairs = skew_join(candidate_pairs, endpoints.hint("merge"), endpoints.columns)
    both_directions = (
        "stack(2, entity_id, neighbour, neighbour, entity_id) AS (entity_id, neighbour)"
    )
    return materialize(pairs.selectExpr("doc_id", both_directions))


def _distributed_document_ids(
    rows: DataFrame, candidates: DataFrame, pairs: DataFrame, long_document: int
) -> DataFrame:
    """Return the `doc_id`s that cannot be relinked in a single task because they share a mention or are too long."""
    non_plain = rows.where("NOT is_plain").select("mention_id", "doc_id")
    shared = semi_join(
        non_plain,
        non_plain.groupBy("mention_id").count().where("count > 1").drop("count"),
    )
    doc_sizes = (
        candidates.select("doc_id")
        .union(pairs.select("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    return shared.select("doc_id").union(
        doc_sizes.where(col("count") > long_document).select("doc_id")
    )


def _winners_within_documents(
    candidates: DataFrame, related_pairs: DataFrame, passes: int
) -> DataFrame:
    """Run all passes of `_supported_winners` within partitions, for documents where every mention has one row."""

    def relink_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            rows = pa.Table.from_batches([*pending_batches, batch])
            last_doc_offset = pc.index(rows["doc_id"], rows["doc_id"][-1]).as_py()
            pending_batches = rows.slice(last_doc_offset).to_batches()
            if last_doc_offset:
                yield from select_winners(rows.slice(0, last_doc_offset))
        if pending_batches:
            yield from select_winners(pa.Table.from_batches(pending_batches))

    def select_winners(rows: pa.Table) -> list[pa.RecordBatch]:
        def encode_ids(
            table: pa.Table, column: str, reference_column: str
        ) -> np.ndarray:
            return (
                pc.index_in(table[column], rows[reference_column])
                .to_numpy()
                .astype(np.int64)
            )

        def encode_nodes(table: pa.Table, column: str) -> np.ndarray:
            return encode_ids(table, "doc_id", "doc_id") * len(rows) + encode_ids(
                table, column, "entity_id"
            )

        links = rows.filter(rows["neighbour"].is_null())
        pairs = rows.filter(rows["neighbour"].is_valid())
        node_keys, node_idx = np.unique(
            encode_nodes(links, "entity_id"), return_inverse=True
        )
        src, dst = (
            np.searchsorted(node_keys, encode_nodes(pairs, end))
            for end in ("entity_id", "neighbour")
        )
        mention_idx = encode_ids(links, "mention_id", "mention_id")
        is_initial = links["is_start"].to_numpy()
        initial_assignments = np.full(len(rows), -1)
        initial_assignments[mention_idx[is_initial]] = node_idx[is_initial]
        winners = np.empty(0, np.int64)
        for _ in range(passes):
            assignments = initial_assignments.copy()
            assignments[mention_idx[winners]] = node_idx[winners]
            assignment_counts = np.bincount(
                assignments[assignments >= 0], minlength=len(node_keys)
            )
            support_counts = np.bincount(src, assignment_counts[dst], len(node_keys))[
                node_idx
            ]
            has_self_support = np.isin(
                assignments[mention_idx] * len(node_keys) + node_idx,
                dst * len(node_keys) + src,
            )
            supported = np.flatnonzero(support_counts > has_self_support)
            winners = supported[np.unique(mention_idx[supported], return_index=True)[1]]
        return (
            links.select(["mention_id", "entity_id", "score"])
            .take(winners)
            .to_batches()
        )

    link_rows = candidates.selectExpr(
        "doc_id", "entity_id", "mention_id", "score", "entity_id = start AS is_start"
    )
    documents = link_rows.unionByName(
        related_pairs, allowMissingColumns=True
    ).repartition("doc_id")
    sorted_rows = documents.sortWithinPartitions("doc_id", desc("score"), "entity_id")
    return sorted_rows.mapInArrow(
        relink_partition, "mention_id string, entity_id string, score double"
    )


def _current_choices(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Return (doc_id, mid, entity_id) with the entity assigned to each row's mention in the latest pass."""
    joined = skew_join(
        rows,
        winners.selectExpr("mention_id", "entity_id AS winner"),
        "mention_id",
        "left",
    )
    return joined.selectExpr("doc_id", "mid", "coalesce(winner, start) AS entity_id")


def _phrase_bounds_by_entity(assignments: DataFrame) -> DataFrame:
    """Return (doc_id, neighbour, first, last) with the min and max phrase id assigned to each entity.

    These bounds are enough to check whether any phrase other than a given one is assigned to the entity.
    """
    grouped = assignments.groupBy("doc_id", col("entity_id").alias("neighbour"))
    return grouped.agg(F.min("mid").alias("first"), F.max("mid").alias("last"))


def _supported_winners(
    candidates: DataFrame, pairs: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the highest-scoring supported link for each mention that has one."""
    support = (
        skew_join(pairs, _phrase_bounds_by_entity(assignments), ["doc_id", "neighbour"])
        .groupBy("doc_id", "entity_id")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    supported = skew_join(candidates, support, ["doc_id", "entity_id"]).where(
        "first != mid OR last != mid"
    )
    return first_per_group(
        supported.select("mention_id", "entity_id", "score"),
        ["mention_id"],
        BEST_FIRST_ORDER,
    )


def _scattered_rows(rows: DataFrame, threshold: int) -> DataFrame:
    non_plain = rows.where("NOT is_plain")
    return semi_join(
        non_plain,
        non_plain.groupBy("mention_id")
        .count()
        .where(col("count") > threshold)
        .drop("count"),
    )


def _collapse_scattered_rows(rows: DataFrame, scattered: DataFrame) -> DataFrame:
    """Replace each scattered mention's rows with a single row in its virtual document."""
    virtual_rows = scattered.selectExpr(
        "* EXCEPT (doc_id, mid)", _OWN_DOC_ID, _OWN_MID
    ).distinct()
    return anti_join(rows, scattered.select("mention_id")).unionByName(virtual_rows)


def _with_virtual_documents(assignments: DataFrame, scattered: DataFrame) -> DataFrame:
    """Copy other phrases' assignments from each scattered mention's real documents into its virtual document."""
    context = skew_join(
        scattered, _phrase_bounds_by_entity(assignments), "doc_id"
    ).where("first != mid OR last != mid")
    return assignments.union(context.selectExpr(_OWN_DOC_ID, "first", "neighbour"))
