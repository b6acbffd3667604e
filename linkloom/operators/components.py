"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from linkloom.operators.frames import union_all
from linkloom.operators.skew import skew_join
from linkloom.sources.scratch import (
    drop_materialized,
    keeps_only_result,
    materialize,
    materialize_all,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCHES_PER_CHUNK = 50


def edges_from_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Build (node, parent) edges connecting all `node`s that share a `key`, with one edge per row, not per pair."""
    node_keys = materialize(node_keys)
    min_nodes = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("parent"), count("*").alias("n"))
        .where("n > 1")
    )
    return skew_join(node_keys, min_nodes, "key").select("node", "parent")


def assign_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, cluster_id, cluster_size) for distinct `node`s. A cluster's id is its minimum node."""
    node_roots = component_roots(edges)
    sizes = node_roots.groupBy("parent").agg((count("*") + 1).alias("size"))
    assignments = skew_join(node_roots, sizes, "parent").unionByName(
        sizes.withColumn("node", col("parent"))
    )
    return nodes.join(assignments, "node", "left").selectExpr(
        "node",
        "coalesce(parent, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


@keeps_only_result
def component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, parent) for every non-root node, where the parent is the minimum node of its component.

    Each iteration roughly halves path lengths without adding edges. Only the minimum of each neighbourhood is
    needed, so a high-degree node's edges are never collected in one task. Converged components are excluded
    from later iterations.
    """
    edges = edges.where("node != parent")
    converged, intermediates = [], []
    while True:
        # Local contraction depends on row order, so materialize the result before any shuffle reads it.
        edges = materialize(edges.mapInArrow(_contract_locally, edges.schema))
        drop_materialized(*intermediates)
        unconverged = materialize(_unconverged_parents(edges))
        if unconverged.isEmpty():
            return union_all([*converged, edges])
        converged_edges, large_star_edges = materialize_all(
            skew_join(edges, unconverged, "parent", "left_anti"),
            _large_star(skew_join(edges, unconverged, "parent", "left_semi")),
        )
        converged.append(converged_edges)
        edges, intermediates = _small_star(large_star_edges), [
            edges,
            unconverged,
            large_star_edges,
        ]


def _unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return the parents in components that are not yet stars, i.e. where a child has more than one edge."""
    endpoints = edges.selectExpr("node", "true AS is_child").union(
        edges.selectExpr("parent", "false")
    )
    internal_nodes = (
        endpoints.groupBy("node")
        .agg((bool_or("is_child") & (count("*") > 1)).alias("is_busy"))
        .where("is_busy")
    )
    return (
        skew_join(edges, internal_nodes, "node", "left_semi")
        .selectExpr("explode(array(node, parent)) AS parent")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "smallest")
    return skew_join(edges, min_parents, "parent", "left").selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and all its other parents, to its minimum parent."""
    joined = skew_join(
        edges, edges.groupBy("node").agg(F.min("parent").alias("smallest")), "node"
    )
    new_edges = joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
    # Rebalancing co-locates edges by parent for local contraction, while still splitting skewed partitions.
    return new_edges.distinct().hint("rebalance", "parent")


def _contract_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the components within each bounded chunk of edges into stars, to reduce the number of iterations."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        node_ids = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
        ).sort()
        endpoints = np.stack(
            [
                pc.index_in(edges[column], node_ids).to_numpy()
                for column in ("node", "parent")
            ]
        )
        root = np.arange(len(node_ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(node_ids)))
        star_edges = {
            "node": node_ids.take(children),
            "parent": node_ids.take(root[children]),
        }
        yield pa.RecordBatch.from_pydict(star_edges, edges.schema)
