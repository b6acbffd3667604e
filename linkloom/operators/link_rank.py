"""PageRank (Brin and Page, 1998) with a guaranteed error bound on every rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from linkloom.operators.skew import skew_join
from linkloom.sources.scratch import drop_materialized, materialize

STEPS_PER_BLOCK = 6
EXTRAPOLATED_BLOCK = 3
MAX_BLOCKS = 100
HUB_DEGREE = 2000


def link_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute PageRank and return (node, in_degree, out_degree, link_rank).

    Expects distinct `node` values and distinct (source, target) edges between them. Ranks are normalized to a
    mean of 1, and dangling nodes distribute their rank across all nodes. The exact solution is the vector r whose
    residual r - inflow(r) is the same at every node. Iteration stops once the relative spread of the residuals is
    within `tolerance`, which bounds the relative error of every rank by the same amount.
    """
    edges = materialize(edges)
    # Numeric ids join faster than strings. Materializing them keeps them stable across task retries.
    degrees = materialize(
        _compute_degrees(nodes, edges).withColumn("id", monotonically_increasing_id())
    )
    transitions = materialize(_transition_weights(edges, degrees, damping))
    drop_materialized(edges)

    ranks = degrees.withColumn("rank", lit(1.0))
    non_dangling_ratio, has_hub = degrees.selectExpr(
        "avg(int(out_degree > 0))", f"max(out_degree) > {HUB_DEGREE}"
    ).first()
    base_rank = 1 - damping * (non_dangling_ratio or 0)
    for block in range(1, MAX_BLOCKS + 1):
        start_ranks = ranks
        for _ in range(STEPS_PER_BLOCK):
            ranks = _power_iteration_step(ranks, transitions, base_rank, has_hub)
        ranks = end_ranks = materialize(ranks)
        min_gap, max_gap, base_rank, mean_rank = ranks.selectExpr(
            "min(gap)", "max(gap)", "avg(gap)", "avg(rank)"
        ).first()
        if mean_rank is None or 0 < max_gap <= min_gap * (1 + tolerance):
            normalized_ranks = ranks.select(
                "id", (col("rank") / (mean_rank or 1)).alias("link_rank")
            )
            return degrees.join(normalized_ranks, "id").drop("id")
        if block == EXTRAPOLATED_BLOCK:
            ranks = materialize(
                _extrapolate(start_ranks, end_ranks, damping**STEPS_PER_BLOCK)
            )
            drop_materialized(end_ranks)
        drop_materialized(start_ranks)
    raise RuntimeError(
        f"the ranks did not settle within {MAX_BLOCKS * STEPS_PER_BLOCK} steps"
    )


def _compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, target, 1, 0, source, 0, 1) AS (node, incoming, outgoing)"
    )
    totals = (
        endpoints.union(nodes.selectExpr("node", "0", "0"))
        .groupBy("node")
        .sum("incoming", "outgoing")
    )
    return totals.toDF("node", "in_degree", "out_degree")


def _transition_weights(
    edges: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Compute the fraction of its rank that each `id` contributes to each `receiver`.

    Zero-weight self-loops ensure that every node appears in every iteration.
    """
    with_source = skew_join(
        edges, degrees.withColumnRenamed("node", "source"), "source"
    )
    with_target = skew_join(
        with_source, degrees.selectExpr("node AS target", "id AS receiver"), "target"
    )
    weights = with_target.select(
        "id", "receiver", (damping / col("out_degree")).alias("share")
    )
    return weights.union(degrees.select("id", "id", lit(0.0)))


def _power_iteration_step(
    ranks: DataFrame, transitions: DataFrame, base_rank: float, has_hub: bool
) -> DataFrame:
    """Compute the next ranks and each node's residual `gap`: its previous rank minus its inflow."""
    inflow = "sum(rank * share)"
    prev_rank = "sum(if(id = receiver, rank, 0))"
    # Reuse the previous iteration's partitioning of the ranks unless a hub node requires a skew join.
    contribs = (
        skew_join(transitions, ranks, "id")
        if has_hub
        else transitions.join(ranks.hint("merge"), "id")
    )
    new_ranks = contribs.groupBy("receiver").agg(
        expr(f"{base_rank!r}D + {inflow}"), expr(f"{prev_rank} - {inflow}")
    )
    return new_ranks.toDF("id", "rank", "gap")


def _extrapolate(
    start_ranks: DataFrame, end_ranks: DataFrame, decay: float
) -> DataFrame:
    """Remove the error component that shrinks only by a factor of `decay` per block, as in closed cycles of pages.

    This is the power extrapolation method of Haveliwala et al. (2003).
    """
    joined_df = end_ranks.join(start_ranks.selectExpr("id", "rank AS start"), "id")
    return joined_df.select(
        "id", ((col("rank") - decay * col("start")) / (1 - decay)).alias("rank")
    )
