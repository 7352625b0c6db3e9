"""Graph algorithms built from joins and aggregations, using a logarithmic number of iterations.

Each iteration is checkpointed to shared storage to truncate lineage and limit recomputation after
executor loss to one iteration. A checkpoint is deleted as soon as the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    struct,
    when,
)

from waybill.operators.joins import with_group_aggregates
from waybill.session import materialize, release


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Chains shrink geometrically, so even long ones converge quickly.
    """
    endpoints = [
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    ]
    edges = materialize(
        links.filter(col(src_col) != col(dst_col)).select(endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = _checkpoint_iteration(edges, _small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by `cost`, breaking ties by fewest `legs`.

    `edges` has `source`, `target` and a positive `cost`, which is an integer so ties are exact.
    Each iteration doubles the maximum number of legs, until no shortest path reaches that limit.
    """
    # Zero-cost self-loops let a single join both extend and retain the existing paths.
    self_loops = (
        edges.select("target").distinct().select("target", "target", lit(0), lit(0))
    )
    single_legs = edges.select("source", "target", "cost", lit(1).alias("legs"))
    paths = materialize(single_legs.union(self_loops))
    totals = [(col(f"first.{c}") + col(f"then.{c}")).alias(c) for c in ("cost", "legs")]
    max_legs = 1
    while not paths.filter(col("legs") == max_legs).isEmpty():
        extended = _join_consecutive_walks(paths).agg(
            F.min(struct(*totals)).alias("best")
        )
        paths = _checkpoint_iteration(
            paths, extended.select("source", "target", "best.*")
        )
        max_legs *= 2
    return paths.filter(col("source") != col("target"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`. Scores sum to 1.

    `edges` has `source`, `target` and a positive `weight`. A score is proportional to the damped
    sum of all walks ending at the node, even when dangling nodes redistribute theirs uniformly.
    Each iteration quadruples the walk length, so four are equivalent to 256 power iterations.
    This needs one row per connected node pair, which suits a reference table such as cities.
    """
    out_weight = F.sum("weight").alias("outgoing")
    transitions = with_group_aggregates(
        edges, ["source"], [out_weight], spread_by="target"
    ).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("flow")
    )
    # A virtual null source with a self-loop lets walks start at any step, summing over all lengths.
    source_edges = nodes.select(lit(None), explode(array("node", lit(None))), lit(1.0))
    walks = materialize(transitions.union(source_edges.distinct()))
    flow = F.sum(col("first.flow") * col("then.flow")).alias("flow")
    walk_length = 1
    while damping**walk_length > tolerance:
        doubled = _join_consecutive_walks(walks).agg(flow)
        walks = _checkpoint_iteration(walks, _join_consecutive_walks(doubled).agg(flow))
        walk_length *= 4

    visits = walks.filter(isnull("source") & isnotnull("target"))
    score = col("flow") / visits.agg(F.sum("flow")).scalar()
    return visits.select(col("target").alias("node"), score.alias("score"))


def _checkpoint_iteration(previous: DataFrame, current: DataFrame) -> DataFrame:
    checkpointed = materialize(current)
    release(previous)
    return checkpointed


def _join_consecutive_walks(walks: DataFrame) -> GroupedData:
    """Join each walk (`first`) to its continuations (`then`) and group by the outer endpoints."""
    join_condition = col("first.target").eqNullSafe(col("then.source"))
    joined = walks.alias("first").join(walks.alias("then"), join_condition)
    return joined.groupBy("first.source", "then.target")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.min(least("node", "neighbour")).alias("low")
    return (
        with_group_aggregates(
            _neighbours(edges), ["node"], [min_node], spread_by="neighbour"
        )
        .filter(col("neighbour") > col("node"))
        .select(col("neighbour").alias("high"), "low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    leaf = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        with_group_aggregates(
            edges, ["high"], [F.min("low").alias("least")], spread_by="low"
        )
        .select(leaf.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _neighbours(edges)
        .groupBy("node")
        .agg(
            (bool_or(col("neighbour") < col("node")) & (count("*") > 1)).alias("inner")
        )
        .filter(col("inner"))
        .isEmpty()
    )


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "low", "high", "high", "low").alias("node", "neighbour")
    )
