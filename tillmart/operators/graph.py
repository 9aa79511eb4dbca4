"""Connected components and PageRank for undirected graphs, implemented as iterative joins and aggregations.

Intermediate state is checkpointed to shared storage, which truncates the lineage and survives executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.frames import union_all
from tillmart.operators.joins import skew_join
from tillmart.sources.storage import materialize

# The edges of a high-degree node are split into shards of this size, and its score is replicated to each shard.
LINKS_PER_SHARD = 100_000

# Number of PageRank iterations between checkpoints. The edges are shuffled only once per interval.
CHECKPOINT_INTERVAL = 8


def _symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    both_directions = F.expr(
        "array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour))"
    )
    return edges.select(F.inline(both_directions), *columns)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    hashed_nodes = (
        F.expr(f"struct(xxhash64({seed}, {col}) AS lot, {col} AS node)")
        for col in ("node", "neighbour")
    )
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(F.least(*hashed_nodes))["node"].alias("component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every endpoint of the edges (a, b). A component's ID is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020): every node is merged into a representative,
    which shrinks the graph by a constant factor per iteration, regardless of its diameter.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    levels = []
    while not levels or not edges.isEmpty():
        representatives = _choose_representatives(edges, seed=len(levels))
        levels.append(representatives)
        for endpoint in "ab":
            edges = skew_join(
                edges, representatives.toDF(endpoint, f"merged_{endpoint}"), endpoint
            )
        endpoints = F.least("merged_a", "merged_b").alias("a"), F.greatest(
            "merged_a", "merged_b"
        ).alias("b")
        edges = materialize(
            edges.select(*endpoints).filter("a != b").distinct(), "edges"
        )
    components = levels.pop()
    for representatives in reversed(levels):
        resolved = skew_join(
            representatives, components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank over the edges (a, b, weight) and return (node, links, score). Exact scores average 1.

    Iterates until every node's residual is at most ``tolerance * (1 - damping)``, which guarantees
    that the relative error of each score is at most ``tolerance``.
    """
    transitions = materialize(_build_transitions(materialize(edges, "edges")), "flows")
    nodes = transitions.filter("links IS NOT NULL")
    # In an undirected graph, a node's score is nearly proportional to its weighted degree.
    initial_score = (
        1 - damping + damping * F.col("total") / nodes.agg(F.avg("total")).scalar()
    )
    state = nodes.select(
        "node", "links", initial_score.alias("score"), initial_score.alias("previous")
    )
    weights = _chebyshev_weights(damping)
    while True:
        for weight in islice(weights, CHECKPOINT_INTERVAL):
            state = _page_rank_step(state, transitions, damping, weight)
        state = materialize(state, "scores")
        if state.filter(F.col("residual") > tolerance * (1 - damping)).isEmpty():
            return state.select("node", "links", F.col("previous").alias("score"))


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Compute the transition probability from each node to each of its neighbours.

    Each node also gets a zero-weight self-loop, its only row with a non-null ``links``. The self-loop
    carries the node's own state forward, so each iteration reads the state only once.
    """
    arcs = _symmetrize_edges(edges, "weight")
    nodes = arcs.groupBy("node").agg(
        F.sum("weight").alias("total"), F.count("*").alias("links")
    )
    shard = F.pmod(F.xxhash64("neighbour"), F.ceil(F.col("links") / LINKS_PER_SHARD))
    prob = F.col("weight") / F.col("total")
    return union_all(
        [
            skew_join(arcs, nodes, "node").select(
                "node", shard.alias("shard"), "neighbour", prob.alias("share")
            ),
            nodes.selectExpr(
                "node",
                "0L AS shard",
                "node AS neighbour",
                "0D AS share",
                "links",
                "total",
            ),
        ]
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights, which more than halve the iterations. Requires an undirected graph."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _page_rank_step(
    state: DataFrame, transitions: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Run one PageRank iteration. The returned ``residual`` applies to the ``previous`` score, not the new one."""
    shards = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("links") / LINKS_PER_SHARD) - 1)
    ).alias("shard")
    contributions = (
        state.select("node", "score", "previous", shards)
        .join(transitions, ["node", "shard"])
        .groupBy("neighbour")
        .agg(
            (1 - damping + damping * F.sum(F.col("score") * F.col("share"))).alias(
                "target"
            ),
            F.max("links").alias("links"),
            F.expr("max(score) FILTER (WHERE links IS NOT NULL) AS own"),
            F.expr("max(previous) FILTER (WHERE links IS NOT NULL) AS own_before"),
        )
    )
    return contributions.select(
        F.col("neighbour").alias("node"),
        "links",
        (weight * F.col("target") + (1 - weight) * F.col("own_before")).alias("score"),
        F.col("own").alias("previous"),
        F.abs(F.col("target") - F.col("own")).alias("residual"),
    )
