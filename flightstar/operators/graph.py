"""Graph algorithms implemented as iterative joins. Edges must have non-null `src` and `dst` columns.

State is checkpointed to shared storage to truncate lineage and limit recomputation after an executor failure.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstar.operators.joins import join_lookup
from flightstar.storage import checkpoint, materialize

STEPS_PER_CHECKPOINT = 5

# Enables skew join splitting for high-degree nodes even when the state is partitioned by node; see `join_lookup`.
SAME_HASH_SQL = "xxhash64(string(src)) = xxhash64(string(node))"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node ID in its connected component. Self-loops are dropped.

    Each iteration contracts every node into the lowest-hashed node among itself and its neighbours, then repeats on
    the contracted graph with a new hash. An iteration is expected to remove a constant fraction of the nodes, so even
    long chains take O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Alternate iterations compare node IDs instead of hashes, which collapses a star centred on its smallest node in
    one step.
    """
    # Materialize as tables: a checkpoint retains the join size estimate, which would be cubed on every iteration.
    graph = materialize(_to_undirected(edges))
    contractions = []
    while not graph.isEmpty():
        node_key, other_key = (
            f"struct(xxhash64({len(contractions)}, {col}), {col} AS node)"
            for col in ("node", "other")
        )
        leader_sql = (
            f"min(least({node_key}, {other_key})).node"
            if len(contractions) % 2
            else "min(least(node, other))"
        )
        neighbours = graph.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
        leaders = checkpoint(
            neighbours.groupBy("node").agg(F.expr(f"{leader_sql} AS leader"))
        )
        contractions.append(leaders)
        graph = materialize(
            _to_undirected(_relabel(_relabel(graph, "src", leaders), "dst", leaders))
        )

    if not contractions:
        return graph.selectExpr("src AS node", "dst AS component")
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "leader", labels)
    labels = materialize(labels)
    component_ids = labels.groupBy("leader").agg(F.expr("min(node) AS component"))
    return join_lookup(labels, component_ids, ["leader"]).select("node", "component")


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its total `outbound` weight and PageRank `score`. Edges must have a positive `weight`.

    Sinks (nodes without outgoing edges) distribute their score uniformly. Sink and teleport mass are routed through a
    virtual node with a null ID, so each iteration is one join and aggregation, with no total collected to the driver.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    endpoints = edges.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
    nodes = materialize(
        endpoints.groupBy("node").agg(F.expr("coalesce(sum(weight), 0) AS outbound"))
    )
    node_count, sink_count = nodes.agg(
        F.expr("count(*)"), F.expr("count_if(outbound = 0)")
    ).first()
    uniform = 1 / max(node_count, 1)

    with_outbound = join_lookup(edges, nodes.withColumnRenamed("node", "src"), ["src"])
    normalised = with_outbound.selectExpr(
        "src", "dst", f"{damping}D * weight / outbound AS share"
    ).unionByName(
        nodes.selectExpr("NULL AS src", "node AS dst", f"{uniform}D AS share")
    )
    sink_edges = join_lookup(
        normalised,
        nodes.filter("outbound = 0").selectExpr("node AS dst"),
        ["dst"],
        "left_semi",
    )
    virtual_edges = sink_edges.groupBy("src").agg(
        F.expr("NULL AS dst"), F.expr(f"{damping}D * sum(share) AS share")
    )
    transitions = materialize(normalised.unionByName(virtual_edges))

    virtual_node = edges.sparkSession.sql(
        f"SELECT NULL AS node, {1 - damping + damping * sink_count * uniform}D AS score"
    )
    scores = nodes.selectExpr("node", f"{uniform}D AS score").unionByName(virtual_node)
    updated_score = F.expr(
        f"sum(score * share) + if(dst IS NULL, {1 - damping}D, 0) AS score"
    )
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(
            scores, F.expr(f"src <=> node AND {SAME_HASH_SQL}")
        )
        scores = (
            contributions.groupBy("dst")
            .agg(updated_score)
            .withColumnRenamed("dst", "node")
        )
        if iteration % STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join(scores, "node")


def shortest_path_costs(
    sources: DataFrame, edges: DataFrame, cost_sql: Mapping[str, str]
) -> DataFrame:
    """Return the minimum costs of reaching each `node` from `sources` over paths of any length.

    `sources` has a `node` column and one column per cost. `cost_sql` computes each cost at an edge's `dst` from the
    cost at its `src` and the edge's columns, or null if the edge cannot be traversed. Costs are minimised independently
    and must not decrease along an edge. Each iteration propagates only from nodes that improved, until convergence.
    """
    costs = list(cost_sql)
    state = checkpoint(sources.selectExpr("node", *costs, "true AS improved"))
    # Self-loops carry each node's costs forward, so an iteration reads the state once and iterations can be chained.
    nodes = edges.select("dst").union(state.select("node")).distinct()
    self_loops = nodes.selectExpr("dst AS src", "dst", "true AS stays")
    all_edges = materialize(
        edges.withColumn("stays", F.lit(False)).unionByName(
            self_loops, allowMissingColumns=True
        )
    )

    min_costs = [
        F.expr(f"min(if(stays, {cost}, {cost_sql[cost]})) AS {cost}") for cost in costs
    ]
    previous_costs = [
        F.expr(f"min({cost}) FILTER (WHERE stays) AS old_{cost}") for cost in costs
    ]
    has_improved = " OR ".join(f"{cost} IS DISTINCT FROM old_{cost}" for cost in costs)
    while not state.filter("improved").isEmpty():
        for _ in range(STEPS_PER_CHECKPOINT):
            candidates = all_edges.join(
                state, F.expr(f"src = node AND {SAME_HASH_SQL} AND (stays OR improved)")
            )
            state = candidates.groupBy("dst").agg(*min_costs, *previous_costs)
            state = state.selectExpr(
                "dst AS node", *costs, f"{has_improved} AS improved"
            )
        state = checkpoint(state)
    return state.dropna(how="all", subset=costs).drop("improved")


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _relabel(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Map the node IDs in `column` to their leaders, leaving unmatched IDs unchanged."""
    joined = join_lookup(
        rows, leaders.selectExpr(f"node AS {column}", "leader AS _new"), [column]
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
