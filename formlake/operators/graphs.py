"""Iterative graph algorithms for chains and components of any size.

Each iteration is checkpointed to shared storage, which keeps query plans short and limits the cost of
a lost executor to one task. A checkpoint is deleted as soon as no later iteration reads it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.operators.relational import look_up, union_all
from formlake.scratch import Scratch

_ITERATIONS_BEFORE_POINTER_JUMPING = 5


def chain_ends(edges: DataFrame) -> DataFrame:
    """Find each node's terminal node, given ``(node, next)`` edges with at most one outgoing edge per node.

    Returns ``(node, end, hops)``; ``end`` and ``hops`` are null for nodes that lead into a cycle.
    Pointer jumping doubles the distance covered in each iteration. If an unresolved node can still be
    resolved, some node on its path resolves in the next iteration; so once an iteration resolves no
    nodes, all remaining paths lead into cycles.
    """
    scratch = Scratch(edges.sparkSession, "chain-ends")
    is_unresolved = ~F.col("done")
    state = edges.select(
        "node",
        "next",
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("done"),
    )
    prev_unresolved_count = None
    while True:
        successors = state.selectExpr(
            "node AS next", "next AS beyond", "hops AS more", "done AS arrived"
        )
        updated = state.filter(is_unresolved).join(successors, "next", "left")
        updated = updated.selectExpr(
            "node",
            "coalesce(beyond, next) AS next",
            "hops + coalesce(more, 0) AS hops",
            "coalesce(arrived, true) AS done",
        )
        state = scratch.advance("state", state.filter("done").unionByName(updated))
        unresolved_count = state.filter(is_unresolved).count()
        if unresolved_count in (0, prev_unresolved_count):
            return state.selectExpr(
                "node", "if(done, next, NULL) AS end", "if(done, hops, NULL) AS hops"
            )
        prev_unresolved_count = unresolved_count


def walk_chains(nodes: DataFrame) -> DataFrame:
    """Traverse each chain from its start node until it ends or reaches an already visited node.

    ``nodes`` has ``(chain, node, next, weight, starts)``, with at most one start node per chain. Returns
    the visited nodes as ``(chain, node, weight, step, weight_before)``, with ``step`` starting at 1.

    Uses pointer jumping: after iteration k, the first 2**k steps are known and ``next`` points 2**k steps
    ahead, so one iteration resolves the next 2**k steps. Finished chains are excluded from later iterations.
    """
    scratch = Scratch(nodes.sparkSession, "chain-walk")
    state = nodes.selectExpr(
        "chain",
        "node",
        "weight",
        "next IS NOT NULL AS continues",
        "next",
        "weight AS weight_ahead",
        "if(starts, 1L, NULL) AS step",
        "if(starts, 0L, NULL) AS weight_before",
    )
    visited = []
    for stride in (2**k for k in count()):
        is_frontier = (F.col("step") == stride) & F.col("continues")
        state = scratch.keep(state)
        visited.append(state.filter(F.col("step") > stride // 2))
        if state.filter(is_frontier).isEmpty():
            return union_all(visited).select(
                "chain", "node", "weight", "step", "weight_before"
            )

        active_chains = state.join(
            state.filter(is_frontier).select("chain"), "chain", "left_semi"
        )
        visit = F.struct(
            (F.col("step") + stride).alias("step"),
            (F.col("weight_before") + F.col("weight_ahead")).alias("weight_before"),
        )
        first_visits = (
            state.filter(F.col("step").isNotNull())
            .groupBy(F.col("next").alias("node"))
            .agg(F.min(visit).alias("arrival"))
        )
        successors = state.selectExpr(
            "node AS next", "next AS beyond", "weight_ahead AS weight_beyond"
        )
        state = active_chains.join(first_visits, "node", "left").join(
            successors, "next", "left"
        )
        state = state.selectExpr(
            "chain",
            "node",
            "weight",
            "continues",
            "beyond AS next",
            "weight_ahead + weight_beyond AS weight_ahead",
            "coalesce(step, arrival.step) AS step",
            "coalesce(weight_before, arrival.weight_before) AS weight_before",
        )


def reachable(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``seeds`` over ``(node, next)`` edges, including the seeds.

    Starts with a breadth-first search, which is cheapest for a typical shallow hierarchy. If that
    doesn't converge quickly, pointer jumping is added: each node gets a shortcut edge from one of its
    ancestors, whose length doubles in each iteration, so long chains also need few iterations.
    """
    scratch = Scratch(edges.sparkSession, "reachable")
    edges = scratch.keep(edges)
    visited = seeds.select("node", F.lit(True).alias("fresh"))
    shortcuts = edges.groupBy("next").agg(F.min("node").alias("node"))
    for iteration in count():
        out_edges = edges.join(visited.filter("fresh"), "node", "left_semi")
        if iteration >= _ITERATIONS_BEFORE_POINTER_JUMPING:
            first_hop, second_hop = (
                shortcuts.withColumnRenamed(endpoint, "via")
                for endpoint in ("next", "node")
            )
            shortcuts = scratch.advance(
                "shortcuts",
                look_up(second_hop, first_hop, ["via"]).select("node", "next"),
            )
            out_edges = out_edges.unionByName(
                shortcuts.join(visited, "node", "left_semi")
            )
        candidates = visited.withColumn("fresh", F.lit(False)).union(
            out_edges.select("next", F.lit(True))
        )
        visited = scratch.advance(
            "found", candidates.groupBy("node").agg(F.bool_and("fresh").alias("fresh"))
        )
        if visited.filter("fresh").isEmpty():
            return visited.select("node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the undirected graph with ``(a, b)`` edges.

    The root of a component is its smallest node. Large-star and small-star steps alternate until
    every component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014). Each step is a per-node min aggregation and a join, so adjacency lists are never collected.
    """
    scratch = Scratch(edges.sparkSession, "components")
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    graph = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    graph = scratch.advance(
        "links", graph.filter(high != low).distinct().withColumn("moved", F.lit(True))
    )

    def get_min_neighbours(df: DataFrame, join_key: str) -> DataFrame:
        return df.groupBy(high.alias(join_key)).agg(F.min(low).alias("least"))

    while not graph.filter("moved").isEmpty():
        large_star = look_up(
            graph, get_min_neighbours(graph, "low"), ["low"], "left"
        ).select(
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
        )
        small_star = look_up(
            large_star, get_min_neighbours(large_star, "high"), ["high"]
        ).select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
            (F.col("moved") | (low != min_neighbour)).alias("moved"),
        )
        graph = scratch.advance(
            "links",
            small_star.groupBy(high, low).agg(F.bool_or("moved").alias("moved")),
        )
    return graph.select(high.alias("node"), low.alias("root"))
