"""Graph algorithms on the correlation network, where nodes are tickers and edges are correlated pairs.

The anchor is adjacent to most nodes, so to avoid skew no step collects a node's edges: each is a salted join
or an aggregation with map-side combine. Every iteration is checkpointed to shared scratch storage, which
truncates lineage and lets a job survive executor loss without starting over.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.operators.pairs import PAIR_KEYS
from lockstep.operators.partitioning import salted_join
from lockstep.sources.scratch import IterationStore, materialize

# Each date is a separate graph.
_NODE_KEY = ["price_date", "node"]


def _run_boruvka_passes(edges: DataFrame) -> Iterator[DataFrame]:
    """Run Boruvka's algorithm on edges between `node` and `other`. Each edge must have a unique `rank`.

    In each pass, every node selects its lowest-ranked edge and those edges are contracted. This at least halves
    the node count, regardless of graph diameter. Each pass yields every node's selected `rank` and new `root`.
    """
    checkpoints = IterationStore()
    edges = checkpoints.store(edges)
    while not edges.isEmpty():
        directed_edges = edges.selectExpr(
            "price_date", "stack(2, node, other, other, node) AS (node, root)", "rank"
        )
        min_edges = directed_edges.groupBy(*_NODE_KEY).agg(
            F.expr("min(struct(rank, root)) AS pick"), F.count("*").alias("degree")
        )
        components = _resolve_root_nodes(
            min_edges.select(*_NODE_KEY, "degree", "pick.*")
        )
        yield components
        for endpoint, other_endpoint in (("node", "other"), ("other", "node")):
            roots = components.selectExpr(
                "price_date",
                f"node AS {endpoint}",
                f"root AS {endpoint}_root",
                "degree",
            )
            edges = salted_join(
                edges, roots, ["price_date", endpoint], other_endpoint, size="degree"
            ).drop("degree")
        endpoint_exprs = (
            "least(node_root, other_root) AS node",
            "greatest(node_root, other_root) AS other",
        )
        edges = checkpoints.store(
            edges.filter("node_root != other_root")
            .selectExpr("price_date", *endpoint_exprs, "rank")
            .groupBy(*_NODE_KEY, "other")
            .agg(F.min("rank").alias("rank"))
        )


def _resolve_root_nodes(min_edges: DataFrame) -> DataFrame:
    """Resolve each node's `root` by pointer jumping. The root is the smaller of two nodes that point to each other."""
    checkpoints = IterationStore()

    def jump_pointers(pointers: DataFrame, *update_exprs: str) -> DataFrame:
        """Advance each unresolved node's pointer from its parent to its grandparent."""
        parents = pointers.selectExpr(
            "price_date", "node AS root", "root AS next", "arrived AS next_arrived"
        )
        joined = salted_join(
            pointers.filter("NOT arrived"), parents, ["price_date", "root"], "node"
        )
        return checkpoints.store(
            joined.selectExpr(*_NODE_KEY, "degree", "rank", *update_exprs).unionByName(
                pointers.filter("arrived")
            )
        )

    pointers = checkpoints.store(min_edges.withColumn("arrived", F.lit(False)))
    pointers = jump_pointers(
        pointers,
        "IF(next = node, least(node, root), next) AS root",
        "next = node AS arrived",
    )
    while not pointers.filter("NOT arrived").isEmpty():
        pointers = jump_pointers(pointers, "next AS root", "next_arrived AS arrived")
    return pointers


def find_correlation_clusters(
    correlations: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Find each date's connected components of tickers, using correlations of at least `threshold` as edges."""
    edges = correlations.filter(F.col("correlation") >= threshold).selectExpr(
        "price_date",
        "ticker_a AS node",
        "ticker_b AS other",
        "struct(ticker_a, ticker_b) AS rank",
    )
    tickers = correlations.selectExpr(
        "price_date", "stack(2, ticker_a, ticker_b) AS ticker"
    ).distinct()
    checkpoints = IterationStore()
    assignments = checkpoints.store(tickers.withColumn("node", F.col("ticker")))
    for components in _run_boruvka_passes(edges):
        joined = salted_join(
            assignments,
            components.select(*_NODE_KEY, "root"),
            _NODE_KEY,
            "ticker",
            how="left",
        )
        assignments = checkpoints.store(
            joined.selectExpr("price_date", "ticker", "coalesce(root, node) AS node")
        )
    clusters = assignments.groupBy(*_NODE_KEY).agg(
        F.min("ticker").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return salted_join(
        assignments, materialize(clusters), _NODE_KEY, "ticker", size="cluster_size"
    ).drop("node")


def build_max_spanning_forest(correlations: DataFrame) -> DataFrame:
    """Build the maximum spanning forest of a single date's correlations, breaking ties by ticker."""
    rank_expr = "struct(-round(correlation, 9) AS weakness, ticker_a, ticker_b, correlation) AS rank"
    edges = correlations.filter("correlation IS NOT NULL").selectExpr(
        "price_date", "ticker_a AS node", "ticker_b AS other", rank_expr
    )
    forest_edges = [
        components.select("rank") for components in _run_boruvka_passes(edges)
    ] or [edges.select("rank")]
    return (
        reduce(DataFrame.union, forest_edges)
        .select("rank.*")
        .select(*PAIR_KEYS, "correlation")
        .distinct()
    )


def find_contagion_paths(
    correlations: DataFrame, anchor: str = DEFAULTS.anchor, threshold: float = 0.3
) -> DataFrame:
    """Find tickers reachable from the anchor through a single date's correlations of at least `threshold`.

    `hops` is the shortest path length and `strength` is the maximum product of correlations over any path. Each
    iteration extends only the paths improved by the previous one. Weights are capped at 1, so cycles never improve a path.
    """
    edges = (
        correlations.filter(F.col("correlation") >= threshold)
        .selectExpr(
            "stack(2, ticker_a, ticker_b, ticker_b, ticker_a) AS (ticker, next)",
            "least(correlation, 1) AS link",
        )
        .filter(F.col("next") != anchor)
    )
    # The anchor's many edges seed the search and are excluded from the iterative joins.
    anchor_edges = edges.filter(F.col("ticker") == anchor)
    other_edges = edges.filter(F.col("ticker") != anchor)
    checkpoints = IterationStore()
    visited = checkpoints.store(
        anchor_edges.selectExpr(
            "next AS ticker", "1 AS hops", "link AS strength", "true AS improved"
        )
    )
    while not (frontier := visited.filter("improved")).isEmpty():
        current_paths = visited.selectExpr(
            "ticker", "hops", "strength", "strength AS before"
        )
        candidate_paths = frontier.join(other_edges, "ticker").selectExpr(
            "next", "hops + 1", "strength * link", "-1D"
        )
        visited = checkpoints.store(
            current_paths.union(candidate_paths)
            .groupBy("ticker")
            .agg(
                F.expr("min(hops) AS hops"),
                F.expr("max(strength) AS strength"),
                F.expr("max(strength) > max(before) AS improved"),
            )
        )
    return visited.drop("improved")
