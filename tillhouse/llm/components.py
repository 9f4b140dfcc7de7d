"""Connected components of a near-duplicate graph by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration draws a new pseudo-random order and contracts every node into the minimum of itself and its neighbours.
This shrinks any graph, even a long chain, by a constant factor on average, so the total cost is a small multiple of
the first iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.runtime import stage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its connected component and return the staged result.

    `nodes` has a unique bigint `node` and an `id`; `edges` has endpoints `a` and `b`. The result has `node`,
    `component` (a representative node) and `smallest` (the minimum non-null id in the component).
    """
    labelled = nodes.select("node", "id").join(_label_components(edges), "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    stats = stage(
        labelled.groupBy("component").agg(
            F.min("id").alias("smallest"), F.count("*").alias("nodes")
        )
    )
    min_ids = stage(stats.filter("nodes > 1").drop("nodes"))
    joined = lookup(
        labelled,
        {"component": min_ids},
        "left",
        spread_by="node",
        typical_rows=stats,
        counted_in="nodes",
    )
    return stage(
        joined.select(
            "node", "component", F.coalesce("smallest", "id").alias("smallest")
        )
    )


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to at most one per node, pointing to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = local_components(len(nodes), endpoints.reshape(2, -1))
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root[is_non_root]]


def local_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest connected node for each node in `range(num_nodes)`. `edges` has shape (2, num_edges)."""
    root = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _label_components(input_edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for non-isolated nodes. Iterations are staged, so executor loss costs only one."""
    edges = _distinct_edges(input_edges, "a", "b")
    mappings = []
    while not edges.isEmpty():
        mapping = _contraction_targets(edges, len(mappings))
        mappings.append(mapping.drop("degree"))
        targets = {
            side: mapping.selectExpr(f"node AS {side}", f"component AS new_{side}")
            for side in "ab"
        }
        degrees = mapping.selectExpr("node AS a", "node AS b", "degree")
        contracted = lookup(
            edges, targets, spread_by="a, b", typical_rows=degrees, counted_in="degree"
        )
        edges = _distinct_edges(contracted, "new_a", "new_b")

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping,
            {"component": labels.toDF("component", "final")},
            "left",
            spread_by="node",
        )
        labels = stage(
            resolved.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _distinct_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    return stage(
        edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .filter("a < b")
        .distinct()
    )


def _contraction_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        # The first iteration uses natural order, so the star graphs from `spanning_edges` collapse immediately.
        return F.xxhash64(F.lit(iteration), column) if iteration else F.col(column)

    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    target = F.min_by("first", sort_key("first"))
    return stage(
        endpoints.groupBy("node").agg(
            target.alias("component"), F.count("*").alias("degree")
        )
    )
