"""Exact edge counts within dense clusters of near-duplicate vectors, without materializing the pairs.

A cluster's core is the set of vectors within half the threshold angle of its centroid. By the triangle inequality,
every pair of core vectors has an edge, so a single sum counts those edges. Only the remaining (fringe) vectors are
compared with the rest of their cluster, in bounded-size tiles that are distributed across tasks and return only counts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.vectors import unit_vectors
from tillhouse.operators.joins import lookup
from tillhouse.runtime import stage

_TILE_ROWS = 2048

# Rounding error must never put a vector in the core. Excluding one is safe, as it is then compared explicitly.
_CORE_MARGIN = 1e-9


def count_edges_within_components(members: DataFrame, threshold: float) -> DataFrame:
    """Return partial counts (`node`, `links`) that sum, per node, to the `copies` of its neighbours in `component`."""
    core_threshold = math.cos(math.acos(threshold) / 2) + _CORE_MARGIN

    @F.arrow_udf("boolean")
    def is_in_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        core_mask = np.zeros(len(vectors), bool)
        for indices, unit_vecs in unit_vectors(vectors):
            centroid = (
                centroids.take(indices).flatten().to_numpy().reshape(unit_vecs.shape)
            )
            core_mask[indices] = (unit_vecs * centroid).sum(
                axis=1
            ) > core_threshold * np.linalg.norm(centroid, axis=1)
        return pa.array(core_mask)

    members = stage(members.select("node", "component", "copies", "vector"))
    with_centroid = lookup(members, {"component": _centres(members)}, spread_by="node")
    members = stage(
        with_centroid.withColumn("in_core", is_in_core("vector", "centre")).drop(
            "centre"
        )
    )

    # Within each cluster, fringe tiles are numbered first, followed by core tiles.
    cluster_stats = members.groupBy("component").agg(
        F.expr("sum(IF(in_core, copies, 0)) AS core_copies"),
        F.expr(f"ceil(count_if(NOT in_core) / {_TILE_ROWS}) AS fringe_tiles"),
        F.expr(f"ceil(count_if(in_core) / {_TILE_ROWS}) AS core_tiles"),
    )
    members = lookup(members, {"component": stage(cluster_stats)}, spread_by="node")
    core_counts = members.filter("in_core").selectExpr(
        "node", "core_copies - copies AS links"
    )

    def count_edges(tile_pair: pa.Table) -> pa.Table:
        return _count_edges_between_tiles(tile_pair, threshold)

    tile_expr = "IF(in_core, fringe_tiles + pmod(xxhash64(node), core_tiles), pmod(xxhash64(node), fringe_tiles))"
    paired_tiles_expr = "sequence(0, fringe_tiles + IF(in_core, 0, core_tiles) - 1)"
    fringe_counts = (
        members.filter("fringe_tiles > 0")
        .selectExpr("*", f"{tile_expr} AS tile", f"explode({paired_tiles_expr}) AS met")
        .selectExpr(
            "node",
            "copies",
            "vector",
            "tile",
            "component",
            "least(tile, met) low",
            "greatest(tile, met) high",
        )
        .groupBy("component", "low", "high")
        .applyInArrow(count_edges, "node bigint, links bigint")
    )
    return core_counts.union(fringe_counts)


def _centres(members: DataFrame) -> DataFrame:
    """Sum the unit vectors per `component`, pre-aggregating each batch to keep the shuffle small for large clusters."""
    partial_sums = members.select("component", "vector").mapInArrow(
        _sum_cluster_vectors, "component bigint, sum array<double>"
    )
    exploded = partial_sums.select(
        "component", F.posexplode("sum").alias("axis", "value")
    )
    axis_sums = exploded.groupBy("component", "axis").agg(F.sum("value").alias("sum"))
    sorted_sums = F.array_sort(F.collect_list(F.struct("axis", "sum")))
    return stage(axis_sums.groupBy("component").agg(sorted_sums["sum"].alias("centre")))


def _sum_cluster_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indices, unit_vecs in unit_vectors(batch["vector"]):
            components, component_idx = np.unique(
                batch["component"].to_numpy()[indices], return_inverse=True
            )
            sums = np.zeros((len(components), unit_vecs.shape[1]))
            np.add.at(sums, component_idx, unit_vecs)
            yield pa.record_batch(
                {"component": components, "sum": pa.array(list(sums))}
            )


def _count_edges_between_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    ((_, unit_vecs),) = unit_vectors(tile_pair["vector"].combine_chunks())
    copies = tile_pair["copies"].to_numpy()
    tile_ids = tile_pair["tile"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(tile_ids == tile_pair[side][0].as_py())
        for side in ("low", "high")
    )
    adjacency = unit_vecs[low_idx] @ unit_vecs[high_idx].T >= threshold
    if tile_pair["low"][0] == tile_pair["high"][0]:
        adjacency = np.triu(adjacency, 1)
    edge_counts = np.zeros(len(tile_pair), np.int64)
    edge_counts[low_idx] += adjacency @ copies[high_idx]
    edge_counts[high_idx] += copies[low_idx] @ adjacency
    return pa.table({"node": tile_pair["node"], "links": edge_counts})
