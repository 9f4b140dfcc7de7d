"""Near-duplicate detection for embeddings: two vectors share an edge if their cosine similarity meets a threshold.

Identical vectors are collapsed into one node, and `projections` finds similar nodes in several sorted passes. A dense
cluster of near duplicates would overflow any window and has too many pairs to materialize. Within dense clusters the
passes therefore only establish connectivity, and `crowds` then computes the exact edge counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.crowds import count_edges_within_components
from tillhouse.llm.projections import (
    ProjectionConfig,
    find_cosine_edges,
    dense_cluster_nodes,
    edges_outside_dense_clusters,
)
from tillhouse.llm.vectors import digests
from tillhouse.operators.joins import lookup
from tillhouse.runtime import releasing_shuffles, stage


def near_duplicate_vectors(
    vectors: DataFrame,
    config: ProjectionConfig = ProjectionConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id column, `n_links` (neighbour count), `component_id` (smallest reachable id) and `kept`.

    Vectors that are null, empty or zero, or contain a null, NaN or infinity, have no edges. Vectors of different
    dimensions never match. Duplicate rows match like any other identical vectors, and every row whose id equals the
    component id is kept. The component id is null only if all its ids are null. Other columns are ignored, and empty
    input yields empty output. The input is read twice and must be deterministic.
    """
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for the filter on `digest`.
    rows = rows.withColumn(
        "digest", F.arrow_udf(digests, "binary").asNondeterministic()("vector")
    )
    with releasing_shuffles(vectors.sparkSession):
        by_vector = rows.filter("digest IS NOT NULL").groupBy("digest", "vector")
        nodes = by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))
        components = _find_components(nodes, config)

    rows = stage(
        rows.select("id", "digest", F.monotonically_increasing_id().alias("row"))
    )
    valid_rows = rows.filter("digest IS NOT NULL")
    labelled_rows = lookup(
        valid_rows,
        {"digest": components},
        spread_by="row",
        typical_rows=nodes,
        counted_in="copies",
    )
    invalid_rows = rows.filter("digest IS NULL").withColumns(
        {"links": F.lit(0), "smallest": F.col("id")}
    )
    return labelled_rows.unionByName(invalid_rows).select(
        F.col("id").alias(id_column),
        F.col("links").alias("n_links"),
        F.col("smallest").alias("component_id"),
        F.col("id").eqNullSafe(F.col("smallest")).alias("kept"),
    )


def _find_components(nodes: DataFrame, config: ProjectionConfig) -> DataFrame:
    """Return a staged table with each `digest`, its per-row degree (`links`) and its component's `smallest` id."""
    edges = find_cosine_edges(nodes, config)
    labels = connected_components(nodes, edges)
    results = (
        nodes.drop("id")
        .join(labels, "node")
        .join(_compute_degrees(nodes, labels, edges, config), "node", "left")
    )
    return stage(
        results.selectExpr(
            "digest", "copies - 1 + coalesce(links, 0) AS links", "smallest"
        )
    )


def _compute_degrees(
    nodes: DataFrame, labels: DataFrame, edges: DataFrame, config: ProjectionConfig
) -> DataFrame:
    """Count each node's edges to rows with other vectors, from the edge list plus exact counts for dense clusters."""
    pairs = edges_outside_dense_clusters(edges).selectExpr(
        "inline(array((a AS node, b AS other), (b AS node, a AS other)))"
    )
    edge_counts = pairs.join(
        nodes.selectExpr("node AS other", "copies AS links"), "other"
    ).select("node", "links")
    dense_nodes = stage(dense_cluster_nodes(edges))
    if not dense_nodes.isEmpty():
        members = nodes.join(dense_nodes, "node").join(labels, "node")
        edge_counts = edge_counts.union(
            count_edges_within_components(members, config.threshold)
        )
    return edge_counts.groupBy("node").agg(F.sum("links").alias("links"))
