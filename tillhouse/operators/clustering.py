"""K-means on a DataFrame, from given centroids or multiple initialisations, with all values of k sharing each pass.

MLlib's DataFrame API does not accept initial centroids and runs one initialisation at a time, so the best of ten
costs hundreds of passes over the data. Here each Lloyd iteration is a single pass that updates all clusterings.
Centroids are initialised on a bounded-size grid summary, much as k-means|| reduces its weighted candidates, so
each run starts near an optimum. The best run is then selected by its cost on the full dataset.

Points are rows with standardised double columns. Centroids are arrays with one row per cluster.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import array_literal

log = logging.getLogger(__name__)

_CENTRES_TYPE = "array<array<double>>"

_MAX_CELLS = 20_000
_FIRST_RESOLUTION = 6.0
_FINEST_RESOLUTION = 1e15
# Stop refining the grid once its within-cell sum of squares is below this fraction of the clustering cost.
_HIDDEN_SHARE = 0.05
# A squared centroid shift below this is floating-point error from summing the same points in a different order.
_ROUNDING_NOISE = 1e-26


@dataclass(frozen=True)
class Clustering:
    """Cluster centroids, sizes and cost, which is the within-cluster sum of squared errors (SSE)."""

    centres: np.ndarray
    sizes: np.ndarray
    cost: float


def assign(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add the nearest centroid's index as `cluster`, and the `squared` distance to it. Ties go to the lowest index."""
    squared_distance_sql = " + ".join(
        f"({name} - centre[{axis}]) * ({name} - centre[{axis}])"
        for axis, name in enumerate(features)
    )
    return (
        points.withColumn("_centres", array_literal(centres.tolist(), _CENTRES_TYPE))
        .selectExpr(
            "*", f"transform(_centres, centre -> {squared_distance_sql}) AS _all"
        )
        .selectExpr(
            "*",
            "int(array_position(_all, array_min(_all))) - 1 AS cluster",
            "array_min(_all) AS squared",
        )
        .drop("_centres", "_all")
    )


def run_kmeans(
    points: DataFrame,
    features: Sequence[str],
    initial_centres: Sequence[np.ndarray],
    iterations: int,
    tolerance: float = 0.0,
) -> list[Clustering]:
    """Run Lloyd's algorithm on all points from each initialisation and return the best result per k, ordered by k.

    An empty cluster keeps its centroid. A run stops early once no centroid shifts by more than `tolerance` times the
    RMS point-to-centroid distance, or once its current rate of improvement is too slow to reach the best cost for its k.
    """
    results = [
        Clustering(np.asarray(centres, float), np.zeros(len(centres), int), np.inf)
        for centres in initial_centres
    ]
    active_runs = list(range(len(results)))
    for remaining in reversed(range(iterations)):
        if not active_runs:
            break
        previous = list(results)
        for index, updated in zip(
            active_runs,
            _run_lloyd_step(
                points, features, [previous[n].centres for n in active_runs]
            ),
            strict=True,
        ):
            results[index] = updated
        best_per_k = _select_best_per_k(results)
        for index in list(active_runs):
            old, new = previous[index], results[index]
            shift = ((new.centres - old.centres) ** 2).sum(axis=1).max()
            has_converged = (
                shift * new.sizes.sum() <= tolerance**2 * new.cost
                or shift < _ROUNDING_NOISE
            )
            if has_converged or new.cost - best_per_k[len(new.sizes)].cost > (
                remaining + 1
            ) * abs(old.cost - new.cost):
                active_runs.remove(index)
    if active_runs:
        log.warning(
            "%d of %d clusterings were still moving after %d iterations",
            len(active_runs),
            len(initial_centres),
            iterations,
        )
    return [best for _, best in sorted(_select_best_per_k(results).items())]


def _select_best_per_k(candidates: Sequence[Clustering]) -> dict[int, Clustering]:
    """Return the lowest-cost clustering per k, comparing as float32 so Spark's summation order does not break ties."""
    return {
        len(candidate.sizes): candidate
        for candidate in reversed(
            sorted(candidates, key=lambda candidate: np.float32(candidate.cost))
        )
    }


def _run_lloyd_step(
    points: DataFrame, features: Sequence[str], all_centres: Sequence[np.ndarray]
) -> list[Clustering]:
    """Assign points and update centroids. Each task pre-aggregates to one row per clustering and cluster."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [
            np.zeros((len(centres), 2 + len(features))) for centres in all_centres
        ]
        for batch in batches:
            feature_arrays = [column.to_numpy() for column in batch.columns]
            for centres, sums in zip(all_centres, totals, strict=True):
                labels, min_sq_dist = np.zeros(len(batch), int), np.full(
                    len(batch), np.inf
                )
                for cluster, centre in enumerate(centres):
                    sq_dist = sum(
                        (feature - coordinate) ** 2
                        for feature, coordinate in zip(
                            feature_arrays, centre, strict=True
                        )
                    )
                    labels, min_sq_dist = np.where(
                        sq_dist < min_sq_dist, cluster, labels
                    ), np.minimum(sq_dist, min_sq_dist)
                sums += np.column_stack(
                    [
                        np.bincount(labels, values, len(centres))
                        for values in (None, min_sq_dist, *feature_arrays)
                    ]
                )
        yield pa.RecordBatch.from_pylist(
            [
                {"clustering": index, "cluster": cluster, "sums": values}
                for index, sums in enumerate(totals)
                for cluster, values in enumerate(sums.tolist())
            ]
        )

    count, sse, *feature_sums = (
        F.sum(F.col("sums")[n]) for n in range(2 + len(features))
    )
    cluster_stats = (
        points.select(*features)
        .mapInArrow(
            compute_partial_sums,
            "clustering bigint, cluster bigint, sums array<double>",
        )
        .filter("sums[0] > 0")
        .groupBy("clustering", "cluster")
        .agg(count.cast("bigint"), sse, *(total / count for total in feature_sums))
        .collect()
    )
    means = [centres.copy() for centres in all_centres]
    sizes = [np.zeros(len(centres), int) for centres in all_centres]
    costs = [0.0] * len(all_centres)
    for index, cluster, size, cluster_sse, *mean in sorted(cluster_stats):
        means[index][cluster], sizes[index][cluster] = mean, size
        # SSE around the new centroid = SSE around the old centroid - size * squared centroid shift.
        costs[index] += max(
            cluster_sse
            - size * float(((all_centres[index][cluster] - mean) ** 2).sum()),
            0.0,
        )
    return list(map(Clustering, means, sizes, costs))


def fit(
    points: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    n_init: int = 20,
    seed: int = 42,
    iterations: int = 100,
    tolerance: float = 0.003,
) -> list[Clustering]:
    """Fit one clustering per k in `cluster_counts`, ordered by k. Each k is capped at the number of distinct points.

    The result depends on the seed and the points, but not on their order or partitioning.
    """
    resolution, candidates = _FIRST_RESOLUTION, []
    while resolution < _FINEST_RESOLUTION:
        grid = _aggregate_to_grid(points, features, resolution)
        if len(grid.sizes) > _MAX_CELLS and not candidates:
            resolution /= 2
            continue
        if not 0 < len(grid.sizes) <= _MAX_CELLS:
            break
        k_values = sorted({min(k, len(grid.sizes)) for k in cluster_counts})
        candidates = _seed_starts(grid, k_values, n_init, np.random.default_rng(seed))
        if grid.cost <= _HIDDEN_SHARE * min(candidate.cost for candidate in candidates):
            break
        resolution *= 3
    return run_kmeans(
        points,
        features,
        [candidate.centres for candidate in candidates],
        iterations,
        tolerance,
    )


def _aggregate_to_grid(
    points: DataFrame, features: Sequence[str], resolution: float
) -> Clustering:
    """Bin points into grid cells that widen away from the mean, collecting at most `_MAX_CELLS` + 1 cells."""
    cell_keys = (F.expr(f"floor(asinh({name}) * {resolution!r}D)") for name in features)
    variance_sql = " + ".join(
        f"IF(min({name}) < max({name}), var_pop({name}), 0)" for name in features
    )
    summaries = F.array(
        F.count("*"), F.expr(variance_sql), *map(F.avg, features)
    ).alias("summary")
    rows = points.groupBy(*cell_keys).agg(summaries).limit(_MAX_CELLS + 1).collect()
    cells = np.array([row.summary for row in sorted(rows)]).reshape(
        -1, 2 + len(features)
    )
    return Clustering(cells[:, 2:], cells[:, 0], float(cells[:, 0] @ cells[:, 1]))


def _seed_starts(
    grid: Clustering, k_values: Sequence[int], n_init: int, rng: np.random.Generator
) -> list[Clustering]:
    """Cluster the weighted grid cells from multiple initialisations per k and return the deduplicated results.

    One extra initialisation extends the best result for the previous k, so that cost does not increase with k.
    """
    empty_centres = best_centres = grid.centres[:0]
    candidates: list[Clustering] = []
    for k in k_values:
        results = [
            _run_weighted_kmeans(grid, _seed_centres(grid, initial, k, rng))
            for initial in [empty_centres] * n_init + [best_centres]
        ]
        candidates += {
            (np.float32(result.cost), *sorted(result.sizes)): result
            for result in results
        }.values()
        best_centres = _select_best_per_k(results)[k].centres
    return candidates


def _seed_centres(
    grid: Clustering, centres: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Add centroids by greedy k-means++: sample cells by weighted squared distance and pick the one minimising cost."""
    while len(centres) < count:
        # With no centroids yet, treat all cells as equidistant.
        distances = _squared_distances(grid, centres).min(axis=0, initial=1e100)
        weights = grid.sizes * distances
        candidates = grid.centres[
            rng.choice(len(weights), size=3, p=weights / weights.sum())
        ]
        costs = np.minimum(_squared_distances(grid, candidates), distances) @ grid.sizes
        centres = np.vstack([centres, candidates[costs.astype(np.float32).argmin()]])
    return centres


def _run_weighted_kmeans(grid: Clustering, centres: np.ndarray) -> Clustering:
    """Run Lloyd's algorithm on the grid cells, weighted by their point counts."""
    cost = np.inf
    while True:
        distances = _squared_distances(grid, centres)
        weights = (
            distances.argmin(axis=0) == np.arange(len(centres))[:, None]
        ) * grid.sizes
        sizes = weights.sum(axis=1)
        previous_cost = cost
        cost = float((weights * distances).sum())
        if cost >= previous_cost * (1 - 1e-6):
            return Clustering(centres, sizes, cost)
        centres = np.where(
            sizes[:, None] > 0,
            weights @ grid.centres / np.maximum(sizes, 1)[:, None],
            centres,
        )


def _squared_distances(grid: Clustering, centres: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(*coordinates) ** 2
        for coordinates in zip(centres.T, grid.centres.T, strict=True)
    )
