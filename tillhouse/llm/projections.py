"""Approximate cosine similarity search using sorted random-hyperplane hashes (Charikar, 2002).

A vector's key concatenates the sign bits of its random projections. Similar vectors tend to share a long key prefix,
so after sorting, each vector is compared only with a sliding window of the vectors that follow it. Every candidate
pair is verified by its cosine similarity in double precision, and the results of all passes are unioned.

Shuffling vectors costs more than comparing them, so each pass does one distributed sort and splits the result into
blocks. While a block is in memory, it is also re-sorted and compared using several additional keys.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import local_components
from tillhouse.llm.vectors import unit_vectors
from tillhouse.runtime import create_scratch_dir, get_shuffle_partitions

_KEY_BITS = 64

# The low bits of a key hash the node ID, so a range boundary can split a dense cluster with identical sign bits.
_TIEBREAK_BITS = 24

# Several ranges per task reduce the skew from hash partitioning ranges across tasks.
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 32

_EDGE_COLUMNS = ["a", "b", "listed"]
_EDGE_SCHEMA = "a bigint, b bigint, listed boolean, pass bigint"

RangeBounds = Mapping[int, Sequence[int]]


@dataclass(frozen=True)
class ProjectionConfig:
    """Similarity threshold and search parameters.

    Unless `passes` is set, the pass count is chosen so that a pair exactly at `threshold` is missed with probability
    `miss_chance`, assuming the other vectors are uniformly distributed. Clustered data lowers recall, so passes are
    added while the rate of newly found pairs indicates a higher miss rate than that.

    A task holds one `block` of vectors at a time, two at most, and compares it in `orders` sort orders. A vector is
    in a dense cluster if it or a neighbour has at least `crowd` neighbours in one sort order. The shuffle stores
    `passes_at_once` copies of each vector on disk.
    """

    threshold: float = 0.95
    window: int = 256
    passes: int | None = None
    miss_chance: float = 1e-4
    crowd: int = 32
    block: int = 16_384
    orders: int = 4
    passes_at_once: int = 2
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 1 <= self.crowd <= self.window <= self.block
            and self.orders >= 1
        ):
            raise ValueError(
                "needs a threshold between 0 and 1, an order, and 1 <= crowd <= window <= block"
            )

    def passes_for(self, num_vectors: int) -> int:
        """Return the initial pass count. A pass finds a pair that shares a block and, in any sort order, a window."""
        if self.passes or num_vectors <= self.window:
            return self.passes or 1
        num_blocks = math.ceil(num_vectors / self.block)
        window_miss_prob = (
            1 - self._together(num_vectors / num_blocks / self.window)
        ) ** self.orders
        recall_per_pass = self._together(num_blocks) * (1 - window_miss_prob)
        return math.ceil(math.log(self.miss_chance) / math.log(1 - recall_per_pass))

    def passes_after(
        self, completed_passes: int, new_pair_counts: Mapping[int, int]
    ) -> int:
        """Estimate the total passes required from the number of new pairs found by each completed pass.

        The ratio of new pairs in the second half of the passes to those in the first estimates one half's miss rate.
        """
        half = math.ceil(completed_passes / 2)
        num_late = sum(
            count for pass_id, count in new_pair_counts.items() if pass_id >= half
        )
        num_early = sum(new_pair_counts.values()) - num_late
        if not num_late:
            return completed_passes
        # The estimate is unreliable while recall is low, so at most double the pass count before re-estimating.
        needed = (
            half * math.log(self.miss_chance) / math.log(num_late / num_early)
            if num_late < num_early
            else math.inf
        )
        return math.ceil(min(needed, 2 * completed_passes))

    def _together(self, num_ranges: float) -> float:
        """Return the probability that a pair at the threshold shares a range. Arbitrary bounds cost about one extra bit."""
        return (
            (1 - math.acos(self.threshold) / math.pi) ** math.log2(2 * num_ranges)
            if num_ranges > 1
            else 1.0
        )


def find_cosine_edges(nodes: DataFrame, settings: ProjectionConfig) -> DataFrame:
    """Return edges (`a`, `b`, `listed`) for staged `nodes` with a unique bigint `node` and a finite, non-zero `vector`.

    Edges with `listed` set are verified pairs with a < b. The others link `a` to a node in its dense cluster. Edges
    are deduplicated and tagged with the first `pass` that found them. Each batch of passes appends its new edges to
    a table on shared storage, so losing an executor recomputes at most one batch.
    """
    spark = nodes.sparkSession
    num_nodes = nodes.count()
    edges_dir = create_scratch_dir(spark, "links")
    read_edges = partial(spark.read.schema(_EDGE_SCHEMA).parquet, edges_dir)
    passes = range(settings.passes_for(num_nodes))
    while passes:
        range_bounds = _estimate_range_bounds(nodes, num_nodes, passes, settings)
        for start in range(0, len(passes), settings.passes_at_once):
            batch = {
                pass_id: range_bounds[pass_id]
                for pass_id in passes[start : start + settings.passes_at_once]
            }
            _run_passes(nodes, batch, settings).join(
                read_edges(), _EDGE_COLUMNS, "left_anti"
            ).write.mode("append").parquet(edges_dir)
        new_pair_counts = (
            {}
            if settings.passes
            else dict(
                edges_outside_dense_clusters(read_edges())
                .groupBy("pass")
                .count()
                .collect()
            )
        )
        passes = range(passes.stop, settings.passes_after(passes.stop, new_pair_counts))
    return read_edges()


def dense_cluster_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct `node` that `find_cosine_edges` assigned to a dense cluster."""
    return edges.filter("NOT listed").selectExpr("a AS node").distinct()


def edges_outside_dense_clusters(edges: DataFrame) -> DataFrame:
    """Return the `listed` edges from `find_cosine_edges` with at most one endpoint in a dense cluster.

    Only a few of the pairs with both endpoints in dense clusters are ever listed.
    """
    pairs = edges.filter("listed")
    for side in "ab":
        pairs = pairs.join(
            dense_cluster_nodes(edges).selectExpr(
                f"node AS {side}", f"true AS crowded_{side}"
            ),
            side,
            "left",
        )
    return pairs.filter("crowded_a IS NULL OR crowded_b IS NULL").select(edges.columns)


def _run_passes(
    nodes: DataFrame, range_bounds: RangeBounds, settings: ProjectionConfig
) -> DataFrame:
    sorted_nodes = (
        _assign_range_keys(nodes, range_bounds, settings.seed)
        .repartition("range")
        .sortWithinPartitions("range", "key", "node")
    )
    edges = sorted_nodes.drop("pass", "key").mapInArrow(
        partial(_compare_blocks, settings), _EDGE_SCHEMA
    )
    return edges.groupBy(_EDGE_COLUMNS).agg(F.min("pass").alias("pass"))


def _estimate_range_bounds(
    nodes: DataFrame, num_nodes: int, passes: range, settings: ProjectionConfig
) -> RangeBounds:
    """Sample keys that split each pass into balanced ranges. The task count caps their number at any input size."""
    empty_bounds = dict.fromkeys(passes, ())
    num_ranges = min(
        math.ceil(num_nodes / settings.block),
        _RANGES_PER_TASK * get_shuffle_partitions(nodes.sparkSession),
    )
    if num_ranges <= 1:
        return empty_bounds
    sampled = _assign_range_keys(
        nodes.sample(
            min(1.0, num_ranges * _SAMPLES_PER_RANGE / num_nodes), settings.seed
        ),
        empty_bounds,
        settings.seed,
    )
    keys_by_pass = sampled.groupBy("pass").agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )
    quantiles_expr = f"transform(sequence(1L, {num_ranges - 1}), n -> keys[int(n * size(keys) DIV {num_ranges})])"
    return empty_bounds | dict(
        keys_by_pass.selectExpr("pass", quantiles_expr).collect()
    )


def _assign_range_keys(
    nodes: DataFrame, range_bounds: RangeBounds, seed: int
) -> DataFrame:
    """Emit each node once per `pass` in `range_bounds`, with its sort `key` and a `range` ID unique across passes."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same_dim_indices, unit_vecs in unit_vectors(batch["vector"]):
                rows = batch.take(same_dim_indices)
                for pass_id, bounds in range_bounds.items():
                    rng = np.random.default_rng([seed, pass_id])
                    node_hashes = rows["node"].to_numpy().view(np.uint64) * (
                        rng.integers(2**64, dtype=np.uint64) | 1
                    )
                    keys = (
                        _hyperplane_hashes(unit_vecs, rng)
                        >> _TIEBREAK_BITS
                        << _TIEBREAK_BITS
                        | node_hashes >> _KEY_BITS - _TIEBREAK_BITS
                    )
                    keys = keys.view(np.int64)
                    range_ids = pass_id << 32 | np.array(bounds, np.int64).searchsorted(
                        keys, "right"
                    )
                    columns = [
                        *rows.columns,
                        np.full(len(rows), pass_id),
                        range_ids,
                        keys,
                    ]
                    yield pa.record_batch(
                        columns, ["node", "vector", "pass", "range", "key"]
                    )

    schema = f"node bigint, vector {dict(nodes.dtypes)['vector']}, pass bigint, range bigint, key bigint"
    return nodes.select("node", "vector").mapInArrow(add_keys, schema)


def _hyperplane_hashes(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    return np.packbits(
        vectors @ rng.normal(size=(vectors.shape[1], _KEY_BITS)) > 0
    ).view(np.uint64)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    """Split sorted rows by range, and large ranges into blocks. The last block of a range includes the remainder."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            np.flatnonzero(np.diff(batch["range"].to_numpy(), prepend=-1, append=-1))
        )
    )
    for _, range_runs in groupby(runs, lambda run: run["range"][0].as_py()):
        buffered = []
        for run in range_runs:
            rows = pa.Table.from_batches([*buffered, run])
            while len(rows) >= 2 * block_size:
                yield rows[:block_size]
                rows = rows[block_size:]
            buffered = rows.to_batches()
        yield pa.Table.from_batches(buffered)


def _compare_blocks(
    settings: ProjectionConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches, settings.block):
        pass_id, range_index = divmod(block["range"][0].as_py(), 2**32)
        # The trailing 1 in the seed makes these hyperplanes differ from those used for the pass's sort keys.
        rng = np.random.default_rng([settings.seed, pass_id, range_index, 1])
        for same_dim_indices, unit_vecs in unit_vectors(
            block["vector"].combine_chunks()
        ):
            for edges in _compare_sort_orders(
                block["node"].to_numpy()[same_dim_indices], unit_vecs, settings, rng
            ):
                yield edges.append_column(
                    "pass", pa.array(np.full(len(edges), pass_id))
                )


def _compare_sort_orders(
    nodes: np.ndarray,
    unit_vecs: np.ndarray,
    settings: ProjectionConfig,
    rng: np.random.Generator,
) -> Iterator[pa.RecordBatch]:
    num_nodes = len(nodes)
    cluster_ids = np.arange(num_nodes)
    is_dense = np.zeros(num_nodes, bool)
    # Subtract the block mean, or the shared component would give most vectors the same sign bits.
    centred = unit_vecs - unit_vecs.mean(axis=0)
    for order_index in range(settings.orders):
        order = (
            np.argsort(_hyperplane_hashes(centred, rng), kind="stable")
            if order_index
            else np.arange(num_nodes)
        )
        pairs = order[
            _find_pairs_in_windows(unit_vecs[order], cluster_ids[order], settings)
        ]
        is_dense |= np.bincount(pairs.ravel(), minlength=num_nodes) >= settings.crowd
        # A window covers only part of a dense cluster, so a neighbour of one member may match many unseen members.
        is_dense[pairs[:, is_dense[pairs].any(axis=0)]] = True
        is_dense_pair = is_dense[pairs].all(axis=0)
        cluster_ids = local_components(num_nodes, cluster_ids[pairs[:, is_dense_pair]])[
            cluster_ids
        ]
        yield _make_edge_batch(
            *np.sort(nodes[pairs[:, ~is_dense_pair]], axis=0), listed=True
        )
    yield _make_edge_batch(nodes[is_dense], nodes[cluster_ids[is_dense]], listed=False)


def _find_pairs_in_windows(
    unit_vecs: np.ndarray, cluster_ids: np.ndarray, settings: ProjectionConfig
) -> np.ndarray:
    """Return a (2, n) index array of similar pairs at most a window apart, skipping pairs already in one cluster."""
    window, pairs = settings.window, []
    step = math.ceil(window / 2)
    for start in range(0, len(unit_vecs), step):
        cosines = (
            unit_vecs[start : start + step] @ unit_vecs[start : start + step + window].T
        )
        left, right = start + np.array(
            np.divmod(np.flatnonzero(cosines >= settings.threshold), cosines.shape[1])
        )
        mask = (
            (left < right)
            & (right <= left + window)
            & (cluster_ids[left] != cluster_ids[right])
        )
        pairs.append([left[mask], right[mask]])
    return np.hstack(pairs)


def _make_edge_batch(a: np.ndarray, b: np.ndarray, *, listed: bool) -> pa.RecordBatch:
    return pa.record_batch({"a": a, "b": b, "listed": np.full(len(a), listed)})
