"""Near-duplicate detection with SimHash: documents match if their 64-bit fingerprints differ in only a few bits.

The search uses a table of Hamming distances to fixed pivot fingerprints. By the triangle inequality, the difference
between two fingerprints' distances to any pivot is a lower bound on the distance between them. A pair is pruned if
its largest lower bound exceeds the threshold, and exact distances are computed only for the remaining candidates.

Scanning a single table for the whole corpus would take quadratic time, so fingerprints are first assigned to buckets
of bounded size. Every matching pair shares at least one bucket, so there are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.functions.constants import array_literal
from tillhouse.llm.components import connected_components, spanning_edges
from tillhouse.llm.texts import map_texts, slice_by_size, utf8
from tillhouse.operators.joins import lookup
from tillhouse.runtime import stage

_BITS = 64
_SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate detection settings. `pivots` and `cell_size` affect performance only, never the result."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    pivots: int = 32
    cell_size: int = 1024

    def __post_init__(self):
        if (
            min(self.shingle_words, self.pivots) < 1
            or not 1 <= 2**self.max_distance <= self.cell_size
        ):
            raise ValueError(
                "needs a word per shingle, a pivot, and cells of at least 2 ** max_distance"
            )


def fingerprint(
    text: Column | str, settings: SimHashConfig = SimHashConfig()
) -> Column:
    """Compute a bigint SimHash: the bits set in over half of the word shingles' XXH64 hashes, counting repeats.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is treated
    as a single shingle. Null texts and texts without words hash to 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array([_fingerprint(text, settings) for text in texts], pa.int64())

    return map_texts(text, lambda: compute_fingerprints, "bigint")


def near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts without words are matched like any others. Duplicate rows each get an output row, and `component_id` is
    null only if every id in the component is null. Other columns are ignored.
    """
    components = _assign_components(docs, F.col(id_column), text_column, settings)
    return components.select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("smallest").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one full row per connected component, keeping the smallest id (nulls last)."""
    row_key = F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("name"),
        F.xxhash64(utf8(text_column)).alias("content"),
    )
    by_key = _assign_components(docs, row_key, text_column, settings).groupBy("id")
    key_stats = by_key.agg(
        F.expr("any(id = smallest) AS stays"), F.expr("count(*) AS rows")
    )
    duplicate_keys = stage(key_stats.filter("rows > 1 OR NOT stays").drop("rows"))

    rows = docs.select(row_key.alias("id"), F.struct("*").alias("row"))
    deduplicated = rows.join(duplicate_keys, "id", "left_anti")
    retained_keys = duplicate_keys.filter("stays")
    if not retained_keys.isEmpty():
        deduplicated = deduplicated.union(
            rows.join(retained_keys, "id", "left_semi").dropDuplicates(["id"])
        )
    return deduplicated.select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (`a`, `b`) over distinct `node` values that yield the same components as all matching pairs."""
    bucketed = _assign_buckets(fingerprints.select("node"), settings)
    buckets = (
        bucketed.groupBy("mask", "bits")
        .agg(F.collect_list("node").alias("nodes"))
        .filter("size(nodes) > 1")
    )
    return buckets.select("nodes").mapInArrow(
        partial(_find_bucket_edges, settings), "a bigint, b bigint"
    )


def _fingerprint(text: bytes, settings: SimHashConfig) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None)
        for start in range(min(settings.shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(settings.seed),
    )
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _assign_components(
    docs: DataFrame, row_key: Column, text_column: str, settings: SimHashConfig
) -> DataFrame:
    """Return each row's `id`, `fingerprint` and component's `smallest` id. Only distinct fingerprints are searched."""
    rows = docs.select(
        row_key.alias("id"), fingerprint(text_column, settings).alias("node")
    )
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()))
    nodes = stage(
        rows.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("rows"))
    )
    labels = connected_components(nodes, find_hamming_edges(nodes, settings))
    labeled_rows = lookup(
        rows, {"node": labels}, spread_by="row", typical_rows=nodes, counted_in="rows"
    )
    return labeled_rows.select("id", F.col("node").alias("fingerprint"), "smallest")


def _assign_buckets(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return one row per `node` and bucket. A bucket holds the fingerprints with the same `bits` under a `mask`.

    If the varying bits are split into `max_distance + 1` bands, a matching pair must agree on at least one band.
    Oversized buckets, caused by a large corpus or many near duplicates, are split again in the same way.
    """
    num_bands = settings.max_distance + 1
    band_masks = [
        int((1 << np.arange(band, _BITS, num_bands, dtype=np.int64)).sum())
        for band in range(num_bands)
    ]
    pending = fingerprints.withColumns(
        {"mask": F.lit(0), "sets": array_literal(band_masks, "array<bigint>")}
    )
    finalized = []
    while True:
        bucketed = pending.select("node", "mask", F.explode("sets").alias("more"))
        bucketed = bucketed.selectExpr(
            "node", "mask | more AS mask", "node & (mask | more) AS bits"
        )
        if finalized:
            bucketed = stage(bucketed.distinct())
        bucket_stats = bucketed.groupBy("mask", "bits").agg(
            F.count("*").alias("size"),
            F.expr("bit_or(node) ^ bit_and(node) AS varying"),
        )
        oversized = bucket_stats.filter(F.col("size") > settings.cell_size)
        oversized = stage(
            oversized.select("mask", "bits", _split_bits(F.col("varying"), num_bands))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, bucketed)
        joined = stage(
            lookup(bucketed, {("mask", "bits"): oversized}, "left", spread_by="node")
        )
        finalized.append(joined.filter("sets IS NULL").drop("sets"))
        pending = joined.filter("sets IS NOT NULL")


def _split_bits(varying_bits: Column, num_bands: int) -> Column:
    """Distribute the set bits of a value round-robin across `num_bands` masks."""
    single_bits = F.expr(
        f"array({', '.join(f'shiftleft(1L, {bit})' for bit in range(_BITS))})"
    )
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, position: position % num_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_mask).alias(
        "sets"
    )


def _find_bucket_edges(
    settings: SimHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots = np.random.default_rng(settings.seed).integers(
        2**_BITS, size=settings.pivots, dtype=np.uint64
    )
    for batch in batches:
        for buckets in slice_by_size(batch["nodes"], batch["nodes"].value_lengths()):
            hashes = buckets.flatten().to_numpy().view(np.uint64)
            bucket_ids = buckets.value_parent_indices().to_numpy()
            yield pa.record_batch(
                list(
                    _sweep_by_pivot_distance(
                        hashes, bucket_ids, pivots, settings.max_distance
                    )
                ),
                ["a", "b"],
            )


def _sweep_by_pivot_distance(
    hashes: np.ndarray, bucket_ids: np.ndarray, pivots: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find edges by sorting each bucket on distance to the first pivot and scanning ahead within `radius`."""
    order = np.lexsort((np.bitwise_count(hashes ^ pivots[0]), bucket_ids))
    hashes, bucket_ids = hashes[order], bucket_ids[order]
    distances = np.stack(
        [np.bitwise_count(hashes ^ pivot) for pivot in pivots], axis=1
    ).view(np.int8)

    nodes = hashes.view(np.int64)
    a = b = nodes[:0]
    left, offset = np.arange(len(hashes)), 0
    while len(left):
        offset += 1
        left = left[left + offset < len(hashes)]
        left = left[
            (bucket_ids[left + offset] == bucket_ids[left])
            & (distances[left + offset, 0] - distances[left, 0] <= radius)
        ]
        candidates = left[
            np.abs(distances[left + offset] - distances[left]).max(axis=1) <= radius
        ]
        matches = candidates[
            np.bitwise_count(hashes[candidates] ^ hashes[candidates + offset]) <= radius
        ]
        a = np.append(a, nodes[matches])
        b = np.append(b, nodes[matches + offset])
        if len(a) > 2 * len(nodes):
            a, b = spanning_edges(a, b)
    return spanning_edges(a, b)
