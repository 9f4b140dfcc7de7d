"""Range partitioning into sorted shards of similar byte size, using histogram sort (Kalé and Krishnan, 1993).

Each pass computes exact row and byte counts between candidate splitters, called probes, over a narrow copy of keys
and sizes. If no probe is close enough to a target boundary, the next pass refines that interval. The full rows are
shuffled only once, after all boundaries are known.
"""

import math
from base64 import b64encode
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.functions.constants import array_literal, search_sorted
from tillhouse.llm.texts import utf8
from tillhouse.runtime import get_shuffle_partitions, stage

# Each shard is sorted as several partitions, so its size is not limited by what one task can hold. Partitions only
# need to be roughly balanced, and several per task reduce the skew from hashing them to tasks.
_PARTITIONS_PER_TASK = 4
_PARTITION_TOLERANCE = 0.25

# Unresolved boundaries share the probe budget of a pass, with a minimum per boundary.
_PROBES_PER_PASS = 2048
_MIN_PROBES = 4


def content_key(text: Column | str, doc_id: Column | str, seed: int = 0) -> Column:
    """Build a sort key that shuffles documents deterministically while keeping identical texts adjacent.

    Identical texts share a shard unless a boundary has to split them to stay within tolerance.
    """
    hashes = (F.xxhash64(F.lit(seed), column) for column in (utf8(text), doc_id))
    return F.unhex(F.concat(*(F.lpad(F.hex(value), 16, "0") for value in hashes)))


def shard_by_bytes(
    df: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    *,
    tolerance: float = 0.002,
) -> DataFrame:
    """Range partition by the string or binary `key`, adding `shard` and `slot` (zero-based position in the shard).

    Each boundary deviates from its target by at most `tolerance` times the mean shard size. If an oversized row
    prevents that, the nearest possible boundary is used and some shards may be empty. Rows with equal keys, such as
    duplicates, are ordered arbitrarily and split across shards if the tolerance requires it. A null key is treated
    as empty, and a null or negative size as 0. Existing `shard` and `slot` columns are replaced. The input is read
    twice and must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    parts_per_shard = math.ceil(
        _PARTITIONS_PER_TASK * get_shuffle_partitions(df.sparkSession) / num_shards
    )
    keyed = df.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        F.coalesce(key.cast("binary"), F.lit(b"")).alias("key"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
    )
    if not (
        split_plan := _find_splitters(
            stage(keyed.drop("row")), num_shards, parts_per_shard, tolerance
        )
    ):
        # Salt keys with a row ID so hot keys can be split. Staging keeps the IDs stable across reads.
        row_id = F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0")
        keyed = stage(
            keyed.withColumn(
                "key", F.concat_ws(" ", F.hex("key"), row_id).cast("binary")
            )
        )
        split_plan = _find_splitters(keyed, num_shards, parts_per_shard, tolerance)
    splitters, row_offsets = split_plan

    first_slots = [
        offset - row_offsets[part - part % parts_per_shard]
        for part, offset in enumerate(row_offsets)
    ]
    index_in_part = F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    slot = F.get(array_literal(first_slots, "array<bigint>"), "part") + index_in_part
    shard = F.expr(f"int(part DIV {parts_per_shard}) AS shard")
    return keyed.withColumn("part", _interval_index(splitters)).select(
        "row.*", shard, slot.alias("slot")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_splitters(
    sizes: DataFrame, num_shards: int, parts_per_shard: int, tolerance: float
) -> tuple[list[bytes], list[int]] | None:
    """Return the splitter keys and each partition's starting row offset, or None if a hot key must be split.

    Each splitter is the first key of a partition. The first partition has no splitter.
    """
    probes: set[bytes] = set()
    while bins := _histogram(sizes, sorted(probes)):
        edges = [*(interval.low for interval in bins), bins[-1].high + b"\0"]
        byte_offsets = list(
            accumulate((interval.bytes for interval in bins), initial=0)
        )
        part_bytes = byte_offsets[-1] / (num_shards * parts_per_shard)

        nearest_edges, unresolved_bins = [], {}
        for part in range(1, num_shards * parts_per_shard):
            target = part * part_bytes
            upper_edge = max(1, bisect_left(byte_offsets, target))
            error, nearest = min(
                (abs(byte_offsets[edge] - target), edge)
                for edge in (upper_edge - 1, upper_edge)
            )
            nearest_edges.append(nearest)
            max_error = part_bytes * (
                _PARTITION_TOLERANCE
                if part % parts_per_shard
                else tolerance * parts_per_shard
            )
            target_bin = bins[upper_edge - 1]
            if error > max_error and target_bin.rows > 1:
                if target_bin.low == target_bin.high:
                    return None
                unresolved_bins[target_bin] = unresolved_bins.get(target_bin, 0) + 1
        if not unresolved_bins:
            row_offsets = list(
                accumulate((interval.rows for interval in bins), initial=0)
            )
            return [edges[edge] for edge in nearest_edges], [
                row_offsets[edge] for edge in (0, *nearest_edges)
            ]

        probes_per_boundary = max(
            _MIN_PROBES, _PROBES_PER_PASS // sum(unresolved_bins.values())
        )
        for target_bin, num_boundaries in unresolved_bins.items():
            probes.update(
                _keys_between(
                    target_bin.low,
                    target_bin.high,
                    probes_per_boundary * num_boundaries,
                )
            )
    return [], [0]


def _histogram(sizes: DataFrame, probes: list[bytes]) -> list[Row]:
    """Return the min key, max key, row count and bytes of each non-empty interval between probes, in key order."""
    agg_exprs = (
        "min(key) AS low",
        "max(key) AS high",
        "count(*) AS rows",
        "sum(size) AS bytes",
    )
    return sorted(
        sizes.groupBy(_interval_index(probes).alias("number"))
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )


def _interval_index(bounds: list[bytes]) -> Column:
    return search_sorted(
        [b64encode(bound).decode() for bound in bounds], "binary", F.col("key")
    )


def _keys_between(low: bytes, high: bytes, count: int) -> set[bytes]:
    """Return evenly spaced keys above `low`, treating keys as integers. Including `high` guarantees a split."""
    width = max(len(low), len(high))
    low_int, high_int = (int.from_bytes(key.ljust(width, b"\0")) for key in (low, high))
    return {
        (low_int + (high_int - low_int) * i // count).to_bytes(width)
        for i in range(1, count)
    } | {high}
