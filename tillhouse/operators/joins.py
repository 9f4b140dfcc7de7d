"""Skew-resistant joins that keep partitions balanced when one key holds a large fraction of the rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import (
    estimate_size_in_bytes,
    is_small,
    get_shuffle_partitions,
    stage,
)

# A key is hot if it alone would fill this fraction of an average partition. Only the most frequent keys are checked.
_HOT_SHARE_OF_TASK = 0.25
_HEAVIEST_KEYS = 1_000

# Use many more salt buckets than tasks so that hash partitioning distributes hot keys evenly.
_PIECES_PER_TASK = 32

# Sample fraction for skew detection. Any key frequent enough to cause skew is detectable in a sample this size.
_PROBE_SHARE = 0.01

# A task's hash table cannot spill, and takes several times the on-disk size of its rows.
_HASHED_BYTES_PER_TASK = 16 << 20

# The Bloom filter is capped at 8 MB of 64-bit words. Below the cap, its false positive rate is under 1%.
_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 3

JoinKey = str | tuple[str, ...]


def lookup(
    rows: DataFrame,
    tables: Mapping[JoinKey, DataFrame],
    how: str = "inner",
    *,
    spread_by: str,
    typical_rows: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to lookup tables with few rows per key. `tables` maps each join key to its table.

    Small tables are broadcast. For the rest, a single pass over the join keys detects hot keys. Rows with a hot key
    are salted by the `spread_by` column, and only their matching lookup rows are replicated.
    The choice of hot keys never affects the result.

    If `rows` is streaming or expensive to scan, pass `typical_rows` to detect hot keys from instead. If those are
    already aggregated by key, `counted_in` names the count column.
    """
    joined, large_tables = rows, []
    for key, table in tables.items():
        key_cols = [key] if isinstance(key, str) else list(key)
        if is_small(table):
            joined = joined.join(F.broadcast(table), key_cols, how)
        else:
            large_tables.append((key_cols, table))
    if large_tables:
        representative_rows = rows if typical_rows is None else typical_rows
        salt_counts_per_join = _salts_per_hot_key(
            representative_rows, [key_cols for key_cols, _ in large_tables], counted_in
        )
        for (key_cols, table), salt_counts in zip(
            large_tables, salt_counts_per_join, strict=True
        ):
            joined = _salted_join(joined, table, key_cols, how, salt_counts, spread_by)
    return joined


def hint_shuffle_hash_if_fits(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if the table is too large to broadcast but each partition fits in memory.

    The probe side is then streamed instead of being sorted and spilled.
    """
    fits_in_memory = estimate_size_in_bytes(
        table
    ) <= _HASHED_BYTES_PER_TASK * get_shuffle_partitions(table.sparkSession)
    return (
        table.hint("shuffle_hash") if fits_in_memory and not is_small(table) else table
    )


def flag_bloom_matches(
    rows: DataFrame, table: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a flag that is true for every row whose key is in the staged `table`, with possible false positives.

    Rows are checked against a broadcast Bloom filter of bounded size, which avoids shuffling them. When matches are
    rare, only the flagged rows then need an exact join. Exceeding the filter's capacity only adds false positives.
    """
    key_hash = _key_hash(key)
    num_words = min(table.count() // _KEYS_PER_WORD + 1, _FILTER_WORDS)
    word_index = F.expr(
        f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    keys = table.select(
        *(F.col(column).cast(rows.schema[column].dataType) for column in key)
    )
    bloom_filter = stage(
        keys.groupBy(word_index.alias("_word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return probed.select(
        *rows.columns,
        F.expr(f"(~coalesce(_bits, 0L) & ({bitmask})) = 0").alias(flag_col),
    )


def filter_bloom_matches(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Keep rows that match `table` on all its columns, with possible false positives; see `flag_bloom_matches`."""
    return (
        flag_bloom_matches(rows, stage(table), table.columns, "_flag")
        .filter("_flag")
        .drop("_flag")
    )


def _key_hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _salts_per_hot_key(
    rows: DataFrame, join_keys: Sequence[list[str]], counted_in: str | None
) -> list[dict[int, int]]:
    """For each join, map each hot key's hash to a number of salt buckets proportional to its row count."""
    hashed = rows.selectExpr(
        f"array({', '.join(map(_key_hash, join_keys))}) AS hashes",
        f"{counted_in or 1} AS count",
    )
    top_key_counts = (
        (hashed if counted_in else hashed.sample(_PROBE_SHARE, seed=0))
        .selectExpr("posexplode(hashes) AS (number, hash)", "count")
        .rollup("number", "hash")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"))
        .take(_HEAVIEST_KEYS)
    )
    salt_counts_per_join: list[dict[int, int]] = [{} for _ in join_keys]
    if top_key_counts:
        # The first row is the rollup's grand total.
        rows_per_task = (
            top_key_counts[0]["count"]
            / len(join_keys)
            / get_shuffle_partitions(rows.sparkSession)
        )
        for join_index, key_hash, count in top_key_counts:
            if key_hash is not None and count >= _HOT_SHARE_OF_TASK * rows_per_task:
                salt_counts_per_join[join_index][key_hash] = math.ceil(
                    _PIECES_PER_TASK * count / rows_per_task
                )
    return salt_counts_per_join


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    how: str,
    salt_counts: dict[int, int],
    spread_by: str,
) -> DataFrame:
    """Join with hot keys salted by a hash of `spread_by`. Unlike a random salt, this is stable across task retries."""
    if not salt_counts:
        return rows.join(table, key, how)
    key_hash = _key_hash(key)
    hot_hashes = ", ".join(f"{value}L" for value in salt_counts)
    salt_counts_by_hash = f"map_from_arrays(array({hot_hashes}), array({', '.join(map(str, salt_counts.values()))}))"
    salt_count = (
        f"IF({key_hash} IN ({hot_hashes}), {salt_counts_by_hash}[{key_hash}], 1)"
    )
    salted = rows.selectExpr(
        "*", f"coalesce(pmod(hash({spread_by}), {salt_count}), 0) AS _salt"
    )
    # Align the key types, because equal values only hash identically if they have the same type.
    aligned = table.withColumns(
        {
            name: F.col(name).cast(rows.schema[name].dataType.simpleString())
            for name in key
        }
    )
    replicated = aligned.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")
