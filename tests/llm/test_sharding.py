"""Tests for sharding, using a plain sort and cumulative sum as the reference."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from tests.llm.corpus import ROWS, executed_plan, read_parquet_rows
from tillhouse.llm import jobs
from tillhouse.llm.sharding import content_key, shard_by_bytes, write_shards


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def shard_sizes(rows: list, num_shards: int) -> list[int]:
    return [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]


def test_preserves_document_checksums_and_balances_shards(spark, larger_dir):
    rows = jobs.shard_documents(spark, larger_dir).collect()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_parquet_rows(larger_dir, "documents", "doc_id", "text")
    ]
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in texts
    )
    assert_contiguous_slots(rows)
    sizes = shard_sizes(rows, 24)
    assert max(abs(size - sum(sizes) / 24) for size in sizes) <= max(
        row.size for row in rows
    )


def test_boundaries_are_optimal_with_zero_tolerance(spark):
    # URL-like keys with a long common prefix and a non-uniform distribution.
    df = spark.range(2000).selectExpr(
        "concat('https://example.org/', id * id) AS url", "id % 97 + 1 AS size"
    )
    rows = shard_by_bytes(df, F.col("url"), F.col("size"), 7, tolerance=0).collect()
    rows.sort(key=lambda row: (row.shard, row.slot))
    assert [row.url for row in rows] == sorted(row.url for row in rows)
    assert_contiguous_slots(rows)
    prefix_sums = list(accumulate(row.size for row in rows))
    for shard, boundary in enumerate(accumulate(shard_sizes(rows, 7)), 1):
        target = shard * prefix_sums[-1] / 7
        assert (
            abs(boundary - target)
            <= min(abs(candidate - target) for candidate in prefix_sums) + 1e-6
        )


def test_colocates_small_duplicate_groups_and_splits_oversized_group(spark):
    df = spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, 'common', string(id DIV 6)) AS text", "10 AS size"
    )
    rows = shard_by_bytes(
        df, content_key("text", "id"), F.col("size"), 12, tolerance=0.01
    ).collect()
    assert all(abs(size - 7500) <= 150 for size in shard_sizes(rows, 12))
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop("common") >= 4 and set(shards_per_text.values()) == {1}


def test_splits_hot_key_and_preserves_sort_order(spark):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, '5', string(id)) AS key", "10 AS size"
    )
    rows = shard_by_bytes(df, F.col("key"), F.col("size"), 12).collect()
    assert all(abs(size - 7500) <= 30 for size in shard_sizes(rows, 12))
    assert [
        row.key for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ] == sorted(row.key for row in rows)
    assert_contiguous_slots(rows)


def test_writes_all_edge_case_rows_with_single_shuffle(spark, awkward_docs, tmp_path):
    sharded_df = shard_by_bytes(
        awkward_docs, content_key("text", "doc_id"), F.col("n_chars"), 40
    )
    assert executed_plan(sharded_df).count("Exchange") == 1
    assert sorted(sharded_df.columns) == sorted(awkward_docs.columns)
    write_shards(sharded_df, f"{tmp_path}/shards")
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert all(0 <= row.shard < 40 and row.key == "extra" for row in rows)
    assert_contiguous_slots(rows)


def test_handles_null_keys_and_sizes(awkward_docs):
    rows = (
        shard_by_bytes(awkward_docs, F.col("lang"), F.lit(None), 3)
        .select("shard", "slot")
        .collect()
    )
    assert len(rows) == len(ROWS) and len({row.shard for row in rows}) == 1
    assert_contiguous_slots(rows)


def test_empty_input_returns_no_rows(no_docs):
    assert shard_by_bytes(no_docs, F.col("text"), F.col("n_chars"), 3).collect() == []
