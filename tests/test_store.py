import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.tables import write_tables
from tillhouse.runtime import (
    run_in_parallel,
    create_scratch_dir,
    scratch_scope,
    stage,
    run_staged_steps,
)
from tillhouse.schemas import FACT_SALES, FACT_SALES_WITH_LINEAGE, TableLayout
from tillhouse.sources.store import MAX_FOLDERS, Store


def make_key_value_df(spark, values: str):
    return spark.sql(f"SELECT int(key), value FROM VALUES {values} AS t (key, value)")


def test_transaction_is_invisible_to_other_readers_until_commit(spark, store_dir):
    store = Store(spark, store_dir)
    with store.transaction():
        store.append("first", make_key_value_df(spark, "(1, 'a')"))
        store.set_mark("done", True)
        assert store.has("first")
        assert not Store(spark, store_dir).has("first")
    reader = Store(spark, store_dir)
    assert reader.mark("done")
    assert collect_rows(reader.read("first")) == [(1, "a")]


def test_failed_transaction_rolls_back(spark, store_dir):
    store = Store(spark, store_dir)
    store.append("table", make_key_value_df(spark, "(1, 'a')"))
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.overwrite("table", make_key_value_df(spark, "(2, 'b')"))
        store.set_mark("done", 1 / 0)
    for reader in (store, Store(spark, store_dir)):
        assert collect_rows(reader.read("table")) == [(1, "a")]


def test_reader_has_snapshot_isolation(spark, store_dir):
    Store(spark, store_dir).append("table", make_key_value_df(spark, "(1, 'a')"))
    reader = Store(spark, store_dir)
    Store(spark, store_dir).truncate("table")
    assert collect_rows(reader.read("table")) == [(1, "a")]
    truncated_df = Store(spark, store_dir).read("table")
    assert (truncated_df.dtypes, truncated_df.count()) == (
        [("key", "int"), ("value", "string")],
        0,
    )


def test_second_commit_fails_on_concurrent_write_conflict(spark, store_dir):
    slow_writer = Store(spark, store_dir)
    with pytest.raises(FileExistsError), slow_writer.transaction():
        slow_writer.set_mark("writer", "slow")
        Store(spark, store_dir).set_mark("writer", "fast")
    assert Store(spark, store_dir).mark("writer") == "fast"


def test_new_reader_resolves_latest_version(spark, store_dir):
    writer = Store(spark, store_dir)
    for i in range(20):
        writer.set_mark("number", i)
        assert Store(spark, store_dir).mark("number") == i


def test_upsert_replaces_all_rows_per_key_and_rewrites_only_affected_partitions(
    spark, store_dir
):
    store = Store(spark, store_dir)
    initial_df = make_key_value_df(spark, "(1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd')")
    store.create("table", initial_df.schema, TableLayout("parity", "key % 2"))
    store.upsert("table", initial_df, ["key"])
    (even_partition,) = (
        folder for folder in store.folders("table") if folder.endswith("parity=0")
    )
    store.upsert("table", make_key_value_df(spark, "(1, 'e'), (NULL, 'f')"), ["key"])
    store.upsert("table", make_key_value_df(spark, "(NULL, 'g'), (3, 'h')"), ["key"])
    assert_same_rows(
        collect_rows(store.read("table")), [(1, "e"), (2, "c"), (3, "h"), (None, "g")]
    )
    assert even_partition in store.folders("table")
    store.upsert("table", make_key_value_df(spark, "(2, 'i')"), ["key"])
    assert len(store.folders("table")) == 3
    assert_same_rows(
        collect_rows(store.read("table")), [(1, "e"), (2, "i"), (3, "h"), (None, "g")]
    )


def test_small_appends_are_compacted_without_losing_rows_or_columns(spark, store_dir):
    store = Store(spark, store_dir)
    store.create("fact_sales", FACT_SALES)

    def append_facts(start: int, count: int) -> None:
        keys = (
            f"id AS {name}_key" for name in ("sale", "product", "customer", "region")
        )
        columns = (
            *keys,
            "md5(string(id)) AS sale_id",
            "20240105L AS date_key",
            "-id AS line_no",
        )
        store.append(
            "fact_sales", spark.range(start, start + count, 1, 1).selectExpr(*columns)
        )

    append_facts(40, 50_000)
    (large_folder,) = store.folders("fact_sales")
    for key in range(40):
        append_facts(key, 1)
    reader = Store(spark, store_dir)
    assert (
        large_folder in reader.folders("fact_sales")
        and len(reader.folders("fact_sales")) <= MAX_FOLDERS
    )
    lineage_df = reader.read("fact_sales", FACT_SALES_WITH_LINEAGE).select(
        "sale_key", "line_no"
    )
    assert_same_rows(collect_rows(lineage_df), [(key, -key) for key in range(50_040)])


def test_export_replaces_previous_export_and_preserves_unrelated_files(
    spark, store_dir
):
    Store(spark, store_dir).export("numbers", spark.range(0, 30, 1, 3))
    Path(store_dir, "numbers", "_notes.txt").write_text("someone else's")
    export_df = Store(spark, store_dir).export("numbers", spark.range(5, 7, 1, 1))
    assert (
        collect_rows(export_df)
        == collect_rows(spark.read.csv(f"{store_dir}/numbers", "id long", header=True))
        == [(5,), (6,)]
    )
    with pytest.raises(Exception, match="stopped"):
        Store(spark, store_dir).export(
            "numbers", spark.range(3).selectExpr("bigint(raise_error('stopped')) AS id")
        )
    assert collect_rows(Store(spark, store_dir).read("numbers")) == [(5,), (6,)]
    assert Path(store_dir, "numbers", "_notes.txt").exists()


def test_plain_parquet_directory_can_be_appended_to_and_copied(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "plain", dim_region=[{"region_key": 1, "region_name": "West"}]
    )
    store = Store(spark, data_dir)
    store.append("dim_region", store.read("dim_region").replace("West", "East"))
    copy_dir = shutil.copytree(data_dir, tmp_path / "copy")
    assert all(
        "/copy/" in folder
        for folder in Store(spark, str(copy_dir)).folders("dim_region")
    )
    assert Store(spark, str(copy_dir)).read("dim_region").count() == 2


def test_partitioned_table_can_be_adopted_and_appended_to(spark, tmp_path, store_dir):
    regions_df = spark.sql(
        "SELECT 1L AS region_key, 'West' AS region_name, 'Here' AS country"
    )
    regions_df.write.partitionBy("region_name").parquet(
        f"{tmp_path}/dim_region.parquet"
    )
    store = Store(spark, store_dir)
    store.adopt(Store(spark, str(tmp_path)), ["dim_region"])
    store.append("dim_region", regions_df)
    assert collect_rows(store.read("dim_region")) == [(1, "West", "Here")] * 2


def test_missing_table_error_includes_table_name(spark, store_dir):
    with pytest.raises(LookupError, match="fact_sales"):
        Store(spark, store_dir).read("fact_sales")


_TEXTS = st.none() | st.text() | st.text(',"\\\r\n \t\x00#﻿ a')


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_TEXTS, _TEXTS), min_size=150, max_size=200))
def test_csv_round_trip_preserves_strings_except_empty_becomes_null(spark, texts):
    rows = [(first, i, last) for i, (first, last) in enumerate(texts)]
    export_df = Store(spark).export(
        "texts", spark.createDataFrame(rows, "a string, n int, b string")
    )
    assert_same_rows(
        collect_rows(export_df),
        [(first or None, i, last or None) for first, i, last in rows],
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    def make_dir() -> Path:
        return Path(urlparse(create_scratch_dir(spark, "test")).path)

    outer_dir = make_dir()
    with scratch_scope():
        inner_dirs = [make_dir(), *run_in_parallel(spark, make_dir, make_dir)]
        assert all(path.exists() for path in inner_dirs)
    assert outer_dir.exists()
    assert not any(path.exists() for path in inner_dirs)


def test_staged_steps_clean_up_intermediate_files(spark):
    source_df, files = stage(spark.range(10)), []

    def halve_ids(df):
        halved_df = stage(df.selectExpr("id DIV 2 AS id"))
        files.extend([*df.inputFiles(), *halved_df.inputFiles()])
        return halved_df.distinct()

    assert sorted(
        collect_rows(run_staged_steps(source_df, [halve_ids, halve_ids]))
    ) == [(0,), (1,), (2,)]
    assert {file for file in files if Path(urlparse(file).path).exists()} == set(
        source_df.inputFiles()
    )
