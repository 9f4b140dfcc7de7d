"""Streaming results must match a single batch run, even across multiple micro-batches and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, collect_rows, sql_for
from tests.tables import to_arrow_table, make_edge_case_tables, write_tables
from tillhouse.plans import audits, loading
from tillhouse.schemas import DIMENSIONS
from tillhouse.sources.store import Store
from tillhouse.streaming import facts, feeds, increments, published

ARRIVAL_ORDER = {
    "fact_sales": (),
    "order_lines": ("line_no",),
    "customer_updates": ("batch_date", "update_no"),
}


def land_file(data_dir: str, table: str, rows: list[dict]) -> None:
    """Write a Parquet file to a table's directory with a later modification time than the existing files."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(to_arrow_table(table, rows), table_dir / f"{file_index}.parquet")
    os.utime(table_dir / f"{file_index}.parquet", (time.time() + file_index,) * 2)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (facts.stream_monthly_summary, "fact_sales"),
        (facts.stream_customer_rfm, "fact_sales"),
        (facts.stream_top_products, "fact_sales"),
        (facts.stream_basket_pairs, "fact_sales"),
        (feeds.stream_fact_load, "order_lines"),
        (feeds.stream_daily_revenue, "order_lines"),
        (feeds.stream_scd2, "customer_updates"),
    ],
)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, store_dir, stop_at, job, table
):
    tables = make_edge_case_tables(seed=1)
    data_dir = write_tables(
        tmp_path / "data", **{name: tables[name] for name in DIMENSIONS}
    )
    rows = sorted(
        tables[table], key=lambda row: [row[name] for name in ARRIVAL_ORDER[table]]
    )
    batch_size = len(rows) // 3

    def run_stream():
        return job(spark, data_dir, store_dir=store_dir, files_per_increment=1)

    land_file(data_dir, table, rows[:batch_size])
    # Fail after the store commit but before Spark records it, so the micro-batch is replayed.
    with stop_at(increments.log, "info"):
        run_stream()
    land_file(data_dir, table, rows[batch_size : 2 * batch_size])
    with stop_at(Store, "_publish"):
        run_stream()
    land_file(data_dir, table, rows[2 * batch_size :])
    assert_matches_sql(run_stream(), data_dir, sql_for(job))


def test_running_stream_ingests_file_with_old_modification_time(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(tmp_path, dim_product=[{}])
    land_file(data_dir, "fact_sales", [{"sale_key": 1}])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            facts.stream_top_products,
            spark,
            data_dir,
            store_dir=store_dir,
            every="50 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            old_file = tmp_path / "old.parquet"
            pq.write_table(to_arrow_table("fact_sales", [{"sale_key": 2}]), old_file)
            os.utime(old_file, (time.time() - 365 * 86_400,) * 2)
            old_file.rename(tmp_path / "fact_sales.parquet" / "old.parquet")
            time.sleep(0.2)
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(future.result()) == [(1, "Binder", None, 20, 2)]


def test_stream_rejects_feed_table_written_by_jobs(spark, tmp_path):
    data_dir = write_tables(tmp_path, order_lines=[{"line_no": 1}])
    store = Store(spark, data_dir)
    store.append("order_lines", store.read("order_lines"))
    with pytest.raises(ValueError, match="jobs write order_lines"):
        feeds.stream_daily_revenue(spark, data_dir)


def test_stream_reads_committed_loads_including_new_products(
    spark, tmp_path, store_dir, stop_at
):
    duplicate_facts = [{"sale_key": key, "total_amount": Decimal(5)} for key in (1, 2)]
    data_dir = write_tables(
        tmp_path / "the warehouse", dim_product=[{}], fact_sales=duplicate_facts
    )

    def load_sale(product: str) -> None:
        line = {"line_no": 1, "product_id": product, "product_name": product}
        loading.incremental_load(
            spark,
            write_tables(tmp_path / product, order_lines=[line]),
            store_dir=data_dir,
        )

    def wait_for_products(products: list[str]) -> None:
        deadline = time.time() + 120
        while not Store(spark, store_dir).has("top_products") or read_revenue() != [
            (name, 10) for name in products
        ]:
            assert time.time() < deadline and not future.done()
            time.sleep(0.2)

    def read_revenue() -> list[tuple]:
        return sorted(
            collect_rows(
                Store(spark, store_dir)
                .read("top_products")
                .select("product_name", "revenue")
            )
        )

    load_sale("Cable")
    with stop_at(Store, "_publish"):
        load_sale("Never published")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            facts.stream_top_products,
            spark,
            data_dir,
            store_dir=store_dir,
            every="50 milliseconds",
        )
        try:
            wait_for_products(["Binder", "Cable"])
            # A repair that changes no fact rows leaves the stream running.
            assert audits.rebind_facts_to_sale_date(
                spark, data_dir, store_dir=data_dir
            ).isEmpty()
            load_sale("Desk")
            wait_for_products(["Binder", "Cable", "Desk"])
            audits.repair_double_load(spark, data_dir, store_dir=data_dir)
            assert "changed or removed" in str(future.exception(timeout=120))
        finally:
            for query in spark.streams.active:
                query.stop()
    rebuilt_df = facts.stream_top_products(spark, data_dir)
    assert sorted(collect_rows(rebuilt_df.select("product_name", "revenue"))) == [
        ("Binder", 5),
        ("Cable", 10),
        ("Desk", 10),
    ]


def test_late_arriving_lines_are_aggregated_separately_and_persisted(
    spark, tmp_path, store_dir
):
    batch_dates = [date(2025, 1, 31), date(2025, 2, 1)]
    lines = [
        {"line_no": n, "order_id": f"O{n}", "batch_date": day}
        for n, day in enumerate(batch_dates)
    ]
    totals_df = feeds.stream_daily_revenue(
        spark, write_tables(tmp_path, order_lines=lines), store_dir=store_dir
    )
    assert collect_rows(totals_df) == [(date(2025, 1, 1), "West", 1, 10, 1, 10)]
    assert collect_rows(
        Store(spark, store_dir).read(feeds.LATE_LINES).select("order_id")
    ) == [("O1",)]


def test_facts_reference_customer_version_current_at_load_time(
    spark, tmp_path, store_dir, stop_at
):
    data_dir = write_tables(tmp_path, dim_customer=[{"city": "Salem"}])

    def make_line(line_no: int, day: int, **overrides) -> dict:
        return {
            "line_no": line_no,
            "order_id": f"O{line_no}",
            "batch_date": date(2025, 1, day),
            **overrides,
        }

    def make_update(update_no: int, day: int, city: str, **overrides) -> dict:
        return {
            "update_no": update_no,
            "batch_date": date(2025, 1, day),
            "city": city,
            **overrides,
        }

    land_file(
        data_dir,
        "order_lines",
        [
            make_line(1, 1),
            make_line(2, 2),
            make_line(3, 2, customer_id="C2", city="Reno"),
        ],
    )
    land_file(
        data_dir,
        "customer_updates",
        [make_update(1, 2, "Austin"), make_update(2, 2, "Boise")],
    )
    land_file(
        data_dir,
        "order_lines",
        [
            make_line(4, 3),
            make_line(5, 4, customer_id="C2"),
            make_line(6, 4, order_id="O1"),
        ],
    )
    land_file(
        data_dir,
        "customer_updates",
        [make_update(1, 2, "Austin"), make_update(3, 4, "Waco", customer_id="C2")],
    )
    with stop_at(increments.log, "info"):
        feeds.stream_load_with_live_history(
            spark, data_dir, store_dir=store_dir, files_per_increment=1
        )
    facts_df = feeds.stream_load_with_live_history(
        spark, data_dir, store_dir=store_dir, files_per_increment=1
    )

    assert dict(collect_rows(facts_df.select("line_no", "city"))) == {
        1: "Salem",
        2: "Boise",
        3: "Reno",
        4: "Boise",
        5: "Waco",
    }
    assert audits.customer_history_audit(spark, store_dir).isEmpty()
    assert audits.find_orphan_facts(spark, store_dir).isEmpty()
    assert collect_rows(
        Store(spark, store_dir).read("refused_records").select("update_no", "reason")
    ) == [(1, "overtaken")]


def test_fact_files_with_different_nullability_are_read_with_one_schema(tmp_path):
    strict_table = to_arrow_table("fact_sales", [{"sale_key": 1}])
    pq.write_table(strict_table, tmp_path / "strict.parquet")
    pq.write_table(
        pa.table(strict_table.columns, names=strict_table.column_names),
        tmp_path / "lax.parquet",
    )
    files = pa.record_batch(
        {"file": [f"file:{tmp_path}/{name}.parquet" for name in ("strict", "lax")]}
    )
    assert (
        pa.Table.from_batches(published._read_files([files])).to_pylist()
        == 2 * strict_table.to_pylist()
    )
