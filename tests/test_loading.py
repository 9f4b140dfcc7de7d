import logging
from datetime import date
from decimal import Decimal

import pytest

from tests import by_hand
from tests.compare import assert_matches_sql, assert_same_rows, query, collect_rows
from tests.tables import calendar, read_rows, write_tables
from tillhouse.operators import screening
from tillhouse.plans import (
    audits,
    baskets,
    dashboard,
    extracts,
    loading,
    loading_sql,
    refresh,
    refresh_sql,
    reports,
    warehouse,
)
from tillhouse.plans.extracts_sql import CLEAN_ORDER_LINES
from tillhouse.schemas import CUSTOMER_ATTRIBUTES, ORDER_LINES, WAREHOUSE
from tillhouse.sources.store import Store

# Synthetic orders: a quoted name, an accent, a duplicate, a renamed product, an address change and a missing customer ID.
ORDERS_CSV = """\
Order ID,Order Date,Customer ID,Customer Name,City,State,Region,Product ID,Product Name,Category,Sales,Quantity,Profit
O1,12/30/2022,C1,Ana,Salem,Oregon,West,P1,"Binder 2"", red",Office,10.005,2,3.00
O1,12/30/2022,C1,Ana,Salem,Oregon,West,P2,Café paper,Office,20.00,1,-4.00
O1,2022-12-30,C1,Ana,Salem,Oregon,West,P2,Café paper,Office,20,1,-4
O2,1/7/2023,C1,Ana,Austin,Texas,Central,P1,Renamed binder,Office,45.00,3,6.00
O2,1/7/2023,C1,Ana,Austin,Texas,Central,P3,Phone,Tech,100.00,1,25.00
O3,3/6/2023,C2,Bo,Salem,Ohio,East,P4,Tablet,Tech,100.00,1,
O4,3/6/2023,,Nobody,Salem,Ohio,East,P4,Tablet,Tech,999.00,1,1.00
O5,5/4/2025,C2,Bo,Salem,Ohio,East,P5,Cable,Tech,50.00,5,5.00
"""


def test_reports_match_expected_values_after_csv_load(spark, tmp_path, store_dir):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "orders.csv").write_text(ORDERS_CSV, encoding="latin-1")
    load_summary_df = loading.load_warehouse_from_csv(
        spark, store_dir, csv_dir=f"{tmp_path}/csv", store_dir=store_dir
    )
    assert collect_rows(load_summary_df) == [
        (5, 2, 3, 6, Decimal("325.01"), Decimal(35))
    ]
    assert collect_rows(reports.revenue_by_region(spark, store_dir)) == [
        ("East", 150, 5),
        ("Central", 145, 31),
        ("West", Decimal("30.01"), -1),
    ]
    assert collect_rows(
        reports.product_rank(spark, store_dir).select(
            "product_name", "rank_in_category"
        )
    ) == [
        ('Binder 2", red', 1),
        ("Café paper", 2),
        ("Phone", 1),
        ("Tablet", 1),
        ("Cable", 3),
    ]
    cities_df = reports.top_cities(spark, store_dir)
    assert collect_rows(cities_df) == [
        ("Salem", "Oregon", Decimal("175.01")),
        ("Salem", "Ohio", 150),
    ]
    growth_df = reports.yoy_growth(spark, store_dir)
    assert [row.yoy_growth_pct for row in growth_df.collect()] == [
        None,
        Decimal("49.95"),
        None,
        -75,
    ]


def test_interrupted_load_commits_nothing_and_rerun_succeeds(
    spark, awkward_dir, store_dir, stop_at
):
    with stop_at(loading.dimensions, "new_facts"):
        loading.load_star_schema(spark, awkward_dir, store_dir=store_dir)
    assert not any(
        map(Store(spark, store_dir).has, [*WAREHOUSE, extracts.REFUSED_LINES])
    )

    facts_df = loading.load_star_schema(spark, awkward_dir, store_dir=store_dir)
    assert_matches_sql(facts_df, awkward_dir, loading_sql.LOAD_STAR_SCHEMA)
    assert (
        audits.check_warehouse_constraints(spark, store_dir)
        .filter("violations > 0")
        .isEmpty()
    )
    rejected_df = Store(spark, store_dir).read(extracts.REFUSED_LINES)
    assert rejected_df.columns == [*ORDER_LINES.names, "reason", "duplicate_of"]
    assert rejected_df.count() + facts_df.count() == len(
        read_rows(awkward_dir, "order_lines")
    )


def test_incremental_load_continues_surrogate_keys_and_skips_loaded_extracts(
    spark, tmp_path, store_dir
):
    first_dir = write_tables(
        tmp_path / "first",
        fact_sales=[{"sale_key": 41}],
        dim_product=[{"product_key": 7}],
        order_lines=[{"line_no": 1}, {"line_no": 2, "product_id": "P2"}],
    )
    second_dir = write_tables(
        tmp_path / "second",
        order_lines=[{"line_no": n, "product_id": f"P{4 - n}"} for n in (1, 2)],
    )
    results = [
        loading.incremental_load(spark, path, store_dir=store_dir)
        for path in (first_dir, second_dir, first_dir)
    ]
    assert [
        sorted(collect_rows(facts_df.select("sale_key", "product_key")))
        for facts_df in results
    ] == [
        [(42, 7), (43, 8)],
        [(44, 9), (45, 8)],
        [],
    ]
    assert len(read_rows(first_dir, "fact_sales")) == 1

    counts_df = loading.reset_and_reload(spark, first_dir, store_dir=store_dir)
    assert collect_rows(counts_df.filter("table_name = 'fact_sales'")) == [
        ("fact_sales", 5, 0, 2, 1, 2)
    ]


def test_daily_loads_in_two_runs_match_sequential_processing(
    spark, awkward_dir, store_dir
):
    valid_line_nos = {line_no for line_no, *_ in query(awkward_dir, CLEAN_ORDER_LINES)}
    lines = sorted(
        read_rows(awkward_dir, "order_lines"), key=lambda line: line["line_no"]
    )
    valid_updates = filter(
        by_hand.is_usable, read_rows(awkward_dir, "customer_updates")
    )
    updates = sorted(valid_updates, key=lambda record: -record["update_no"])
    customers = by_hand.CustomerDimension(read_rows(awkward_dir, "dim_customer"))
    expected = []
    for day in sorted({row["batch_date"] for row in lines + updates}):
        for record in {
            record["customer_id"]: record
            for record in updates
            if record["batch_date"] == day
        }.values():
            customers.apply(record, day)
        for line in (
            line
            for line in lines
            if line["batch_date"] == day and line["line_no"] in valid_line_nos
        ):
            if not customers.current(line["customer_id"]):
                customers.apply(line, day)
            version = customers.current(line["customer_id"])[-1]
            expected.append(
                (
                    line["line_no"],
                    day,
                    *(version[name] for name in ("customer_id", *CUSTOMER_ATTRIBUTES)),
                )
            )

    partial_df = loading.daily_loads_with_history(
        spark, awkward_dir, through=date(2025, 1, 4), store_dir=store_dir
    )
    assert 0 < partial_df.count() < len(expected)
    for _ in range(2):
        assert_same_rows(
            collect_rows(
                loading.daily_loads_with_history(
                    spark, awkward_dir, store_dir=store_dir
                )
            ),
            expected,
        )
    store = Store(spark, store_dir)
    expected_versions = [row[1:] for row in customers.as_tuples()]
    assert_same_rows(
        collect_rows(store.read("dim_customer").drop("customer_key")), expected_versions
    )
    assert store.read(extracts.REFUSED_LINES).count() == len(lines) - len(
        valid_line_nos
    )


def test_no_order_lines_are_lost_when_updates_and_lines_arrive_out_of_order(
    spark, tmp_path, store_dir
):
    def make_line(line_no: int, day: int, **overrides) -> dict:
        return {
            "line_no": line_no,
            "order_id": f"O{line_no}",
            "batch_date": date(2025, 1, day),
            **overrides,
        }

    def make_update(
        update_no: int, day: int, city: str, customer_id: str = "C1"
    ) -> dict:
        return {
            "update_no": update_no,
            "batch_date": date(2025, 1, day),
            "city": city,
            "customer_id": customer_id,
        }

    batches = [
        (
            [make_line(1, 1)],
            [
                make_update(1, 3, "Austin"),
                make_update(2, 5, "Boise"),
                make_update(3, 5, "Reno", "C2"),
            ],
        ),
        (
            [
                make_line(1, 1),
                make_line(2, 3),
                make_line(3, 5),
                make_line(4, 5, order_id="O1"),
            ],
            [],
        ),
        (
            [
                make_line(5, 2),
                make_line(6, 2, customer_id="C2"),
                make_line(7, 2, sales=None),
            ],
            [make_update(4, 4, "Waco")],
        ),
        # A duplicate of a line seen only in an earlier batch, and new records that reuse a line_no or update_no.
        (
            [make_line(8, 9, order_id="O2"), make_line(3, 5, order_id="other")],
            [make_update(2, 5, "Provo")],
        ),
    ]
    for batch_no, (lines, updates) in enumerate([*batches, batches[-1]]):
        tables = {
            "dim_customer": [{"city": "Salem"}],
            "order_lines": lines,
            "customer_updates": updates,
        }
        batch_dir = write_tables(tmp_path / str(batch_no), **tables)
        loaded_df = loading.daily_loads_with_history(
            spark, batch_dir, store_dir=store_dir
        )
    expected_cities = [
        (1, "Salem"),
        (2, "Austin"),
        (3, "Boise"),
        (3, "Boise"),
        (5, "Salem"),
        (6, "Reno"),
    ]
    assert_same_rows(collect_rows(loaded_df.select("line_no", "city")), expected_cities)
    store = Store(spark, store_dir)
    rejected_lines_df = store.read(extracts.REFUSED_LINES).select("line_no", "reason")
    assert_same_rows(
        collect_rows(rejected_lines_df),
        [(4, "duplicate"), (7, "incomplete"), (8, "duplicate")],
    )
    rejected_updates_df = store.read("refused_records").select("city", "reason")
    assert_same_rows(
        collect_rows(rejected_updates_df),
        [("Waco", "overtaken"), ("Provo", "overtaken")],
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(screening, "_hash", lambda *_: "7L")
    lines = [
        {"line_no": n, "order_id": order_id}
        for n, order_id in enumerate(["O1", "O2", "O1", "O2", "O3"])
    ]
    rejected_df = extracts.quarantine_order_lines(
        spark, write_tables(tmp_path, order_lines=lines)
    )
    assert_same_rows(
        collect_rows(rejected_df), [(2, "duplicate", 0), (3, "duplicate", 1)]
    )


def test_full_refresh_rebuilds_all_tables_after_reset(spark, tmp_path, store_dir):
    data_dir = write_tables(
        tmp_path / "data",
        order_lines=[{"line_no": 1}, {"line_no": 2, "order_date": "2/1/2025"}],
    )
    counts = collect_rows(
        refresh.full_refresh_with_restart(spark, data_dir, store_dir=store_dir)
    )
    loading.empty_warehouse(spark, data_dir, store_dir=store_dir)
    assert list(filter(Store(spark, store_dir).has, refresh.OUTPUTS)) == list(WAREHOUSE)
    assert_same_rows(
        collect_rows(
            refresh.full_refresh_with_restart(spark, data_dir, store_dir=store_dir)
        ),
        counts,
    )
    assert dict(counts)["fact_sales"] == 2


def test_full_refresh_resumes_after_last_completed_stage(
    spark, awkward_dir, store_dir, stop_at, caplog
):
    with stop_at(baskets, "strongest_rules"):
        refresh.full_refresh_with_restart(spark, awkward_dir, store_dir=store_dir)
    partial_store = Store(spark, store_dir)
    assert [name for name in refresh.OUTPUTS if not partial_store.has(name)] == [
        baskets.TOP_RULES
    ]

    with caplog.at_level(logging.WARNING):
        dashboard.dashboard_refresh(spark, store_dir, store_dir=store_dir)
    assert [baskets.TOP_RULES in message for message in caplog.messages] == [True]
    assert Store(spark, store_dir).read("dashboard_forecast").count() == 6

    counts_df = refresh.full_refresh_with_restart(
        spark, awkward_dir, store_dir=store_dir
    )
    assert_matches_sql(counts_df, awkward_dir, refresh_sql.FULL_REFRESH_WITH_RESTART)
    assert all(
        Store(spark, store_dir).folders(name) == partial_store.folders(name)
        for name in refresh.OUTPUTS[:-1]
    )


def test_full_refresh_with_new_extract_starts_from_empty_warehouse(
    spark, tmp_path, store_dir
):
    for product_id in ("P1", "P2"):
        data_dir = write_tables(
            tmp_path / product_id,
            order_lines=[{"line_no": 1, "product_id": product_id}],
        )
        refresh.full_refresh_with_restart(spark, data_dir, store_dir=store_dir)
    assert collect_rows(
        Store(spark, store_dir).read("dim_product").select("product_key", "product_id")
    ) == [(1, "P2")]


@pytest.mark.parametrize(
    "repair", [audits.repair_double_load, audits.rebind_facts_to_sale_date]
)
def test_repair_applies_reported_changes_and_is_idempotent(
    spark, awkward_dir, store_dir, repair
):
    expected_facts = {
        fact["sale_key"]: fact for fact in read_rows(awkward_dir, "fact_sales")
    }
    changes = repair(spark, awkward_dir, store_dir=store_dir).collect()
    for row in changes:
        if repair is audits.repair_double_load:
            del expected_facts[row.sale_key]
        else:
            expected_facts[row.sale_key]["customer_key"] = row.new_customer_key
    assert changes
    assert repair(spark, awkward_dir, store_dir=store_dir).isEmpty()
    stored_df = Store(spark, store_dir).read("fact_sales")
    assert_same_rows(
        collect_rows(stored_df),
        [tuple(fact.values()) for fact in expected_facts.values()],
    )


def test_repairs_preserve_fact_lineage(spark, tmp_path, store_dir):
    lines = [{"line_no": 7, "ship_mode": "Air"}, {"line_no": 8, "ship_mode": "Sea"}]
    loading.load_star_schema(
        spark, write_tables(tmp_path, order_lines=lines), store_dir=store_dir
    )
    audits.rebind_facts_to_sale_date(spark, store_dir, store_dir=store_dir)
    audits.repair_double_load(spark, store_dir, store_dir=store_dir)
    assert collect_rows(
        warehouse.read_star_with_lineage(Store(spark, store_dir)).facts.select(
            "sale_key", "line_no"
        )
    ) == [(1, 7)]


def test_history_and_integrity_repairs_pass_audits_and_are_idempotent(
    spark, awkward_dir, store_dir
):
    def run_repairs() -> list[list[tuple]]:
        audits.repair_customer_history(spark, awkward_dir, store_dir=store_dir)
        status_df = audits.restore_referential_integrity(
            spark, awkward_dir, store_dir=store_dir
        )
        tables = map(
            Store(spark, store_dir).read, [*WAREHOUSE, audits.QUARANTINED_FACTS]
        )
        return [collect_rows(df) for df in (status_df, *tables)]

    first_run = run_repairs()
    # A customer with no current version is inactive, and the repair does not reactivate them.
    assert (
        audits.customer_history_audit(spark, store_dir)
        .filter("issue <> 'no_current'")
        .isEmpty()
    )
    assert audits.find_orphan_facts(spark, store_dir).isEmpty()
    assert sum(row[-1] for row in first_run[0]) == sum(
        fact["total_amount"] for fact in read_rows(awkward_dir, "fact_sales")
    )
    orphans = collect_rows(
        audits.find_orphan_facts(spark, awkward_dir).select("sale_key", "dimension")
    )
    assert_same_rows(
        [(row[0], dimension) for row in first_run[-1] for dimension in row[-1]], orphans
    )
    for rerun_rows, first_run_rows in zip(run_repairs(), first_run, strict=True):
        assert_same_rows(rerun_rows, first_run_rows)


@pytest.mark.parametrize(
    ("repair", "months"),
    [
        (audits.repair_double_load, {"202301"}),
        (audits.rebind_facts_to_sale_date, {"202302"}),
        (audits.repair_customer_history, {"202302"}),
        (audits.restore_referential_integrity, {"202303", "202304"}),
    ],
)
def test_repair_rewrites_only_affected_month_partitions(
    spark, tmp_path, store_dir, repair, months
):
    second_version = {"customer_key": 2, "start_date": date(2024, 1, 1)}
    invalid_facts = [
        {},
        {},
        {"date_key": 20230201, "customer_key": 2},
        {"date_key": 20230301, "product_key": 0},
    ]
    facts = [
        *invalid_facts,
        {"date_key": 20230401, "region_key": 7},
        {"date_key": 20230501},
    ]
    data_dir = write_tables(
        tmp_path / "flawed",
        fact_sales=[fact | {"sale_key": n} for n, fact in enumerate(facts)],
        dim_customer=[
            {"end_date": date(2024, 1, 1), "is_current": False},
            second_version,
        ],
        dim_product=[{"product_key": 0}, {}],
        dim_region=[{"region_name": "West"}],
        dim_date=calendar(),
    )
    store = Store(spark, store_dir)
    store.append(
        "fact_sales",
        Store(spark, data_dir).read("fact_sales").selectExpr("*", "'kept' AS remark"),
    )

    def repair_and_list_partitions() -> set[str]:
        repair(spark, data_dir, store_dir=store_dir)
        return set(Store(spark, store_dir).folders("fact_sales"))

    partitions_after = repair_and_list_partitions()
    assert {
        path[-6:] for path in set(store.folders("fact_sales")) - partitions_after
    } == months
    assert {
        row.remark
        for path in partitions_after
        for row in spark.read.parquet(path).collect()
    } == {"kept"}
    assert repair_and_list_partitions() == partitions_after
