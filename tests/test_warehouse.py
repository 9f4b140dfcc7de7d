from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, query, collect_rows
from tests.tables import calendar, read_rows, write_tables
from tillhouse.cli import main
from tillhouse.functions.dates import DateRange
from tillhouse.plans import (
    baskets,
    loading,
    segments,
    summary,
    summary_sql,
    warehouse,
    warehouse_sql,
)
from tillhouse.schemas import WAREHOUSE
from tillhouse.sources.store import Store


def test_create_warehouse_is_idempotent_and_preserves_rows(
    spark, awkward_dir, store_dir
):
    for _ in range(2):
        result_df = warehouse.create_warehouse(spark, awkward_dir, store_dir=store_dir)
    assert_matches_sql(result_df, awkward_dir, warehouse_sql.CREATE_WAREHOUSE)
    for name in WAREHOUSE:
        assert_same_rows(
            collect_rows(spark.table(name)),
            [tuple(row.values()) for row in read_rows(awkward_dir, name)],
        )


def test_populate_calendar_inserts_only_missing_dates(spark, awkward_dir, store_dir):
    date_bounds = {"first_day": date(2019, 12, 31), "last_day": date(2020, 1, 31)}
    added_dfs = [
        warehouse.populate_calendar(
            spark, awkward_dir, store_dir=store_dir, **date_bounds
        )
        for _ in range(2)
    ]
    assert [sorted(row.date_key for row in df.collect()) for df in added_dfs] == [
        [20191231, 20200113],
        [],
    ]


def test_user_sql_can_query_summary_view(spark, awkward_dir):
    template = "SELECT region_name, sum(num_orders) FROM {} WHERE year = 2022 GROUP BY region_name"
    result_df = warehouse.warehouse_sql_query(
        spark, awkward_dir, sql=template.format("monthly_sales_summary")
    )
    assert_same_rows(
        collect_rows(result_df),
        query(awkward_dir, template.format(f"({summary_sql.MONTHLY_SALES_SUMMARY})")),
    )
    assert {
        row.year
        for row in summary.monthly_sales_summary(
            spark, awkward_dir, year=2022
        ).collect()
    } == {2022}


def test_summary_refresh_rewrites_only_affected_month_partitions(
    spark, awkward_dir, store_dir
):
    for _ in range(2):
        summary_df = summary.summary_incremental_refresh(
            spark, awkward_dir, store_dir=store_dir
        )
    assert_matches_sql(summary_df, awkward_dir, summary_sql.SUMMARY_INCREMENTAL_REFRESH)
    write_ids = {
        folder[-6:]: folder.split("/")[-2]
        for folder in Store(spark, store_dir).folders(summary.SUMMARY)
    }
    assert write_ids["202203"] == write_ids["202204"] != write_ids["202411"]


def test_summary_accumulates_extracts_without_double_counting(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path / "warehouse",
        fact_sales=[],
        dim_product=[],
        dim_region=[],
        dim_date=calendar(),
    )

    def refresh(amount: int) -> list[tuple]:
        line = {
            "line_no": 1,
            "order_id": f"O{amount}",
            "sales": Decimal(amount),
            "category": f"as of {amount}",
        }
        write_tables(tmp_path / "warehouse", order_lines=[line])
        summary_df = summary.summary_incremental_refresh(
            spark, data_dir, store_dir=store_dir
        )
        return collect_rows(
            summary_df.select("category", "total_revenue", "num_orders")
        )

    assert [refresh(amount) for amount in (100, 7, 100, 7)] == [
        [("as of 100", 100, 1)],
        *[[("as of 100", 107, 2)]] * 3,
    ]
    # Once an extract is loaded into the warehouse, its lines count as facts and must not be double-counted.
    loading.incremental_load(spark, data_dir, store_dir=data_dir)
    assert refresh(20) == [("as of 7", 127, 3)]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (warehouse.export_flat_sales_csv, warehouse.FLAT_SALES),
        (segments.segment_customers, segments.SEGMENTS),
        (baskets.market_basket_top_rules, baskets.TOP_RULES),
    ],
)
def test_export_rerun_does_not_duplicate_rows_for_external_readers(
    spark, awkward_dir, store_dir, job, name
):
    counts = [job(spark, awkward_dir, store_dir=store_dir).count() for _ in range(2)]
    export_df = spark.read.csv(
        f"{store_dir}/{name}", header=True, multiLine=True, escape='"'
    )
    assert counts == [export_df.count()] * 2 and counts[0]


def test_fact_layout_enables_partition_pruning_and_predicate_pushdown(
    spark, awkward_dir, store_dir, capsys
):
    warehouse.write_fact_layout(spark, awkward_dir, store_dir=store_dir)
    date_range = DateRange(date(2022, 3, 10), date(2022, 5, 20))
    facts_df = warehouse.find_facts(Store(spark, store_dir), date_range, region_key=9)
    expected_sql = "FROM fact_sales WHERE date_key BETWEEN 20220310 AND 20220520 AND region_key = 9"
    assert_matches_sql(facts_df, awkward_dir, expected_sql)
    facts_df.explain("formatted")
    plan = capsys.readouterr().out
    assert any(
        "PartitionFilters" in line and "202203" in line and "202205" in line
        for line in plan.splitlines()
    )
    assert "EqualTo(region_key,9)" in plan


def test_missing_export_is_logged_without_raising(spark, store_dir, caplog):
    assert (
        warehouse.read_saved_result(Store(spark, store_dir), warehouse.FLAT_SALES)
        is None
    )
    assert warehouse.FLAT_SALES in caplog.text


def test_cli_parses_typed_options_and_prints_or_saves_result(
    spark, awkward_dir, tmp_path, capsys
):
    main(["monthly_trend", awkward_dir, "--year", "2021"])
    assert "2021" in capsys.readouterr().out
    output_dir = str(tmp_path / "lines")
    main(
        [
            "clean_order_lines",
            awkward_dir,
            "--calendar",
            "2024-11-01..2024-11-02",
            "--output",
            output_dir,
        ]
    )
    assert {row.order_date for row in spark.read.parquet(output_dir).collect()} == {
        date(2024, 11, 1)
    }


def test_cli_applies_scd2_record_and_truncates_warehouse(
    spark, awkward_dir, store_dir, capsys
):
    record_args = [
        "--customer-id",
        "new",
        "--customer-name",
        "Bo",
        "--city",
        "Reno",
        "--effective",
        "2025-05-06",
    ]
    main(["scd2_apply_one_record", awkward_dir, *record_args, "--store-dir", store_dir])
    assert "|Reno|NULL |2025-05-06|9999-12-31|true" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["empty_warehouse", store_dir])
    main(["empty_warehouse", awkward_dir, "--store-dir", store_dir])
    assert all(Store(spark, store_dir).read(name).isEmpty() for name in WAREHOUSE)
    assert not any(Store(spark, awkward_dir).read(name).isEmpty() for name in WAREHOUSE)
