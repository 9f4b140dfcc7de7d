"""Check query plans for the optimizations that keep reports fast on large tables."""

import re
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
    sql_for,
)
from tests.tables import write_tables
from tillhouse.catalog import JOBS
from tillhouse.operators import dimensions, ordering, screening, versions
from tillhouse.plans import extracts, history, loading, reports, summary, warehouse
from tillhouse.runtime import stage
from tillhouse.sources.store import Store

REPORTS = [name for name, job in JOBS.items() if job.__module__ == reports.__name__]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_no_python_udfs_or_cross_joins(spark, sample_dir, plan_of, name):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan_of(JOBS[name](spark, sample_dir))
    )


def test_report_prunes_unused_fact_columns(spark, sample_dir, plan_of):
    plan = plan_of(reports.top_cities(spark, sample_dir))
    assert "ReadSchema: struct<customer_key:bigint,total_amount:decimal(12,2)>" in plan
    assert "TakeOrderedAndProject" in plan


def test_year_and_customer_id_filters_are_pushed_down(spark, sample_dir, plan_of):
    assert "GreaterThanOrEqual(date_key" in plan_of(
        reports.monthly_trend(spark, sample_dir)
    )
    assert "EqualTo(customer_id,C1)" in plan_of(
        history.current_customers(spark, sample_dir, customer_id="C1")
    )


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(reports.top_products_by_region_month(spark, sample_dir))
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)


@pytest.mark.usefixtures("nothing_is_small")
def test_large_dimension_joins_use_preaggregation_or_salting_instead_of_broadcast(
    spark, sample_dir, plan_of
):
    preaggregated_plan = plan_of(reports.top_products(spark, sample_dir))
    assert re.search(r"Keys \[1\]: \[product_key.*\n.*partial_sum", preaggregated_plan)
    salted_plan = plan_of(summary.monthly_sales_summary(spark, sample_dir))
    assert "_salt" in salted_plan
    assert "Broadcast" not in preaggregated_plan + salted_plan


def test_jobs_prune_month_partitions_of_stored_warehouse(
    spark, awkward_dir, store_dir, monkeypatch
):
    def get_scanned_months(df) -> set[str]:
        assert re.search(
            r"PartitionFilters: \[[^]]*year_month",
            df._jdf.queryExecution().executedPlan().toString(),
        )
        return {
            re.search(r"year_month=(\d+)", file)[1]
            for file in df.inputFiles()
            if "/fact_sales/" in file
        }

    warehouse.create_warehouse(spark, awkward_dir, store_dir=store_dir)
    loading.incremental_load(spark, awkward_dir, store_dir=store_dir)
    for job in (reports.monthly_trend, summary.monthly_sales_summary):
        assert {
            month[:4] for month in get_scanned_months(job(spark, store_dir, year=2024))
        } == {"2024"}

    refreshed_months = []
    monkeypatch.setattr(
        Store,
        "upsert",
        lambda store, name, rows, keys: refreshed_months.append(
            get_scanned_months(rows)
        ),
    )
    write_tables(
        Path(store_dir), order_lines=[{"line_no": 1, "order_date": "3/9/2022"}]
    )
    summary.summary_incremental_refresh(spark, store_dir)
    assert refreshed_months == [{"202203"}]


@pytest.fixture
def few_copies_dir(tmp_path) -> str:
    """Write 1,000 distinct synthetic order lines for 10 customers and 5 products, plus duplicates of the first 10."""
    lines = [
        {
            "line_no": n,
            "order_id": f"O{n % 1000}",
            "customer_id": f"C{n % 10}",
            "product_id": f"P{n % 5}",
        }
        for n in range(1010)
    ]
    return write_tables(
        tmp_path,
        order_lines=lines,
        dim_product=[],
        dim_customer=[{}],
        customer_updates=[],
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_deduplication_join_shuffles_only_candidate_duplicates(
    spark, few_copies_dir, monkeypatch
):
    row_counts, lookup = [], screening.lookup
    monkeypatch.setattr(
        screening,
        "lookup",
        lambda df, *args, **kwargs: row_counts.append(df.count())
        or lookup(df, *args, **kwargs),
    )
    validated_df = extracts.read_validated_extract(spark, few_copies_dir)
    digests_df = stage(screening.find_duplicate_digests(validated_df))
    for marked_df in (
        screening.mark_duplicates(validated_df, digests_df),
        screening.stage_and_mark_duplicates(validated_df),
    ):
        expected = [
            (n, None, None) if n < 1000 else (n, "duplicate", n - 1000)
            for n in range(1010)
        ]
        assert_same_rows(
            collect_rows(marked_df.select("line_no", "reason", "duplicate_of")),
            expected,
        )
    assert len(row_counts) == 2 and max(row_counts) < 50


@pytest.mark.usefixtures("nothing_is_small")
def test_facts_are_hash_joined_to_large_dimensions_before_key_assignment(
    spark, few_copies_dir
):
    lines_df = stage(extracts.read_validated_extract(spark, few_copies_dir))
    natural_keys = {"customer_id": "C1", "product_id": "P1", "region": "West"}
    key_lookups = [
        stage(
            spark.createDataFrame(
                [(value, 7)], f"{name} string, {name.removesuffix('_id')}_key long"
            )
        )
        for name, value in natural_keys.items()
    ]
    facts_df = dimensions.new_facts(lines_df, key_lookups, last_key=5)
    plan = physical_plan(facts_df)
    assert "SortMergeJoin" not in plan and plan.index("Window") < plan.index(
        "ShuffledHashJoin"
    )
    expected = [(n, n + 6, 7 if n % 10 == 1 else None) for n in range(1010)]
    assert_same_rows(
        collect_rows(facts_df.select("line_no", "sale_key", "customer_key")), expected
    )


def spy_on_first_per_key(module, monkeypatch) -> list[int]:
    """Patch the module's `first_per_key` and return a list that records the input row count of each call."""
    row_counts, original = [], ordering.first_per_key
    monkeypatch.setattr(
        module,
        "first_per_key",
        lambda df, *args: row_counts.append(df.count()) or original(df, *args),
    )
    return row_counts


@pytest.mark.usefixtures("nothing_is_small")
def test_finds_new_dimension_members_without_sorting_all_order_lines(
    spark, few_copies_dir, monkeypatch
):
    source = Store(spark, few_copies_dir)
    row_counts = spy_on_first_per_key(dimensions, monkeypatch)
    new_products_df = dimensions.new_products(
        source.read("order_lines"), source.read("dim_product")
    )
    assert_same_rows(
        collect_rows(new_products_df),
        [(n + 1, f"P{n}", "Binder", None, None) for n in range(5)],
    )
    assert max(row_counts) < 50


@pytest.mark.usefixtures("nothing_is_small")
def test_number_rows_assigns_ranges_without_interpreted_lambdas(spark):
    numbered_df = ordering.number_rows(
        spark.range(900).selectExpr("id % 3 AS a", "-id AS b"), ["a", "b"], "n"
    )
    assert "lambdafunction" not in physical_plan(numbered_df)
    expected = sorted((n % 3, -n) for n in range(900))
    assert_same_rows(
        collect_rows(numbered_df),
        [(*row, n) for n, row in enumerate(expected, start=1)],
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_cleaning_groups_only_candidate_duplicates_by_text_columns(
    spark, few_copies_dir, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_group_by = dataframe_cls.groupBy

    def group_by_spy(df, *keys):
        if "product_name" in map(str, keys):
            row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    cleaned_df = extracts.clean_order_lines(spark, few_copies_dir)
    assert_matches_sql(cleaned_df, few_copies_dir, sql_for(extracts.clean_order_lines))
    assert max(row_counts) < 50


@pytest.mark.usefixtures("nothing_is_small")
def test_infers_missing_customers_only_from_their_earliest_batch_date(
    spark, tmp_path, monkeypatch
):
    days = [date(2025, 1, 1) + timedelta(n) for n in range(100)]
    lines = [
        {"line_no": n, "customer_id": f"C{n % 4}", "batch_date": days[99 - n // 8]}
        for n in range(800)
    ]
    updates = [
        {"update_no": n, "customer_id": f"C{n + 2}", "batch_date": days[n]}
        for n in range(2)
    ]
    source = Store(
        spark,
        write_tables(
            tmp_path, order_lines=lines, dim_customer=[{}], customer_updates=updates
        ),
    )
    row_counts = spy_on_first_per_key(versions, monkeypatch)
    inferred_df = versions.infer_missing_customers(
        *map(source.read, ("order_lines", "dim_customer", "customer_updates"))
    )
    assert_same_rows(
        collect_rows(inferred_df.select("update_no", "customer_id")),
        [(792, "C0"), (795, "C3")],
    )
    assert max(row_counts) < 50
