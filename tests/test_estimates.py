import pytest

from tests.compare import query
from tests.tables import read_rows, write_tables
from tillhouse.plans import estimates
from tillhouse.plans.baskets_sql import mining_ctes


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    exact = query(
        data_dir,
        """SELECT ['all', 'year', 'month'][3 - grouping(year) - grouping(month)], year, month,
                  sum(total_amount), count(DISTINCT sale_id), count(DISTINCT customer_id)
           FROM fact_sales NATURAL JOIN dim_date NATURAL JOIN dim_customer GROUP BY ROLLUP (year, month)""",
    )
    estimated = {
        row[:4]: row[4:]
        for row in estimates.approx_distinct_rollup(spark, data_dir).collect()
    }
    assert estimated == {
        row[:4]: pytest.approx(row[4:], rel=0.02, abs=1) for row in exact
    }


def test_approx_distinct_counts_ignore_row_order_and_duplicates(
    spark, sample_dir, tmp_path
):
    facts = [
        fact | {"date_key": 20230101} for fact in read_rows(sample_dir, "fact_sales")
    ]
    dimensions = {
        name: read_rows(sample_dir, name) for name in ("dim_date", "dim_customer")
    }
    original_dir = write_tables(tmp_path / "once", fact_sales=facts, **dimensions)
    duplicated_dir = write_tables(
        tmp_path / "twice", fact_sales=facts[::-1] + facts, **dimensions
    )
    results = [
        estimates.approx_distinct_rollup(spark, path).collect()
        for path in (original_dir, duplicated_dir)
    ]
    assert len({row[4:] for rows in results for row in rows}) == 1


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = query(
        data_dir,
        """SELECT region_name, year, list(value) FROM (
               SELECT region_name, year, sale_id, sum(total_amount) AS value
               FROM fact_sales NATURAL JOIN dim_date NATURAL JOIN dim_region GROUP BY ALL
           ) GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row
        for row in estimates.approx_order_value_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(groups)
    for region, year, values in groups:
        row = estimated[region, year]
        assert row.orders == len(values)
        for probability, quantile in {
            0.5: row.p50,
            0.9: row.p90,
            0.99: row.p99,
        }.items():
            assert quantile in values
            assert sum(value <= quantile for value in values) >= (
                probability - 0.001
            ) * len(values)
            assert sum(value < quantile for value in values) <= (
                probability + 0.001
            ) * len(values)


@pytest.mark.parametrize(("sample_size", "error"), [(400_000, 1e-12), (1_500, 0.025)])
def test_sampled_supports_are_deterministic_and_within_tolerance(
    spark, sample_dir, sample_size, error
):
    exact = dict(
        query(
            sample_dir,
            f"WITH {mining_ctes()} SELECT array_to_string(items, ' | '), freq / baskets FROM subsets",
        )
    )
    runs = (
        estimates.approx_frequent_itemsets(spark, sample_dir, sample_size=sample_size)
        for _ in range(2)
    )
    estimated, rerun = (
        {row["items"]: row.approx_support for row in run.collect()} for run in runs
    )
    assert estimated == rerun
    assert estimated == pytest.approx(
        {items: exact[items] for items in estimated}, abs=error
    )
    assert estimated.keys() >= {
        items for items, support in exact.items() if support >= 0.005 + error
    }


def test_default_sample_size_meets_error_bound_on_large_dataset(spark, tmp_path):
    # Generate synthetic three-line orders with a skewed distribution over twelve sub-categories.
    data_dir = write_tables(
        tmp_path,
        dim_product=[{"product_key": n, "sub_category": f"S{n}"} for n in range(12)],
    )
    product_key_expr = (
        "bigint(12 * pow(pmod(xxhash64(id), 1000) / 1000, 2)) AS product_key"
    )
    facts = spark.range(4_500_000).selectExpr(
        "id AS sale_key", "string(id DIV 3) AS sale_id", product_key_expr
    )
    facts.write.parquet(f"{data_dir}/fact_sales.parquet")
    exact = dict(
        query(
            data_dir,
            f"WITH {mining_ctes()} SELECT array_to_string(items, ' | '), freq / baskets FROM subsets",
        )
    )
    estimated = {
        row["items"]: row.approx_support
        for row in estimates.approx_frequent_itemsets(spark, data_dir).collect()
    }
    assert estimated != {items: exact[items] for items in estimated}
    assert estimated == pytest.approx(
        {items: exact[items] for items in estimated}, abs=0.002, rel=0.05
    )
    required, allowed = (
        {items for items, support in exact.items() if support >= threshold}
        for threshold in (0.007, 0.003)
    )
    assert required <= estimated.keys() <= allowed
