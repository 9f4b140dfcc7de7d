"""Revenue reports over the star schema.

Each report covers all facts whose keys match the dimensions it uses, including duplicates and returns. Null
attributes form their own group. Facts are attributed to the customer version they were loaded with, current or not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_start, period_label
from tillhouse.functions.numbers import growth_percent, safe_divide, sum_money
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import (
    running_sum,
    apply_range_partitioned_window,
    top_n,
)
from tillhouse.operators.star import Star
from tillhouse.runtime import is_small, stage
from tillhouse.schemas import TOTAL

PRODUCT = ("product_name", "category")


def revenue_sort_order(*tie_breakers: str) -> list[Column]:
    """Return a descending revenue sort order, breaking ties by the given columns with nulls last."""
    return [F.desc("revenue"), *map(F.asc_nulls_last, tie_breakers)]


def aggregate_product_sales(star: Star, within: Sequence[str] = ()) -> DataFrame:
    """Sum `revenue` and `units_sold` per product name and category. IDs that share both count as one product."""
    return star.totals(*within, *PRODUCT).selectExpr(
        *within, *PRODUCT, "revenue", "units AS units_sold"
    )


def aggregate_segment_sales(star: Star) -> DataFrame:
    """Return `customers`, `revenue` and `lines` per source segment. Customers count in each segment they bought in."""
    return (
        star.totals("segment", "customer_id")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            sum_money("revenue").alias("revenue"),
            F.sum("lines").alias("lines"),
        )
    )


def day_type() -> Column:
    """Map `is_weekend` to 'Weekend' or 'Weekday'."""
    return F.expr("IF(is_weekend, 'Weekend', 'Weekday')")


def _mean_line_value() -> Column:
    return safe_divide(F.col("revenue"), F.col("lines")).alias("avg_order_value")


def _revenue_share() -> Column:
    """Return each row's share of total revenue. The window is unpartitioned, so use only on small aggregates."""
    return safe_divide(
        F.col("revenue"), F.sum("revenue").over(Window.partitionBy())
    ).alias("revenue_share")


def _ytd_revenue(*within: str) -> Column:
    return (
        F.sum("revenue")
        .over(Window.partitionBy(*within, "year").orderBy("month"))
        .cast(TOTAL)
    )


def _yoy_growth_pct() -> Column:
    return growth_percent("revenue", "prev_year_revenue").alias("yoy_growth_pct")


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and distinct order and customer version counts over all facts, including orphans."""
    return Star.open(spark, data_dir).facts.agg(
        sum_money("total_amount").alias("total_revenue"),
        sum_money("profit").alias("total_profit"),
        F.count_distinct("sale_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit per region name, highest revenue first."""
    regions = (
        Star.open(spark, data_dir)
        .totals("region_name")
        .orderBy(revenue_sort_order("region_name"))
    )
    return regions.selectExpr(
        "region_name", "revenue AS total_revenue", "profit AS total_profit"
    )


def monthly_trend(spark: SparkSession, data_dir: str, *, year: int = 2023) -> DataFrame:
    """Return revenue for each month of `year` that has sales. Fact files for other years are pruned."""
    monthly_totals = (
        Star.open(spark, data_dir).in_year(year).totals("year", "month", "month_name")
    )
    return monthly_totals.selectExpr(
        "year", "month", "month_name", "revenue AS monthly_revenue"
    ).orderBy("month")


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each month that has sales, in chronological order, with a `period` label such as 2023-04."""
    monthly_totals = (
        Star.open(spark, data_dir).totals("year", "month").orderBy("year", "month")
    )
    return monthly_totals.select(
        "year", "month", "revenue", period_label("year", "month").alias("period")
    )


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with a year-to-date running total."""
    monthly_totals = (
        Star.open(spark, data_dir)
        .totals("year", "month")
        .withColumn("running_total", _ytd_revenue())
    )
    return monthly_totals.selectExpr(
        "year", "month", "revenue AS monthly_revenue", "running_total"
    ).orderBy("year", "month")


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday sales. Despite their names, `num_orders` and `avg_order_value` are per line."""
    return (
        Star.open(spark, data_dir)
        .totals("is_weekend")
        .select("is_weekend", "lines", "revenue", _mean_line_value())
        .withColumnsRenamed({"lines": "num_orders", "revenue": "total_revenue"})
    )


def day_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, revenue and share of total revenue for weekends and weekdays."""
    day_type_totals = Star.open(spark, data_dir).totals("is_weekend")
    return day_type_totals.select(
        day_type().alias("day_type"),
        F.col("lines").alias("num_orders"),
        "revenue",
        _revenue_share(),
    )


def top_products(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue."""
    return (
        aggregate_product_sales(Star.open(spark, data_dir))
        .orderBy(revenue_sort_order(*PRODUCT))
        .limit(n)
    )


def top_products_by_region_month(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the top `n` products by revenue for each month and region, with their `position`."""
    group_cols = ("year", "month", "region_name")
    return top_n(
        aggregate_product_sales(Star.open(spark, data_dir), group_cols),
        n,
        revenue_sort_order(*PRODUCT),
        group_cols,
    )


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each category. Ties share a rank and leave gaps."""
    star = Star.open(spark, data_dir)
    products = star.totals("category", "product_name").select(
        "category", "product_name", "revenue"
    )
    if is_small(star.table("dim_product")):
        ranked = products.withColumn(
            "rank",
            F.rank().over(Window.partitionBy("category").orderBy(F.desc("revenue"))),
        )
    else:
        ranked = _rank_large_categories(stage(products))
    return ranked.selectExpr(
        *products.columns, "int(rank) AS rank_in_category"
    ).orderBy(F.asc_nulls_last("category"), "rank_in_category", "product_name")


def _rank_large_categories(products: DataFrame) -> DataFrame:
    """Rank distinct revenues using a running product count, avoiding skew from large categories or ties."""
    keyed_products = products.selectExpr(
        "*", "struct(category, -revenue AS shortfall) AS level"
    )
    counts_by_revenue = keyed_products.groupBy(
        "level.category", "level.shortfall"
    ).count()
    ranks = apply_range_partitioned_window(
        counts_by_revenue,
        ["category"],
        ["shortfall"],
        so_far=running_sum(F.col("count")),
    ).selectExpr("struct(category, shortfall) AS level", "so_far - count + 1 AS rank")
    return lookup(keyed_products, {"level": ranks}, spread_by="product_name")


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and share of total revenue per category, highest revenue first."""
    categories = Star.open(spark, data_dir).totals("category")
    return categories.select("category", "revenue", "profit", _revenue_share()).orderBy(
        revenue_sort_order("category")
    )


def category_quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category and quarter across all years, with category subtotals and a grand total.

    Totals have a null quarter. The grand total also has a null category and sorts last.
    """
    return (
        Star.open(spark, data_dir)
        .totals("category", "quarter")
        .rollup("category", "quarter")
        .agg(sum_money("revenue").alias("revenue"), F.grouping_id().alias("level"))
        .orderBy(F.asc_nulls_last("category"), F.asc_nulls_last("quarter"), "level")
        .drop("level")
    )


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue per category and its percentage growth over the most recent prior year with sales."""
    prev_year_revenue = F.lag("revenue").over(
        Window.partitionBy("category").orderBy("year")
    )
    return (
        Star.open(spark, data_dir)
        .totals("category", "year")
        .select(
            "category", "year", "revenue", prev_year_revenue.alias("prev_year_revenue")
        )
        .select("*", _yoy_growth_pct())
        .orderBy(F.asc_nulls_last("category"), "year")
    )


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer count, revenue and mean line value per source segment, highest revenue first."""
    return (
        aggregate_segment_sales(Star.open(spark, data_dir))
        .orderBy(revenue_sort_order("segment"))
        .select("segment", "customers", "revenue", _mean_line_value())
        .withColumnsRenamed({"customers": "num_customers", "revenue": "total_revenue"})
    )


def top_cities(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the top `n` cities by revenue. Past sales remain attributed to the original city if a customer moves."""
    cities = Star.open(spark, data_dir).totals("city", "state")
    return (
        cities.select("city", "state", "revenue")
        .orderBy(revenue_sort_order("city", "state"))
        .limit(n)
    )


def customer_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly spend, year-to-date total and growth over the same month of the prior year."""
    prev_year_window = (
        Window.partitionBy("customer_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        Star.open(spark, data_dir)
        .totals("customer_id", "year", "month")
        .select("customer_id", "year", "month", "revenue")
        # Both windows reuse one shuffle. Skew is bounded, as each customer has at most one row per calendar month.
        .repartition("customer_id")
        .withColumn("running_total", _ytd_revenue("customer_id"))
        .withColumn("prev_year_revenue", F.max("revenue").over(prev_year_window))
        .select("*", _yoy_growth_pct())
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts defined by first purchase month.

    Each cohort has a row for every month through the last month with any sales, even if it had no active customers.
    """
    star = Star.open(spark, data_dir)
    truncated_dates = star.table("dim_date").withColumn(
        "full_date", F.trunc("full_date", "month")
    )
    # Each customer has at most one row per calendar month here, regardless of purchase volume.
    monthly_purchases = star.with_table("dim_date", truncated_dates).totals(
        "customer_id", "full_date"
    )
    activity = stage(
        monthly_purchases.withColumn("month_no", month_index("full_date"))
        .withColumn("cohort", F.min("month_no").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month_no")
        .agg(F.count("*").alias("active"), sum_money("revenue").alias("spent"))
    )
    month_spine = F.explode(F.sequence("cohort", "last_month")).alias("month_no")
    cohorts = activity.filter("month_no = cohort").withColumn(
        "last_month", activity.agg(F.max("month_no")).scalar()
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month_no")
    return (
        cohorts.select("cohort", F.col("active").alias("cohort_size"), month_spine)
        .join(activity, ["cohort", "month_no"], "left")
        .select(
            month_start("cohort").alias("cohort_month"),
            F.expr("month_no - cohort AS months_since"),
            "cohort_size",
            F.expr("coalesce(active, 0) AS active_customers"),
            F.expr("coalesce(active, 0) / cohort_size AS retention"),
            F.expr("coalesce(spent, 0)").cast(TOTAL).alias("revenue"),
            F.sum("spent")
            .over(cumulative_window)
            .cast(TOTAL)
            .alias("cumulative_revenue"),
        )
    )
