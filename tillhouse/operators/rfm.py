"""Recency, frequency and monetary (RFM) features for customer segmentation.

Features are computed per customer ID across all versions. Recency is the number of days from the customer's last
purchase to the day after the latest purchase overall, frequency counts distinct orders, and monetary is total spend.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_money
from tillhouse.operators.star import Star
from tillhouse.runtime import stage
from tillhouse.schemas import TOTAL

FEATURES = ("recency", "frequency", "monetary")
STANDARDISED_FEATURES = tuple(f"{name}_z" for name in FEATURES)


def customer_features(star: Star) -> DataFrame:
    """Return one row of RFM features per customer with sales. Facts are scanned once, even if the result is reused."""
    return features_as_of(star, date.max)[0]


def features_as_of(star: Star, *as_of_dates: date) -> list[DataFrame]:
    """Compute `customer_features` as of each date (inclusive), in a single scan of the fact table."""
    order_aggs, customer_aggs = [], []
    for i, as_of_date in enumerate(as_of_dates):
        date_filter = f"full_date <= DATE '{as_of_date}'"
        order_aggs += [
            f"max(IF({date_filter}, full_date, NULL)) AS day_{i}",
            f"sum(IF({date_filter}, total_amount, 0)) AS sum_{i}",
        ]
        customer_aggs += [
            f"max(day_{i}) AS day_{i}",
            f"count(day_{i}) AS orders_{i}",
            f"sum(sum_{i}) AS sum_{i}",
        ]
    orders = (
        star.sales("customer_id", "full_date")
        .groupBy("customer_id", "sale_id")
        .agg(*map(F.expr, order_aggs))
    )
    customers = stage(orders.groupBy("customer_id").agg(*map(F.expr, customer_aggs)))

    def select_features(i: int) -> DataFrame:
        active = with_recency(
            customers.filter(f"orders_{i} > 0").withColumnRenamed(
                f"day_{i}", "last_purchase"
            )
        )
        return active.select(
            "customer_id", "recency", f"orders_{i}", F.col(f"sum_{i}").cast(TOTAL)
        )

    return [
        select_features(i).toDF("customer_id", *FEATURES)
        for i in range(len(as_of_dates))
    ]


def quarterly_features(star: Star) -> DataFrame:
    """Compute RFM features at each `quarter_end`, from a customer's first purchase through the latest one overall.

    Recency is measured to the day after the quarter ends. Facts are pre-aggregated by order and quarter, then by
    customer and quarter, so each window partition is bounded by the number of quarters regardless of purchase volume.
    """
    agg_exprs = (
        F.max("full_date").alias("full_date"),
        sum_money("total_amount").alias("total_amount"),
    )
    is_new_order = (
        F.row_number().over(
            Window.partitionBy("customer_id", "sale_id").orderBy("quarter")
        )
        == 1
    )
    quarterly_totals = stage(
        star.sales("customer_id", "full_date")
        .groupBy(
            "customer_id", "sale_id", F.trunc("full_date", "quarter").alias("quarter")
        )
        .agg(*agg_exprs)
        .withColumn("is_new_order", is_new_order)
        .groupBy("customer_id", "quarter")
        .agg(*agg_exprs, F.count_if("is_new_order").alias("new_orders"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    fill_end_quarter = F.add_months(F.lead("quarter").over(customer_window), -3)
    window_cols = {
        "frequency": F.sum("new_orders").over(customer_window),
        "monetary": F.sum("total_amount").over(customer_window).cast(TOTAL),
        "holds_through": F.coalesce(
            fill_end_quarter, quarterly_totals.agg(F.max("quarter")).scalar()
        ),
    }
    return (
        quarterly_totals.withColumns(window_cols)
        .withColumn(
            "quarter",
            F.expr("explode(sequence(quarter, holds_through, INTERVAL 3 MONTHS))"),
        )
        .withColumn("quarter_end", F.last_day(F.add_months("quarter", 2)))
        .withColumn("recency", F.datediff("quarter_end", "full_date") + 1)
        .select("customer_id", "quarter_end", *FEATURES)
    )


def with_recency(customers: DataFrame) -> DataFrame:
    """Add `recency` to a materialized DataFrame containing each customer's `last_purchase`."""
    max_date = customers.agg(F.max("last_purchase")).first()[0]
    return customers.withColumn(
        "recency", F.datediff(F.lit(max_date).cast("date"), "last_purchase") + 1
    )


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each feature. Constant features have a deviation of 0."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def of(cls, customers: DataFrame) -> "Scaling":
        """Fit the scaling parameters on all customers."""
        means = (
            f"coalesce(double(sum({name})) / nullif(count(*), 0), 0)"
            for name in FEATURES
        )
        stddevs = (
            f"IF(min({name}) < max({name}), stddev_pop({name}), 0)" for name in FEATURES
        )
        return cls(
            *customers.selectExpr(
                *(f"array({', '.join(exprs)})" for exprs in (means, stddevs))
            ).first()
        )

    def standardise(self, customers: DataFrame) -> DataFrame:
        """Add the z-scores `recency_z`, `frequency_z` and `monetary_z`. Constant features map to 0."""

        def z_score(feature: str, mean: float, stddev: float) -> Column:
            return F.expr(
                f"(double({feature}) - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            )

        z_scores = map(z_score, FEATURES, self.means, self.deviations)
        return customers.withColumns(
            dict(zip(STANDARDISED_FEATURES, z_scores, strict=True))
        )
