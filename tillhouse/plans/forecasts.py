"""Monthly revenue and demand forecasts, their components, and their out-of-sample accuracy.

Series are totals per calendar month. Months without sales are not filled unless a job says otherwise, and a series
needs at least two months to be forecast. Prediction intervals cover 80%.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_start
from tillhouse.operators.forecasting import ForecastConfig, forecast, collect_series
from tillhouse.operators.star import Star
from tillhouse.runtime import stage
from tillhouse.sources.store import Store

log = logging.getLogger(__name__)

FORECAST = "forecast"
FORECAST_HISTORY = "forecast_history"
REGIONAL_FORECAST = "forecast_by_region_category"
DEMAND_FORECAST = "forecast_product_demand"

# Trend changepoints are less reliable in sparser series; see `ForecastConfig.max_drift`.
_REGIONAL_DRIFT = 1.5
_PRODUCT_DRIFT = 1.0

_MIN_TRAINING_MONTHS = 36


def aggregate_monthly_totals(star: Star, keys: Sequence[str] = ()) -> DataFrame:
    """Sum `revenue` and `units` by `keys` and `month_no`, the sequential index of the sale's month."""
    months = star.table("dim_date").withColumn(
        "full_date", F.trunc("full_date", "month")
    )
    totals = star.with_table("dim_date", months).totals(*keys, "full_date")
    return totals.select(
        *keys, month_index("full_date").alias("month_no"), "revenue", "units"
    )


def fit_total_revenue(star: Star, horizon: int) -> DataFrame:
    """Return fitted total revenue for observed and future months, joined to the actual `revenue`."""
    totals = stage(aggregate_monthly_totals(star))
    fitted = forecast(
        collect_series(totals, [], "revenue"),
        ForecastConfig(horizon),
        with_history=True,
    )
    return fitted.join(totals, "month_no", "left").withColumn(
        "month_start", month_start("month_no")
    )


def save_forecast(store: Store, star: Star, horizon: int = 6) -> DataFrame:
    """Write the total revenue forecast and the fitted history in one transaction, and return the forecast."""
    fitted = fit_total_revenue(star, horizon)
    history = fitted.select(
        *_prediction_columns(), "is_future", "revenue", "trend", "yearly"
    )
    with store.transaction():
        future = store.overwrite(FORECAST_HISTORY, history).filter("is_future")
        return store.overwrite(
            FORECAST,
            future.select("month", "predicted_revenue", "lower_bound", "upper_bound"),
        )


def _prediction_columns() -> list[Column]:
    alias_exprs = (
        "fitted AS predicted_revenue",
        "lower AS lower_bound",
        "upper AS upper_bound",
    )
    return [month_start("month_no").alias("month"), *map(F.expr, alias_exprs)]


def forecast_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = 6,
    store_dir: str | None = None,
) -> DataFrame:
    """Forecast total revenue for the months after the last observed one, and store it with the fitted history."""
    return save_forecast(
        Store(spark, store_dir), Star.open(spark, data_dir), horizon
    ).orderBy("month")


def forecast_components(
    spark: SparkSession, data_dir: str, *, horizon: int = 6
) -> DataFrame:
    """Decompose fitted and forecast total revenue into trend and yearly seasonality."""
    fitted = fit_total_revenue(Star.open(spark, data_dir), horizon)
    return fitted.select(
        "month_start", "revenue", "is_future", "trend", "yearly", "fitted"
    )


def monthly_revenue_series(
    spark: SparkSession, data_dir: str, *, horizon: int = 6
) -> DataFrame:
    """Return each product's monthly revenue series, extended by `horizon` future months with null revenue."""
    is_last = (
        F.lead("month_no")
        .over(Window.partitionBy("product_id").orderBy("month_no"))
        .isNull()
    )
    return (
        aggregate_monthly_totals(Star.open(spark, data_dir), ["product_id"])
        .withColumn("is_last", is_last)
        .selectExpr("*", f"explode(sequence(0, IF(is_last, {horizon:d}, 0))) AS ahead")
        .withColumn("month_start", month_start(F.expr("month_no + ahead")))
        .selectExpr(
            "product_id",
            "month_start",
            "IF(ahead = 0, revenue, NULL) AS revenue",
            "ahead > 0 AS is_future",
        )
    )


def forecast_by_region_category(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = 6,
    store_dir: str | None = None,
) -> DataFrame:
    """Forecast and store revenue per region and category.

    Each series has its own model and is forecast from its own last observed month.
    """
    keys = ["region_name", "category"]
    series = collect_series(
        aggregate_monthly_totals(Star.open(spark, data_dir), keys), keys, "revenue"
    )
    predictions = forecast(
        series, ForecastConfig(horizon, max_drift=_REGIONAL_DRIFT)
    ).select(*keys, *_prediction_columns())
    return Store(spark, store_dir).overwrite(REGIONAL_FORECAST, predictions)


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = 6,
    store_dir: str | None = None,
) -> DataFrame:
    """Forecast and store units sold per product, clipping negative predictions to zero.

    A product's history runs from its first sale to the last month of any sale. Months without sales are zero-filled.
    """
    totals = stage(
        aggregate_monthly_totals(Star.open(spark, data_dir), ["product_id"]).drop(
            "revenue"
        )
    )
    series = (
        collect_series(totals, ["product_id"], "units")
        .withColumn(
            "span",
            F.sequence(F.expr("months[0]"), totals.agg(F.max("month_no")).scalar()),
        )
        .selectExpr(
            "product_id",
            "size(span) AS history_months",
            "span AS months",
            "transform(span, month -> coalesce(get(values, int(array_position(months, month)) - 1), 0)) AS values",
        )
    )
    output_columns = {
        "predicted_units": "fitted",
        "lower_bound": "lower",
        "upper_bound": "upper",
    }
    predictions = forecast(
        series, ForecastConfig(horizon, max_drift=_PRODUCT_DRIFT)
    ).select(
        "product_id",
        month_start("month_no").alias("month"),
        "history_months",
        *(
            F.expr(f"greatest({column}, 0) AS {alias}")
            for alias, column in output_columns.items()
        ),
    )
    return Store(spark, store_dir).overwrite(DEMAND_FORECAST, predictions)


def forecast_backtest(
    spark: SparkSession, data_dir: str, *, horizon: int = 6, origins: int = 3
) -> DataFrame:
    """Backtest the regional revenue forecast on rolling origins, and log its error against a seasonal naive baseline.

    Origins are one, two, ... horizons before the last month. A region is evaluated at an origin if it has at least
    36 observed months up to and including it, covering all 12 calendar months. `naive` is the revenue a year earlier.
    """
    totals = stage(
        aggregate_monthly_totals(Star.open(spark, data_dir), ["region_name"])
    )
    training = (
        totals.withColumn("last_month", totals.agg(F.max("month_no")).scalar())
        .selectExpr(
            "*",
            f"explode(transform(sequence(1, {origins:d}), n -> last_month - n * {horizon:d})) AS origin",
        )
        .filter("month_no <= origin")
    )
    series = collect_series(training, ["region_name", "origin"], "revenue").filter(
        f"size(months) >= {_MIN_TRAINING_MONTHS} AND size(array_distinct(transform(months, month -> month % 12))) = 12"
    )
    predictions = forecast(
        series, ForecastConfig(horizon, max_drift=_REGIONAL_DRIFT), after="origin"
    )
    seasonal_naive = totals.selectExpr(
        "region_name", "month_no + 12 AS month_no", "revenue AS naive"
    )
    backtest = stage(
        predictions.join(totals, ["region_name", "month_no"])
        .join(seasonal_naive, ["region_name", "month_no"], "left")
        .withColumns(
            {"origin": month_start("origin"), "month": month_start("month_no")}
        )
        .selectExpr(
            "region_name",
            "origin",
            "month",
            "revenue AS actual",
            "naive",
            "fitted AS predicted",
            "abs(fitted - revenue) AS abs_error",
        )
    )
    for region_errors in compute_backtest_errors(backtest).toLocalIterator():
        log.info(
            "Mean absolute error in %s: %s, against %s for the naive forecast",
            *region_errors,
        )
    return backtest


def compute_backtest_errors(backtest: DataFrame) -> DataFrame:
    """Return the mean absolute error of the model and of the naive baseline per region."""
    return backtest.groupBy("region_name").agg(
        F.avg("abs_error").alias("model_error"),
        F.expr("avg(double(abs(naive - actual))) AS naive_error"),
    )


def forecast_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changepoints in each category's fitted revenue trend, with the change in slope at each.

    Slopes are the change in monthly revenue per month. Only changepoints that explain more than noise are reported,
    the same ones a forecast uses. A category without changepoints has one row with a null month and a change of 0.
    """
    series = collect_series(
        aggregate_monthly_totals(Star.open(spark, data_dir), ["category"]),
        ["category"],
        "revenue",
    )
    changepoints = F.collect_list(
        F.when(F.col("bend") != 0, F.struct("month_no", "slope", "bend"))
    )
    return (
        forecast(series, ForecastConfig(), with_history=True)
        .groupBy("category")
        .agg(
            F.min_by("slope", "month_no").alias("first_slope"),
            changepoints.alias("changes"),
        )
        .select("category", "first_slope", F.inline_outer("changes"))
        .withColumn("month_start", month_start("month_no"))
        .selectExpr(
            "category",
            "month_start",
            "coalesce(slope - bend, first_slope) AS slope_before",
            "coalesce(slope, first_slope) AS slope_after",
            "coalesce(bend, 0) AS slope_change",
        )
    )
