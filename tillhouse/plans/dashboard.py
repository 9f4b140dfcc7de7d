"""Build and publish the sales dashboard tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import period_label
from tillhouse.functions.numbers import sum_money
from tillhouse.operators.star import Star, fact_aggregates
from tillhouse.plans import reports
from tillhouse.plans.baskets import TOP_RULES
from tillhouse.plans.forecasts import FORECAST, FORECAST_HISTORY, save_forecast
from tillhouse.plans.segments import SEGMENTS, fit_segments, sizes
from tillhouse.plans.warehouse import read_saved_result
from tillhouse.runtime import run_in_parallel, stage
from tillhouse.schemas import DIMENSIONS, KEY, TEXT, TOTAL, primary_key
from tillhouse.sources.store import Store

PANELS = "dashboard_panels"
SEGMENT_SIZES = "dashboard_segment_sizes"
SAVED_RESULTS = (SEGMENTS, TOP_RULES, FORECAST, FORECAST_HISTORY)
TABLES = (PANELS, SEGMENT_SIZES, *(f"dashboard_{name}" for name in SAVED_RESULTS))

_PANEL_COLUMNS = {
    "label": TEXT,
    "detail": TEXT,
    "revenue": TOTAL,
    "profit": TOTAL,
    "tally": KEY,
}
_TOP_PRODUCTS = 10


def dashboard_refresh(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compute and return the seven warehouse panels, overwriting the previous refresh.

    There is one row per `panel` and `label`. `tally` counts orders for 'kpi', order lines for 'day_type',
    customers for 'segment' and units for 'product'. Model results saved in either store are also
    published; see `publish_saved_results`.
    """
    source = Store(spark, data_dir)
    store = Store(spark, store_dir)
    with store.transaction():
        publish_saved_results(store, source)
        return store.overwrite(PANELS, _build_panels(Star(source.read)))


def publish_saved_results(store: Store, source: Store) -> None:
    """Publish the saved segments, rules, forecast and fitted history as `dashboard_NAME`, plus the segment sizes.

    Each result is read from `store`, falling back to `source`. A missing one is logged and its dashboard table dropped.
    """
    results = {
        name: read_saved_result(store if store.has(name) else source, name)
        for name in SAVED_RESULTS
    }
    outputs = {
        f"dashboard_{name}": df for name, df in results.items() if df is not None
    }
    if results[SEGMENTS] is not None:
        outputs[SEGMENT_SIZES] = sizes(results[SEGMENTS])
    with store.transaction():
        for name in set(TABLES) - {PANELS, *outputs}:
            store.drop(name)
        if outputs:
            run_in_parallel(
                store.spark,
                *(partial(store.overwrite, name, df) for name, df in outputs.items()),
            )


def publish_model_panels(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Segment the customers and forecast revenue, save both, publish them for the dashboard and return their rows.

    The 'customer' panel has every customer's features and segment. The 'month' panel has actual and fitted monthly
    revenue plus a six-month forecast, with trend, seasonality and an 80% prediction interval.
    """
    source = Store(spark, data_dir)
    store = Store(spark, store_dir)
    star = Star(source.read)
    with store.transaction():
        run_in_parallel(
            spark,
            lambda: store.export(SEGMENTS, fit_segments(star)),
            lambda: save_forecast(store, star),
        )
    publish_saved_results(store, source)
    customers = store.read(f"dashboard_{SEGMENTS}").selectExpr(
        "'customer' AS panel",
        "customer_id AS label",
        "monetary AS revenue",
        "recency",
        "frequency",
        "segment_label",
    )
    months = store.read(f"dashboard_{FORECAST_HISTORY}").selectExpr(
        "'month' AS panel",
        "date_format(month, 'yyyy-MM') AS label",
        "revenue",
        "trend",
        "yearly",
        "predicted_revenue AS fitted",
        "lower_bound",
        "upper_bound",
    )
    # An empty id is read back from CSV as null. Ids are never null, so restore the empty string.
    return customers.fillna({"label": ""}).unionByName(months, allowMissingColumns=True)


def _build_panels(star: Star) -> DataFrame:
    """Build the panels. All but 'kpi' share a single pass that pre-aggregates the facts by each foreign key.

    Each grouping set has one non-null key and three nulls, so it joins only to its own dimension.
    """
    keys = [primary_key(table) for table in DIMENSIONS]
    sums = star.with_facts(
        stage(
            star.facts.groupingSets([[key] for key in keys], *keys).agg(
                *fact_aggregates()
            )
        )
    )
    kpis = star.facts.agg(
        sum_money("total_amount").alias("revenue"),
        sum_money("profit").alias("profit"),
        F.count_distinct("sale_id").alias("orders"),
    )
    products = (
        reports.aggregate_product_sales(sums)
        .orderBy(reports.revenue_sort_order(*reports.PRODUCT))
        .limit(_TOP_PRODUCTS)
    )
    panels = [
        _format_panel("kpi", kpis, label=F.lit("all"), profit="profit", tally="orders"),
        _format_panel("region", sums.totals("region_name"), label="region_name"),
        _format_panel(
            "period", sums.totals("year", "month"), label=period_label("year", "month")
        ),
        _format_panel(
            "day_type",
            sums.totals("is_weekend"),
            label=reports.day_type(),
            tally="lines",
        ),
        _format_panel(
            "category", sums.totals("category"), label="category", profit="profit"
        ),
        _format_panel(
            "segment",
            reports.aggregate_segment_sales(sums),
            label="segment",
            tally="customers",
        ),
        _format_panel(
            "product",
            products,
            label="product_name",
            detail="category",
            tally="units_sold",
        ),
    ]
    return reduce(DataFrame.union, panels)


def _format_panel(
    panel: str, df: DataFrame, **column_mapping: Column | str
) -> DataFrame:
    column_mapping["revenue"] = "revenue"
    columns = (
        column_mapping.get(name, F.lit(None).cast(data_type))
        for name, data_type in _PANEL_COLUMNS.items()
    )
    return df.select(F.lit(panel), *columns).toDF("panel", *_PANEL_COLUMNS)
