"""Test that the dashboard publishes saved model results unchanged and drops stale tables."""

from tests.compare import assert_same_rows, collect_rows
from tillhouse.plans import dashboard, forecasts, segments
from tillhouse.sources.store import Store


def test_publishes_all_customers_and_months_and_drops_stale_tables(
    spark, sample_dir, store_dir
):
    panels = dashboard.publish_model_panels(spark, sample_dir, store_dir=store_dir)
    assignments = segments.segment_customers(spark, sample_dir)
    customers = panels.filter("panel = 'customer'").select(
        "label", "recency", "frequency", "revenue", "segment_label"
    )
    assert_same_rows(collect_rows(customers), collect_rows(assignments.drop("segment")))

    months = panels.filter("panel = 'month'")
    measures = ("revenue", "trend", "yearly", "fitted")
    components = forecasts.forecast_components(spark, sample_dir).selectExpr(
        "left(month_start, 7)", *measures
    )
    assert_same_rows(
        collect_rows(months.select("label", *measures)), collect_rows(components)
    )
    in_bounds = [
        row.lower_bound <= row.revenue <= row.upper_bound
        for row in months.dropna(subset="revenue").collect()
    ]
    assert sum(in_bounds) >= 0.7 * len(in_bounds)

    store = Store(spark, store_dir)
    assert_same_rows(
        collect_rows(store.read(dashboard.SEGMENT_SIZES)),
        collect_rows(segments.sizes(assignments)),
    )
    store.drop(segments.SEGMENTS)
    dashboard.dashboard_refresh(spark, sample_dir, store_dir=store_dir)
    published_tables = set(filter(Store(spark, store_dir).has, dashboard.TABLES))
    assert published_tables == {
        dashboard.PANELS,
        "dashboard_forecast",
        "dashboard_forecast_history",
    }
