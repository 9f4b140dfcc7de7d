"""Validate forecasts against synthetic series and a baseline of a linear trend plus twelve monthly offsets."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.compare import query
from tests.tables import calendar, to_date_key, write_tables
from tillhouse.operators.forecasting import ForecastConfig, forecast
from tillhouse.plans import forecasts
from tillhouse.sources.store import Store

JANUARY_2020 = 2020 * 12
DIMENSION_BY_COLUMN = {
    "region_name": "dim_region",
    "category": "dim_product",
    "product_id": "dim_product",
}


def number(day: date) -> int:
    return day.year * 12 + day.month - 1


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


class ReferenceModel:
    def __init__(self, series: dict[int, float]):
        months = list(series)
        values = np.array(list(series.values()), float)
        self.weights = np.linalg.lstsq(self._design(months), values)[0]
        self.error = rms(self.predict(months) - values)
        self.slack = self.error + 0.005 * np.abs(values).mean()
        self.is_meaningful = (
            len(months) >= 36 and len({month % 12 for month in months}) == 12
        )

    @staticmethod
    def _design(months):
        return np.array(
            [
                [month - JANUARY_2020, *(month % 12 == n for n in range(12))]
                for month in months
            ],
            float,
        )

    def predict(self, months):
        return self._design(months) @ self.weights


def expected_series(
    data_dir: str, *keys: str, value: str = "total_amount"
) -> dict[tuple, dict[int, float]]:
    joins = " ".join(
        f"NATURAL JOIN {table}"
        for table in ["dim_date", *(DIMENSION_BY_COLUMN[key] for key in keys)]
    )
    columns = ", ".join([*keys, "year * 12 + month - 1", f"sum({value})"])
    series = defaultdict(dict)
    for *key, month, amount in query(
        data_dir, f"SELECT {columns} FROM fact_sales {joins} GROUP BY ALL ORDER BY ALL"
    ):
        series[tuple(key)][month] = amount
    return series


def group_by_key(df, *keys: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in df.orderBy("month").collect():
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def fit(
    spark,
    all_series: list[dict[int, float]],
    config: ForecastConfig = ForecastConfig(),
    **options,
) -> list[list]:
    rows = [
        (n, list(series), [float(value) for value in series.values()])
        for n, series in enumerate(all_series)
    ]
    fitted_df = forecast(
        spark.createDataFrame(rows, "n int, months array<int>, values array<double>"),
        config,
        **options,
    )
    rows = fitted_df.orderBy("month_no").collect()
    return [[row for row in rows if row.n == n] for n in range(len(all_series))]


def synthetic_sales(month: int) -> float:
    return 1000 + 10 * month + 200 * math.sin(2 * math.pi * month / 12)


def test_recovers_trend_and_seasonality_with_and_without_gaps(spark):
    full_series = {month: synthetic_sales(month) for month in range(48)}
    for rows in fit(
        spark,
        [
            full_series,
            {month: value for month, value in full_series.items() if month % 5},
        ],
    ):
        assert [row.month_no for row in rows] == list(range(48, 54))
        assert [row.fitted for row in rows] == pytest.approx(
            [synthetic_sales(month) for month in range(48, 54)]
        )


def test_short_constant_and_sparse_series_get_finite_forecasts(spark):
    summer_series = {12 * year + month: 5.0 for year in range(8) for month in (5, 6, 7)}
    single_point, linear, constant, zero, sparse = fit(
        spark,
        [
            {3: 1},
            {3: 1, 5: 3},
            dict.fromkeys(range(30), 7),
            dict.fromkeys(range(30), 0),
            summer_series,
        ],
        ForecastConfig(2),
    )
    assert single_point == []
    for rows, expected in [
        (linear, [4, 5]),
        (constant, [7, 7]),
        (zero, [0, 0]),
        (sparse, [5, 5]),
    ]:
        assert [row.fitted for row in rows] == pytest.approx(expected)
        assert all(row.lower <= row.fitted <= row.upper for row in rows)
    assert all(row.upper - row.lower < 1 for row in constant + zero + sparse)


def coverage(
    spark,
    means: list[float],
    noise_std: float,
    config: ForecastConfig = ForecastConfig(),
) -> float:
    values = np.random.default_rng(0).normal(means, noise_std, size=(300, len(means)))
    results = fit(spark, [dict(enumerate(series[:-6])) for series in values], config)
    return np.mean(
        [
            row.lower <= values[row.n, row.month_no] <= row.upper
            for rows in results
            for row in rows
        ]
    )


def test_prediction_intervals_cover_about_80_percent_of_holdout_months(spark):
    assert (
        0.76
        < coverage(spark, [synthetic_sales(month) for month in range(54)], 40)
        < 0.84
    )


@pytest.mark.parametrize("months", [2, 3, 10, 16, 20, 24])
def test_prediction_interval_coverage_for_short_series(spark, months):
    assert (
        coverage(spark, [1000 + 10 * month for month in range(months + 6)], 300) > 0.72
    )


@pytest.mark.parametrize("max_drift", [1, 1.5, 2])
def test_prediction_interval_coverage_with_damped_trend_change(spark, max_drift):
    means = [synthetic_sales(month) + 30 * max(month - 40, 0) for month in range(66)]
    assert coverage(spark, means, 10, ForecastConfig(max_drift=max_drift)) > 0.8


def test_seasonality_error_decreases_with_longer_history(spark):
    lengths = (12, 15, 18, 21, 24, 27)
    results = fit(
        spark,
        [
            {month: synthetic_sales(month) for month in range(length)}
            for length in lengths
        ],
        with_history=True,
    )
    errors = [
        rms(
            [
                row.yearly - synthetic_sales(row.month_no) + 1000 + 10 * row.month_no
                for row in rows
            ]
        )
        for rows in results
    ]
    assert (
        errors[0] > 100
        and errors[0] > errors[1] > errors[2] > errors[3]
        and max(errors[3:]) < 30
    )


def test_forecast_follows_trend_change_up_to_max_drift(spark):
    values = [synthetic_sales(month) + 30 * max(month - 40, 0) for month in range(66)]
    series = dict(enumerate(values[:60]))
    baseline = ReferenceModel(series)
    undamped, damped = (
        [row.fitted for row in fit(spark, [series], ForecastConfig(max_drift=d))[0]]
        for d in (math.inf, 2)
    )
    baseline_forecast = baseline.predict(range(60, 66))
    assert undamped == pytest.approx(values[60:])
    assert (baseline_forecast < damped).all() and np.less(damped, undamped).all()
    assert rms(damped - baseline_forecast) == pytest.approx(2 * baseline.error)
    (rows,) = fit(spark, [series], ForecastConfig(max_drift=2), with_history=True)
    assert [row.fitted for row in rows[:60]] == pytest.approx(values[:60])
    assert (
        baseline.error
        <= np.mean([row.upper - row.lower for row in rows[60:]])
        <= 6 * baseline.slack
    )


def test_detects_changepoint_and_ignores_noise(spark, tmp_path):
    noise = np.random.default_rng(1).normal(0, 10, size=(2, 60))
    decline = [25 * max(month - 30, 0) for month in range(60)]
    facts = [
        {
            "sale_key": 2 * month + product,
            "product_key": product,
            "date_key": to_date_key(date(2020 + month // 12, month % 12 + 1, 5)),
            "total_amount": round(
                Decimal(
                    synthetic_sales(month)
                    + noise[product, month]
                    - product * decline[month]
                ),
                2,
            ),
        }
        for month in range(60)
        for product in (0, 1)
    ]
    products = [
        {"product_key": 0, "category": "steady"},
        {"product_key": 1, "category": "turning"},
    ]
    data_dir = write_tables(
        tmp_path, fact_sales=facts, dim_product=products, dim_date=calendar()
    )
    steady, changed = (
        forecasts.forecast_trend_changes(spark, data_dir).orderBy("category").collect()
    )
    assert (steady.month_start, steady.slope_change, changed.month_start) == (
        None,
        0,
        date(2022, 7, 1),
    )
    assert (
        steady.slope_after,
        changed.slope_before,
        changed.slope_after,
    ) == pytest.approx((10, 10, -15), abs=0.7)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_revenue_forecast_and_components_are_close_to_baseline(
    spark, request, folder, store_dir
):
    data_dir = request.getfixturevalue(folder)
    series = expected_series(data_dir)[()]
    baseline = ReferenceModel(series)
    horizon = range(max(series) + 1, max(series) + 7)

    rows = forecasts.forecast_revenue(spark, data_dir, store_dir=store_dir).collect()
    assert [number(row.month) for row in rows] == list(horizon)
    assert (
        rms([row.predicted_revenue for row in rows] - baseline.predict(horizon))
        <= 2 * baseline.slack
    )
    assert all(
        row.lower_bound < row.predicted_revenue < row.upper_bound for row in rows
    )
    assert (
        baseline.error
        <= np.mean([row.upper_bound - row.lower_bound for row in rows])
        <= 6 * baseline.slack
    )
    assert (
        Store(spark, store_dir).read(forecasts.FORECAST_HISTORY).count()
        == len(series) + 6
    )

    components = (
        forecasts.forecast_components(spark, data_dir).orderBy("month_start").collect()
    )
    assert {
        number(row.month_start): row.revenue for row in components
    } == series | dict.fromkeys(horizon)
    assert [row.fitted for row in components if row.is_future] == pytest.approx(
        [row.predicted_revenue for row in rows]
    )
    assert all(row.fitted == row.trend + row.yearly for row in components)
    assert np.diff([row.trend for row in components[-7:]], 2) == pytest.approx(
        0, abs=1e-6
    )
    assert (
        rms([row.fitted - float(row.revenue) for row in components[:-6]])
        <= baseline.slack
    )
    assert abs(np.mean([row.yearly for row in components])) <= baseline.slack


def test_each_region_and_category_is_forecast_from_its_own_last_month(
    spark, sample_dir
):
    keys = ("region_name", "category")
    predicted = group_by_key(
        forecasts.forecast_by_region_category(spark, sample_dir), *keys
    )
    all_series = {
        key: series
        for key, series in expected_series(sample_dir, *keys).items()
        if len(series) > 1
    }
    assert predicted.keys() == all_series.keys()
    for key, series in all_series.items():
        baseline = ReferenceModel(series)
        horizon = range(max(series) + 1, max(series) + 7)
        assert [number(row.month) for row in predicted[key]] == list(horizon)
        assert all(
            row.lower_bound <= row.predicted_revenue <= row.upper_bound < math.inf
            for row in predicted[key]
        )
        if baseline.is_meaningful:
            assert (
                rms(
                    [row.predicted_revenue for row in predicted[key]]
                    - baseline.predict(horizon)
                )
                <= 1.5 * baseline.slack
            )


def test_product_demand_zero_fills_missing_months_and_is_non_negative(
    spark, sample_dir
):
    predicted = group_by_key(
        forecasts.forecast_product_demand(spark, sample_dir), "product_id"
    )
    units_sold = expected_series(sample_dir, "product_id", value="quantity")
    last_month = max(map(max, units_sold.values()))
    horizon = range(last_month + 1, last_month + 7)
    totals = np.zeros(2)
    assert predicted.keys() == {
        key for key, series in units_sold.items() if min(series) < last_month
    }
    for key, rows in predicted.items():
        series = {
            month: units_sold[key].get(month, 0)
            for month in range(min(units_sold[key]), last_month + 1)
        }
        assert [(number(row.month), row.history_months) for row in rows] == [
            (month, len(series)) for month in horizon
        ]
        assert all(
            0 <= row.lower_bound <= row.predicted_units <= row.upper_bound
            for row in rows
        )
        if (baseline := ReferenceModel(series)).is_meaningful:
            units = np.array([row.predicted_units for row in rows])
            baseline_units = np.maximum(baseline.predict(horizon), 0)
            assert rms(units - baseline_units) <= baseline.slack
            totals += units.sum(), baseline_units.sum()
    assert totals[0] == pytest.approx(totals[1], rel=0.05)


def test_backtest_accuracy_is_comparable_to_baseline(spark, sample_dir):
    revenue = expected_series(sample_dir, "region_name")
    last_month = max(map(max, revenue.values()))
    rows = forecasts.forecast_backtest(spark, sample_dir).collect()
    baseline_errors = {}
    for (region,), series in revenue.items():
        for origin in (last_month - 6, last_month - 12, last_month - 18):
            baseline = ReferenceModel(
                {month: value for month, value in series.items() if month <= origin}
            )
            for month in (
                series.keys() & range(origin + 1, origin + 7)
                if baseline.is_meaningful
                else ()
            ):
                baseline_errors[region, origin, month] = abs(
                    baseline.predict([month])[0] - float(series[month])
                )
    assert sorted(
        (row.region_name, number(row.origin), number(row.month)) for row in rows
    ) == sorted(baseline_errors)
    for row in rows:
        series = revenue[row.region_name,]
        assert (row.actual, row.naive) == (
            series[number(row.month)],
            series.get(number(row.month) - 12),
        )
        assert row.abs_error == pytest.approx(abs(row.predicted - float(row.actual)))
    assert sum(row.abs_error for row in rows) <= 1.2 * sum(baseline_errors.values())


def test_backtest_does_not_leak_future_data(spark, tmp_path):
    # The forecast origins are months 53, 47 and 41. Month 47 is missing, and there is a level shift after month 53.
    facts = [
        {
            "sale_key": month,
            "date_key": to_date_key(date(2020 + month // 12, month % 12 + 1, 5)),
            "total_amount": round(
                Decimal(synthetic_sales(month) + 5000 * (month > 53)), 2
            ),
        }
        for month in range(60)
        if month != 47
    ]
    data_dir = write_tables(
        tmp_path,
        fact_sales=facts,
        dim_region=[{"region_name": "West"}],
        dim_date=calendar(),
    )
    rows = forecasts.forecast_backtest(spark, data_dir).collect()
    errors = {number(row.month) - JANUARY_2020: row.abs_error for row in rows}
    assert errors == pytest.approx(
        {month: 5000 * (month > 53) for month in range(42, 60) if month != 47}, abs=0.05
    )
