"""Forecast many monthly series at once with an additive model: piecewise-linear trend plus yearly seasonality.

The model follows Taylor and Letham, "Forecasting at Scale" (2018), but is fitted by least squares. Seasonality is one
offset per calendar month, which is all a Fourier series can resolve from monthly data. A ridge penalty shrinks the
offsets towards zero until calendar months recur, so one model handles series of any length. The trend starts out
linear, and a changepoint is added only where the Bayesian information criterion (BIC) supports it.

Spark aggregates the facts and collects each series into one row, whose size is bounded by the number of months. An
Arrow UDF then fits the rows in batches; series that cover the same months share one matrix solve.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = ("trend", "yearly", "lower", "upper", "slope", "bend")

_MIN_MONTHS = 2
# Ridge penalty on seasonal offsets, in equivalent months of data. It halves each time a calendar month recurs.
_SEASON_PENALTY = 64.0
_MONTHS_BETWEEN_CHANGEPOINTS = 6
_CHANGEPOINT_RANGE = 0.8
# A changepoint counts as one parameter for its slope change and about two for its freely chosen location.
_PARAMETERS_PER_CHANGEPOINT = 3
# Minimum noise as a fraction of the series level, so an exact fit still gets an interval and no changepoints.
_NOISE_FLOOR = 1e-4
# A two-point fit has no residuals, so noise is the points' standard deviation, floored at this fraction of the level.
_DEFAULT_NOISE = 0.1
_EPSILON = 1e-9


@dataclass(frozen=True)
class ForecastConfig:
    """Forecast model settings.

    A recent changepoint is weak evidence of the future trend. `max_drift` limits how far changepoints can move the
    forecast from the linear model's, in multiples of that model's RMSE; beyond it the forecast is damped. Historical
    fitted values are never damped. The prediction interval covers both the damped forecast and the undamped interval.
    """

    horizon: int = 6
    coverage: float = 0.8
    max_drift: float = 2.0

    def __post_init__(self):
        if self.horizon < 1 or not 0 < self.coverage < 1:
            raise ValueError("horizon must be at least 1, and coverage between 0 and 1")


def collect_series(points: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Collect one row per series and `month_no` into one row per series, with `months` and `values` sorted by month."""
    sorted_points = F.expr(
        f"sort_array(collect_list(struct(month_no, double({value_col}) AS value))) AS points"
    )
    return (
        points.groupBy(*keys)
        .agg(sorted_points)
        .selectExpr(*keys, "points.month_no AS months", "points.value AS values")
    )


def forecast(
    series: DataFrame,
    config: ForecastConfig,
    with_history: bool = False,
    after: str | None = None,
) -> DataFrame:
    """Fit each series of at least two months and return one row per future month, and optionally per observed month.

    The forecast starts after the series' last month, or after the month in the column named by `after`. The output
    keeps the series' other columns and adds:

    - `month_no` and `is_future`;
    - the prediction `fitted`, its components `trend` and `yearly`, and the interval bounds `lower` and `upper`;
    - `slope`, the undamped trend's monthly slope from that month on, and `bend`, the slope change at that month.
    """
    fields = ", ".join(f"{name} double" for name in COMPONENTS)

    @F.arrow_udf(f"array<struct<month_no int, is_future boolean, {fields}>>")
    def fit(months: pa.Array, values: pa.Array, origins: pa.Array) -> pa.Array:
        return _fit_batch(months, values, origins.to_numpy(), config, with_history)

    passthrough_cols = [
        name for name in series.columns if name not in ("months", "values")
    ]
    predictions = fit("months", "values", after or F.array_max("months")).alias("rows")
    fitted = series.filter(f"size(months) >= {_MIN_MONTHS}").select(
        *passthrough_cols, predictions
    )
    return fitted.select(*passthrough_cols, F.inline_outer("rows")).selectExpr(
        "*", "trend + yearly AS fitted"
    )


def _fit_batch(
    months: pa.ListArray,
    values: pa.ListArray,
    origins: np.ndarray,
    config: ForecastConfig,
    with_history: bool,
) -> pa.ListArray:
    lengths = months.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    all_months = months.flatten().to_numpy()
    all_values = values.flatten().to_numpy()
    rows_by_timeline = defaultdict(list)
    for row, (start, length, origin) in enumerate(
        zip(starts, lengths, origins, strict=True)
    ):
        rows_by_timeline[all_months[start : start + length].tobytes(), origin].append(
            row
        )

    offsets = np.concatenate([[0], np.cumsum(lengths * with_history + config.horizon)])
    dtypes = {"month_no": np.int32, "is_future": bool} | dict.fromkeys(
        COMPONENTS, float
    )
    columns = {name: np.empty(offsets[-1], dtype) for name, dtype in dtypes.items()}
    for (month_bytes, origin), rows in rows_by_timeline.items():
        observed = np.frombuffer(month_bytes, all_months.dtype)
        timeline = np.concatenate([observed, origin + np.arange(1, config.horizon + 1)])
        results = _fit(
            timeline,
            all_values[starts[rows] + np.arange(len(observed))[:, None]],
            config,
        )
        results |= {
            "month_no": timeline[:, None],
            "is_future": timeline[:, None] > origin,
        }
        output_length = len(timeline) if with_history else config.horizon
        for name, column in columns.items():
            column[offsets[rows] + np.arange(output_length)[:, None]] = results[name][
                -output_length:
            ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns))
    )


def _fit(
    timeline: np.ndarray, values: np.ndarray, config: ForecastConfig
) -> dict[str, np.ndarray]:
    """Fit `values`, shaped (observed months, series), and return components with one row per month of `timeline`."""
    n_obs = len(values)
    design = _linear_design_matrix(timeline, n_obs)
    solver = _ridge_solver(
        design[:n_obs], recurrences=n_obs - len(np.unique(timeline[:n_obs] % 12))
    )
    residual_matrix = np.eye(n_obs) - design[:n_obs] @ solver
    residuals = residual_matrix @ values
    residual_dof = (residual_matrix**2).sum()
    level = np.abs(values).mean(axis=0)

    # A ramp is 0 up to its knot, then rises by 1 per month. Residualise it to remove what the linear model explains.
    knots = timeline[_MONTHS_BETWEEN_CHANGEPOINTS : int(n_obs * _CHANGEPOINT_RANGE)]
    ramps = np.maximum(timeline[:, None] - knots, 0)
    ramp_weights = solver @ ramps[:n_obs]
    residual_ramps = ramps - design @ ramp_weights
    slope_changes = _select_changepoints(
        residual_ramps[:n_obs], knots, residuals, _NOISE_FLOOR * level, residual_dof
    )

    drift = _rms(residual_ramps[n_obs:] @ slope_changes) / (_rms(residuals) + _EPSILON)
    damping_factor = np.where(
        np.arange(len(timeline))[:, None] < n_obs,
        1,
        1 / np.maximum(drift / config.max_drift, 1),
    )
    weights = solver @ values
    trend = design[:, :2] @ weights[:2] + damping_factor * (
        (ramps - design[:, :2] @ ramp_weights[:2]) @ slope_changes
    )
    yearly = design[:, 2:] @ weights[2:] - damping_factor * (
        design[:, 2:] @ ramp_weights[2:] @ slope_changes
    )

    # Use the linear model's margin of error, because a trend with past changepoints may change again.
    if n_obs > _MIN_MONTHS:
        noise = np.maximum(
            _rms(residuals) * np.sqrt(n_obs / residual_dof), _NOISE_FLOOR * level
        )
    else:
        noise = np.maximum(values.std(axis=0, ddof=1), _DEFAULT_NOISE * level)
    std_error_factor = np.sqrt(1 + ((design @ solver) ** 2).sum(axis=1))
    margin = _student_quantile(
        0.5 + config.coverage / 2, max(residual_dof, 1)
    ) * np.outer(std_error_factor, noise)
    undamped = design @ weights + residual_ramps @ slope_changes
    return {
        "trend": trend,
        "yearly": yearly,
        "lower": np.minimum(undamped - margin, trend + yearly),
        "upper": np.maximum(undamped + margin, trend + yearly),
        "slope": weights[1]
        + ((timeline[:, None] >= knots) - ramp_weights[1]) @ slope_changes,
        "bend": (timeline[:, None] == knots) @ slope_changes,
    }


def _linear_design_matrix(timeline: np.ndarray, n_obs: int) -> np.ndarray:
    """Build intercept, slope and month-of-year columns, the last centred on the history. Unseen months get no offset."""
    month_dummies = (timeline[:, None] % 12 == np.unique(timeline[:n_obs] % 12)).astype(
        float
    )
    centred = (month_dummies - month_dummies[:n_obs].mean(axis=0)) * month_dummies.any(
        axis=1, keepdims=True
    )
    return np.column_stack([np.ones(len(timeline)), timeline - timeline[0], centred])


def _ridge_solver(design: np.ndarray, recurrences: int) -> np.ndarray:
    """Return the matrix that maps a series to its ridge regression weights, penalising only the seasonal offsets."""
    penalty = (
        np.sqrt(max(_SEASON_PENALTY * 0.5**recurrences, _EPSILON))
        * np.eye(design.shape[1])[2:]
    )
    return np.linalg.pinv(np.vstack([design, penalty]))[:, : len(design)]


def _select_changepoints(
    ramps: np.ndarray,
    knots: np.ndarray,
    residuals: np.ndarray,
    noise_floor: np.ndarray,
    residual_dof: float,
    selected: Sequence[int] = (),
) -> np.ndarray:
    """Estimate slope changes per knot and series by forward selection, batching series that select the same knot.

    `residual_dof` is the residual degrees of freedom.
    """
    selected, n_obs = list(selected), len(residuals)
    solver = np.linalg.pinv(ramps[:, selected])
    slope_changes = np.zeros((len(knots), residuals.shape[1]))
    slope_changes[selected] = solver @ residuals
    eligible = np.flatnonzero(
        (np.abs(knots[:, None] - knots[selected]) >= _MONTHS_BETWEEN_CHANGEPOINTS).all(
            axis=1
        )
    )
    if not len(eligible):
        return slope_changes

    unexplained = residuals - ramps @ slope_changes
    candidates = ramps[:, eligible] - ramps[:, selected] @ (solver @ ramps[:, eligible])
    gains = (candidates.T @ unexplained) ** 2 / (
        (candidates**2).sum(axis=0)[:, None] + _EPSILON
    )
    variance = _rms(unexplained) ** 2
    variance_floor = (noise_floor + _EPSILON) ** 2
    improvement = (variance + variance_floor) / (
        np.maximum(variance - gains.max(axis=0) / n_obs, 0) + variance_floor
    )
    improves_bic = (residual_dof - len(selected) - 1) * np.log(
        improvement
    ) > _PARAMETERS_PER_CHANGEPOINT * np.log(n_obs)
    best_knots = eligible[gains.argmax(axis=0)]
    for knot in np.unique(best_knots[improves_bic]):
        mask = improves_bic & (best_knots == knot)
        slope_changes[:, mask] = _select_changepoints(
            ramps,
            knots,
            residuals[:, mask],
            noise_floor[mask],
            residual_dof,
            [*selected, knot],
        )
    return slope_changes


def _rms(values: np.ndarray) -> np.ndarray:
    return np.sqrt((values**2).mean(axis=0))


def _student_quantile(probability: float, dof: float) -> float:
    """Approximate Student's t quantile with the first terms of its expansion around the normal quantile."""
    z = NormalDist().inv_cdf(probability)
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
