"""Compare clustering results with an in-memory k-means reference implementation on the same customers."""

from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.compare import assert_same_rows, query, recorded_plans, collect_rows
from tests.tables import calendar, write_tables
from tillhouse.operators import clustering
from tillhouse.plans import segments
from tillhouse.plans.segments_sql import CUSTOMER_ACTIVITY
from tillhouse.sources.store import Store


def expected_features(
    data_dir: str, fact_source: str = "fact_sales"
) -> tuple[list[str], np.ndarray]:
    rows = sorted(query(data_dir, CUSTOMER_ACTIVITY.replace("fact_sales", fact_source)))
    return [row[0] for row in rows], np.array([row[2:] for row in rows], float)


def standardise(values: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    reference = values if reference is None else reference
    return (values - reference.mean(axis=0)) / reference.std(axis=0)


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centres, axis=2)


def means(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    return np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )


def cost(points: np.ndarray, clusters: np.ndarray) -> float:
    return sum(
        points[clusters == cluster].var(axis=0).sum() * size
        for cluster, size in Counter(clusters).items()
    )


def run_lloyd(points: np.ndarray, centres: np.ndarray, iterations: int) -> np.ndarray:
    centres = np.array(centres, float)
    for _ in range(iterations):
        clusters = distances(points, centres).argmin(axis=1)
        centres[np.unique(clusters)] = means(points, clusters)
    return centres


def best_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(7), []
    for _ in range(10):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            weights = distances(points, centres).min(axis=1) ** 2
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
        costs.append(
            cost(
                points, distances(points, run_lloyd(points, centres, 60)).argmin(axis=1)
            )
        )
    return min(costs)


def write_spending_tables(data_dir, amounts: list[str]) -> str:
    """Write tables for customers who have one order each and differ only in the amount spent."""
    facts = [
        {"sale_key": n, "customer_key": n, "total_amount": Decimal(amount)}
        for n, amount in enumerate(amounts)
    ]
    customers = [
        {"customer_key": n, "customer_id": f"C{n}"} for n in range(len(amounts))
    ]
    return write_tables(
        data_dir, fact_sales=facts, dim_customer=customers, dim_date=calendar()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_are_near_optimal_labelled_by_spend_and_persisted(
    spark, request, folder, store_dir
):
    data_dir = request.getfixturevalue(folder)
    ids, features = expected_features(data_dir)
    rows = sorted(
        segments.segment_customers(spark, data_dir, store_dir=store_dir).collect()
    )
    points = standardise(features)
    clusters = np.array([row.segment for row in rows])
    assert [row.customer_id for row in rows] == ids
    assert np.array([row[1:4] for row in rows], float) == pytest.approx(features)
    assert cost(points, clusters) <= 1.01 * best_cost(points, 4)
    assert (
        np.mean(distances(points, means(points, clusters)).argmin(axis=1) == clusters)
        >= 0.995
    )
    assert all(row.segment_label == segments.LABELS[row.segment] for row in rows)
    assert (np.diff(means(features, clusters)[:, 2]) < 0).all()

    sizes = np.bincount(clusters).tolist()
    profile = [
        (segments.LABELS[n], *mean, sizes[n])
        for n, mean in enumerate(means(features, clusters).tolist())
    ]
    assert_same_rows(
        collect_rows(segments.segment_profile(spark, "unused", store_dir=store_dir)),
        profile,
        ordered=True,
    )
    assert dict(collect_rows(segments.segment_sizes(spark, data_dir))) == dict(
        zip(segments.LABELS, sizes, strict=True)
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (["5", "5"], [0, 0]),
        (["5", "9", "5", "1"], [1, 0, 1, 2]),
        (["9999999999", "0.01", "0.02", "0.20", "0.21", "0.50"], [0, 3, 3, 2, 2, 1]),
    ],
)
def test_segment_count_drops_only_with_too_few_distinct_customers(
    spark, tmp_path, amounts, expected
):
    segments_df = segments.segment_customers(
        spark, write_spending_tables(tmp_path, amounts)
    )
    assert [row.segment for row in sorted(segments_df.collect())] == expected


def test_sweep_cost_is_near_optimal_for_every_k(spark, sample_dir):
    points = standardise(expected_features(sample_dir)[1])
    rows = segments.segment_count_sweep(spark, sample_dir).orderBy("k").collect()
    assert [row.k for row in rows] == list(range(2, 9))
    assert (np.diff([row.cost for row in rows]) < 0).all()
    for row in rows:
        assert (row.num_customers, row.total_cost) == (
            len(points),
            pytest.approx(3 * len(points)),
        )
        assert row.cost == pytest.approx(best_cost(points, row.k), rel=0.04)
        assert row.explained == pytest.approx(1 - row.cost / row.total_cost)
        assert row.smallest_segment >= 1


def test_sweep_caps_k_at_distinct_customer_count(spark, tmp_path):
    rows = segments.segment_count_sweep(
        spark, write_spending_tables(tmp_path, ["1", "1", "2", "9"])
    ).collect()
    assert [(row.k, row.smallest_segment) for row in rows] == [(2, 1), (3, 1)]
    assert (rows[-1].total_cost, rows[-1].explained) == pytest.approx((4, 1))


def test_fit_uses_coarser_grid_when_max_cells_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_CELLS", 30)
    points = standardise(
        np.random.default_rng(3).normal(size=(600, 2)) + [[0, 0], [6, 0], [0, 6]] * 200
    )
    (model,) = clustering.fit(
        spark.createDataFrame(points.tolist(), "x double, y double"), ["x", "y"], [3]
    )
    assert model.cost <= 1.01 * best_cost(points, 3)


def test_fit_selects_initialisation_by_full_data_cost_not_grid_cost(
    spark, monkeypatch, caplog
):
    corners_df = spark.createDataFrame(
        [(x, y) for x in (-2.0, 2.0) for y in (-1.0, 1.0)], "x double, y double"
    )
    y_centres = np.array([[0, -1.0], [0, 1.0]])
    x_centres = np.array([[-1.0, 0], [1.0, 0]])
    misranked = [
        clustering.Clustering(y_centres, np.ones(2), 1.0),
        clustering.Clustering(x_centres, np.ones(2), 9.0),
    ]
    monkeypatch.setattr(clustering, "_seed_starts", lambda *_: misranked)
    (model,) = clustering.fit(corners_df, ["x", "y"], [2])
    assert (model.centres.tolist(), model.cost, caplog.text) == (
        [[-2, 0], [2, 0]],
        4,
        "",
    )
    clustering.fit(corners_df, ["x", "y"], [2], iterations=1)
    assert "still moving after 1 iterations" in caplog.text


def test_refresh_runs_lloyd_from_given_centres_then_resumes_from_stored_centres(
    spark, sample_dir, store_dir
):
    ids, features = expected_features(sample_dir)
    points = standardise(features)
    centres = np.array([*segments.DEFAULT_CENTRES, (-50, -50, -50)])
    for options in ({"centres": centres.tolist(), "iterations": 2}, {"iterations": 20}):
        result_df = segments.refresh_segments_from_centres(
            spark, sample_dir, store_dir=store_dir, **options
        )
        centres = run_lloyd(points, centres, options["iterations"])
        dists = distances(points, centres)
        assert_same_rows(
            collect_rows(result_df),
            list(zip(ids, dists.argmin(axis=1), dists.min(axis=1), strict=True)),
        )


def test_migration_scores_current_customers_with_saved_historical_model(
    spark, sample_dir, store_dir
):
    past_ids, past_features = expected_features(
        sample_dir, "(FROM fact_sales WHERE date_key < 20240101)"
    )
    ids, features = expected_features(sample_dir)
    rows = sorted(
        segments.segment_migration(spark, sample_dir, store_dir=store_dir).collect()
    )
    assert [row.customer_id for row in rows] == ids
    assert [row.customer_id for row in rows if row.label_before] == past_ids

    before = np.array(
        [segments.LABELS.index(row.label_before) for row in rows if row.label_before]
    )
    after = np.array([segments.LABELS.index(row.label_after) for row in rows])
    assert cost(standardise(past_features), before) <= 1.01 * best_cost(
        standardise(past_features), 4
    )
    nearest = distances(
        standardise(features, past_features), means(standardise(past_features), before)
    ).argmin(axis=1)
    assert np.mean(nearest == after) >= 0.995
    transition_counts = Counter(row[1:] for row in rows)
    assert {
        row[:2]: row[2]
        for row in Store(spark, store_dir).read("segment_moves").collect()
    } == transition_counts


def test_migration_requires_four_distinct_historical_customers(spark, tmp_path):
    assert segments.segment_migration(
        spark, write_spending_tables(tmp_path, ["1", "2", "3", "3"])
    ).isEmpty()


def test_orphan_fact_does_not_extend_snapshot_range(spark, tmp_path):
    facts = [
        {"sale_key": 1, "date_key": 20230331},
        {"sale_key": 2, "date_key": 20240101, "customer_key": 99},
    ]
    data_dir = write_tables(
        tmp_path, fact_sales=facts, dim_customer=[{}], dim_date=calendar()
    )
    assert collect_rows(segments.rfm_quarterly_snapshots(spark, data_dir)) == [
        ("C1", date(2023, 3, 31), 1, 1, 10)
    ]


def test_kmeans_iteration_aggregates_without_exploding_points_per_initialisation(
    spark, monkeypatch
):
    points = np.random.default_rng(0).integers(-3, 4, (500, 2)).astype(float)
    points_df = spark.createDataFrame(points.tolist(), "x double, y double")
    initial_centres = [
        np.array([[-1.0, 0], [1, 0]]),
        np.array([[0, -1.0], [0, 1], [99, 99]]),
    ]
    with recorded_plans(points_df, monkeypatch) as plans:
        models = clustering.run_kmeans(
            points_df, ["x", "y"], initial_centres, iterations=1
        )
    assert len(plans) == 1 and "Generate" not in plans[0]
    for centres, model in zip(initial_centres, models, strict=True):
        nearest = distances(points, centres).argmin(axis=1)
        means = np.array(
            [
                points[nearest == n].mean(axis=0) if n in nearest else c
                for n, c in enumerate(centres)
            ]
        )
        assert (
            model.sizes.tolist()
            == np.bincount(nearest, minlength=len(centres)).tolist()
        )
        assert model.centres == pytest.approx(means)
        assert model.cost == pytest.approx(((points - means[nearest]) ** 2).sum())
