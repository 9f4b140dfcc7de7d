"""Tests for near-duplicate embedding detection against brute-force cosine similarity. All vectors are synthetic."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import brute_force_components
from tillhouse.llm import crowds, jobs, projections
from tillhouse.llm.embedding_dedup import near_duplicate_vectors
from tillhouse.llm.projections import ProjectionConfig

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95).tolist()
    component_ids = brute_force_components(
        len(unit_vectors), lambda a, b: adjacency[a][b]
    )
    return [
        (i, sum(adjacency[i]) - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


def found_in(spark, vectors: np.ndarray, settings: ProjectionConfig) -> list[tuple]:
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).coalesce(2)
    return sorted(map(tuple, near_duplicate_vectors(df, settings).collect()))


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "settings",
    [ProjectionConfig(), ProjectionConfig(window=32, block=100, passes_at_once=8)],
)
def test_matches_pairs_just_above_threshold_but_not_just_below(spark, settings):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(2400, 32))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:200], 0.9501, rng),
            make_vectors_at_cosine(base[200:400], 0.9499, rng),
        ]
    )
    assert found_in(spark, vectors, settings) == brute_force_dedup(vectors)


def test_adds_passes_to_find_pairs_in_dense_cluster(spark):
    rng = np.random.default_rng(4)
    cluster = make_vectors_at_cosine(np.tile(rng.normal(size=64), (1800, 1)), 0.95, rng)
    vectors = np.vstack([cluster, make_vectors_at_cosine(cluster[:200], 0.951, rng)])
    settings = ProjectionConfig(window=16, crowd=8, block=200, passes_at_once=32)
    fixed_pass_settings = replace(settings, passes=settings.passes_for(len(vectors)))
    assert (
        found_in(spark, vectors, settings)
        == brute_force_dedup(vectors)
        != found_in(spark, vectors, fixed_pass_settings)
    )


def test_finds_all_pairs_in_clusters_larger_than_window(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(crowds, "_TILE_ROWS", 50)
    rng = np.random.default_rng(1)
    tight_centre, loose_centre = rng.normal(size=(2, 32))
    cluster = tight_centre + rng.normal(size=(400, 32)) * rng.uniform(
        0.02, 0.25, (400, 1)
    )
    vectors = np.vstack(
        [
            cluster,
            cluster[:20],
            loose_centre + 0.15 * rng.normal(size=(150, 32)),
            rng.normal(size=(400, 32)),
        ]
    )
    settings = ProjectionConfig(
        window=48, crowd=4, passes=40, block=100, passes_at_once=20
    )
    assert found_in(spark, vectors, settings) == brute_force_dedup(vectors)


def test_cluster_with_identical_signatures_is_split_across_ranges_and_stays_connected(
    spark,
):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [rng.normal(size=32) * rng.uniform(1, 2, (600, 1)), rng.normal(size=(600, 32))]
    )
    settings = ProjectionConfig(window=32, block=100, passes_at_once=8)
    nodes_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).toDF(
        "node", "vector"
    )
    range_bounds = projections._estimate_range_bounds(
        nodes_df, len(vectors), range(4), settings
    )
    keyed_df = projections._assign_range_keys(nodes_df, range_bounds, settings.seed)
    assert (
        max(size for _, size in keyed_df.groupBy("range").count().collect())
        < 2 * settings.block
    )
    assert found_in(spark, vectors, settings) == brute_force_dedup(vectors)


def test_finds_all_pairs_at_boundary_of_large_cluster(spark):
    rng = np.random.default_rng(2)
    centre = np.tile(rng.normal(size=32), (2000, 1))
    vectors = np.vstack(
        [
            make_vectors_at_cosine(centre, 0.99, rng),
            make_vectors_at_cosine(centre[:10], 0.945, rng),
        ]
    )
    assert found_in(spark, vectors, ProjectionConfig()) == brute_force_dedup(vectors)


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid),
        (10, [1.0, 0.0]),
        (10, [1.0, -0.0]),
        (11, [1e300, 1e298]),
        (None, [1e-300, 0.0]),
    ]
    rows += [(12, [1.0, 0.0, 0.0]), (13, [-1.0, 0.0]), (None, [0.0, 1.0])]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS kept"
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 12, 13, None)
    ]
    expected += [
        (10, 3, 10, True),
        (10, 3, 10, True),
        (11, 3, 10, False),
        (None, 3, 10, False),
    ]
    assert Counter(map(tuple, near_duplicate_vectors(df).collect())) == Counter(
        expected
    )
    assert near_duplicate_vectors(df.filter("false")).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    vectors = [
        row.embedding
        for row in sorted(jobs.read_table(spark, sample_dir, "embeddings").collect())
    ]
    actual = jobs.find_similar_embeddings(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force_dedup(np.array(vectors))


@pytest.mark.parametrize(
    ("new_pairs", "passes"),
    [
        ({}, 10),
        ({0: 9, 4: 1}, 10),
        ({0: 1000, 5: 50}, 16),
        ({0: 9, 5: 8}, 20),
        ({9: 1}, 20),
    ],
)
def test_new_pairs_in_late_passes_increase_pass_count(new_pairs, passes):
    assert ProjectionConfig().passes_after(10, new_pairs) == passes


def test_pass_count_grows_with_table_size():
    assert (
        1
        == ProjectionConfig().passes_for(200)
        < ProjectionConfig().passes_for(10**5)
        < ProjectionConfig().passes_for(10**10)
        < 200
    )
    with pytest.raises(ValueError, match="threshold"):
        ProjectionConfig(threshold=1.5)
