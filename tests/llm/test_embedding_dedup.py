import math

import numpy as np

from riskloom.llm.embedding_dedup import CellConfig, deduplicate_vectors
from riskloom.operators.reshape import create_small_table
from tests.helpers import collect_sorted
from tests.llm.corpora import find_component_roots

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(n_vectors, width, noise, seed=0):
    """Generate vectors around random centroids, with exact duplicates, binary labels and about a third in one cluster."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_vectors // 4, width))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    cluster_ids = np.where(
        rng.random(n_vectors) < 1 / 3, 0, rng.integers(len(centroids), size=n_vectors)
    )
    vectors = (
        centroids[cluster_ids]
        + rng.normal(size=(n_vectors, width)) * noise / math.sqrt(width)
    ).astype(np.float32)
    vectors[-20:] = vectors[:4].repeat(5, axis=0)
    return vectors, (rng.random(n_vectors) < 0.2).astype(int), cluster_ids != 0


def table(spark, vectors, labels):
    df = create_small_table(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    return df.selectExpr("*", "0 AS cell", "0 AS id", "0 AS kept").repartition(3)


def brute_force(vectors, labels):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = find_component_roots(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, degree, roots[i], roots[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1).tolist())
    ]


def test_unbounded_search_matches_brute_force_across_levels_and_tiles(spark):
    vectors, labels, _ = make_clustered_vectors(600, 8, 0.14)
    config = CellConfig(
        fan_out=6, sample_rows=100, crowded_rows=40, tile_rows=50, reach=math.inf
    )
    assert collect_sorted(
        deduplicate_vectors(table(spark, vectors, labels), cells=config)
    ) == brute_force(vectors, labels)


def test_default_config_has_high_recall_near_threshold(spark):
    vectors, labels, in_small_cluster = make_clustered_vectors(3000, 64, 0.14)
    actual = np.array(
        [
            row[1]
            for row in collect_sorted(
                deduplicate_vectors(table(spark, vectors, labels))
            )
        ]
    )
    expected = np.array([row[1] for row in brute_force(vectors, labels)])
    assert (actual <= expected).all() and expected[in_small_cluster].sum() > 1000
    for mask in (in_small_cluster, ~in_small_cluster):
        assert actual[mask].sum() >= 0.98 * expected[mask].sum()


def test_dense_cluster_with_core_and_border_points_matches_brute_force(spark):
    vectors, labels, _ = make_clustered_vectors(900, 4, 0.1, seed=1)
    config = CellConfig(fan_out=8, tile_rows=40, reach=math.inf)
    assert collect_sorted(
        deduplicate_vectors(table(spark, vectors, labels), cells=config)
    ) == brute_force(vectors, labels)


def test_core_contains_primary_members_within_half_the_threshold_angle():
    angles = math.acos(0.98) * np.array([0, 0.499, -0.499, 0.501, 0])
    vectors = np.column_stack((np.cos(angles), np.sin(angles)))
    is_primary = np.arange(5) < 4
    *_, in_core = CellConfig().place(
        vectors, np.array([[1.0, 0.0]]), math.sqrt(2 - 2 * 0.98), is_primary
    )
    assert in_core.tolist() == [True, True, True, False, False]


def test_invalid_or_incompatible_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unmatched_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    duplicate_rows = [(vec_id, [1.0, 0.0], 1) for vec_id in (30, 30, None)] + [
        (31, [3e38, 1.0], 1),
        (32, [1e-40, 0.0], 1),
    ]
    actual = collect_sorted(
        deduplicate_vectors(
            create_small_table(spark, unmatched_rows + duplicate_rows, SCHEMA)
        )
    )
    assert actual[:-3] == [(row[0], 0, row[0], True) for row in unmatched_rows]
    assert actual[-3:] == [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]


def test_handles_empty_input(spark):
    assert deduplicate_vectors(create_small_table(spark, [], SCHEMA)).count() == 0
