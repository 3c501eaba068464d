"""The NumPy routines that run inside tasks, held against brute force."""

import numpy as np
import pytest

from trackmill.functions.kernels import (
    label_connected_components,
    find_nearest_neighbours,
    find_nearest_neighbours_pruned,
    poisson_weights,
    z_order,
)


def test_bootstrap_weights_are_independent_poisson_draws():
    weights = poisson_weights(
        np.random.default_rng(0).integers(-(2**63), 2**63, 4000), 50
    )
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.02)
    assert np.abs(np.corrcoef(weights.T) - np.eye(50)).max() < 0.08


@pytest.mark.parametrize("n", [1, 4, 100])
def test_nearest_points_include_copies_but_never_the_point_itself(n):
    rng = np.random.default_rng(n)
    points = (1e6 + rng.normal(size=(n, 3)))[rng.integers(n, size=n)]
    chosen, distances = find_nearest_neighbours(points, points, 5, same=True)
    everything = np.sort(np.linalg.norm(points[:, None] - points, axis=2))
    np.testing.assert_allclose(distances, everything[:, 1:6])
    assert all(
        own not in others and len(set(others)) == len(others)
        for own, others in enumerate(chosen)
    )


def test_skipping_far_boxes_loses_no_neighbour():
    points = np.random.default_rng(1).normal(size=(5000, 4))
    asking = np.arange(0, 5000, 3)
    for found, expected in zip(
        find_nearest_neighbours_pruned(points, asking, 5),
        find_nearest_neighbours(points, points, 5, same=True),
    ):
        np.testing.assert_array_equal(found, expected[asking])


def test_the_z_order_visits_one_quadrant_after_another():
    cells = np.array([(x, y) for y in range(4) for x in range(4)], dtype=float)
    places = z_order(cells, np.eye(2), np.array([[0.5, 1.5, 2.5]] * 2))
    assert places.reshape(4, 4).tolist() == [
        [0, 1, 4, 5],
        [2, 3, 6, 7],
        [8, 9, 12, 13],
        [10, 11, 14, 15],
    ]


@pytest.mark.parametrize("n_links", [0, 20, 45, 200])
def test_least_connected_agrees_with_the_transitive_closure(n_links):
    starts, ends = np.random.default_rng(n_links).integers(60, size=(2, n_links))
    linked = np.eye(60, dtype=bool)
    linked[starts, ends] = linked[ends, starts] = True
    np.testing.assert_array_equal(
        label_connected_components(starts, ends, 60),
        np.linalg.matrix_power(linked, 60).argmax(axis=1),
    )
