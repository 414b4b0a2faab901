"""Tests for tiled neighbor search: correctness against dense matrices, and shuffle size."""

from dataclasses import replace
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from reelrank.operators import item_grid, neighbors, partners
from reelrank.operators.item_grid import ItemGrid
from reelrank.storage.scratch import materialize
from tests.helpers import assert_rows_equal, create_df, measured, to_sorted_rows
from tests.samples import matrix_to_ratings, generate_skewed_matrix

MATRIX = generate_skewed_matrix(seed=3)
PAIR_TOTAL_COLUMNS = [
    "item_id",
    "other_id",
    "n_common",
    "dot_product",
    "square_sum",
    "other_square_sum",
]
QUERY_PAIRS = [
    (0, 0),
    (0, 39),
    (5, 21),
    (59, 39),
    (59, 3),
    (3, 40),
    (60, 1),
    (3, 7),
    (3, 8),
]

_random = np.random.default_rng(0)
LONG_HISTORY_MATRIX = (
    _random.integers(1, 11, (300, 400)) / 2 * (_random.random((300, 400)) < 0.3)
)
LONG_HISTORY_PAIR_COUNT = int(
    (np.count_nonzero(LONG_HISTORY_MATRIX, axis=1) ** 2).sum()
)


@pytest.fixture(scope="module")
def ratings(spark):
    return materialize(create_df(spark, matrix_to_ratings(MATRIX)))


@pytest.fixture(scope="module")
def long_histories(spark):
    return materialize(create_df(spark, matrix_to_ratings(LONG_HISTORY_MATRIX)))


@pytest.fixture
def many_tasks(monkeypatch):
    for module in (item_grid, partners):
        monkeypatch.setattr(
            module, "task_count", lambda _, work, *__: work // 100_000 + 1
        )


@pytest.mark.parametrize("n_groups", [1, 5])
def test_grid_emits_each_co_rated_pair_once(ratings, n_groups):
    dot_products = MATRIX.T @ MATRIX
    common_counts = np.sign(MATRIX).T @ np.sign(MATRIX)
    expected = [
        (
            i,
            j,
            int(common_counts[i, j]),
            dot_products[i, j],
            dot_products[i, i],
            dot_products[j, j],
        )
        for i, j in combinations(range(len(dot_products)), 2)
        if common_counts[i, j]
    ]
    grid = replace(ItemGrid.of(ratings), n_groups=n_groups, n_shares=3)
    assert_rows_equal(grid.pairs().select(PAIR_TOTAL_COLUMNS), expected)


@pytest.mark.parametrize("rows", [[], [(1, 1, 3.0, 0), (2, 2, 4.0, 0)]])
def test_items_without_common_rater_have_no_neighbors(spark, rows):
    grid = ItemGrid.of(create_df(spark, rows))
    assert grid.pairs().collect() == grid.closest(2, "cosine").collect() == []


def test_item_pairs_limit_shuffle_size_for_long_histories(
    spark, long_histories, many_tasks
):
    with measured(spark) as metrics:
        total = (
            partners.item_pairs(long_histories).groupBy().sum("dot_product").first()[0]
        )
    assert total == np.triu(LONG_HISTORY_MATRIX.T @ LONG_HISTORY_MATRIX, 1).sum()
    assert metrics.n_bytes < LONG_HISTORY_PAIR_COUNT / 3


@pytest.mark.parametrize(("n_groups", "k"), [(1, 50), (3, 2)])
@pytest.mark.parametrize("asked", [None, QUERY_PAIRS])
def test_finds_nearest_neighbors_in_short_and_long_histories(
    spark, ratings, n_groups, k, asked
):
    matrix = np.pad(MATRIX, (0, 1))
    dot_products, expected = matrix.T @ matrix, []
    for user, item in asked or np.argwhere(matrix).tolist():
        candidates = [j for j in np.flatnonzero(matrix[user]).tolist() if j != item]
        nearest = sorted(
            (dot_products[j, j] - 2 * dot_products[item, j], j) for j in candidates
        )[:k]
        for rank, (_, j) in enumerate(nearest, 1):
            expected.append(
                (user, item, rank, j, matrix[user, j], dot_products[item, j])
            )
    queries = create_df(spark, asked, "user_id long, item_id long") if asked else None
    grid = replace(ItemGrid.of(ratings, queries), n_groups=n_groups, n_shares=3)
    columns = ["user_id", "item_id", "rank", "other_id", "other_rating", "dot_product"]
    assert_rows_equal(grid.lists_in_histories(k).select(columns), expected)


def test_history_neighbors_do_not_replicate_full_histories(long_histories):
    block_result = partners.NeighborSearch(1).per_pair(long_histories)
    expected = to_sorted_rows(
        block_result.select("user_id", "item_id", "other_id", "other_rating")
    )
    with patch.object(partners.NeighborSearch, "per_pair", side_effect=AssertionError):
        actual = neighbors.neighbors_in_history(long_histories, 1)
    assert_rows_equal(actual.drop("rank", "distance"), expected)


@pytest.fixture(scope="module")
def even_ratings(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 11, (200, 40)) / 2 * (rng.random((200, 40)) < 0.1)
    return materialize(create_df(spark, matrix_to_ratings(matrix)))


def assert_same_without_blocks(job):
    with patch.object(item_grid, "MAX_RATINGS_PER_SHARE", 1):
        block_result = job()
    with patch.object(partners.NeighborSearch, "per_pair", side_effect=AssertionError):
        grid_result = job()
    assert grid_result.dtypes == block_result.dtypes
    assert_rows_equal(grid_result, to_sorted_rows(block_result))
    return grid_result


@pytest.mark.parametrize("measure", ["cosine", "euclidean"])
def test_tiled_and_block_search_return_same_neighbors(ratings, measure):
    grid = replace(ItemGrid.of(ratings), n_groups=4, n_shares=2)
    expected = (
        partners.NeighborSearch(3, measure)
        .per_item(ratings)
        .select(*PAIR_TOTAL_COLUMNS, "rank")
    )
    assert_rows_equal(
        grid.closest(3, measure).select(*PAIR_TOTAL_COLUMNS, "rank"),
        to_sorted_rows(expected),
    )


def test_grid_is_skewed_only_when_a_few_users_dominate(spark, long_histories):
    dominant_user_ratings = create_df(
        spark, [(-1, item, 3.0, 0) for item in range(3_000)]
    )
    assert not ItemGrid.of(long_histories).is_lopsided
    assert ItemGrid.of(long_histories.union(dominant_user_ratings)).is_lopsided


def test_cosine_neighbors_limit_shuffle_size_for_long_histories(
    spark, long_histories, many_tasks
):
    unit_vectors = LONG_HISTORY_MATRIX / np.linalg.norm(LONG_HISTORY_MATRIX, axis=0)
    nearest = (unit_vectors.T @ unit_vectors - np.eye(400)).argmax(axis=1).tolist()
    with measured(spark) as metrics:
        actual = neighbors.cosine_neighbors(long_histories, 1)
        assert_rows_equal(actual.select("item_id", "neighbor_id"), enumerate(nearest))
    assert metrics.n_bytes < LONG_HISTORY_PAIR_COUNT / 3


def test_euclidean_neighbors_limit_shuffle_size_for_long_histories(
    spark, long_histories, many_tasks
):
    costs = (LONG_HISTORY_MATRIX**2).sum(
        axis=0
    ) - 2 * LONG_HISTORY_MATRIX.T @ LONG_HISTORY_MATRIX
    np.fill_diagonal(costs, np.inf)
    nearest = costs.argmin(axis=1).tolist()
    with measured(spark) as metrics:
        actual = neighbors.euclidean_neighbors(long_histories, 1)
        assert_rows_equal(actual.select("item_id", "neighbor_id"), enumerate(nearest))
    assert metrics.n_bytes < LONG_HISTORY_PAIR_COUNT / 3


def test_distant_candidates_are_pruned_before_shuffle(spark):
    rng = np.random.default_rng(2)
    is_rated = rng.random((200, 600)) < np.geomspace(0.01, 0.3, 600)
    matrix = rng.integers(1, 11, (200, 600)) / 2 * is_rated
    dot_products, expected = matrix.T @ matrix, []
    for user, item in np.argwhere(matrix).tolist():
        candidates = [j for j in np.flatnonzero(matrix[user]).tolist() if j != item]
        nearest = sorted(
            (dot_products[j, j] - 2 * dot_products[item, j], j) for j in candidates
        )[:5]
        expected += [(user, item, rank, j) for rank, (_, j) in enumerate(nearest, 1)]
    grid = ItemGrid.of(materialize(create_df(spark, matrix_to_ratings(matrix))))
    actual = replace(grid, n_groups=8, n_shares=1).lists_in_histories(5)
    with measured(spark) as metrics:
        assert_rows_equal(
            actual.select("user_id", "item_id", "rank", "other_id"), expected
        )
    assert metrics.n_bytes < 18 * len(expected)
