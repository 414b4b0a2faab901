"""Compare sparse pairwise aggregates and neighbor searches with dense matrix results."""

from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from reelrank.functions import sparse
from reelrank.operators import neighbors, pairs, partners
from reelrank.operators.partners import NeighborSearch, item_pairs
from reelrank.storage.scratch import materialize
from tests.helpers import assert_rows_equal, create_df, measured
from tests.samples import SAMPLE_RATING_ROWS, matrix_to_ratings, generate_skewed_matrix

MATRIX = generate_skewed_matrix(seed=3)
DOT_PRODUCTS = MATRIX.T @ MATRIX
ITEMS = range(MATRIX.shape[1])
QUERY_PAIRS = [
    (0, 0),
    (0, 39),
    (5, 0),
    (5, 21),
    (59, 39),
    (59, 3),
    *((3, item) for item in range(20)),
]

# Per-task work limits at which none, some and all of the items fall back to join-based search.
WORK_LIMITS = [10**6, 240, 1]


def compute_cost_matrix(matrix: np.ndarray, measure: str) -> np.ndarray:
    if measure == "euclidean":
        return np.linalg.norm(matrix[:, :, None] - matrix[:, None, :], axis=0)
    unit_vectors = matrix / np.maximum(np.linalg.norm(matrix, axis=0), 0.1)
    return -np.round(unit_vectors.T @ unit_vectors, 9)


def closest(costs: np.ndarray, item: int, candidates, k: int) -> list[tuple[int, int]]:
    ranked = sorted(
        (costs[item, other], int(other)) for other in candidates if other != item
    )
    return [(rank, other) for rank, (_, other) in enumerate(ranked[:k], 1)]


@pytest.fixture(scope="module")
def ratings(spark):
    return materialize(create_df(spark, matrix_to_ratings(MATRIX)))


@pytest.fixture
def nobody_dominates(monkeypatch):
    monkeypatch.setattr(partners, "SMALL_SEARCH_BLOCKS", 10**9)


@pytest.mark.parametrize("focused", [False, True])
def test_tiling_generates_each_pair_once(ratings, focused):
    actual = pairs.co_rated_pairs(
        ratings, F.col("rating") > 4 if focused else None, tile_side=4
    )
    expected = [
        (user, item, other, row[item], row[other])
        for user, row in enumerate(MATRIX)
        for item, other in combinations(np.flatnonzero(row).tolist(), 2)
        if not focused or max(row[item], row[other]) > 4
    ]
    assert_rows_equal(
        actual.select("user_id", "item_id", "other_id", "rating", "other_rating"),
        expected,
    )


def assert_item_neighbors(search, ratings, matrix):
    costs = compute_cost_matrix(matrix, search.measure)
    dot_products = matrix.T @ matrix
    is_rated = np.sign(matrix)
    expected = [
        (
            item,
            rank,
            other,
            dot_products[item, other],
            int(is_rated[:, item] @ is_rated[:, other]),
        )
        for item in range(len(dot_products))
        for rank, other in closest(
            costs, item, np.flatnonzero(dot_products[item]), search.k
        )
    ]
    columns = ["item_id", "rank", "other_id", "dot_product", "n_common"]
    assert_rows_equal(search.per_item(ratings).select(columns), expected)


def assert_history_neighbors(search, ratings, matrix, query_pairs):
    queries = (
        create_df(ratings.sparkSession, query_pairs, "user_id long, item_id long")
        if query_pairs
        else None
    )
    costs = compute_cost_matrix(matrix, search.measure)
    dot_products = matrix.T @ matrix
    expected = [
        (user, item, rank, other, matrix[user, other], dot_products[item, other])
        for user, item in query_pairs or np.argwhere(matrix).tolist()
        for rank, other in closest(costs, item, np.flatnonzero(matrix[user]), search.k)
    ]
    columns = ["user_id", "item_id", "rank", "other_id", "other_rating", "dot_product"]
    assert_rows_equal(search.per_pair(ratings, queries).select(columns), expected)


@pytest.mark.parametrize("max_work", WORK_LIMITS)
def test_item_neighbors_match_dense_search(ratings, nobody_dominates, max_work):
    assert_item_neighbors(NeighborSearch(3, "cosine", max_work), ratings, MATRIX)


@pytest.mark.parametrize("max_work", WORK_LIMITS[:2])
@pytest.mark.parametrize("asked", [None, QUERY_PAIRS])
def test_history_neighbors_match_dense_search(
    ratings, nobody_dominates, max_work, asked
):
    assert_history_neighbors(
        NeighborSearch(3, max_work=max_work), ratings, MATRIX, asked
    )


@pytest.mark.parametrize("max_work", WORK_LIMITS)
def test_search_without_k_emits_each_co_rated_pair_once(ratings, max_work):
    actual = NeighborSearch(None, max_work=max_work).per_item(ratings)
    expected = [
        (*pair, DOT_PRODUCTS[pair])
        for pair in combinations(ITEMS, 2)
        if DOT_PRODUCTS[pair]
    ]
    assert_rows_equal(actual.select("item_id", "other_id", "dot_product"), expected)


@pytest.mark.parametrize("case", ["items", "ratings", "asked pairs"])
def test_user_skew_handling_limits_work_and_preserves_results(spark, case):
    matrix = generate_skewed_matrix(seed=5, n_items=400, density=0.015)
    matrix[3] = np.random.default_rng(6).choice([0, 2.0, 2.0, 5.0], 400)
    ratings = materialize(create_df(spark, matrix_to_ratings(matrix)))
    with patch.object(
        NeighborSearch, "_run", autospec=True, side_effect=NeighborSearch._run
    ) as run_spy:
        if case == "items":
            assert_item_neighbors(NeighborSearch(3, "cosine", 400), ratings, matrix)
        else:
            query_pairs = QUERY_PAIRS if case == "asked pairs" else None
            search = NeighborSearch(3, max_work=200 if query_pairs else 3_000)
            assert_history_neighbors(search, ratings, matrix, query_pairs)
    for layout in (call.args[2] for call in run_spy.call_args_list):
        assert {"mark_0", "mark_1"} <= set(layout.items.columns)
        assert layout.total_work < 400**2 / 4


@pytest.mark.parametrize("max_work", [10**6, 3_000, 240])
def test_totals_sum_terms_over_each_neighbor_list(spark, monkeypatch, max_work):
    """The limits exercise block-only search, dominant-user handling, and blocks with joins."""
    monkeypatch.setattr(
        partners, "SMALL_SEARCH_BLOCKS", 0 if max_work == 3_000 else 10**9
    )

    def build_sum_terms(columns):
        return {
            "weighted": columns["distance"] * columns["other_rating"],
            "ids": columns["other_id"],
        }

    distances = compute_cost_matrix(MATRIX, "euclidean")
    expected = []
    for user, item in np.argwhere(MATRIX).tolist():
        if neighbor_ids := [
            other
            for _, other in closest(distances, item, np.flatnonzero(MATRIX[user]), 3)
        ]:
            weighted_sum = distances[item, neighbor_ids] @ MATRIX[user, neighbor_ids]
            expected.append(
                (user, item, len(neighbor_ids), weighted_sum, float(sum(neighbor_ids)))
            )
    search = NeighborSearch(3, max_work=max_work, totals=build_sum_terms)
    assert_rows_equal(
        search.per_pair(materialize(create_df(spark, matrix_to_ratings(MATRIX)))),
        expected,
    )


def test_many_queries_for_one_user_search_only_their_history(spark, ratings):
    queries = create_df(
        spark, [(59, item) for item in range(200_000)], "user_id long, item_id long"
    )
    actual = NeighborSearch(3, "euclidean").per_pair(ratings, queries)
    assert_rows_equal(actual.groupBy("other_id").count(), [(39, 199_999)])


@settings(deadline=None, database=None)
@given(
    matrix=arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=9),
        elements=st.sampled_from([0, 1, 2.5]),
    ).filter(np.any),
    measure=st.sampled_from(["euclidean", "cosine"]),
    k=st.integers(1, 4),
    slice_size=st.integers(1, 40),
)
def test_single_block_matches_dense_search(matrix, measure, k, slice_size):
    users, items = np.nonzero(matrix)
    columns = {
        "rating": matrix[users, items],
        "square_sum": (matrix**2).sum(axis=0)[items],
    }
    entries = pa.table(
        {"user_id": users, "item_id": items, "asks": [True] * len(items), **columns}
    )
    entries = entries.append_column("weight", entries["rating"])
    grouped = entries.group_by("user_id").aggregate(
        [(name, "list") for name in ["item_id", *columns]]
    )
    histories = grouped.rename_columns(
        ["user_id", "other_id", "other_rating", "other_square_sum"]
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(sparse, "SLICE_SIZE", slice_size)
        actual = sparse.find_block_neighbors(
            entries, histories, k, measure, per_entry=True
        )
    expected = [
        (user, item, *neighbor)
        for user, item in np.argwhere(matrix).tolist()
        for neighbor in closest(
            compute_cost_matrix(matrix, measure), item, np.flatnonzero(matrix[user]), k
        )
    ]
    assert_rows_equal(
        actual.select(["user_id", "item_id", "rank", "other_id"]), expected
    )


@pytest.mark.parametrize("k", [1, 50])
def test_euclidean_neighbors_include_items_without_common_rater(ratings, k):
    costs = compute_cost_matrix(MATRIX, "euclidean")
    expected = [
        (i, rank, j, costs[i, j])
        for i in ITEMS
        for rank, j in closest(costs, i, ITEMS, k)
    ]
    assert_rows_equal(neighbors.euclidean_neighbors(ratings, k), expected)


def test_only_rated_targets_are_searched(spark):
    targets = create_df(spark, [(40,), (40,), (99,), (None,)], "item_id long")
    nearest = neighbors.euclidean_neighbors(
        create_df(spark, SAMPLE_RATING_ROWS), 2, targets
    )
    assert_rows_equal(nearest, [(40, 1, 50, 2.5**0.5), (40, 2, 20, 16.5**0.5)])


def test_identical_vectors_have_zero_distance_despite_float_rounding(spark):
    item_vector = np.random.default_rng(0).uniform(0.5, 5, (300, 1))
    totals = item_pairs(
        create_df(spark, matrix_to_ratings(np.hstack([item_vector, item_vector])))
    )
    assert totals.select(pairs.squared_distance()).first()[0] == 0


def test_replicated_histories_shuffle_few_bytes_per_rating(spark):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 11, (1_500, 400)) / 2 * (rng.random((1_500, 400)) < 0.15)
    ratings = materialize(create_df(spark, matrix_to_ratings(matrix)))
    n_pairs = int((np.count_nonzero(matrix, axis=1) ** 2).sum())
    with measured(spark) as metrics:
        actual = NeighborSearch(None, max_work=n_pairs // 50).per_item(ratings)
        total = actual.agg(F.sum("dot_product")).first()[0]
    assert total == np.triu(matrix.T @ matrix, 1).sum()
    assert metrics.n_bytes < 3 * n_pairs


def test_popular_items_are_joined_only_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(partners, "SMALL_SEARCH_BLOCKS", 10**9)
    rows = [(user, item, 2.0, 0) for user in range(40) for item in (0, 1, 2 + user)]
    with patch.object(pairs, "meet", side_effect=pairs.meet) as join_spy:
        actual = NeighborSearch(2, max_work=100).per_pair(
            materialize(create_df(spark, rows))
        )
    expected = [
        (user, *entry) for user in range(40) for entry in [(1, 1), (2, 2 + user)]
    ]
    assert_rows_equal(
        actual.filter("item_id = 0").select("user_id", "rank", "other_id"), expected
    )
    assert_rows_equal(
        join_spy.call_args.args[1].select("item_id").distinct(), [(0,), (1,)]
    )
