"""Small synthetic rating datasets and brute-force reference implementations."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

# Twelve ratings with a timestamp tie at the first split point, nine- and ten-digit timestamps,
# users with a single rating, and a movie (40) with no co-raters with its nearest neighbour (50).
SAMPLE_RATING_ROWS = [
    (1, 10, 5.0, 900_000_000),
    (1, 20, 3.0, 910_000_000),
    (2, 10, 4.0, 920_000_000),
    (2, 30, 1.0, 930_000_000),
    (3, 20, 2.0, 940_000_000),
    (3, 30, 3.0, 950_000_000),
    (1, 30, 4.0, 999_999_999),
    (2, 20, 2.5, 999_999_999),
    (3, 10, 4.5, 1_000_000_000),
    (4, 10, 5.0, 1_100_000_000),
    (1, 40, 0.5, 1_200_000_000),
    (5, 50, 1.5, 1_210_000_000),
]


def generate_skewed_matrix(
    seed: int, n_items: int = 40, density: float = 0.06
) -> np.ndarray:
    """Generate a sparse rating matrix with many ties, a hot item and user, and duplicate items."""
    rng = np.random.default_rng(seed)
    ratings = rng.choice([1.0, 3.0, 4.5], (60, n_items))
    is_rated = rng.random(ratings.shape) < density
    is_rated[0, :-3] = is_rated[:-1, 0] = True
    is_rated[-1], is_rated[:, -1] = False, False
    is_rated[-1, -1] = is_rated[1, -2] = is_rated[2, -3] = True
    matrix = ratings * is_rated
    matrix[:, 7] = matrix[:, 3]
    return matrix


def matrix_to_ratings(matrix: np.ndarray) -> list[tuple]:
    """Convert the non-zero entries of a user-item matrix to rating rows."""
    return [
        (user, item, matrix[user, item], 1)
        for user, item in np.argwhere(matrix).tolist()
    ]


def generate_low_rank_ratings(
    seed: int, n_users: int = 200, n_items: int = 60
) -> list[tuple]:
    """Generate noisy rank-3 ratings with random timestamps and ids whose low 32 bits collide."""
    rng = np.random.default_rng(seed)
    user_factors = rng.normal(0, 0.7, (n_users, 2))
    item_factors = rng.normal(0, 0.7, (n_items, 2))
    ratings = np.clip(
        3 + user_factors @ item_factors.T + rng.normal(0, 0.1, (n_users, n_items)),
        0.5,
        5,
    )
    is_rated = rng.random(ratings.shape) < 0.4
    is_rated[:, 0] = True
    return [
        (user << 32, -item << 32, ratings[user, item], int(rng.integers(10**9)))
        for user, item in np.argwhere(is_rated).tolist()
    ]


def collect_vectors_by_id(factors: DataFrame, key: str) -> dict[int, np.ndarray]:
    """Collect factor vectors into a dictionary indexed by the ``key`` column."""
    return {
        entity_id: np.array(vector)
        for entity_id, vector in factors.select(key, "factors").collect()
    }


def solve_ridge_factors(
    ratings: list[tuple], item_factors: dict[int, np.ndarray], regularization: float
) -> dict[int, np.ndarray]:
    """Solve for each user's factors by ridge regression, holding the item factors fixed."""
    histories = {}
    for user, item, rating, *_ in ratings:
        if item in item_factors:
            histories.setdefault(user, []).append((item_factors[item], rating))
    user_factors = {}
    for user, history in histories.items():
        vectors, targets = map(np.array, zip(*history))
        penalty = regularization * len(targets) * np.eye(vectors.shape[1])
        user_factors[user] = np.linalg.solve(
            vectors.T @ vectors + penalty, vectors.T @ targets
        )
    return user_factors


def assert_vectors_close(actual: dict, expected: dict, tolerance: float = 1e-4) -> None:
    """Assert that two dictionaries have the same ids and their vectors match within tolerance."""
    assert actual.keys() == expected.keys()
    assert all(np.abs(actual[key] - expected[key]).max() <= tolerance for key in actual)


def compute_expected_recommendations(
    user_factors: dict,
    item_factors: dict,
    candidate_ids: Iterable[int],
    ratings: list[tuple],
    top_k: int = 25,
) -> list[tuple]:
    """Return each user's ``top_k`` unrated candidate items as (user, rank, item, score) rows."""
    item_ids = sorted(candidate_ids)
    rated_pairs = {row[:2] for row in ratings}
    item_vectors = np.array([item_factors[item] for item in item_ids])
    recommendations = []
    for user, user_vector in user_factors.items():
        scores = (item_vectors * user_vector).sum(axis=1)
        unrated_indices = (
            i
            for i in np.argsort(-scores, kind="stable")
            if (user, item_ids[i]) not in rated_pairs
        )
        for rank, i in zip(range(1, top_k + 1), unrated_indices):
            recommendations.append((user, rank, item_ids[i], scores[i]))
    return recommendations
