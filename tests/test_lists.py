"""Compare top-k lists from latent factors and a global ranking with brute-force results."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions import dense
from tests.helpers import create_df

rng = np.random.default_rng(2)

# Multiples of 0.25 avoid rounding error, so ties are exact. A third of the items share one vector.
QUERIES = np.vstack([rng.integers(-8, 9, (70, 3)) / 4, np.zeros((1, 3))])
ITEMS = np.vstack([rng.integers(-8, 9, (200, 3)) / 4, np.full((100, 3), 1.5)])
IS_EXCLUDED = (
    rng.random((len(QUERIES), len(ITEMS)))
    < np.linspace(1, 0, len(QUERIES))[:, None] ** 4
)


def create_factors_df(spark, matrix, id_column):
    return create_df(
        spark, enumerate(matrix.tolist()), f"{id_column} long, factors array<float>"
    )


@pytest.mark.parametrize("tolerance", [0.0, 0.05])
def test_top_k_scoring_stops_early_on_large_tile(monkeypatch, tolerance):
    monkeypatch.setattr(dense, "EXACT_DEPTH", dense.FIRST_DEPTH)
    local_rng = np.random.default_rng(4)
    items, queries = (
        local_rng.normal(0.65, 0.25, (n, 8)).astype(np.float32) for n in (40_000, 50)
    )
    exact_scores = queries.astype(float) @ items.astype(float).T
    is_seen = (
        local_rng.random(exact_scores.shape)
        < np.linspace(0, 1, len(queries))[:, None] ** 8
    )
    exclusions = pa.table(dict(zip(["query_id", "item_id"], np.nonzero(is_seen))))
    item_table = pa.table(
        {"item_id": np.arange(len(items)), "factors": dense.to_list_array(items)}
    )
    query_table = pa.table(
        {"query_id": np.arange(len(queries)), "factors": dense.to_list_array(queries)}
    )
    items_and_exclusions = pa.concat_tables(
        [item_table, exclusions], promote_options="default"
    )
    with patch.object(
        dense.DotProduct, "scores", side_effect=dense.DotProduct.scores
    ) as scores_spy:
        actual = dense.top_k_in_tile(
            query_table, items_and_exclusions, 25, dense.DotProduct, tolerance
        )
    assert (
        sum(len(call.args[0]) * len(call.args[1]) for call in scores_spy.mock_calls)
        < exact_scores.size / 3
    )

    actual = actual.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    top_scores = -np.sort(np.where(is_seen, np.inf, -exact_scores))[:-1, :25]
    score_errors = top_scores.ravel() - actual["score"].to_numpy()
    assert -1e-9 <= score_errors.min() and score_errors.max() <= tolerance + 1e-9
    assert not is_seen[
        actual["query_id"].to_numpy(), actual["item_id"].to_numpy()
    ].any()


def test_k_can_exceed_initial_scan_depth(monkeypatch):
    monkeypatch.setattr(dense, "FIRST_DEPTH", 2)
    factors = dense.to_list_array(np.arange(9.0)[:, None])
    items = pa.table(
        {"item_id": range(9), "factors": factors, "query_id": pa.nulls(9, pa.int64())}
    )
    query = pa.table({"query_id": [0], "factors": [[1.0]]})
    actual = dense.top_k_in_tile(query, items, 4, dense.DotProduct)
    assert actual["item_id"].to_pylist() == [8, 7, 6, 5]
