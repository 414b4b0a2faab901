"""Tests for means, residuals and neighbour corrections against hand-computed values."""

import pytest
from reelrank.operators.bias import BiasModel
from reelrank.operators.partners import NeighborSearch
from tests.helpers import assert_rows_equal, create_df
from tests.samples import SAMPLE_RATING_ROWS

# User id, item id, and the unclamped debiased rating under "distance" and "swapped" weighting.
EXPECTED_CORRECTIONS = [
    (1, 10, 2.848079, -0.475865),
    (1, 20, 3.088061, 2.778508),
    (1, 30, 4.075644, 3.370446),
    (1, 40, 2.342624, 0.091581),
    (2, 10, 3.206940, -1.195263),
    (2, 20, 3.887355, 1.922043),
    (2, 30, 1.800526, 0.592257),
    (3, 10, 2.959030, -0.636456),
    (3, 20, 2.509564, 1.842811),
    (3, 30, 3.553018, 2.444817),
    (4, 10, 1.375, 1.375),
    (5, 50, 4.5, 4.5),
]


def test_remove_and_restore_bias_round_trip(spark):
    train = create_df(spark, SAMPLE_RATING_ROWS[:6])
    model = BiasModel.fit(train)
    residuals = model.remove_bias(train).drop("rating", "baseline")
    ordered_residuals = [row.residual for row in residuals.orderBy("ts").collect()]
    assert ordered_residuals == [-0.5, -0.5, 0, -0.5, 0, 1.5]
    restored = model.restore_bias(residuals).select(
        "user_id", "item_id", "prediction", "ts"
    )
    assert_rows_equal(restored, SAMPLE_RATING_ROWS[:6])
