"""Tests for point-in-time means over strictly earlier ratings: correctness and shuffle size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import ordering
from reelrank.operators.bias import with_past_baseline
from reelrank.storage.scratch import materialize
from tests.helpers import assert_rows_equal, create_df, measured, session_settings


@pytest.mark.parametrize("rows_per_window", [10**6, 50])
def test_means_use_only_earlier_timestamps_for_rare_and_hot_keys(
    spark, monkeypatch, rows_per_window
):
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", rows_per_window)
    rng = np.random.default_rng(0)
    users, items = rng.zipf(1.3, (2, 1_500)) % 400
    rating_values = rng.uniform(0.5, 5, 1_500)
    timestamps = rng.integers(-40, 40, 1_500) * rng.choice([1, 9_000, 700_000], 1_500)
    timestamps[:2] = -(2**63), 2**63 - 1
    rows = list(
        zip(*(column.tolist() for column in (users, items, rating_values, timestamps)))
    )
    expected = []
    for user, item, rating, ts in rows:
        prior_ratings = [
            rating_values[(timestamps < ts) & mask]
            for mask in (users == user, items == item, True)
        ]
        means = [
            float(values.mean()) if len(values) else None for values in prior_ratings
        ]
        stats = len(prior_ratings[0]), means[0], len(prior_ratings[1]), *means[1:]
        expected.append((user, item, rating, ts, *stats))
    assert_rows_equal(
        with_past_baseline(materialize(create_df(spark, rows))).drop("baseline"),
        expected,
    )


def test_ratings_are_shuffled_once_per_mean(spark):
    cardinalities = {"user_id": 10_000, "item_id": 2_000, "ts": 10**7}
    columns = [
        F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)).alias(key)
        for key, n in cardinalities.items()
    ]
    ratings = materialize(
        spark.range(100_000).select(*columns, F.lit(3.0).alias("rating"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with measured(spark) as single_shuffle_metrics:
            materialize(ratings.repartition("user_id"))
        with measured(spark) as metrics:
            materialize(with_past_baseline(ratings))
    assert metrics.n_bytes < 6 * single_shuffle_metrics.n_bytes
