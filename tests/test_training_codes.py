"""Tests for encoding 64-bit IDs as 32-bit Spark ALS codes, including shuffle and storage cost."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import als
from reelrank.operators.als import AlsSettings, FactorModel, TrainingSet
from reelrank.storage.scratch import materialize
from tests.helpers import (
    assert_rows_equal,
    create_df,
    measured,
    to_sorted_rows,
    session_settings,
)
from tests.samples import assert_vectors_close, collect_vectors_by_id

FAST_ALS_SETTINGS = AlsSettings(iterations=2)

_random = np.random.default_rng(0)
IDS = [-(2**63), -1, 0, 2**32, 2**63 - 1, *_random.integers(2**40, size=2_000).tolist()]
SAMPLED_INDICES = _random.integers(0, (len(IDS), 600, 10), (20_000, 3)).tolist()
RATINGS = [
    (IDS[user_idx], IDS[item_idx], (rating_idx + 1) / 2, 0)
    for user_idx, item_idx, rating_idx in SAMPLED_INDICES + SAMPLED_INDICES[:500]
]


@pytest.fixture(scope="module")
def ratings(spark):
    return materialize(create_df(spark, RATINGS).repartition(4))


def test_plain_encoding_matches_lookup_table_codes_and_stats(ratings):
    plain_set = TrainingSet.plain(ratings)
    joined_set = TrainingSet.of(ratings, keep_ids=False)
    assert_rows_equal(plain_set.rows, to_sorted_rows(joined_set.rows))
    assert_rows_equal(plain_set.entities, to_sorted_rows(joined_set.entities))
    for stat_name in ("n_rows", "n_users", "n_items", "global_mean"):
        assert getattr(plain_set, stat_name) == getattr(joined_set, stat_name)


def test_user_codes_follow_id_order_within_hash_bucket(ratings):
    user_buckets_df = ratings.select(
        "user_id", F.pmod(F.xxhash64("user_id"), F.lit(4096))
    ).distinct()
    bucket_counts, expected = Counter(), []
    for user_id, bucket in sorted(user_buckets_df.collect()):
        expected.append((user_id, bucket * 1_048_573 + bucket_counts[bucket] - 2**31))
        bucket_counts[bucket] += 1
    actual_df = TrainingSet.plain(ratings).entities.filter("kind = 'user'")
    assert_rows_equal(actual_df.select("entity_id", "code"), expected)


def test_item_hash_collisions_do_not_change_factors(ratings, monkeypatch):
    baseline_model = FactorModel.fit(ratings, FAST_ALS_SETTINGS)
    monkeypatch.setattr(als, "_ITEM_SLOTS", 1)
    collision_model = FactorModel.fit(ratings, FAST_ALS_SETTINGS, store=False)
    assert (
        ratings.select(als._id_bucket("item_id")).distinct().count()
        < baseline_model.items.count()
    )
    for side, id_col in (("users", "user_id"), ("items", "item_id")):
        actual_df = getattr(collision_model, side)
        expected_df = getattr(baseline_model, side)
        assert_vectors_close(
            collect_vectors_by_id(actual_df, id_col),
            collect_vectors_by_id(expected_df, id_col),
            1e-6,
        )
        assert_rows_equal(
            actual_df.drop("factors"), to_sorted_rows(expected_df.drop("factors"))
        )


def test_plain_encoding_shuffles_once_when_lookup_table_is_too_large_to_broadcast(
    spark, ratings
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        with measured(spark) as encoding_metrics:
            TrainingSet.plain(ratings)
        with measured(spark) as single_shuffle_metrics:
            materialize(ratings.drop("ts").repartition("user_id"))
    assert encoding_metrics.n_bytes < 1.6 * single_shuffle_metrics.n_bytes
