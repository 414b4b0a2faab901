"""Tests for job disk usage and task sizing."""

from time import monotonic

import numpy as np
import pytest

from reelrank import tuning
from reelrank.operators import bias
from reelrank.plans import matrix
from reelrank.storage.outputs import OutputFolder
from reelrank.storage.scratch import materialize
from tests.helpers import (
    assert_rows_equal,
    create_df,
    measured,
    to_sorted_rows,
    session_settings,
)


@pytest.mark.parametrize("is_output", [False, True])
def test_writing_table_cleans_up_shuffle_files(spark, output_dir, is_output):
    def list_shuffle_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        paths = disk_manager.getAllFiles().mkString("\n").split("\n")
        return {path for path in paths if "shuffle_" in path}

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    df = spark.range(1_000).repartition(3)
    output = OutputFolder(spark, output_dir)
    stored_df = output.publish("ids", df) if is_output else materialize(df)
    deadline = monotonic() + 5
    while list_shuffle_files() - initial_files:
        assert monotonic() < deadline
    assert len(stored_df.collect()) == 1_000
    assert spark.conf.getAll == initial_conf


@pytest.mark.parametrize("job", [matrix.ratings_summary, matrix.monthly_rating_drift])
def test_task_count_scales_with_input_size(spark, data_dir, monkeypatch, job):
    expected = to_sorted_rows(job(spark, data_dir))
    monkeypatch.setattr(tuning, "ROWS_PER_SMALL_TASK", 100)
    monkeypatch.setattr(tuning, "BYTES_PER_SMALL_TASK", 4_000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    ):
        with measured(spark) as metrics:
            assert_rows_equal(job(spark, data_dir), expected)
    assert metrics.n_tasks > 16


@pytest.mark.parametrize("ratings_per_share", [50, 1])
def test_bias_fit_task_count_scales_with_input_size(
    spark, monkeypatch, ratings_per_share
):
    """With a limit of 1, user histories exceed the shard size and the fit falls back to joins."""
    rng = np.random.default_rng(0)
    user_ids = rng.permutation(900) % 100
    item_ids = rng.permutation(900) % 30
    rating_values = rng.integers(1, 11, 900) / 2
    centered_ratings, user_bias = rating_values - rating_values.mean(), np.zeros(100)
    for _ in range(2):
        item_bias = np.bincount(item_ids, centered_ratings - user_bias[user_ids]) / 30
        user_bias = np.bincount(user_ids, centered_ratings - item_bias[item_ids]) / 9
    expected = [("user", user_id, 9, value) for user_id, value in enumerate(user_bias)]
    expected += [
        ("item", item_id, 30, value) for item_id, value in enumerate(item_bias)
    ]
    ratings = create_df(
        spark,
        list(
            zip(
                user_ids.tolist(), item_ids.tolist(), rating_values.tolist(), range(900)
            )
        ),
    )
    monkeypatch.setattr(bias, "MAX_RATINGS_PER_SHARE", ratings_per_share)
    monkeypatch.setattr(tuning, "ROWS_PER_SMALL_TASK", 30)
    monkeypatch.setattr(tuning, "BYTES_PER_SMALL_TASK", 100)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    ):
        with measured(spark) as metrics:
            assert_rows_equal(bias.fit_alternating_biases(ratings, 2), expected)
    assert metrics.n_tasks > 16
