"""Tests for the Spark physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from reelrank.joins import lookup_join
from reelrank.operators.als import TrainingSet
from reelrank.operators.bias import BiasModel
from reelrank.operators.ordering import top_per_group
from reelrank.operators.pairs import co_rated_pairs
from reelrank.plans import loading
from tests.helpers import create_df, session_settings, write_lines, written_plans

# Lower Spark's thresholds so that small test tables are planned like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def hot_ratings(spark):
    item_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000)
    columns = [
        F.xxhash64("id").alias("user_id"),
        item_id.alias("item_id"),
        F.rand(1).alias("rating"),
    ]
    return spark.range(30_000, numPartitions=8).select(columns)


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return execute_and_explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregate_and_window(hot_ratings, final_plan, how):
    counts = hot_ratings.groupBy("item_id").count().filter("item_id != 1")
    joined = lookup_join(hot_ratings, counts, "item_id", how)
    plan = final_plan(top_per_group(joined, ["item_id"], ["rating"], 2))
    assert "skew=true" in plan
    assert "row_number(), 2, Partial" in plan


def test_bias_prediction_uses_skew_join_without_broadcast(hot_ratings, final_plan):
    plan = final_plan(BiasModel.fit(hot_ratings).predict(hot_ratings))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_long_history_pairs_are_spread_across_partitions(spark):
    history = create_df(spark, [(1, item, 3.0, 0) for item in range(1_000)])
    partition_counts = (
        co_rated_pairs(history, tile_side=50)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    n_pairs = [row["count"] for row in partition_counts]
    assert sum(n_pairs) == 1_000 * 999 // 2
    assert max(n_pairs) < sum(n_pairs) / 10


def test_training_set_adds_indices_and_means_in_one_join_per_entity_type(hot_ratings):
    with written_plans() as plans:
        TrainingSet.of(hot_ratings, ["rating", "residual"])
    assert [plan.count("Join") for plan in plans] == [0, 2]


def test_load_scans_input_files_once(spark, tmp_path):
    with written_plans() as plans:
        loading.load_ratings_dat(
            spark, write_lines(tmp_path, "a.dat", ["1::2::4::5", "bad"])
        )
    assert "".join(plans).count("FileScan text") == 1
