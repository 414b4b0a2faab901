"""Tests for ALS training and prediction on synthetic low-rank ratings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import als
from reelrank.operators.als import AlsSettings, FactorModel, TrainingSet
from reelrank.operators.bias import BiasModel
from reelrank.operators.blending import Blend
from reelrank.storage.outputs import OutputFolder
from tests.helpers import assert_rows_equal, create_df, to_sorted_rows
from tests.samples import (
    assert_vectors_close,
    generate_low_rank_ratings,
    solve_ridge_factors,
    collect_vectors_by_id,
)

SETTINGS = AlsSettings(rank=3, regularization=0.02)
RATINGS = sorted(generate_low_rank_ratings(seed=1), key=lambda row: row[3])
TRAIN, HELD_OUT = RATINGS[:-500], RATINGS[-500:]


@pytest.fixture(scope="module")
def model(spark):
    return FactorModel.fit(create_df(spark, TRAIN), SETTINGS)


def factors(model):
    return collect_vectors_by_id(model.users, "user_id"), collect_vectors_by_id(
        model.items, "item_id"
    )


def test_trained_and_folded_in_user_factors_satisfy_normal_equations(spark, model):
    user_factors, item_factors = factors(model)
    expected = solve_ridge_factors(TRAIN, item_factors, SETTINGS.regularization)
    folded_in = model.solve_users(
        create_df(spark, [*TRAIN, (0, 123, 5.0, 0), (123, 123, 5.0, 0)])
    )
    assert_vectors_close(user_factors, expected)
    assert_vectors_close(collect_vectors_by_id(folded_in, "user_id"), expected)


def test_reloaded_model_predicts_dot_products(spark, model, output_dir):
    OutputFolder(spark, output_dir).commit(**model.contents())
    reloaded = FactorModel.load(OutputFolder(spark, output_dir))
    user_factors, item_factors = factors(model)
    cold_start_rows = [(123, 0, 1.0, 0), (0, 123, 1.0, 0), (None, None, 1.0, 0)]
    expected = [(*row, user_factors[row[0]] @ item_factors[row[1]]) for row in HELD_OUT]
    predictions = reloaded.predict(create_df(spark, HELD_OUT + cold_start_rows))
    assert reloaded.settings == SETTINGS
    assert_rows_equal(predictions, expected + [(*row, None) for row in cold_start_rows])


def test_same_seed_gives_same_model_regardless_of_partitioning(spark, model):
    retrained = FactorModel.fit(create_df(spark, TRAIN[::-1]).repartition(3), SETTINGS)
    assert_vectors_close(factors(retrained)[1], factors(model)[1])


def test_item_exceeding_block_size_trains_deterministically_on_all_ratings(
    spark, monkeypatch
):
    monkeypatch.setattr(als, "ROWS_PER_BLOCK", 1_500)
    skewed_rows = TRAIN + 12 * [row for row in TRAIN if row[1] == 0]
    training_set = TrainingSet.of(create_df(spark, skewed_rows))
    max_rows_per_item = (
        training_set.rows.groupBy("item_code").count().agg(F.max("count")).first()[0]
    )
    assert (
        max_rows_per_item
        == sum(row[1] == 0 for row in skewed_rows)
        > als.ROWS_PER_BLOCK
    )

    user_factors, item_factors = factors(training_set.fit(SETTINGS))
    retrained = FactorModel.fit(
        create_df(spark, skewed_rows[::-1]).repartition(5), SETTINGS
    )
    assert_vectors_close(
        user_factors,
        solve_ridge_factors(skewed_rows, item_factors, SETTINGS.regularization),
    )
    assert_vectors_close(factors(retrained)[0], user_factors)
    assert_vectors_close(factors(retrained)[1], item_factors)


def test_training_residuals_match_bias_model(spark):
    ratings = create_df(spark, TRAIN)
    columns = ["user_id", "item_id", "residual"]
    training_set = TrainingSet.of(ratings, ["residual"])
    expected = to_sorted_rows(
        BiasModel.fit(ratings).remove_bias(ratings).select(columns)
    )
    assert_rows_equal(training_set.rows.select(columns), expected)
    assert_rows_equal(training_set.means.remove_bias(ratings).select(columns), expected)


@pytest.mark.parametrize(
    "wrong", [{"rank": 0}, {"iterations": 0}, {"regularization": 0.0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        AlsSettings(**wrong)


def test_blend_handles_identical_predictions(spark):
    predictions = create_df(
        spark, [(1.0, 1.0, 3.0), (2.0, 2.0, 5.0)], "a double, b double, rating double"
    )
    blend = Blend.fit(predictions, ["a", "b"])
    assert_rows_equal(blend.predict(predictions).select("prediction"), [(3.0,), (5.0,)])


@pytest.mark.parametrize(("rank", "n_item_blocks"), [(8, 4), (50, 19), (200, 30)])
def test_item_blocks_use_max_size_for_rank(spark, rank, n_item_blocks):
    estimator = als._build_estimator(AlsSettings(rank=rank), 60_000_000)
    expected = {8: 8, 50: 19, 200: 30}[rank], n_item_blocks
    assert (estimator.getNumUserBlocks(), estimator.getNumItemBlocks()) == expected


def test_larger_item_blocks_give_the_same_model(spark, monkeypatch):
    monkeypatch.setattr(als, "ROWS_PER_BLOCK", 2_000)
    training_set = TrainingSet.of(create_df(spark, TRAIN))
    large_block_factors = factors(training_set.fit(SETTINGS))[1]
    monkeypatch.setattr(als, "MAX_ITEM_BLOCK_SCALE", 1)
    assert_vectors_close(large_block_factors, factors(training_set.fit(SETTINGS))[1])
