"""Evaluate plain ALS on a time-based split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.als import AlsSettings, FactorModel
from reelrank.operators.metrics import error_by_split
from reelrank.operators.splitting import HOLDOUT_SPLITS, TimeSplit
from reelrank.operators.statistics import global_mean
from reelrank.storage.scratch import materialize


def evaluate_als_holdout(ratings: DataFrame, settings: AlsSettings) -> DataFrame:
    """Train on the earliest ratings and measure the error on the validation and test sets.

    ``mean_mse`` is the baseline error from always predicting the training mean on the same rows.
    """
    split = TimeSplit.of(ratings)
    train = split.train(ratings)
    scored = FactorModel.fit(train, settings, store=False).predict(
        split.held_out(ratings)
    )
    # Materialize the metrics so the result does not keep a reference to the fitted model.
    return materialize(
        error_by_split(scored, HOLDOUT_SPLITS, {"mean_mse": F.lit(global_mean(train))})
    )
