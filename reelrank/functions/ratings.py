"""Column expressions for individual ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.defaults import MAX_RATING, MIN_RATING


def is_valid_rating(rating: Column) -> Column:
    """Check whether a rating is within the rating scale. NaN is invalid."""
    return rating.between(MIN_RATING, MAX_RATING)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def to_adjusted_rating(value: Column) -> Column:
    """Clamp to 0..5 stars and round to two decimals. The epsilon makes inexact halves round up."""
    return F.round(clamp(value, 0.0, MAX_RATING) + 1e-9, 2)


def sample_position(seed: int) -> Column:
    """Hash the seed, ``user_id`` and ``item_id`` to a deterministic value in [0, 1)."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), "user_id", "item_id"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32


def squared_error(prediction: Column | str, label_col: str = "rating") -> Column:
    """Return the squared prediction error, or null if the prediction is null."""
    error = F.col(label_col) - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )
    return error * error
