"""Split ratings chronologically into train, validation and test sets."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import SPLIT_PERCENTILES
from reelrank.operators.statistics import explode_by_entity

SPLITS = ("train", "validation", "test")
HOLDOUT_SPLITS = SPLITS[1:]

_BUCKET_BITS = 16
_DEFAULT_TIMESTAMP_BITS = 32


class InsufficientRatingsError(ValueError):
    """Raised when there are too few ratings to compute the first cutpoint."""


@dataclass(frozen=True)
class TimeSplit:
    """Start timestamps of the validation and test splits, both inclusive."""

    validation_from: int
    test_from: int

    @classmethod
    def of(
        cls, ratings: DataFrame, percentiles: Sequence[int] = SPLIT_PERCENTILES
    ) -> "TimeSplit":
        """Create a split at the exact timestamp ``percentiles`` of ``ratings``."""
        if len(percentiles) != 2 or not 0 < percentiles[0] <= percentiles[1] <= 100:
            raise ValueError(f"Cuts must be two rising percentages, not {percentiles}")
        return cls(*compute_time_cutpoints(ratings, percentiles))

    def label(self, ratings: DataFrame) -> DataFrame:
        """Add a ``split`` column with the name of each row's split."""
        ts = F.col("ts")
        split = F.when(ts < self.validation_from, "train").when(
            ts < self.test_from, "validation"
        )
        return ratings.withColumn("split", split.otherwise("test"))

    def train(self, ratings: DataFrame) -> DataFrame:
        """Return the training rows."""
        return ratings.filter(F.col("ts") < self.validation_from)

    def validation(self, ratings: DataFrame) -> DataFrame:
        """Return the validation rows."""
        return ratings.filter(
            (F.col("ts") >= self.validation_from) & (F.col("ts") < self.test_from)
        )

    def held_out(self, ratings: DataFrame) -> DataFrame:
        """Return the validation and test rows, labelled with their ``split``."""
        return self.label(ratings.filter(F.col("ts") >= self.validation_from))

    def sizes(self, ratings: DataFrame) -> DataFrame:
        """Return bounds and row, user and item counts per split and for ``all``, in one shuffle."""
        entity_counts = (
            explode_by_entity(self.label(ratings), "split")
            .groupBy("kind", "entity_id")
            .agg(
                *(F.count_if(F.col("split") == name).alias(name) for name in SPLITS),
                F.count("*").alias("all"),
            )
        )
        bounds = {
            "train": (None, self.validation_from),
            "validation": (self.validation_from, self.test_from),
            "test": (self.test_from, None),
            "all": (None, None),
        }
        is_user = F.col("kind") == "user"
        split_summaries = [
            F.struct(
                F.lit(name).alias("split"),
                F.lit(start).cast("long").alias("from_ts"),
                F.lit(end).cast("long").alias("until_ts"),
                F.coalesce(F.sum(F.when(is_user, F.col(name))), F.lit(0)).alias(
                    "n_rows"
                ),
                F.count_if(is_user & (F.col(name) > 0)).alias("n_users"),
                F.count_if(~is_user & (F.col(name) > 0)).alias("n_items"),
            )
            for name, (start, end) in bounds.items()
        ]
        return entity_counts.agg(F.array(*split_summaries).alias("lines")).select(
            F.inline("lines")
        )


@dataclass(frozen=True)
class _Bracket:
    """A search range whose target is the ``place``-th smallest timestamp in ``[low, high]``."""

    low: int
    high: int
    place: int

    def bucket_start(self, ts: Column) -> Column:
        """Map ``ts`` to the start of one of about 2^16 buckets, or to null if out of range."""
        shift = max((self.high - self.low).bit_length() - _BUCKET_BITS, 0)
        start = F.greatest(F.shiftleft(F.shiftright(ts, shift), shift), F.lit(self.low))
        return F.when(ts.between(self.low, self.high), start)

    def narrowed(self, histogram: pa.Table) -> "_Bracket":
        """Return the range of the histogram bucket that contains the target rank."""
        low, high, n_rows = (
            histogram[name].to_numpy() for name in ("low", "high", "n_rows")
        )
        cum_counts = np.cumsum(np.where(low >= self.low, n_rows, 0))
        idx = np.searchsorted(cum_counts, self.place)
        return _Bracket(
            int(low[idx]),
            int(high[idx]),
            int(self.place - cum_counts[idx] + n_rows[idx]),
        )


def compute_time_cutpoints(ratings: DataFrame, percentiles: Sequence[int]) -> list[int]:
    """Return the exact ``floor(p * n / 100)``-th smallest of n timestamps for each percentile p.

    To avoid a global sort, each scan counts rows in about 2^16 time buckets per cutpoint and
    narrows the search to one bucket. 32-bit timestamps need two scans; others at most three more.
    """
    ts = F.col("ts")
    coarse_bucket = F.shiftright(ts, _DEFAULT_TIMESTAMP_BITS - _BUCKET_BITS)
    histogram = _compute_histogram(
        ratings, F.greatest(F.lit(-1), F.least(coarse_bucket, F.lit(2**_BUCKET_BITS)))
    )
    n_rows = int(histogram["n_rows"].to_numpy().sum())
    ranks = [percentile * n_rows // 100 for percentile in percentiles]
    if min(ranks) < 1:
        raise InsufficientRatingsError(
            f"Cannot cut {n_rows} usable rating(s) at {min(percentiles)}%"
        )
    brackets = [
        _Bracket(-(2**63), 2**63 - 1, rank).narrowed(histogram) for rank in ranks
    ]
    while any(bracket.low < bracket.high for bracket in brackets):
        in_range = ts.between(
            min(b.low for b in brackets), max(b.high for b in brackets)
        )
        bucket = F.coalesce(*(bracket.bucket_start(ts) for bracket in brackets))
        histogram = _compute_histogram(
            ratings.filter(in_range & bucket.isNotNull()), bucket
        )
        brackets = [bracket.narrowed(histogram) for bracket in brackets]
    return [bracket.low for bracket in brackets]


def _compute_histogram(ratings: DataFrame, bucket: Column) -> pa.Table:
    buckets = ratings.groupBy(bucket.alias("bucket")).agg(
        F.min("ts").alias("low"),
        F.max("ts").alias("high"),
        F.count("*").alias("n_rows"),
    )
    return buckets.toArrow().sort_by("low")


def estimate_time_cutpoints(
    ratings: DataFrame, percentiles: Sequence[int], accuracy: int
) -> DataFrame:
    """Estimate cutpoints with a one-pass quantile sketch; rank error is at most ``n / accuracy``."""
    sketch = F.percentile_approx(
        "ts", [percentile / 100 for percentile in percentiles], accuracy
    )
    summary = ratings.agg(F.count("*").alias("n_rows"), sketch.alias("cuts"))
    cutpoints = summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("at", "cut_percent")
    )
    return cutpoints.select(
        "cut_percent", "n_rows", F.get("cuts", "at").alias("cut_ts")
    )
