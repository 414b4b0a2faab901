"""Validate, filter and deduplicate ratings."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_valid_rating, sample_position
from reelrank.functions.text import clean_label
from reelrank.sources.schemas import USER_ITEM_KEY, RATING_COLUMNS


def usable(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids, an in-range rating and a timestamp, if that column exists."""
    not_null_checks = [
        F.col(name).isNotNull() for name in RATING_COLUMNS if name in ratings.columns
    ]
    return ratings.filter(
        reduce(and_, not_null_checks) & is_valid_rating(F.col("rating"))
    )


def find_unusable_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that ``usable`` rejects, with the first failed check as ``reason``."""
    required = [name for name in RATING_COLUMNS if name in ratings.columns]
    reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"null_{name}") for name in required),
        F.when(~is_valid_rating(F.col("rating")), "rating_out_of_range"),
    )
    return ratings.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user-item pair, breaking ties by highest rating."""
    latest = ratings.groupBy(USER_ITEM_KEY).agg(
        F.max(F.struct("ts", "rating")).alias("latest")
    )
    return latest.select(*USER_ITEM_KEY, "latest.rating", "latest.ts")


def sample_pairs(ratings: DataFrame, fraction: float | None, seed: int) -> DataFrame:
    """Sample deterministically by user-item pair; return all rows if ``fraction`` is None."""
    if fraction is None:
        return ratings
    if not 0 < fraction <= 1:
        raise ValueError(f"A sample fraction must lie in (0, 1], not {fraction}")
    return ratings.dropna(subset=USER_ITEM_KEY).filter(sample_position(seed) < fraction)


def append_ratings(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Union historical and profile ratings. Profile rows get a null timestamp."""
    return history.unionByName(profiles, allowMissingColumns=True)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per scoring request, dropping duplicate log entries."""
    return requests.select("request_id", *USER_ITEM_KEY).distinct()


def clean_tags(tags: DataFrame) -> DataFrame:
    """Return distinct rows of ``user_id``, ``item_id`` and cleaned, non-empty ``tag``."""
    cleaned = tags.dropna(subset=USER_ITEM_KEY).select(
        *USER_ITEM_KEY, clean_label(F.col("tag")).alias("tag")
    )
    return cleaned.filter(F.col("tag") != "").distinct()


def fingerprint(df: DataFrame) -> str:
    """Return a short checksum of a DataFrame's contents, independent of row order."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *(F.col(name).isNull() for name in df.columns))
    n_rows, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"
