"""Read Parquet tables from a data folder, each stored as a ``<name>.parquet`` file or folder."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelrank.defaults import MAX_RATING, MIN_RATING
from reelrank.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def validate_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type.

    Reading with the declared schema would silently fill a missing column with nulls.
    """
    actual_types = dict(spark.read.parquet(get_table_path(data_dir, name)).dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[name]
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"Table {name}: {'; '.join(mismatches)}")


def create_profile_ratings(
    spark: SparkSession, user_id: int, profile: Mapping[int, float]
) -> DataFrame:
    """Create a ratings DataFrame, without timestamps, from one user's ``{item_id: rating}``."""
    if not profile:
        raise ValueError("A profile needs at least one rating")
    invalid_ratings = {
        item_id: rating
        for item_id, rating in profile.items()
        if item_id is None or rating is None or not MIN_RATING <= rating <= MAX_RATING
    }
    if invalid_ratings:
        raise ValueError(
            f"A rating needs a film and {MIN_RATING} to {MAX_RATING} stars: {invalid_ratings}"
        )
    columns = {
        "user_id": [user_id] * len(profile),
        "item_id": list(profile),
        "rating": [float(rating) for rating in profile.values()],
    }
    return spark.createDataFrame(pa.table(columns), SCHEMAS["new_user_ratings"])
