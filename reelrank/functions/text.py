"""Column expressions for genres and tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_label(label: Column) -> Column:
    """Trim and lowercase a tag or genre name."""
    return F.lower(F.trim(label))


def parse_genres(genres: Column) -> Column:
    """Parse a ``|``-delimited list into distinct cleaned names, or an empty array if it has none."""
    names = F.transform(F.split(F.coalesce(genres, F.lit("")), r"\|"), clean_label)
    return F.array_remove(F.array_distinct(names), "")
