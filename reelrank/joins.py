"""Joins that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table with one row per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions across tasks, but only if both sides come directly from the join's own
    shuffle and no downstream operator relies on that partitioning. A table that was just
    aggregated by the key violates the first condition, and a window or aggregation by the key after
    the join violates the second. Joining on ``greatest(key, key)`` matches the same rows and,
    because it is not a plain column reference, always satisfies both.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    predicates = [
        f"greatest({key}, {key}) = greatest({alias}, {alias})"
        for key, alias in aliases.items()
    ]
    condition = F.expr(" AND ".join(predicates))
    lookup = lookup.withColumnsRenamed(aliases)
    if how != "inner":
        return df.join(lookup, condition, how).drop(*aliases.values())
    # Use a left join and filter: an inner join could broadcast ``df`` on a size estimate alone.
    match_filters = [
        f"{key} IS NOT NULL AND {key} <=> {alias}" for key, alias in aliases.items()
    ]
    return (
        df.join(lookup, condition, "left")
        .filter(" AND ".join(match_filters))
        .drop(*aliases.values())
    )


def join_tiles(
    left: DataFrame, right: DataFrame, tile_keys: Sequence[str]
) -> DataFrame:
    """Join both sides on ``tile_keys``, which identify tiles of bounded size.

    The output is far larger than the input. Based on input size, Spark would broadcast one side or
    coalesce partitions, leaving the work to a few tasks. An explicit repartition prevents this.
    """
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(n_partitions, *tile_keys) for side in (left, right))
    return left.join(right.hint("merge"), list(tile_keys))
