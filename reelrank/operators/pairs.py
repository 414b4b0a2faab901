"""Joins that generate co-rated item pairs, and distance and similarity metrics for those pairs.

All functions expect one row per user and item. A pair's second item is ``other_id``, and its
columns are prefixed with ``other_``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import geometry
from reelrank.functions.integers import explode_buckets, bucket_count, assign_bucket
from reelrank.joins import join_tiles, lookup_join
from reelrank.sources.schemas import USER_ITEM_KEY

ITEM_PAIR = ["item_id", "other_id"]

# Histories longer than this are joined in tiles of about this many items per side.
TILE_SIDE = 256

# An item's pairs are joined to its raters in tiles of about this many raters.
RATERS_PER_TILE = 4096


def square_sums(ratings: DataFrame) -> DataFrame:
    """Compute each item's ``square_sum``: the squared L2 norm of its rating vector."""
    squared_norm = F.sum(F.col("rating") * F.col("rating"))
    return ratings.groupBy("item_id").agg(squared_norm.alias("square_sum"))


def with_square_sums(ratings: DataFrame) -> DataFrame:
    """Add the item's ``square_sum`` to each rating."""
    return lookup_join(ratings, square_sums(ratings), "item_id", "left")


def rename_as_other(entries: DataFrame) -> DataFrame:
    """Rename ``item_id`` to ``other_id`` and prefix non-key columns with ``other_``."""
    renames = {
        name: f"other_{name}" for name in entries.columns if name not in USER_ITEM_KEY
    }
    return entries.withColumnsRenamed({"item_id": "other_id", **renames})


def meet(
    entries: DataFrame, others: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Join ``entries`` to ``others`` on user, excluding pairs of an item with itself.

    To avoid skew, a user's rows are bucketed on both sides and each pair of buckets gets its own
    join key, so a very active user's work is spread across the cluster instead of a single task.
    Both inputs are read more than once, so they should be materialized.
    """

    def count_buckets(is_other: bool) -> Column:
        return bucket_count(F.count_if(F.col("is_other") == is_other), tile_side)

    left_users = entries.select("user_id", F.lit(False).alias("is_other"))
    grid_sizes = (
        left_users.union(others.select("user_id", F.lit(True)))
        .groupBy("user_id")
        .agg(
            count_buckets(is_other=False).alias("_rows"),
            count_buckets(is_other=True).alias("_columns"),
        )
        .filter(F.greatest("_rows", "_columns") > 1)
    )
    n_rows = F.greatest("_rows", F.lit(1))
    n_columns = F.greatest("_columns", F.lit(1))
    left = lookup_join(entries, grid_sizes, "user_id", "left").withColumns(
        {
            "_row": assign_bucket("item_id", n_rows),
            "_column": explode_buckets(n_columns),
        }
    )
    right = lookup_join(
        rename_as_other(others), grid_sizes, "user_id", "left"
    ).withColumns(
        {
            "_row": explode_buckets(n_rows),
            "_column": assign_bucket("other_id", n_columns),
        }
    )
    joined = join_tiles(left, right, ["user_id", "_row", "_column"])
    return joined.filter("item_id != other_id").drop(
        "_rows", "_columns", "_row", "_column"
    )


def co_rated_pairs(
    entries: DataFrame, predicate: Column | None = None, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return one row per user and pair of their entries, with ``item_id < other_id``.

    If ``predicate`` is given, only pairs in which at least one entry satisfies it are generated.
    """
    is_ordered = F.col("item_id") < F.col("other_id")
    if predicate is None:
        return meet(entries, entries, tile_side).filter(is_ordered)
    joined = meet(
        entries.filter(predicate), entries.withColumn("in_focus", predicate), tile_side
    )
    deduplicated = joined.filter(is_ordered | ~F.col("other_in_focus")).drop(
        "other_in_focus"
    )
    return _swap_sides(deduplicated, ~is_ordered)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions without computing the pairs twice."""
    exploded = pairs.withColumn("_flip", F.explode(F.lit([False, True])))
    return _swap_sides(exploded, F.col("_flip")).drop("_flip")


def dot_products(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute ``dot_product`` for the given distinct pairs, omitting those with no common rater.

    Each pair is joined to the raters of its less rated item first, then to the other item's
    ratings, so its cost is bounded by the smaller rating count. Raters are split into tiles so that
    pairs of two popular items are spread across many tasks.
    """
    sizes = ratings.groupBy("item_id").agg(F.count("*").alias("size"))
    other_sizes = sizes.toDF("other_id", "other_size")
    pair_sizes = lookup_join(
        lookup_join(pairs, sizes, "item_id"), other_sizes, "other_id"
    )
    smaller_first = _swap_sides(pair_sizes, F.col("size") > F.col("other_size"))
    entries = ratings.select(*USER_ITEM_KEY, "rating")
    n_tiles = bucket_count(F.col("size"), RATERS_PER_TILE)
    tiled_pairs = smaller_first.select(
        *ITEM_PAIR, explode_buckets(n_tiles).alias("tile")
    )
    raters = lookup_join(entries, sizes, "item_id").withColumn(
        "tile", assign_bucket("user_id", n_tiles)
    )
    joined = join_tiles(tiled_pairs, raters.drop("size"), ["item_id", "tile"])
    co_ratings = joined.join(
        entries.toDF("user_id", "other_id", "other_rating"), ["user_id", "other_id"]
    )
    return co_ratings.groupBy(
        F.least(*ITEM_PAIR).alias("item_id"), F.greatest(*ITEM_PAIR).alias("other_id")
    ).agg(F.sum(F.col("rating") * F.col("other_rating")).alias("dot_product"))


def squared_distance() -> Column:
    """Return a pair's squared Euclidean distance over all users, treating missing ratings as 0."""
    return geometry.squared_distance(
        F.col("square_sum"), F.col("other_square_sum"), F.col("dot_product")
    )


def similarity() -> Column:
    """Return a pair's cosine similarity over all users, treating missing ratings as 0."""
    return geometry.cosine(
        F.col("square_sum"), F.col("other_square_sum"), F.col("dot_product")
    )


def _swap_sides(pairs: DataFrame, condition: Column) -> DataFrame:
    swaps = {
        name: f"other_{name}"
        for name in pairs.columns
        if f"other_{name}" in pairs.columns
    }
    swaps["item_id"] = "other_id"
    swaps |= {other: name for name, other in swaps.items()}
    return pairs.withColumns(
        {
            name: F.when(condition, F.col(swaps[name])).otherwise(F.col(name))
            for name in swaps
        }
    )
