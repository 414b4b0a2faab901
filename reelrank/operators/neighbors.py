"""Exact item k-nearest neighbors by Euclidean distance or cosine similarity of rating vectors.

All functions expect one positive rating per user and item. A missing rating counts as 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.item_grid import ItemGrid
from reelrank.operators.ordering import top_per_group
from reelrank.operators.pairs import similarity, square_sums, squared_distance
from reelrank.operators.partners import NeighborSearch
from reelrank.sources.schemas import USER_ITEM_KEY


def euclidean_neighbors(
    ratings: DataFrame, k: int, targets: DataFrame | None = None
) -> DataFrame:
    """Return the ``k`` nearest of all other items, for every rated item or only for ``targets``.

    The squared distance between two items with no common rater is the sum of their squared norms,
    and a common rater only lowers it. So the only candidates needed are an item's k nearest
    co-rated items and the k + 1 smallest-norm vectors in the whole matrix.
    """
    items = square_sums(ratings)
    others = items.toDF("other_id", "other_square_sum")
    smallest_norms = others.orderBy("other_square_sum", "other_id").limit(k + 1)
    fallbacks = smallest_norms.agg(F.collect_list(F.struct("*"))).scalar()
    if targets is not None:
        items = items.join(targets.select("item_id").distinct(), "item_id")
    fallback_pairs = (
        items.withColumns({"fallbacks": fallbacks, "dot_product": F.lit(0.0)})
        .select("item_id", "square_sum", F.inline("fallbacks"), "dot_product")
        .filter(F.col("item_id") != F.col("other_id"))
    )
    search = NeighborSearch(k, "euclidean")
    if targets is None:
        co_rated = search.for_all_items(ratings)
    else:
        co_rated = search.per_item(ratings, targets)
    distances = (
        fallback_pairs.union(co_rated.select(fallback_pairs.columns))
        .groupBy("item_id", F.col("other_id").alias("neighbor_id"))
        .agg(F.sqrt(F.min(squared_distance())).alias("distance"))
    )
    nearest = top_per_group(distances, ["item_id"], ["distance", "neighbor_id"], k)
    return nearest.select("item_id", "rank", "neighbor_id", "distance")


def cosine_neighbors(ratings: DataFrame, k: int) -> DataFrame:
    """Return each item's top ``k`` co-rated items by cosine similarity."""
    neighbors = NeighborSearch(k, "cosine").for_all_items(ratings)
    return neighbors.select(
        "item_id",
        "rank",
        F.col("other_id").alias("neighbor_id"),
        similarity().alias("similarity"),
        "n_common",
    )


def neighbors_in_history(
    ratings: DataFrame,
    k: int,
    queries: DataFrame | None = None,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Return the user's ``k`` nearest other items for each rating or distinct pair in ``queries``.

    Returns the pair, ``rank``, ``neighbor_id``, ``neighbor_rating`` and ``distance``, plus the
    neighbor's item ``metadata`` columns, prefixed with ``neighbor_``.
    """
    neighbor_cols = [
        "id",
        "rating",
        *([] if metadata is None else metadata.drop("item_id").columns),
    ]
    search = NeighborSearch(k, "euclidean")
    grid = ItemGrid.of(ratings, queries)
    if grid.is_lopsided:
        neighbors = search.per_pair(ratings, queries, metadata)
    else:
        neighbors = grid.lists_in_histories(k, metadata)
    return neighbors.select(
        *USER_ITEM_KEY,
        "rank",
        *(F.col(f"other_{name}").alias(f"neighbor_{name}") for name in neighbor_cols),
        F.sqrt(squared_distance()).alias("distance"),
    )
