"""Graph algorithms on the rating matrix: connected components and k-core."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.joins import lookup_join
from reelrank.operators.statistics import explode_by_entity
from reelrank.sources.schemas import USER_ITEM_KEY
from reelrank.storage.scratch import iterate, materialize


def item_components(items: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``items``: the minimum item id in each connected component.

    ``links`` is an edge list with two item id columns. Edges are rewired until every component is a
    star centered on its minimum id, which takes a logarithmic number of iterations even for long
    paths (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
    """
    endpoints = links.columns
    edges = links.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    stars = iterate(
        edges.filter(F.col("high") > F.col("low")).distinct(), _rewire, _is_star_forest
    )
    labelled = items.join(stars.toDF("item_id", "component_id"), "item_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "item_id"))


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return each item's ``component_id`` in the user-item graph, with ``n_items`` and ``n_users``.

    Each user is replaced by edges from their minimum item id to their other items, which preserves
    item connectivity with one edge per rating.
    """
    anchors = materialize(
        ratings.groupBy("user_id").agg(F.min("item_id").alias("anchor_id"))
    )
    edges = lookup_join(ratings, anchors, "user_id").select("item_id", "anchor_id")
    anchor_counts = anchors.groupBy(F.col("anchor_id").alias("item_id")).count()
    items = ratings.select("item_id").distinct().join(anchor_counts, "item_id", "left")
    members = materialize(item_components(items, edges))
    component_sizes = members.groupBy("component_id").agg(
        F.count("*").alias("n_items"), F.sum("count").alias("n_users")
    )
    return lookup_join(members.drop("count"), component_sizes, "component_id")


def find_k_core(
    ratings: DataFrame, min_item_support: int, min_user_support: int
) -> DataFrame:
    """Return the users and items left after iteratively pruning those below minimum support.

    Returns ``kind``, ``entity_id``, ``n_pairs`` within the core and ``n_pairs_before``. Each
    iteration materializes only the remaining pairs, so later iterations read less data.
    """
    thresholds = {"user_id": min_user_support, "item_id": min_item_support}
    min_support = F.when(F.col("kind") == "user", min_user_support).otherwise(
        min_item_support
    )

    def count_support(pairs: DataFrame, name: str) -> DataFrame:
        return (
            explode_by_entity(pairs)
            .groupBy("kind", "entity_id")
            .agg(F.count("*").alias(name))
        )

    def prune(pairs: DataFrame) -> DataFrame:
        for key, threshold in thresholds.items():
            low_support = pairs.groupBy(key).count().filter(F.col("count") < threshold)
            pairs = lookup_join(pairs, low_support.select(key), key, "left_anti")
        return pairs

    def has_converged(pairs: DataFrame) -> bool:
        return (
            count_support(pairs, "n_pairs")
            .filter(F.col("n_pairs") < min_support)
            .isEmpty()
        )

    all_pairs = materialize(ratings.select(USER_ITEM_KEY).distinct())
    core = count_support(iterate(prune(all_pairs), prune, has_converged), "n_pairs")
    return core.join(count_support(all_pairs, "n_pairs_before"), ["kind", "entity_id"])


def _rewire(edges: DataFrame) -> DataFrame:
    def find_min_neighbor(df: DataFrame, node_col: str) -> DataFrame:
        return df.groupBy(F.col("high").alias(node_col)).agg(
            F.min("low").alias("lowest")
        )

    # Large-star step: connect each node's larger neighbors to its minimum neighbor.
    large_star = lookup_join(
        edges, find_min_neighbor(edges, "low"), "low", "left"
    ).select("high", F.coalesce("lowest", "low").alias("low"))
    # Small-star step: connect each node's smaller neighbors to the minimum among them.
    source = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(large_star, find_min_neighbor(large_star, "high"), "high")
    return joined.select(source.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
