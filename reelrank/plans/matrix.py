"""Profile and export the user-item rating matrix."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.defaults import MIN_SUPPORT
from reelrank.operators import graph, statistics, vectors
from reelrank.operators.cleaning import latest_per_pair
from reelrank.plans.inputs import read_valid_ratings
from reelrank.storage.outputs import OutputFolder
from reelrank.storage.scratch import materialize
from reelrank.tuning import limit_task_size


def ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix size and density, the maximum user id and the global mean rating."""
    ratings = read_valid_ratings(spark, data_dir)
    with limit_task_size(ratings):
        return materialize(statistics.summarize_matrix(ratings))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating and bias relative to the global mean."""
    return statistics.compute_stats_with_bias(
        read_valid_ratings(spark, data_dir), "user_id"
    )


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's rating count, mean rating and bias relative to the global mean."""
    return statistics.compute_stats_with_bias(
        read_valid_ratings(spark, data_dir), "item_id"
    )


def monthly_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly rating volume, new users and items, and mean rating.

    Use this to assess the distribution shift introduced by a temporal split.
    """
    ratings = read_valid_ratings(spark, data_dir)
    with limit_task_size(ratings):
        return materialize(statistics.compute_monthly_drift(ratings))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and items per month, per year and overall, to size a training run."""
    return statistics.estimate_distinct_counts(read_valid_ratings(spark, data_dir))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matrix rows: each user's sorted item ids and latest ratings."""
    ratings = latest_per_pair(read_valid_ratings(spark, data_dir))
    histories = vectors.build_sparse_vectors(
        ratings, owner="user_id", member="item_id"
    ).drop("norm")
    return histories.toDF("user_id", "n_items", "item_ids", "item_ratings")


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matrix columns: each item's sorted user ids, their ratings and the L2 norm.

    Returns one row per item. For items with tens of millions of raters, use ``item_vector_chunks``.
    """
    ratings = latest_per_pair(read_valid_ratings(spark, data_dir))
    sparse_vectors = vectors.build_sparse_vectors(
        ratings, owner="item_id", member="user_id"
    )
    return sparse_vectors.toDF("item_id", "n_users", "user_ids", "user_ratings", "norm")


def item_vector_chunks(
    spark: SparkSession, data_dir: str, chunk_bits: int = vectors.CHUNK_BITS
) -> DataFrame:
    """Export each item's sparse vector in chunks of at most ``2^chunk_bits`` raters per row."""
    ratings = latest_per_pair(read_valid_ratings(spark, data_dir))
    chunks = vectors.build_sparse_chunks(ratings, "item_id", "user_id", chunk_bits)
    return chunks.toDF("item_id", "chunk_no", "user_ids", "user_ratings", "square_sum")


def dense_item_vector_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_bits: int = vectors.BLOCK_BITS,
) -> DataFrame:
    """Write each item's zero-filled vector, indexed by user id, as fixed-width ``blocks``."""
    blocks = vectors.build_dense_item_blocks(
        latest_per_pair(read_valid_ratings(spark, data_dir)), block_bits
    )
    return OutputFolder(spark, output_dir).publish("blocks", blocks)


def support_core(
    spark: SparkSession,
    data_dir: str,
    min_raters: int = MIN_SUPPORT,
    min_films: int = 10,
) -> DataFrame:
    """Find the k-core: the largest submatrix where every user and item meets minimum support."""
    return graph.find_k_core(read_valid_ratings(spark, data_dir), min_raters, min_films)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items by connected component of the user-item graph.

    Ratings in one component carry no information about items in another.
    """
    return graph.rating_components(read_valid_ratings(spark, data_dir))
