"""Build reports and models from user-assigned tags, ignoring case and surrounding spaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.defaults import MIN_SUPPORT
from reelrank.operators import content
from reelrank.operators.bias import BiasModel
from reelrank.operators.cleaning import clean_tags
from reelrank.operators.statistics import compute_rating_stats
from reelrank.plans.inputs import (
    read_catalogue,
    read_latest_ratings,
    read_valid_ratings,
)
from reelrank.sources.tables import read_table


def item_top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each item's top ``k`` tags by user count, for display alongside recommendations."""
    return content.top_tags(_read_clean_tags(spark, data_dir), k)


def tag_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each tag, how its users rate the tagged items relative to the baseline."""
    ratings = read_latest_ratings(spark, data_dir)
    residuals = BiasModel.fit(ratings).remove_bias(ratings)
    return content.aggregate_ratings_by_tag(
        _read_clean_tags(spark, data_dir), residuals
    )


def cold_item_mean_model(
    spark: SparkSession,
    data_dir: str,
    min_support: int = MIN_SUPPORT,
    label_slots: int = content.LABEL_SLOTS,
) -> DataFrame:
    """Predict each item's mean rating from its genres and tags.

    The model is trained on items with at least ``min_support`` ratings.
    """
    stats = compute_rating_stats(read_valid_ratings(spark, data_dir), "item_id")
    items = (
        read_catalogue(spark, data_dir, "genres")
        .join(stats, "item_id", "left")
        .fillna(0, ["n_ratings"])
        .withColumn("is_training", F.col("n_ratings") >= max(min_support, 1))
    )
    return content.with_predicted_mean(
        items, _read_clean_tags(spark, data_dir), label_slots
    ).drop("genres")


def _read_clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tags(read_table(spark, data_dir, "movie_tags"))
