"""Shared readers that load job inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.bias import BiasModel
from reelrank.operators.cleaning import deduplicate_requests, latest_per_pair, usable
from reelrank.sources.tables import read_table
from reelrank.storage.outputs import OutputFolder
from reelrank.storage.scratch import materialize


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete, in-range ratings without deduplicating them."""
    return usable(read_table(spark, data_dir, "ratings"))


def read_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and materialize the latest valid rating for each user-item pair."""
    return materialize(latest_per_pair(read_valid_ratings(spark, data_dir)))


def read_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``read_latest_ratings`` without timestamps, which would take up half of the table."""
    return materialize(latest_per_pair(read_valid_ratings(spark, data_dir)).drop("ts"))


def read_catalogue(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``item_id`` and the given columns from the catalogue."""
    return read_table(spark, data_dir, "movies").select("item_id", *columns)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the logged rating prediction requests."""
    return deduplicate_requests(read_table(spark, data_dir, "score_requests"))


def load_or_fit_bias_model(output: OutputFolder, data_dir: str) -> BiasModel:
    """Load the bias model from ``output``, first fitting and saving it if it does not exist."""
    if "user_means" not in output:
        output.commit(
            **BiasModel.fit(read_valid_ratings(output.spark, data_dir)).contents()
        )
    return BiasModel.load(output)
