"""Sample, sort and split the rating history."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.defaults import SPLIT_PERCENTILES, SEED
from reelrank.functions.ratings import sample_position
from reelrank.operators.cleaning import sample_pairs
from reelrank.operators.ordering import add_global_row_number, range_sort, top_rows
from reelrank.operators.splitting import TimeSplit, estimate_time_cutpoints
from reelrank.plans import inputs
from reelrank.sources.schemas import RATING_COLUMNS
from reelrank.sources.tables import read_table
from reelrank.storage.outputs import SetMetadata, OutputFolder, Replace

_TIME_ORDER = ["ts", "user_id", "item_id", "rating"]


def sample_ratings(
    spark: SparkSession,
    data_dir: str,
    fractions: Sequence[float] = (0.001, 0.01, 0.1),
    seed: int = SEED,
) -> DataFrame:
    """Draw nested, deterministic samples of the raw history for trial runs.

    Returns the largest sample; ``smallest_fraction`` identifies the smallest sample that contains
    each row.
    """
    largest_sample = sample_pairs(
        read_table(spark, data_dir, "ratings"), max(fractions), seed
    )
    fraction_exprs = [
        F.when(sample_position(seed) < fraction, float(fraction))
        for fraction in sorted(fractions)
    ]
    return largest_sample.withColumn("smallest_fraction", F.coalesce(*fraction_exprs))


def preview_ratings(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Return the earliest ``n_rows`` rows of the raw history."""
    sort_order = [F.asc_nulls_last(name) for name in _TIME_ORDER]
    earliest_ratings = top_rows(
        read_table(spark, data_dir, "ratings"), sort_order, n_rows, "row_no"
    )
    return earliest_ratings.select("row_no", *RATING_COLUMNS)


def sort_by_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history globally sorted by timestamp and return it with 1-based row numbers."""
    ratings = inputs.read_valid_ratings(spark, data_dir)
    # Salt the sort key with a unique id so a large group of duplicates can span several files.
    salted = ratings.withColumn("copy", F.monotonically_increasing_id())
    sorted_ratings = range_sort(salted, [*_TIME_ORDER, "copy"]).drop("copy")
    stored = OutputFolder(spark, output_dir).publish("ratings", sorted_ratings)
    return add_global_row_number(stored, "row_no").select("row_no", *RATING_COLUMNS)


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percents: Sequence[int] = SPLIT_PERCENTILES,
) -> DataFrame:
    """Split the ratings chronologically and write the train, validation and test sets.

    The ``ratings`` table is partitioned by split; the cutpoints are saved in the output metadata.
    """
    ratings = inputs.read_valid_ratings(spark, data_dir)
    split = TimeSplit.of(ratings, percents)
    output = OutputFolder(spark, output_dir)
    output.commit(
        ratings=Replace(split.label(ratings), ["split"]),
        cuts=SetMetadata(asdict(split)),
    )
    return output.read("ratings")


def split_counts(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = SPLIT_PERCENTILES
) -> DataFrame:
    """Report the exact time cutpoints and the row, user and item counts of each split."""
    ratings = inputs.read_valid_ratings(spark, data_dir)
    return TimeSplit.of(ratings, percents).sizes(ratings)


def approx_time_cutpoints(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = SPLIT_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the time cutpoints in one scan, within a relative rank error of ``1 / accuracy``."""
    return estimate_time_cutpoints(
        inputs.read_valid_ratings(spark, data_dir), percents, accuracy
    )
