"""Data quality checks to run before training."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import quality
from reelrank.plans import inputs
from reelrank.sources.line_formats import RATINGS_DAT
from reelrank.sources.tables import validate_schema, read_table
from reelrank.sources.text_files import read_lines


def rating_file_audit(
    spark: SparkSession, data_dir: str, text_files: bool = False
) -> DataFrame:
    """Count each rating file's lines by parse status: ``ok`` or the first validation error.

    Lines are read from the ``rating_lines`` table or, if ``text_files`` is set, directly from the
    files in ``data_dir``.
    """
    if text_files:
        return quality.audit_text_files(RATINGS_DAT.parse(read_lines(spark, data_dir)))
    return quality.audit_parsed_lines(
        RATINGS_DAT.parse(read_table(spark, data_dir, "rating_lines"))
    )


def ratings_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, out-of-range ratings, unknown items and duplicates in the rating history.

    Fails fast if a table does not match its declared schema.
    """
    for table in ("ratings", "movies"):
        validate_schema(spark, data_dir, table)
    ratings = read_table(spark, data_dir, "ratings")
    return quality.validation_report(ratings, inputs.read_catalogue(spark, data_dir))


def repeated_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate user-item keys, distinguishing exact duplicates from conflicting ratings."""
    return quality.find_duplicate_pairs(read_table(spark, data_dir, "ratings"))


def catalogue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items that cannot be recommended: rated but not in the catalogue, or never rated."""
    ratings = inputs.read_valid_ratings(spark, data_dir)
    return quality.find_unmatched_items(
        ratings, inputs.read_catalogue(spark, data_dir, "title")
    )
