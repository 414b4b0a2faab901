"""Data quality reports for raw ratings, rating files and the catalogue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_valid_rating
from reelrank.sources.schemas import USER_ITEM_KEY, RATING_COLUMNS


def audit_parsed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the line count and first line id for each file and parse status."""
    return parsed_lines.groupBy("file_name", "status").agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def audit_text_files(parsed_lines: DataFrame) -> DataFrame:
    """Return the ``audit_parsed_lines`` report for lines read directly from files.

    Line numbers start at 1 in each file and are derived from the line counts of Spark's input
    splits.
    """
    block_stats = parsed_lines.groupBy(
        "file_name", "line_id.file_block_start", "status"
    ).agg(F.count("*").alias("n_lines"), F.min("line_id.position").alias("first"))
    running_window = Window.partitionBy("file_name").orderBy("file_block_start")
    block_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    line_offset = F.sum("n_lines").over(running_window) - F.sum("n_lines").over(
        block_window
    )
    line_number = line_offset + F.col("first") - F.min("first").over(block_window) + 1
    return (
        block_stats.withColumn("number", line_number)
        .groupBy("file_name", "status")
        .agg(F.sum("n_lines").alias("n_lines"), F.min("number").alias("first_line_id"))
    )


def validation_report(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the count and fraction of rows that fail each check, in a single scan.

    Counts are rolled up from distinct rows to user-item pairs to items, so the catalogue is joined
    to one row per item.
    """

    def sum_if(condition: Column, count: Column) -> Column:
        return F.sum(F.when(condition, count))

    row_checks = {
        "total": F.lit(True),
        "null_user": F.col("user_id").isNull(),
        "null_item": F.col("item_id").isNull(),
        "null_rating": F.col("rating").isNull(),
        "null_ts": F.col("ts").isNull(),
        "rating_out_of_range": ~is_valid_rating(F.col("rating")),
    }
    row_count, total = F.col("count"), F.col("total")
    distinct_rows = ratings.groupBy(RATING_COLUMNS).count()
    pair_counts = distinct_rows.groupBy(USER_ITEM_KEY).agg(
        *(
            sum_if(condition, row_count).alias(name)
            for name, condition in row_checks.items()
        ),
        F.sum(row_count - 1).alias("repeated_row"),
    )
    has_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    item_counts = pair_counts.groupBy("item_id").agg(
        *(F.sum(name).alias(name) for name in [*row_checks, "repeated_row"]),
        sum_if(has_ids, total - 1).alias("repeated_pair"),
    )
    catalogue_items = catalogue.select("item_id", F.lit(True).alias("is_listed"))
    is_unknown = F.col("item_id").isNotNull() & F.col("is_listed").isNull()
    check_names = [*row_checks, "unknown_item", "repeated_row", "repeated_pair"]
    check_counts = (
        item_counts.join(catalogue_items, "item_id", "left")
        .withColumn("unknown_item", F.when(is_unknown, total))
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in check_names))
    )
    report = check_counts.withColumn("n_all", total).unpivot(
        "n_all", check_names, "check_name", "n_rows"
    )
    return report.select(
        "check_name", "n_rows", F.try_divide("n_rows", "n_all").alias("share")
    )


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Return duplicate user-item pairs with their total and distinct row counts.

    ``has_conflict`` flags pairs that have different ratings at the same timestamp.
    """
    distinct_rows = ratings.dropna(subset=USER_ITEM_KEY).groupBy(RATING_COLUMNS).count()
    timestamp_counts = distinct_rows.groupBy(*USER_ITEM_KEY, "ts").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.count("rating").alias("n_verdicts"),
    )
    pair_stats = timestamp_counts.groupBy(USER_ITEM_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_versions").alias("n_versions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.bool_or(F.col("ts").isNotNull() & (F.col("n_verdicts") > 1)).alias(
            "has_conflict"
        ),
    )
    return pair_stats.filter(F.col("n_rows") > 1)


def find_unmatched_items(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return rated items missing from the catalogue, and catalogue items with no ratings."""
    rated_items = ratings.groupBy("item_id").agg(
        F.count("*").alias("n_ratings"), F.count_distinct("user_id").alias("n_users")
    )
    catalogue_items = catalogue.select(
        "item_id", "title", F.lit(True).alias("is_listed")
    )
    is_unknown = F.col("is_listed").isNull()
    is_unrated = F.col("n_ratings").isNull()
    problem = F.when(is_unknown, "not_in_catalogue").otherwise("never_rated")
    return (
        rated_items.join(catalogue_items, "item_id", "full")
        .filter(is_unknown | is_unrated)
        .select("item_id", problem.alias("problem"), "title", "n_ratings", "n_users")
        .fillna(0, ["n_ratings", "n_users"])
    )
