"""Counts and means of the rating matrix: overall, per user or item, and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.times import is_calendar_time, month_label, utc_month
from reelrank.sources.schemas import USER_ITEM_KEY

# 2^14 registers give distinct counts with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def explode_by_entity(
    ratings: DataFrame, *extra_cols: Column | str, with_global: bool = False
) -> DataFrame:
    """Explode each row into a user row and an item row, keyed by ``kind`` and ``entity_id``.

    This lets a single aggregation cover both users and items. ``with_global`` adds a third row
    with kind ``global`` and entity id 0.
    """
    id_cols = {"user": F.col("user_id"), "item": F.col("item_id")}
    if with_global:
        id_cols["global"] = F.lit(0).cast("long")
    entities = [
        F.struct(F.lit(kind).alias("kind"), id_cols[kind].alias("entity_id"))
        for kind in id_cols
    ]
    return ratings.select(F.inline(F.array(*entities)), *extra_cols)


def compute_rating_stats(ratings: DataFrame, group_key: str) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per user or per item."""
    return ratings.groupBy(group_key).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def global_mean(ratings: DataFrame) -> float | None:
    """Return the mean of all ratings, or None if there are no ratings."""
    return ratings.agg(F.avg("rating")).first()[0]


def compute_stats_with_bias(ratings: DataFrame, group_key: str) -> DataFrame:
    """Extend ``compute_rating_stats`` with ``bias``, the group mean minus the global mean."""
    overall_mean = ratings.agg(F.avg("rating")).scalar()
    return compute_rating_stats(ratings, group_key).withColumn(
        "bias", F.col("mean_rating") - overall_mean
    )


def summarize_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row with the matrix's size, maximum user id, global mean and density."""
    cells = ratings.groupBy(USER_ITEM_KEY).agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars")
    )
    n_users = F.count_distinct("user_id")
    n_items = F.count_distinct("item_id")
    return cells.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
        n_users.alias("n_users"),
        F.max("user_id").alias("max_user_id"),
        n_items.alias("n_items"),
        F.try_divide(F.sum("stars"), F.sum("n")).alias("global_mean"),
        F.try_divide(F.count("*"), n_users.cast("double") * n_items).alias("density"),
    )


def compute_monthly_drift(ratings: DataFrame) -> DataFrame:
    """Compute monthly volume, active and new users, new items, mean rating and running mean."""
    dated_ratings = _with_month(ratings)
    activity = (
        explode_by_entity(dated_ratings, "month", "rating")
        .groupBy("kind", "entity_id", "month")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    )
    # Both windows stay small: one row per month, and the supported range spans 1,560 months.
    is_new = F.col("month") == F.min("month").over(
        Window.partitionBy("kind", "entity_id")
    )
    running_window = Window.orderBy("month")
    is_user = F.col("kind") == "user"
    monthly_stats = (
        activity.withColumn("is_new", is_new)
        .groupBy("month")
        .agg(
            F.sum(F.when(is_user, F.col("n"))).alias("n_ratings"),
            F.sum(F.when(is_user, F.col("stars"))).alias("stars"),
            F.count_if(is_user).alias("n_users"),
            F.count_if(is_user & F.col("is_new")).alias("n_new_users"),
            F.count_if(~is_user & F.col("is_new")).alias("n_new_items"),
        )
    )
    return monthly_stats.select(
        month_label(F.col("month")).alias("rating_month"),
        "n_ratings",
        "n_users",
        "n_new_users",
        "n_new_items",
        (F.col("stars") / F.col("n_ratings")).alias("mean_rating"),
        (
            F.sum("stars").over(running_window)
            / F.sum("n_ratings").over(running_window)
        ).alias("running_mean"),
    )


def estimate_distinct_counts(ratings: DataFrame) -> DataFrame:
    """Estimate distinct users and items per month, per year and overall.

    A single scan builds monthly HyperLogLog sketches, which are merged for the longer periods.
    """
    monthly_sketches = (
        _with_month(ratings)
        .groupBy("month")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
            F.hll_sketch_agg("item_id", _HLL_LG_CONFIG_K).alias("items"),
        )
    )
    period_labels = F.array(
        month_label(F.col("month")), F.year("month").cast("string"), F.lit("all")
    )
    total_placeholder = ratings.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("time_span")
    )
    return (
        monthly_sketches.withColumn("time_span", F.explode(period_labels))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("time_span")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("approx_items"),
        )
    )


def _with_month(ratings: DataFrame) -> DataFrame:
    ts = F.col("ts")
    return ratings.filter(is_calendar_time(ts)).withColumn("month", utc_month(ts))
