"""Match score requests with the ratings that followed them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.joins import lookup_join
from reelrank.sources.schemas import USER_ITEM_KEY, RATING_COLUMNS


def with_outcomes(requests: DataFrame, ratings: DataFrame, horizon: int) -> DataFrame:
    """Add the user-item pair's first ``rating`` within ``horizon`` seconds from the request ``ts``.

    Also adds ``delay_seconds``; both are null if no rating matches. Ties within a second go to the
    higher rating. A direct join of requests and ratings would fan out on hot keys, so they are
    unioned into a timeline with one row per second, partitioned into periods of ``horizon``
    seconds. Each rating is replicated to its own period and the previous one.
    """
    period = F.floor(F.col("ts") / horizon)
    requested = requests.dropna(subset=USER_ITEM_KEY).select(
        *USER_ITEM_KEY, "ts", period.alias("period")
    )
    rated = ratings.select(
        *RATING_COLUMNS, F.explode(F.array(period, period - 1)).alias("period")
    )
    timeline = (
        rated.unionByName(requested, allowMissingColumns=True)
        .groupBy(*USER_ITEM_KEY, "period", "ts")
        .agg(
            F.max("rating").alias("rating"),
            F.bool_or(F.col("rating").isNull()).alias("is_asked"),
        )
    )
    desc_window = Window.partitionBy(*USER_ITEM_KEY, "period").orderBy(F.desc("ts"))
    rating_event = F.when(F.col("rating").isNotNull(), F.struct("ts", "rating"))
    outcomes = (
        timeline.withColumn(
            "next", F.last(rating_event, ignorenulls=True).over(desc_window)
        )
        .filter("is_asked")
        .select(
            *USER_ITEM_KEY,
            "ts",
            "next.rating",
            (F.col("next.ts") - F.col("ts")).alias("delay_seconds")
        )
        .filter(F.col("delay_seconds") <= horizon)
    )
    return lookup_join(requests, outcomes, [*USER_ITEM_KEY, "ts"], "left")
