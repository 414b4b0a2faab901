"""Streaming metrics for items, user activity and prediction quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.defaults import MIN_SUPPORT
from reelrank.functions.ratings import squared_error
from reelrank.functions.times import DAY, HOUR, epoch_seconds
from reelrank.operators import updates
from reelrank.operators.cleaning import usable
from reelrank.operators.feedback import with_outcomes
from reelrank.operators.ordering import top_per_group
from reelrank.plans.inputs import load_or_fit_bias_model
from reelrank.sources.schemas import USER_ITEM_KEY, RATING_COLUMNS, SCHEMAS
from reelrank.storage.outputs import Append, Change, Upsert
from reelrank.storage.scratch import materialize
from reelrank.streaming.runtime import Pace, StreamJob, deduplicate_stream

_ITEMS = (
    "item_id long, n_ratings long, rating_sum double, mean_rating double, last_ts long"
)
_HOURS = "hour_start long, n_ratings long, n_users long, rating_sum double, mean_rating double"
_DAYS = "received_day date, n_total long, n_scored long, error_sum double, mse double, rmse double"
_PROGRESS = "item_id long, n_ratings long, earliest array<long>"
_ELIGIBLE = "item_id long, first_ts long, reached_ts long, n_ratings long"
_OUTCOMES = "request_id long, user_id long, item_id long, ts long, rating double, delay_seconds long"


def stream_item_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each item's rater count and mean rating in ``items``.

    An updated rating replaces the previous one. The current ``ratings`` are also stored, so each
    micro-batch only applies its deltas to the totals.
    """
    job = StreamJob(spark, output_dir, pace)
    job.output.declare("ratings", SCHEMAS["ratings"])
    job.output.declare("items", _ITEMS)

    def process_batch(batch_df: DataFrame) -> dict[str, Change]:
        changes_df = updates.pending_changes(job.output, batch_df)
        increments_df = updates.as_increments(changes_df).withColumnRenamed(
            "ts", "last_ts"
        )
        totals_df = updates.with_stored(
            job.output, "items", increments_df, "item_id"
        ).agg(*updates.mean_totals(), F.max("last_ts").alias("last_ts"))
        items_upsert = Upsert(totals_df, ["item_id"], bucket_by="item_id")
        return {"ratings": updates.as_upsert(changes_df), "items": items_upsert}

    job.run(
        usable(job.watch_table(data_dir, "rating_updates")).select(RATING_COLUMNS),
        process_batch,
    )
    return (
        job.output.read("items")
        .drop("rating_sum")
        .withColumnRenamed("n_ratings", "n_raters")
    )


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    max_delay_seconds: int = DAY,
) -> DataFrame:
    """Maintain distinct rating and user counts and mean rating per event-time hour in ``hours``.

    Rows received more than ``max_delay_seconds`` after their event time go to ``late`` instead.
    Lateness is computed from each row's own timestamps, so it does not depend on batch boundaries.
    """
    job = StreamJob(spark, output_dir, pace)
    job.output.declare("hours", _HOURS)

    def process_batch(batch_df: DataFrame) -> dict[str, Change]:
        increments_df = batch_df.groupBy("hour_start").agg(
            F.count("event").alias("n_ratings"),
            F.count_if(F.col("event").isNull()).alias("n_users"),
            F.sum("event.rating").alias("rating_sum"),
        )
        totals_df = updates.with_stored(
            job.output, "hours", increments_df, "hour_start"
        ).agg(*updates.mean_totals(), F.sum("n_users").alias("n_users"))
        return {"hours": Upsert(totals_df, ["hour_start"])}

    updates_df = usable(job.watch_table(data_dir, "rating_updates"))
    is_late = F.col("ts") < epoch_seconds(F.col("received_at")) - max_delay_seconds
    hour_start = (F.col("ts") - F.pmod("ts", F.lit(HOUR))).alias("hour_start")
    # Explode each row into its rating event and a null event marking the user as active that hour.
    # Deduplicating these gives both distinct counts with a single stateful operator.
    event = F.explode(F.array(F.struct("item_id", "rating", "ts"), F.lit(None))).alias(
        "event"
    )
    job.set_aside("late", updates_df.filter(is_late))
    job.run(
        deduplicate_stream(
            updates_df.filter(~is_late).select(hour_start, "user_id", event)
        ),
        process_batch,
    )
    return job.output.read("hours").drop("rating_sum")


def stream_support_reached(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Track which items have reached ``min_support`` ratings, and when, in ``eligible``.

    Per-item state is limited to the rating count and the ``min_support`` earliest timestamps.
    """
    job = StreamJob(spark, output_dir, pace)
    job.output.declare("progress", _PROGRESS)
    job.output.declare("eligible", _ELIGIBLE)
    key = ["item_id"]

    def process_batch(batch_df: DataFrame) -> dict[str, Change]:
        counts_df = batch_df.groupBy(key).agg(F.count("*").alias("n_ratings"))
        earliest_df = top_per_group(batch_df, key, ["ts"], min_support)
        timestamps_df = earliest_df.groupBy(key).agg(
            F.collect_list("ts").alias("earliest")
        )
        earliest_timestamps = F.slice(
            F.sort_array(F.flatten(F.collect_list("earliest"))), 1, min_support
        )
        progress_df = materialize(
            updates.with_stored(
                job.output, "progress", counts_df.join(timestamps_df, key), *key
            ).agg(
                F.sum("n_ratings").alias("n_ratings"),
                earliest_timestamps.alias("earliest"),
            )
        )
        eligible_df = progress_df.filter(F.col("n_ratings") >= min_support).select(
            "item_id",
            F.array_min("earliest").alias("first_ts"),
            F.array_max("earliest").alias("reached_ts"),
            "n_ratings",
        )
        return {
            "progress": Upsert(progress_df, key, bucket_by="item_id"),
            "eligible": Upsert(eligible_df, key),
        }

    job.run(
        usable(job.watch_table(data_dir, "ratings")).select("item_id", "ts"),
        process_batch,
    )
    return job.output.read("eligible")


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the bias model's daily prediction error on incoming ratings in ``days``.

    The model is fitted on historical ratings. Rising error or falling prediction coverage
    indicates that it needs retraining.
    """
    job = StreamJob(spark, output_dir, pace)
    job.output.declare("days", _DAYS)
    bias_model = load_or_fit_bias_model(job.output, data_dir)

    def process_batch(batch_df: DataFrame) -> dict[str, Change]:
        increments_df = materialize(
            bias_model.predict(batch_df)
            .groupBy(F.col("received_at").cast("date").alias("received_day"))
            .agg(
                F.count("*").alias("n_total"),
                F.count("prediction").alias("n_scored"),
                F.sum(squared_error("prediction")).alias("error_sum"),
            )
        )
        totals_df = updates.with_stored(
            job.output, "days", increments_df, "received_day"
        ).agg(
            *(F.sum(name).alias(name) for name in ("n_total", "n_scored", "error_sum"))
        )
        mse = F.try_divide("error_sum", "n_scored")
        daily_metrics_df = totals_df.withColumns({"mse": mse, "rmse": F.sqrt(mse)})
        return {"days": Upsert(daily_metrics_df, ["received_day"])}

    job.run(usable(job.watch_table(data_dir, "rating_updates")), process_batch)
    return job.output.read("days").drop("error_sum")


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    horizon_seconds: int = DAY,
) -> DataFrame:
    """Maintain ``outcomes``: each score request and its rating, if any, within ``horizon_seconds``.

    Either side of the join may arrive first or arbitrarily late, so each request is written
    immediately and re-evaluated whenever a rating arrives for its user-item pair.
    """
    job = StreamJob(spark, output_dir, pace)
    job.output.declare("ratings", SCHEMAS["ratings"])
    job.output.declare("outcomes", _OUTCOMES)
    request_columns = ["request_id", *USER_ITEM_KEY, "ts"]

    def process_batch(batch_df: DataFrame) -> dict[str, Change]:
        is_request = F.col("request_id").isNotNull()
        new_requests_df = batch_df.filter(is_request).select(request_columns)
        new_ratings_df = batch_df.filter(~is_request).select(RATING_COLUMNS)
        affected_outcomes_df = job.output.read(
            "outcomes", matching=new_ratings_df.select(USER_ITEM_KEY)
        )
        requests_df = materialize(
            new_requests_df.union(
                affected_outcomes_df.select(request_columns)
            ).distinct()
        )
        stored_ratings_df = job.output.read(
            "ratings", matching=requests_df.select(USER_ITEM_KEY)
        )
        outcomes_df = with_outcomes(
            requests_df, new_ratings_df.union(stored_ratings_df), horizon_seconds
        )
        return {
            "ratings": Append(new_ratings_df, bucket_by="user_id"),
            "outcomes": Upsert(outcomes_df, ["request_id"], bucket_by="user_id"),
        }

    request_log_df = job.watch_table(data_dir, "score_requests")
    request_events_df = request_log_df.withColumn(
        "ts", epoch_seconds(F.col("requested_at"))
    ).select(request_columns)
    updates_df = usable(job.watch_table(data_dir, "rating_updates")).select(
        RATING_COLUMNS
    )
    job.run(
        request_events_df.unionByName(updates_df, allowMissingColumns=True),
        process_batch,
    )
    return job.output.read("outcomes").drop("ts")
