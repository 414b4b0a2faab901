"""Streaming ingestion of ratings from text files and the rating updates feed."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.cleaning import latest_per_pair, find_unusable_ratings, usable
from reelrank.sources.line_formats import RATINGS_DAT
from reelrank.sources.schemas import USER_ITEM_KEY, SCHEMAS
from reelrank.storage.outputs import Append, Upsert
from reelrank.streaming.runtime import Pace, StreamJob, deduplicate_stream


def stream_load_ratings(
    spark: SparkSession, path: str, output_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream a folder of ``::``-delimited rating files and append deduplicated rows to ``ratings``.

    Malformed lines are written to ``quarantine`` with their source file and rejection reason.
    """
    job = StreamJob(spark, output_dir, pace)
    job.output.declare("ratings", SCHEMAS["ratings"])
    lines_df = job.watch_text(path)
    job.set_aside("quarantine", RATINGS_DAT.rejected(lines_df))
    job.run(
        deduplicate_stream(RATINGS_DAT.accepted(lines_df)),
        lambda batch_df: {"ratings": Append(batch_df)},
    )
    return job.output.read("ratings")


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest rating for each user-item pair in the feed into ``ratings``.

    Ratings are ordered by event time, not arrival time. Invalid rows are written to ``quarantine``.
    """
    job = StreamJob(spark, output_dir, pace)
    job.output.declare("ratings", SCHEMAS["ratings"])
    updates_df = job.watch_table(data_dir, "rating_updates")
    job.set_aside("quarantine", find_unusable_ratings(updates_df))
    job.run(
        latest_per_pair(usable(updates_df)),
        lambda batch_df: {"ratings": Upsert(batch_df, USER_ITEM_KEY)},
    )
    return job.output.read("ratings")
