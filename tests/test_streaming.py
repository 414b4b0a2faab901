"""Streams end with the batch answer, whatever the arrival order, batches and stops."""

import os
import shutil
import time
from datetime import datetime
from pathlib import Path
from random import Random

import numpy as np
import pytest
from reelrank.streaming import (
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
)
from reelrank.streaming.runtime import Pace
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    crash_at_commit,
    append_rows,
    to_sorted_rows,
    run_sql,
    session_settings,
    write_lines,
)

ONE_FILE_PER_BATCH = Pace(max_batch_bytes=1)
UPDATE_TABLES = ["rating_updates"]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def split_into_shuffled_batches(data_dir, table):
    rows = to_sorted_rows(run_sql(data_dir, f"FROM {table}"))
    Random(7).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def copy_static_tables(data_dir, folder, streamed):
    for table in {"ratings", "movies"}.difference(streamed):
        shutil.copytree(Path(data_dir, f"{table}.parquet"), folder / f"{table}.parquet")


@pytest.mark.parametrize(
    ("job", "definitions", "streamed"),
    [
        (ingestion.stream_latest_ratings, ingestion_sql, UPDATE_TABLES),
        (monitoring.stream_item_stats, monitoring_sql, UPDATE_TABLES),
        (monitoring.stream_hourly_activity, monitoring_sql, UPDATE_TABLES),
        (monitoring.stream_support_reached, monitoring_sql, ["ratings"]),
        (monitoring.stream_error_monitor, monitoring_sql, UPDATE_TABLES),
        (
            monitoring.stream_request_outcomes,
            monitoring_sql,
            [*UPDATE_TABLES, "score_requests"],
        ),
    ],
)
def test_stops_around_a_commit_lose_and_repeat_nothing(
    spark, awkward_dir, tmp_path, output_dir, job, definitions, streamed
):
    def run():
        return job(spark, str(tmp_path), output_dir, ONE_FILE_PER_BATCH)

    copy_static_tables(awkward_dir, tmp_path, streamed)
    thirds = {
        table: split_into_shuffled_batches(awkward_dir, table) for table in streamed
    }
    for table in streamed:
        append_rows(tmp_path, table, thirds[table].pop())
    run()
    for table in streamed:
        for rows in thirds[table]:
            append_rows(tmp_path, table, rows)
    for after_writing in (False, True):
        with crash_at_commit(after_writing=after_writing):
            run()
    assert_matches_sql(run(), awkward_dir, getattr(definitions, job.__name__.upper()))


def test_watched_folder_takes_each_rating_once(spark, tmp_path, output_dir):
    # The malformed lines are made up for the test.
    path = write_lines(tmp_path / "in", "b.dat", ["1::2::4::5", "1::2::4::5", "1::2"])
    ingestion.stream_load_ratings(spark, path, output_dir)
    write_lines(tmp_path / "in", "a.dat", ["01:: 2::4.0::5", "1::2::4::6", ""])
    os.utime(tmp_path / "in" / "a.dat", (0, 0))
    stored = ingestion.stream_load_ratings(spark, path, output_dir)
    assert_rows_equal(stored, [(1, 2, 4.0, 5), (1, 2, 4.0, 6)])
    quarantine = spark.read.parquet(f"{output_dir}/quarantine")
    reasons = quarantine.selectExpr("right(file_name, 5)", "reason")
    assert_rows_equal(reasons, [("a.dat", "blank"), ("b.dat", "field_count")])


def test_rows_over_a_day_late_go_to_the_side_output(spark, tmp_path, output_dir):
    arrival = datetime(1970, 1, 3, microsecond=999_999)
    in_time = (1, 1, 4.0, 86_400, arrival)
    too_late = (1, 2, 2.0, 86_399, arrival)
    append_rows(tmp_path, "rating_updates", [in_time, too_late])
    hours = monitoring.stream_hourly_activity(spark, str(tmp_path), output_dir)
    assert_rows_equal(hours, [(86_400, 1, 1, 4.0)])
    assert_rows_equal(spark.read.parquet(f"{output_dir}/late"), [too_late])


def test_a_job_may_start_before_any_file_has_arrived(spark, tmp_path):
    (tmp_path / "rating_updates.parquet").mkdir()
    assert monitoring.stream_item_stats(spark, str(tmp_path)).isEmpty()


def test_a_failing_query_ends_a_job_that_would_run_on(spark, data_dir):
    with crash_at_commit():
        ingestion.stream_latest_ratings(spark, data_dir, pace=Pace(interval="1 second"))
    assert not spark.streams.active
