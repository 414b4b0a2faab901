"""Tests for temporal splits, sorting and sampling."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from reelrank.operators.cleaning import (
    fingerprint,
    sample_pairs,
    find_unusable_ratings,
    usable,
)
from reelrank.operators.splitting import (
    TimeSplit,
    InsufficientRatingsError,
    compute_time_cutpoints,
)
from reelrank.plans import preparation
from reelrank.sources.tables import read_table
from reelrank.storage.outputs import OutputFolder
from tests.helpers import (
    assert_rows_equal,
    append_rows,
    create_df,
    to_sorted_rows,
    session_settings,
)
from tests.samples import SAMPLE_RATING_ROWS

rng = Random(1)
TIMESTAMP_CASES = {
    "usual": [rng.randrange(8 * 10**8, 13 * 10**8) for _ in range(500)],
    "one bucket": [10**9 + rng.randrange(50) for _ in range(500)],
    "all equal": [7] * 20,
    "microseconds": [10**15 + rng.randrange(10**14) for _ in range(500)],
    "clustered": [
        base + rng.randrange(10**6) for base in (2**40, 2**62) for _ in range(200)
    ],
    "extremes": [
        -(2**63),
        1 - 2**63,
        -70_000,
        -1,
        0,
        2**32 - 1,
        2**32,
        2**63 - 2,
        2**63 - 1,
    ]
    * 2,
}


@pytest.mark.parametrize("times", TIMESTAMP_CASES.values(), ids=list(TIMESTAMP_CASES))
def test_time_cutpoints_match_full_sort(spark, times):
    percentiles = [10, 20, 60, 61, 80, 100]
    expected = [
        sorted(times)[percentile * len(times) // 100 - 1] for percentile in percentiles
    ]
    assert (
        compute_time_cutpoints(create_df(spark, zip(times), "ts long"), percentiles)
        == expected
    )


def test_ties_go_to_later_split_and_timestamps_compare_numerically(spark):
    ratings = create_df(spark, SAMPLE_RATING_ROWS)
    assert_rows_equal(
        TimeSplit.of(ratings).sizes(ratings),
        [
            ("train", None, 999_999_999, 6, 3, 3),
            ("validation", 999_999_999, 1_000_000_000, 2, 2, 2),
            ("test", 1_000_000_000, None, 4, 4, 3),
            ("all", None, None, 12, 5, 5),
        ],
    )


@pytest.mark.parametrize("n_rows", [0, 1])
def test_fewer_than_two_ratings_cannot_be_split(spark, n_rows):
    with pytest.raises(InsufficientRatingsError):
        TimeSplit.of(create_df(spark, SAMPLE_RATING_ROWS[:n_rows]))


def test_split_partition_can_be_read_independently(spark, tmp_path, output_dir):
    append_rows(tmp_path, "ratings", SAMPLE_RATING_ROWS)
    for _ in range(2):
        preparation.temporal_split(spark, str(tmp_path), output_dir)
    output = OutputFolder(spark, output_dir)
    (table_path,) = output.paths("ratings")
    assert_rows_equal(
        spark.read.parquet(f"{table_path}/split=validation"), SAMPLE_RATING_ROWS[6:8]
    )
    assert output.notes["cuts"] == {
        "validation_from": 999_999_999,
        "test_from": 1_000_000_000,
    }


def test_output_files_are_globally_sorted_and_balanced_despite_duplicates(
    spark, awkward_dir, output_dir
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        result = preparation.sort_by_time(spark, awkward_dir, output_dir)
    sorted_table = result.toArrow().sort_by("row_no")
    (table_path,) = OutputFolder(spark, output_dir).paths("ratings")
    timestamps_by_file = [
        pq.read_table(path)["ts"].to_pylist()
        for path in sorted(Path(table_path).glob("part-*"))
    ]
    timestamps = sum(timestamps_by_file, [])
    assert timestamps == sorted(timestamps) == sorted_table["ts"].to_pylist()
    assert sorted_table["row_no"].to_pylist() == list(range(1, len(timestamps) + 1))
    assert max(map(len, timestamps_by_file)) < len(timestamps) / 4


def test_every_row_is_valid_or_has_rejection_reason(spark, awkward_dir):
    ratings = read_table(spark, awkward_dir, "ratings")
    assert_rows_equal(
        usable(ratings).union(find_unusable_ratings(ratings).drop("reason")),
        to_sorted_rows(ratings),
    )


def test_samples_depend_on_the_seed_but_not_on_partitioning(spark, data_dir):
    ratings = read_table(spark, data_dir, "ratings")
    sample_fingerprint = fingerprint(sample_pairs(ratings, 0.1, seed=1))
    assert (
        fingerprint(sample_pairs(ratings.repartition(5), 0.1, seed=1))
        == sample_fingerprint
    )
    assert fingerprint(sample_pairs(ratings, 0.1, seed=2)) != sample_fingerprint


def test_fingerprint_distinguishes_null_positions(spark):
    left = [(1, None, 3.0, 4)]
    right = [(None, 1, 3.0, 4)]
    assert fingerprint(create_df(spark, left)) != fingerprint(create_df(spark, right))
