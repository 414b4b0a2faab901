"""Tests for approximation and ML jobs, checked against exact results and holdout accuracy."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from reelrank.operators import pairs
from reelrank.operators.content import with_predicted_mean
from reelrank.operators.partners import NeighborSearch
from reelrank.plans import matrix, preparation, tags
from reelrank.plans.inputs_sql import DATED_RATINGS_CTES, VALID_RATINGS_CTE
from tests.helpers import assert_rows_equal, create_df, to_sorted_rows, run_sql


def assert_rank_within_tolerance(value, sorted_values, target_rank, tolerance):
    min_rank = bisect_left(sorted_values, value - 1e-9) + 1
    max_rank = bisect_right(sorted_values, value + 1e-9)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_approx_cutpoints_are_within_rank_tolerance(spark, data_dir):
    timestamps = run_sql(
        data_dir, f"WITH {VALID_RATINGS_CTE} SELECT ts FROM used ORDER BY ts"
    )["ts"].to_pylist()
    cutpoints = to_sorted_rows(preparation.approx_time_cutpoints(spark, data_dir))
    assert [row[:2] for row in cutpoints] == [
        (60, len(timestamps)),
        (80, len(timestamps)),
    ]
    for percent, n_rows, ts in cutpoints:
        assert_rank_within_tolerance(
            ts, timestamps, percent * n_rows // 100, 0.001 * n_rows + 1
        )


def test_approx_distinct_counts_are_within_five_percent(spark, awkward_dir):
    query = f"""WITH {DATED_RATINGS_CTES}
        SELECT span, count(*), count(DISTINCT user_id), count(DISTINCT item_id)
        FROM (SELECT *, unnest([strftime(moment, '%Y-%m'), strftime(moment, '%Y'), 'all']) AS span
              FROM dated)
        GROUP BY ALL"""
    exact_rows = to_sorted_rows(run_sql(awkward_dir, query))
    approx_rows = to_sorted_rows(matrix.approx_distinct_raters(spark, awkward_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_rare_tag_in_large_vocabulary_affects_prediction(spark):
    schema = "item_id long, genres string, mean_rating double, is_training boolean"
    movie_rows = [(item_id, None, 3.0, True) for item_id in range(1, 700)]
    movie_rows += [
        (0, None, 5.0, True),
        (900, None, None, False),
        (901, None, None, False),
    ]
    tag_rows = [
        (1, item_id, f"tag {item_id + n}", 0)
        for item_id in range(1, 700)
        for n in range(6)
    ]
    tag_rows += [(1, 0, "rare", 0), (1, 900, "rare", 0)]
    predictions = with_predicted_mean(
        create_df(spark, movie_rows, schema), create_df(spark, tag_rows, "movie_tags")
    )
    tagged, untagged = predictions.where("NOT is_training").orderBy("item_id").collect()
    assert tagged.predicted_mean > untagged.predicted_mean + 0.1


def test_content_model_beats_mean_baseline_on_cold_items(spark, data_dir):
    movies = tags.cold_item_mean_model(spark, data_dir).toArrow().to_pandas()
    cold_items = movies[~movies.is_training & (movies.n_ratings > 0)]
    baseline_mse = (
        (cold_items.mean_rating - movies[movies.is_training].mean_rating.mean()) ** 2
    ).mean()
    assert len(movies) == len(run_sql(data_dir, "FROM movies"))
    assert movies.predicted_mean.between(0.5, 5).all()
    assert (
        (cold_items.mean_rating - cold_items.predicted_mean) ** 2
    ).mean() < 0.9 * baseline_mse


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], 2.75),
        ([(1, None, 4.0, True)], 4.0),
        ([(1, "Spy", 4.0, True)], 4.0),
        ([(1, None, 4.0, True), (2, "", 3.0, True)], 3.5),
        ([(1, "Spy", 4.0, True), (2, "Fable", 4.0, True)], 4.0),
    ],
    ids=[
        "no films",
        "no labels",
        "one film",
        "two films without labels",
        "equal means",
    ],
)
def test_content_model_handles_degenerate_training_data(spark, training, expected):
    schema = "item_id long, genres string, mean_rating double, is_training boolean"
    movies = create_df(spark, [*training, (9, "spy|Fable", 1.0, False)], schema)
    predictions = with_predicted_mean(movies, create_df(spark, [], "movie_tags"))
    assert_rows_equal(
        predictions.where("item_id = 9").select("predicted_mean"), [(expected,)]
    )
