"""Tests for shuffle and storage size when building one user's recommendations from rating files."""

import gzip
from pathlib import Path

import numpy as np

from reelrank.operators.als import AlsSettings, FactorModel
from reelrank.sources.line_formats import RATINGS_DAT
from reelrank.sources.text_files import read_lines
from reelrank.storage import files
from reelrank.storage.scratch import materialize
from tests.helpers import (
    assert_rows_equal,
    create_df,
    measured,
    to_sorted_rows,
    write_lines,
)
from tests.samples import matrix_to_ratings

FAST_ALS_SETTINGS = AlsSettings(iterations=2)

_random = np.random.default_rng(0)
RATINGS = matrix_to_ratings(
    _random.integers(1, 11, (900, 120)) / 2 * (_random.random((900, 120)) < 0.1)
)


def test_user_subset_model_matches_full_model_without_shuffling_factors(spark):
    ratings = create_df(spark, RATINGS)
    user_ids = [RATINGS[0][0], RATINGS[-1][0]]
    users = create_df(
        spark, [(user,) for user in [*user_ids, *user_ids, -1, None]], "user_id long"
    )
    full_model = FactorModel.fit(ratings, FAST_ALS_SETTINGS)
    subset_model = FactorModel.fit(
        ratings, FAST_ALS_SETTINGS, store=False, for_users=users
    )
    with measured(spark) as metrics:
        actual = subset_model.users.toArrow()
    assert_rows_equal(
        actual,
        [row for row in to_sorted_rows(full_model.users) if row[0] in user_ids],
        1e-6,
    )
    assert_rows_equal(subset_model.items, to_sorted_rows(full_model.items), 1e-6)
    assert len(actual) == 2 and metrics.n_bytes == 0


def test_parsed_lines_use_less_storage_than_plain_materialized_table(spark, tmp_path):
    rows = [(*row[:3], 10**9 + 7 * i) for i, row in enumerate(RATINGS)]
    path = write_lines(tmp_path, "a.dat", ["::".join(map(str, row)) for row in rows])
    valid_df, _ = RATINGS_DAT.sort_out(read_lines(spark, path))
    compact_bytes, plain_bytes = (
        sum(files.get_folder_size(spark, file_path) for file_path in df.inputFiles())
        for df in (valid_df, materialize(valid_df))
    )
    assert_rows_equal(valid_df, rows)
    assert compact_bytes < 0.75 * plain_bytes
