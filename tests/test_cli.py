"""Tests for the command-line interface."""

import inspect

import pytest

from reelrank.cli import discover_jobs, build_parser, get_job_kwargs, main
from reelrank.operators.als import AlsSettings
from tests.helpers import assert_rows_equal, append_rows
from tests.samples import SAMPLE_RATING_ROWS


def parse_job_arguments(command: str) -> dict:
    args = build_parser().parse_args(command.split())
    return get_job_kwargs(discover_jobs()[args.job], args)


def test_every_job_has_help_and_takes_spark_as_first_parameter():
    parser = build_parser()
    for name, job in discover_jobs().items():
        assert next(iter(inspect.signature(job).parameters)) == "spark"
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])


def test_settings_preserve_job_specific_defaults():
    job_kwargs = parse_job_arguments(
        "normalized_als_comparison --data-dir d --seed 7 --weighting swapped"
    )
    assert job_kwargs["settings"] == AlsSettings(rank=10, regularization=0.01, seed=7)
    assert (job_kwargs["weighting"], job_kwargs["output_dir"]) == ("swapped", None)


def test_parses_lists_profiles_and_flags():
    command = "recommend_profile_from_files --ratings-path r --catalogue-path c --profile 7:4 9:0.5"
    assert parse_job_arguments(command)["profile"] == {7: 4.0, 9: 0.5}
    assert parse_job_arguments("als_grid_search --data-dir d --ranks 2 4")["ranks"] == [
        2,
        4,
    ]
    assert parse_job_arguments("load_ratings_dat --path p --strict")["strict"]


def test_result_is_saved_and_printed(spark, tmp_path, output_dir, capsys):
    append_rows(tmp_path, "ratings", SAMPLE_RATING_ROWS)
    main(
        [
            "preview_ratings",
            "--data-dir",
            str(tmp_path),
            "--n-rows",
            "1",
            "--save-to",
            output_dir,
        ]
    )
    assert_rows_equal(spark.read.parquet(output_dir), [(1, *SAMPLE_RATING_ROWS[0])])
    assert "900000000" in capsys.readouterr().out
