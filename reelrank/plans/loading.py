"""Load directories of text exports into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.updates import last_listing, merge_catalogues
from reelrank.sources.line_formats import (
    MOVIES_CSV,
    MOVIES_DAT,
    RATINGS_DAT,
    TAGS_DAT,
    LineFormat,
)
from reelrank.sources.text_files import read_lines
from reelrank.storage.outputs import OutputFolder, Replace, Upsert
from reelrank.storage.scratch import materialize


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


def load_ratings_dat(
    spark: SparkSession, path: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load ``user::item::rating::ts`` files into the ``ratings`` table.

    Malformed lines are written to ``quarantine`` with their file name and rejection reason. In
    ``strict`` mode, they fail the load before anything is written. A rerun overwrites both tables.
    The other loaders behave the same way.
    """
    return _load_lines(
        read_lines(spark, path), RATINGS_DAT, "ratings", output_dir, strict
    )


def load_tags_dat(
    spark: SparkSession, path: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load ``user::item::tag::ts`` files into the ``movie_tags`` table, keeping tags verbatim."""
    return _load_lines(
        read_lines(spark, path), TAGS_DAT, "movie_tags", output_dir, strict
    )


def load_movies_dat(
    spark: SparkSession, path: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load ``item::title::genres`` files into the ``movies`` table, treating quotes as literals."""
    return _load_lines(
        read_lines(spark, path), MOVIES_DAT, "movies", output_dir, strict
    )


def load_movies_csv(
    spark: SparkSession, path: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load CSV catalogue files into the ``movies`` table, unquoting fields and dropping headers."""
    return _load_lines(
        read_lines(spark, path), MOVIES_CSV, "movies", output_dir, strict
    )


def merge_catalogue_releases(
    spark: SparkSession, old_path: str, new_path: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a CSV catalogue release into the stored ``::`` release and return per-row outcomes.

    The first run initializes ``movies`` from the old release. Each release is deduplicated by
    keeping the last line per item, with files ordered by name.
    """
    output = OutputFolder(spark, output_dir)
    if "movies" not in output:
        old_release, rejected = MOVIES_DAT.sort_out(
            read_lines(spark, old_path), "line_id"
        )
        output.commit(
            movies=Replace(last_listing(old_release)), old_quarantine=Replace(rejected)
        )
    new_release, rejected = MOVIES_CSV.sort_out(read_lines(spark, new_path), "line_id")
    merged = materialize(
        merge_catalogues(output.read("movies"), last_listing(new_release))
    )
    changed = merged.filter(F.col("outcome").isin("inserted", "updated")).drop(
        "outcome"
    )
    output.commit(movies=Upsert(changed, ["item_id"]), new_quarantine=Replace(rejected))
    return merged


def _load_lines(
    lines: DataFrame,
    line_format: LineFormat,
    table: str,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    accepted, rejected = line_format.sort_out(lines)
    if strict and (line := rejected.first()):
        raise MalformedLineError(
            f"{line.reason} in {line.file_name}: {line.raw_line!r}"
        )
    output = OutputFolder(lines.sparkSession, output_dir)
    return output.publish(table, accepted, quarantine=Replace(rejected))
