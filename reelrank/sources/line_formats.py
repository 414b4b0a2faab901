"""Line formats for rating, tag and catalogue exports.

Lines are parsed with column expressions instead of Spark's CSV reader, which skips empty lines,
repairs bad quoting and does not report why a line failed. Here every line is either accepted or
rejected with a reason, in both batch and streaming jobs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_valid_rating
from reelrank.storage.scratch import materialize_compact

STATUS_OK = "ok"

_QUARANTINE_COLUMNS = ("file_name", "raw_line")
_INTEGER_PATTERN = r"\A *+[0-9]{1,18}+ *+\z"
_DECIMAL_PATTERN = r"\A *+[0-9]++(?:\.[0-9]++)? *+\z"
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def _parse_rating(text: Column) -> Column:
    rating = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_valid_rating(rating), rating)


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def _split_dat_line(line: Column, n_fields: int) -> Column:
    return F.split(line, "::", n_fields + 1)


def _split_csv_line(line: Column, n_fields: int) -> Column:
    record_pattern = r"\A" + ",".join([_CSV_FIELD_PATTERN] * n_fields) + r"\z"
    fields = [
        F.regexp_extract(line, record_pattern, group + 1) for group in range(n_fields)
    ]
    has_valid_quoting = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    unquoted = F.when(line.rlike(record_pattern), F.array(*map(_unquote, fields)))
    return unquoted.when(has_valid_quoting, F.array())


def _unquote(field: Column) -> Column:
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


@dataclass(frozen=True)
class Field:
    """A field definition. If ``fault`` is set, a null value rejects the line with that reason."""

    name: str
    convert: Callable[[Column], Column]
    fault: str | None = None


@dataclass(frozen=True)
class LineFormat:
    """Parser that converts the lines of one file format into typed rows.

    ``cut`` splits a line into an array of fields. The array's length differs from ``len(fields)``
    if the field count is wrong, and the result is null if the quoting is invalid.
    """

    cut: Callable[[Column, int], Column]
    fields: tuple[Field, ...]
    header: str | None = None

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed fields and a ``status``: ``ok`` or the first error. Headers are dropped."""
        line, tokens = F.col("raw_line"), F.col("_pieces")
        if self.header is not None:
            lines = lines.filter(line != self.header)
        typed_columns = {
            field.name: field.convert(F.get(tokens, i))
            for i, field in enumerate(self.fields)
        }
        status = (
            F.when(F.trim(line) == "", "blank")
            .when(tokens.isNull(), "bad_quoting")
            .when(F.size(tokens) != len(self.fields), "field_count")
        )
        for field in self.fields:
            if field.fault:
                status = status.when(F.col(field.name).isNull(), field.fault)
        # Wrap the split in a generator (explode) so it is evaluated once. As a plain column it
        # would be inlined into each branch of a filter on the status.
        tokens_expr = F.explode(F.array(self.cut(line, len(self.fields))))
        return (
            lines.withColumn("_pieces", tokens_expr)
            .withColumns(typed_columns)
            .withColumn("status", status.otherwise(STATUS_OK))
            .drop("_pieces")
        )

    def accepted(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the valid lines as typed rows, keeping ``passthrough_cols`` from ``lines``."""
        return self._sound(self.parse(lines), passthrough_cols)

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the ``file_name``, ``raw_line`` and ``reason`` of each malformed line."""
        return _select_malformed_lines(self.parse(lines))

    def sort_out(
        self, lines: DataFrame, *passthrough_cols: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split a batch into ``accepted`` and ``rejected`` rows, parsing its lines only once."""
        is_malformed = F.col("status") != STATUS_OK
        quarantine_cols = [
            F.when(is_malformed, F.col(name)).alias(name)
            for name in _QUARANTINE_COLUMNS
        ]
        field_names = [field.name for field in self.fields]
        columns = [*field_names, *passthrough_cols, *quarantine_cols, "status"]
        parsed = materialize_compact(self.parse(lines).select(columns))
        return self._sound(parsed, passthrough_cols), _select_malformed_lines(parsed)

    def _sound(self, parsed: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        field_names = [field.name for field in self.fields]
        return parsed.filter(F.col("status") == STATUS_OK).select(
            *field_names, *passthrough_cols
        )


def _select_malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") != STATUS_OK).select(
        *_QUARANTINE_COLUMNS, F.col("status").alias("reason")
    )


_USER_FIELD = Field("user_id", _parse_integer, "bad_id")
_ITEM_FIELD = Field("item_id", _parse_integer, "bad_id")
_RATING_FIELD = Field("rating", _parse_rating, "bad_rating")
_TIMESTAMP_FIELD = Field("ts", _parse_integer, "bad_ts")
_MOVIE_FIELDS = (
    _ITEM_FIELD,
    Field("title", _null_if_empty),
    Field("genres", _null_if_empty),
)

RATINGS_DAT = LineFormat(
    _split_dat_line, (_USER_FIELD, _ITEM_FIELD, _RATING_FIELD, _TIMESTAMP_FIELD)
)
TAGS_DAT = LineFormat(
    _split_dat_line,
    (_USER_FIELD, _ITEM_FIELD, Field("tag", _null_if_empty), _TIMESTAMP_FIELD),
)
MOVIES_DAT = LineFormat(_split_dat_line, _MOVIE_FIELDS)
MOVIES_CSV = LineFormat(_split_csv_line, _MOVIE_FIELDS, header="movieId,title,genres")
