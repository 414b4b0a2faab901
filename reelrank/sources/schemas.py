"""Schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

USER_ITEM_KEY = ["user_id", "item_id"]
RATING_COLUMNS = [*USER_ITEM_KEY, "rating", "ts"]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_USER_ITEM_TYPES = {"user_id": LongType(), "item_id": LongType()}
_RAW_LINES_SCHEMA = _build_schema(
    line_id=LongType(), file_name=StringType(), raw_line=StringType()
)

SCHEMAS = {
    "ratings": _build_schema(**_USER_ITEM_TYPES, rating=DoubleType(), ts=LongType()),
    "movies": _build_schema(
        item_id=LongType(), title=StringType(), genres=StringType()
    ),
    "movie_tags": _build_schema(**_USER_ITEM_TYPES, tag=StringType(), ts=LongType()),
    "new_user_ratings": _build_schema(**_USER_ITEM_TYPES, rating=DoubleType()),
    "rating_updates": _build_schema(
        **_USER_ITEM_TYPES,
        rating=DoubleType(),
        ts=LongType(),
        received_at=TimestampNTZType()
    ),
    "score_requests": _build_schema(
        request_id=LongType(), **_USER_ITEM_TYPES, requested_at=TimestampNTZType()
    ),
    "rating_lines": _RAW_LINES_SCHEMA,
    "tag_lines": _RAW_LINES_SCHEMA,
    "movie_dat_lines": _RAW_LINES_SCHEMA,
    "movie_csv_lines": _RAW_LINES_SCHEMA,
}
