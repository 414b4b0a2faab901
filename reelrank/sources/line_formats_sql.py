"""DuckDB CTEs that parse each line format from the archived raw line tables."""

_INTEGER_PATTERN = "' *[0-9]{1,18} *'"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_RECORD_PATTERN = (
    f"'^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$'"
)

PARSED_RATING_LINES_CTES = rf"""
judged_lines AS (
    SELECT *, CASE
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT (regexp_full_match(f[1], {_INTEGER_PATTERN}) AND regexp_full_match(f[2], {_INTEGER_PATTERN}))
            THEN 'bad_id'
        WHEN NOT regexp_full_match(f[3], ' *[0-9]+(\.[0-9]+)? *')
            OR try_cast(f[3] AS DOUBLE) NOT BETWEEN 0.5 AND 5 THEN 'bad_rating'
        WHEN NOT regexp_full_match(f[4], {_INTEGER_PATTERN}) THEN 'bad_ts'
        ELSE 'ok' END AS status
    FROM (SELECT *, string_split(raw_line, '::') AS f FROM rating_lines)
),
file_ratings AS (
    SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
           try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS ts
    FROM judged_lines WHERE status = 'ok'
)"""

PARSED_TAG_LINES_CTE = f"""
file_tags AS (
    SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS item_id, nullif(f[3], '') AS tag,
           f[4]::BIGINT AS ts
    FROM (SELECT string_split(raw_line, '::') AS f FROM tag_lines)
    WHERE len(f) = 4 AND regexp_full_match(f[1], {_INTEGER_PATTERN})
      AND regexp_full_match(f[2], {_INTEGER_PATTERN}) AND regexp_full_match(f[4], {_INTEGER_PATTERN})
)"""

PARSED_MOVIE_DAT_LINES_CTE = f"""
dat_movies AS (
    SELECT line_id, f[1]::BIGINT AS item_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres
    FROM (SELECT line_id, string_split(raw_line, '::') AS f FROM movie_dat_lines)
    WHERE len(f) = 3 AND regexp_full_match(f[1], {_INTEGER_PATTERN})
)"""

PARSED_MOVIE_CSV_LINES_CTE = f"""
csv_movies AS (
    SELECT line_id, f[1]::BIGINT AS item_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres
    FROM (
        SELECT line_id, list_transform(
            [regexp_extract(raw_line, {_CSV_RECORD_PATTERN}, 1),
             regexp_extract(raw_line, {_CSV_RECORD_PATTERN}, 2),
             regexp_extract(raw_line, {_CSV_RECORD_PATTERN}, 3)],
            lambda x: CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
        FROM movie_csv_lines
    )
    WHERE regexp_full_match(f[1], {_INTEGER_PATTERN})
)"""
