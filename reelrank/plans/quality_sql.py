"""DuckDB reference queries for the data quality jobs."""

from reelrank.plans.inputs_sql import IS_RATING_IN_RANGE, VALID_RATINGS_CTE
from reelrank.sources.line_formats_sql import PARSED_RATING_LINES_CTES

RATING_FILE_AUDIT = f"""
WITH {PARSED_RATING_LINES_CTES}
SELECT file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id
FROM judged_lines GROUP BY ALL"""

RATINGS_VALIDATION_REPORT = f"""
WITH checks (check_name, n_rows) AS (
    SELECT 'total', count(*) FROM ratings
    UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_item', count(*) FROM ratings WHERE item_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
    UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (NOT {IS_RATING_IN_RANGE}) FROM ratings
    UNION ALL SELECT 'unknown_item', count(item_id) FROM ratings ANTI JOIN movies USING (item_id)
    UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, item_id, rating, ts))
        FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, item_id))
        FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT *, n_rows / (SELECT nullif(count(*), 0) FROM ratings) AS share FROM checks"""

REPEATED_RATING_KEYS = """
SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT (rating, ts)) AS n_versions,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT (rating, ts)) FILTER (rating IS NOT NULL AND ts IS NOT NULL)
           > count(DISTINCT ts) FILTER (rating IS NOT NULL) AS has_conflict
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

CATALOGUE_MISMATCHES = f"""
WITH {VALID_RATINGS_CTE}
SELECT item_id, 'not_in_catalogue' AS problem, NULL::VARCHAR AS title,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM used ANTI JOIN movies USING (item_id) GROUP BY item_id
UNION ALL
SELECT item_id, 'never_rated', title, 0, 0 FROM movies ANTI JOIN used USING (item_id)"""
