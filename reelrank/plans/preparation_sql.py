"""DuckDB reference queries for the sampling, sorting and splitting jobs."""

from reelrank.plans.inputs_sql import SPLIT_CTES, VALID_RATINGS_CTE

SAMPLE_RATINGS = """
SELECT * EXCLUDE (h),
       (CASE WHEN h < 0.001 THEN 0.001 WHEN h < 0.01 THEN 0.01 ELSE 0.1 END)::DOUBLE
           AS smallest_fraction
FROM (
    SELECT *, ('0x' || md5('42:' || user_id || ':' || item_id)[:8])::BIGINT / 4294967296 AS h
    FROM ratings
)
WHERE h < 0.1"""

PREVIEW_RATINGS = """
SELECT row_number() OVER (ORDER BY ts, user_id, item_id, rating)::INT AS row_no, *
FROM ratings QUALIFY row_no <= 10"""

SORT_BY_TIME = f"""
WITH {VALID_RATINGS_CTE}
SELECT row_number() OVER (ORDER BY ts, user_id, item_id, rating) AS row_no, * FROM used"""

TEMPORAL_SPLIT = f"WITH {SPLIT_CTES} SELECT * FROM labelled"

SPLIT_COUNTS = f"""
WITH {SPLIT_CTES}
SELECT name AS split,
       CASE name WHEN 'validation' THEN c1 WHEN 'test' THEN c2 END AS from_ts,
       CASE name WHEN 'train' THEN c1 WHEN 'validation' THEN c2 END AS until_ts,
       count(ts) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM (SELECT unnest(['train', 'validation', 'test', 'all']) AS name, * FROM cuts)
LEFT JOIN labelled ON name IN (labelled.split, 'all')
GROUP BY name, c1, c2"""
