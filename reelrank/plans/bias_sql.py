"""DuckDB reference queries for the bias jobs."""

from reelrank.plans.inputs_sql import (
    ITEM_SIMILARITY_CTES,
    REQUESTS_CTE,
    SPLIT_CTES,
    VALID_RATINGS_CTE,
    build_history_neighbors_cte,
    build_baseline_cte,
)

BASELINE_SCORE_REQUESTS = f"""
WITH {VALID_RATINGS_CTE}, {REQUESTS_CTE}, {build_baseline_cte("requests", "used")}
SELECT request_id, user_id, item_id, global_mean, user_mean, item_mean, baseline AS prediction
FROM based WHERE baseline IS NOT NULL"""

TRAIN_RESIDUALS = f"""
WITH {SPLIT_CTES}, {build_baseline_cte("train", "train")}
SELECT user_id, item_id, rating, ts, baseline, rating - baseline AS residual FROM based"""

_PRIOR_ROWS_WINDOW = "ORDER BY ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP"

POINT_IN_TIME_BASELINE = f"""
WITH {VALID_RATINGS_CTE}
SELECT *, user_mean + item_mean - global_mean AS baseline
FROM (
    SELECT *, count(*) OVER by_user AS user_count, avg(rating) OVER by_user AS user_mean,
           count(*) OVER by_item AS item_count, avg(rating) OVER by_item AS item_mean,
           avg(rating) OVER ({_PRIOR_ROWS_WINDOW}) AS global_mean
    FROM used
    WINDOW by_user AS (PARTITION BY user_id {_PRIOR_ROWS_WINDOW}), by_item AS (PARTITION BY item_id {_PRIOR_ROWS_WINDOW})
)"""

_ITERATION_CTES = ",".join(f"""
items_{iteration} AS (
    SELECT item_id, count(*) AS n_ratings, avg(excess - u.bias) AS bias
    FROM centred JOIN users_{iteration - 1} u USING (user_id) GROUP BY item_id
),
users_{iteration} AS (
    SELECT user_id, count(*) AS n_ratings, avg(excess - i.bias) AS bias
    FROM centred JOIN items_{iteration} i USING (item_id) GROUP BY user_id
)""" for iteration in range(1, 11))

ALTERNATING_BIAS_FIT = f"""
WITH {VALID_RATINGS_CTE},
centred AS (SELECT *, rating - avg(rating) OVER () AS excess FROM used),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM used), {_ITERATION_CTES}
SELECT 'user' AS kind, user_id AS entity_id, n_ratings, bias FROM users_10
UNION ALL SELECT 'item', * FROM items_10"""


def _offsets(pairs_table: str) -> str:
    return f"""{build_baseline_cte("kept", "kept")}, {build_history_neighbors_cte(pairs_table)},
offsets AS (
    SELECT n.user_id, n.item_id, count(*)::INT AS n,
           -sum(distance * (b.rating - b.baseline)) / nullif(sum(distance), 0) AS by_distance,
           -sum(b.rating * (distance - b.baseline)) / sum(b.rating) AS swapped
    FROM nearest n JOIN based b ON b.user_id = n.user_id AND b.item_id = n.neighbor_id GROUP BY ALL
)"""


_CORRECTED_CTES = f"""{ITEM_SIMILARITY_CTES}, {_offsets("kept")},
corrected AS (
    SELECT based.*, coalesce(n, 0) AS n_neighbors, coalesce(by_distance, 0) AS distance_offset,
           coalesce(swapped, 0) AS swapped_offset
    FROM based LEFT JOIN offsets USING (user_id, item_id)
)"""


def _clamp_and_round(expr: str) -> str:
    return f"round(least(greatest({expr}, 0), 5) + 1e-9, 2)"


NEIGHBOR_OFFSETS = f"""
WITH {_CORRECTED_CTES}
SELECT user_id, item_id, n_neighbors, distance_offset, swapped_offset FROM corrected"""

NORMALIZE_RATINGS = f"""
WITH {_CORRECTED_CTES}
SELECT user_id, item_id, rating, ts,
       {_clamp_and_round("rating + global_mean - baseline + distance_offset")} AS normalized
FROM corrected"""

SHIFT_RATINGS = f"""
WITH {_CORRECTED_CTES}
SELECT user_id, item_id, rating, {_clamp_and_round("rating + baseline - global_mean")} AS bias_shifted,
       {_clamp_and_round("rating + baseline + distance_offset")} AS neighbor_shifted
FROM corrected"""

NEIGHBOR_SCORE_REQUESTS = f"""
WITH {ITEM_SIMILARITY_CTES}, {REQUESTS_CTE}, {_offsets("requests")}
SELECT request_id, user_id, item_id, coalesce(n, 0) AS n_neighbors, baseline,
       baseline - coalesce(by_distance, 0) AS prediction
FROM (WITH {build_baseline_cte("requests", "kept")} FROM based) LEFT JOIN offsets USING (user_id, item_id)
WHERE baseline IS NOT NULL"""
