"""DuckDB reference queries for the matrix jobs."""

from reelrank.plans.inputs_sql import (
    DATED_RATINGS_CTES,
    LATEST_RATINGS_CTES,
    VALID_RATINGS_CTE,
)

RATINGS_SUMMARY = f"""
WITH {VALID_RATINGS_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, max(user_id) AS max_user_id,
       count(DISTINCT item_id) AS n_items, avg(rating) AS global_mean,
       count(DISTINCT (user_id, item_id)) / nullif(n_users * n_items, 0) AS density
FROM used"""

_STATS_COLUMNS = """count(*) AS n_ratings, avg(rating) AS mean_rating,
       avg(rating) - (SELECT avg(rating) FROM used) AS bias"""

USER_MEANS = f"WITH {VALID_RATINGS_CTE} SELECT user_id, {_STATS_COLUMNS} FROM used GROUP BY user_id"

ITEM_STATS = f"WITH {VALID_RATINGS_CTE} SELECT item_id, {_STATS_COLUMNS} FROM used GROUP BY item_id"

MONTHLY_RATING_DRIFT = f"""
WITH {DATED_RATINGS_CTES},
months AS (SELECT *, strftime(moment, '%Y-%m') AS rating_month FROM dated),
firsts AS (
    SELECT *, min(rating_month) OVER (PARTITION BY user_id) AS user_from,
           min(rating_month) OVER (PARTITION BY item_id) AS item_from
    FROM months
)
SELECT rating_month, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (user_from = rating_month) AS n_new_users,
       count(DISTINCT item_id) FILTER (item_from = rating_month) AS n_new_items,
       avg(rating) AS mean_rating,
       sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_mean
FROM firsts GROUP BY rating_month WINDOW so_far AS (ORDER BY rating_month)"""

USER_HISTORIES = f"""
WITH {LATEST_RATINGS_CTES}
SELECT user_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids,
       list(rating ORDER BY item_id) AS item_ratings
FROM kept GROUP BY user_id"""

ITEM_VECTORS = f"""
WITH {LATEST_RATINGS_CTES}
SELECT item_id, count(*) AS n_users, list(user_id ORDER BY user_id) AS user_ids,
       list(rating ORDER BY user_id) AS user_ratings, sqrt(sum(rating * rating)) AS norm
FROM kept GROUP BY item_id"""

ITEM_VECTOR_CHUNKS = f"""
WITH {LATEST_RATINGS_CTES}
SELECT item_id, user_id >> 16 AS chunk_no, list(user_id ORDER BY user_id) AS user_ids,
       list(rating ORDER BY user_id) AS user_ratings, sum(rating * rating) AS square_sum
FROM kept GROUP BY ALL"""

DENSE_ITEM_VECTOR_BLOCKS = f"""
WITH {LATEST_RATINGS_CTES},
slots AS (FROM (SELECT DISTINCT item_id, user_id >> 5 AS block_no FROM kept), range(32) t (place))
SELECT slots.item_id, block_no, list(coalesce(rating, 0) ORDER BY place) AS cells
FROM slots LEFT JOIN kept ON kept.item_id = slots.item_id AND user_id = 32 * block_no + place
GROUP BY ALL"""

SUPPORT_CORE = f"""
WITH RECURSIVE {VALID_RATINGS_CTE},
passes (pass, user_id, item_id, n_before) AS (
    SELECT DISTINCT 0, user_id, item_id, -1::BIGINT FROM used
    UNION ALL
    SELECT pass + 1, user_id, item_id, count(*) OVER () FROM passes
    QUALIFY count(*) OVER (PARTITION BY item_id) >= 25
        AND count(*) OVER (PARTITION BY user_id) >= 10 AND count(*) OVER () <> n_before
),
core AS (FROM passes QUALIFY count(*) OVER (PARTITION BY pass) = n_before),
marked AS (
    FROM (SELECT DISTINCT user_id, item_id FROM used) LEFT JOIN core USING (user_id, item_id)
)
SELECT 'user' AS kind, user_id AS entity_id, count(pass) AS n_pairs, count(*) AS n_pairs_before
FROM marked GROUP BY user_id HAVING count(pass) > 0
UNION ALL
SELECT 'item', item_id, count(pass), count(*) FROM marked GROUP BY item_id HAVING count(pass) > 0"""

RATING_GRAPH_COMPONENTS = f"""
WITH RECURSIVE {VALID_RATINGS_CTE},
pairs AS (SELECT DISTINCT user_id, item_id FROM used),
links AS (
    SELECT DISTINCT a.item_id, b.item_id AS other_id FROM pairs a JOIN pairs b USING (user_id)
),
reach (root, item_id) AS (
    SELECT item_id, item_id FROM links GROUP BY item_id HAVING item_id = min(other_id)
    UNION
    SELECT root, other_id FROM reach JOIN links USING (item_id)
),
members AS (SELECT item_id, min(root) AS component_id FROM reach GROUP BY item_id)
SELECT * FROM members JOIN (
    SELECT component_id, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users
    FROM members JOIN pairs USING (item_id) GROUP BY component_id
) USING (component_id)"""
