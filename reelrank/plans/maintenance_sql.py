"""DuckDB reference queries that fully recompute the first-run results of the maintenance jobs."""

from reelrank.plans.inputs_sql import MERGED_RATINGS_CTES

APPEND_NEW_USER_RATINGS = """
SELECT *, 'history' AS origin FROM ratings
UNION ALL SELECT *, NULL, 'profile' FROM new_user_ratings"""

MERGE_RATING_UPDATES = f"""
WITH {MERGED_RATINGS_CTES}
SELECT merged.*, CASE
    WHEN kept.ts IS NULL THEN 'inserted'
    WHEN kept.ts = merged.ts AND kept.rating = merged.rating THEN 'unchanged'
    ELSE 'updated' END AS outcome
FROM merged LEFT JOIN kept USING (user_id, item_id)"""


def _build_means_query(table: str) -> str:
    return f"""(
    SELECT 'global' AS kind, 0 AS entity_id, count(*) AS n, avg(rating) AS mean FROM {table}
    UNION ALL SELECT 'user', user_id, count(*), avg(rating) FROM {table} GROUP BY user_id
    UNION ALL SELECT 'item', item_id, count(*), avg(rating) FROM {table} GROUP BY item_id
)"""


REFRESH_BIAS_MODEL = f"""
WITH {MERGED_RATINGS_CTES}
SELECT kind, entity_id, coalesce(was.n, 0) AS n_before, was.mean AS mean_before,
       now.n AS n_after, now.mean AS mean_after
FROM {_build_means_query("merged")} now LEFT JOIN {_build_means_query("kept")} was USING (kind, entity_id)"""


def _build_pair_totals_query(table: str) -> str:
    return f"""(
    SELECT a.item_id, b.item_id AS other_id, count(*) AS n, sum(a.rating * b.rating) AS dot
    FROM {table} a JOIN {table} b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL
)"""


REFRESH_ITEM_DISTANCES = f"""
WITH {MERGED_RATINGS_CTES},
lengths AS (SELECT item_id AS id, sum(rating * rating) AS squares FROM merged GROUP BY ALL)
SELECT item_id, other_id, coalesce(was.n, 0) AS n_common_before, now.n AS n_common,
       now.dot AS dot_product, sqrt(greatest(a.squares + b.squares - 2 * now.dot, 0)) AS distance
FROM {_build_pair_totals_query("merged")} now LEFT JOIN {_build_pair_totals_query("kept")} was USING (item_id, other_id)
JOIN lengths a ON a.id = item_id JOIN lengths b ON b.id = other_id
WHERE was.n IS DISTINCT FROM now.n OR abs(was.dot - now.dot) > 1e-9"""
