"""DuckDB reference queries for the tag reports."""

from reelrank.plans.inputs_sql import LATEST_RATINGS_CTES, build_baseline_cte

_TAGS_CTE = """
tags AS (
    SELECT DISTINCT user_id, item_id, lower(trim(tag, ' ')) AS tag FROM movie_tags
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND trim(tag, ' ') <> ''
)"""

ITEM_TOP_TAGS = f"""
WITH {_TAGS_CTE}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, tag)::INT AS rank,
       tag, count(*) AS n_users
FROM tags GROUP BY item_id, tag QUALIFY rank <= 10"""

TAG_RATING_STATS = f"""
WITH {_TAGS_CTE}, {LATEST_RATINGS_CTES}, {build_baseline_cte("kept", "kept")}
SELECT tag, count(*) AS n_pairs, count(rating) AS n_rated, avg(rating) AS mean_rating,
       avg(rating - baseline) AS mean_residual
FROM tags LEFT JOIN based USING (user_id, item_id) GROUP BY tag"""
