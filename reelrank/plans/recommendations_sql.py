"""DuckDB reference queries for the recommendation jobs that require no training."""

from reelrank.plans.inputs_sql import (
    ELIGIBLE_ITEMS_CTES,
    GENRES_CTE,
    ITEM_SIMILARITY_CTES,
    build_top_unseen_cte,
    build_baseline_cte,
)

_RECOMMENDATION_CTES = f"{ELIGIBLE_ITEMS_CTES}, {build_top_unseen_cte('used', 'used')}"

BASELINE_TOP_N_ALL_USERS = f"""
WITH {_RECOMMENDATION_CTES}, {build_baseline_cte("lists", "used")}
SELECT user_id, rank, item_id, baseline AS prediction, n_ratings FROM based"""

RECOMMENDATION_EXPOSURE = f"""
WITH {_RECOMMENDATION_CTES}
SELECT item_id, count(rank) AS n_lists,
       count(rank) / (SELECT count(DISTINCT user_id) FROM used) AS share, avg(rank) AS mean_place
FROM eligible LEFT JOIN lists USING (item_id) GROUP BY item_id"""

NEIGHBOR_RECOMMENDATIONS = f"""
WITH {ITEM_SIMILARITY_CTES},
candidates AS (
    SELECT user_id, neighbor_id AS item_id, sum(similarity * rating) AS score, count(*) AS n_sources
    FROM kept JOIN by_cosine USING (item_id) WHERE rank <= 10 GROUP BY user_id, neighbor_id
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank,
       item_id, score, n_sources
FROM candidates ANTI JOIN kept USING (user_id, item_id)
WHERE item_id IN (SELECT item_id FROM kept GROUP BY item_id HAVING count(*) >= 25)
QUALIFY rank <= 25"""

TOP_RATED_ITEMS = f"""
WITH {ELIGIBLE_ITEMS_CTES}
SELECT row_number() OVER (ORDER BY mean_rating DESC, item_id)::INT AS rank, *
FROM eligible QUALIFY rank <= 25"""

TOP_ITEMS_PER_GENRE = f"""
WITH {ELIGIBLE_ITEMS_CTES}, {GENRES_CTE}
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, item_id)::INT AS rank,
       eligible.*
FROM eligible JOIN genres USING (item_id) QUALIFY rank <= 25"""

UNRATED_CANDIDATES = """
SELECT user_id, movies.item_id FROM new_user_ratings, movies WHERE user_id IS NOT NULL
EXCEPT SELECT user_id, item_id FROM new_user_ratings
EXCEPT SELECT user_id, item_id FROM ratings"""
