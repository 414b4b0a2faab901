"""DuckDB SQL batch equivalents of the final outputs of the baseline serving streams."""

from reelrank.plans.inputs_sql import (
    ELIGIBLE_ITEMS_CTES,
    VALID_UPDATES_CTE,
    REQUESTS_CTE,
    VALID_RATINGS_CTE,
    build_top_unseen_cte,
    build_baseline_cte,
)

STREAM_SCORE_REQUESTS = f"""
WITH {VALID_RATINGS_CTE}, {REQUESTS_CTE}, {build_baseline_cte("requests", "used")}
SELECT request_id, user_id, item_id,
       CASE WHEN baseline IS NOT NULL THEN 'both' WHEN user_count > 0 THEN 'user'
            WHEN item_count > 0 THEN 'item' ELSE 'none' END AS basis,
       coalesce(baseline, user_mean, item_mean, global_mean) AS prediction
FROM based"""

STREAM_BASELINE_RECOMMENDATIONS = f"""
WITH {ELIGIBLE_ITEMS_CTES}, {VALID_UPDATES_CTE},
seen AS (SELECT user_id, item_id FROM used UNION SELECT user_id, item_id FROM feed),
{build_top_unseen_cte("feed", "seen")}
SELECT user_id, rank, item_id, mean_rating AS item_mean FROM lists"""
