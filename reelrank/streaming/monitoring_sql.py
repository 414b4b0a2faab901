"""DuckDB SQL batch equivalents of the final outputs of the monitoring streams."""

from reelrank.plans.inputs_sql import (
    VALID_UPDATES_CTE,
    VALID_RATINGS_CTE,
    build_baseline_cte,
)
from reelrank.streaming.ingestion_sql import STREAM_LATEST_RATINGS

STREAM_ITEM_STATS = f"""
SELECT item_id, count(*) AS n_raters, avg(rating) AS mean_rating, max(ts) AS last_ts
FROM ({STREAM_LATEST_RATINGS}) GROUP BY item_id"""

STREAM_HOURLY_ACTIVITY = f"""
WITH {VALID_UPDATES_CTE}
SELECT ts - (ts % 3600 + 3600) % 3600 AS hour_start, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM (
    SELECT DISTINCT user_id, item_id, rating, ts FROM feed
    WHERE floor(epoch(received_at)) - ts <= 86400
)
GROUP BY ALL"""

STREAM_SUPPORT_REACHED = f"""
WITH {VALID_RATINGS_CTE}
SELECT item_id, min(ts) AS first_ts, list(ts ORDER BY ts)[25] AS reached_ts, count(*) AS n_ratings
FROM used GROUP BY item_id HAVING count(*) >= 25"""

STREAM_ERROR_MONITOR = f"""
WITH {VALID_RATINGS_CTE}, {VALID_UPDATES_CTE}, {build_baseline_cte("feed", "used")}
SELECT received_at::DATE AS received_day, count(*) AS n_total, count(baseline) AS n_scored,
       avg((rating - baseline) ** 2) AS mse, sqrt(mse) AS rmse
FROM based GROUP BY received_day"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {VALID_UPDATES_CTE},
asked AS (SELECT DISTINCT *, floor(epoch(requested_at))::BIGINT AS t FROM score_requests)
SELECT request_id, a.user_id, a.item_id, rating, ts - t AS delay_seconds
FROM asked a LEFT JOIN feed f
    ON a.user_id = f.user_id AND a.item_id = f.item_id AND ts BETWEEN t AND t + 86400
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, rating DESC) = 1"""
