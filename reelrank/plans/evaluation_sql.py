"""DuckDB reference queries for the evaluation jobs."""

from reelrank.plans.bias_sql import BASELINE_SCORE_REQUESTS, NEIGHBOR_SCORE_REQUESTS
from reelrank.plans.inputs_sql import (
    DATED_RATINGS_CTES,
    VALID_UPDATES_CTE,
    GENRES_CTE,
    IS_LATEST,
    SPLIT_CTES,
    build_top_unseen_cte,
    build_baseline_cte,
)

_SCORED_CTES = f"""{SPLIT_CTES}, {build_baseline_cte("labelled", "train")},
scored AS (
    SELECT *, rating - baseline AS miss FROM based WHERE split <> 'train' AND baseline IS NOT NULL
)"""

BASELINE_HOLDOUT_ERROR = f"""
WITH {_SCORED_CTES}
SELECT split, count(rating) AS n_total, count(baseline) AS n_scored,
       avg((rating - baseline) ** 2) AS mse, sqrt(mse) AS rmse
FROM (SELECT unnest(['train', 'validation', 'test']) AS split) LEFT JOIN based USING (split)
GROUP BY split"""

NEIGHBOR_HOLDOUT_ERROR = f"""
WITH {SPLIT_CTES},
answers AS (
    WITH ratings AS (FROM train),
    score_requests AS (SELECT 0 AS request_id, * FROM labelled WHERE split <> 'train')
    FROM ({NEIGHBOR_SCORE_REQUESTS})
)
SELECT split, count(rating) AS n_total, count(prediction) AS n_scored,
       avg((rating - baseline) ** 2) AS baseline_mse,
       avg((rating - prediction) ** 2) AS mse, sqrt(mse) AS rmse
FROM (SELECT unnest(['validation', 'test']) AS split)
LEFT JOIN labelled USING (split) LEFT JOIN answers USING (user_id, item_id)
GROUP BY split"""

SERVED_PREDICTION_ERROR = f"""
WITH {VALID_UPDATES_CTE}
SELECT count(*) AS n_total, count(prediction) AS n_scored,
       avg((rating - prediction) ** 2) AS mse, sqrt(mse) AS rmse
FROM (FROM feed QUALIFY {IS_LATEST})
LEFT JOIN (SELECT DISTINCT user_id, item_id, prediction FROM ({BASELINE_SCORE_REQUESTS}))
USING (user_id, item_id)"""

COLD_START_REPORT = f"""
WITH {_SCORED_CTES}
SELECT split,
       CASE WHEN baseline IS NOT NULL THEN 'scored' WHEN item_count > 0 THEN 'new_user'
            WHEN user_count > 0 THEN 'new_item' ELSE 'both_new' END AS status,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM based WHERE split <> 'train' GROUP BY split, status"""

ERROR_BY_SUPPORT = f"""
WITH {_SCORED_CTES}
SELECT (2 ** floor(log2(user_count)))::BIGINT AS user_band,
       (2 ** floor(log2(item_count)))::BIGINT AS item_band,
       count(*) AS n_scored, avg(miss ** 2) AS mse
FROM scored GROUP BY ALL"""

ERROR_BY_GENRE = f"""
WITH {_SCORED_CTES}, {GENRES_CTE}
SELECT coalesce(genre, '(none)') AS genre, count(*) AS n_scored, avg(miss) AS mean_error,
       avg(miss ** 2) AS mse
FROM scored LEFT JOIN genres USING (item_id) GROUP BY 1"""

YEARLY_BACKTEST = f"""
WITH {DATED_RATINGS_CTES},
years AS (SELECT *, year(moment)::INT AS test_year FROM dated),
past AS (
    SELECT y.test_year, user_id, item_id, rating
    FROM (SELECT DISTINCT test_year FROM years) y JOIN years r ON r.test_year < y.test_year
)
SELECT test_year, coalesce(n, 0) AS n_train, count(*) AS n_total, count(u + i) AS n_scored,
       avg((rating - (u + i - g)) ** 2) AS mse
FROM years
LEFT JOIN (SELECT test_year, count(*) AS n, avg(rating) AS g FROM past GROUP BY ALL)
    USING (test_year)
LEFT JOIN (SELECT test_year, user_id, avg(rating) AS u FROM past GROUP BY ALL)
    USING (test_year, user_id)
LEFT JOIN (SELECT test_year, item_id, avg(rating) AS i FROM past GROUP BY ALL)
    USING (test_year, item_id)
GROUP BY ALL"""

BASELINE_RANKING_METRICS = f"""
WITH {SPLIT_CTES},
eligible AS (
    SELECT item_id, avg(rating) AS mean_rating FROM train GROUP BY ALL HAVING count(*) >= 25
),
relevant AS (
    SELECT DISTINCT user_id, item_id FROM labelled ANTI JOIN train USING (user_id, item_id)
    WHERE rating >= 4 AND user_id IN (SELECT user_id FROM train)
), {build_top_unseen_cte("relevant", "train")}
SELECT user_id, n_relevant, n_hits, n_hits / 25 AS precision_at_25,
       n_hits / n_relevant AS recall_at_25,
       gain / (SELECT sum(1 / log2(p + 1)) FROM range(1, 26) t (p) WHERE p <= n_relevant) AS ndcg
FROM (
    SELECT user_id, count(*) AS n_relevant, count(rank) AS n_hits,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM relevant LEFT JOIN lists USING (user_id, item_id) GROUP BY user_id
)"""
