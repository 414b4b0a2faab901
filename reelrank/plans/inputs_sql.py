"""Common table expressions shared by the DuckDB queries of several jobs.

The queries define each result as directly as possible and are only suitable for small datasets.
"""

IS_RATING_IN_RANGE = "rating BETWEEN 0.5 AND 5"

IS_VALID = f"user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND {IS_RATING_IN_RANGE}"

IS_LATEST = "row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1"

VALID_RATINGS_CTE = f"used AS (SELECT * FROM ratings WHERE {IS_VALID})"

VALID_UPDATES_CTE = f"feed AS (SELECT * FROM rating_updates WHERE {IS_VALID})"

LATEST_RATINGS_CTES = (
    f"{VALID_RATINGS_CTE}, kept AS (SELECT * FROM used QUALIFY {IS_LATEST})"
)

MERGED_RATINGS_CTES = f"""{LATEST_RATINGS_CTES}, {VALID_UPDATES_CTE},
merged AS (
    SELECT * FROM (FROM used UNION ALL SELECT user_id, item_id, rating, ts FROM feed)
    QUALIFY {IS_LATEST}
)"""

REQUESTS_CTE = (
    "requests AS (SELECT DISTINCT request_id, user_id, item_id FROM score_requests)"
)

DATED_RATINGS_CTES = f"""{VALID_RATINGS_CTE},
dated AS (
    SELECT *, make_timestamp(ts * 1000000) AS moment FROM used WHERE ts BETWEEN 0 AND 4102444799
)"""

SPLIT_CTES = f"""{VALID_RATINGS_CTE},
cuts AS (
    SELECT max(ts) FILTER (place = n * 60 // 100) AS c1,
           max(ts) FILTER (place = n * 80 // 100) AS c2
    FROM (SELECT ts, row_number() OVER (ORDER BY ts) AS place, count(*) OVER () AS n FROM used)
),
labelled AS (
    SELECT used.*,
           CASE WHEN ts < c1 THEN 'train' WHEN ts < c2 THEN 'validation' ELSE 'test' END AS split
    FROM used, cuts
),
train AS (SELECT * EXCLUDE (split) FROM labelled WHERE split = 'train')"""

GENRES_CTE = """
genres AS (
    SELECT DISTINCT item_id, lower(trim(piece, ' ')) AS genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> ''
)"""

ELIGIBLE_ITEMS_CTES = f"""{VALID_RATINGS_CTE},
eligible AS (
    SELECT item_id, title, avg(rating) AS mean_rating, count(*) AS n_ratings
    FROM used JOIN movies USING (item_id) GROUP BY ALL HAVING count(*) >= 25
)"""


def build_pair_metrics_query(pairs: str) -> str:
    """Build a query that adds Euclidean distance and cosine similarity to item ``pairs``.

    Requires ``ITEM_SIMILARITY_CTES`` to be in scope.
    """
    return f"""
    SELECT p.*, n_common,
           sqrt(greatest(a.squares + b.squares - 2 * coalesce(dot, 0), 0)) AS distance,
           dot / sqrt(a.squares) / sqrt(b.squares) AS similarity
    FROM {pairs} p
    JOIN lengths a ON a.item_id = p.item_id
    JOIN lengths b ON b.item_id = p.other_id
    LEFT JOIN common c ON c.item_id = p.item_id AND c.other_id = p.other_id"""


ITEM_SIMILARITY_CTES = f"""{LATEST_RATINGS_CTES},
lengths AS (SELECT item_id, sum(rating * rating) AS squares FROM kept GROUP BY ALL),
common AS (
    SELECT a.item_id, b.item_id AS other_id, count(*) AS n_common, sum(a.rating * b.rating) AS dot
    FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
measures AS ({build_pair_metrics_query("(SELECT item_id, other_id FROM common)")}),
by_cosine AS (
    SELECT item_id, row_number() OVER (
               PARTITION BY item_id ORDER BY round(similarity, 9) DESC, other_id)::INT AS rank,
           other_id AS neighbor_id, similarity, n_common
    FROM measures
)"""


def build_baseline_cte(input_table: str, train_table: str) -> str:
    """Build the ``based`` CTE: ``input_table`` with counts, means and a baseline prediction.

    The statistics are computed from ``train_table``.
    """
    return f"""
based AS (
    SELECT *, (SELECT avg(rating) FROM {train_table}) AS global_mean,
           user_mean + item_mean - (SELECT avg(rating) FROM {train_table}) AS baseline
    FROM {input_table}
    LEFT JOIN (SELECT user_id, count(*) AS user_count, avg(rating) AS user_mean
               FROM {train_table} GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT item_id, count(*) AS item_count, avg(rating) AS item_mean
               FROM {train_table} GROUP BY ALL) USING (item_id)
)"""


def build_history_neighbors_cte(pairs: str) -> str:
    """Build the ``nearest`` CTE: for each user-item pair, the 10 nearest items the user rated."""
    candidates = f"""(
        SELECT DISTINCT user_id, asked.item_id, kept.item_id AS other_id, kept.rating
        FROM {pairs} asked JOIN kept USING (user_id) WHERE asked.item_id <> kept.item_id
    )"""
    return f"""
nearest AS (
    SELECT user_id, item_id,
           row_number() OVER (
               PARTITION BY user_id, item_id ORDER BY distance, other_id)::INT AS rank,
           other_id AS neighbor_id, rating AS neighbor_rating, distance
    FROM ({build_pair_metrics_query(candidates)})
    QUALIFY rank <= 10
)"""


def build_top_unseen_cte(users_table: str, seen_table: str) -> str:
    """Build the ``lists`` CTE: each user's top 25 ``eligible`` items not in ``seen_table``."""
    return f"""
lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY mean_rating DESC, item_id)::INT AS rank
    FROM (FROM (SELECT DISTINCT user_id FROM {users_table}), eligible)
    ANTI JOIN {seen_table} USING (user_id, item_id)
    QUALIFY rank <= 25
)"""
