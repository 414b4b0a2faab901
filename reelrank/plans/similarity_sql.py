"""Brute-force DuckDB reference queries for the similarity jobs."""

from reelrank.plans.inputs_sql import (
    ITEM_SIMILARITY_CTES,
    build_pair_metrics_query,
    build_history_neighbors_cte,
)

ITEM_EUCLIDEAN_DISTANCES = f"""
WITH {ITEM_SIMILARITY_CTES}
SELECT item_id, other_id, n_common, distance
FROM measures WHERE item_id < other_id"""

ITEM_COSINE_DISTANCES = f"""
WITH {ITEM_SIMILARITY_CTES}
SELECT item_id, other_id, n_common, greatest(1 - similarity, 0) AS distance
FROM measures WHERE item_id < other_id"""

_ALL_PAIRS = "(SELECT a.item_id, b.item_id AS other_id FROM lengths a, lengths b)"

ITEM_KNN = f"""
WITH {ITEM_SIMILARITY_CTES}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY distance, other_id)::INT AS rank,
       other_id AS neighbor_id, distance
FROM ({build_pair_metrics_query(_ALL_PAIRS)}) WHERE item_id <> other_id QUALIFY rank <= 10"""

SIMILAR_ITEMS = f"""
SELECT nearest.*, title
FROM ({ITEM_KNN}) nearest LEFT JOIN movies ON movies.item_id = neighbor_id
WHERE nearest.item_id IN (SELECT item_id FROM new_user_ratings)"""

ITEM_COSINE_KNN = (
    f"WITH {ITEM_SIMILARITY_CTES} SELECT * FROM by_cosine WHERE rank <= 10"
)

USER_ITEM_NEIGHBORS = f"WITH {ITEM_SIMILARITY_CTES}, {build_history_neighbors_cte('kept')} SELECT * FROM nearest"

NEIGHBOR_GRAPH_CLUSTERS = f"""
WITH RECURSIVE {ITEM_SIMILARITY_CTES},
nearest AS (SELECT item_id, neighbor_id AS nearest_id FROM by_cosine WHERE rank = 1),
links AS (FROM nearest UNION SELECT nearest_id, item_id FROM nearest),
reach (root, item_id) AS (
    SELECT item_id, item_id FROM lengths
    UNION
    SELECT root, nearest_id FROM reach JOIN links USING (item_id) WHERE root < nearest_id
)
SELECT item_id, nearest_id, min(root) AS cluster_id,
       count(*) OVER (PARTITION BY min(root)) AS cluster_size
FROM reach LEFT JOIN nearest USING (item_id) GROUP BY item_id, nearest_id"""

APPROX_SIMILAR_ITEM_PAIRS = f"""
WITH {ITEM_SIMILARITY_CTES}
SELECT item_id, other_id, least(similarity, 1) AS similarity
FROM measures WHERE item_id < other_id AND measures.similarity >= 0.5 - 1e-9"""
