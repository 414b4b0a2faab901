"""Dense linear algebra on a bounded batch of factor vectors.

This module is pickled by value, so it does not need to be installed on the executors.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelrank.functions.sparse import expand_history_pairs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Score matrices are computed in slices of this many elements to fit in the CPU cache.
SLICE_SIZE = 2**17

# Initial search depth (number of a tile's largest-norm items) and maximum growth factor per pass.
FIRST_DEPTH, DEEPENING = 1024, 8

# This many of the largest-norm items are exempt from tolerance-based pruning.
EXACT_DEPTH = 8192

MATCHES = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
    }
)


class DotProduct:
    """Score by dot product: a user's predicted rating of an item."""

    @staticmethod
    def scores(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the query-by-item score matrix."""
        return queries @ items.T

    @staticmethod
    def least_lengths(query_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return a lower bound on the item norm needed to reach each query's score."""
        return np.maximum(scores, 0) / np.maximum(query_norms, 1e-150)

    @staticmethod
    def ceilings(
        queries: np.ndarray,
        centroids: np.ndarray,
        radii: np.ndarray,
        max_norms: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on item scores for each query and cell."""
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        return np.minimum(
            queries @ centroids.T + query_norms * radii, query_norms * max_norms
        )


class NegativeSquaredEuclidean:
    """Score by the negated squared Euclidean distance."""

    @staticmethod
    def scores(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the query-by-item score matrix."""
        squared_norms = (queries**2).sum(axis=1, keepdims=True) + (items**2).sum(axis=1)
        return np.minimum(2 * queries @ items.T - squared_norms, 0.0)

    @staticmethod
    def least_lengths(query_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return a lower bound on the item norm needed to reach each query's score."""
        return query_norms - np.sqrt(np.maximum(-scores, 0))

    @staticmethod
    def ceilings(
        queries: np.ndarray,
        centroids: np.ndarray,
        radii: np.ndarray,
        max_norms: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on item scores for each query and cell.

        A cell's items lie within its radius and are closer to its centroid than to any other.
        """
        squared_distances = -NegativeSquaredEuclidean.scores(queries, centroids)
        spacing = np.sqrt(
            -NegativeSquaredEuclidean.scores(
                centroids[squared_distances.argmin(axis=1)], centroids
            )
        )
        plane_distances = (
            squared_distances - squared_distances.min(axis=1, keepdims=True)
        ) / (2 * spacing + 1e-6)
        return -(np.maximum(np.sqrt(squared_distances) - radii, plane_distances) ** 2)


Metric = type[DotProduct] | type[NegativeSquaredEuclidean]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of float32 lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def to_score_thresholds(scores: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert scores to a column vector of thresholds, subtracting a rounding margin.

    Null scores get the lowest threshold.
    """
    return _subtract_rounding_margin(
        pc.fill_null(scores, -np.inf).to_numpy(zero_copy_only=False)[:, None]
    )


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split the rows of a matrix into slices of about ``SLICE_SIZE`` elements."""
    rows_per_slice = max(SLICE_SIZE // n_columns, 1)
    return (
        slice(start, start + rows_per_slice)
        for start in range(0, n_rows, rows_per_slice)
    )


def assign_centroids(
    vectors: np.ndarray, centroids: np.ndarray, metric: Metric
) -> np.ndarray:
    """Return the index of each vector's highest-scoring centroid."""
    slices = row_slices(len(vectors), len(centroids))
    return np.concatenate(
        [metric.scores(vectors[rows], centroids).argmax(axis=1) for rows in slices]
    )


def top_k_in_tile(
    queries: pa.Table,
    items_and_exclusions: pa.Table,
    k: int,
    metric: Metric,
    tolerance: float = 0.0,
) -> pa.Table:
    """Return each query's top ``k`` items that meet its optional ``floor`` score threshold.

    Ties go to the lower item id. Rows of ``items_and_exclusions`` with a null ``query_id`` are
    items; the rest are query-item pairs to exclude. Items are scored in descending norm order, and
    each query stops once the remaining norms are too small to match its k-th score, or to exceed
    it by ``tolerance`` (Teflioudi et al., SIGMOD 2015).
    """
    is_item = pc.is_null(items_and_exclusions["query_id"])
    items, excluded = items_and_exclusions.filter(is_item), items_and_exclusions.filter(
        pc.invert(is_item)
    )
    if not (len(queries) and len(items)):
        return _with_item_details(MATCHES.empty_table(), items)
    item_norms = np.linalg.norm(to_matrix(items["factors"]), axis=1)
    items, sorted_norms = items.take(np.argsort(-item_norms)), np.sort(item_norms)
    query_vectors = to_matrix(queries["factors"])
    item_vectors = np.asfortranarray(to_matrix(items["factors"]))
    query_ids = queries["query_id"].to_numpy()
    item_ids = items["item_id"].to_numpy()
    query_norms = np.linalg.norm(query_vectors, axis=1)
    exclusion_indices = {
        "row": pc.index_in(excluded["query_id"], queries["query_id"]),
        "column": pc.index_in(excluded["item_id"], items["item_id"]),
    }
    exclusions = pa.table(exclusion_indices).drop_null().sort_by("row")
    excluded_columns = exclusions["column"].to_numpy()
    n_exclusions = np.bincount(exclusions["row"].to_numpy(), minlength=len(queries))
    exclusion_offsets = np.cumsum(n_exclusions) - n_exclusions
    if "floor" not in queries.column_names:
        queries = queries.append_column("floor", pa.nulls(len(queries), pa.float64()))
    thresholds = to_score_thresholds(queries["floor"])[:, 0]

    def count_candidates(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        min_norms = metric.least_lengths(query_norms[rows], scores)
        return len(items) - np.searchsorted(sorted_norms, min_norms)

    match_chunks = []
    depths = np.full(len(queries), min(max(FIRST_DEPTH, k), len(items)))
    required_depths = np.full(len(queries), len(items) + 1)
    while depths.any():
        for rows, depth in _slices_by_depth(depths.copy()):
            scores = metric.scores(query_vectors[rows], item_vectors[:depth])
            row, exclusion_idx = expand_history_pairs(
                np.arange(len(rows)), exclusion_offsets[rows], n_exclusions[rows]
            )
            column, kth_idx = excluded_columns[exclusion_idx], max(depth - k, 0)
            scores[row[column < depth], column[column < depth]] = -np.inf
            if (required_depths[rows] > depth).any():
                kth_scores = _subtract_rounding_margin(
                    np.partition(scores, kth_idx, axis=1)[:, kth_idx]
                )
                thresholds[rows] = np.maximum(thresholds[rows], kth_scores)
                required_depths[rows] = count_candidates(
                    rows, thresholds[rows] + tolerance * (depth >= EXACT_DEPTH)
                )
            is_pending = required_depths[rows] > depth
            depths[rows] = np.where(
                is_pending, np.minimum(required_depths[rows], DEEPENING * depth), 0
            )
            min_scores = np.where(is_pending, np.inf, thresholds[rows])[:, None]
            row, column = np.divmod(np.flatnonzero(scores >= min_scores), depth)
            order = np.lexsort((item_ids[column], -scores[row, column], row))
            rank = (np.arange(len(row)) - np.searchsorted(row, row) + 1).astype(
                np.int32
            )
            row, column, rank = (
                row[order][rank <= k],
                column[order][rank <= k],
                rank[rank <= k],
            )
            match_chunks.append(
                (query_ids[rows][row], rank, item_ids[column], scores[row, column])
            )
    matches = pa.table(
        [np.concatenate(column) for column in zip(*match_chunks)], schema=MATCHES
    )
    return _with_item_details(matches, items)


def solve_symmetric(upper_triangles: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve one symmetric linear system per row, given its upper triangle in row-major order."""
    n_systems, size = rhs.shape
    row, column = np.triu_indices(size)
    matrices = np.empty((n_systems, size, size))
    matrices[:, row, column] = matrices[:, column, row] = upper_triangles
    return np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0]


def _with_item_details(matches: pa.Table, items: pa.Table) -> pa.Table:
    """Attach the items' ``details``, if present, and split the matches into bounded batches."""
    if "details" in items.column_names:
        item_idx = pc.index_in(matches["item_id"], items["item_id"])
        matches = matches.append_column("details", items["details"].take(item_idx))
    return pa.Table.from_batches(matches.to_batches(SLICE_SIZE), matches.schema)


def _subtract_rounding_margin(scores: np.ndarray) -> np.ndarray:
    """Subtract a rounding margin, keeping scores above the ``-inf`` used for excluded pairs."""
    scores = np.maximum(scores, np.finfo(float).min / 2)
    return scores - 1e-6 * (1 + np.abs(scores))


def _slices_by_depth(depths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield positive-depth rows in slices of about ``SLICE_SIZE`` scores, with their max depth."""
    rows = np.argsort(-depths, kind="stable")[: np.count_nonzero(depths)]
    while len(rows):
        depth = int(depths[rows[0]])
        rows_per_slice = max(SLICE_SIZE // depth, 1)
        yield rows[:rows_per_slice], depth
        rows = rows[rows_per_slice:]
