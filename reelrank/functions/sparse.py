"""Multiply a bounded block of sparse rating vectors by the rest of the matrix.

This module is pickled by value, so it does not need to be installed on the executors.
"""

import sys
from collections.abc import Callable, Iterator
from typing import Any, Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelrank.functions.geometry import ROUNDING_SCALE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Measure = Literal["euclidean", "cosine"]

# Builds named expressions over neighbor columns. Must accept both a DataFrame and a dict of arrays.
Terms = Callable[[Any], dict[str, Any]]

# Approximate number of products computed per batch of a block's items.
SLICE_SIZE = 2**16

# Prefix of item columns that add an extra dimension to the item's vector, repeated on every row.
MARK = "mark_"


def find_block_neighbors(
    entries: pa.Table,
    histories: pa.Table,
    k: int | None,
    measure: Measure,
    per_entry: bool,
) -> pa.Table:
    """Return each block item's ``k`` nearest neighbors, or all with a higher id if ``k`` is None.

    ``entries`` holds all entries of those items: ``user_id``, ``item_id``, ``weight``, ``asks`` and
    ``square_sum``. ``histories`` has a row for each of their users, with equal-length list columns
    ``other_id``, ``other_rating``, ``other_square_sum`` and any others with that prefix. With
    ``per_entry``, each query entry (``asks``) gets its own neighbors from its user's history.

    The result contains the entry's ids and squared norm, the neighbor's columns, ``n_common``,
    ``dot_product`` and ``rank``.
    """
    return pa.concat_tables(
        iter_block_neighbors(entries, histories, k, measure, per_entry)
    )


def iter_block_neighbors(
    entries: pa.Table,
    histories: pa.Table,
    k: int | None,
    measure: Measure,
    per_entry: bool,
) -> Iterator[pa.Table]:
    """Yield the rows of ``find_block_neighbors`` in batches, keeping each item's rows together."""
    list_columns = [
        name for name in histories.column_names if name.startswith("other_")
    ]
    flat_histories = pa.table(
        {name: pc.list_flatten(histories[name]) for name in list_columns}
    ).combine_chunks()
    starts, sizes = _history_spans(entries, histories)
    item_ids, weights, squared_norms, is_query = _columns(
        entries, "item_id", "weight", "square_sum", "asks"
    )
    other_ids, other_ratings, other_squared_norms = _columns(
        flat_histories, "other_id", "other_rating", "other_square_sum"
    )
    item_codes = _factorize(item_ids)
    other_codes = _factorize(other_ids)
    extra_dimensions = [
        (entries[name].to_numpy(), flat_histories[f"other_{name}"].to_numpy())
        for name in entries.column_names
        if name.startswith(MARK)
    ]

    for batch_rows in _batch_entries_by_item(item_codes, sizes):
        entry_idx, other_idx = expand_history_pairs(
            batch_rows, starts[batch_rows], sizes[batch_rows]
        )
        is_pair = (
            item_ids[entry_idx] != other_ids[other_idx]
            if k
            else item_ids[entry_idx] < other_ids[other_idx]
        )
        entry_idx, other_idx = entry_idx[is_pair], other_idx[is_pair]
        pair_codes = _factorize(item_codes[entry_idx] << 32 | other_codes[other_idx])
        dots = np.bincount(pair_codes, weights[entry_idx] * other_ratings[other_idx])
        counts = np.bincount(pair_codes[weights[entry_idx] > 0], minlength=len(dots))
        candidates = (
            np.flatnonzero(is_query[entry_idx])
            if per_entry
            else _representative_indices(pair_codes, len(dots))
        )
        entry_idx, other_idx, pair_codes = (
            entry_idx[candidates],
            other_idx[candidates],
            pair_codes[candidates],
        )
        dots = dots[pair_codes].astype(np.float64)
        counts = counts[pair_codes]
        for entry_values, other_values in extra_dimensions:
            product = entry_values[entry_idx] * other_values[other_idx]
            dots = dots + product
            counts = counts + (product > 0)
        top_idx = slice(None)
        rank = np.zeros(len(pair_codes))
        if k:
            cost = _ranking_cost(
                measure, squared_norms[entry_idx], other_squared_norms[other_idx], dots
            )
            top_idx, rank = _top_k_by_cost(
                entry_idx if per_entry else item_ids[entry_idx],
                cost,
                other_ids[other_idx],
                k,
            )
        entry_idx, other_idx = entry_idx[top_idx], other_idx[top_idx]
        yield pa.table(
            {
                **{
                    name: entries[name].take(entry_idx)
                    for name in ("user_id", "item_id", "square_sum")
                },
                **{name: flat_histories[name].take(other_idx) for name in list_columns},
                "n_common": counts[top_idx],
                "dot_product": dots[top_idx],
                "rank": rank.astype(np.int32),
            }
        )


def compute_distance_bounds(entries: pa.Table, k: int) -> np.ndarray:
    """Bound how far each entry's k-th nearest squared distance can exceed its own squared norm.

    ``entries`` must contain complete histories. Dot products are non-negative, so a history's k + 1
    smallest-norm vectors always provide k neighbors within the largest of their squared norms.
    Bounds are rounded up to a few distinct values so that they compress well.
    """
    ratings, squared_norms = _columns(entries, "rating", "square_sum")
    user_codes = _factorize(entries["user_id"].to_numpy())
    candidate_squared_norms = np.where(ratings > 0, squared_norms, np.inf)
    sizes = np.bincount(user_codes)
    sorted_squared_norms = candidate_squared_norms[
        np.lexsort((candidate_squared_norms, user_codes))
    ]
    bounds = np.where(
        sizes > k,
        sorted_squared_norms.take(np.cumsum(sizes) - sizes + k, mode="clip"),
        np.inf,
    )
    return np.exp2(np.ceil(2 * np.log2(1.001 * bounds + 1)) / 2).astype(np.float32)[
        user_codes
    ]


def compute_history_dot_products(
    entries: pa.Table, histories: pa.Table, k: int
) -> Iterator[pa.Table]:
    """Yield the dot products that ``find_nearest_in_histories`` cannot derive from one history.

    The arguments match ``find_block_neighbors``, with ``share``, ``row`` and ``is_long`` (whether
    the history is long) added to each entry. A query entry (``asks``) gets the dot products that
    other users contribute to or, in a long history, those of its ``k`` nearest neighbors. ``step``
    is the neighbor's row offset from the entry. Candidates beyond the entry's distance bound
    (``reach``) are pruned, since omitting a dot product can only overestimate the distance.
    """
    other_ids, other_ratings, other_squared_norms, other_rows = (
        pc.list_flatten(histories[f"other_{name}"]).to_numpy()
        for name in ("id", "rating", "square_sum", "row")
    )
    starts, sizes = _history_spans(entries, histories)
    item_ids, weights, squared_norms = _columns(
        entries, "item_id", "weight", "square_sum"
    )
    shard_ids, rows, is_query, is_long, bounds = _columns(
        entries, "share", "row", "asks", "is_long", "reach"
    )
    item_codes = _factorize(item_ids)
    other_codes = _factorize(other_ids)

    for batch_rows in _batch_entries_by_item(item_codes, sizes):
        entry_idx, other_idx = expand_history_pairs(
            batch_rows, starts[batch_rows], sizes[batch_rows]
        )
        pair_codes = _factorize(item_codes[entry_idx] << 32 | other_codes[other_idx])
        products = weights[entry_idx] * other_ratings[other_idx]
        dots = np.bincount(pair_codes, products)[pair_codes]
        candidates = np.flatnonzero(
            is_query[entry_idx]
            & (other_squared_norms[other_idx] - 2 * dots <= bounds[entry_idx])
        )
        entry_idx = entry_idx[candidates]
        other_idx = other_idx[candidates]
        products = products[candidates]
        dots = dots[candidates]
        is_pair = item_ids[entry_idx] != other_ids[other_idx]
        long_idx = np.flatnonzero(is_pair & is_long[entry_idx])
        cost = _ranking_cost(
            "euclidean",
            squared_norms[entry_idx[long_idx]],
            other_squared_norms[other_idx[long_idx]],
            dots[long_idx],
        )
        should_emit = is_pair & ~is_long[entry_idx] & (dots != products)
        should_emit[
            long_idx[
                _top_k_by_cost(
                    entry_idx[long_idx], cost, other_ids[other_idx[long_idx]], k
                )[0]
            ]
        ] = True
        entry_idx = entry_idx[should_emit]
        other_idx = other_idx[should_emit]
        positions = {
            "share": shard_ids[entry_idx],
            "row": rows[entry_idx],
            "step": other_rows[other_idx] - rows[entry_idx],
        }
        yield pa.table(positions | {"dot_product": dots[should_emit]})


def find_nearest_in_histories(
    entries: pa.Table, dots: pa.Table, k: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Find the ``k`` nearest other items in the user's history for each query entry (``asks``).

    ``entries`` must contain complete histories sorted by user, and ``dots`` their full output from
    ``compute_history_dot_products``. Yields one slice of rows at a time, along with the entry row
    indices, neighbor row indices, dot products and ranks.
    """
    item_ids, ratings, squared_norms = _columns(
        entries, "item_id", "rating", "square_sum"
    )
    is_query, is_long, bounds = _columns(entries, "asks", "is_long", "reach")
    user_codes = _factorize(entries["user_id"].to_numpy())
    candidate_rows = np.flatnonzero(ratings > 0)
    lengths = np.bincount(user_codes[candidate_rows], minlength=user_codes[-1] + 1)
    starts = (np.cumsum(lengths) - lengths)[user_codes]
    sizes = lengths[user_codes] * (is_query & ~is_long)
    history_positions = np.cumsum(ratings > 0) - 1 - starts
    dot_columns = _columns(dots, "row", "step", "dot_product")
    row_order = np.argsort(dot_columns[0], kind="stable")
    dot_offsets = np.append(
        0, np.cumsum(np.bincount(dot_columns[0], minlength=len(item_ids)))
    )
    pair_offsets = np.append(0, np.cumsum(sizes))
    slice_starts = np.flatnonzero(
        np.diff((dot_offsets + pair_offsets)[:-1] // SLICE_SIZE, prepend=-1)
    )

    for start, end in zip(
        slice_starts.tolist(), [*slice_starts[1:].tolist(), len(item_ids)]
    ):
        entry_idx, candidate_idx = expand_history_pairs(
            np.arange(start, end), starts[start:end], sizes[start:end]
        )
        other_idx = candidate_rows[candidate_idx]
        products = ratings[entry_idx] * ratings[other_idx]
        rows, row_offsets, dot_values = (
            column[row_order[dot_offsets[start] : dot_offsets[end]]]
            for column in dot_columns
        )
        pair_idx = (
            pair_offsets[rows]
            - pair_offsets[start]
            + history_positions[rows + row_offsets]
        )
        should_append, is_pair = (
            is_long[rows],
            item_ids[entry_idx] != item_ids[other_idx],
        )
        products[pair_idx[~should_append]] = dot_values[~should_append]
        is_pair &= squared_norms[other_idx] - 2 * products <= bounds[entry_idx]
        entry_idx, other_idx, products = (
            np.concatenate([local[is_pair], precomputed[should_append]])
            for local, precomputed in (
                (entry_idx, rows),
                (other_idx, rows + row_offsets),
                (products, dot_values),
            )
        )
        cost = _ranking_cost(
            "euclidean", squared_norms[entry_idx], squared_norms[other_idx], products
        )
        top_idx, rank = _top_k_by_cost(entry_idx, cost, item_ids[other_idx], k)
        yield slice(start, end), entry_idx[top_idx], other_idx[top_idx], products[
            top_idx
        ], rank.astype(np.int32)


def distances(neighbors: dict[str, np.ndarray]) -> np.ndarray:
    """Compute Euclidean distances to neighbors from squared norms and dot products."""
    products = (
        neighbors[name] for name in ("square_sum", "other_square_sum", "dot_product")
    )
    return np.sqrt(_ranking_cost("euclidean", *products) / ROUNDING_SCALE)


def aggregate_neighbors(neighbors: pa.Table, terms: Terms) -> pa.Table:
    """Reduce each ``find_block_neighbors`` list to its ids, ``n_partners`` and summed ``terms``."""
    columns = {name: neighbors[name].to_numpy() for name in neighbors.column_names}
    columns["distance"] = distances(columns)
    is_first = columns["rank"] == 1
    group_idx = np.cumsum(is_first) - 1
    return pa.table(
        {name: columns[name][is_first] for name in ("user_id", "item_id")}
        | {"n_partners": np.bincount(group_idx)}
        | {
            name: np.bincount(group_idx, term).astype(float)
            for name, term in terms(columns).items()
        }
    )


def closest(
    neighbors: pa.Table, k: int, measure: Measure
) -> tuple[pa.Table, np.ndarray]:
    """Return each item's ``k`` nearest rows of ``find_block_neighbors`` output, and their ranks."""
    item_ids, other_ids = _columns(neighbors, "item_id", "other_id")
    cost = _ranking_cost(
        measure, *_columns(neighbors, "square_sum", "other_square_sum", "dot_product")
    )
    top_idx, rank = _top_k_by_cost(item_ids, cost, other_ids, k)
    return neighbors.take(top_idx), rank


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _history_spans(
    entries: pa.Table, histories: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each entry's history in the flattened lists."""
    lengths = pc.list_value_length(histories["other_id"]).to_numpy()
    history_idx = pc.index_in(entries["user_id"], histories["user_id"]).to_numpy()
    return (np.cumsum(lengths) - lengths)[history_idx], lengths[history_idx]


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode distinct values as consecutive zero-based integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _batch_entries_by_item(
    item_codes: np.ndarray, pair_counts: np.ndarray
) -> list[np.ndarray]:
    """Split entry indices into batches of similar cost, keeping each item's entries together."""
    item_order = np.argsort(item_codes)
    item_starts = np.flatnonzero(np.diff(item_codes[item_order], prepend=-1))
    batch_ids = np.cumsum(pair_counts[item_order])[item_starts] // SLICE_SIZE
    return np.split(item_order, item_starts[1:][np.diff(batch_ids) > 0])


def expand_history_pairs(
    entries: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each entry index with the position of every item in its user's history."""
    shifts = starts - (np.cumsum(sizes) - sizes)
    return np.repeat(entries, sizes), np.arange(sizes.sum()) + np.repeat(shifts, sizes)


def _representative_indices(codes: np.ndarray, n_codes: int) -> np.ndarray:
    """Return the index of one occurrence of each code."""
    indices = np.empty(n_codes, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices


def _ranking_cost(
    measure: Measure,
    squared_norms: np.ndarray,
    other_squared_norms: np.ndarray,
    dots: np.ndarray,
) -> np.ndarray:
    """Return non-negative costs that rank neighbors like the expressions in ``geometry``."""
    if measure == "euclidean":
        return np.abs(
            np.rint((squared_norms + other_squared_norms - 2 * dots) * ROUNDING_SCALE)
        )
    cosine = np.minimum(dots / np.sqrt(squared_norms * other_squared_norms), 1)
    return ROUNDING_SCALE - np.floor(cosine * ROUNDING_SCALE + 0.5)


def _top_k_by_cost(
    group: np.ndarray, cost: np.ndarray, tiebreak: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of the ``k`` lowest costs in each group.

    A fast sort on an integer key that packs the group and float32 cost prunes most candidates.
    Only the remainder are sorted exactly.
    """
    codes = _factorize(group)
    packed_keys = codes << 32 | cost.astype(np.float32).view(np.int32)
    sizes = np.bincount(codes)
    thresholds = np.sort(packed_keys)[
        np.cumsum(sizes) - sizes + np.minimum(sizes, k) - 1
    ]
    candidates = np.flatnonzero(packed_keys <= thresholds[codes])
    candidates = candidates[
        np.lexsort((tiebreak[candidates], cost[candidates], codes[candidates]))
    ]
    rank = (
        np.arange(len(candidates))
        - np.searchsorted(codes[candidates], codes[candidates])
        + 1
    )
    return candidates[rank <= k], rank[rank <= k]
