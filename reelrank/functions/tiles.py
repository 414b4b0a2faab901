"""Serialize and multiply tiles. A tile holds the ratings of two item groups by their common raters.

An entry with a rating of 0 is not part of its user's history; it only queries that history for
neighbors. A ``share`` is one shard of the users.

The module is pickled by value with the functions that use it, so executors need not install it.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelrank.functions import sparse
from reelrank.functions.parcels import build_user_histories, from_bytes, to_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Message schema: a compressed table, routed to the tile or group whose id is ``address``.
SCHEMA = "address int, of_items boolean, content binary"

NEIGHBOR_FIELDS = {
    "item_id": "long",
    "square_sum": "double",
    "other_id": "long",
    "other_square_sum": "double",
    "n_common": "long",
    "dot_product": "double",
}

# A tile flushes its dot products to the user shards once it has buffered this many.
DOT_PRODUCTS_PER_BATCH = 2**20

_DOT_PRODUCT_SCHEMA = pa.schema(
    {"row": pa.int32(), "step": pa.int32(), "dot_product": pa.float64()}
)
_PAIR_SORT_KEYS = [("user_id", "ascending"), ("item_id", "ascending")]
_ROLE_COLUMNS = ["asks", "is_long", "reach"]


def pack_ratings(share: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield a message per tile with the ratings of the shard's users who have an item pair in it."""
    share = share.sort_by(_PAIR_SORT_KEYS).combine_chunks()
    return _route_entries_to_tiles(share, share.select(["item_id", "rating"]))


def bundle(share: pa.Table, k: int, long_history: int) -> Iterator[pa.RecordBatch]:
    """Serialize a shard as one message in a fixed row order, adding ``is_long`` and ``reach``."""
    shard_id = share["share"][0].as_py()
    share = share.drop_columns("share").sort_by(_PAIR_SORT_KEYS)
    user_idx = np.unique(share["user_id"].to_numpy(), return_inverse=True)[1]
    history_lengths = np.bincount(user_idx, share["rating"].to_numpy() > 0)
    annotated = share.append_column(
        "is_long", pa.array(history_lengths[user_idx] > long_history)
    )
    annotated = annotated.append_column(
        "reach", pa.array(sparse.compute_distance_bounds(share, k))
    )
    yield _build_message(
        shard_id, to_bytes(annotated, user_id="PLAIN", item_id="BYTE_STREAM_SPLIT")
    )


def pack_bundles(bundles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Route each bundle as in ``pack_ratings``, adding the shard and row to return results to."""
    for batch in bundles:
        for shard_id, content in zip(batch["address"], batch["content"]):
            share = from_bytes(content).combine_chunks()
            payload = (
                share.select(["item_id", "rating", *_ROLE_COLUMNS])
                .append_column("share", pa.repeat(shard_id, len(share)))
                .append_column("row", pa.array(np.arange(len(share), dtype=np.int32)))
            )
            yield from _route_entries_to_tiles(
                share, payload, row="DELTA_BINARY_PACKED"
            )


def pack_items(items: pa.Table, n_groups: int) -> Iterator[pa.RecordBatch]:
    """Replicate one group's ``item_id``, ``square_sum`` and ``group`` to each of its tiles."""
    content = to_bytes(items.sort_by("item_id"), item_id="DELTA_BINARY_PACKED")
    for other_group in range(n_groups):
        yield _build_message(
            _get_tile_id(items["group"][0].as_py(), other_group), content, of_items=True
        )


def find_tile_pairs(
    messages: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's co-rated item pairs that meet ``min_cosine``, with the lower id first."""
    for _, entries, histories in _iter_tile_sides(messages):
        for pairs in sparse.iter_block_neighbors(
            entries, histories, None, "cosine", per_entry=False
        ):
            pairs = pairs.select(list(NEIGHBOR_FIELDS))
            if min_cosine > 0:
                norm_products = pc.sqrt(
                    pc.multiply(pairs["square_sum"], pairs["other_square_sum"])
                )
                cosines = pc.divide(pairs["dot_product"], norm_products)
                pairs = pairs.filter(pc.greater_equal(cosines, min_cosine))
            yield from pairs.to_batches()


def find_tile_candidates(
    messages: Iterable[pa.RecordBatch], k: int, measure: sparse.Measure
) -> Iterator[pa.RecordBatch]:
    """Find each item's ``k`` nearest neighbors within a tile and route them to the item's group."""
    for group, entries, histories in _iter_tile_sides(messages):
        candidates = sparse.find_block_neighbors(
            entries, histories, k, measure, per_entry=False
        )
        encodings = dict.fromkeys(["item_id", "other_id"], "BYTE_STREAM_SPLIT")
        yield _build_message(
            group, to_bytes(candidates.select(list(NEIGHBOR_FIELDS)), **encodings)
        )


def merge_top_k_candidates(
    messages: Iterable[pa.RecordBatch], k: int, measure: sparse.Measure
) -> Iterator[pa.RecordBatch]:
    """Merge a group's candidates tile by tile into each item's top ``k``, with their ``rank``."""
    accumulated = []
    for batch in messages:
        for content in batch["content"]:
            top_k, rank = sparse.closest(
                pa.concat_tables([*accumulated, from_bytes(content)]), k, measure
            )
            accumulated = [top_k]
    yield from top_k.append_column("rank", pa.array(rank, pa.int32())).to_batches(
        sparse.SLICE_SIZE
    )


def answer(messages: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Run ``sparse.compute_history_dot_products`` on a tile and route results to their shards."""
    buffered, n_buffered = [], 0
    for _, entries, histories in _iter_tile_sides(messages):
        for dot_products in sparse.compute_history_dot_products(entries, histories, k):
            buffered.append(dot_products)
            n_buffered += len(dot_products)
            if n_buffered >= DOT_PRODUCTS_PER_BATCH:
                yield from _route_dot_products(pa.concat_tables(buffered))
                buffered, n_buffered = [], 0
    if n_buffered:
        yield from _route_dot_products(pa.concat_tables(buffered))


def list_history_neighbors(
    messages: Iterable[pa.RecordBatch], k: int, neighbor_columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each entry's ``k`` neighbors with ``neighbor_columns``, from a bundle and its dot products."""
    entries, dot_products = _unpack_entries_and_dot_products(messages)
    queries = entries.select(["user_id", "item_id", "square_sum"])
    candidates = _rename_as_other(entries, neighbor_columns)
    names = [*queries.column_names, *candidates.column_names, "dot_product", "rank"]
    for _, query_idx, neighbor_idx, *metrics in sparse.find_nearest_in_histories(
        entries, dot_products, k
    ):
        columns = [
            *queries.take(query_idx).columns,
            *candidates.take(neighbor_idx).columns,
            *metrics,
        ]
        yield from pa.table(columns, names).to_batches()


def aggregate_history_neighbors(
    messages: Iterable[pa.RecordBatch],
    k: int,
    neighbor_columns: list[str],
    terms: sparse.Terms,
) -> Iterator[pa.RecordBatch]:
    """Yield each query entry with its user's count and mean, and sums over ``list_history_neighbors``."""
    entries, dot_products = _unpack_entries_and_dot_products(messages)
    candidates = _rename_as_other(entries, neighbor_columns)
    candidates = {name: candidates[name].to_numpy() for name in candidates.column_names}
    user_idx = np.unique(entries["user_id"].to_numpy(), return_inverse=True)[1]
    counts = np.bincount(user_idx, candidates["other_rating"] > 0).astype(np.int64)
    means = np.bincount(user_idx, candidates["other_rating"]) / np.maximum(counts, 1)
    queries = entries.drop_columns(["square_sum", "group", *_ROLE_COLUMNS])
    for rows, query_idx, neighbor_idx, products, _ in sparse.find_nearest_in_histories(
        entries, dot_products, k
    ):
        neighbors = {name: values[neighbor_idx] for name, values in candidates.items()}
        neighbors |= {
            "square_sum": candidates["other_square_sum"][query_idx],
            "dot_product": products,
        }
        neighbors["distance"] = sparse.distances(neighbors)
        sum_by_query = partial(
            np.bincount, query_idx - rows.start, minlength=rows.stop - rows.start
        )
        columns = dict(zip(queries.column_names, queries[rows].columns))
        columns |= {
            "user_count": counts[user_idx[rows]],
            "user_mean": means[user_idx[rows]],
        }
        columns |= {"n_partners": sum_by_query()}
        columns |= {
            name: sum_by_query(term).astype(float)
            for name, term in terms(neighbors).items()
        }
        yield from pa.table(columns).filter(entries["asks"][rows]).to_batches()


def _route_entries_to_tiles(
    share: pa.Table, payload: pa.Table, **encodings: str
) -> Iterator[pa.RecordBatch]:
    user_idx = np.unique(share["user_id"].to_numpy(), return_inverse=True)[1]
    groups = share["group"].to_numpy()
    group_rows = {
        group: np.flatnonzero(groups == group) for group in np.unique(groups).tolist()
    }
    raters = {group: user_idx[rows] for group, rows in group_rows.items()}
    n_rated = {
        group: np.minimum(np.bincount(users, minlength=user_idx[-1] + 1), 2).astype(
            np.int8
        )
        for group, users in raters.items()
    }
    for low, high in combinations_with_replacement(group_rows, 2):
        sides = [
            group_rows[a][n_rated[b][raters[a]] > (a == b)]
            for a, b in {(low, high), (high, low)}
        ]
        tile_rows = np.sort(np.concatenate(sides))
        if len(tile_rows):
            is_first = pa.array(np.diff(user_idx[tile_rows], prepend=-1) > 0)
            entries = payload.take(tile_rows).append_column("starts_history", is_first)
            content = to_bytes(entries, item_id="BYTE_STREAM_SPLIT", **encodings)
            yield _build_message(_get_tile_id(low, high), content)


def _route_dot_products(dot_products: pa.Table) -> Iterator[pa.RecordBatch]:
    shard_ids = dot_products["share"].to_numpy().astype(np.int64)
    order = np.argsort(shard_ids << 32 | dot_products["row"].to_numpy())
    dot_products = dot_products.drop_columns("share").combine_chunks()
    unique_shard_ids, starts = np.unique(shard_ids[order], return_index=True)
    for shard_id, rows in zip(unique_shard_ids.tolist(), np.split(order, starts[1:])):
        yield _build_message(
            shard_id,
            to_bytes(dot_products.take(rows), row="DELTA_BINARY_PACKED"),
            of_items=True,
        )


def _deserialize_messages(
    messages: Iterable[pa.RecordBatch],
) -> tuple[list[pa.Table], list[pa.Table]]:
    """Deserialize messages into entry tables and item data tables, according to ``of_items``."""
    entries, items = [], []
    for batch in messages:
        for of_items, content in zip(batch["of_items"].to_pylist(), batch["content"]):
            (items if of_items else entries).append(from_bytes(content))
    return entries, items


def _unpack_entries_and_dot_products(
    messages: Iterable[pa.RecordBatch],
) -> tuple[pa.Table, pa.Table]:
    (entries,), dot_products = _deserialize_messages(messages)
    return entries.combine_chunks(), pa.concat_tables(
        [_DOT_PRODUCT_SCHEMA.empty_table(), *dot_products]
    )


def _rename_as_other(entries: pa.Table, neighbor_columns: list[str]) -> pa.Table:
    names = ["other_id", *(f"other_{name}" for name in neighbor_columns)]
    return entries.select(["item_id", *neighbor_columns]).rename_columns(names)


def _iter_tile_sides(
    messages: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table, pa.Table]]:
    """Yield each group of a tile, its entries, and its raters' histories in the opposite group."""
    rows, items = _deserialize_messages(messages)
    if not rows:
        return
    rows, items = pa.concat_tables(rows), pa.concat_tables(items).combine_chunks()
    user_idx = pc.cumulative_sum(rows["starts_history"].cast(pa.int32()))
    item_idx = pc.index_in(rows["item_id"], items["item_id"])
    rows = rows.append_column("user_id", user_idx)
    rows = rows.append_column("square_sum", items["square_sum"].take(item_idx))
    entry_groups, groups = (
        items["group"].take(item_idx),
        pc.unique(items["group"]).to_pylist(),
    )
    sides = [
        rows.filter(pc.equal(entry_groups, group)).combine_chunks() for group in groups
    ]
    history_columns = [
        "rating",
        "item_id",
        "square_sum",
        *({"row"} & set(rows.column_names)),
    ]
    del rows, user_idx, item_idx, entry_groups
    # NumPy cannot reuse freed memory that Arrow's pool still retains.
    pa.default_memory_pool().release_unused()
    for group, side, opposite in zip(groups, sides, reversed(sides)):
        if "asks" in side.column_names:
            opposite = opposite.filter(pc.greater(opposite["rating"], 0))
            side = side.filter(
                np.isin(side["user_id"].to_numpy(), opposite["user_id"].to_numpy())
            )
        else:
            side = side.append_column("asks", pa.repeat(True, len(side)))
        if len(side):
            yield group, side.append_column(
                "weight", side["rating"]
            ), build_user_histories(opposite, history_columns)


def _get_tile_id(group: int, other_group: int) -> int:
    low, high = sorted((group, other_group))
    return high * (high + 1) // 2 + low


def _build_message(
    address: int, content: bytes, of_items: bool = False
) -> pa.RecordBatch:
    columns = [
        pa.array([address], pa.int32()),
        pa.array([of_items]),
        pa.array([content]),
    ]
    return pa.record_batch(columns, ["address", "of_items", "content"])
