"""Alternating bias updates: one step per user shard and one per item group.

Shards and groups exchange compressed tables with one row per item that they have in common. This
module is pickled by value, so it does not need to be installed on the executors.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelrank.functions.parcels import from_bytes, to_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "address int, sender int, content binary"
BIAS_SCHEMA = "entity_id long, n_ratings long, bias double"

# Sentinel sender ids for a shard's own ratings and items tables.
_RATINGS, _ITEMS = -1, -2


def bundle(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a shard's ratings and its items, sorting the items to match incoming biases."""
    ratings = pa.Table.from_batches(rows).sort_by("user_id")
    items = ratings.group_by(["group", "item_id"], use_threads=False).aggregate([])
    items = items.sort_by([("group", "ascending"), ("item_id", "ascending")])
    shard_id = ratings["share"][0].as_py()
    item_idx = pc.index_in(ratings["item_id"], items["item_id"])
    ratings = ratings.select(["user_id", "excess"]).append_column("place", item_idx)
    yield _serialize_message(
        shard_id, _RATINGS, ratings, user_id="PLAIN", place="BYTE_STREAM_SPLIT"
    )
    yield _serialize_message(shard_id, _ITEMS, items, item_id="DELTA_BINARY_PACKED")


def fit_users(
    messages: Iterable[pa.RecordBatch], is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Fit a shard's user biases and send per-item residual sums to the item groups.

    On the last iteration, yield the user biases instead. User biases are 0 until item biases have
    been received from the groups.
    """
    shard_id, tables = _deserialize_messages(messages)
    ratings = tables.pop(_RATINGS)
    items = tables.pop(_ITEMS)
    residuals = ratings["excess"].to_numpy()
    item_idx = ratings["place"].to_numpy()
    if tables:
        item_biases = pa.concat_tables(tables.values())["bias"].to_numpy()
        user_biases, user_idx = _compute_biases(
            ratings["user_id"], residuals - item_biases[item_idx]
        )
        if is_last:
            yield user_biases
            return
        residuals = residuals - user_biases["bias"].to_numpy()[user_idx]
    totals = pa.table(
        {
            "item_id": items["item_id"],
            "n": np.bincount(item_idx),
            "total": np.bincount(item_idx, residuals),
        }
    )
    spans = np.unique(items["group"].to_numpy(), return_index=True, return_counts=True)
    for group_id, start, size in zip(*spans):
        group_totals = totals.slice(start, size)
        yield _serialize_message(
            group_id,
            shard_id,
            group_totals,
            item_id="DELTA_BINARY_PACKED",
            total="BYTE_STREAM_SPLIT",
        )


def fit_items(
    messages: Iterable[pa.RecordBatch], is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Fit a group's item biases and send each user shard the biases of its items.

    On the last iteration, yield the item biases instead.
    """
    group_id, tables = _deserialize_messages(messages)
    totals = pa.concat_tables(tables.values())
    item_biases, item_idx = _compute_biases(
        totals["item_id"], totals["total"].to_numpy(), totals["n"].to_numpy()
    )
    if is_last:
        yield item_biases
        return
    ends = np.cumsum([len(table) for table in tables.values()])
    for shard_id, biases in zip(
        tables, np.split(item_biases["bias"].to_numpy()[item_idx], ends[:-1])
    ):
        yield _serialize_message(
            shard_id, group_id, pa.table({"bias": biases}), bias="BYTE_STREAM_SPLIT"
        )


def _compute_biases(
    ids: pa.ChunkedArray, totals: np.ndarray, counts: np.ndarray | None = None
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one ``BIAS_SCHEMA`` row per distinct id, and the row index of each input id."""
    encoded_ids = pc.dictionary_encode(ids.combine_chunks())
    codes = encoded_ids.indices.to_numpy()
    n_ratings = np.bincount(codes, counts).astype(np.int64)
    columns = [
        encoded_ids.dictionary,
        n_ratings,
        np.bincount(codes, totals) / n_ratings,
    ]
    return pa.record_batch(columns, ["entity_id", "n_ratings", "bias"]), codes


def _deserialize_messages(
    messages: Iterable[pa.RecordBatch],
) -> tuple[int, dict[int, pa.Table]]:
    """Return the messages' common destination and their tables, keyed and ordered by sender."""
    rows = pa.Table.from_batches(messages).sort_by("sender")
    tables = zip(rows["sender"].to_pylist(), map(from_bytes, rows["content"]))
    return rows["address"][0].as_py(), dict(tables)


def _serialize_message(
    address: int, sender: int, table: pa.Table, **encodings: str
) -> pa.RecordBatch:
    header = [pa.array([value], pa.int32()) for value in (address, sender)]
    payload = pa.array([to_bytes(table, **encodings)])
    return pa.record_batch([*header, payload], ["address", "sender", "content"])
