"""Pack the user histories needed by each item block to reduce shuffle size.

A history is replicated to every block that contains one of its items. Shuffled as plain rows, each
copy would repeat the ids and item columns in full. A parcel instead stores the histories of one
bounded user shard for one block in a compressed columnar format, with item columns deduplicated.

This module is pickled by value, so it does not need to be installed on the executors.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

from reelrank.functions.sparse import expand_history_pairs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "block int, entries binary, items binary"

# Sentinel block id for an item that needs neighbors but is too large for a block.
OVERSIZED_BLOCK = -1
_NO_TARGET = -2

_ENTRY_COLUMNS = ["user_id", "rating", "weighs", "offered", "asks"]
_ROLE_COLUMNS = ["is_own", "is_guest"]


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize one shard (``share``) of entries into a parcel per item ``block``.

    A parcel contains the block's entries, plus any entries of the same users that are neighbor
    candidates (``offered``) or belong to an oversized item. A row with a null ``item_id`` only
    indicates that its block needs the user's history.
    """
    rows = (
        pa.Table.from_batches(batches)
        .drop_columns("share")
        .sort_by("user_id")
        .combine_chunks()
    )
    block_ids = pc.fill_null(rows["block"], _NO_TARGET).to_numpy()
    user_codes = np.unique(rows["user_id"].to_numpy(), return_inverse=True)[1]
    is_entry = pc.is_valid(rows["item_id"]).to_numpy()
    item_ids = pc.fill_null(rows["item_id"], 0).to_numpy()
    is_shared = pc.fill_null(rows["offered"], False).to_numpy() | (
        block_ids == OVERSIZED_BLOCK
    )
    shared_rows = np.flatnonzero(is_shared)
    sizes = np.bincount(user_codes[shared_rows], minlength=user_codes[-1] + 1)
    starts = np.cumsum(sizes) - sizes
    entry_data = rows.select(_ENTRY_COLUMNS)
    item_data = rows.drop_columns([*_ENTRY_COLUMNS, "block"])

    block_order = np.argsort(block_ids)
    unique_blocks, block_starts = np.unique(block_ids[block_order], return_index=True)
    for block_id, block_rows in zip(
        unique_blocks.tolist(), np.split(block_order, block_starts[1:])
    ):
        if block_id < 0:
            continue
        users = np.unique(user_codes[block_rows])
        history_rows = shared_rows[
            expand_history_pairs(users, starts[users], sizes[users])[1]
        ]
        output_rows = np.sort(
            np.concatenate(
                [
                    history_rows,
                    block_rows[is_entry[block_rows] & ~is_shared[block_rows]],
                ]
            )
        )
        unique_items, item_idx = np.unique(item_ids[output_rows], return_inverse=True)
        representative_rows = np.empty(len(unique_items), np.int64)
        representative_rows[item_idx] = output_rows
        entries = entry_data.take(output_rows).append_column(
            "place", pa.array(item_idx, pa.int32())
        )
        items = item_data.take(representative_rows)
        for role, role_block_id in zip(_ROLE_COLUMNS, (block_id, OVERSIZED_BLOCK)):
            items = items.append_column(
                role, pa.array(block_ids[representative_rows] == role_block_id)
            )
        yield pa.record_batch(
            {
                "block": pa.array([block_id], pa.int32()),
                "entries": [
                    to_bytes(entries, user_id="PLAIN", place="BYTE_STREAM_SPLIT")
                ],
                "items": [to_bytes(items, item_id="DELTA_BINARY_PACKED")],
            }
        )


def unpack_block(
    batches: Iterable[pa.RecordBatch], for_oversized: bool
) -> tuple[pa.Table, pa.Table]:
    """Deserialize a block's parcels into entries and histories for ``sparse.find_block_neighbors``.

    With ``for_oversized``, return the entries of oversized items instead, and restrict each history
    to the block's items. Entries with an empty history are dropped.
    """
    entries, histories = [], []
    for batch in batches:
        for packed_entries, packed_items in zip(batch["entries"], batch["items"]):
            rows = from_bytes(packed_entries)
            items = from_bytes(packed_items).take(rows["place"])
            history_columns = [
                "rating",
                *items.drop_columns(_ROLE_COLUMNS).column_names,
            ]
            for name in _ENTRY_COLUMNS:
                items = items.append_column(name, rows[name])
            is_candidate = (
                pc.and_(items["offered"], items["is_own"])
                if for_oversized
                else items["offered"]
            )
            histories.append(
                build_user_histories(items.filter(is_candidate), history_columns)
            )
            entries.append(
                items.filter(items["is_guest" if for_oversized else "is_own"])
            )
    entries = pa.concat_tables(entries)
    histories = pa.concat_tables(histories)
    entries = entries.filter(
        pc.is_in(entries["user_id"], histories["user_id"])
    ).combine_chunks()
    weight = pc.if_else(entries["weighs"], entries["rating"], 0.0)
    return entries.append_column("weight", weight), histories


def build_user_histories(sorted_entries: pa.Table, columns: list[str]) -> pa.Table:
    """Collect each of ``columns`` into one list per user. The input must be sorted by user."""
    user_ids, starts = np.unique(
        sorted_entries["user_id"].to_numpy(), return_index=True
    )
    offsets = pa.array(np.append(starts, len(sorted_entries)), pa.int32())
    lists = [
        pa.ListArray.from_arrays(offsets, sorted_entries[name].combine_chunks())
        for name in columns
    ]
    names = ["other_id" if name == "item_id" else f"other_{name}" for name in columns]
    return pa.table([user_ids, *lists], ["user_id", *names])


def to_bytes(table: pa.Table, **encodings: str) -> bytes:
    """Serialize a table to zstd Parquet, dictionary-encoding any column not in ``encodings``."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=[name for name in table.column_names if name not in encodings],
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def from_bytes(packed: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by ``to_bytes``."""
    return pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(use_threads=False)
