"""Connected components of linked documents or vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.concurrency import task_count
from reelrank.operators.graph import item_components
from reelrank.storage.scratch import materialize

MIN_EDGES_PER_TASK = 250_000
MAX_EDGES_PER_TASK = 1_000_000


def find_connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the lowest id reachable via ``edges``, to a single column of ``ids``.

    ``edges`` has two id columns. Each task first contracts a bounded partition of the edges to star
    graphs, which reduces the number of iterations in the distributed search.
    """
    edges = materialize(
        edges.toDF("left", "right").selectExpr("bigint(left)", "bigint(right)")
    )
    n_tasks = task_count(
        edges.sparkSession, edges.count(), MIN_EDGES_PER_TASK, MAX_EDGES_PER_TASK
    )
    star_edges = edges.repartition(n_tasks).mapInArrow(_contract_edges, edges.schema)
    return item_components(ids.toDF("item_id"), star_edges).toDF(
        *ids.columns, "component_id"
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left`` and ``right`` pairwise, updating ``roots`` to each component's lowest node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([endpoints.to_numpy() for endpoints in batch.columns])
        for batch in batches
    ]
    if edges:
        ids, nodes = np.unique(np.hstack(edges), return_inverse=True)
        roots = np.arange(len(ids))
        union_components(roots, *nodes.reshape(2, -1))
        yield pa.record_batch({"left": ids, "right": ids[roots]})
