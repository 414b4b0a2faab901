"""Helpers for sizing tasks, distributing work and running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Argument = TypeVar("Argument")
Result = TypeVar("Result")

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[Batches], Batches]

MAX_TASKS = 2**16


def task_count(
    spark: SparkSession, total_work: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count that uses all task slots and keeps each task within ``max_per_task``.

    Slots are left idle if filling them would make tasks smaller than ``min_per_task``.
    """
    n_slots = spark.sparkContext.defaultParallelism
    return max(
        ceil(total_work / max_per_task),
        min(ceil(total_work / min_per_task), n_slots),
        1,
    )


def map_by_partition_key(
    df: DataFrame, key_col: str, n_keys: int, transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``transform`` per zero-based ``key_col`` value, spreading keys evenly across tasks."""

    def apply_transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)

    partitioned = df.repartitionById(min(n_keys, MAX_TASKS), key_col)
    return partitioned.groupBy(key_col).applyInArrow(apply_transform, schema)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Argument], Result],
    arguments: Iterable[Argument],
    max_workers: int = 4,
) -> list[Result]:
    """Run an independent Spark ``action`` per argument concurrently, preserving result order.

    The calls inherit the caller's job group. After a failure, pending calls are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
