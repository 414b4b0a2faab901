"""Temporary Spark config overrides for tuning individual steps. They never affect results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Roughly half a million to a million rows of compressed ratings.
BYTES_PER_SMALL_TASK = 8 << 20
ROWS_PER_SMALL_TASK = 500_000

_lock = Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it finishes.

    Otherwise the files remain until the JVM garbage-collects the query plan, and a multi-step job
    needs enough disk space for all of them at once.
    """
    return _override_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Use small, fixed-size tasks in the block, scaling the partition count to the size of ``df``.

    Spark sizes tasks by compressed bytes. That suits most steps, but narrow rows with nearly
    unique keys take about twenty times as much space in an aggregation's hash table.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, df.count() // ROWS_PER_SMALL_TASK)
    return _override_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(BYTES_PER_SMALL_TASK),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
                BYTES_PER_SMALL_TASK
            ),
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
                2 * BYTES_PER_SMALL_TASK
            ),
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                n_partitions
            ),
        },
    )


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings``, restoring each one when the last thread using it exits its block."""
    with _lock:
        for name, value in settings.items():
            _original_settings.setdefault((spark, name), spark.conf.get(name, None))
            _ref_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            for name in settings:
                _ref_counts[spark, name] -= 1
                if _ref_counts[spark, name]:
                    continue
                del _ref_counts[spark, name]
                if (original := _original_settings.pop((spark, name))) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)
