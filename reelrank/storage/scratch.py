"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, and gives the optimizer accurate
size statistics. It is deleted when the enclosing ``scratch_scope`` ends, or else at program exit.
"""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from reelrank.storage import files
from reelrank.tuning import eager_shuffle_cleanup

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="reelrank-")
    if not context.getCheckpointDir():
        # ALS reads this from the SparkContext and silently skips checkpointing if it is unset.
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/reelrank/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    DataFrames are lazy and may read those tables, so write or collect results inside the block.
    """
    folder = new_scratch_path(spark, "scratch")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        files.remove_owned_folder(spark, folder)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, optionally in a different session."""
    return _write_scratch_table(rows, spark)[0]


def materialize_compact(rows: DataFrame, *delta_encoded_columns: str) -> DataFrame:
    """Like ``materialize``, but trades write speed for smaller files.

    ``delta_encoded_columns`` names nearly sorted integer columns, which suit delta encoding.
    """
    options = {
        f"parquet.enable.dictionary#{name}": "false" for name in delta_encoded_columns
    }
    if delta_encoded_columns:
        options["parquet.writer.version"] = "v2"
    return _write_scratch_table(rows, compression="zstd", **options)[0]


def iterate(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until convergence, materializing each state and deleting the previous one."""
    state_df, folder = _write_scratch_table(initial_df)
    while not has_converged(state_df):
        previous_folder = folder
        state_df, folder = _write_scratch_table(step(state_df))
        files.remove_owned_folder(state_df.sparkSession, previous_folder)
    return state_df


@cache
def _get_session_scope(spark: SparkSession) -> str:
    folder = new_scratch_path(spark, "scratch")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)

    @atexit.register
    def remove_scratch_folder() -> None:
        with suppress(Py4JError, OSError):
            file_system.delete(hadoop_path, True)

    return folder


def _write_scratch_table(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> tuple[DataFrame, str]:
    spark = spark or rows.sparkSession
    folder = f"{_scope.get() or _get_session_scope(spark)}/{uuid4().hex}"
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder), folder
