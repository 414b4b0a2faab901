"""Apply vectorised Arrow functions to a text column in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20

# Just under two slices, because a batch includes the row that exceeds its limit.
BATCH_BYTES = 2_000_000

# Per-row overhead added to the text size, so that slices of empty texts are bounded too.
ROW_BYTES = 256


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to ``BATCH_BYTES`` unless the session already sets one.

    The JVM and Python both retain buffers as large as the largest batch. The setting is not
    restored afterwards, because DataFrames are evaluated lazily.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(BATCH_BYTES))


def sanitise_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about ``SLICE_BYTES``. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    slice_ids = np.cumsum(sizes) // SLICE_BYTES
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, column: str = "text"
) -> Column:
    """Apply ``func`` to each slice of a text column using an Arrow UDF.

    ``func`` must return one value per text and never receives nulls.
    """

    @F.arrow_udf(from_arrow_type(return_type))
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice])
        # Workers are reused and would otherwise retain this task's freed memory in later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Mark as nondeterministic so the optimizer does not repeat the UDF in filters on its result.
    return map_slices.asNondeterministic()(sanitise_text(column))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting any with the same name."""
    temp_col = f"fields_{uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in names}
    ).drop(temp_col)


def to_struct_array(struct_type: pa.StructType, *columns: object) -> pa.StructArray:
    """Build a struct array from one sequence of values per field of ``struct_type``."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def as_objects(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
