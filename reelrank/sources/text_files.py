"""Read folders of UTF-8 text files into DataFrames with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

TEXT_SCHEMA = "raw_line string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``line_id``, ``file_name`` and ``raw_line`` for each line of the files under ``path``.

    ``line_id`` orders lines by file name, then by position in the file. It is a struct rather than
    a sequential number so that large files can still be read in parallel and in a single pass.
    """
    lines_df = spark.read.schema(TEXT_SCHEMA).text(path, recursiveFileLookup=True)
    line_id = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    return lines_df.select(
        line_id.alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        "raw_line",
    )


def read_lines_stream(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream ``file_name`` and ``raw_line`` from files as they arrive under ``path``."""
    lines_df = reader.schema(TEXT_SCHEMA).text(path, recursiveFileLookup=True)
    return lines_df.select(F.col("_metadata.file_path").alias("file_name"), "raw_line")
