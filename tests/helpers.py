"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from typing import Any
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.schemas import SCHEMAS
from reelrank.storage import files


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table with the given Spark schema."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = "ratings"
) -> DataFrame:
    """Create a DataFrame from rows, where ``schema`` is a table name or a DDL string."""
    spark_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(rows, spark_schema), spark_schema)


def append_rows(data_dir: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, SCHEMAS[table]), table_dir / f"{uuid4().hex}.parquet"
    )


def write_lines(directory: Path, file_name: str, lines: Iterable[str]) -> str:
    """Write lines to a text file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def export_lines(data_dir: str, table: str, parent_dir: Path) -> str:
    """Rebuild the source text files from a table of raw lines and return their directory."""
    query = (
        f"SELECT file_name, list(raw_line ORDER BY line_id) FROM {table} GROUP BY ALL"
    )
    for file_name, lines in to_sorted_rows(run_sql(data_dir, query)):
        write_lines(parent_dir / table, file_name, lines)
    return str(parent_dir / table)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            # Without can_have_nan, DuckDB relies on Parquet statistics, which exclude NaN.
            source = f"read_parquet('{pattern}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {path.stem} AS FROM {source}")
        return pa.table(connection.sql(query))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats with an absolute tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row, tolerance
        ), f"found {row}, expected {expected_row}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, query)
    assert _columns(actual) == _columns(expected)
    assert_rows_equal(actual, to_sorted_rows(expected))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: Any, **kwargs: Any
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield metrics set on exit: ``n_bytes`` (shuffle write) and ``n_tasks`` (max per stage)."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.n_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.n_tasks = max(stage.numTasks() for stage in stages)


@contextmanager
def crash_at_commit(nth: int = 1, after_writing: bool = False) -> Iterator[None]:
    """Inject and expect a failure at the ``nth`` commit, before or after the manifest write."""
    create_text = files.create_text
    commit_counter = count(1)

    def create_text_with_failure(*args: Any) -> None:
        should_fail = next(commit_counter) >= nth
        if after_writing or not should_fail:
            create_text(*args)
        if should_fail:
            raise OSError("simulated stop")

    with patch.object(files, "create_text", create_text_with_failure), pytest.raises(
        Exception, match="simulated"
    ):
        yield


def _columns(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    floats = [value for value in row if isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(value) else round(value, 6) for value in floats
    ]


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        matches = (_is_close(*pair, tolerance) for pair in zip(left, right))
        return len(left) == len(right) and all(matches)
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=0, abs_tol=tolerance)
    return left == right
