"""A job's output folder: versioned Parquet tables with atomic multi-table commits.

A commit writes new rows to new subfolders (parts), then writes a small, versioned JSON manifest
listing each table's parts. If a job stops before writing the manifest, no change is visible.
Committed data is never overwritten or deleted, so readers of earlier versions are unaffected.

Set ``bucket_by`` to a table's lookup column to hash-partition its large parts on that column.
Spark then prunes each lookup to the partitions that can contain the requested keys.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from math import ceil
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.concurrency import map_concurrently
from reelrank.joins import lookup_join
from reelrank.storage import files
from reelrank.storage.scratch import new_scratch_path
from reelrank.tuning import eager_shuffle_cleanup

log = logging.getLogger(__name__)

PARTS_PER_FOLD = 8
BYTES_PER_BUCKET = 32 << 20
MAX_BUCKETS = 2**16

# Name suffix for parts partitioned by ``_n_buckets`` (a power of two) and ``_bucket``.
_BUCKETED = "-buckets"


@dataclass(frozen=True)
class Replace:
    """Replace the whole table with ``rows``. ``compression`` defaults to the session's codec."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    compression: str | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows``. Columns are matched by name, and missing columns read as null."""

    rows: DataFrame
    bucket_by: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, which must be unique on ``key``, replacing stored rows with the same key."""

    rows: DataFrame
    key: Sequence[str]
    bucket_by: str | None = None


@dataclass(frozen=True)
class SetMetadata:
    """Store a small JSON value, such as a model's settings, in the manifest."""

    value: Any


Change = Replace | Append | Upsert | SetMetadata


def to_metadata_changes(**values: Any) -> dict[str, SetMetadata]:
    """Wrap each value in a ``SetMetadata`` change to pass to ``OutputFolder.commit``."""
    return {name: SetMetadata(value) for name, value in values.items()}


@dataclass(frozen=True)
class _Table:
    """A table's manifest entry. ``parts`` maps subfolders to their size in bytes, oldest first."""

    schema: dict[str, Any]
    key: Sequence[str] = ()
    parts: dict[str, int] = field(default_factory=dict)
    bucket_by: str | None = None

    @classmethod
    def of(cls, entry: dict[str, Any]) -> "_Table":
        """Parse a manifest entry, ignoring the legacy ``n_buckets`` field."""
        return cls(
            **{name: value for name, value in entry.items() if name != "n_buckets"}
        )


class OutputFolder:
    """The tables under ``root``, at the latest or a given version. Supports one writer at a time.

    ``root`` defaults to a new folder in the cluster's shared checkpoint folder.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "output")
        self.version = self._latest_version() if version is None else version
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, _Table] = {}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
            self.notes = manifest["notes"]
            self._tables = {
                name: _Table.of(entry) for name, entry in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def declare(self, name: str, schema: StructType | str) -> None:
        """Register a table's schema so that it reads as empty until it is first written."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._tables.setdefault(name, _Table(struct_type.jsonValue()))

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet folders, oldest first."""
        return [f"{self.root}/{part}" for part in self._tables[name].parts]

    def superseded_paths(self) -> list[str]:
        """Return folders used only by earlier versions, safe to delete once nothing reads them."""
        return [
            f"{self.root}/{name}/{folder}"
            for name, table in self._tables.items()
            for folder in sorted(files.list_names(self.spark, f"{self.root}/{name}"))
            if f"{name}/{folder}" not in table.parts
            and folder < f"{self.version + 1:08d}"
        ]

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered by a semi join on all columns of ``matching``.

        Upserts must not have changed a key's values in those columns. If they include the table's
        ``bucket_by``, Spark lists all buckets but scans only those for the requested keys.
        """
        return self._read(self._tables[name], matching)

    def commit(self, **changes: Change) -> None:
        """Atomically commit changes to the named tables and metadata as a new version."""
        metadata = {
            name: change.value
            for name, change in changes.items()
            if isinstance(change, SetMetadata)
        }
        table_names = [name for name in changes if name not in metadata]
        updated_tables = map_concurrently(
            self.spark, lambda name: self._apply(name, changes[name]), table_names
        )
        tables = self._tables | dict(zip(table_names, updated_tables))
        entries = {name: asdict(table) for name, table in tables.items()}
        manifest = json.dumps(
            {"notes": self.notes | metadata, "tables": entries}, indent=1
        )
        files.create_text(self.spark, self._manifest_path(self.version + 1), manifest)
        self.version, self.notes, self._tables = (
            self.version + 1,
            self.notes | metadata,
            tables,
        )
        log.info(
            "Version %d of %s: wrote %s, noted %s",
            self.version,
            self.root,
            table_names,
            metadata,
        )

    def publish(self, name: str, df: DataFrame, **other_changes: Change) -> DataFrame:
        """Replace a table and apply any other changes in one commit, then read the table back."""
        self.commit(**{name: Replace(df)}, **other_changes)
        return self.read(name)

    def _latest_version(self) -> int:
        file_names = files.list_names(self.spark, f"{self.root}/_versions")
        stems = [name.removesuffix(".json") for name in file_names]
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"

    def _apply(self, name: str, change: Replace | Append | Upsert) -> _Table:
        empty_table = _Table(change.rows.schema.jsonValue(), bucket_by=change.bucket_by)
        if isinstance(change, Replace):
            write_options = change.partition_by, change.compression
            return self._with_part(name, empty_table, change.rows, *write_options)
        table = self._tables.get(name, empty_table)
        table = replace(table, bucket_by=table.bucket_by or change.bucket_by)
        if isinstance(change, Upsert):
            table = replace(table, key=change.key)
        return self._folded(name, self._with_part(name, table, change.rows))

    def _with_part(
        self,
        name: str,
        table: _Table,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> _Table:
        part = f"{name}/{self.version + 1:08d}-{uuid4().hex[:12]}"
        path = f"{self.root}/{part}"
        with eager_shuffle_cleanup(df.sparkSession):
            df.write.parquet(
                path, partitionBy=list(partition_by), compression=compression
            )
        size = files.get_folder_size(self.spark, path)
        if table.bucket_by and size > BYTES_PER_BUCKET:
            part += _BUCKETED
            n_buckets = min(
                1 << (ceil(size / BYTES_PER_BUCKET) - 1).bit_length(), MAX_BUCKETS
            )
            bucket_columns = {
                "_n_buckets": F.lit(n_buckets),
                "_bucket": _compute_bucket_id(table, n_buckets),
            }
            bucketed_df = (
                self.spark.read.schema(df.schema)
                .parquet(path)
                .withColumns(bucket_columns)
            )
            sorted_df = bucketed_df.hint("rebalance", "_bucket").sortWithinPartitions(
                *bucket_columns
            )
            with eager_shuffle_cleanup(self.spark):
                sorted_df.write.parquet(
                    f"{self.root}/{part}",
                    partitionBy=list(bucket_columns),
                    compression=compression,
                )
            files.remove_owned_folder(self.spark, path)
        return replace(table, parts=table.parts | {part: size})

    def _folded(self, name: str, table: _Table) -> _Table:
        """Compact a table's newest parts into one once enough have accumulated.

        A part larger than all later parts combined is skipped. A row is therefore rewritten only
        when its part at least doubles in size, and the number of parts stays logarithmic.
        """
        parts = list(table.parts.items())
        sizes = list(table.parts.values())
        for start in range(len(parts) - PARTS_PER_FOLD + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                compacted_df = self._read(replace(table, parts=dict(parts[start:])))
                return self._with_part(
                    name, replace(table, parts=dict(parts[:start])), compacted_df
                )
        return table

    def _scan_buckets(
        self, table: _Table, part: str, matching: DataFrame | None
    ) -> DataFrame:
        """Read a bucketed part, pruning partitions by the keys in ``matching`` where possible."""
        schema = StructType.fromJson(table.schema)
        stored_schema = (
            StructType(list(schema)).add("_n_buckets", "long").add("_bucket", "long")
        )
        df = self.spark.read.schema(stored_schema).parquet(f"{self.root}/{part}")
        if matching is not None and table.bucket_by in matching.columns:
            df = df.filter(_build_bucket_filter(table, matching))
        return df.select(schema.names)

    def _read(self, table: _Table, matching: DataFrame | None = None) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        key = list(table.key)

        def scan_parts(*parts: str) -> DataFrame:
            bucketed_parts = [part for part in parts if part.endswith(_BUCKETED)]
            unbucketed_paths = [
                f"{self.root}/{part}" for part in parts if part not in bucketed_parts
            ]
            part_dfs = [
                self._scan_buckets(table, part, matching) for part in bucketed_parts
            ]
            if unbucketed_paths or not part_dfs:
                part_dfs.append(
                    self.spark.read.schema(schema).parquet(*unbucketed_paths)
                )
            df = reduce(DataFrame.unionByName, part_dfs)
            if matching is not None:
                df = lookup_join(df, matching.distinct(), matching.columns, "left_semi")
            return df.select(schema.names)

        if not key or len(table.parts) < 2:
            return scan_parts(*table.parts)
        base_df, updates_df, *later_dfs = map(scan_parts, table.parts)
        if later_dfs:
            dfs_with_age = [
                df.withColumn("_age", F.lit(-i))
                for i, df in enumerate([updates_df, *later_dfs])
            ]
            latest_row = F.min_by(F.struct(*schema.names), "_age").alias("row")
            updates_df = (
                reduce(DataFrame.union, dfs_with_age)
                .groupBy(key)
                .agg(latest_row)
                .select("row.*")
            )
        return (
            base_df.join(updates_df.select(key), key, "left_anti")
            .select(schema.names)
            .union(updates_df)
        )


def _build_bucket_filter(table: _Table, keys_df: DataFrame) -> Column:
    """Build a filter for partitions that may contain a key in ``keys_df`` or have no bucket count.

    Uses a scalar subquery because Spark always prunes partitions on one, whereas it prunes on a
    join only when it estimates a benefit.
    """
    # Bucket counts are powers of two, so count + bucket ID uniquely encodes both.
    bucket_counts = [1 << bits for bits in range(MAX_BUCKETS.bit_length())]
    bucket_ids_df = keys_df.select(
        _compute_bucket_id(table, MAX_BUCKETS).alias("finest")
    ).distinct()
    exploded_df = bucket_ids_df.withColumn("n", F.explode(F.lit(bucket_counts)))
    target_buckets = exploded_df.agg(F.collect_set(F.expr("n + finest % n"))).scalar()
    is_target_bucket = F.array_contains(
        target_buckets, F.col("_n_buckets") + F.col("_bucket")
    )
    return F.col("_n_buckets").isNull() | is_target_bucket


def _compute_bucket_id(table: _Table, n_buckets: int) -> Column:
    # Cast to the stored type, since equal values of different types hash differently.
    stored_type = StructType.fromJson(table.schema)[table.bucket_by].dataType
    return F.pmod(
        F.xxhash64(F.col(table.bucket_by).cast(stored_type)), F.lit(n_buckets)
    )
