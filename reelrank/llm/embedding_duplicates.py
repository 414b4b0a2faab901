"""Group near-duplicate embeddings by cosine similarity, with no false negatives.

Identical vectors are deduplicated first. The remaining vectors of each label are hash-partitioned
into bounded blocks, and each pair of blocks is compared in a tile. Only the int8 codes are
replicated to all tiles; a full vector is shuffled only to tiles where it has a candidate match.
Tiles emit one row per vector, never one per pair.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from reelrank.joins import lookup_join
from reelrank.llm.components import find_connected_components
from reelrank.llm.int8_tiles import (
    QUANTISED_TYPE,
    ROWS_PER_PRODUCT,
    find_tile_edges,
    quantise,
    prefilter_tile,
)
from reelrank.llm.texts import with_struct_fields
from reelrank.storage.scratch import materialize

_DEDUP_KEY = ["label", "embedding"]
_VECTOR_SPACE_KEY = ["label", "length"]
_TILE_KEY = [*_VECTOR_SPACE_KEY, "low_block", "high_block"]


@dataclass(frozen=True)
class TileSettings:
    """Settings for the tiled search. Vectors match at a cosine similarity of at least ``threshold``.

    A block holds about ``block_rows`` vectors, or fewer if their total number of elements would
    exceed ``block_values``.
    """

    threshold: float = 0.98
    block_rows: int = 4096
    block_values: int = 1 << 22

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1 or min(self.block_rows, self.block_values) < 1:
            raise ValueError(
                f"The threshold must be a cosine and the sizes be positive: {self}"
            )


def find_embedding_duplicate_groups(
    embeddings: DataFrame, settings: TileSettings = TileSettings()
) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity at or above the threshold.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. Returns one row per ``vec_id`` with
    ``n_links`` (the number of other vectors it matches), ``component_id`` (the lowest id in its
    connected component) and ``kept`` (whether it has that lowest id).

    A vector has no matches if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite element. Vectors of different lengths never match. If a ``vec_id`` is
    duplicated, the valid row with the greatest label and vector is used. Rows with a null
    ``vec_id`` and any other columns are ignored. Empty input returns no rows.
    """
    input_df = embeddings.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    input_df = input_df.where(F.col("vec_id").isNotNull())
    vectors = _select_valid_vectors(input_df)
    distinct_vectors = materialize(_quantise_distinct_vectors(vectors))
    duplicated_vectors = distinct_vectors.where(F.col("n_copies") > 1).select(
        *_DEDUP_KEY, "n_copies", F.col("vec_id").alias("original_id")
    )
    exact_duplicates = materialize(
        lookup_join(vectors, duplicated_vectors, _DEDUP_KEY).drop(*_DEDUP_KEY)
    )
    tile_edges = materialize(_compute_tile_edges(distinct_vectors, settings))

    edges = tile_edges.select("vec_id", "root_id").union(
        exact_duplicates.select("vec_id", "original_id")
    )
    components = find_connected_components(input_df.select("vec_id").distinct(), edges)
    components = components.join(exact_duplicates, "vec_id", "left")
    components = components.withColumn(
        "original_id", F.coalesce("original_id", "vec_id")
    )
    degrees = tile_edges.groupBy(F.col("vec_id").alias("original_id")).agg(
        F.sum("n_links").alias("n")
    )
    n_links = F.coalesce("n", F.lit(0)) + F.coalesce("n_copies", F.lit(1)) - 1
    return lookup_join(components, degrees, "original_id", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        "component_id",
        (F.col("vec_id") == F.col("component_id")).alias("kept"),
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = df.where(F.col("label").isNotNull() & is_finite & is_nonzero)
    max_row = F.max(F.struct(_DEDUP_KEY)).alias("row")
    return valid_df.groupBy("vec_id").agg(max_row).select("vec_id", "row.*")


def _quantise_distinct_vectors(vectors: DataFrame) -> DataFrame:
    @F.arrow_udf(from_arrow_type(QUANTISED_TYPE))
    def quantise_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_PRODUCT):
                yield quantise(batch.slice(start, ROWS_PER_PRODUCT))

    distinct_vectors = vectors.groupBy(_DEDUP_KEY).agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies")
    )
    return with_struct_fields(
        distinct_vectors.withColumn("length", F.size("embedding")),
        quantise_batches("embedding"),
    )


def _compute_tile_edges(
    distinct_vectors: DataFrame, settings: TileSettings
) -> DataFrame:
    """Return ``vec_id``, ``root_id`` and ``n_links`` for each matched vector in each tile."""
    threshold = settings.threshold
    max_rows_by_size = F.ceil(settings.block_values / F.col("length"))
    block_rows = F.least(F.lit(settings.block_rows), max_rows_by_size)
    block_counts = distinct_vectors.groupBy(_VECTOR_SPACE_KEY).agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    tiled_codes = (
        lookup_join(
            distinct_vectors.drop("embedding", "n_copies"),
            block_counts,
            _VECTOR_SPACE_KEY,
        )
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "n_blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("n_blocks", "partner")
    )
    candidates = _per_tile(
        tiled_codes, lambda tile: prefilter_tile(tile, threshold), tiled_codes.schema
    )
    candidate_vectors = candidates.join(
        distinct_vectors.select("vec_id", "embedding", "n_copies"), "vec_id"
    )
    edge_schema = "vec_id bigint, root_id bigint, n_links bigint"
    return _per_tile(
        candidate_vectors, lambda tile: find_tile_edges(tile, threshold), edge_schema
    )


def _per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` per tile. Tiles are CPU-heavy for their size, so AQE must not coalesce partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, *_TILE_KEY)
        .groupBy(_TILE_KEY)
        .applyInArrow(func, schema)
    )
