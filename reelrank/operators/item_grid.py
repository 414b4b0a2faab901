"""All-pairs item comparison, with both sides of the product partitioned into a grid of tiles.

Items are bucketed into groups, and each pair of groups forms a tile. A rating is sent only to tiles
in which its user has an item pair. The group count grows roughly as the square root of the tile
count, so a long history is replicated far less than in ``partners``, where every block needs a full
copy. An item's squared norm is shuffled once per tile rather than with every copy of its ratings.

For neighbor lists within histories, each user shard generates pairs from its own histories. Tiles
return only the dot products that other raters contribute to. For a long history they return each
entry's top neighbors, so its pairs stay distributed across the grid. Candidates too distant to
reach the top k are never sent.

Ratings must be positive, with one row per user and item, and should be materialized.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.concurrency import (
    Batches,
    BatchTransform,
    map_by_partition_key,
    task_count,
)
from reelrank.functions import sparse, tiles
from reelrank.functions.integers import assign_bucket
from reelrank.joins import lookup_join
from reelrank.operators.dominant_users import MAX_USERS
from reelrank.operators.pairs import rename_as_other, square_sums
from reelrank.sources.schemas import USER_ITEM_KEY
from reelrank.storage.scratch import materialize

MIN_WORK_PER_TILE = 100_000
MAX_WORK_PER_TILE = 32_000_000
MIN_RATINGS_PER_SHARE = 100_000
MAX_RATINGS_PER_SHARE = 1_000_000
WORK_PER_SHARE = 32_000_000
RATINGS_PER_TILE = 3_000_000

# An item rated by nearly every user pulls all ratings of the opposite group into its tiles.
RATINGS_PER_GROUP = 4_000_000

_PARTNERS = ", ".join(
    f"{name} {dtype}" for name, dtype in tiles.NEIGHBOR_FIELDS.items()
)


@dataclass(frozen=True)
class ItemGrid:
    """Partitioning of ``ratings`` into ``n_groups`` item groups and ``n_shares`` user shards.

    ``is_lopsided`` flags data skew: a few users account for most of the work, or a single user
    exceeds a shard's capacity. The grid still distributes dominant users' work evenly, but a search
    that can prune most of it is faster.
    """

    ratings: DataFrame
    n_groups: int
    n_shares: int
    is_lopsided: bool
    has_questions: bool

    @classmethod
    def of(cls, ratings: DataFrame, queries: DataFrame | None = None) -> "ItemGrid":
        """Build the coarsest grid whose tiles each fit in a task, estimated from history lengths.

        If given, the distinct user-item pairs in ``queries`` replace the ratings as the targets of
        ``lists_in_histories``, and the grid is not valid for other searches. They are appended to
        ``ratings`` with a rating of 0.
        """
        spark = ratings.sparkSession
        if queries is not None:
            ratings = ratings.select(*USER_ITEM_KEY, "rating").union(
                queries.select(*USER_ITEM_KEY, F.lit(0.0))
            )
        aggs = F.count("*").alias("length"), F.count_if(F.col("rating") > 0).alias(
            "n_rated"
        )
        # Safe to collect: history lengths sum to the row count, so few distinct lengths can exist.
        histogram = (
            ratings.groupBy("user_id").agg(*aggs).groupBy("n_rated", "length").count()
        )
        n_rated, lengths, n_users = (
            np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
        )
        n_ratings = int(lengths @ n_users)
        work = int(lengths * n_rated @ n_users)
        min_tiles = task_count(spark, work, MIN_WORK_PER_TILE, MAX_WORK_PER_TILE)

        def has_enough_tiles(n_groups: int) -> bool:
            n_tiles = _n_tiles(n_groups)
            fan_out = n_groups * (1 - (1 - 1 / n_groups) ** lengths)
            n_copies = (lengths * fan_out) @ n_users
            return n_tiles >= max(min_tiles, n_copies / RATINGS_PER_TILE)

        user_work = np.repeat(
            lengths * n_rated, np.minimum(n_users, MAX_USERS).astype(int)
        )
        is_dominated = user_work[-MAX_USERS:].sum() > work / 2
        n_shards = task_count(
            spark, n_ratings, MIN_RATINGS_PER_SHARE, MAX_RATINGS_PER_SHARE
        )
        return cls(
            ratings,
            n_groups=next(
                filter(
                    has_enough_tiles, count(ceil(n_ratings / RATINGS_PER_GROUP) or 1)
                )
            ),
            n_shares=max(n_shards, work // WORK_PER_SHARE),
            is_lopsided=bool(
                is_dominated or lengths.max(initial=0) > MAX_RATINGS_PER_SHARE
            ),
            has_questions=queries is not None,
        )

    def pairs(self, min_cosine: float = 0.0) -> DataFrame:
        """Return co-rated item pairs that meet ``min_cosine``, with the lower id as ``item_id``.

        Includes ``n_common``, ``dot_product`` and both squared norms. Filters within each tile.
        """
        return self._in_tiles(
            lambda batches: tiles.find_tile_pairs(batches, min_cosine), _PARTNERS
        )

    def closest(
        self, k: int, measure: sparse.Measure, unit_length: bool = False
    ) -> DataFrame:
        """Return each item's ``k`` nearest co-rated items with ``rank``; ties go to the lower id.

        With ``unit_length``, all vectors are assumed to have norm 1 instead of their computed norm.
        """
        candidates = self._in_tiles(
            lambda batches: tiles.find_tile_candidates(batches, k, measure),
            tiles.SCHEMA,
            unit_length,
        )
        return map_by_partition_key(
            candidates,
            "address",
            self.n_groups,
            lambda batches: tiles.merge_top_k_candidates(batches, k, measure),
            f"{_PARTNERS}, rank int",
        )

    def lists_in_histories(
        self, k: int, metadata: DataFrame | None = None
    ) -> DataFrame:
        """For each rating or query pair, return the ``k`` nearest other items its user rated.

        Returns the pair, ``rank``, ``other_id``, ``dot_product`` and both squared norms, plus the
        neighbor's rating and item ``metadata`` columns, prefixed with ``other_``.
        """
        entries, neighbor_cols = self._entries(
            self.ratings.select(*USER_ITEM_KEY, "rating"), metadata
        )
        neighbor_ddl = _schema_ddl(
            rename_as_other(entries.select("item_id", *neighbor_cols))
        )
        return self._in_histories(
            entries,
            k,
            lambda batches: tiles.list_history_neighbors(batches, k, neighbor_cols),
            f"user_id long, item_id long, square_sum double, {neighbor_ddl},"
            " dot_product double, rank int",
        )

    def totals_in_histories(
        self, k: int, metadata: DataFrame, terms: sparse.Terms
    ) -> DataFrame:
        """Sum ``terms`` over the ``lists_in_histories`` neighbors of each rating or query pair.

        Keeps the input columns and adds the item's ``metadata``, ``n_partners``, and the history's
        ``user_count`` and ``user_mean``, which are 0 if the user has no history.
        """
        entries, neighbor_cols = self._entries(self.ratings, metadata)
        entry_ddl = _schema_ddl(entries.drop("square_sum"))
        sums_ddl = ", ".join(
            f"{name} double" for name in terms(defaultdict(lambda: np.empty(0)))
        )
        return self._in_histories(
            entries,
            k,
            lambda batches: tiles.aggregate_history_neighbors(
                batches, k, neighbor_cols, terms
            ),
            f"{entry_ddl}, user_count long, user_mean double, n_partners long, {sums_ddl}",
        )

    def _entries(
        self, df: DataFrame, metadata: DataFrame | None
    ) -> tuple[DataFrame, list[str]]:
        """Return ``df`` joined with its item columns, and the column names to copy per neighbor."""
        items = square_sums(self.ratings)
        if metadata is not None:
            items = items.join(metadata, "item_id", "left")
        return lookup_join(df, items, "item_id", "left"), [
            "rating",
            *items.drop("item_id").columns,
        ]

    def _in_histories(
        self, entries: DataFrame, k: int, finalize: BatchTransform, schema: str
    ) -> DataFrame:
        # Above this length, k neighbors per tile take fewer rows than the full history.
        length_threshold = k * self.n_groups
        is_query = F.col("rating") == 0 if self.has_questions else F.lit(True)
        bundle = partial(tiles.bundle, k=k, long_history=length_threshold)
        bundles = materialize(
            self._per_share(entries.withColumn("asks", is_query), bundle)
        )
        packed = bundles.mapInArrow(tiles.pack_bundles, tiles.SCHEMA)
        results = self._per_tile(
            packed, lambda batches: tiles.answer(batches, k), tiles.SCHEMA
        )
        return map_by_partition_key(
            bundles.union(results), "address", self.n_shares, finalize, schema
        )

    def _in_tiles(
        self, search: BatchTransform, schema: str, unit_length: bool = False
    ) -> DataFrame:
        packed = self._per_share(
            self.ratings.select(*USER_ITEM_KEY, "rating"), tiles.pack_ratings
        )
        return self._per_tile(packed, search, schema, unit_length)

    def _per_share(
        self, entries: DataFrame, pack: Callable[[pa.Table], Batches]
    ) -> DataFrame:
        def pack_shard(batches: Batches) -> Batches:
            return pack(pa.Table.from_batches(batches))

        shard = assign_bucket("user_id", F.lit(self.n_shares))
        bucketed = entries.withColumns({"group": self._group(), "share": shard})
        return map_by_partition_key(
            bucketed, "share", self.n_shares, pack_shard, tiles.SCHEMA
        )

    def _per_tile(
        self,
        packed: DataFrame,
        search: BatchTransform,
        schema: str,
        unit_length: bool = False,
    ) -> DataFrame:
        n_groups = self.n_groups

        def pack_items(batches: Batches) -> Batches:
            return tiles.pack_items(pa.Table.from_batches(batches), n_groups)

        items = square_sums(self.ratings).withColumn("group", self._group())
        if unit_length:
            items = items.withColumn("square_sum", F.lit(1.0))
        inputs = packed.union(
            map_by_partition_key(items, "group", n_groups, pack_items, tiles.SCHEMA)
        )
        return map_by_partition_key(
            inputs, "address", _n_tiles(n_groups), search, schema
        )

    def _group(self) -> Column:
        return assign_bucket("item_id", F.lit(self.n_groups))


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def _n_tiles(n_groups: int) -> int:
    return n_groups * (n_groups + 1) // 2
