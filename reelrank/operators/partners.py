"""Multiply the rating matrix by itself to find, for each item, the items with a rater in common.

To avoid a self-join with one row per (user, item, item), items are partitioned into blocks of
roughly equal work. Each block receives the histories of its items' raters as compressed payloads
(see ``parcels``), computes the dot products in a single task and emits only the requested results.

An item's work is the total length of its raters' histories, which also bounds its shuffle size.
An oversized item, one that is very popular or has an extremely active rater, is not assigned a
block. Instead, the other blocks, which already hold its ratings, score it against their own items.
Only its pairs with items outside all blocks fall back to tiled joins and partial sums. If the work
is skewed towards a few users, ``dominant_users`` prunes their histories first. None of these
optimizations changes the result.

Internally, a search uses two tables. ``entries`` holds a user, an item and:

* ``weight``: the entry's contribution to its item's dot products, either its ``rating`` or 0;
* ``offered``: whether it is in the user's history, and so a candidate for their other entries;
* ``asks``: whether it is a query entry, for which neighbours are returned.

``items`` holds each item's ``square_sum``, ``n_entries``, ``work``, ``is_target`` and any
pass-through columns.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank.concurrency import task_count
from reelrank.functions import parcels, sparse
from reelrank.functions.geometry import ranking_key
from reelrank.functions.integers import assign_bucket
from reelrank.joins import lookup_join
from reelrank.operators import pairs
from reelrank.operators.dominant_users import DominantUsers
from reelrank.operators.item_grid import ItemGrid
from reelrank.operators.ordering import top_per_group
from reelrank.sources.schemas import USER_ITEM_KEY
from reelrank.storage.scratch import materialize

MIN_WORK_PER_BLOCK = 100_000
MAX_WORK_PER_BLOCK = 8_000_000
MIN_ENTRIES_PER_SHARE = 100_000
MAX_ENTRIES_PER_SHARE = 1_000_000
MAX_TASKS = 2**16

# Up to this many blocks, detecting dominant users costs more than it saves.
SMALL_SEARCH_BLOCKS = 32


def item_pairs(ratings: DataFrame) -> DataFrame:
    """Return ``n_common``, ``dot_product`` and sums of squares for each co-rated item pair."""
    return ItemGrid.of(ratings).pairs()


@dataclass(frozen=True)
class NeighborSearch:
    """A ``k``-nearest-neighbour search by ``measure``, with ties broken by the lower item id.

    If ``k`` is None, each item gets all co-rated items with a higher id, unranked. Ratings must be
    positive, with one row per user and item. Results contain ``item_id``, ``other_id``, ``rank``,
    ``n_common``, ``dot_product`` and both items' sums of squares.

    If ``totals`` is set, ``per_pair`` instead returns one row per neighbour list: the user-item
    pair, ``n_partners`` and the sum of each term. Terms may also use the Euclidean ``distance``.
    They are aggregated within each block, so the lists are never shuffled.
    """

    k: int | None
    measure: sparse.Measure = "euclidean"
    max_work: int = MAX_WORK_PER_BLOCK
    totals: sparse.Terms | None = None

    def __post_init__(self) -> None:
        if self.k is not None and self.k < 1:
            raise ValueError("At least one neighbour must be asked for")
        if self.totals and self.k is None:
            raise ValueError("Only lists of k partners can be summed")

    def for_all_items(self, ratings: DataFrame, unit_length: bool = False) -> DataFrame:
        """Return the ``per_item`` result, using an ``ItemGrid`` unless work is skewed by user."""
        grid = ItemGrid.of(ratings)
        if self.k is None or grid.is_lopsided:
            return self.per_item(ratings, unit_length=unit_length)
        return grid.closest(self.k, self.measure, unit_length)

    def per_item(
        self,
        ratings: DataFrame,
        targets: DataFrame | None = None,
        unit_length: bool = False,
    ) -> DataFrame:
        """Find the neighbours of every item, or only of ``targets`` if given.

        If ``unit_length`` is set, all vectors are assumed to have a norm of 1.
        """
        entries = _to_entries(ratings, offered=True, asks=True)
        items = _compute_item_stats(entries)
        if targets is not None:
            items = _flag_targets(items, targets)
        if unit_length:
            items = items.withColumn("square_sum", F.lit(1.0))
        return self._search(entries, items, per_entry=False).drop(
            "user_id", "other_rating"
        )

    def per_pair(
        self,
        ratings: DataFrame,
        queries: DataFrame | None = None,
        item_details: DataFrame | None = None,
    ) -> DataFrame:
        """Find neighbours in the user's history for each rating, or each pair in ``queries``.

        Query pairs must be distinct. Each neighbour includes the user's rating of it and its
        ``item_details`` columns, prefixed with ``other_``.
        """
        entries = _to_entries(ratings, offered=True, asks=queries is None)
        if queries is not None:
            unrated = materialize(queries).withColumn("rating", F.lit(0.0))
            entries = entries.union(_to_entries(unrated, offered=False, asks=True))
        items = _compute_item_stats(entries)
        if item_details is not None:
            items = items.join(item_details, "item_id", "left")
        return self._search(entries, items, per_entry=True)

    def _search(
        self, entries: DataFrame, items: DataFrame, per_entry: bool
    ) -> DataFrame:
        layout = _Layout.of(items, self.max_work)
        if self.k and layout.total_work > SMALL_SEARCH_BLOCKS * self.max_work:
            dominant_users = DominantUsers.find(
                entries, layout.items, layout.total_work
            )
            if dominant_users.marks:
                return self._search_thinned(
                    entries, layout.items, dominant_users, per_entry
                )
        return self._run(entries, layout, per_entry)

    def _search_thinned(
        self,
        entries: DataFrame,
        items: DataFrame,
        dominant_users: DominantUsers,
        per_entry: bool,
    ) -> DataFrame:
        def replan_and_run(
            updated_entries: DataFrame, targets: DataFrame, per_entry: bool
        ) -> DataFrame:
            item_work = _compute_item_stats(updated_entries).select("item_id", "work")
            layout = _Layout.of(
                targets.drop("work").join(item_work, "item_id"), self.max_work
            )
            return self._run(updated_entries, layout, per_entry)

        items = materialize(dominant_users.with_marks(items, entries))
        entries = materialize(dominant_users.thinned(entries, items, self.k))
        is_regular_query = F.col("asks") & ~F.col("user_id").isin(*dominant_users.marks)
        result = replan_and_run(
            entries.withColumn("asks", is_regular_query), items, per_entry
        )
        if not per_entry:
            return result
        # For each dominant user, run an item-level search restricted to the candidates they rated.
        for user_id, rating_col in dominant_users.marks.items():
            joined = lookup_join(
                entries, items.select("item_id", rating_col), "item_id", "left"
            )
            restricted = joined.withColumn(
                "offered", F.col("offered") & (F.col(rating_col) > 0)
            ).drop(rating_col)
            queries = entries.filter(F.col("asks") & (F.col("user_id") == user_id))
            neighbors = replan_and_run(
                restricted, _flag_targets(items, queries), per_entry=False
            )
            user_cols = {
                "user_id": F.lit(user_id),
                "other_rating": F.col(f"other_{rating_col}"),
            }
            result = result.union(self._summed(neighbors.withColumns(user_cols)))
        return result

    def _run(self, entries: DataFrame, layout: "_Layout", per_entry: bool) -> DataFrame:
        assigned = layout.place(entries)
        if not layout.needs_joins:
            return self._in_blocks(assigned, layout.by_block(assigned), per_entry)
        assigned = materialize(assigned)
        # A history that is too long for any block is also too long for the task that would pack it.
        history_lengths = assigned.filter("offered").groupBy("user_id").count()
        oversized_users = materialize(
            history_lengths.filter(F.col("count") > self.max_work / 4).select("user_id")
        )
        blocks = layout.by_block(
            lookup_join(assigned, oversized_users, "user_id", "left_anti")
        )
        result = self._in_blocks(assigned, blocks, per_entry)
        block_pairs = self._in_blocks(assigned, blocks, per_entry, for_guests=True)
        join_pairs = self._by_joins(
            assigned.filter("block IS NULL OR block < 0"), per_entry
        )
        oversized_pairs = block_pairs.unionByName(
            join_pairs, allowMissingColumns=True
        ).select(block_pairs.columns)
        if self.k:
            distance = pairs.squared_distance()
            similarity = ranking_key(pairs.similarity())
            sort_keys = [
                distance if self.measure == "euclidean" else -similarity,
                "other_id",
            ]
            oversized_pairs = top_per_group(
                oversized_pairs,
                USER_ITEM_KEY if per_entry else ["item_id"],
                sort_keys,
                self.k,
            )
        return result.unionByName(
            self._summed(oversized_pairs) if per_entry else oversized_pairs
        )

    def _in_blocks(
        self,
        assigned: DataFrame,
        blocks: GroupedData,
        per_entry: bool,
        for_guests: bool = False,
    ) -> DataFrame:
        """Find neighbours for the items assigned to each block.

        With ``for_guests``, find the oversized items' nearest neighbours among those items instead.
        """
        search_args = self.k, self.measure, per_entry
        terms = self.totals if per_entry and not for_guests else None

        def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries, histories = parcels.unpack_block(batches, for_guests)
            if not len(entries):
                return
            if for_guests:
                yield from sparse.find_block_neighbors(
                    entries, histories, *search_args
                ).to_batches()
                return
            for neighbors in sparse.iter_block_neighbors(
                entries, histories, *search_args
            ):
                yield from (
                    sparse.aggregate_neighbors(neighbors, terms) if terms else neighbors
                ).to_batches()

        neighbor_dtypes = pairs.rename_as_other(
            _select_candidate_entries(assigned).drop("user_id", "block")
        ).dtypes
        neighbor_ddl = ", ".join(f"{name} {dtype}" for name, dtype in neighbor_dtypes)
        neighbors = blocks.applyInArrow(
            search_block,
            f"user_id long, item_id long, square_sum double, {neighbor_ddl},"
            " n_common long, dot_product double, rank int",
        )
        return (
            blocks.applyInArrow(search_block, self._summed(neighbors).schema)
            if terms
            else neighbors
        )

    def _summed(self, neighbors: DataFrame) -> DataFrame:
        """Aggregate ``totals`` for lists not aggregated in a block; a no-op without ``totals``."""
        if not self.totals:
            return neighbors
        with_distance = neighbors.withColumn(
            "distance", F.sqrt(pairs.squared_distance())
        )
        terms = self.totals(with_distance)
        sum_exprs = (
            F.sum(term.cast("double")).alias(name) for name, term in terms.items()
        )
        return with_distance.groupBy(USER_ITEM_KEY).agg(
            F.count("*").alias("n_partners"), *sum_exprs
        )

    def _by_joins(self, assigned: DataFrame, per_entry: bool) -> DataFrame:
        """Join the oversized items to all their candidate neighbours in ``assigned``, unranked."""
        co_ratings = pairs.meet(
            assigned.filter(F.col("block") == parcels.OVERSIZED_BLOCK),
            _select_candidate_entries(assigned),
        )
        n_common = F.count_if(F.col("weight") > 0)
        dot_product = F.sum(F.col("weight") * F.col("other_rating"))
        for rating_col in (
            name for name in assigned.columns if name.startswith(sparse.MARK)
        ):
            product = F.max(F.col(rating_col) * F.col(f"other_{rating_col}"))
            n_common = n_common + (product > 0).cast("int")
            dot_product = dot_product + product
        neighbor_cols = [
            name for name in co_ratings.columns if name.startswith("other_")
        ]
        item_cols = [
            "square_sum",
            *sorted(set(neighbor_cols) - {"other_id", "other_rating"}),
        ]
        candidates = co_ratings.groupBy(pairs.ITEM_PAIR).agg(
            n_common.alias("n_common"),
            dot_product.alias("dot_product"),
            *(F.max(name).alias(name) for name in item_cols),
        )
        if self.k is None:
            return candidates.filter(F.col("item_id") < F.col("other_id"))
        if per_entry:
            candidates = lookup_join(
                co_ratings.filter("asks").drop(*item_cols),
                candidates,
                pairs.ITEM_PAIR,
                "left",
            )
        return candidates


@dataclass(frozen=True)
class _Layout:
    """Partitioning of target items; ``block`` is an expression over the materialized ``items``."""

    items: DataFrame
    block: Column
    n_blocks: int
    n_shares: int
    total_work: int
    needs_joins: bool

    @classmethod
    def of(cls, items: DataFrame, max_work: int) -> "_Layout":
        """Assign blocks to items with work up to ``max_work / 4``; the rest fall back to joins."""
        items = materialize(items)
        work = F.when(F.col("is_target"), F.col("work"))
        fits_block = work <= max_work / 4
        totals = items.agg(
            F.sum(work), F.sum(F.when(fits_block, work)), F.sum("n_entries")
        ).first()
        total_work, in_block_work, n_entries = (total or 0 for total in totals)
        spark = items.sparkSession
        n_blocks = task_count(spark, in_block_work, MIN_WORK_PER_BLOCK, max_work)
        n_shards = task_count(
            spark, n_entries, MIN_ENTRIES_PER_SHARE, MAX_ENTRIES_PER_SHARE
        )
        block = F.when(fits_block, assign_bucket("item_id", F.lit(n_blocks))).when(
            ~fits_block, parcels.OVERSIZED_BLOCK
        )
        return cls(
            items, block, n_blocks, n_shards, total_work, in_block_work < total_work
        )

    def place(self, entries: DataFrame) -> DataFrame:
        """Join each entry to its item's columns and ``block``, which is null for non-targets."""
        item_blocks = self.items.withColumn("block", self.block).drop(
            "n_entries", "work", "is_target"
        )
        return lookup_join(entries, item_blocks, "item_id", "left")

    def by_block(self, assigned: DataFrame) -> GroupedData:
        """Pack each user shard's entries into payloads and group the payloads by block."""
        # Entries needed only by their own block are sharded by item, so a user can have any number
        # of queries without skewing a shard.
        is_block_local = ~F.col("offered") & (F.col("block") >= 0)
        user_shard, item_shard = (
            assign_bucket(key, F.lit(self.n_shares)) for key in USER_ITEM_KEY
        )
        shard = F.when(is_block_local, item_shard).otherwise(user_shard)
        history_requests = (
            assigned.filter(is_block_local).select("user_id", "block").distinct()
        )
        sharded = (
            assigned.filter(F.col("offered") | F.col("block").isNotNull())
            .withColumns({"weighs": F.col("weight") > 0, "share": shard})
            .drop("weight")
            .unionByName(
                history_requests.withColumn("share", user_shard),
                allowMissingColumns=True,
            )
        )
        payloads = _group_by_partition_key(
            sharded, "share", self.n_shares
        ).applyInArrow(parcels.pack, parcels.SCHEMA)
        return _group_by_partition_key(payloads, "block", self.n_blocks)


def _group_by_partition_key(
    df: DataFrame, partition_col: str, n_groups: int
) -> GroupedData:
    """Group by the zero-based ``partition_col``, spreading the groups evenly across partitions."""
    return df.repartitionById(min(n_groups, MAX_TASKS), partition_col).groupBy(
        partition_col
    )


def _to_entries(ratings: DataFrame, offered: bool, asks: bool) -> DataFrame:
    entry_cols = {
        "weight": F.col("rating"),
        "offered": F.lit(offered),
        "asks": F.lit(asks),
    }
    return ratings.select(*USER_ITEM_KEY, "rating").withColumns(entry_cols)


def _select_candidate_entries(entries: DataFrame) -> DataFrame:
    return entries.filter("offered").drop("weight", "offered", "asks")


def _compute_item_stats(entries: DataFrame) -> DataFrame:
    history_lengths = entries.filter("offered").groupBy("user_id").count()
    return (
        lookup_join(entries, history_lengths, "user_id", "left")
        .groupBy("item_id")
        .agg(
            F.sum(F.col("rating") * F.col("rating")).alias("square_sum"),
            F.count("*").alias("n_entries"),
            F.sum(F.coalesce("count", F.lit(1))).alias("work"),
            F.bool_or("asks").alias("is_target"),
        )
    )


def _flag_targets(items: DataFrame, targets: DataFrame) -> DataFrame:
    target_flags = targets.select("item_id", F.lit(True).alias("is_target")).distinct()
    return (
        items.drop("is_target")
        .join(target_flags, "item_id", "left")
        .fillna(False, ["is_target"])
    )
