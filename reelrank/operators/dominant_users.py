"""Prune the histories of a few extremely active users without changing neighbor search results.

An item's marks are the ratings it received from these dominant users. Their contribution to any dot
product can be computed from the two items' marks. Among items with identical marks and no other
rater in common with a target, the one with the smaller norm is always closer. So those histories
only need the k + 1 smallest-norm items per combination of marks; any other item can reach the top k
only through a regular user, and is found through that user. Half-star ratings allow few
combinations, so the search becomes linear in the length of those histories instead of quadratic.

``entries`` and ``items`` are the tables of the same names in ``partners``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.sparse import MARK
from reelrank.joins import lookup_join
from reelrank.operators.ordering import top_per_group

MAX_USERS = 3
MIN_SHARE_OF_WORK = 0.1


@dataclass(frozen=True)
class DominantUsers:
    """Mapping from each dominant user's id to the item column that holds their ratings."""

    marks: dict[int, str]

    @classmethod
    def find(
        cls, entries: DataFrame, items: DataFrame, total_work: int
    ) -> "DominantUsers":
        """Find the users, if any, who each account for a large fraction of ``total_work``."""
        joined = lookup_join(
            entries, items.select("item_id", "is_target"), "item_id", "left"
        )
        work = (F.count_if("is_target") * F.count_if("offered")).alias("work")
        work_by_user = joined.groupBy("user_id").agg(work)
        heavy_users = work_by_user.filter(
            F.col("work") >= MIN_SHARE_OF_WORK * total_work
        )
        top_users = heavy_users.orderBy(F.desc("work"), "user_id").take(MAX_USERS)
        return cls({user.user_id: f"{MARK}{i}" for i, user in enumerate(top_users)})

    def with_marks(self, items: DataFrame, entries: DataFrame) -> DataFrame:
        """Add one column per dominant user with their rating of the item, or 0 if unrated."""
        aggs = [
            F.max(F.when(F.col("user_id") == user_id, F.col("rating"))).alias(mark_col)
            for user_id, mark_col in self.marks.items()
        ]
        pivoted = (
            entries.filter(F.col("user_id").isin(*self.marks))
            .groupBy("item_id")
            .agg(*aggs)
        )
        return items.join(pivoted, "item_id", "left").fillna(
            0.0, list(self.marks.values())
        )

    def thinned(self, entries: DataFrame, marked_items: DataFrame, k: int) -> DataFrame:
        """Zero the dominant users' weights and limit their candidates to smallest-norm items."""
        mark_cols = list(self.marks.values())
        smallest_norms = top_per_group(
            marked_items, mark_cols, ["square_sum", "item_id"], k + 1
        )
        is_regular = ~F.col("user_id").isin(*self.marks)
        return (
            lookup_join(
                entries, smallest_norms.select("item_id", "rank"), "item_id", "left"
            )
            .withColumn("weight", F.when(is_regular, F.col("weight")).otherwise(0.0))
            .withColumn(
                "offered", F.col("offered") & (is_regular | F.col("rank").isNotNull())
            )
            .drop("rank")
        )
