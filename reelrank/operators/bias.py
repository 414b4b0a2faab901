"""Bias-only baseline model that predicts ratings from the global, user and item means."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.concurrency import map_concurrently, map_by_partition_key, task_count
from reelrank.functions import sweeps as halves
from reelrank.functions.integers import assign_bucket
from reelrank.joins import lookup_join
from reelrank.operators.ordering import is_hot_time_bucket, with_totals_before
from reelrank.operators.statistics import global_mean, compute_rating_stats
from reelrank.sources.schemas import USER_ITEM_KEY
from reelrank.storage.outputs import Change, SetMetadata, OutputFolder, Replace
from reelrank.storage.scratch import materialize
from reelrank.tuning import limit_task_size

SWEEPS_PER_QUERY = 3
MIN_RATINGS_PER_SHARE = 500_000
MAX_RATINGS_PER_SHARE = 4_000_000


def baseline() -> Column:
    """Return the unclamped rating predicted from the three mean columns; null if any is null."""
    return F.col("user_mean") + F.col("item_mean") - F.col("global_mean")


@dataclass(frozen=True)
class BiasModel:
    """Unregularized global, per-user and per-item mean ratings.

    ``users`` holds ``user_id``, ``user_count`` and ``user_mean``; ``items`` the same for items.
    """

    global_mean: float | None
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> "BiasModel":
        """Compute the means of ``ratings``, without deduplicating them."""
        return cls(
            global_mean(ratings),
            compute_rating_stats(ratings, "user_id").toDF(
                "user_id", "user_count", "user_mean"
            ),
            compute_rating_stats(ratings, "item_id").toDF(
                "item_id", "item_count", "item_mean"
            ),
        )

    @classmethod
    def load(cls, output: OutputFolder) -> "BiasModel":
        """Load a model from the output folder its ``contents`` were committed to."""
        users = output.read("user_means")
        items = output.read("item_means")
        return cls(output.notes["global_mean"], users, items)

    def contents(self) -> dict[str, Change]:
        """Return the changes that save the model when committed."""
        return {
            "global_mean": SetMetadata(self.global_mean),
            "user_means": Replace(self.users),
            "item_means": Replace(self.items),
        }

    def materialized(self) -> "BiasModel":
        """Return a copy with the means materialized for reuse."""
        mean_dfs = map_concurrently(
            self.users.sparkSession, materialize, [self.users, self.items]
        )
        return BiasModel(self.global_mean, *mean_dfs)

    def attach_means(self, pairs: DataFrame) -> DataFrame:
        """Add the counts, the means and the ``baseline``; nulls for an unknown user or item."""
        with_items = lookup_join(pairs, self.items, "item_id", "left")
        return (
            lookup_join(with_items, self.users, "user_id", "left")
            .withColumn("global_mean", F.lit(self.global_mean).cast("double"))
            .withColumn("baseline", baseline())
        )

    def with_baseline(self, pairs: DataFrame) -> DataFrame:
        """Add only the ``baseline``."""
        return self.attach_means(pairs).select(*pairs.columns, "baseline")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the baseline as ``prediction``; null for an unknown user or item."""
        return self.with_baseline(pairs).withColumnRenamed("baseline", "prediction")

    def predict_with_fallback(self, pairs: DataFrame) -> DataFrame:
        """Predict every pair, falling back to the global mean for an unknown user or item.

        ``basis`` records which means were available: ``both``, ``user``, ``item`` or ``none``.
        """
        has_user = F.col("user_mean").isNotNull()
        has_item = F.col("item_mean").isNotNull()
        basis = F.when(has_user & has_item, "both").when(has_user, "user")
        return (
            self.attach_means(pairs)
            .withColumn("basis", basis.when(has_item, "item").otherwise("none"))
            .withColumns(
                {m: F.coalesce(m, "global_mean") for m in ("user_mean", "item_mean")}
            )
            .select(*pairs.columns, "basis", baseline().alias("prediction"))
        )

    def remove_bias(self, ratings: DataFrame) -> DataFrame:
        """Add the ``baseline`` and the ``residual`` (rating minus baseline)."""
        residual = F.col("rating") - F.col("baseline")
        return self.with_baseline(ratings).withColumn("residual", residual)

    def restore_bias(
        self, pairs: DataFrame, residual_column: str = "residual"
    ) -> DataFrame:
        """Add the ``baseline`` and the ``prediction`` (residual plus baseline)."""
        prediction = F.col(residual_column) + F.col("baseline")
        return self.with_baseline(pairs).withColumn("prediction", prediction)


def with_past_baseline(ratings: DataFrame) -> DataFrame:
    """Add point-in-time counts, means and baseline, using only strictly earlier ratings."""
    keys = {"user": "user_id", "item": "item_id", "global": None}
    df = ratings
    is_hot_bucket = is_hot_time_bucket(ratings)
    for name, key in keys.items():
        df = with_totals_before(df, ratings, key, name, is_hot_bucket)
    # Rating sums compress far better than means, so divide only after the last shuffle.
    for name in keys:
        df = df.withColumn(f"{name}_sum", F.try_divide(f"{name}_sum", f"{name}_count"))
        df = df.withColumnRenamed(f"{name}_sum", f"{name}_mean")
    return df.drop("global_count").withColumn("baseline", baseline())


def with_prior_years_baseline(ratings: DataFrame) -> DataFrame:
    """Add counts, means and baseline computed from the years before each rating's ``year``.

    All years are computed at once, using running totals over one row per user or item and year.
    """
    df = ratings
    for name, keys in {"item": ["item_id"], "user": ["user_id"], "global": []}.items():
        window = (
            Window.partitionBy(*keys)
            .orderBy("year")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_count = F.sum(F.count("*")).over(window)
        means = ratings.groupBy(*keys, "year").agg(
            F.coalesce(prior_count, F.lit(0)).alias(f"{name}_count"),
            (F.sum(F.sum("rating")).over(window) / prior_count).alias(f"{name}_mean"),
        )
        df = lookup_join(df, means, [*keys, "year"], "left")
    return df.withColumn("baseline", baseline())


def fit_alternating_biases(ratings: DataFrame, iterations: int) -> DataFrame:
    """Fit item and user biases alternately, each to the residuals of the other.

    Returns ``kind``, ``entity_id``, ``n_ratings`` and ``bias``. Users are partitioned into shards
    of bounded size, so more ratings mean more tasks, not larger ones. User biases stay local to
    their shard, which exchanges only one total and one bias per item and iteration.
    """
    if iterations < 1:
        raise ValueError("At least one sweep is needed")
    centred_rating = F.col("rating") - F.lit(global_mean(ratings))
    user_counts = ratings.groupBy("user_id").count()
    n_ratings, max_per_user = user_counts.agg(F.sum("count"), F.max("count")).first()
    if not n_ratings or max_per_user > MAX_RATINGS_PER_SHARE:
        return _fit_biases_with_joins(ratings, centred_rating, iterations)
    spark = ratings.sparkSession
    n_tasks = task_count(spark, n_ratings, MIN_RATINGS_PER_SHARE, MAX_RATINGS_PER_SHARE)
    user_shard, item_shard = (
        assign_bucket(key, F.lit(n_tasks)) for key in USER_ITEM_KEY
    )
    df = ratings.select(
        *USER_ITEM_KEY,
        centred_rating.alias("excess"),
        user_shard.alias("share"),
        item_shard.alias("group"),
    )
    shards = materialize(
        map_by_partition_key(df, "share", n_tasks, halves.bundle, halves.SCHEMA)
    )

    def run_step(
        step_fn: Callable, messages: DataFrame, is_last: bool = False
    ) -> DataFrame:
        schema = halves.BIAS_SCHEMA if is_last else halves.SCHEMA
        return map_by_partition_key(
            messages, "address", n_tasks, partial(step_fn, is_last=is_last), schema
        )

    messages = shards
    for iterations_left in reversed(range(iterations)):
        totals = run_step(halves.fit_users, messages)
        if iterations_left % SWEEPS_PER_QUERY == 0:
            totals = materialize(totals)
        messages = shards.union(run_step(halves.fit_items, totals))
    users = run_step(halves.fit_users, messages, is_last=True)
    return union_users_and_items(
        users, run_step(halves.fit_items, totals, is_last=True)
    )


def _fit_biases_with_joins(
    ratings: DataFrame, centred_rating: Column, iterations: int
) -> DataFrame:
    """Compute the same result as ``fit_alternating_biases`` using joins.

    This handles any number of ratings per user, at the cost of more shuffling. Each query covers a
    few iterations, so Spark shuffles the ratings once per side and reuses the exchange.
    """

    def refit(key: str, other_biases: DataFrame, join_key: str) -> DataFrame:
        joined = lookup_join(ratings, other_biases, join_key, "left")
        return joined.groupBy(key).agg(
            F.count("*").alias("n_ratings"),
            F.avg(centred_rating - F.col("bias")).alias("bias"),
        )

    items = compute_rating_stats(
        ratings.withColumn("rating", centred_rating), "item_id"
    )
    items = items.withColumnRenamed("mean_rating", "bias")
    with limit_task_size(ratings):
        for iterations_left in reversed(range(iterations - 1)):
            items = refit("item_id", refit("user_id", items, "item_id"), "user_id")
            if iterations_left % SWEEPS_PER_QUERY == 0:
                items = materialize(items)
        return materialize(
            union_users_and_items(refit("user_id", items, "item_id"), items)
        )


def union_users_and_items(
    users: DataFrame, items: DataFrame, user_kind: str = "user"
) -> DataFrame:
    """Union user and item tables with matching schemas, keyed by ``kind`` and ``entity_id``."""

    def to_entities(df: DataFrame, key: str, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "*").withColumnRenamed(
            key, "entity_id"
        )

    return to_entities(users, "user_id", user_kind).union(
        to_entities(items, "item_id", "item")
    )
