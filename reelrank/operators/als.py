"""Matrix factorisation with Spark's ALS, with support for 64-bit ids."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from math import ceil

import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.concurrency import map_concurrently
from reelrank.defaults import SEED
from reelrank.functions import dense
from reelrank.functions.geometry import dot
from reelrank.functions.integers import assign_bucket
from reelrank.joins import lookup_join
from reelrank.operators.bias import BiasModel, baseline
from reelrank.operators.statistics import explode_by_entity
from reelrank.sources.schemas import USER_ITEM_KEY
from reelrank.storage.outputs import Change, SetMetadata, OutputFolder, Replace
from reelrank.storage.scratch import materialize, materialize_compact
from reelrank.tuning import limit_task_size

# ALS processes all ratings of a user or item block in one task. The block count depends only on
# the data, so that a given seed produces the same model on any cluster.
ROWS_PER_BLOCK = 2_000_000
MAX_BLOCKS = 4096
ROWS_PER_SMALL_BLOCK = 20_000
MAX_SMALL_BLOCKS = 8
MAX_SMALL_ITEM_BLOCKS = 4

# Every iteration copies a user's factors to each item block that holds one of their items, and
# vice versa, which accounts for most of ALS's shuffle. So prefer fewer, larger blocks, as long as
# their ratings and incoming factors fit in a task. The number of item blocks does not affect the
# model, as only the initial user factors are used.
MAX_USER_BLOCK_SCALE = 8
MAX_ITEM_BLOCK_SCALE = 8
FACTORS_PER_BLOCK = 160_000_000

# Checkpointing truncates the lineage and lets ALS delete the shuffle files of earlier iterations.
CHECKPOINT_INTERVAL = 3

# The 32-bit codes are assigned independently per id bucket ("series"), each with its own range. ALS
# partitions by code modulo the block count, so the range size is prime: that spreads the buckets'
# first codes over all blocks.
_N_SERIES = 4096
_SERIES_LENGTH = 1_048_573

# A user's code determines their initial factors, but item codes can be arbitrary. So item ids hash
# to a slot in the first half of their bucket's range, and collisions overflow to the second half.
_ITEM_SLOTS = _SERIES_LENGTH // 2


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for explicit-feedback ALS.

    ``regularization`` is weighted by each user's and item's number of ratings (Zhou et al., AAIM
    2008). ``blocks`` is derived from the number of ratings unless given.
    """

    rank: int = 8
    regularization: float = 0.1
    iterations: int = 10
    seed: int = SEED
    blocks: int | None = None

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError(
                f"Rank, iterations and regularization must be positive: {self}"
            )

    def as_note(self) -> SetMetadata:
        """Return the settings as output folder metadata."""
        return SetMetadata(asdict(self))


@dataclass(frozen=True)
class FactorModel:
    """Latent factors: ``users`` and ``items`` each hold an id, ``n_ratings`` and ``factors``."""

    settings: AlsSettings
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: AlsSettings,
        store: bool = True,
        for_users: DataFrame | None = None,
    ) -> "FactorModel":
        """Fit ALS to ``ratings``, without deduplicating them.

        Disable ``store`` to skip materializing factors that are read only once. With ``for_users``,
        the model trains on all ratings but keeps user factors only for those users.
        """
        training = TrainingSet.plain(ratings)
        if for_users is not None:
            training = training.decoding_only(for_users)
        return training.fit(settings, store=store)

    @classmethod
    def load(cls, output: OutputFolder) -> "FactorModel":
        """Load a model from the output folder its ``contents`` were committed to."""
        settings = AlsSettings(**output.notes["als_settings"])
        return cls(settings, output.read("user_factors"), output.read("item_factors"))

    def contents(self) -> dict[str, Change]:
        """Return the changes that save the model and reset its list of folded-in batches."""
        return {
            "als_settings": self.settings.as_note(),
            "folded_batches": SetMetadata([]),
            "user_factors": Replace(self.users),
            "item_factors": Replace(self.items),
        }

    def predict(self, pairs: DataFrame, column: str = "prediction") -> DataFrame:
        """Add the unclamped prediction to every row; null for an unknown user or item."""
        items = self.items.select("item_id", F.col("factors").alias("item_factors"))
        users = self.users.select("user_id", F.col("factors").alias("user_factors"))
        joined = lookup_join(
            lookup_join(pairs, items, "item_id", "left"), users, "user_id", "left"
        )
        score = dot("user_factors", "item_factors", self.settings.rank)
        return joined.select(*pairs.columns, score.alias(column))

    def average_user(self) -> Column:
        """Return the mean user factor vector, used as a fallback for cold-start users."""
        means = (
            F.avg(F.col("factors")[i]).cast("float") for i in range(self.settings.rank)
        )
        return self.users.agg(F.array(*means)).scalar()

    def solve_users(self, ratings: DataFrame) -> DataFrame:
        """Solve for the factors of the users in ``ratings``, holding the item factors fixed.

        Ratings of unknown items are ignored. The normal equations are plain sums, but far wider
        than a rating with its factors, so rows are shuffled by user before aggregation. Spark
        splits skewed partitions across tasks, so a user may have any number of ratings.
        """
        rank = self.settings.rank
        reg_param = self.settings.regularization
        gram = ", ".join(
            f"sum(double(factors[{row}]) * factors[{column}])"
            + (f" + double({reg_param!r}) * count(*)" if row == column else "")
            for row in range(rank)
            for column in range(row, rank)
        )
        moments = ", ".join(f"sum(rating * factors[{row}])" for row in range(rank))

        @F.arrow_udf("array<float>")
        def solve(upper_triangles: pa.Array, rhs: pa.Array) -> pa.Array:
            systems = dense.to_matrix(upper_triangles), dense.to_matrix(rhs)
            return dense.to_list_array(dense.solve_symmetric(*systems))

        equations = (
            lookup_join(ratings, self.items.select("item_id", "factors"), "item_id")
            .select("user_id", "rating", "factors", F.hash("user_id").alias("history"))
            .hint("rebalance", "history")
            .groupBy("user_id")
            .agg(
                F.count("*").alias("n_ratings"),
                F.expr(f"array({gram})").alias("gram"),
                F.expr(f"array({moments})").alias("moments"),
            )
        )
        return equations.select(
            "user_id", "n_ratings", solve("gram", "moments").alias("factors")
        )


@dataclass(frozen=True)
class DebiasedModel:
    """ALS fitted to the residuals of a bias model; predictions add the baseline back."""

    means: BiasModel
    residuals: FactorModel

    @classmethod
    def fit(cls, ratings: DataFrame, settings: AlsSettings) -> "DebiasedModel":
        """Compute the means of ``ratings`` and fit ALS to the residuals."""
        training = TrainingSet.of(ratings, ["residual"], keep_ids=False)
        return cls(training.means, training.fit(settings, "residual"))

    @classmethod
    def load(cls, output: OutputFolder) -> "DebiasedModel":
        """Load a model from the output folder its ``contents`` were committed to."""
        return cls(BiasModel.load(output), FactorModel.load(output))

    def contents(self) -> dict[str, Change]:
        """Return the changes that save the means and factors in one commit."""
        return self.means.contents() | self.residuals.contents()

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``residual_prediction``, ``baseline`` and their sum, the ``prediction``."""
        scored = self.residuals.predict(pairs, "residual_prediction")
        return self.means.restore_bias(scored, "residual_prediction")


@dataclass(frozen=True)
class TrainingSet:
    """Ratings with ids encoded as the 32-bit codes Spark's ALS requires, reusable across fits.

    Each user and item has one code, which depends only on the set of input ids. ``entities`` holds
    both the codes and the ``means``, so one join per side adds both to the ratings.
    """

    rows: DataFrame
    entities: DataFrame
    n_rows: int
    n_users: int
    n_items: int
    global_mean: float | None

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        targets: Sequence[str] = ("rating",),
        stats_source: DataFrame | None = None,
        keep_ids: bool = True,
    ) -> "TrainingSet":
        """Encode ``ratings`` for fitting any of ``targets``: input columns or the ``residual``.

        ``stats_source`` is an optional table with the same pairs and ratings that is cheaper to
        read. Fitting needs only the codes, so disable ``keep_ids`` for narrower ``rows``.
        """
        entities = materialize(
            _build_id_mapping(ratings if stats_source is None else stats_source)
        )
        entities = entities.withColumn("mean", F.col("rating_sum") / F.col("n_ratings"))
        is_item = F.col("kind") == "item"
        count, total = (
            F.sum(F.when(is_item, F.col(name))) for name in ("n_ratings", "rating_sum")
        )
        n_rows, n_users, n_items, global_mean = entities.agg(
            count, F.count_if(~is_item), F.count_if(is_item), total / count
        ).first()
        df = ratings.withColumn("global_mean", F.lit(global_mean).cast("double"))
        for kind in ("item", "user"):
            lookup = _select_entities(entities, kind).select(
                f"{kind}_id",
                *(F.col(name).alias(f"{kind}_{name}") for name in ("code", "mean")),
            )
            df = lookup_join(df, lookup, f"{kind}_id", "left")
        df = df.withColumn("residual", F.col("rating") - baseline())
        id_columns = USER_ITEM_KEY if keep_ids else []
        # Materialize so that the joins run only once, however often ALS reads the rows.
        materialized = materialize(
            df.select(*id_columns, *targets, "user_code", "item_code")
        )
        return cls(materialized, entities, n_rows or 0, n_users, n_items, global_mean)

    @classmethod
    def plain(cls, ratings: DataFrame) -> "TrainingSet":
        """Encode ``ratings`` with the same codes as ``of``, for fitting only the ``rating``.

        No means are needed, so one shuffle is enough: users are numbered as their ratings are
        sorted, and only the few items displaced by hash collisions need a lookup.
        """
        # The hash depends on the id's data type as well as its value.
        ratings = ratings.select(
            *(F.col(key).cast("long") for key in USER_ITEM_KEY), "rating"
        )
        items = _select_entities(
            materialize(_build_id_mapping(ratings).filter(F.col("kind") == "item")),
            "item",
        )
        count = F.sum("n_ratings")
        n_rows, n_items, global_mean = items.agg(
            count, F.count("*"), F.sum("rating_sum") / count
        ).first()
        default_code = _encode_id("item_id", _hash_slot("item_id"))
        collisions = materialize(
            items.filter(F.col("code") != default_code).select("item_id", "code")
        )
        user_rank = F.dense_rank().over(
            Window.partitionBy(_id_bucket("user_id")).orderBy("user_id")
        )
        encoded = (
            lookup_join(ratings, collisions, "item_id", "left")
            .repartition(_id_bucket("user_id"))
            .withColumn("offset", user_rank - 1)
            .withColumn("user_code", _encode_id("user_id", F.col("offset")))
            .select(
                "user_id",
                "rating",
                "user_code",
                F.coalesce("code", default_code).alias("item_code"),
            )
        )
        with limit_task_size(ratings):
            materialized = materialize_compact(encoded, "user_id", "user_code")
        code_span = F.max("user_code") - F.min("user_code") + 1
        bucket_counts = materialized.groupBy(_id_bucket("user_id")).agg(
            code_span.alias("n_users")
        )
        n_users = bucket_counts.agg(F.sum("n_users")).first()[0]
        users = materialized.groupBy(F.col("user_code").alias("code")).agg(
            F.min("user_id").alias("entity_id"), *_rating_aggregates()
        )
        entities = (
            items.withColumnRenamed("item_id", "entity_id")
            .select(F.lit("item").alias("kind"), "*")
            .unionByName(users.withColumn("kind", F.lit("user")))
            .withColumn("mean", F.col("rating_sum") / F.col("n_ratings"))
        )
        rows = materialized.drop("user_id")
        return cls(rows, entities, n_rows or 0, n_users or 0, n_items, global_mean)

    @property
    def means(self) -> BiasModel:
        """The bias model of rating means used to compute the residuals."""

        def select_means(kind: str) -> DataFrame:
            stats = _select_entities(self.entities, kind).select(
                f"{kind}_id", "n_ratings", "mean"
            )
            return stats.toDF(f"{kind}_id", f"{kind}_count", f"{kind}_mean")

        return BiasModel(self.global_mean, select_means("user"), select_means("item"))

    def fit(
        self,
        settings: AlsSettings,
        target: str = "rating",
        decode: bool = True,
        store: bool = True,
    ) -> FactorModel:
        """Fit ALS to one target column, restore the original ids and materialize if ``store``.

        Without ``decode``, the model is not materialized, has no counts and expects pairs encoded
        by ``coded``.
        """
        if self.n_rows:
            estimator = _build_estimator(
                settings, self.n_rows, self.n_users, self.n_items
            )
            model = estimator.setRatingCol(target).fit(self.rows)
            users = model.userFactors
            items = model.itemFactors
        else:
            users = items = self.rows.sparkSession.createDataFrame(
                [], "id int, f array<float>"
            )
        users = users.toDF("user_id", "factors")
        items = items.toDF("item_id", "factors")
        if not decode:
            return FactorModel(settings, users, items)
        factor_dfs = self._decoded(users, "user"), self._decoded(items, "item")
        if store:
            factor_dfs = map_concurrently(
                self.rows.sparkSession, materialize, factor_dfs
            )
        return FactorModel(settings, *factor_dfs)

    def decoding_only(self, users: DataFrame) -> "TrainingSet":
        """Return a copy with the same ``rows``, limiting the user ``entities`` to ``users``."""
        is_user = F.col("kind") == "user"
        ids = users.select(F.col("user_id").alias("entity_id")).distinct()
        selected = materialize(
            lookup_join(self.entities.filter(is_user), ids, "entity_id", "left_semi")
        )
        return replace(self, entities=self.entities.filter(~is_user).union(selected))

    def coded(self, pairs: DataFrame) -> DataFrame:
        """Replace user and item ids with their codes, dropping rows where either is unknown."""
        for kind in ("user", "item"):
            key = f"{kind}_id"
            matched = lookup_join(
                pairs, _select_entities(self.entities, kind).select(key, "code"), key
            )
            pairs = matched.withColumn(key, F.col("code")).drop("code")
        return pairs

    def _decoded(self, encoded_factors: DataFrame, kind: str) -> DataFrame:
        factors = encoded_factors.toDF("code", "factors").join(
            _select_entities(self.entities, kind), "code"
        )
        return factors.select(f"{kind}_id", "n_ratings", "factors")


def _build_estimator(
    settings: AlsSettings,
    n_rows: int,
    n_users: int | None = None,
    n_items: int | None = None,
) -> ALS:
    def choose_block_count(
        scale: int, max_small_blocks: int, n_src_entities: int | None
    ) -> int:
        rows_per_block = scale * ROWS_PER_BLOCK
        max_vectors = FACTORS_PER_BLOCK // settings.rank
        if (n_src_entities or n_rows) > max_vectors:
            rows_per_block = min(rows_per_block, max(max_vectors, ROWS_PER_BLOCK))
        return settings.blocks or max(
            min(ceil(n_rows / rows_per_block), MAX_BLOCKS),
            min(ceil(n_rows / ROWS_PER_SMALL_BLOCK), max_small_blocks),
        )

    return ALS(
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularization,
        seed=settings.seed,
        numUserBlocks=choose_block_count(
            MAX_USER_BLOCK_SCALE, MAX_SMALL_BLOCKS, n_items
        ),
        numItemBlocks=choose_block_count(
            MAX_ITEM_BLOCK_SCALE, MAX_SMALL_ITEM_BLOCKS, n_users
        ),
        checkpointInterval=CHECKPOINT_INTERVAL,
        userCol="user_code",
        itemCol="item_code",
    )


def _build_id_mapping(ratings: DataFrame) -> DataFrame:
    """Return ``n_ratings``, ``rating_sum`` and ``code`` for each user and item."""
    bucket_window = Window.partitionBy("kind", "series").orderBy("slot", "entity_id")
    is_user = F.col("kind") == "user"
    slot = F.col("slot")
    offset = (
        F.when(is_user, F.row_number().over(bucket_window) - 1)
        .when(
            F.col("is_taken"),
            _ITEM_SLOTS + F.count_if("is_taken").over(bucket_window) - 1,
        )
        .otherwise(slot)
    )
    return (
        explode_by_entity(ratings, "rating")
        .groupBy("kind", "entity_id")
        .agg(*_rating_aggregates())
        .withColumns(
            {
                "series": _id_bucket("entity_id"),
                "slot": F.when(~is_user, _hash_slot("entity_id")),
            }
        )
        .withColumn("is_taken", slot == F.lag(slot).over(bucket_window))
        .withColumn("offset", offset)
        .withColumn("code", _encode_id("entity_id", F.col("offset")))
        .drop("series", "slot", "is_taken", "offset")
    )


def _rating_aggregates() -> list[Column]:
    return [F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")]


def _id_bucket(key: str) -> Column:
    return F.when(
        F.col(key).isNotNull(), assign_bucket(key, F.lit(_N_SERIES)).cast("long")
    )


def _hash_slot(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(_ITEM_SLOTS))


def _encode_id(key: str, offset: Column) -> Column:
    """Return the 32-bit code at ``offset`` within the id's bucket."""
    overflow = F.raise_error(
        "Spark's ALS takes at most four billion users, and as many items"
    )
    checked_offset = F.when(offset < _SERIES_LENGTH, offset).otherwise(overflow)
    return (_id_bucket(key) * _SERIES_LENGTH + checked_offset - 2**31).cast("int")


def _select_entities(entities: DataFrame, kind: str) -> DataFrame:
    filtered = entities.filter(F.col("kind") == kind).drop("kind")
    return filtered.withColumnRenamed("entity_id", f"{kind}_id")
