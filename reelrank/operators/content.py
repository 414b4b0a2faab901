"""Content-based item statistics and predictions from genres and tags."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import MAX_RATING, MIN_RATING
from reelrank.functions.integers import explode_buckets
from reelrank.functions.ratings import clamp
from reelrank.functions.text import parse_genres
from reelrank.operators.ordering import top_per_group
from reelrank.sources.schemas import USER_ITEM_KEY
from reelrank.storage.scratch import materialize

# Number of hashed features for genres, and again for tags. Up to 2048 each, Spark solves the
# regression in a single pass; above that it uses an iterative solver.
LABEL_SLOTS = 1024

# Hash each label several times so that labels colliding in one feature remain distinguishable.
HASHES_PER_LABEL = 3

# Labels are collected per item as hashes in this range, which bounds row size for any label count.
_HASH_RANGE = 2**18

_SOURCES = ("genre", "tag")


def top_tags(tags: DataFrame, k: int) -> DataFrame:
    """Return each item's top ``k`` tags by user count. Expects deduplicated, cleaned ``tags``."""
    counts = tags.groupBy("item_id", "tag").agg(F.count("*").alias("n_users"))
    top_k = top_per_group(counts, ["item_id"], [F.desc("n_users"), "tag"], k)
    return top_k.select("item_id", "rank", "tag", "n_users")


def aggregate_ratings_by_tag(tags: DataFrame, residuals: DataFrame) -> DataFrame:
    """Return each tag's tagged and rated user-item pair counts, mean rating and mean residual."""
    ratings = residuals.select(*USER_ITEM_KEY, "rating", "residual")
    return (
        tags.join(ratings, USER_ITEM_KEY, "left")
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count("rating").alias("n_rated"),
            F.avg("rating").alias("mean_rating"),
            F.avg("residual").alias("mean_residual"),
        )
    )


def with_predicted_mean(
    items: DataFrame, tags: DataFrame, n_features: int = LABEL_SLOTS
) -> DataFrame:
    """Add ``predicted_mean``, learned from the ``genres`` and tags of the ``is_training`` items.

    Fits a ridge regression of ``mean_rating`` on all genres and tags; regularization prevents
    overfitting to rare ones. Genre and tag features are L1-normalized separately, so heavily tagged
    popular items stay comparable to the rarely rated items the prediction is meant for.
    """
    items = materialize(items)
    n_train, train_mean = (
        items.filter("is_training").agg(F.count("*"), F.avg("mean_rating")).first()
    )
    if n_train < 2:
        fallback = train_mean if n_train else (MIN_RATING + MAX_RATING) / 2
        return items.withColumn("predicted_mean", F.lit(fallback))

    dataset = materialize(items.join(_hash_labels(items, tags), "item_id", "left"))
    dataset = dataset.withColumns(
        {name: F.coalesce(name, F.array()) for name in _SOURCES}
    )
    # A label's weight is split across its hashed features, so scale the regularization to match.
    reg_param = 1 / n_train / HASHES_PER_LABEL
    model = _build_ridge_pipeline(n_features, reg_param).fit(
        dataset.filter("is_training")
    )
    prediction = clamp(F.col("prediction"), MIN_RATING, MAX_RATING)
    return model.transform(dataset).select(
        *items.columns, prediction.alias("predicted_mean")
    )


def _hash_labels(items: DataFrame, tags: DataFrame) -> DataFrame:
    """Collect the sets of ``genre`` and ``tag`` hashes for each item."""
    genres = items.select(
        "item_id", F.lit("genre"), F.explode(parse_genres(F.col("genres")))
    )
    labels = genres.union(tags.select("item_id", F.lit("tag"), "tag"))
    labels = labels.withColumn("salt", explode_buckets(F.lit(HASHES_PER_LABEL)))
    hashed = F.pmod(F.xxhash64("label", "salt"), F.lit(_HASH_RANGE))
    aggs = (
        F.collect_set(F.when(F.col("source") == name, hashed)).alias(name)
        for name in _SOURCES
    )
    return (
        labels.toDF("item_id", "source", "label", "salt").groupBy("item_id").agg(*aggs)
    )


def _build_ridge_pipeline(n_features: int, reg_param: float) -> Pipeline:
    stages = []
    for source in _SOURCES:
        stages += [
            HashingTF(
                numFeatures=n_features, inputCol=source, outputCol=f"{source}_marks"
            ),
            Normalizer(p=1.0, inputCol=f"{source}_marks", outputCol=f"{source}_shares"),
        ]
    normalized_cols = [f"{source}_shares" for source in _SOURCES]
    assembler = VectorAssembler(inputCols=normalized_cols, outputCol="features")
    ridge = LinearRegression(
        labelCol="mean_rating", regParam=reg_param, standardization=False
    )
    return Pipeline(stages=[*stages, assembler, ridge])
