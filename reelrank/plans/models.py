"""Train, save, update and apply ALS models.

A saved model consists of the ``user_factors`` and ``item_factors`` tables in an output folder, with
its settings in the metadata. ``FactorModel.load`` reads the current version or any earlier one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.defaults import MIN_SUPPORT, NEIGHBOR_COUNT
from reelrank.functions.dense import NegativeSquaredEuclidean
from reelrank.joins import lookup_join
from reelrank.operators.als import AlsSettings, DebiasedModel, FactorModel
from reelrank.operators.bias import union_users_and_items
from reelrank.operators.cleaning import fingerprint, usable
from reelrank.operators.factor_search import best_matches
from reelrank.operators.metrics import prediction_error
from reelrank.operators.updates import (
    after_changes,
    as_first_state,
    as_upsert,
    pending_changes,
)
from reelrank.plans.inputs import (
    read_latest_ratings,
    score_requests,
    read_valid_ratings,
)
from reelrank.sources.schemas import USER_ITEM_KEY
from reelrank.sources.tables import read_table
from reelrank.storage.outputs import Append, SetMetadata, OutputFolder, Replace, Upsert
from reelrank.storage.scratch import materialize


def als_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train ALS on the full rating history, save the model and return its factors."""
    output = OutputFolder(spark, output_dir)
    output.commit(
        **FactorModel.fit(read_valid_ratings(spark, data_dir), settings).contents()
    )
    model = FactorModel.load(output)
    return union_users_and_items(model.users, model.items)


def als_fold_in_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fold new users from ``rating_updates`` into the saved model, keeping other factors fixed.

    If ``output_dir`` has no model yet, one is first trained on the history with ``settings``.
    Ratings from folded-in users are appended to ``folded_ratings`` once per batch, so a returning
    user's factors are recomputed from all of their ratings. Returns the factors of the users
    folded in by this batch and the item factors they were solved against.
    """
    output = OutputFolder(spark, output_dir)
    if "user_factors" not in output:
        output.commit(
            **FactorModel.fit(read_valid_ratings(spark, data_dir), settings).contents()
        )
    model = FactorModel.load(output)
    updates = usable(read_table(spark, data_dir, "rating_updates"))
    batch_id = fingerprint(updates)
    processed_batches = output.notes.get("folded_batches", [])
    batch_users = updates.select("user_id")
    prior_ratings = (
        output.read("folded_ratings", matching=batch_users)
        if processed_batches
        else updates.limit(0)
    )
    trained_users = output.read("user_factors", matching=batch_users).select("user_id")
    trained_users = trained_users.subtract(prior_ratings.select("user_id"))
    new_ratings = (
        updates.limit(0)
        if batch_id in processed_batches
        else lookup_join(updates, trained_users, "user_id", "left_anti")
    )
    new_ratings = materialize(new_ratings)
    new_user_factors = materialize(model.solve_users(prior_ratings.union(new_ratings)))
    if batch_id not in processed_batches:
        output.commit(
            user_factors=Upsert(new_user_factors, ["user_id"]),
            folded_ratings=(Append if processed_batches else Replace)(
                new_ratings, bucket_by="user_id"
            ),
            folded_batches=SetMetadata([*processed_batches, batch_id]),
        )
    return union_users_and_items(new_user_factors, model.items, user_kind="new_user")


def als_retrain_on_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Merge updates into the stored ratings, retrain, and compare both models on the changed rows.

    The first run saves the history and a model trained on it. The merged ratings, the new model and
    the ``report`` are committed atomically, so the previous model keeps serving if the job is
    interrupted. If the updates contain no changes, the previous report is returned.
    """
    output = OutputFolder(spark, output_dir)
    if "ratings" not in output:
        history = read_latest_ratings(spark, data_dir)
        initial_model = FactorModel.fit(history, settings)
        output.commit(ratings=as_first_state(history), **initial_model.contents())
    changes = pending_changes(
        output, usable(read_table(spark, data_dir, "rating_updates"))
    )
    if "report" in output and changes.isEmpty():
        return output.read("report")

    merged = materialize(
        after_changes(output.read("ratings"), changes).select(*USER_ITEM_KEY, "rating")
    )
    retrained = FactorModel.fit(merged, settings)
    report = materialize(
        _evaluate_on_updates("previous", FactorModel.load(output), changes).union(
            _evaluate_on_updates("retrained", retrained, changes)
        )
    )
    metrics = report.filter(F.col("model") == "retrained").first()
    if metrics.n_scored != metrics.n_fresh:
        raise RuntimeError(
            f"The retrained model misses fresh ratings and is withheld: {metrics}"
        )
    return output.publish(
        "report", report, ratings=as_upsert(changes), **retrained.contents()
    )


def debiased_als_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(rank=20),
    retrain: bool = False,
) -> DataFrame:
    """Score requests with the saved debiased ALS model and write them to ``predictions``.

    Requests for unknown users or items are dropped. The model is trained on the history if
    ``output_dir`` has no model or ``retrain`` is set.
    """
    output = OutputFolder(spark, output_dir)
    if retrain or "user_means" not in output:
        output.commit(
            **DebiasedModel.fit(
                read_valid_ratings(spark, data_dir), settings
            ).contents()
        )
    scored = DebiasedModel.load(output).predict(score_requests(spark, data_dir))
    predictions = scored.filter(F.col("baseline").isNotNull()).select(
        "request_id", *USER_ITEM_KEY, "baseline", "residual_prediction", "prediction"
    )
    return output.publish("predictions", predictions)


def als_similar_items(
    spark: SparkSession,
    data_dir: str,
    settings: AlsSettings = AlsSettings(),
    k: int = NEIGHBOR_COUNT,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Find the ``k`` nearest neighbors in factor space for each item that meets ``min_support``.

    Neighbors do not need to have any raters in common.
    """
    model = FactorModel.fit(read_valid_ratings(spark, data_dir), settings)
    eligible_items = model.items.filter(F.col("n_ratings") >= min_support)
    query_id = F.col("item_id").alias("query_id")
    matches = best_matches(
        queries=eligible_items.select(query_id, "factors"),
        items=eligible_items.select("item_id", "factors"),
        excluded=eligible_items.select(query_id, "item_id"),
        k=k,
        metric=NegativeSquaredEuclidean,
    )
    neighbor = F.struct("rank", "item_id", F.sqrt(F.abs("score")).alias("distance"))
    neighbor_lists = matches.groupBy("query_id").agg(
        F.sort_array(F.collect_list(neighbor))
    )
    return eligible_items.join(
        neighbor_lists.toDF("item_id", "nearest"), "item_id", "left"
    ).select(
        *eligible_items.columns,
        F.coalesce("nearest.item_id", F.array()).alias("neighbor_ids"),
        F.coalesce("nearest.distance", F.array()).alias("distances"),
    )


def _evaluate_on_updates(
    model_name: str, model: FactorModel, updates: DataFrame
) -> DataFrame:
    return prediction_error(model.predict(updates)).select(
        F.lit(model_name).alias("model"),
        model.items.agg(F.coalesce(F.sum("n_ratings"), F.lit(0)))
        .scalar()
        .alias("n_train"),
        model.users.agg(F.count("*")).scalar().alias("n_users"),
        model.items.agg(F.count("*")).scalar().alias("n_items"),
        F.col("n_total").alias("n_fresh"),
        "n_scored",
        "mse",
    )
