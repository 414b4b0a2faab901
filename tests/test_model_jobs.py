"""Compare jobs that persist and serve ALS models with brute-force results on the same factors."""

from datetime import datetime

import numpy as np
import pytest

from reelrank.operators.als import AlsSettings, FactorModel
from reelrank.plans import models
from reelrank.plans.bias_sql import BASELINE_SCORE_REQUESTS
from reelrank.plans.inputs_sql import (
    ELIGIBLE_ITEMS_CTES,
    VALID_UPDATES_CTE,
    MERGED_RATINGS_CTES,
    VALID_RATINGS_CTE,
)
from reelrank.storage.outputs import OutputFolder
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    crash_at_commit,
    append_rows,
    create_df,
    to_sorted_rows,
    run_sql,
)
from tests.samples import (
    SAMPLE_RATING_ROWS,
    assert_vectors_close,
    solve_ridge_factors,
    collect_vectors_by_id,
)

LIST_COLUMNS = ["user_id", "rank", "item_id", "prediction"]


@pytest.fixture(scope="module")
def history(data_dir):
    return to_sorted_rows(run_sql(data_dir, f"WITH {VALID_RATINGS_CTE} FROM used"))


@pytest.fixture(scope="module")
def eligible(data_dir):
    query = f"WITH {ELIGIBLE_ITEMS_CTES} SELECT item_id, title, n_ratings FROM eligible"
    return {
        item: attributes
        for item, *attributes in to_sorted_rows(run_sql(data_dir, query))
    }


@pytest.fixture(scope="module")
def factors(spark, data_dir):
    factors_df = models.als_factors(spark, data_dir)
    entity_dfs = (
        factors_df.where(factors_df.kind == kind) for kind in ("user", "item")
    )
    return [collect_vectors_by_id(df, "entity_id") for df in entity_dfs]


def refit_factors(spark, ratings):
    model = FactorModel.fit(create_df(spark, ratings), AlsSettings())
    return collect_vectors_by_id(model.users, "user_id"), collect_vectors_by_id(
        model.items, "item_id"
    )


def test_stored_factors_fit_training_ratings(factors, history):
    users, items = factors
    residuals = [
        rating - users[user] @ items[item] for user, item, rating, _ in history
    ]
    assert_vectors_close(users, solve_ridge_factors(history, items, 0.1))
    assert np.mean(np.square(residuals)) < np.var([row[2] for row in history]) / 2


def test_fold_in_adds_only_new_users(spark, data_dir, output_dir, factors):
    users, items = factors
    factors_df = models.als_fold_in_users(spark, data_dir, output_dir)
    updates = to_sorted_rows(run_sql(data_dir, f"WITH {VALID_UPDATES_CTE} FROM feed"))
    new_users = solve_ridge_factors(
        [row for row in updates if row[0] not in users], items, 0.1
    )
    assert new_users
    assert_vectors_close(
        collect_vectors_by_id(factors_df.where("kind = 'new_user'"), "entity_id"),
        new_users,
    )
    assert_vectors_close(
        collect_vectors_by_id(factors_df.where("kind = 'item'"), "entity_id"), items
    )

    assert_rows_equal(
        models.als_fold_in_users(spark, data_dir, output_dir),
        to_sorted_rows(factors_df),
        1e-6,
    )
    stored_users = FactorModel.load(OutputFolder(spark, output_dir)).users
    assert stored_users.count() == len(users) + len(new_users)
    assert_vectors_close(
        collect_vectors_by_id(stored_users, "user_id"), users | new_users
    )


def test_fold_in_recomputes_user_factors_from_all_batches(spark, tmp_path, output_dir):
    batches = {"a": [(9, 10, 5.0), (1, 10, 1.0)], "b": [(9, 20, 1.0), (8, 30, 2.0)]}
    for name, rows in batches.items():
        append_rows(tmp_path / name, "ratings", SAMPLE_RATING_ROWS)
        append_rows(
            tmp_path / name,
            "rating_updates",
            [(*r, 7, datetime(2011, 1, 1)) for r in rows],
        )
    for name in "abab":
        models.als_fold_in_users(
            spark, str(tmp_path / name), output_dir, AlsSettings(iterations=1)
        )
    model = FactorModel.load(OutputFolder(spark, output_dir))
    training_rows = [*SAMPLE_RATING_ROWS, batches["a"][0], *batches["b"]]
    expected = solve_ridge_factors(
        training_rows, collect_vectors_by_id(model.items, "item_id"), 0.1
    )
    assert model.users.count() == len(expected)
    assert_vectors_close(collect_vectors_by_id(model.users, "user_id"), expected)


def test_previous_model_serves_until_retraining_is_complete(
    spark, data_dir, output_dir
):
    with crash_at_commit(2):
        models.als_retrain_on_updates(spark, data_dir, output_dir)
    model_after_crash = FactorModel.load(OutputFolder(spark, output_dir))
    report = models.als_retrain_on_updates(spark, data_dir, output_dir)

    counts_sql = " UNION ALL ".join(
        f"""SELECT '{model}' AS model, count(*) AS n_train, count(DISTINCT user_id) AS n_users,
            count(DISTINCT item_id) AS n_items, (SELECT count(*) FROM fresh) AS n_fresh,
            (SELECT count(*) FROM fresh WHERE user_id IN (SELECT user_id FROM {cte_name})
                AND item_id IN (SELECT item_id FROM {cte_name})) AS n_scored
        FROM {cte_name}"""
        for model, cte_name in [("previous", "kept"), ("retrained", "merged")]
    )
    query = f"WITH {MERGED_RATINGS_CTES}, fresh AS (FROM merged EXCEPT FROM kept) {counts_sql}"
    assert_matches_sql(report.drop("mse"), data_dir, query)
    previous, retrained = report.orderBy("model").collect()
    assert retrained.mse < previous.mse
    assert model_after_crash.users.count() == previous.n_users
    assert (
        FactorModel.load(OutputFolder(spark, output_dir)).users.count()
        == retrained.n_users
    )
    assert_rows_equal(
        models.als_retrain_on_updates(spark, data_dir, output_dir),
        to_sorted_rows(report),
    )
    assert OutputFolder(spark, output_dir).version == 2


def test_debiased_predictions_add_baseline_to_residual(spark, data_dir):
    predictions_df = models.debiased_als_score_requests(spark, data_dir)
    query = (
        f"SELECT request_id, prediction AS baseline FROM ({BASELINE_SCORE_REQUESTS})"
    )
    assert_matches_sql(predictions_df.select("request_id", "baseline"), data_dir, query)
    predictions_pdf = predictions_df.toArrow().to_pandas()
    labeled_pdf = predictions_pdf.merge(
        run_sql(data_dir, f"WITH {VALID_RATINGS_CTE} FROM used").to_pandas()
    )
    assert np.allclose(
        predictions_pdf.prediction,
        predictions_pdf.baseline + predictions_pdf.residual_prediction,
    )
    mse = (
        labeled_pdf[["prediction", "baseline"]].sub(labeled_pdf.rating, axis=0) ** 2
    ).mean()
    assert mse.prediction < mse.baseline


def test_similar_items_are_ranked_by_factor_distance(spark, data_dir):
    items = models.als_similar_items(spark, data_dir).orderBy("item_id").collect()
    ids = np.array([item.item_id for item in items])
    vectors = np.array([item.factors for item in items])
    query = f"WITH {VALID_RATINGS_CTE} SELECT item_id, count(*) AS n FROM used GROUP BY ALL HAVING n >= 25"
    assert [item[:2] for item in items] == sorted(
        to_sorted_rows(run_sql(data_dir, query))
    )
    for item, vector in zip(items, vectors):
        distances = np.where(
            ids == item.item_id, np.inf, np.linalg.norm(vectors - vector, axis=1)
        )
        assert (
            item.neighbor_ids == ids[np.argsort(distances, kind="stable")[:10]].tolist()
        )
        assert item.distances == pytest.approx(np.sort(distances)[:10], abs=1e-6)
