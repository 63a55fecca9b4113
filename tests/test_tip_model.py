"""Test the tip model and batch inference against dense linear algebra on the full dataset."""

import numpy as np
import pandas as pd
import pytest

from fareloom.ml import tips, tips_sql
from fareloom.ml.inference import apply_model
from fareloom.ml.linear import Formula
from fareloom.ml.tips import TIP_FORMULA
from fareloom.ml.training import TrainingSet, with_holdout_flag
from fareloom.session import settings_applied
from fareloom.sources.tables import create_dataframe
from tests.comparing import collect_sorted_rows, run_duckdb_query

LINEAR_FORMULA = Formula("y", numbers=("x",), categories=("kind",))
LINEAR_DATA_SCHEMA = "x double, kind string, y double"


@pytest.fixture(scope="module")
def trips(data_dir) -> pd.DataFrame:
    return run_duckdb_query(data_dir, tips_sql.LABELLED_TRIPS_SQL).to_pandas()


@pytest.fixture(scope="module")
def model_path(spark, data_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    tips.tip_model_train(spark, data_dir, path)
    return path


def build_design_matrix(trips: pd.DataFrame, weights: pd.DataFrame) -> np.ndarray:
    """Build the dense design matrix with one column per model weight."""

    def encode_feature(weight_row):
        if weight_row.feature in TIP_FORMULA.categories:
            return (
                trips[weight_row.feature].isna()
                if weight_row.category is None
                else trips[weight_row.feature] == weight_row.category
            )
        if weight_row.feature in TIP_FORMULA.numbers:
            return trips[weight_row.feature].fillna(
                getattr(weight_row, "fill_value", trips[weight_row.feature].mean())
            )
        return np.ones(len(trips))

    return np.column_stack(
        [encode_feature(weight_row) for weight_row in weights.itertuples()]
    ).astype(float)


def predicted(trips: pd.DataFrame, model_path: str) -> np.ndarray:
    weights = pd.read_parquet(model_path)
    return build_design_matrix(trips, weights) @ weights.weight.to_numpy()


def compute_error_threshold(trips: pd.DataFrame) -> float:
    """Return 1.05 times the MSE of a baseline least-squares fit on fare amount and payment type only."""
    features = np.column_stack(
        [trips.fare_amount, pd.get_dummies(trips.payment_type, dummy_na=True)]
    ).astype(float)
    return 1.05 * np.mean(
        (trips.tip_amount - features @ np.linalg.lstsq(features, trips.tip_amount)[0])
        ** 2
    )


def test_predictions_match_saved_weights(spark, data_dir, model_path, trips):
    predictions = tips.tip_model_predict(spark, data_dir, model_path).toPandas()
    assert len(predictions) == len(trips)
    assert predictions.predicted_tip_amount.to_numpy() == pytest.approx(
        predicted(predictions, model_path)
    )
    assert np.mean(
        (predictions.tip_amount - predictions.predicted_tip_amount) ** 2
    ) <= compute_error_threshold(trips)


def test_evaluation_metrics_match_numpy(spark, data_dir, model_path, trips):
    labels = trips.tip_amount.to_numpy()
    predictions = predicted(trips, model_path)
    residuals = labels - predictions
    assert tips.tip_model_evaluate(
        spark, data_dir, model_path
    ).first().asDict() == pytest.approx(
        {
            "rows_scored": len(trips),
            "mean_absolute_error": np.mean(abs(residuals)),
            "mean_squared_error": np.mean(residuals**2),
            "mean_squared_log_error": np.mean(
                (np.log1p(labels.clip(0)) - np.log1p(predictions.clip(0))) ** 2
            ),
            "median_absolute_error": np.median(abs(residuals)),
            "r2_score": 1 - np.mean(residuals**2) / labels.var(),
            "explained_variance": 1 - residuals.var() / labels.var(),
        }
    )


def test_explanations_rank_top_features_and_sum_to_prediction(
    spark, data_dir, model_path
):
    explanations = tips.tip_model_explain(spark, data_dir, model_path).toPandas()
    weights = pd.read_parquet(model_path)
    terms = (
        pd.DataFrame(
            (build_design_matrix(explanations, weights) * weights.weight.to_numpy()).T
        )
        .groupby(weights.feature)
        .sum()
        .T
    )
    attributions = (terms - terms.mean()).drop(columns="intercept")
    top_indices = np.argsort(-abs(attributions.to_numpy()), axis=1, kind="stable")[
        :, :3
    ]
    assert (
        explanations.filter(like="feature_").to_numpy()
        == attributions.columns.to_numpy()[top_indices]
    ).all()
    expected = np.take_along_axis(attributions.to_numpy(), top_indices, axis=1)
    assert explanations.filter(like="attribution_").to_numpy() == pytest.approx(
        expected
    )
    total = explanations.baseline + explanations.filter(like="attribution").sum(axis=1)
    assert total.to_numpy() == pytest.approx(
        explanations.predicted_tip_amount.to_numpy(), abs=1e-9
    )


def test_tuning_saves_trial_with_lowest_holdout_mse(spark, data_dir, trips, tmp_path):
    trials = tips.tip_model_tune(spark, data_dir, str(tmp_path)).collect()
    [best_trial] = [trial for trial in trials if trial.is_best]
    assert len({(trial.l1_reg, trial.l2_reg) for trial in trials}) == 5
    assert best_trial.holdout_mse == min(trial.holdout_mse for trial in trials)
    assert best_trial.overall_mse == pytest.approx(
        np.mean((trips.tip_amount - predicted(trips, str(tmp_path))) ** 2)
    )
    assert best_trial.overall_mse <= compute_error_threshold(trips)


def test_penalized_fit_objective_matches_dual_bound(spark, data_dir, trips):
    fitted = tips.tip_model_penalized_fit(spark, data_dir).toPandas()
    assert (
        len(fitted)
        == 1
        + len(TIP_FORMULA.numbers)
        + trips[list(TIP_FORMULA.categories)].nunique(dropna=False).sum()
    )
    features = build_design_matrix(trips, fitted)
    labels = trips.tip_amount.to_numpy()
    weights = fitted.weight.to_numpy()
    residuals = labels - features @ weights
    is_penalized = (fitted.feature != "intercept").to_numpy()
    objective = (
        residuals @ residuals + (10 * abs(weights) + weights**2)[is_penalized].sum()
    )

    # Any zero-sum vector is dual feasible, so it gives a lower bound on the objective for all weights.
    dual = residuals - residuals.mean()
    excess = np.maximum(abs(2 * dual @ features) - 10, 0)[is_penalized]
    dual_bound = 2 * dual @ labels - dual @ dual - excess @ excess / 4
    assert fitted.objective[0] == pytest.approx(objective)
    assert objective == pytest.approx(dual_bound, rel=1e-5)


def test_fit_on_summary_statistics_matches_fit_on_full_dataset(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(50, 10, 3000)
    kind = rng.integers(3, size=3000)
    y = 2 * x + 5 * kind + rng.normal(size=3000)
    is_observed = rng.random(3000) < 0.9
    train_df = create_dataframe(
        spark,
        zip(np.where(is_observed, x, None), np.array([None, "a", "b"])[kind], y),
        LINEAR_DATA_SCHEMA,
    )
    features = np.column_stack(
        [
            np.ones(3000),
            np.where(is_observed, x, x[is_observed].mean()),
            np.eye(3)[kind],
        ]
    )
    expected = np.linalg.solve(
        features.T @ features + np.diag([0, 3, 3, 3, 3]), features.T @ y
    )
    assert [
        weight_row.weight
        for weight_row in TrainingSet(train_df, LINEAR_FORMULA).fit(0, 3).weights
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("labels", "prediction"),
    [([], 0), ([0.0], 0), ([0.1] * 9, 0.1), ([2.0, np.nan], 2)],
)
def test_degenerate_training_data_produces_finite_predictions(
    spark, labels, prediction
):
    train_df = create_dataframe(
        spark,
        [(float(x), "a", label) for x, label in enumerate(labels)],
        LINEAR_DATA_SCHEMA,
    )
    unseen_df = create_dataframe(
        spark, [(None, "new", None), (np.inf, None, None)], LINEAR_DATA_SCHEMA
    )
    predictions_df = TrainingSet(train_df, LINEAR_FORMULA).fit(1, 1).predict(unseen_df)
    assert (
        collect_sorted_rows(predictions_df, "predicted_y")
        == [(pytest.approx(prediction),)] * 2
    )


def test_holdout_is_deterministic_and_not_inflated_by_duplicates(spark):
    df = spark.range(3000).selectExpr(
        "double(greatest(id, 1000)) AS x", "'a' AS kind", "1D AS y"
    )
    holdouts = [
        collect_sorted_rows(
            with_holdout_flag(input_df, LINEAR_FORMULA).where("held_out")
        )
        for input_df in (df, df.repartition(5))
    ]
    assert holdouts[0] == holdouts[1] and 400 < len(holdouts[0]) <= 600


def test_holdout_includes_extreme_outliers(spark):
    df = spark.range(20_000).selectExpr(
        "double(IF(id < 100, 1e9 + id, id)) AS x", "'a' AS kind", "1D AS y"
    )
    assert (
        with_holdout_flag(df, LINEAR_FORMULA).where("held_out AND x >= 1e9").count()
        >= 10
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, trips):
    estimates = tips.tip_feature_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == 25
    for feature, percentile, count, value in estimates:
        sorted_values = np.sort(trips[feature].dropna())
        assert count == len(sorted_values)
        assert (
            abs(
                np.flatnonzero(sorted_values == value) + 1 - percentile / 100 * count
            ).min()
            <= 0.001 * count + 1
        )


def test_apply_model_preserves_nullable_integers_in_batches(spark):
    df = create_dataframe(spark, [(2**53 + 1,), (None,), (4,)], "id bigint").coalesce(1)
    with settings_applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_sorted_rows(
            apply_model(df, ["id"], lambda batch: batch["id"] % 2, "odd")
        )
    assert actual == [(None, None), (4, 0), (2**53 + 1, 1)]
