"""Tip prediction model: features, training, tuning, evaluation, inference and feature attribution."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, posexplode, struct

from fareloom.folders import create_scratch_dir
from fareloom.ml.linear import Formula, LinearModel
from fareloom.ml.training import WeightedSummary, TrainingSet, with_holdout_flag
from fareloom.operators.medians import build_exact_median_exprs
from fareloom.operators.stacking import union_with_source_tag
from fareloom.services import YELLOW
from fareloom.session import run_concurrently
from fareloom.sinks.warehouse import Warehouse
from fareloom.sources.tables import create_dataframe, read_table

FEATURE_COLUMNS = {
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pulocationid": "string",
    "dolocationid": "string",
    "payment_type": "string",
    "fare_amount": "double",
    "tolls_amount": "double",
    "tip_amount": "double",
}
TIP_FORMULA = Formula(
    "tip_amount",
    numbers=("passenger_count", "trip_distance", "fare_amount", "tolls_amount"),
    categories=("pulocationid", "dolocationid", "payment_type"),
)

# Each feature's one-hot columns are collinear with the intercept. A small L2 penalty makes the solution unique.
DEFAULT_L2 = 1.0
# (l1, l2) pairs: five evenly spaced l1 values from 0 to 20, covering the l2 candidates 0, 0.1, 1 and 10.
PENALTY_GRID = ((0.0, 10.0), (5.0, 1.0), (10.0, 0.1), (15.0, 0.0), (20.0, 10.0))
PERCENTILES = (1, 25, 50, 75, 99)


def build_tip_features(trips: DataFrame) -> DataFrame:
    """Select the features and label of yellow taxi trips with a non-zero fare, casting categorical codes to strings."""
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in FEATURE_COLUMNS.items()
    ]
    return trips.where("fare_amount != 0").selectExpr(*cast_exprs)


def build_labelled_features(trips: DataFrame) -> DataFrame:
    """Return the feature rows with a non-null tip."""
    return build_tip_features(trips).where("tip_amount IS NOT NULL")


def describe_features(rows: DataFrame, formula: Formula = TIP_FORMULA) -> DataFrame:
    """Return one row per feature: its null count, plus exact statistics if numeric or cardinality if categorical."""
    medians = build_exact_median_exprs(rows, formula.numbers)
    numeric_stats = [
        struct(
            lit(name).alias("feature"),
            expr(f"double(min({name})) AS min_value"),
            expr(f"double(max({name})) AS max_value"),
            expr(f"avg({name}) AS mean_value"),
            medians[name].alias("median_value"),
            expr(f"stddev_samp({name}) AS stddev_value"),
            expr("bigint(NULL) AS category_count"),
            expr(f"count_if({name} IS NULL) AS null_count"),
        )
        for name in formula.numbers
    ]
    categorical_stats = ", ".join(
        f"""struct(
            '{name}' AS feature,
            count_if(feature = '{name}' AND value IS NOT NULL) AS category_count,
            coalesce(sum(count) FILTER (WHERE feature = '{name}' AND value IS NULL), 0) AS null_count)"""
        for name in formula.categories
    )
    value_counts_df = (
        rows.unpivot([], list(formula.categories), "feature", "value")
        .groupBy("feature", "value")
        .count()
    )
    numeric_df = rows.select(inline(array(*numeric_stats)))
    return numeric_df.unionByName(
        value_counts_df.selectExpr(f"inline(array({categorical_stats}))"),
        allowMissingColumns=True,
    )


def train(rows: DataFrame, path: str) -> DataFrame:
    """Fit the model on the training split, overwrite the model at ``path`` and return its coefficients."""
    training_set = TrainingSet(
        with_holdout_flag(rows, TIP_FORMULA).where("NOT held_out"), TIP_FORMULA
    )
    return training_set.fit(0.0, DEFAULT_L2).save(rows.sparkSession, path)


def tune(
    rows: DataFrame,
    path: str,
    trials: Sequence[tuple[float, float]] = PENALTY_GRID,
    at_once: int = 2,
) -> DataFrame:
    """Fit one model per (l1, l2) pair, save the one with the lowest holdout MSE and return all trial results."""
    spark = rows.sparkSession
    split_df = with_holdout_flag(rows, TIP_FORMULA)
    training_set = TrainingSet(split_df.where("NOT held_out"), TIP_FORMULA)
    holdout_set = WeightedSummary(
        split_df.where("held_out"), TIP_FORMULA, training_set.fills
    )
    models = run_concurrently(
        spark,
        *(partial(training_set.fit, *penalties) for penalties in trials),
        at_most=at_once,
    )

    scored_df = union_with_source_tag(
        {"training": training_set.points, "holdout": holdout_set.points}, "part"
    )
    mse_exprs = []
    holdout_filter = "FILTER (WHERE part = 'holdout')"
    for i, model in enumerate(models):
        scored_df = model.predict(scored_df, into=f"trial_{i}")
        sse_expr = f"sum(weight * pow(tip_amount - trial_{i}, 2))"
        holdout_mse_expr = f"{sse_expr} {holdout_filter} / sum(weight) {holdout_filter}"
        mse_exprs.append(
            f"struct({holdout_mse_expr} AS holdout, {sse_expr} / sum(weight) AS overall)"
        )
    mse_by_trial = scored_df.selectExpr(*mse_exprs).first()
    best_index = min(range(len(models)), key=lambda i: mse_by_trial[i].holdout or 0.0)
    models[best_index].save(spark, path)
    return create_dataframe(
        spark,
        [
            (i + 1, *penalties, *mse_by_trial[i], i == best_index)
            for i, penalties in enumerate(trials)
        ],
        "trial_id int, l1_reg double, l2_reg double, holdout_mse double, overall_mse double, is_best boolean",
    )


def _read_labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_features(read_table(spark, data_dir, YELLOW.table))


def _load_or_train_model(rows: DataFrame, model_path: str | None) -> LinearModel:
    """Load the model at ``model_path``. If no path is given, first train and save a model on ``rows``."""
    if model_path is None:
        model_path = create_scratch_dir(rows.sparkSession, "tip_model")
        train(rows, model_path)
    return LinearModel.load(rows.sparkSession, model_path, TIP_FORMULA)


def tip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of features and label, and return it."""
    return Warehouse.scratch(spark).replace(
        "tip_features", build_tip_features(read_table(spark, data_dir, YELLOW.table))
    )


def tip_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each feature of the tip model, over the labelled trips."""
    return describe_features(_read_labelled_trips(spark, data_dir))


def tip_feature_quantiles_approx(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate quantiles of the numeric features and the label in one pass, with at most 0.02% rank error."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantile_structs = ", ".join(
        f"""struct(
            '{name}' AS feature,
            count({name}) AS value_count,
            percentile_approx(double({name}), array({fractions}), 5000) AS quantiles)"""
        for name in (*TIP_FORMULA.numbers, TIP_FORMULA.label)
    )
    return (
        _read_labelled_trips(spark, data_dir)
        .selectExpr(f"inline(array({quantile_structs}))")
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .selectExpr("feature", "pct", "value_count", "quantiles[place] AS approx_value")
    )


def tip_model_train(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a tip model, and return its coefficients."""
    return train(
        _read_labelled_trips(spark, data_dir),
        model_path or create_scratch_dir(spark, "tip_model"),
    )


def tip_model_evaluate(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the saved model's regression metrics over all labelled trips."""
    rows = _read_labelled_trips(spark, data_dir)
    return _load_or_train_model(rows, model_path).evaluate(rows)


def tip_model_predict(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return every labelled trip with the saved model's predicted tip."""
    rows = _read_labelled_trips(spark, data_dir)
    return _load_or_train_model(rows, model_path).predict(rows)


def tip_model_explain(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return every prediction with its top three features by absolute attribution."""
    rows = _read_labelled_trips(spark, data_dir)
    return _load_or_train_model(rows, model_path).explain(rows)


def tip_model_tune(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run five regularization trials on the same train/holdout split and save the best model."""
    return tune(
        _read_labelled_trips(spark, data_dir),
        model_path or create_scratch_dir(spark, "tip_model"),
    )


def tip_model_penalized_fit(
    spark: SparkSession, data_dir: str, l1: float = 10.0, l2: float = 1.0
) -> DataFrame:
    """Fit an elastic net on all labelled trips and return its coefficients with the minimized ``objective``."""
    training_set = TrainingSet(_read_labelled_trips(spark, data_dir), TIP_FORMULA)
    model = training_set.fit(l1, l2)
    sse_expr = f"coalesce(sum(weight * pow(tip_amount - {model.prediction}, 2)), 0)"
    sse = model.predict(training_set.points).selectExpr(sse_expr).first()[0]
    weights = [coef.weight for coef in model.weights if coef.feature != "intercept"]
    objective = sse + sum(l1 * abs(weight) + l2 * weight**2 for weight in weights)
    return (
        model.as_table(spark).drop("fill_value").withColumn("objective", lit(objective))
    )
