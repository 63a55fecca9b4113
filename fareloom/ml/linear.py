"""Linear model over numeric and categorical features, stored as a coefficient table and scored with joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit, when

from fareloom.functions.numbers import is_finite
from fareloom.operators.medians import build_exact_median_exprs
from fareloom.operators.sizes import broadcast_if_small
from fareloom.sinks.files import write_report
from fareloom.sources.tables import create_dataframe


@dataclass(frozen=True)
class Formula:
    """A model's label column, numeric feature columns and categorical (string) feature columns."""

    label: str
    numbers: Sequence[str]
    categories: Sequence[str]

    @property
    def features(self) -> list[str]:
        """All feature column names."""
        return [*self.numbers, *self.categories]

    @property
    def measures(self) -> list[str]:
        """The numeric feature column names, followed by the label."""
        return [*self.numbers, self.label]


class Coefficient(NamedTuple):
    """The weight of the intercept, a numeric feature (with the mean used to impute nulls) or one category."""

    feature: str
    category: str | None
    weight: float
    fill_value: float | None = None


@dataclass(frozen=True)
class LinearModel:
    """Predicts the sum of the intercept, the weighted unscaled numeric features and the matching category weights."""

    formula: Formula
    weights: Sequence[Coefficient]

    COLUMNS = "feature string, category string, weight double, fill_value double"

    @classmethod
    def load(cls, spark: SparkSession, path: str, formula: Formula) -> "LinearModel":
        """Load a saved model from ``path``."""
        return cls(
            formula,
            [
                Coefficient(*row)
                for row in spark.read.schema(cls.COLUMNS).parquet(path).collect()
            ],
        )

    @property
    def prediction(self) -> str:
        """The name of the prediction column."""
        return f"predicted_{self.formula.label}"

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per coefficient."""
        return create_dataframe(spark, self.weights, self.COLUMNS)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Overwrite the model at ``path`` and return the coefficient table read back from there."""
        return write_report(self.as_table(spark).coalesce(1), path)

    def predict(self, df: DataFrame, into: str | None = None) -> DataFrame:
        """Add the prediction column. Numeric nulls are imputed with the training mean; unseen categories add zero."""
        return self._with_terms(df).selectExpr(
            *df.columns, f"{self.prediction} AS {into or self.prediction}"
        )

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Return one row of regression metrics. R2 and explained variance are null if the label is constant."""
        label = self.formula.label
        errors_df = self.predict(df).selectExpr(
            label,
            f"{label} - {self.prediction} AS error",
            f"abs({label} - {self.prediction}) AS distance",
            f"log1p(greatest({label}, 0)) - log1p(greatest({self.prediction}, 0)) AS log_error",
        )
        variance = f"IF(min({label}) < max({label}), var_pop({label}), NULL)"
        return errors_df.agg(
            count("*").alias("rows_scored"),
            avg("distance").alias("mean_absolute_error"),
            expr("avg(error * error) AS mean_squared_error"),
            expr("avg(log_error * log_error) AS mean_squared_log_error"),
            build_exact_median_exprs(errors_df, ["distance"])["distance"].alias(
                "median_absolute_error"
            ),
            expr(f"1 - try_divide(avg(error * error), {variance}) AS r2_score"),
            expr(
                f"1 - try_divide(least(var_pop(error), avg(error * error)), {variance}) AS explained_variance"
            ),
        )

    def explain(self, df: DataFrame, top_k: int = 3) -> DataFrame:
        """Add the prediction, the mean prediction as ``baseline``, and the ``top_k`` features by absolute attribution.

        A feature's attribution is its term minus that term's mean over ``df``. Ties are broken by feature name.
        """
        terms_df = self._with_terms(df)
        features = self.formula.features
        means = terms_df.agg(
            *[avg(f"_{name}").alias(name) for name in features], avg(self.prediction)
        ).first()
        attributions = ", ".join(
            f"struct(-abs(_{name}), '{name}' AS feature, _{name} AS move)"
            for name in features
        )
        top_exprs = [
            f"_moves[{rank}].{field} AS {prefix}_{rank + 1}"
            for rank in range(top_k)
            for field, prefix in (("feature", "feature"), ("move", "attribution"))
        ]
        remainder_expr = " + ".join(
            ["0D", *(f"_moves[{rank}].move" for rank in range(top_k, len(features)))]
        )
        return (
            terms_df.withColumns(
                {f"_{name}": col(f"_{name}") - means[name] for name in features}
            )
            .withColumns(
                {
                    "baseline": lit(means[-1]).cast("double"),
                    "_moves": expr(f"sort_array(array({attributions}))"),
                }
            )
            .selectExpr(
                *df.columns,
                self.prediction,
                "baseline",
                *top_exprs,
                f"{remainder_expr} AS other_attribution",
            )
        )

    def _with_terms(self, df: DataFrame) -> DataFrame:
        """Add each feature's term as ``_<feature>``, and the prediction column."""
        numeric_coefs = {
            coef.feature: coef
            for coef in self.weights
            if coef.feature not in self.formula.categories
        }
        terms = {}
        for name in self.formula.numbers:
            imputed = when(expr(is_finite(f"double({name})")), col(name)).otherwise(
                numeric_coefs[name].fill_value
            )
            terms[f"_{name}"] = imputed * numeric_coefs[name].weight
        for name in self.formula.categories:
            category_weights = [
                (coef.category, coef.weight)
                for coef in self.weights
                if coef.feature == name
            ]
            lookup_df = create_dataframe(
                df.sparkSession,
                category_weights,
                f"_{name}_value string, _{name} double",
            )
            df = df.join(
                broadcast_if_small(lookup_df), expr(f"{name} <=> _{name}_value"), "left"
            )
            terms[f"_{name}"] = expr(f"coalesce(_{name}, 0)")
        prediction_expr = expr(" + ".join(terms)) + numeric_coefs["intercept"].weight
        return df.withColumns(terms).withColumn(self.prediction, prediction_expr)
