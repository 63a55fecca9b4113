"""Fitting linear models with MLlib, on a summary of the rows instead of on the rows themselves.

A least-squares fit sees its data only through counts, means and sums of products. One aggregation therefore
reduces any number of rows to one weighted row per combination of categories, and every fit on those gives
exactly the model that the rows would give. Trials of a search share the summary and never scan the rows again.
"""

from collections.abc import Mapping
from itertools import combinations_with_replacement
from operator import itemgetter

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from fareloom.folders import materialize
from fareloom.functions.numbers import is_finite
from fareloom.ml.linear import Formula, LinearModel, Coefficient

NUM_FOLDS = 20


def _finite_double_or_null(name: str) -> Column:
    return expr(f"IF({is_finite(f'double({name})')}, double({name}), NULL)")


def with_holdout_flag(
    rows: DataFrame, formula: Formula, holdout_fraction: float = 0.2
) -> DataFrame:
    """Add a ``held_out`` flag, true for at most ``holdout_fraction`` of the rows and independent of row order.

    Rows are hashed by value into folds. A fold is held out only if it fits the remaining capacity, so duplicate rows
    cannot push the holdout set over the limit. Outliers are held out like any other row, except that the fold with a
    numeric feature's largest absolute value always stays in training, so the model covers that feature's range.
    """
    rows = rows.withColumn(
        "_fold", pmod(xxhash64(*formula.features, formula.label), NUM_FOLDS)
    )
    max_abs_exprs = [
        coalesce(F.max(F.abs(_finite_double_or_null(name))), lit(0)).alias(name)
        for name in formula.numbers
    ]
    fold_stats = sorted(
        rows.groupBy("_fold").agg(count("*").alias("_size"), *max_abs_exprs).collect()
    )
    train_only_folds = {
        max(fold_stats, key=itemgetter(name))["_fold"]
        for name in formula.numbers
        if fold_stats
    }
    remaining_capacity = holdout_fraction * sum(stats["_size"] for stats in fold_stats)
    holdout_folds = []
    for fold, size, *_ in fold_stats:
        if size <= remaining_capacity and fold not in train_only_folds:
            remaining_capacity -= size
            holdout_folds.append(fold)
    return rows.withColumn("held_out", col("_fold").isin(holdout_folds)).drop("_fold")


def _aggregate_group_stats(rows: DataFrame, formula: Formula) -> DataFrame:
    """Compute the row count (``weight``), means and scatter matrix per combination of categories and numeric nulls."""
    cleaned_df = rows.where(is_finite(formula.label)).withColumns(
        {name: _finite_double_or_null(name) for name in formula.measures}
    )
    null_flags = [isnull(name).alias(f"{name}_missing") for name in formula.numbers]
    means = [expr(f"sum({name}) / count(*) AS {name}") for name in formula.measures]
    scatter = [
        expr(
            f"sum({col_i} * {col_j}) - sum({col_i}) * sum({col_j}) / count(*) AS scatter_{i}_{j}"
        )
        for (i, col_i), (j, col_j) in combinations_with_replacement(
            enumerate(formula.measures), 2
        )
    ]
    return cleaned_df.groupBy(*formula.categories, *null_flags).agg(
        count("*").alias("weight"), *means, *scatter
    )


class WeightedSummary:
    """A small set of weighted ``points`` on which any linear model has the same squared error as on ``rows``.

    Numeric nulls are imputed with ``fill_values``, which default to the column means of ``rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        formula: Formula,
        fill_values: Mapping[str, float] | None = None,
    ):
        self.formula = formula
        groups_df = materialize(
            _aggregate_group_stats(rows, formula).withColumn(
                "cell", monotonically_increasing_id()
            ),
            "summary",
        )
        totals = self._totals(groups_df)
        self.size = totals.size
        self.label_deviation = (
            max(totals.label_square - totals[formula.label] ** 2, 0) ** 0.5
        )
        self.fills = fill_values or {name: totals[name] for name in formula.numbers}
        self.points = self._with_scatter(groups_df.fillna(dict(self.fills)), totals)

    def _totals(self, groups_df: DataFrame) -> Row:
        label = self.formula.label
        label_index = len(self.formula.numbers)
        totals_df = groups_df.selectExpr(
            "sum(weight) AS size",
            "max(struct(weight, cell)).cell AS heaviest_cell",
            "max(weight) AS heaviest_weight",
            f"sum(weight * {label} * {label} + scatter_{label_index}_{label_index}) / sum(weight) AS label_square",
            *[
                f"sum(weight * {name}) / sum(nvl2({name}, weight, NULL)) AS {name}"
                for name in self.formula.measures
            ],
            *[
                f"sum({name}) AS {name}"
                for name in groups_df.columns
                if name.startswith("scatter_")
            ],
        )
        return totals_df.fillna(0).first()

    def _with_scatter(self, groups_df: DataFrame, totals: Row) -> DataFrame:
        """Restore the within-group scatter lost by reducing each group to its mean.

        The squared error depends only on the sum of the groups' scatter matrices, so all of it can be assigned to the
        largest group, which is split into a symmetric pair of points along each principal axis.
        """
        axes = range(len(self.formula.measures))
        scatter = np.array(
            [[totals[f"scatter_{min(i, j)}_{max(i, j)}"] for j in axes] for i in axes]
        )
        # Scale each column first, so that one with very large values does not cause precision loss in the others.
        scales = np.sqrt(np.maximum(scatter.diagonal(), 1))
        eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(scales, scales))
        offsets = (
            eigenvectors
            * np.sqrt(
                np.maximum(eigenvalues, 0) * len(axes) / (totals.heaviest_weight or 1)
            )
        ).T * scales
        shifts = when(
            col("cell") == totals.heaviest_cell,
            lit(np.vstack([offsets, -offsets]).tolist()),
        )
        shifted_exprs = [
            f"{name} + shift[{axis}] AS {name}"
            for axis, name in enumerate(self.formula.measures)
        ]
        return (
            groups_df.withColumn("shifts", shifts.otherwise(lit([[0.0] * len(axes)])))
            .selectExpr(
                "*", "weight / size(shifts) AS share", "explode(shifts) AS shift"
            )
            .selectExpr(*self.formula.categories, "share AS weight", *shifted_exprs)
        )


class TrainingSet(WeightedSummary):
    """A one-hot encoded summary that can be reused across fits. Null is encoded as its own category."""

    def __init__(self, rows: DataFrame, formula: Formula):
        super().__init__(rows, formula)
        tokens = array(
            *[concat_ws("=", lit(name), name) for name in formula.categories]
        )
        self.indicators = sorted(
            row[0] for row in self.points.select(explode(tokens)).distinct().collect()
        )
        if self.size:
            encoder = CountVectorizerModel.from_vocabulary(
                self.indicators, "tokens", "indicators"
            )
            assembler = VectorAssembler(
                inputCols=[*formula.numbers, "indicators"], outputCol="features"
            )
            self._vectors = assembler.transform(
                encoder.transform(self.points.withColumn("tokens", tokens))
            )

    def fit(self, l1: float, l2: float) -> LinearModel:
        """Fit an elastic net that minimizes ``sum(error ** 2) + l1 * sum(abs(w)) + l2 * sum(w ** 2)``."""
        intercept, weights = 0.0, [0.0] * len(self.fills)
        if self.size:
            # MLlib uses half the mean squared error, and divides the L2 penalty by the label's standard deviation.
            lasso = l1 / (2 * self.size)
            ridge = l2 * self.label_deviation / self.size
            mllib_model = LinearRegression(
                labelCol=self.formula.label,
                weightCol="weight",
                regParam=lasso + ridge,
                elasticNetParam=lasso / (lasso + ridge) if lasso else 0.0,
                standardization=False,
                maxIter=2000,
                tol=1e-9,
            ).fit(self._vectors)
            intercept, weights = (
                mllib_model.intercept,
                mllib_model.coefficients.toArray().tolist(),
            )
        coefs = [Coefficient("intercept", None, intercept)]
        coefs += [
            Coefficient(name, None, weight, fill_value)
            for (name, fill_value), weight in zip(self.fills.items(), weights)
        ]
        for token, weight in zip(self.indicators, weights[len(self.fills) :]):
            feature, has_value, value = token.partition("=")
            coefs.append(Coefficient(feature, value if has_value else None, weight))
        return LinearModel(self.formula, coefs)
