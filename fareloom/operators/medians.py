"""Exact medians in bounded memory.

Spark's built-in exact median collects every distinct value in a single task. Clamping a column to a range that
contains its middle values preserves the median and leaves only the values inside the range distinct. Each pass of a
quantile sketch reduces the number of values in that range about 200-fold, until it is small enough.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    median,
    percentile_approx,
    struct,
    when,
)

MAX_DISTINCT_VALUES = 200_000
_NUM_QUANTILES = 1000


def build_exact_median_exprs(
    df: DataFrame, columns: Sequence[str], max_values: int = MAX_DISTINCT_VALUES
) -> dict[str, Column]:
    """Map each numeric column to an aggregate expression that computes its exact median over ``df``."""
    bounds = dict.fromkeys(columns, (-math.inf, math.inf))
    pending_cols = list(columns)
    while pending_cols:
        sketches = (
            df.agg(
                *[_build_quantile_sketch(name, *bounds[name]) for name in pending_cols]
            )
            .first()
            .asDict()
        )
        pending_cols = []
        for name, sketch in sketches.items():
            bounds[name], count_in_range = _narrow_median_range(sketch, *bounds[name])
            if count_in_range > max_values:
                pending_cols.append(name)
    return {
        name: median(
            when(col(name) < low, low).when(col(name) > high, high).otherwise(col(name))
        )
        for name, (low, high) in bounds.items()
    }


def _build_quantile_sketch(name: str, low: float, high: float) -> Column:
    value = col(name).cast("double")
    value_in_range = when((value > low) & (value < high), value)
    fractions = expr(
        f"array({', '.join(f'{i / _NUM_QUANTILES}D' for i in range(_NUM_QUANTILES + 1))})"
    )
    return struct(
        count(value).alias("total"),
        count_if(value <= low).alias("below"),
        count(value_in_range).alias("inside"),
        percentile_approx(value_in_range, fractions, 2 * _NUM_QUANTILES).alias("cuts"),
    ).alias(name)


def _narrow_median_range(
    sketch, low: float, high: float
) -> tuple[tuple[float, float], float]:
    """Return a narrower range containing the middle values, and an upper bound on the count strictly inside it."""
    if not sketch.inside:
        return (low, high), 0
    median_rank = sketch.total / 2 - sketch.below
    # Pad each side by one rank and one quantile to cover both middle values and the sketch's approximation error.
    low_index = math.floor((median_rank - 1) / sketch.inside * _NUM_QUANTILES) - 1
    high_index = math.ceil((median_rank + 2) / sketch.inside * _NUM_QUANTILES) + 1
    if low_index >= 0:
        low = sketch.cuts[min(low_index, _NUM_QUANTILES)]
    if high_index <= _NUM_QUANTILES:
        high = sketch.cuts[max(high_index, 0)]
    return (low, high), sketch.inside * min(
        high_index - low_index + 1, _NUM_QUANTILES
    ) / _NUM_QUANTILES
