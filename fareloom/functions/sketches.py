"""Approximate aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import approx_count_distinct, expr, when, xxhash64

STANDARD_ERROR = 0.01


def approx_distinct(*columns: str) -> Column:
    """Return the approximate distinct count over the columns, ignoring rows where any of them is null.

    The estimate depends only on the set of distinct values, not on row order or duplicates.
    """
    all_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return approx_count_distinct(when(all_not_null, xxhash64(*columns)), STANDARD_ERROR)
