"""Running aggregates over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, row_number, zeroifnull

POSITIONS_PER_BUCKET = 2**16


def with_preceding_max(
    df: DataFrame,
    group_col: str,
    position_col: str,
    value_col: str,
    initial_max_df: DataFrame,
    bucket_size: int = POSITIONS_PER_BUCKET,
) -> DataFrame:
    """Add ``earlier_peak``: the maximum ``value_col`` among rows of the group with a lower integer ``position_col``.

    ``initial_max_df`` holds ``group_col`` and the maximum over all data preceding ``df``. Groups are bucketed by
    position and the buckets are scanned in parallel; the group-wide window processes only one maximum per bucket.
    """

    def compute_preceding_max(keys: list[str], order_col: str):
        return F.max(value_col).over(
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    bucketed_df = df.selectExpr("*", f"{position_col} DIV {bucket_size} AS _stretch")
    preceding_max_df = (
        bucketed_df.groupBy(group_col, "_stretch")
        .agg(F.max(value_col).alias(value_col))
        .unionByName(
            initial_max_df.toDF(group_col, value_col), allowMissingColumns=True
        )
        .select(
            group_col,
            "_stretch",
            compute_preceding_max([group_col], "_stretch").alias("_before"),
        )
    )
    return (
        bucketed_df.withColumn(
            "_within", compute_preceding_max([group_col, "_stretch"], position_col)
        )
        .join(preceding_max_df, [group_col, "_stretch"])
        .select(*df.columns, greatest("_before", "_within").alias("earlier_peak"))
    )


def with_row_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``position``: the 0-based row number within each group, sorted by ``order_by``.

    ``bucket`` splits a group into parts that are numbered in parallel, so it must be non-decreasing in the sort order.
    The group-wide window processes only one count per bucket. ``bucket`` and ``group_cols`` must not be null.
    """
    bucketed_df = df.withColumn("_stretch", bucket)
    keys = [*group_cols, "_stretch"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(*keys)
        .count()
        .select(
            *keys, zeroifnull(F.sum("count").over(preceding_window)).alias("_start")
        )
    )
    return (
        bucketed_df.withColumn(
            "_within",
            row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1,
        )
        .join(offsets_df, keys)
        .select(*df.columns, (col("_start") + col("_within")).alias("position"))
    )
