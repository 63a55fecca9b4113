"""Select the rows that an incremental load needs to write."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from fareloom.folders import materialize
from fareloom.operators.sizes import broadcast_if_small


def build_date_partition_filter(
    source_df: DataFrame, source_date: Column, target_date: Column
) -> Column:
    """Match target rows whose date is null or occurs in ``source_df``, using literals to allow partition pruning."""
    epoch_days = [
        str(row[0])
        for row in source_df.select(unix_date(source_date))
        .dropna()
        .distinct()
        .collect()
    ]
    days_array = expr(f"CAST(array({', '.join(epoch_days)}) AS array<int>)")
    return target_date.isNull() | array_contains(days_array, unix_date(target_date))


def find_new_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    batch_col: str,
    batch_order: Sequence[str],
) -> DataFrame:
    """Return the rows an insert-only merge would add: those whose key is in neither the target nor an earlier batch.

    ``batch_order`` lists the values of ``batch_col`` in load order, and the result is equivalent to merging those
    batches sequentially. Rows with duplicate keys within a single batch are all kept.

    Only the keys are shuffled to detect conflicts across batches and the target. If there are too many conflicting
    keys to broadcast, the source rows are shuffled for the anti join.
    """
    batch_index = array_position(
        lit(list(batch_order)).cast("array<string>"), col(batch_col)
    )
    all_keys_df = source_df.select(key, batch_index.alias("turn")).union(
        target_df.select(key, lit(0))
    )
    conflicting_keys_df = (
        all_keys_df.groupBy(col(key).alias("_contested"))
        .agg(F.min("turn").alias("_first"), F.max("turn").alias("_last"))
        .where("_first < _last")
    )
    is_later_duplicate = (col(key) == col("_contested")) & (batch_index > col("_first"))
    return source_df.join(
        broadcast_if_small(materialize(conflicting_keys_df, "contested_keys")),
        is_later_duplicate,
        "left_anti",
    )


def filter_after_high_water_mark(
    source_df: DataFrame, target_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return source rows strictly after the target's latest timestamp, or all rows if the target has no timestamps.

    The high-water mark is passed as a literal so that Spark can push the predicate down to the source files.
    """
    high_water_mark = target_df.agg(unix_micros(F.max(timestamp_col))).first()[0]
    return (
        source_df
        if high_water_mark is None
        else source_df.where(
            col(timestamp_col) > timestamp_micros(lit(high_water_mark))
        )
    )
