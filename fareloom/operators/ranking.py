"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]
WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def rank_top_n_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark's window group limit is applied map-side, before the shuffle, so a skewed key shuffles at most ``n`` rows
    per task. The optimization only applies up to a threshold on ``n``, which is raised in the session if needed.
    """
    conf = df.sparkSession.conf
    conf.set(
        WINDOW_GROUP_LIMIT_SETTING, max(n, int(conf.get(WINDOW_GROUP_LIMIT_SETTING)))
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")


def take_top_n_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, n: int = 1
) -> DataFrame:
    """Apply `rank_top_n_per_key` and drop the rank column. Null keys are treated as equal."""
    return rank_top_n_per_key(df, keys, order_by, n, "_rank").drop("_rank")
