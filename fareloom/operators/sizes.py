"""Choose join strategies and parallelism from DataFrame size estimates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_TASKS = 200_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the stored size of the inputs. Does not trigger a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    return estimate_size_bytes(rows) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small, to avoid shuffling the other side of the join.

    Larger tables fall back to a shuffle join, in which Spark splits skewed partitions.
    """
    return broadcast(rows) if is_broadcastable(rows) else rows


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count for an expensive operation: at least one per core, scaling with input file size."""
    num_tasks = (
        min(estimate_size_bytes(rows) // bytes_per_task, MAX_TASKS)
        if rows.inputFiles()
        else 1
    )
    return max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
