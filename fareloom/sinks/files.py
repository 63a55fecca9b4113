"""Helpers for writing Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_report(
    rows: DataFrame,
    path: str,
    files: int | None = None,
    mode: str = "overwrite",
    **options
) -> DataFrame:
    """Write ``rows`` as Parquet and read the output back. ``mode`` is overwrite, append, ignore or errorifexists.

    Setting ``files`` repartitions the result, which costs a shuffle but keeps upstream stages fully parallel.
    """
    (rows.repartition(files) if files else rows).write.options(**options).parquet(
        path, mode
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns so that each output partition gets a few large files, not one per task.

    Spark splits skewed partitions and coalesces small ones.
    """
    return rows.hint("rebalance", *partition_by)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to one task per core instead of one per directory, unless already configured."""
    if spark.conf.get(LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite.

    Spark commits the new files only after every task has succeeded, and the write is idempotent.
    """
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by)
    )
