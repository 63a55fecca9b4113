"""Register DataFrames as temporary views and query them with SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return that view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def run_sql(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``views`` as temporary views and run ``query`` against them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
