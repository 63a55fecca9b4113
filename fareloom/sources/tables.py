"""Read Parquet tables and create small DataFrames from in-memory data."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom import folders
from fareloom.functions.times import ntz_to_utc


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``: ``NAME.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory, glob or object store URI. Timestamps without a time zone are interpreted as UTC."""
    df = spark.read.parquet(path)
    ntz_conversions = {
        name: ntz_to_utc(col(name))
        for name, data_type in df.dtypes
        if data_type == "timestamp_ntz"
    }
    return df.withColumns(ntz_conversions) if ntz_conversions else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_parquet(spark, get_table_path(data_dir, name))


def read_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read every table in ``data_dir`` into a dict keyed by table name."""
    table_names = [
        name.removesuffix(".parquet")
        for name in folders.glob_names(spark, get_table_path(data_dir, "*"))
    ]
    return {name: read_table(spark, data_dir, name) for name in table_names}


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's Parquet output, or return an empty DataFrame if the path does not exist yet."""
    if not folders.exists(spark, path):
        return create_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives Spark size statistics and avoids Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
