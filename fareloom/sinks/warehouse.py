"""Catalog tables that are unpartitioned, partitioned by date, or partitioned and clustered."""

from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.types import StructType

from fareloom import folders
from fareloom.functions.times import utc_date
from fareloom.sinks.files import rebalance_for_write, configure_listing_parallelism
from fareloom.sinks.keyed_table import KeyedTable


@dataclass(frozen=True)
class ByDate:
    """Partitions a table by the UTC date of the SQL expression ``time`` and sorts it by ``cluster_by``.

    Date filters can then prune partitions, and filters on the clustering columns can skip files and row groups.
    """

    time: str
    cluster_by: tuple[str, ...] = ()
    column: str = "partition_date"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column, then repartition and order the rows for writing.

        Clustered data is range-partitioned, so the files of one date overlap only at their boundary values. The
        input partition ID is the tiebreaker, which lets a heavily skewed value span several files.
        """
        dated_df = df.withColumn(self.column, self.date())
        if not self.cluster_by:
            return rebalance_for_write(dated_df, [self.column])
        sort_cols = [self.column, *self.cluster_by]
        return dated_df.repartitionByRange(
            *sort_cols, spark_partition_id()
        ).sortWithinPartitions(*sort_cols)

    def date(self) -> Column:
        """Return the expression that derives the partition date for rows not yet written."""
        return utc_date(expr(self.time))

    def between(self, start_date: date, end_date: date) -> Column:
        """Return an inclusive date range filter that allows partition pruning."""
        return col(self.column).between(start_date, end_date)


class Warehouse:
    """A catalog database whose tables are stored under a single root directory."""

    def __init__(self, spark: SparkSession, location: str, database: str = "trips"):
        self.spark = spark
        self.location = location
        self.database = database
        configure_listing_parallelism(spark)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{location}}",
            location=location,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application exits."""
        location = folders.create_scratch_dir(spark, "warehouse")
        return cls(spark, location, location.rsplit("/", 1)[-1])

    def path(self, name: str) -> str:
        """Return the table's directory path."""
        return f"{self.location}/{name}"

    def qualified(self, name: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        return self.spark.table(self.qualified(name))

    def replace(
        self, name: str, df: DataFrame, partitioning: ByDate | None = None
    ) -> DataFrame:
        """Create or replace a table and return a DataFrame that reads it.

        Data is written to a staging directory first, so the old table stays in place until the write completes.
        The old files are then moved to ``_replaced`` for rollback or later cleanup.
        """
        build_id = f"{name}_{uuid4().hex[:16]}"
        staging_path = f"{self.location}/_drafts/{build_id}"
        (
            partitioning.arrange(df).write.partitionBy(partitioning.column)
            if partitioning
            else df.write
        ).parquet(staging_path)
        if folders.exists(self.spark, self.path(name)):
            folders.move(
                self.spark, self.path(name), f"{self.location}/_replaced/{build_id}"
            )
        folders.move(self.spark, staging_path, self.path(name))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.ensure(name, df.schema, partitioning and f"{partitioning.column} date")
        return self.table(name)

    def ensure(
        self,
        name: str,
        schema: StructType,
        partition_ddl: str | None = None,
        location: str | None = None,
    ) -> None:
        """Create the table if it is not in the catalog, preserving any data already at its location.

        ``partition_ddl`` defines an additional partition column, such as ``day date``. If the table already exists,
        any columns it is missing are appended to its schema.
        """
        table = self.qualified(name)
        location = location or self.path(name)
        if not self.spark.catalog.tableExists(table):
            has_data = folders.exists(self.spark, location)
            self._declare(name, schema, partition_ddl, location)
            if partition_ddl and has_data:
                self.spark.catalog.recoverPartitions(table)
            return
        existing_cols = self.table(name).columns
        if new_fields := [
            field for field in schema.toNullable() if field.name not in existing_cols
        ]:
            self.spark.sql(
                f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )

    def attach(self, name: str, table: KeyedTable) -> DataFrame:
        """Register a keyed table's current snapshot in the catalog. Call again to pick up later changes."""
        self.ensure(name, table.schema(), location=f"{table.path}/files/none")
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET LOCATION {{files}}",
            files=table.location(),
        )
        return self.table(name)

    def refill(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table, matching columns by name, and return a DataFrame that reads it."""
        df.selectExpr(*self.table(name).columns).write.insertInto(
            self.qualified(name), overwrite=True
        )
        return self.table(name)

    def append(
        self, name: str, df: DataFrame, partitioning: ByDate | None = None
    ) -> None:
        """Append rows, matching columns by name. They become visible only after every task has succeeded."""
        output_df = partitioning.arrange(df) if partitioning else df
        output_df.selectExpr(*self.table(name).columns).write.insertInto(
            self.qualified(name)
        )

    def _declare(
        self, name: str, schema: StructType, partition_ddl: str | None, location: str
    ) -> None:
        partition_clause = f"PARTITIONED BY ({partition_ddl})" if partition_ddl else ""
        self.spark.sql(
            f"""CREATE TABLE {self.qualified(name)} ({schema.toNullable().toDDL()})
                USING parquet OPTIONS (partitionOverwriteMode 'static') {partition_clause} LOCATION {{location}}""",
            location=location,
        )
