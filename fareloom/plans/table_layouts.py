"""External, unpartitioned, partitioned and clustered tables, with queries that compare their scan costs."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from fareloom.functions.times import in_date_range
from fareloom.operators.stacking import union_all
from fareloom.operators.views import register_view
from fareloom.services import FOR_HIRE, YELLOW, Service
from fareloom.session import run_concurrently
from fareloom.sinks.warehouse import ByDate, Warehouse
from fareloom.sources.csv_lines import parse_valid_lines
from fareloom.sources.landing import Landing, create_scratch_landing
from fareloom.sources.tables import read_table

PICKUP_DATE_PARTITIONING = ByDate(YELLOW.pickup)


def create_external_table(
    name: str, landing: Landing, service: Service, file_patterns: Sequence[str]
) -> DataFrame:
    """Register a view over the valid rows of the CSV files matching any of the glob patterns. No data is copied."""
    valid_df = parse_valid_lines(
        landing.file_lines(service, file_patterns), service.layout
    )
    return register_view(name, valid_df.selectExpr(*service.layout))


def preview_table(
    table: DataFrame, columns: Sequence[str] = ("*",), rows: int = 10
) -> DataFrame:
    """Return up to ``rows`` arbitrary rows of the given columns. Spark stops scanning once it reaches the limit."""
    return table.select(*columns).limit(rows)


def get_partition_sizes(table: DataFrame, partitioning: ByDate) -> DataFrame:
    """Return the row count of each partition, largest first. The counts come from the file footers."""
    return (
        table.groupBy(partitioning.column)
        .agg(count("*").alias("total_rows"))
        .orderBy(desc("total_rows"))
    )


def compute_scan_cost(rows: DataFrame) -> DataFrame:
    """Count the files, bytes and rows read when scanning a stored table or a subset of its partitions."""
    file_stats_df = rows.groupBy("_metadata.file_path", "_metadata.file_size").count()
    return file_stats_df.selectExpr(
        "count(*) AS files_read",
        "coalesce(sum(file_size), 0) AS bytes_read",
        "coalesce(sum(count), 0) AS rows_read",
    )


def _write_each_layout(
    trips_df: DataFrame, layouts: Mapping[str, ByDate | None]
) -> dict[str, DataFrame]:
    warehouse = Warehouse.scratch(trips_df.sparkSession)
    write_tasks = [
        partial(warehouse.replace, f"trips_{name}", trips_df, layout)
        for name, layout in layouts.items()
    ]
    return dict(zip(layouts, run_concurrently(trips_df.sparkSession, *write_tasks)))


def _select_date_range_per_layout(
    trips_df: DataFrame,
    timestamp_column: str,
    layouts: Mapping[str, ByDate | None],
    first: date,
    last: date,
) -> dict[str, DataFrame]:
    """Write one table per layout and filter each to an inclusive date range, pruning partitions where possible."""
    timestamp_filter = in_date_range(timestamp_column, first, last + timedelta(days=1))
    return {
        name: table.where(
            layouts[name].between(first, last) if layouts[name] else timestamp_filter
        )
        for name, table in _write_each_layout(trips_df, layouts).items()
    }


def _count_trips_per_layout(
    tables: Mapping[str, DataFrame], condition: Column
) -> DataFrame:
    return union_all(
        df.where(condition).selectExpr(f"'{name}' AS layout", "count(*) AS trips")
        for name, df in tables.items()
    )


def external_yellow_table(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Register the yellow CSV files for ``years`` as an external table and copy it into an unpartitioned table."""
    file_patterns = [f"yellow_tripdata_{year}-*.csv" for year in years]
    external_df = create_external_table(
        "yellow_trip_files",
        create_scratch_landing(spark, data_dir, YELLOW),
        YELLOW,
        file_patterns,
    )
    return Warehouse.scratch(spark).replace("yellow_trips", external_df)


def external_table_preview(
    spark: SparkSession,
    data_dir: str,
    file_patterns: Sequence[str] = (
        "yellow_tripdata_2019-*.csv",
        "yellow_tripdata_2020-*.csv",
    ),
    columns: Sequence[str] = ("*",),
    rows: int = 10,
) -> DataFrame:
    """Preview typed rows of an external table over yellow CSV files, to check its definition without loading it."""
    external_df = create_external_table(
        "yellow_trip_files",
        create_scratch_landing(spark, data_dir, YELLOW),
        YELLOW,
        file_patterns,
    )
    return preview_table(external_df, columns, rows)


def fhv_external_totals(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Return the trip count and exact distinct count of dispatching bases for one year of for-hire CSV files."""
    landing = create_scratch_landing(spark, data_dir, FOR_HIRE)
    external_df = create_external_table(
        "fhv_trip_files", landing, FOR_HIRE, [f"fhv_tripdata_{year}-*.csv"]
    )
    return external_df.selectExpr(
        "count(*) AS trips", "count(DISTINCT dispatching_base_num) AS distinct_bases"
    )


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yellow trips partitioned by pickup date and return the row count of each partition, largest first."""
    trips_df = read_table(spark, data_dir, YELLOW.table)
    return get_partition_sizes(
        Warehouse.scratch(spark).replace(
            "trips_partitioned", trips_df, PICKUP_DATE_PARTITIONING
        ),
        PICKUP_DATE_PARTITIONING,
    )


def partitioned_vendors_in_month(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 6, 1),
    last: date = date(2019, 6, 30),
) -> DataFrame:
    """List distinct vendors with yellow pickups in a date range, from unpartitioned and date-partitioned tables."""
    layouts = {"plain": None, "partitioned": PICKUP_DATE_PARTITIONING}
    tables = _select_date_range_per_layout(
        read_table(spark, data_dir, YELLOW.table), YELLOW.pickup, layouts, first, last
    )
    return union_all(
        df.selectExpr(f"'{name}' AS layout", "vendorid") for name, df in tables.items()
    ).distinct()


def partition_pruning_savings(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 6, 1),
    last: date = date(2019, 6, 30),
) -> DataFrame:
    """Compare the scan cost of a pickup date range query on unpartitioned and date-partitioned yellow trips."""
    trips_df = read_table(spark, data_dir, YELLOW.table)
    tables = _write_each_layout(
        trips_df, {"plain": None, "partitioned": PICKUP_DATE_PARTITIONING}
    )
    tables["partitioned"] = tables["partitioned"].where(
        PICKUP_DATE_PARTITIONING.between(first, last)
    )
    return union_all(
        compute_scan_cost(df).select(lit(name).alias("layout"), "*")
        for name, df in tables.items()
    )


def clustered_vendor_trip_count(
    spark: SparkSession,
    data_dir: str,
    vendor: int = 1,
    first: date = date(2019, 6, 1),
    last: date = date(2020, 12, 31),
) -> DataFrame:
    """Count a vendor's yellow trips in a date range, from partitioned tables with and without vendor clustering."""
    layouts = {
        "partitioned": PICKUP_DATE_PARTITIONING,
        "clustered": ByDate(YELLOW.pickup, cluster_by=("vendorid",)),
    }
    tables = _select_date_range_per_layout(
        read_table(spark, data_dir, YELLOW.table), YELLOW.pickup, layouts, first, last
    )
    return _count_trips_per_layout(tables, col("vendorid") == vendor)


def fhv_clustered_base_count(
    spark: SparkSession,
    data_dir: str,
    bases: Sequence[str] = ("B00987", "B02279", "B02060"),
    first: date = date(2019, 1, 1),
    last: date = date(2019, 3, 31),
) -> DataFrame:
    """Count drop-offs for ``bases`` in a date range, from unpartitioned and date-partitioned, base-clustered tables."""
    layouts = {
        "plain": None,
        "clustered": ByDate(FOR_HIRE.dropoff, cluster_by=("dispatching_base_num",)),
    }
    tables = _select_date_range_per_layout(
        read_table(spark, data_dir, FOR_HIRE.table),
        FOR_HIRE.dropoff,
        layouts,
        first,
        last,
    )
    return _count_trips_per_layout(tables, col("dispatching_base_num").isin(*bases))
