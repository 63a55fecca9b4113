"""Revenue reports built directly from raw green and yellow trips, including duplicates and reversals."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from fareloom.folders import create_scratch_dir
from fareloom.functions.times import (
    SECONDS_PER_HOUR,
    utc_day_start,
    truncate_to_month,
    truncate_to_period,
)
from fareloom.operators.sizes import broadcast_if_small
from fareloom.operators.stacking import union_with_source_tag
from fareloom.operators.views import run_sql
from fareloom.plans.models import get_revenue_column_name
from fareloom.services import GREEN, METERED_SERVICES, YELLOW, Service
from fareloom.session import run_concurrently
from fareloom.sinks.files import write_report
from fareloom.sinks.warehouse import Warehouse
from fareloom.sources.tables import read_parquet, read_table, get_table_path

REPORT_AMOUNTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)
HOURLY_START_DATE = date(2020, 1, 1)
HOURLY_FILE_COUNT = 20
CATALOG_FORMATS = ("parquet", "orc", "delta", "iceberg", "hive")


def combine_services(green_df: DataFrame, yellow_df: DataFrame) -> DataFrame:
    """Union raw green and yellow trips on their common columns, adding a ``service_type`` column."""
    trips_by_service = {
        service.name: trips.withColumnsRenamed(service.standard_time_names)
        for service, trips in zip(METERED_SERVICES, (green_df, yellow_df))
    }
    return union_with_source_tag(trips_by_service, "service_type")


def compute_monthly_revenue(green_df: DataFrame, yellow_df: DataFrame) -> DataFrame:
    """Sum each charge and average the passenger count and distance per pickup zone, month and service."""
    month = truncate_to_month("pickup_datetime").alias("revenue_month")
    return (
        combine_services(green_df, yellow_df)
        .groupBy(col("pulocationid").alias("revenue_zone"), month, "service_type")
        .agg(
            *[
                F.sum(column).alias(get_revenue_column_name(column))
                for column in REPORT_AMOUNTS
            ],
            *[
                avg(column).alias(f"avg_monthly_{column}")
                for column in ("passenger_count", "trip_distance")
            ],
        )
    )


def write_monthly_report(
    spark: SparkSession, green_path: str, yellow_path: str, output_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with monthly revenue. One Parquet file suffices for a few rows per zone and month."""
    report_df = compute_monthly_revenue(
        read_parquet(spark, green_path), read_parquet(spark, yellow_path)
    )
    return write_report(report_df, output_path, files=1)


def save_monthly_table(
    spark: SparkSession,
    green_path: str,
    yellow_path: str,
    table: str,
    table_format: str = "parquet",
    staging_bucket: str | None = None,
) -> DataFrame:
    """Overwrite a named table with monthly revenue, then read it back and return it.

    Formats in ``CATALOG_FORMATS`` are saved to the Spark catalog. Any other format is treated as a warehouse
    connector, which receives the table name and the staging bucket as options.
    """
    report_df = compute_monthly_revenue(
        read_parquet(spark, green_path), read_parquet(spark, yellow_path)
    )
    if table_format in CATALOG_FORMATS:
        report_df.write.saveAsTable(table, table_format, "overwrite")
        return spark.table(table)
    staging_options = {"temporaryGcsBucket": staging_bucket} if staging_bucket else {}
    report_df.write.save(
        format=table_format, mode="overwrite", table=table, **staging_options
    )
    return spark.read.load(format=table_format, table=table)


def hourly_revenue(
    trips: DataFrame, service: Service, start: date = HOURLY_START_DATE
) -> DataFrame:
    """Aggregate revenue and trip count per pickup hour and zone, for pickups on or after ``start``."""
    hour = truncate_to_period(service.pickup, SECONDS_PER_HOUR)
    zone = col("pulocationid").cast("bigint")
    return (
        trips.where(col(service.pickup) >= utc_day_start(start))
        .groupBy(hour.alias("pickup_hour"), zone.alias("zone_id"))
        .agg(
            F.sum("total_amount").cast("double").alias("revenue"),
            count("*").alias("trips"),
        )
    )


def join_hourly_revenue(
    green_hourly_df: DataFrame, yellow_hourly_df: DataFrame
) -> DataFrame:
    """Full outer join green and yellow hourly revenue on hour and zone. Null zones never match."""
    green_df, yellow_df = (
        hourly_df.withColumnsRenamed(
            {
                "revenue": f"{service.name}_amount",
                "trips": f"{service.name}_number_records",
            }
        )
        for service, hourly_df in zip(
            METERED_SERVICES, (green_hourly_df, yellow_hourly_df)
        )
    )
    return green_df.join(yellow_df, ["pickup_hour", "zone_id"], "full")


def with_zone_names(hourly_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Replace ``zone_id`` with the zone's borough, name and type. Rows with no matching zone are dropped."""
    return hourly_df.join(
        broadcast_if_small(zones_df), col("zone_id") == col("locationid")
    ).drop("zone_id", "locationid")


def write_hourly_reports(
    green_df: DataFrame,
    yellow_df: DataFrame,
    output_dir: str,
    start: date = HOURLY_START_DATE,
    files: int | None = HOURLY_FILE_COUNT,
) -> DataFrame:
    """Overwrite the ``green``, ``yellow`` and ``combined`` hourly reports in ``output_dir``; return ``combined``."""
    write_tasks = [
        partial(
            write_report,
            hourly_revenue(trips, service, start),
            f"{output_dir}/{service.name}",
            files,
        )
        for service, trips in zip(METERED_SERVICES, (green_df, yellow_df))
    ]
    return write_report(
        join_hourly_revenue(*run_concurrently(green_df.sparkSession, *write_tasks)),
        f"{output_dir}/combined",
    )


def _read_metered_trips(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, service.table) for service in METERED_SERVICES]


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly revenue per pickup zone and service to a single report file."""
    input_paths = get_table_path(data_dir, GREEN.table), get_table_path(
        data_dir, YELLOW.table
    )
    return write_monthly_report(
        spark, *input_paths, create_scratch_dir(spark, "monthly_revenue")
    )


def monthly_revenue_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly revenue per pickup zone and service as a named table."""
    input_paths = get_table_path(data_dir, GREEN.table), get_table_path(
        data_dir, YELLOW.table
    )
    return save_monthly_table(
        spark, *input_paths, Warehouse.scratch(spark).qualified("monthly_revenue")
    )


def trips_per_service(
    spark: SparkSession,
    data_dir: str,
    sql: str = "SELECT service_type, count(*) AS trips FROM trips GROUP BY 1",
) -> DataFrame:
    """Run ``sql`` against a ``trips`` view of both services, and add a column listing their common columns."""
    trips = combine_services(*_read_metered_trips(spark, data_dir))
    return run_sql(spark, sql, {"trips": trips}).withColumn(
        "common_columns", lit(",".join(trips.columns[:-1]))
    )


def green_hourly_revenue(
    spark: SparkSession, data_dir: str, start: date = HOURLY_START_DATE
) -> DataFrame:
    """Write green revenue and trip counts per hour and pickup zone to Parquet."""
    hourly_df = hourly_revenue(read_table(spark, data_dir, GREEN.table), GREEN, start)
    return write_report(hourly_df, create_scratch_dir(spark, "hourly_revenue"))


def hourly_revenue_both_services(
    spark: SparkSession, data_dir: str, files: int = HOURLY_FILE_COUNT
) -> DataFrame:
    """Write the hourly reports and return green and yellow revenue joined on hour and zone."""
    return write_hourly_reports(
        *_read_metered_trips(spark, data_dir),
        create_scratch_dir(spark, "hourly_revenue"),
        files=files,
    )


def hourly_revenue_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich both services' hourly revenue with borough and zone names, and write it to Parquet."""
    hourly_df = join_hourly_revenue(
        *map(hourly_revenue, _read_metered_trips(spark, data_dir), METERED_SERVICES)
    )
    enriched_df = with_zone_names(hourly_df, read_table(spark, data_dir, "taxi_zones"))
    return write_report(enriched_df, create_scratch_dir(spark, "hourly_revenue"))
