"""Idempotent, insert-only merges of monthly CSV files into the raw trip tables.

Both loads merge any number of months in a single pass, with the same result as merging them one at a time in
ascending order. An incremental run passes one month and a backfill passes many. The files are read once into a
staging table, which feeds both the target table and the quarantine.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, unhex
from pyspark.sql.types import StructField, StructType

from fareloom.functions.identity import format_plain_decimal, row_hash
from fareloom.functions.numbers import DECIMAL_TYPE
from fareloom.functions.times import format_utc_timestamp
from fareloom.operators.merging import build_date_partition_filter, find_new_rows
from fareloom.operators.views import register_view
from fareloom.plans.ingest import quarantine
from fareloom.services import GREEN, YELLOW, Service
from fareloom.session import run_concurrently
from fareloom.sinks.warehouse import ByDate, Warehouse
from fareloom.sources.csv_lines import parse_and_validate_lines, find_rejected_lines
from fareloom.sources.landing import Landing, create_scratch_landing

# IDs are validated as integers, but the raw tables store the original strings.
STRING_ID_COLUMNS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")

# Source metadata staged alongside the parsed values. line_text is null unless the line was rejected.
LINE_COLUMNS = ("file_path", "file_month", "line_text")

COLUMN_DESCRIPTIONS = {
    "unique_row_id": "MD5 of the vendor, both times and both zones.",
    "filename": "The delivery that brought the row.",
    "vendorid": "Code of the meter maker.",
    "pickup_datetime": "When the meter was switched on.",
    "dropoff_datetime": "When the meter was switched off.",
    "passenger_count": "Riders, as keyed in at the wheel.",
    "trip_distance": "Metered miles.",
    "ratecodeid": "Code of the tariff.",
    "store_and_fwd_flag": "Y if the record was held in the cab before it was sent.",
    "pulocationid": "Zone of the pickup.",
    "dolocationid": "Zone of the drop-off.",
    "payment_type": "Code of the way the rider paid.",
    "trip_type": "1 if hailed, 2 if dispatched.",
    "fare_amount": "Metered fare.",
    "extra": "Night and rush-hour charges.",
    "mta_tax": "Transit tax.",
    "tip_amount": "Tip paid by card; cash tips are not recorded.",
    "tolls_amount": "Tolls paid on the way.",
    "ehail_fee": "Fee for booking by app.",
    "improvement_surcharge": "Flat surcharge on every trip.",
    "congestion_surcharge": "Surcharge for the congestion area.",
    "total_amount": "Amount charged to the rider.",
}


def delivery_file_name(service: Service) -> Column:
    """Derive the source file name recorded in the raw tables from the ``file_month`` column."""
    return replace(lit(service.file_name("?")), lit("?"), "file_month")


def _build_date_partitioning(service: Service) -> ByDate:
    """Partition by first non-null timestamp. Rows with the same ID share it, even if they differ in which is null."""
    return ByDate(f"coalesce({service.pickup}, {service.dropoff})")


def _find_rows_to_insert(
    staged_df: DataFrame, target_df: DataFrame, service: Service, months: Sequence[str]
) -> DataFrame:
    """Return valid staged rows with new IDs, scanning only the target partitions that could contain those IDs."""
    valid_df = staged_df.where("line_text IS NULL").drop(*LINE_COLUMNS)
    partitioning = _build_date_partitioning(service)
    pruned_target_df = target_df.where(
        build_date_partition_filter(
            valid_df, partitioning.date(), col(partitioning.column)
        )
    )
    return find_new_rows(
        valid_df,
        pruned_target_df,
        "unique_row_id",
        "filename",
        sorted(map(service.file_name, months)),
    )


def _with_identity_columns(
    df: DataFrame, service: Service, row_id: Column
) -> DataFrame:
    identity_columns = {
        "unique_row_id": row_id,
        "filename": delivery_file_name(service),
    }
    return df.withColumns(identity_columns).selectExpr(
        *identity_columns, *service.layout, *LINE_COLUMNS
    )


def _get_row_id_inputs(service: Service, timezone_suffix: str = "") -> list[Column]:
    timestamps = [
        format_utc_timestamp(service.pickup),
        format_utc_timestamp(service.dropoff),
    ]
    if timezone_suffix:
        timestamps = [
            concat(timestamp, lit(timezone_suffix)) for timestamp in timestamps
        ]
    return [col("vendorid"), *timestamps, col("pulocationid"), col("dolocationid")]


def _with_column_comments(
    schema: StructType, standard_names: Mapping[str, str]
) -> StructType:
    def build_metadata(name: str) -> dict[str, str]:
        return {"comment": COLUMN_DESCRIPTIONS[standard_names.get(name, name)]}

    return StructType(
        [
            StructField(field.name, field.dataType, metadata=build_metadata(field.name))
            for field in schema
        ]
    )


def merge_through_staging(
    landing: Landing, warehouse: Warehouse, service: Service, months: Sequence[str]
) -> DataFrame:
    """Reload the staging table from monthly files, insert rows with new IDs into the target, and return the target.

    The row ID hashes the vendor, both timestamps, both zones, the fare and the distance. The target is partitioned
    by date, so a load scans only the partitions for the incoming dates.
    """
    target_table = f"{service.name}_tripdata"
    staging_table = f"{service.name}_tripdata_staging"
    lines_df = landing.delivery_lines(service, months)
    row_id = row_hash(
        [
            *_get_row_id_inputs(service),
            format_plain_decimal("fare_amount"),
            format_plain_decimal("trip_distance"),
        ]
    )
    source_df = _with_identity_columns(
        parse_and_validate_lines(
            lines_df, service.layout, as_written=STRING_ID_COLUMNS
        ),
        service,
        row_id,
    )
    partitioning = _build_date_partitioning(service)
    warehouse.ensure(
        target_table,
        source_df.drop(*LINE_COLUMNS).schema,
        f"{partitioning.column} date",
    )
    warehouse.ensure(staging_table, source_df.schema)
    staged_df = warehouse.refill(staging_table, source_df)
    target_df = warehouse.table(target_table)
    rejected_df = find_rejected_lines(staged_df.select(*LINE_COLUMNS), service.layout)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            target_table,
            _find_rows_to_insert(staged_df, target_df, service, months),
            partitioning,
        ),
        lambda: quarantine(rejected_df, warehouse.path("quarantine"), service, months),
    )
    return warehouse.table(target_table).drop(partitioning.column)


def merge_into_warehouse(
    landing: Landing, warehouse: Warehouse, service: Service, months: Sequence[str]
) -> DataFrame:
    """Insert rows with new IDs from monthly files into a table partitioned by pickup date, and return that table.

    Amounts are stored as exact decimals and extra CSV fields are ignored. The row ID hashes only the vendor, both
    timestamps and both zones, so a later file cannot correct a fare.
    """
    target_table = f"{service.name}_trips_raw"
    partitioning = ByDate(service.pickup)
    column_types = {
        name: DECIMAL_TYPE if dtype == "double" else dtype
        for name, dtype in service.layout.items()
    }
    lines_df = landing.delivery_lines(service, months)
    parsed_df = parse_and_validate_lines(
        lines_df,
        column_types,
        ignore_surplus=True,
        as_written=(*STRING_ID_COLUMNS, "trip_type"),
    )
    external_df = register_view(f"{service.name}_delivery_files", parsed_df)
    source_df = _with_identity_columns(
        external_df, service, unhex(row_hash(_get_row_id_inputs(service, "+00")))
    )
    target_schema = _with_column_comments(
        source_df.drop(*LINE_COLUMNS).schema, service.standard_time_names
    )
    warehouse.ensure(target_table, target_schema, f"{partitioning.column} date")
    warehouse.ensure(staging_table := f"{service.name}_delivery", source_df.schema)
    staged_df = warehouse.refill(staging_table, source_df)
    target_df = warehouse.table(target_table)
    rejected_df = find_rejected_lines(
        staged_df.select(*LINE_COLUMNS), column_types, ignore_surplus=True
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            target_table,
            _find_rows_to_insert(staged_df, target_df, service, months),
            partitioning,
        ),
        lambda: quarantine(rejected_df, warehouse.path("quarantine"), service, months),
    )
    return warehouse.table(target_table).drop(partitioning.column)


def _backfill_then_merge_latest(
    spark: SparkSession, data_dir: str, service: Service, merge_fn: Callable
) -> DataFrame:
    """Backfill all earlier months in one run, then merge the latest month incrementally."""
    landing = create_scratch_landing(spark, data_dir, service)
    warehouse = Warehouse.scratch(spark)
    months = landing.months(service)
    merge_fn(landing, warehouse, service, months[:-1])
    return merge_fn(landing, warehouse, service, months[-1:])


def staged_merge_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all yellow trip files through the staging table and return the target table."""
    return _backfill_then_merge_latest(spark, data_dir, YELLOW, merge_through_staging)


def staged_merge_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all green trip files through the staging table and return the target table."""
    return _backfill_then_merge_latest(spark, data_dir, GREEN, merge_through_staging)


def warehouse_merge_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all yellow trip files into the date-partitioned raw table and return it."""
    return _backfill_then_merge_latest(spark, data_dir, YELLOW, merge_into_warehouse)


def warehouse_merge_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all green trip files into the date-partitioned raw table and return it."""
    return _backfill_then_merge_latest(spark, data_dir, GREEN, merge_into_warehouse)
