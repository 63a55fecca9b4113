"""CSV to Parquet: a permissive data lake load that keeps every line, and a strict, resumable conversion."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, pmod

from fareloom import folders
from fareloom.operators.stacking import union_all
from fareloom.plans.ingest import quarantine
from fareloom.plans.revenue import compute_monthly_revenue
from fareloom.services import FOR_HIRE, GREEN, METERED_SERVICES, YELLOW, Service
from fareloom.session import run_concurrently
from fareloom.sinks.files import replace_partitions, write_report
from fareloom.sources.csv_lines import (
    parse_valid_lines,
    parse_lines_permissive,
    find_rejected_lines,
)
from fareloom.sources.landing import Landing, create_scratch_landing
from fareloom.sources.tables import create_dataframe, read_output

log = logging.getLogger(__name__)

FILES_PER_MONTH = {"yellow": 4, "green": 4, "fhv": 24}
COMPLETION_MARKER = "_FINISHED"


def _build_lake_schema(service: Service) -> str:
    return ", ".join(
        [
            "file_month string",
            *(f"{name} {dtype}" for name, dtype in service.layout.items()),
        ]
    )


def build_lake(
    landing: Landing, service: Service, lake: str, files_per_month: int | None = None
) -> None:
    """Write every data line of a service as a typed row under ``service/year=/month=``, overwriting those partitions.

    Each month is repartitioned into ``files_per_month`` files, one task per file. Increase it for large months.
    """
    num_files = files_per_month or FILES_PER_MONTH[service.name]
    months = landing.months(service)
    if not months:
        return
    # Hashing the path and offset too spreads duplicate lines across buckets and stays deterministic on task retries.
    bucket = pmod(F.hash("file_path", "file_offset", "line_text"), num_files)
    partition_id = (
        array_position(lit(months), col("file_month")).cast("int") * num_files + bucket
    )
    lines_df = landing.delivery_lines(service, months).repartitionById(
        len(months) * num_files, partition_id
    )
    parsed_df = parse_lines_permissive(
        lines_df.select("file_month", "line_text"), service.layout
    )
    output_df = parsed_df.selectExpr(
        "*", "left(file_month, 4) AS year", "right(file_month, 2) AS month"
    )
    replace_partitions(output_df, f"{lake}/{service.name}", ["year", "month"])


def read_lake(spark: SparkSession, service: Service, lake: str) -> DataFrame:
    """Read all monthly partitions of a service using a single glob path."""
    pattern = f"{lake}/{service.name}/year=*/month=*"
    schema = _build_lake_schema(service)
    if not folders.glob_names(spark, pattern):
        return create_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(pattern)


def build_report_from_raw_folders(
    spark: SparkSession,
    raw_dir: str,
    lake: str,
    report_path: str,
    files_per_month: int | None = None,
) -> DataFrame:
    """Build the green and yellow lakes from ``raw_dir/SERVICE/YYYY/MM`` and write their monthly revenue report.

    The report overwrites ``report_path``. Trips are grouped by pickup month, not by the month of their source
    directory. A missing ``raw_dir`` raises an error and leaves both outputs unchanged.
    """
    landing = Landing.in_month_folders(spark, raw_dir)
    run_concurrently(
        spark,
        *(
            partial(build_lake, landing, service, lake, files_per_month)
            for service in METERED_SERVICES
        ),
    )
    return write_report(
        compute_monthly_revenue(
            *(read_lake(spark, service, lake) for service in METERED_SERVICES)
        ),
        report_path,
        files=1,
    )


def convert_deliveries(
    landing: Landing,
    service: Service,
    output_dir: str,
    months: Sequence[str] | None = None,
) -> dict[str, str]:
    """Convert each delivery's valid lines to one Parquet partition and return the status of each month.

    All months are processed by default. A delivery is ``skipped`` if a previous run wrote its completion marker,
    which happens only after both its valid and quarantined rows are written; a partition without a marker is
    rewritten. A delivery with no data lines is ``empty``: an error is logged and nothing is written. All others
    are ``converted`` in a single pass.
    """
    spark = landing.spark
    target_dir = f"{output_dir}/{service.name}"
    quarantine_dir = f"{output_dir}/quarantine"
    months = landing.months(service) if months is None else months
    pending_months = [
        month
        for month in months
        if not folders.exists(
            spark, f"{target_dir}/file_month={month}/{COMPLETION_MARKER}"
        )
    ]
    statuses = dict.fromkeys(months, "skipped")
    if not pending_months:
        return statuses

    lines_df = landing.delivery_lines(service, pending_months)
    valid_df = parse_valid_lines(lines_df, service.layout).selectExpr(
        "file_month", *service.layout
    )
    run_concurrently(
        spark,
        lambda: replace_partitions(valid_df, target_dir, ["file_month"]),
        lambda: quarantine(
            find_rejected_lines(lines_df, service.layout),
            quarantine_dir,
            service,
            pending_months,
        ),
    )
    for month in pending_months:
        if any(
            folders.exists(spark, f"{base_dir}/file_month={month}")
            for base_dir in (target_dir, f"{quarantine_dir}/{service.name}")
        ):
            folders.write_note(
                spark, f"{target_dir}/file_month={month}/{COMPLETION_MARKER}"
            )
            statuses[month] = "converted"
        else:
            log.error("the %s delivery of %s has no data lines", service.name, month)
            statuses[month] = "empty"
    return statuses


def build_conversion_report(
    spark: SparkSession, service: Service, output_dir: str, statuses: dict[str, str]
) -> DataFrame:
    """Return each delivery's status with the row count and total amount of its output partition."""
    partition_stats_df = (
        read_output(spark, f"{output_dir}/{service.name}", _build_lake_schema(service))
        .groupBy("file_month")
        .agg(count("*").alias("stored"), F.sum("total_amount").alias("total_amount"))
    )
    return (
        create_dataframe(spark, statuses.items(), "file_month string, status string")
        .join(partition_stats_df, "file_month", "left")
        .selectExpr(
            f"'{service.name}' AS service",
            "file_month",
            "status",
            "coalesce(stored, 0) AS rows_stored",
            "total_amount",
        )
    )


def _build_scratch_lake(
    spark: SparkSession, data_dir: str, service: Service, files_per_month: int | None
) -> DataFrame:
    lake = folders.create_scratch_dir(spark, "lake")
    build_lake(
        create_scratch_landing(spark, data_dir, service), service, lake, files_per_month
    )
    return read_lake(spark, service, lake)


def lake_yellow_by_month(
    spark: SparkSession, data_dir: str, files_per_month: int | None = None
) -> DataFrame:
    """Load the yellow CSV files into a typed lake, including malformed lines."""
    return _build_scratch_lake(spark, data_dir, YELLOW, files_per_month)


def lake_green_by_month(
    spark: SparkSession, data_dir: str, files_per_month: int | None = None
) -> DataFrame:
    """Load the green CSV files into a typed lake, including malformed lines."""
    return _build_scratch_lake(spark, data_dir, GREEN, files_per_month)


def lake_fhv_by_month(
    spark: SparkSession, data_dir: str, files_per_month: int | None = None
) -> DataFrame:
    """Load the for-hire CSV files into a typed lake, including malformed lines."""
    return _build_scratch_lake(spark, data_dir, FOR_HIRE, files_per_month)


def convert_deliveries_resumable(
    spark: SparkSession, data_dir: str, stop_before: str = "2020-01"
) -> DataFrame:
    """Convert the gzip deliveries before ``stop_before``, resume over all months and return the second run's report."""
    landing = create_scratch_landing(
        spark, data_dir, *METERED_SERVICES, compression="gzip"
    )
    output_dir = folders.create_scratch_dir(spark, "converted")

    def convert_in_two_runs(service: Service) -> DataFrame:
        months = landing.months(service)
        convert_deliveries(
            landing,
            service,
            output_dir,
            [month for month in months if month < stop_before],
        )
        return build_conversion_report(
            spark,
            service,
            output_dir,
            convert_deliveries(landing, service, output_dir, months),
        )

    return union_all(
        run_concurrently(
            spark,
            *(partial(convert_in_two_runs, service) for service in METERED_SERVICES),
        )
    )
