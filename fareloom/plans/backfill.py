"""Restartable backfill of typed monthly batches, with an audit ledger that accounts for every row."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros

from fareloom.folders import create_scratch_dir
from fareloom.functions.identity import surrogate_key
from fareloom.functions.times import utc_date
from fareloom.operators.merging import build_date_partition_filter, find_new_rows
from fareloom.operators.stacking import union_all
from fareloom.plans.raw_loads import delivery_file_name
from fareloom.services import METERED_SERVICES, Service
from fareloom.session import run_concurrently
from fareloom.sinks.files import replace_partitions
from fareloom.sources.tables import create_dataframe, read_output, read_table

LEDGER_SCHEMA = (
    "service string, file_month string, rows_read bigint, rows_inserted bigint"
)


def _build_trip_key(service: Service) -> Column:
    timestamps = [unix_micros(name) for name in (service.pickup, service.dropoff)]
    # Adding zero normalizes -0.0 to 0.0; they are numerically equal but have different string representations.
    measures = [col(name) + 0.0 for name in ("fare_amount", "trip_distance")]
    return surrogate_key(
        [
            col("vendorid"),
            *timestamps,
            col("pulocationid"),
            col("dolocationid"),
            *measures,
        ]
    )


def _count_rows_per_month(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy("file_month").count().collect())


def backfill(
    trips: DataFrame,
    service: Service,
    output: str,
    first: str | None = None,
    last: str | None = None,
) -> None:
    """Load the monthly batches from ``first`` to ``last``, inclusive, that are not yet in the ledger.

    Trips already loaded from another batch are skipped. Each batch is written to its own target partition and is
    considered committed only once it is in the ledger, so a rerun after an interruption at any point overwrites
    any partially loaded partitions.
    """
    spark = trips.sparkSession
    target_path = f"{output}/{service.table}"
    ledger_path = f"{output}/{service.name}_ledger"
    month = col("file_month")
    is_loaded = month.isin(
        [
            entry.file_month
            for entry in read_output(spark, ledger_path, LEDGER_SCHEMA).collect()
        ]
    )
    is_pending = (
        ~is_loaded & (month >= (first or "")) & (month <= last if last else lit(True))
    )
    rows_read = _count_rows_per_month(trips.where(is_pending))
    if not rows_read:
        return

    pending_df = trips.where(is_pending).select(
        _build_trip_key(service).alias("unique_row_id"),
        delivery_file_name(service).alias("filename"),
        "*",
    )
    pickup_date = utc_date(service.pickup)
    target_df = read_output(spark, target_path, pending_df.schema).where(
        is_loaded & build_date_partition_filter(pending_df, pickup_date, pickup_date)
    )
    new_df = find_new_rows(
        pending_df, target_df, "unique_row_id", "file_month", sorted(rows_read)
    )
    replace_partitions(new_df, target_path, ["file_month"])

    rows_inserted = _count_rows_per_month(
        read_output(spark, target_path, pending_df.schema).where(is_pending)
    )
    entries = [
        (service.name, file_month, count, rows_inserted.get(file_month, 0))
        for file_month, count in rows_read.items()
    ]
    create_dataframe(spark, entries, LEDGER_SCHEMA).coalesce(1).write.parquet(
        ledger_path, "append"
    )


def build_backfill_report(
    spark: SparkSession, service: Service, output: str
) -> DataFrame:
    """Report the rows read, inserted and skipped per loaded batch, and the cumulative target row count by month."""
    cumulative_window = Window.partitionBy("service").orderBy("file_month")
    return read_output(
        spark, f"{output}/{service.name}_ledger", LEDGER_SCHEMA
    ).withColumns(
        {
            "rows_skipped": expr("rows_read - rows_inserted"),
            "target_rows": F.sum("rows_inserted").over(cumulative_window),
        }
    )


def backfill_with_restart(
    spark: SparkSession, data_dir: str, stop_after: str = "2019-12"
) -> DataFrame:
    """Backfill both services through ``stop_after``, rerun over all months, and return the ledger report."""
    output = create_scratch_dir(spark, "backfill")

    def backfill_in_two_runs(service: Service) -> DataFrame:
        trips = read_table(spark, data_dir, service.table)
        backfill(trips, service, output, last=stop_after)
        backfill(trips, service, output)
        return build_backfill_report(spark, service, output)

    return union_all(
        run_concurrently(
            spark,
            *(partial(backfill_in_two_runs, service) for service in METERED_SERVICES),
        )
    )
