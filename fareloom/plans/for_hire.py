"""Analytical queries on for-hire trips. Rows are not deduplicated, and strings are compared exactly."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, count, desc, lit

from fareloom.functions.labels import base_code
from fareloom.functions.sketches import approx_distinct
from fareloom.functions.times import (
    SECONDS_PER_MINUTE,
    seconds_between,
    utc_date,
    utc_month,
    in_date_range,
)
from fareloom.operators.sizes import broadcast_if_small
from fareloom.services import FOR_HIRE
from fareloom.sources.tables import read_table


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FOR_HIRE.table)


def _top_by_trip_count(counts_df: DataFrame, label_col: str, top: int) -> DataFrame:
    return counts_df.orderBy(desc("trips"), asc_nulls_last(label_col)).limit(top)


def fhv_trips_on_day(
    spark: SparkSession, data_dir: str, day: date = date(2021, 2, 15)
) -> DataFrame:
    """Count the trips that started on the given UTC date."""
    date_filter = in_date_range("pickup_datetime", day, day + timedelta(days=1))
    return (
        _read_trips(spark, data_dir).where(date_filter).selectExpr("count(*) AS trips")
    )


def fhv_operator_trips(
    spark: SparkSession, data_dir: str, operator: str = "HV0003"
) -> DataFrame:
    """Return the pickup and drop-off times and zones of all trips by the given operator."""
    trips_df = _read_trips(spark, data_dir).where(col("hvfhs_license_num") == operator)
    return trips_df.select(
        "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid"
    )


def fhv_base_codes(
    spark: SparkSession, data_dir: str, rule: Callable[[Column], Column] = base_code
) -> DataFrame:
    """Return each trip's dates and zones, with a short code that ``rule`` derives from its dispatching base."""
    return _read_trips(spark, data_dir).select(
        rule(col("dispatching_base_num")).alias("base_id"),
        utc_date("pickup_datetime").alias("pickup_date"),
        utc_date("dropoff_datetime").alias("dropoff_date"),
        "pulocationid",
        "dolocationid",
    )


def fhv_longest_trip_days(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top pickup dates by maximum trip duration, breaking ties by earliest date."""
    return (
        _read_trips(spark, data_dir)
        .where("pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL")
        .groupBy(utc_date("pickup_datetime").alias("pickup_date"))
        .agg(
            F.max(seconds_between("pickup_datetime", "dropoff_datetime")).alias(
                "duration_seconds"
            )
        )
        .withColumn("duration_minutes", col("duration_seconds") / SECONDS_PER_MINUTE)
        .orderBy(desc("duration_seconds"), "pickup_date")
        .limit(top)
    )


def fhv_top_bases(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the dispatching bases with the most trips."""
    counts_df = (
        _read_trips(spark, data_dir)
        .groupBy("dispatching_base_num")
        .agg(count("*").alias("trips"))
    )
    return _top_by_trip_count(counts_df, "dispatching_base_num", top)


def fhv_top_zone_pairs(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the most common routes, labelled ``pickup zone / drop-off zone``, or null if either name is unknown.

    Trips are pre-aggregated by location ID pair, so only the counts are joined to the zone lookup table.
    """
    zones_df = read_table(spark, data_dir, "taxi_zones")
    routes_df = (
        _read_trips(spark, data_dir).groupBy("pulocationid", "dolocationid").count()
    )
    for prefix in ("pu", "do"):
        zone_names_df = zones_df.selectExpr(
            f"locationid AS {prefix}locationid", f"zone_name AS {prefix}_name"
        )
        routes_df = routes_df.join(
            broadcast_if_small(zone_names_df), f"{prefix}locationid", "left"
        )
    route_label = concat("pu_name", lit(" / "), "do_name").alias("pu_do_pair")
    return _top_by_trip_count(
        routes_df.groupBy(route_label).agg(F.sum("count").alias("trips")),
        "pu_do_pair",
        top,
    )


def fhv_active_bases_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact trip count and approximate distinct count of dispatching bases per pickup month."""
    trips_by_month = _read_trips(spark, data_dir).groupBy(
        utc_month("pickup_datetime").alias("pickup_month")
    )
    return trips_by_month.agg(
        count("*").alias("trips"),
        approx_distinct("dispatching_base_num").alias("approx_bases"),
    )
