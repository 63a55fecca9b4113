"""Data quality tests for the models and audits of the raw trips."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fareloom.folders import materialize
from fareloom.operators.expectations import (
    Expectation,
    accepted_values,
    count_failures,
    find_failing_rows,
    check_freshness,
    not_null,
    expect_relationships,
    expect_unique,
)
from fareloom.operators.repeats import find_key_collisions, find_duplicate_keys
from fareloom.operators.stacking import union_all, union_with_source_tag
from fareloom.plans import models
from fareloom.plans.models import SERVICE_TYPES, TRIP_KEY, Sources
from fareloom.services import GREEN, METERED_SERVICES, YELLOW
from fareloom.session import run_concurrently
from fareloom.sources.tables import read_table

# Accepted values for each code column, according to the data dictionary.
DOCUMENTED_CODES = {
    "vendorid": (1, 2),
    "ratecodeid": (1, 2, 3, 4, 5, 6),
    "payment_type": (1, 2, 3, 4, 5, 6),
    "store_and_fwd_flag": ("Y", "N"),
    "trip_type": (1, 2),
}

FRESHNESS_CHECK_TIMES = tuple(
    datetime(2021, 8, day, 12, tzinfo=UTC) for day in (1, 2, 3)
)


def get_declared_tests(zones_df: DataFrame) -> dict[str, list[Expectation]]:
    """Return the data tests for each model, using the zone dimension for referential integrity checks."""
    staging_tests = [not_null("vendor_id"), not_null("pickup_datetime")]
    service_type_test = accepted_values("service_type", SERVICE_TYPES)
    required_columns = (
        "trip_id",
        "vendor_id",
        "service_type",
        "pickup_datetime",
        "total_amount",
    )
    trip_tests = [
        expect_unique("trip_id"),
        *map(not_null, required_columns),
        service_type_test,
    ]
    mart_key = ("pickup_zone", "revenue_month", "service_type")
    return {
        "payment_types": [expect_unique("payment_type"), not_null("payment_type")],
        "staging_green_trips": staging_tests,
        "staging_yellow_trips": staging_tests,
        "trips_deduplicated": trip_tests,
        "dim_zones": [expect_unique("location_id"), not_null("location_id")],
        "fact_trips": [*trip_tests, *_build_zone_expectations(zones_df)],
        "dim_vendors": [expect_unique("vendor_id"), not_null("vendor_id")],
        "monthly_zone_revenue": [
            expect_unique(*mart_key),
            *map(
                not_null,
                (*mart_key, "revenue_monthly_total_amount", "total_monthly_trips"),
            ),
            service_type_test,
        ],
    }


def _build_zone_expectations(zones_df: DataFrame) -> list[Expectation]:
    return [
        expect_relationships(f"{prefix}_location_id", zones_df, "location_id")
        for prefix in ("pickup", "dropoff")
    ]


def run_declared_tests(
    model_dfs: Mapping[str, DataFrame], with_row_count: bool = False
) -> DataFrame:
    """Run the declared tests and return one row per test: model, test_name, column_name, failures and passed.

    ``with_row_count`` adds each model's row_count as in `count_failures`, without an extra scan.
    """
    return union_all(
        count_failures(model_dfs[model], tests, with_row_count).select(
            lit(model).alias("model"), "*"
        )
        for model, tests in get_declared_tests(model_dfs["dim_zones"]).items()
    )


def model_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of every declared data test. Trips are deduplicated once and reused across tests."""
    sources = Sources.read(spark, data_dir)
    trips_df = materialize(
        models.deduplicate_trips(sources.unioned(), sources.payment_types),
        "trips_deduplicated",
    )
    zones_df = models.build_zone_dimension(sources.zones)
    facts_df = models.build_trip_facts(trips_df, zones_df)

    def materialize_tested_columns(model: str, df: DataFrame) -> DataFrame:
        tested_columns = {
            column
            for test in get_declared_tests(zones_df)[model]
            for column in test.columns
        }
        return materialize(df.select(*sorted(tested_columns)), model)

    vendors_df, mart_df = run_concurrently(
        spark,
        lambda: materialize_tested_columns(
            "dim_vendors", models.build_vendor_dimension(facts_df)
        ),
        lambda: materialize_tested_columns(
            "monthly_zone_revenue", models.build_revenue_mart(facts_df)
        ),
    )
    return run_declared_tests(
        {
            "payment_types": sources.payment_types,
            "staging_green_trips": models.stage_trips(sources.green, GREEN),
            "staging_yellow_trips": models.stage_trips(sources.yellow, YELLOW),
            "trips_deduplicated": trips_df,
            "dim_zones": zones_df,
            "fact_trips": facts_df,
            "dim_vendors": vendors_df,
            "monthly_zone_revenue": mart_df,
        }
    )


def fact_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a null pickup time, a null total or an unknown zone, one row per failed test."""
    sources = Sources.read(spark, data_dir)
    tests = [
        not_null("pickup_datetime"),
        not_null("total_amount"),
        *_build_zone_expectations(models.build_zone_dimension(sources.zones)),
    ]
    failures_df = find_failing_rows(sources.facts(), tests, TRIP_KEY)
    return failures_df.selectExpr(
        *TRIP_KEY, "test_name", "column_name", "bigint(bad_value) AS bad_id"
    )


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip keys that occur more than once, with their total and distinct row counts."""
    green_df, yellow_df = (
        models.standardize_trips(read_table(spark, data_dir, service.table), service)
        for service in METERED_SERVICES
    )
    return find_duplicate_keys(models.union_services(green_df, yellow_df), TRIP_KEY)


def undocumented_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code values in the raw trips that are not in the data dictionary, with their row counts."""
    failures_by_table = {
        service.table: find_failing_rows(
            read_table(spark, data_dir, service.table),
            [
                accepted_values(name, codes)
                for name, codes in DOCUMENTED_CODES.items()
                if name in service.layout
            ],
        )
        for service in METERED_SERVICES
    }
    grouped_failures = union_with_source_tag(failures_by_table, "source_table").groupBy(
        "source_table", "column_name", "bad_value"
    )
    return grouped_failures.agg(count("*").alias("row_count"))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: Sequence[datetime] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Check each raw source's freshness by its latest pickup time: warn after 24 hours, error after 48."""
    return union_all(
        check_freshness(
            read_table(spark, data_dir, service.table), service.pickup, checked_at
        ).select(lit(service.table).alias("source_table"), "*")
        for service in METERED_SERVICES
    )


def row_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that share the five-column row id of the raw warehouse tables but differ in fare or distance."""
    trips_by_service = {
        service.name: read_table(spark, data_dir, service.table).withColumnsRenamed(
            service.standard_time_names
        )
        for service in METERED_SERVICES
    }
    id_columns = [
        "service",
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
    ]
    return find_key_collisions(
        union_with_source_tag(trips_by_service, "service"),
        id_columns,
        ["fare_amount", "trip_distance"],
    )
