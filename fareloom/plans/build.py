"""Full warehouse builds that run every model in dependency order, from raw tables or landed CSV files."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.stacking import union_all
from fareloom.operators.views import register_view
from fareloom.plans import models
from fareloom.plans.incremental import get_fact_table, merge_newer_trips
from fareloom.plans.models import PRODUCTION_TARGET, Sources, Target
from fareloom.plans.quality import run_declared_tests
from fareloom.plans.raw_loads import merge_into_warehouse
from fareloom.services import GREEN, METERED_SERVICES, YELLOW
from fareloom.session import run_concurrently
from fareloom.sinks.warehouse import Warehouse
from fareloom.sources.landing import Landing, create_scratch_landing
from fareloom.sources.tables import create_dataframe, read_table

log = logging.getLogger(__name__)

MATERIALIZATIONS = {
    "staging_green_trips": "view",
    "staging_yellow_trips": "view",
    "trips_unioned": "table",
    "trips_deduplicated": "table",
    "dim_zones": "table",
    "fact_trips": "incremental",
    "dim_vendors": "table",
    "monthly_zone_revenue": "table",
}


def _count_model_rows(
    model_dfs: Mapping[str, DataFrame], known_counts: Mapping[str, int]
) -> DataFrame:
    """Return each model's materialization and row count, scanning only the models missing from ``known_counts``."""

    def count_rows(name: str) -> DataFrame:
        if name in known_counts:
            return create_dataframe(
                model_dfs[name].sparkSession,
                [(known_counts[name],)],
                "row_count bigint NOT NULL",
            )
        return model_dfs[name].selectExpr("count(*) AS row_count")

    return union_all(
        count_rows(name).selectExpr(
            f"'{name}' AS model", f"'{materialization}' AS materialized", "row_count"
        )
        for name, materialization in MATERIALIZATIONS.items()
    )


def build_models(
    sources: Sources, warehouse: Warehouse, target: Target = PRODUCTION_TARGET
) -> DataFrame:
    """Build each model from its materialized upstream models; return ``model``, ``materialized`` and ``row_count``.

    Results of the declared data tests are written to ``test_results``. Failures are logged but do not fail the build.
    """
    spark = warehouse.spark
    model_dfs = {
        name: register_view(name, models.stage_trips(raw_df, service, target))
        for name, raw_df, service in (
            ("staging_green_trips", sources.green, GREEN),
            ("staging_yellow_trips", sources.yellow, YELLOW),
        )
    }

    def write_tables(**tables: DataFrame) -> None:
        writes = [partial(warehouse.replace, name, df) for name, df in tables.items()]
        model_dfs.update(zip(tables, run_concurrently(spark, *writes)))

    write_tables(
        payment_types=sources.payment_types,
        taxi_zones=sources.zones,
        trips_unioned=models.union_services(
            model_dfs["staging_green_trips"], model_dfs["staging_yellow_trips"]
        ),
    )
    fact_table = get_fact_table(spark, warehouse.path("fact_trips"))
    # The initial load writes every trip. Storing them clustered by month avoids another shuffle for the fact table.
    is_initial_load = not fact_table.exists()
    write_tables(
        trips_deduplicated=models.deduplicate_trips(
            model_dfs["trips_unioned"],
            model_dfs["payment_types"],
            by_month=is_initial_load,
        ),
        dim_zones=models.build_zone_dimension(model_dfs["taxi_zones"]),
    )
    merge_newer_trips(
        fact_table,
        models.build_trip_facts(
            model_dfs["trips_deduplicated"], model_dfs["dim_zones"]
        ),
        grouped=is_initial_load,
    )
    model_dfs["fact_trips"] = warehouse.attach("fact_trips", fact_table)
    write_tables(
        dim_vendors=models.build_vendor_dimension(model_dfs["fact_trips"]),
        monthly_zone_revenue=models.build_revenue_mart(model_dfs["fact_trips"]),
    )
    report_df = run_declared_tests(model_dfs, with_row_count=True)
    test_results = report_df.collect()
    write_tables(
        test_results=create_dataframe(spark, test_results, report_df.schema)
        .drop("row_count")
        .coalesce(1)
    )
    for result in test_results:
        if not result.passed:
            log.warning(
                "%s fails %s on %s %d times",
                result.model,
                result.test_name,
                result.column_name,
                result.failures,
            )
    return _count_model_rows(
        model_dfs,
        {
            result.model: result.row_count
            for result in test_results
            if result.row_count is not None
        },
    )


def build_mart_from_csv(
    landing: Landing,
    payment_types_df: DataFrame,
    zones_df: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Merge all landed CSV files into the raw tables, then rebuild the fact table and return the revenue mart."""

    def load_raw_table(service):
        return merge_into_warehouse(
            landing, warehouse, service, landing.months(service)
        )

    green_df, yellow_df = run_concurrently(
        warehouse.spark, partial(load_raw_table, GREEN), partial(load_raw_table, YELLOW)
    )
    facts_df = warehouse.replace(
        "fact_trips", Sources(green_df, yellow_df, payment_types_df, zones_df).facts()
    )
    return warehouse.replace(
        "monthly_zone_revenue", models.build_revenue_mart(facts_df)
    )


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all eight models, and report each model's materialization and row count."""
    return build_models(Sources.read(spark, data_dir), Warehouse.scratch(spark))


def csv_to_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue mart end to end from the archived CSV files."""
    lookup_dfs = (
        read_table(spark, data_dir, name) for name in ("payment_types", "taxi_zones")
    )
    return build_mart_from_csv(
        create_scratch_landing(spark, data_dir, *METERED_SERVICES),
        *lookup_dfs,
        Warehouse.scratch(spark),
    )
