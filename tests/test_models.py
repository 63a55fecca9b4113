"""Tests for the warehouse models and their incremental loads, using small sets of synthetic trips."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fareloom.operators.expectations import ContractError
from fareloom.plans.build import build_models
from fareloom.plans.catalogue import report_prices
from fareloom.plans.for_hire import fhv_active_bases_approx
from fareloom.plans.incremental import (
    get_fact_table,
    merge_newer_trips,
    find_missing_or_stale_trips,
    upsert_deliveries,
)
from fareloom.plans.models import Sources, Target, stage_trips
from fareloom.plans.revenue import green_hourly_revenue
from fareloom.services import GREEN, YELLOW
from fareloom.sinks.warehouse import Warehouse
from fareloom.sources.tables import create_dataframe, read_table
from tests.comparing import assert_same_rows, collect_sorted_rows, run_duckdb_query
from tests.samples import at, create_trips_df

FEBRUARY = {"file_month": "2021-02"}
# One January trip, then February's batch: a correction to that trip, a late-arriving trip and a new trip.
TRIP_OVERRIDES = (
    {},
    {**FEBRUARY, "total_amount": 20.0},
    {**FEBRUARY, "pickup": at(-1)},
    {**FEBRUARY, "pickup": at(9e6)},
)


def make_sources(spark, *yellow_overrides: dict) -> Sources:
    zone_schema = (
        "locationid int, borough string, zone_name string, service_zone string"
    )
    return Sources(
        create_trips_df(spark, GREEN),
        create_trips_df(spark, YELLOW, *yellow_overrides),
        create_dataframe(
            spark, [(1, "Card")], "payment_type bigint, description string"
        ),
        create_dataframe(spark, [(7, "North", "Docks", "Port")], zone_schema),
    )


def filter_to_january(sources: Sources) -> Sources:
    return sources.where(col("file_month") == "2021-01")


def test_deduplication_prefers_earliest_dropoff_then_positive_amount_in_any_input_order(
    spark,
):
    duplicates = [
        {"dropoff": None},
        {"dropoff": at(999)},
        {"total_amount": -9.25},
        {"total_amount": None},
        {},
        {},
    ]
    for overrides in (duplicates, duplicates[::-1]):
        assert collect_sorted_rows(
            make_sources(spark, *overrides).facts(),
            "trip_duration_minutes",
            "total_amount",
        ) == [(9, 9.25)]


def test_facts_retain_trips_with_unknown_codes(spark):
    facts_df = make_sources(
        spark, {}, {"pulocationid": None, "payment_type": None}, {"vendorid": None}
    ).facts()
    assert collect_sorted_rows(
        facts_df,
        "pickup_zone",
        "dropoff_zone",
        "payment_type",
        "payment_type_description",
    ) == [
        (None, None, 0, "Unknown"),
        ("Docks", None, 1, "Card"),
    ]


@pytest.mark.parametrize(("target", "trips"), [("dev", 1), ("prod", 3)])
def test_only_dev_target_filters_to_half_open_date_range(spark, target, trips):
    raw_df = create_trips_df(
        spark,
        GREEN,
        *(
            {"pickup": pickup}
            for pickup in (datetime(2020, 1, 1), datetime(2020, 1, 2), None)
        ),
    )
    assert (
        stage_trips(
            raw_df, GREEN, Target(target, date(2020, 1, 1), date(2020, 1, 2))
        ).count()
        == trips
    )


def test_high_water_mark_misses_late_trips_and_corrections(spark, tmp_path):
    sources = make_sources(spark, *TRIP_OVERRIDES)
    table = get_fact_table(spark, str(tmp_path))
    for run_sources in (filter_to_january(sources), sources, sources):
        merge_newer_trips(table, run_sources.facts())
    assert collect_sorted_rows(table.read(), "pickup_datetime") == [
        (at(0),),
        (at(9e6),),
    ]
    discrepancies_df = find_missing_or_stale_trips(sources.facts(), table.read())
    assert collect_sorted_rows(discrepancies_df, "problem", "stored_total_amount") == [
        ("missing", None),
        ("stale", 9.25),
    ]


def test_high_water_mark_load_does_not_rewrite_existing_files(spark, tmp_path):
    table = get_fact_table(spark, str(tmp_path))
    files_per_run = []
    for seconds in (0, 60):
        merge_newer_trips(table, make_sources(spark, {"pickup": at(seconds)}).facts())
        files_per_run.append(set(table.read().inputFiles()))
    assert files_per_run[0] < files_per_run[1] and table.unused_files() == []


def test_mean_prices_are_exact_and_rounded_once_at_any_magnitude(spark, tmp_path):
    prices_by_mean = {
        19.99: ["19.994999999999997"],
        1.01: ["1e16", "3.03", "-1e16"],
        0.0: ["0.01", "-1e-300"],
        -0.01: ["-5e-3"],
        1e38: ["9" * 38] * 3,
        0.5: ["1" + "0" * 36 + "1", "-1e37"],
    }
    products_json = ", ".join(
        f'{{"brand": "{mean}", "price": {price}}}'
        for mean in prices_by_mean
        for price in prices_by_mean[mean]
    )
    pages_df = create_dataframe(
        spark, [(f'{{"products": [{products_json}]}}',)], "page_json string"
    )
    assert dict(report_prices(pages_df, str(tmp_path)).collect()) == {
        str(mean): mean for mean in prices_by_mean
    }


def test_facts_violating_schema_contract_are_not_written(spark, tmp_path):
    table = get_fact_table(spark, str(tmp_path))
    with pytest.raises(ContractError, match="total_amount is double"):
        merge_newer_trips(
            table, make_sources(spark, {}).facts().withColumn("total_amount", lit(1.0))
        )
    assert not table.exists()


def test_incremental_upserts_match_single_bulk_upsert(spark, tmp_path):
    sources = make_sources(spark, *TRIP_OVERRIDES)
    incremental_table, bulk_table = (
        get_fact_table(spark, str(tmp_path / name)) for name in ("stepwise", "at_once")
    )
    for month in ("2021-01", "2021-02", "2021-02"):
        upsert_deliveries(incremental_table, sources, [month])
    upsert_deliveries(bulk_table, sources, ["2021-01", "2021-02"])
    assert_same_rows(incremental_table.read(), bulk_table.read())
    assert collect_sorted_rows(incremental_table.read(), "total_amount") == [
        (9.25,),
        (9.25,),
        (20,),
    ]


def test_subsequent_builds_load_facts_incrementally_and_persist_test_results(spark):
    sources = make_sources(spark, *TRIP_OVERRIDES)
    warehouse = Warehouse.scratch(spark)
    build_models(filter_to_january(sources), warehouse)
    second_build_summary = collect_sorted_rows(build_models(sources, warehouse))
    assert ("fact_trips", "incremental", 2) in second_build_summary
    assert collect_sorted_rows(build_models(sources, warehouse)) == second_build_summary
    failed_tests_df = warehouse.table("test_results").where("NOT passed")
    assert collect_sorted_rows(failed_tests_df, "model", "column_name", "failures") == [
        ("fact_trips", "dropoff_location_id", 2)
    ]


@pytest.mark.parametrize(
    "trips",
    [(), ({}, {}, {"vendorid": None}, {"pickup": None}, {"pulocationid": None})],
)
def test_build_reports_row_counts_for_dirty_or_empty_input_without_rescanning_tested_models(
    spark, trips, caplog
):
    warehouse = Warehouse.scratch(spark)
    row_counts_df = build_models(make_sources(spark, *trips), warehouse)
    assert set(row_counts_df.inputFiles()) == set(
        warehouse.table("trips_unioned").inputFiles()
    )
    for model, materialized, row_count in collect_sorted_rows(row_counts_df):
        assert (
            row_count
            == (spark if materialized == "view" else warehouse).table(model).count()
        )
    results_df = warehouse.table("test_results")
    assert (
        results_df.columns
        == ["model", "test_name", "column_name", "failures", "passed"]
        and results_df.count() == 33
    )
    assert (
        "fact_trips fails not_null on pickup_datetime 1 times" in caplog.text
    ) == bool(trips)


def test_hourly_revenue_matches_rdd_reduce_by_key(spark, data_dir):
    def to_key_value(trip):
        hour = trip[GREEN.pickup].replace(minute=0, second=0, microsecond=0)
        return (hour, trip.pulocationid), np.array([trip.total_amount or 0, 1])

    trips_df = read_table(spark, data_dir, GREEN.table).where(
        f"year({GREEN.pickup}) >= 2020"
    )
    expected_totals = trips_df.rdd.map(to_key_value).reduceByKey(np.add, 1).collect()
    report = green_hourly_revenue(spark, data_dir).collect()
    actual = {
        (hour, zone): [revenue or 0, count] for hour, zone, revenue, count in report
    }
    assert actual == {
        key: pytest.approx(totals.tolist()) for key, totals in expected_totals
    }


def test_approx_active_base_counts_are_within_tolerance(spark, data_dir):
    counts_sql = """SELECT date_trunc('month', pickup_datetime)::DATE, count(*), count(DISTINCT dispatching_base_num)
                FROM fhv_trips GROUP BY 1 ORDER BY 1 NULLS FIRST"""
    exact_counts = map(dict.values, run_duckdb_query(data_dir, counts_sql).to_pylist())
    expected = [
        (month, trip_count, pytest.approx(base_count, rel=0.05, abs=2))
        for month, trip_count, base_count in exact_counts
    ]
    assert collect_sorted_rows(fhv_active_bases_approx(spark, data_dir)) == expected
