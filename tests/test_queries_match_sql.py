"""Compare every query expressible in SQL with its DuckDB reference result on edge-case data."""

import pytest

from fareloom.ml import inference, inference_sql, tips, tips_sql
from fareloom.operators import sizes
from fareloom.plans import (
    backfill,
    backfill_sql,
    build,
    build_sql,
    catalogue,
    catalogue_sql,
    for_hire,
    for_hire_sql,
    incremental,
    incremental_sql,
    lake,
    lake_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    raw_loads,
    raw_loads_sql,
    revenue,
    revenue_sql,
    table_layouts,
    table_layouts_sql,
)
from fareloom.retrieval import passages, passages_sql, vectors, vectors_sql
from fareloom.session import settings_applied
from fareloom.streaming import (
    dispatch,
    dispatch_sql,
    fares,
    fares_sql,
    feeds,
    feeds_sql,
    lateness,
    lateness_sql,
    publishing,
    publishing_sql,
    rides,
    rides_sql,
    text_rides,
    text_rides_sql,
)
from tests.comparing import assert_same_rows, connect_duckdb, run_duckdb_query

REFERENCE_SQL = {
    models.staging_green_trips: models_sql.STAGED_GREEN_SQL,
    models.staging_yellow_trips: models_sql.STAGED_YELLOW_SQL,
    models.trips_unioned: models_sql.UNIONED_TRIPS_SQL,
    models.trips_dev_sample: models_sql.JANUARY_2019_TRIPS_SQL,
    models.trips_deduplicated: models_sql.DEDUPLICATED_TRIPS_SQL,
    models.fact_trips: models_sql.FACT_TRIPS_SQL,
    models.dim_zones: models_sql.ZONE_DIMENSION_SQL,
    models.dim_vendors: models_sql.VENDOR_DIMENSION_SQL,
    models.monthly_zone_revenue: models_sql.REVENUE_MART_SQL,
    incremental.fact_trips_incremental: incremental_sql.FACTS_AFTER_TWO_RUNS_SQL,
    incremental.fact_trips_new_column: incremental_sql.FACTS_WITH_ADDED_COLUMN_SQL,
    incremental.fact_trips_upsert: incremental_sql.FACTS_OF_LATEST_DELIVERY_SQL,
    incremental.incremental_missed_trips: incremental_sql.MISSED_TRIPS_SQL,
    quality.model_test_report: quality_sql.MODEL_TEST_FAILURES_SQL,
    quality.fact_test_failures: quality_sql.FAILING_FACT_ROWS_SQL,
    quality.duplicate_trip_keys: quality_sql.DUPLICATE_TRIP_KEYS_SQL,
    quality.undocumented_code_values: quality_sql.UNDOCUMENTED_CODES_SQL,
    quality.source_freshness: quality_sql.SOURCE_FRESHNESS_SQL,
    quality.row_id_collisions: quality_sql.ROW_ID_COLLISIONS_SQL,
    build.build_all_models: build_sql.MODEL_SIZES_SQL,
    build.csv_to_revenue_mart: build_sql.REVENUE_MART_FROM_CSV_SQL,
    revenue.monthly_revenue_report: revenue_sql.MONTHLY_REVENUE_SQL,
    revenue.monthly_revenue_to_warehouse: revenue_sql.MONTHLY_REVENUE_SQL,
    revenue.trips_per_service: revenue_sql.TRIPS_PER_SERVICE_SQL,
    revenue.green_hourly_revenue: revenue_sql.GREEN_HOURLY_REVENUE_SQL,
    revenue.hourly_revenue_both_services: revenue_sql.HOURLY_REVENUE_SIDE_BY_SIDE_SQL,
    revenue.hourly_revenue_with_zones: revenue_sql.LABELLED_HOURLY_REVENUE_SQL,
    for_hire.fhv_trips_on_day: for_hire_sql.TRIPS_ON_DAY_SQL,
    for_hire.fhv_operator_trips: for_hire_sql.OPERATOR_TRIPS_SQL,
    for_hire.fhv_base_codes: for_hire_sql.BASE_CODES_SQL,
    for_hire.fhv_longest_trip_days: for_hire_sql.LONGEST_TRIP_DAYS_SQL,
    for_hire.fhv_top_bases: for_hire_sql.TOP_BASES_SQL,
    for_hire.fhv_top_zone_pairs: for_hire_sql.TOP_ZONE_PAIRS_SQL,
    catalogue.product_price_by_brand: catalogue_sql.AVERAGE_PRICE_BY_BRAND_SQL,
    lake.lake_yellow_by_month: lake_sql.YELLOW_LAKE_SQL,
    lake.lake_green_by_month: lake_sql.GREEN_LAKE_SQL,
    lake.lake_fhv_by_month: lake_sql.FOR_HIRE_LAKE_SQL,
    lake.convert_deliveries_resumable: lake_sql.RESUMED_CONVERSION_SQL,
    raw_loads.staged_merge_yellow: raw_loads_sql.STAGED_YELLOW_TARGET_SQL,
    raw_loads.staged_merge_green: raw_loads_sql.STAGED_GREEN_TARGET_SQL,
    raw_loads.warehouse_merge_yellow: raw_loads_sql.RAW_YELLOW_TABLE_SQL,
    raw_loads.warehouse_merge_green: raw_loads_sql.RAW_GREEN_TABLE_SQL,
    backfill.backfill_with_restart: backfill_sql.BACKFILL_LEDGER_SQL,
    table_layouts.external_yellow_table: table_layouts_sql.YELLOW_FILE_ROWS_SQL,
    table_layouts.fhv_external_totals: table_layouts_sql.FOR_HIRE_FILE_TOTALS_SQL,
    table_layouts.partition_row_counts: table_layouts_sql.TRIPS_PER_PICKUP_DATE_SQL,
    table_layouts.partitioned_vendors_in_month: table_layouts_sql.JUNE_2019_VENDORS_SQL,
    table_layouts.clustered_vendor_trip_count: table_layouts_sql.FIRST_VENDOR_TRIPS_SQL,
    table_layouts.fhv_clustered_base_count: table_layouts_sql.THREE_BASES_TRIPS_SQL,
    publishing.publish_pickup_locations: publishing_sql.PICKUP_MESSAGES_SQL,
    publishing.publish_text_rides: publishing_sql.TEXT_RIDE_MESSAGES_SQL,
    rides.topic_peek: rides_sql.FIRST_TEN_RIDES_SQL,
    rides.stream_rides_to_table: rides_sql.RIDE_TABLE_SQL,
    rides.stream_hourly_zone_revenue: rides_sql.HOURLY_ZONE_REVENUE_SQL,
    rides.replay_trips_through_stream: rides_sql.RECONCILED_DAYS_SQL,
    lateness.stream_late_rides: lateness_sql.LATE_RIDES_SQL,
    lateness.stream_ten_second_revenue: lateness_sql.TEN_SECOND_REVENUE_SQL,
    feeds.stream_counter_minute_hits: feeds_sql.HITS_PER_MINUTE_SQL,
    feeds.stream_green_rows_to_table: feeds_sql.GREEN_ROW_TABLE_SQL,
    feeds.stream_ride_details_decode: feeds_sql.RIDE_DETAILS_SQL,
    text_rides.stream_text_rides_decode: text_rides_sql.TEXT_RIDES_SQL,
    text_rides.stream_vendor_sliding_counts: text_rides_sql.SLIDING_VENDOR_COUNTS_SQL,
    text_rides.stream_live_distinct_vendors: text_rides_sql.DISTINCT_VENDORS_SQL,
    fares.stream_validate_fares: fares_sql.FARE_STATUSES_SQL,
    fares.stream_route_by_amount: fares_sql.ROUTED_FARES_SQL,
    fares.stream_vendor_ride_counts: fares_sql.RIDES_PER_VENDOR_SQL,
    fares.stream_vendor_minute_counts: fares_sql.RIDES_PER_VENDOR_MINUTE_SQL,
    dispatch.stream_keyed_rides_decode: dispatch_sql.FINISHED_RIDES_SQL,
    dispatch.stream_zone_count_changelog: dispatch_sql.RUNNING_ZONE_COUNTS_SQL,
    dispatch.stream_zone_window_counts: dispatch_sql.ZONE_WINDOW_COUNTS_SQL,
    dispatch.stream_dropoff_pickup_join: dispatch_sql.DROPOFF_PICKUP_MATCHES_SQL,
    tips.tip_feature_table: tips_sql.TIP_FEATURES_SQL,
    tips.tip_feature_info: tips_sql.FEATURE_STATISTICS_SQL,
    inference.predict_duration_in_batches: inference_sql.PREDICTED_DURATIONS_SQL,
    passages.document_store_rebuild: passages_sql.DOCUMENT_CHUNKS_SQL,
    passages.question_context_retrieval: passages_sql.TOP_PASSAGES_SQL,
    vectors.similar_units_top3: vectors_sql.THREE_NEAREST_VECTORS_SQL,
}

JSON_FIELDS_REFERENCE_SQL = {
    publishing.publish_ride_events: publishing_sql.RIDE_EVENT_FIELDS_SQL,
    publishing.publish_keyed_rides: publishing_sql.KEYED_RIDE_FIELDS_SQL,
    publishing.publish_green_rows: publishing_sql.GREEN_ROW_FIELDS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), run_duckdb_query(data_dir, REFERENCE_SQL[query])
    )


@pytest.mark.parametrize("query", JSON_FIELDS_REFERENCE_SQL)
def test_published_json_fields_match_source_values(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir).drop("msg_value"),
        run_duckdb_query(data_dir, JSON_FIELDS_REFERENCE_SQL[query]),
    )


@pytest.mark.parametrize(
    "query",
    [
        models.monthly_zone_revenue,
        revenue.green_hourly_revenue,
        raw_loads.staged_merge_green,
        text_rides.stream_vendor_sliding_counts,
    ],
)
def test_results_are_independent_of_session_config_and_join_strategy(
    spark, data_dir, query, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", -1)
    conf_overrides = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_applied(spark, conf_overrides):
        assert_same_rows(
            query(spark, data_dir), run_duckdb_query(data_dir, REFERENCE_SQL[query])
        )


def test_preview_returns_ten_rows_from_external_table(spark, data_dir):
    preview = table_layouts.external_table_preview(spark, data_dir).toArrow()
    with connect_duckdb(data_dir) as connection:
        connection.register("shown", preview)
        unmatched_rows = connection.sql(
            f"FROM shown EXCEPT ALL FROM ({table_layouts_sql.YELLOW_FILE_ROWS_SQL})"
        ).fetchall()
    assert preview.num_rows == 10 and not unmatched_rows
