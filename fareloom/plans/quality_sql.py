"""DuckDB SQL equivalents of the data quality tests and audits."""

from fareloom.plans import models_sql

_UNKNOWN_ZONE_PREDICATE = "NOT IN (SELECT locationid FROM taxi_zones)"
_MART_KEY = "pickup_zone,revenue_month,service_type"
_TRIP_TESTS = {
    "unique": "trip_id",
    "not_null": "trip_id vendor_id service_type pickup_datetime total_amount",
    "accepted_values": "service_type",
}
_TESTS_BY_MODEL = {
    "staging_green_trips": {"not_null": "vendor_id pickup_datetime"},
    "staging_yellow_trips": {"not_null": "vendor_id pickup_datetime"},
    "trips_deduplicated": _TRIP_TESTS,
    "fact_trips": {
        **_TRIP_TESTS,
        "relationships": "pickup_location_id dropoff_location_id",
    },
    "dim_zones": {"unique": "location_id", "not_null": "location_id"},
    "dim_vendors": {"unique": "vendor_id", "not_null": "vendor_id"},
    "payment_types": {"unique": "payment_type", "not_null": "payment_type"},
    "monthly_zone_revenue": {
        "unique": _MART_KEY,
        "not_null": "pickup_zone revenue_month service_type revenue_monthly_total_amount total_monthly_trips",
        "accepted_values": "service_type",
    },
}
_FAILURE_QUERY_TEMPLATES = {
    "not_null": "FROM {model} WHERE {column} IS NULL",
    "unique": "SELECT * FROM (SELECT {column} FROM {model}) WHERE COLUMNS(*) NOTNULL GROUP BY ALL HAVING count(*) > 1",
    "accepted_values": "FROM {model} WHERE {column} NOT IN ('Green', 'Yellow')",
    "relationships": "FROM {model} WHERE {column} " + _UNKNOWN_ZONE_PREDICATE,
}

ALL_MODELS_CTE = f"""
WITH staging_green_trips AS ({models_sql.STAGED_GREEN_SQL}),
     staging_yellow_trips AS ({models_sql.STAGED_YELLOW_SQL}),
     trips_unioned AS ({models_sql.UNIONED_TRIPS_SQL}),
     trips_deduplicated AS ({models_sql.DEDUPLICATED_TRIPS_SQL}),
     fact_trips AS ({models_sql.FACT_TRIPS_SQL}),
     dim_zones AS ({models_sql.ZONE_DIMENSION_SQL}),
     dim_vendors AS ({models_sql.VENDOR_DIMENSION_SQL}),
     monthly_zone_revenue AS ({models_sql.REVENUE_MART_SQL})
"""

MODEL_TEST_FAILURES_SQL = ALL_MODELS_CTE + " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{test}' AS test_name, '{column}' AS column_name, count(*) AS failures,
               count(*) = 0 AS passed
        FROM ({_FAILURE_QUERY_TEMPLATES[test].format(model=model, column=column)})"""
    for model, tests in _TESTS_BY_MODEL.items()
    for test, columns in tests.items()
    for column in columns.split()
)

FAILING_FACT_ROWS_SQL = f"""
SELECT vendor_id, pickup_datetime, pickup_location_id, service_type, test_name, column_name, bad_id
FROM ({models_sql.FACT_TRIPS_SQL}), LATERAL (VALUES
    ('not_null', 'pickup_datetime', NULL, pickup_datetime IS NULL),
    ('not_null', 'total_amount', NULL, total_amount IS NULL),
    ('relationships', 'pickup_location_id', pickup_location_id, false),
    ('relationships', 'dropoff_location_id', dropoff_location_id, false)
) AS tests(test_name, column_name, bad_id, is_missing)
WHERE is_missing OR (bad_id IS NOT NULL AND bad_id {_UNKNOWN_ZONE_PREDICATE})
"""

DUPLICATE_TRIP_KEYS_SQL = f"""
SELECT vendor_id, pickup_datetime, pickup_location_id, service_type, count(*) AS row_count,
       count(DISTINCT trips) AS distinct_rows
FROM ({models_sql.UNIONED_TRIPS_SQL}) trips GROUP BY ALL HAVING count(*) > 1
"""

_UNIONED_SOURCES_SQL = """
SELECT 'green' AS service, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, *
FROM green_trips
UNION ALL BY NAME
SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, *
FROM yellow_trips
"""

UNDOCUMENTED_CODES_SQL = f"""
SELECT service || '_trips' AS source_table, column_name, bad_value, count(*) AS row_count
FROM ({_UNIONED_SOURCES_SQL}), LATERAL (VALUES
    ('vendorid', vendorid::VARCHAR, vendorid IN (1, 2)),
    ('ratecodeid', ratecodeid::VARCHAR, ratecodeid BETWEEN 1 AND 6),
    ('payment_type', payment_type::VARCHAR, payment_type BETWEEN 1 AND 6),
    ('store_and_fwd_flag', store_and_fwd_flag, store_and_fwd_flag IN ('Y', 'N')),
    ('trip_type', trip_type::VARCHAR, trip_type IN (1, 2))
) AS codes(column_name, bad_value, documented)
WHERE NOT documented GROUP BY ALL
"""

SOURCE_FRESHNESS_SQL = """
SELECT source_table, checked_at, max_loaded_at, (epoch_us(checked_at) - epoch_us(max_loaded_at)) / 3.6e9 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
           AS status
FROM (
    SELECT *, unnest([make_timestamptz(2021, 8, day_no, 12, 0, 0, 'UTC') FOR day_no IN [1, 2, 3]]) AS checked_at
    FROM (SELECT 'green_trips' AS source_table, max(lpep_pickup_datetime) AS max_loaded_at FROM green_trips
          UNION ALL SELECT 'yellow_trips', max(tpep_pickup_datetime) FROM yellow_trips))
"""

ROW_ID_COLLISIONS_SQL = f"""
SELECT service, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, count(*) AS row_count,
       count(DISTINCT (fare_amount, trip_distance)) AS variants, min(file_month) AS first_month,
       variants - count(DISTINCT (fare_amount, trip_distance)) FILTER (file_month = earliest) AS variants_lost
FROM (
    SELECT *, min(file_month) OVER (
        PARTITION BY service, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid) AS earliest
    FROM ({_UNIONED_SOURCES_SQL}))
GROUP BY 1, 2, 3, 4, 5, 6 HAVING variants > 1
"""
