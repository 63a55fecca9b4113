"""DuckDB reference SQL for the for-hire trip queries."""

TRIPS_ON_DAY_SQL = (
    "SELECT count(*) AS trips FROM fhv_trips WHERE pickup_datetime::DATE = '2021-02-15'"
)

OPERATOR_TRIPS_SQL = """
SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid FROM fhv_trips WHERE hvfhs_license_num = 'HV0003'
"""

BASE_CODES_SQL = """
SELECT CASE WHEN n % 7 = 0 THEN 's' WHEN n % 3 = 0 THEN 'a' ELSE 'e' END || printf('/%03x', n) AS base_id,
       pickup_datetime::DATE AS pickup_date, dropoff_datetime::DATE AS dropoff_date, pulocationid, dolocationid
FROM (
    SELECT *, trim(dispatching_base_num[2:], ' ') AS digits,
           CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN digits::BIGINT END AS n
    FROM fhv_trips)
"""

LONGEST_TRIP_DAYS_SQL = """
SELECT pickup_datetime::DATE AS pickup_date,
       max(floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime)))::BIGINT AS duration_seconds,
       duration_seconds / 60 AS duration_minutes
FROM fhv_trips GROUP BY 1 HAVING duration_seconds IS NOT NULL ORDER BY 2 DESC, 1 LIMIT 10
"""

TOP_BASES_SQL = """
SELECT dispatching_base_num, count(*) AS trips FROM fhv_trips GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5
"""

TOP_ZONE_PAIRS_SQL = """
SELECT (SELECT zone_name FROM taxi_zones WHERE locationid = pulocationid) || ' / '
       || (SELECT zone_name FROM taxi_zones WHERE locationid = dolocationid) AS pu_do_pair, count(*) AS trips
FROM fhv_trips GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5
"""
