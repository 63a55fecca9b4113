"""DuckDB reference queries for the revenue reports."""

_UNIONED_TRIPS_SQL = """
SELECT 'green' AS service_type, lpep_pickup_datetime AS pickup, * FROM green_trips
UNION ALL BY NAME SELECT 'yellow' AS service_type, tpep_pickup_datetime AS pickup, * FROM yellow_trips
"""

MONTHLY_REVENUE_SQL = rf"""
SELECT pulocationid AS revenue_zone, date_trunc('month', pickup) AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare,
       sum(COLUMNS('^(extra|mta_tax|t.*_amount|.*_surcharge)$')) AS "revenue_monthly_\1",
       avg(COLUMNS('^(passenger_count|trip_distance)$')) AS "avg_monthly_\1"
FROM ({_UNIONED_TRIPS_SQL}) GROUP BY 1, 2, 3
"""

TRIPS_PER_SERVICE_SQL = f"""
SELECT service_type, count(*) AS trips,
       'vendorid,pickup_datetime,dropoff_datetime,store_and_fwd_flag,ratecodeid,pulocationid,dolocationid,'
       || 'passenger_count,trip_distance,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,'
       || 'total_amount,payment_type,congestion_surcharge,file_month' AS common_columns
FROM ({_UNIONED_TRIPS_SQL}) GROUP BY 1
"""

GREEN_HOURLY_REVENUE_SQL = """
SELECT date_trunc('hour', lpep_pickup_datetime) AS pickup_hour, pulocationid AS zone_id,
       sum(total_amount) AS revenue, count(*) AS trips
FROM green_trips WHERE year(lpep_pickup_datetime) >= 2020 GROUP BY ALL
"""

HOURLY_REVENUE_SIDE_BY_SIDE_SQL = f"""
SELECT date_trunc('hour', pickup) AS pickup_hour, pulocationid AS zone_id,
       sum(total_amount) FILTER (service_type = 'green') AS green_amount,
       nullif(count(*) FILTER (service_type = 'green'), 0) AS green_number_records,
       sum(total_amount) FILTER (service_type = 'yellow') AS yellow_amount,
       nullif(count(*) FILTER (service_type = 'yellow'), 0) AS yellow_number_records
FROM ({_UNIONED_TRIPS_SQL}) WHERE year(pickup) >= 2020
GROUP BY 1, 2, CASE WHEN pulocationid IS NULL THEN service_type END
"""

LABELLED_HOURLY_REVENUE_SQL = f"""
SELECT * EXCLUDE (zone_id, locationid) FROM ({HOURLY_REVENUE_SIDE_BY_SIDE_SQL}) JOIN taxi_zones ON locationid = zone_id
"""
