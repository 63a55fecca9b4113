"""DuckDB reference SQL for the ledger of a complete backfill."""

BACKFILL_LEDGER_SQL = """
WITH trips AS (
         SELECT 'green' AS service, file_month, vendorid, lpep_pickup_datetime AS pickup,
                lpep_dropoff_datetime AS dropoff, pulocationid, dolocationid, fare_amount, trip_distance
         FROM green_trips
         UNION ALL
         SELECT 'yellow', file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                dolocationid, fare_amount, trip_distance
         FROM yellow_trips),
     judged AS (
         SELECT service, file_month, file_month = min(file_month) OVER (
             PARTITION BY service, vendorid, pickup, dropoff, pulocationid, dolocationid, fare_amount, trip_distance
         ) AS is_new
         FROM trips)
SELECT service, file_month, count(*) AS rows_read, count(*) FILTER (is_new) AS rows_inserted,
       count(*) FILTER (NOT is_new) AS rows_skipped,
       (sum(count(*) FILTER (is_new)) OVER (PARTITION BY service ORDER BY file_month))::BIGINT AS target_rows
FROM judged GROUP BY service, file_month
"""
