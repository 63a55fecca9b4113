"""DuckDB reference queries for the output of the ride event jobs after the whole topic is processed."""

from fareloom.functions.parsing_sql import valid_messages_sql

_VALID_RIDES_FROM_CLAUSE = valid_messages_sql(
    "ride_events",
    PULocationID="integer",
    DOLocationID="integer",
    trip_distance="number",
    total_amount="number",
    tpep_pickup_datetime="integer",
)

VALID_RIDES_SQL = f"""
WITH rides AS MATERIALIZED (
    SELECT partition_id, msg_offset, msg_time, (doc->>'PULocationID')::BIGINT AS pulocationid,
           (doc->>'DOLocationID')::BIGINT AS dolocationid, (doc->>'trip_distance')::DOUBLE AS trip_distance,
           (doc->>'total_amount')::DOUBLE AS total_amount, (doc->>'tpep_pickup_datetime')::BIGINT AS pickup_ms
    {_VALID_RIDES_FROM_CLAUSE})
SELECT *, try(epoch_ms(pickup_ms))::TIMESTAMPTZ AS pickup_datetime
FROM rides WHERE pickup_ms IS NULL OR year(try(epoch_ms(pickup_ms))) BETWEEN 1 AND 9999
"""

RIDE_TABLE_SQL = f"""
SELECT pulocationid, dolocationid, CASE WHEN isfinite(trip_distance) THEN trip_distance END AS trip_distance,
       CASE WHEN isfinite(total_amount) THEN total_amount END AS total_amount, pickup_datetime
FROM ({VALID_RIDES_SQL})
"""

FIRST_TEN_RIDES_SQL = f"""
SELECT * EXCLUDE (msg_time, pickup_ms) FROM ({VALID_RIDES_SQL}) ORDER BY msg_time, partition_id, msg_offset LIMIT 10
"""

HOURLY_ZONE_REVENUE_SQL = f"""
SELECT date_trunc('hour', pickup_datetime) AS window_start, pulocationid, count(*) AS num_trips,
       sum(total_amount) AS total_revenue
FROM ({VALID_RIDES_SQL}) WHERE pickup_ms IS NOT NULL GROUP BY ALL
"""

RECONCILED_DAYS_SQL = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS batch_trips,
       coalesce(sum(total_amount), 0) AS batch_revenue, count(*) FILTER (published) AS stream_trips,
       coalesce(sum(total_amount) FILTER (published), 0) AS stream_revenue,
       count(*) FILTER (published IS NOT TRUE) AS missing_trips
FROM (
    SELECT *, pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND isfinite(trip_distance)
              AND isfinite(total_amount) AS published
    FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL)
GROUP BY 1
"""
