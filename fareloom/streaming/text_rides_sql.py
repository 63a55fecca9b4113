"""DuckDB reference queries for the output of the delimited ride jobs after the whole topic is processed."""

from fareloom.functions.parsing_sql import try_cast_sql

TEXT_RIDES_SQL = f"""
SELECT {try_cast_sql("p[1]", "bigint")} AS vendor_id, {try_cast_sql("p[2]", "timestamp")} AS tpep_pickup_datetime,
       {try_cast_sql("p[3]", "timestamp")} AS tpep_dropoff_datetime, {try_cast_sql("p[4]", "bigint")} AS passenger_count,
       {try_cast_sql("p[5]", "float")} AS trip_distance, {try_cast_sql("p[6]", "bigint")} AS payment_type,
       {try_cast_sql("p[7]", "float")} AS total_amount
FROM (SELECT string_split(msg_value, ', ') AS p FROM feed_messages WHERE topic = 'text_rides')
"""

SLIDING_VENDOR_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, vendor_id, count(*) AS trips,
       vendor_id::VARCHAR AS msg_key, count(*)::VARCHAR AS msg_value
FROM (
    SELECT vendor_id, to_timestamp(300 * (floor(epoch(tpep_pickup_datetime) / 300) - unnest([0, 1]))) AS window_start
    FROM ({TEXT_RIDES_SQL}) WHERE tpep_pickup_datetime IS NOT NULL)
GROUP BY window_start, vendor_id
"""

DISTINCT_VENDORS_SQL = (
    f"SELECT count(DISTINCT vendor_id) AS distinct_vendors FROM ({TEXT_RIDES_SQL})"
)
