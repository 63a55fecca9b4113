"""DuckDB SQL for the expected output of the dispatch jobs after both topics are fully processed."""

from fareloom.functions.parsing_sql import valid_messages_sql, field_text_sql
from fareloom.services import YELLOW, published_name

_KEYED_RIDES_FROM_CLAUSE = "FROM dispatch_messages WHERE topic = 'rides' AND msg_key IS NOT NULL AND msg_value IS NOT NULL"

_SQL_TYPES = {**YELLOW.layout, "vendorid": "string", "payment_type": "string"}
_JSON_TYPES = {
    "string": "string",
    "timestamp": "time",
    "bigint": "integer",
    "double": "number",
}
_RIDE_FIELDS = {
    published_name(name): _JSON_TYPES[dtype] for name, dtype in _SQL_TYPES.items()
}
_RIDE_SELECT_LIST = ", ".join(
    f"{field_text_sql(published_name(name))}::{dtype.replace('timestamp', 'timestamptz')} AS {name}"
    for name, dtype in _SQL_TYPES.items()
)

FINISHED_RIDES_SQL = f"""
SELECT partition_id, msg_offset, msg_key, {_RIDE_SELECT_LIST}
{valid_messages_sql("dispatch_messages WHERE topic = 'rides'", **_RIDE_FIELDS)}
"""

RUNNING_ZONE_COUNTS_SQL = f"""
SELECT msg_key AS zone_key, row_number() OVER (PARTITION BY msg_key) AS ride_count {_KEYED_RIDES_FROM_CLAUSE}
"""

ZONE_WINDOW_COUNTS_SQL = f"""
SELECT to_timestamp(10 * floor(epoch(msg_time) / 10)) AS window_start,
       to_timestamp(10 * floor(epoch(msg_time) / 10) + 10) AS window_end, msg_key AS zone_key, count(*) AS ride_count
{_KEYED_RIDES_FROM_CLAUSE} GROUP BY ALL
"""

DROPOFF_PICKUP_MATCHES_SQL = f"""
WITH rides AS MATERIALIZED (
         SELECT msg_key, msg_time, doc->>'VendorID' AS vendor_id,
                (doc->>'tpep_dropoff_datetime')::TIMESTAMPTZ AS last_dropoff_time
         {valid_messages_sql("dispatch_messages WHERE topic = 'rides'", VendorID="string", tpep_dropoff_datetime="time")}),
     pickups AS MATERIALIZED (
         SELECT msg_time, (doc->>'PULocationID')::BIGINT AS pulocationid,
                (doc->>'tpep_pickup_datetime')::TIMESTAMPTZ AS pickup_time
         {valid_messages_sql("dispatch_messages WHERE topic = 'pickups'", PULocationID="integer", tpep_pickup_datetime="time")})
SELECT vendor_id, pulocationid, pickup_time, last_dropoff_time
FROM rides JOIN pickups ON msg_key = pulocationid::VARCHAR
WHERE abs(epoch_us(rides.msg_time) - epoch_us(pickups.msg_time)) <= 1200 * 1000000
  AND abs(epoch(pickup_time) - epoch(last_dropoff_time)) < 660
"""
