"""DuckDB SQL for the expected output of the fare jobs after the topic is fully processed."""

from fareloom.functions.parsing_sql import has_type_sql, json_objects_sql

_VALIDATED_FARES_SQL = f"""
SELECT *, CASE
    WHEN doc IS NULL THEN NULL
    WHEN ({has_type_sql("vendorId", "string")} OR {has_type_sql("vendorId", "integer")}) IS NOT TRUE THEN 'vendorId'
    WHEN {has_type_sql("passenger_count", "integer")} IS NOT TRUE THEN 'passenger_count'
    WHEN {has_type_sql("trip_distance", "number")} IS NOT TRUE THEN 'trip_distance'
    WHEN {has_type_sql("payment_type", "integer")} IS NOT TRUE THEN 'payment_type'
    WHEN {has_type_sql("total_amount", "number")} IS NOT TRUE THEN 'total_amount'
END AS bad_field
FROM ({json_objects_sql("feed_messages WHERE topic = 'fares'")})
"""
_VALID_FARES_FROM_CLAUSE = (
    f"FROM ({_VALIDATED_FARES_SQL}) WHERE doc IS NOT NULL AND bad_field IS NULL"
)

FARE_STATUSES_SQL = f"""
SELECT partition_id, msg_offset,
       CASE WHEN doc IS NULL THEN 'not_json' WHEN bad_field IS NULL THEN 'valid'
            WHEN (doc->>bad_field) IS NULL THEN 'missing_field' ELSE 'wrong_type' END AS status, bad_field
FROM ({_VALIDATED_FARES_SQL})
"""

ROUTED_FARES_SQL = f"""
SELECT partition_id, msg_offset, if((doc->>'total_amount')::DOUBLE < 40, 'low_amount', 'high_amount') AS route,
       msg_key, msg_value
{_VALID_FARES_FROM_CLAUSE}
"""

RIDES_PER_VENDOR_SQL = f"SELECT doc->>'vendorId' AS vendor_id, count(*) AS rides {_VALID_FARES_FROM_CLAUSE} GROUP BY ALL"

RIDES_PER_VENDOR_MINUTE_SQL = f"""
SELECT date_trunc('minute', msg_time) AS window_start, doc->>'vendorId' AS vendor_id, count(*) AS rides
{_VALID_FARES_FROM_CLAUSE} GROUP BY ALL
"""
