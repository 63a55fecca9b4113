"""DuckDB SQL for the expected output of the publishing jobs.

JSON serialization can vary, so JSON messages are generally specified by their fields rather than their exact text.
"""

from fareloom.functions.parsing_sql import parsed_lines_sql, valid_lines_sql
from fareloom.services import GREEN, YELLOW

TEXT_RIDE_MESSAGES_SQL = f"""
SELECT coalesce(vendorid, '') AS msg_key,
       concat(vendorid, ', ', tpep_pickup_datetime, ', ', tpep_dropoff_datetime, ', ', passenger_count, ', ',
              trip_distance, ', ', payment_type, ', ', total_amount) AS msg_value
{valid_lines_sql(YELLOW, as_written=YELLOW.layout)}
"""

RIDE_EVENT_FIELDS_SQL = """
SELECT pulocationid, dolocationid, trip_distance, total_amount,
       floor(epoch_us(tpep_pickup_datetime) / 1000)::BIGINT AS pickup_ms
FROM yellow_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
  AND isfinite(trip_distance) AND isfinite(total_amount)
"""

_FINITE_NUMBER_COLUMNS_SQL = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}"
    for name, dtype in YELLOW.layout.items()
    if dtype == "double"
)

KEYED_RIDE_FIELDS_SQL = f"""
SELECT dolocationid::VARCHAR AS msg_key, * EXCLUDE (file_month) REPLACE (
    vendorid::VARCHAR AS vendorid, payment_type::VARCHAR AS payment_type, {_FINITE_NUMBER_COLUMNS_SQL},
    date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime,
    date_trunc('second', tpep_dropoff_datetime) AS tpep_dropoff_datetime)
FROM yellow_trips
"""

GREEN_ROW_FIELDS_SQL = f"""
SELECT {", ".join(f"coalesce({name}, '') AS {name}" for name in GREEN.layout)}
FROM ({parsed_lines_sql(GREEN, as_written=GREEN.layout)}) WHERE field_count = 20
"""

PICKUP_MESSAGES_SQL = """
SELECT pulocationid::VARCHAR AS msg_key,
       json_object('PULocationID', pulocationid,
                   'tpep_pickup_datetime', strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'))::VARCHAR AS msg_value,
       pulocationid, date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime
FROM yellow_trips WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
"""
