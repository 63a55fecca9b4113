"""DuckDB SQL for the expected output of the JSON feed jobs after each topic is fully processed."""

from fareloom.functions.numbers import DECIMAL_TYPE
from fareloom.functions.parsing_sql import (
    has_type_sql,
    json_objects_sql,
    valid_messages_sql,
    field_text_sql,
    try_cast_sql,
)
from fareloom.services import GREEN, published_name

COUNTER_EVENTS_SQL = f"""
WITH counters AS MATERIALIZED (
    SELECT msg_time, (doc->>'test_data')::BIGINT AS test_data, floor((doc->>'event_timestamp')::DOUBLE) AS ms
    {valid_messages_sql("feed_messages WHERE topic = 'counters'", test_data="integer", event_timestamp="number")})
SELECT msg_time, test_data, try(epoch_ms(ms::BIGINT))::TIMESTAMPTZ AS event_timestamp
FROM counters WHERE ms IS NULL OR year(try(epoch_ms(ms::BIGINT))) BETWEEN 1 AND 9999
"""

HITS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', event_timestamp) AS window_start, test_data, count(*) AS num_hits
FROM ({COUNTER_EVENTS_SQL}) WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

_GREEN_TEXT_EXPRS = {
    name: field_text_sql(published_name(name)) for name in GREEN.layout
}
_GREEN_TYPED_EXPRS = {
    name: try_cast_sql(_GREEN_TEXT_EXPRS[name], dtype.replace("timestamp", "string"))
    for name, dtype in GREEN.layout.items()
}
_GREEN_TYPE_CHECKS = [
    f"(coalesce({expr}, '') = '' OR {_GREEN_TYPED_EXPRS[name]} NOTNULL)"
    for name, expr in _GREEN_TEXT_EXPRS.items()
]

GREEN_ROW_TABLE_SQL = f"""
SELECT {", ".join(f"{expr} AS {name}" for name, expr in _GREEN_TYPED_EXPRS.items())}
{valid_messages_sql("feed_messages WHERE topic = 'green_rows'", **{published_name(name): "string" for name in GREEN.layout})}
AND {" AND ".join(_GREEN_TYPE_CHECKS)}
"""


def _typed_fields_sql(json_type: str, sql_type: str, *names: str) -> str:
    return ", ".join(
        f"if({has_type_sql(name, json_type)}, {field_text_sql(name)}::{sql_type}, NULL) AS {name}"
        for name in names
    )


def _decimal_fields_sql(*names: str) -> str:
    exprs = [
        f"if({has_type_sql(name, 'string')}, {try_cast_sql(field_text_sql(name), DECIMAL_TYPE)}, NULL) AS {name}"
        for name in names
    ]
    return ", ".join(exprs)


def _timestamp_field_sql(name: str) -> str:
    text_expr = f"if(json_array_length(doc, '$.{name}') = 1, {field_text_sql(f'{name}[0]')}, {field_text_sql(name)})"
    return f"{try_cast_sql(text_expr, 'timestamp')} AS {name}"


RIDE_DETAILS_SQL = f"""
SELECT * FROM (
    SELECT partition_id, msg_offset, {_typed_fields_sql("string", "VARCHAR", "vendor_id")}, {_timestamp_field_sql("tpep_pickup_datetime")},
           {_timestamp_field_sql("tpep_dropoff_datetime")}, {_typed_fields_sql("integer", "BIGINT", "passenger_count")},
           {_decimal_fields_sql("trip_distance")}, {_typed_fields_sql("integer", "BIGINT", "rate_code_id")},
           {_typed_fields_sql("string", "VARCHAR", "store_and_fwd_flag")},
           {_typed_fields_sql("integer", "BIGINT", "pu_location_id", "do_location_id")},
           {_typed_fields_sql("string", "VARCHAR", "payment_type")},
           {_decimal_fields_sql("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")},
           {_decimal_fields_sql("total_amount", "congestion_surcharge")}
    FROM ({json_objects_sql("feed_messages WHERE topic = 'ride_details'")}))
WHERE COLUMNS(*) IS NOT NULL
"""
