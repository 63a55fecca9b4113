"""DuckDB reference queries for the raw tables produced by the insert-only merges."""

from fareloom.functions.numbers import DECIMAL_TYPE
from fareloom.functions.parsing_sql import parsed_lines_sql, valid_lines_sql
from fareloom.services import GREEN, YELLOW, Service

_ID_COLUMNS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")


def _build_first_delivery_sql(
    service: Service, row_id_sql: str, from_clause: str
) -> str:
    return f"""
        SELECT {row_id_sql} AS unique_row_id, '{service.name}_tripdata_' || file_month || '.csv' AS filename,
               {", ".join(service.layout)}
        {from_clause}
        QUALIFY file_month = min(file_month) OVER (PARTITION BY unique_row_id)"""


def _build_row_id_input_sql(service: Service, timezone_suffix: str) -> str:
    pickup_sql, dropoff_sql = (
        f"strftime({column}, '%Y-%m-%d %H:%M:%S{timezone_suffix}')"
        for column in (service.pickup, service.dropoff)
    )
    return f"concat(vendorid, {pickup_sql}, {dropoff_sql}, pulocationid, dolocationid)"


def _build_staged_target_sql(service: Service) -> str:
    fare_sql, distance_sql = map(
        r"regexp_replace(({} + 0)::VARCHAR, '\.0$', '')".format,
        ("fare_amount", "trip_distance"),
    )
    row_id_sql = f"md5(concat({_build_row_id_input_sql(service, '')}, {fare_sql}, {distance_sql}))"
    return _build_first_delivery_sql(
        service, row_id_sql, valid_lines_sql(service, _ID_COLUMNS)
    )


def _build_raw_table_sql(service: Service) -> str:
    column_types = {
        name: dtype.replace("double", DECIMAL_TYPE)
        for name, dtype in service.layout.items()
    }
    parsed_sql = parsed_lines_sql(service, column_types, (*_ID_COLUMNS, "trip_type"))
    from_clause = f"FROM ({parsed_sql}) WHERE field_count >= {len(column_types)} AND first_misfit IS NULL"
    return _build_first_delivery_sql(
        service, f"unhex(md5({_build_row_id_input_sql(service, '+00')}))", from_clause
    )


STAGED_YELLOW_TARGET_SQL = _build_staged_target_sql(YELLOW)
STAGED_GREEN_TARGET_SQL = _build_staged_target_sql(GREEN)
RAW_YELLOW_TABLE_SQL = _build_raw_table_sql(YELLOW)
RAW_GREEN_TABLE_SQL = _build_raw_table_sql(GREEN)
