"""Serialize DataFrame rows as JSON or delimited messages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json

from fareloom.functions.numbers import is_finite
from fareloom.functions.times import format_utc_timestamp


def _select_message_columns(
    df: DataFrame, key: Column | str | None, value: Column, keep: Sequence[str]
) -> DataFrame:
    key = col(key) if isinstance(key, str) else lit(key)
    return df.select(
        *keep, key.cast("string").alias("msg_key"), value.alias("msg_value")
    )


def encode_json_messages(
    df: DataFrame,
    fields: Mapping[str, str],
    key: Column | str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode each row as a JSON message. ``fields`` maps JSON names to columns; ``keep`` lists passthrough columns.

    Timestamps are formatted as ``yyyy-MM-dd HH:mm:ss`` in UTC. Nulls and non-finite numbers are omitted.
    """
    dtypes = dict(df.dtypes)

    def to_json_value(column: str) -> Column:
        if dtypes[column] in ("double", "float"):
            return expr(f"IF({is_finite(column)}, {column}, NULL)")
        return (
            format_utc_timestamp(column)
            if dtypes[column] == "timestamp"
            else col(column)
        )

    record = struct(
        *[to_json_value(column).alias(name) for name, column in fields.items()]
    )
    return _select_message_columns(
        df, key, to_json(record, {"ignoreNullFields": "true"}), keep
    )


def encode_delimited_messages(
    df: DataFrame,
    columns: Sequence[str],
    key: Column | str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode columns as text delimited by ``", "``. Nulls become empty strings to preserve field positions."""
    field_exprs = ", ".join(f"coalesce(string({column}), '')" for column in columns)
    return _select_message_columns(
        df, key, expr(f"concat_ws(', ', {field_exprs})"), keep
    )
