"""Deterministic surrogate keys and row hashes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, md5


def surrogate_key(key_columns: Iterable[Column]) -> Column:
    """Return a hex MD5 surrogate key over the columns, treating null as a distinct value.

    Values are delimited by ``|`` and must not contain it. Pass timestamps as epoch microseconds.
    """
    key_parts = [coalesce(column.cast("string"), lit("\\N")) for column in key_columns]
    return md5(concat_ws("|", *key_parts))


def row_hash(string_columns: Iterable[Column]) -> Column:
    """Return the hex MD5 of the columns concatenated without a delimiter, treating null as an empty string.

    This is the row ID of the raw warehouse tables. Inputs such as ``(1, 23)`` and ``(12, 3)`` collide, so new
    tables should prefer `surrogate_key`.
    """
    return md5(concat_ws("", *string_columns))


def format_plain_decimal(column: str) -> Column:
    """Format a double as its shortest decimal string without scientific notation: ``8``, ``0.3``, ``12345678``."""
    # No double has more than 340 decimal places. Adding zero normalizes -0.0 to 0.0.
    return expr(f"format_number({column} + 0D, '0.{'#' * 340}')")
