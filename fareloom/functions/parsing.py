"""Strict parsing of strings into typed values.

Spark's casts trim whitespace and accept formats such as ``1e3``, ``NaN`` or a bare year. Raw feeds are restricted
to plain ASCII digits and a single timestamp format. Invalid values become null and never fail a job.

The functions take and return SQL strings, so a record with twenty fields can be planned in a single call.
"""

from fareloom.functions.numbers import is_finite
from fareloom.functions.times import EPOCH_NTZ

# Accepted formats for each data type.
INTEGER_PATTERN = r"-?[0-9]++"
NUMBER_PATTERN = r"-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Matches a comma and captures everything up to the next comma outside double quotes.
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def matches(expr: str, pattern: str) -> str:
    """Return a SQL predicate that ``expr`` fully matches a regular expression."""
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"


def converted(expr: str, data_type: str) -> str:
    """Return SQL that casts an already validated string. Empty strings become null, and timestamps are read as UTC."""
    if data_type == "timestamp":
        return f"timestamp_seconds(bigint(try_cast({expr} AS timestamp_ntz) - {EPOCH_NTZ}))"
    return f"IF({expr} = '', NULL, try_cast({expr} AS {data_type}))"


def parse_as_type(expr: str, data_type: str) -> str:
    """Return SQL that parses ``expr`` as a string, bigint, timestamp, double, float or decimal; null if invalid."""
    cast_expr = f"try_cast({expr} AS {data_type})"
    if data_type == "string":
        return converted(expr, data_type)
    if data_type == "bigint":
        return f"IF({matches(expr, INTEGER_PATTERN)}, {cast_expr}, NULL)"
    if data_type == "timestamp":
        return f"IF({matches(expr, TIMESTAMP_PATTERN)}, {converted(expr, data_type)}, NULL)"
    if data_type in ("double", "float"):
        # Only very long numbers can overflow to infinity, so skip the second cast for short ones.
        return f"IF({matches(expr, NUMBER_PATTERN)} AND (octet_length({expr}) < 39 OR {is_finite(cast_expr)}), {cast_expr}, NULL)"
    if data_type.startswith("decimal"):
        return f"IF({matches(expr, NUMBER_PATTERN)}, {cast_expr}, NULL)"
    raise ValueError(f"text cannot be parsed as {data_type}")


def split_csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into an array of fields, stripping enclosing quotes."""
    unquoted = (
        """IF(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    quote_aware_split = f"transform(regexp_extract_all(concat(',', {line}), r'{_CSV_FIELD_PATTERN}', 1), f -> {unquoted})"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""
