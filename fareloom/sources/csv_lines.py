"""Parse and validate raw CSV lines into typed rows.

Each function takes a DataFrame with one data line per row in ``line_text`` and passes its other columns through.
Fields map to a layout by position. A line is valid if its field count matches the layout and every field is empty
or parses as its declared type. Spark's CSV reader alone cannot report which field made a line invalid, and it
accepts formats that the layouts do not allow.

A single regex validates nearly all lines on a fast path. Only the remaining lines are validated field by field.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from fareloom.functions.parsing import (
    converted,
    split_csv_fields,
    matches,
    parse_as_type,
)

Layout = Mapping[str, str]

# Patterns for values guaranteed to parse: numbers too short to overflow, and dates that exist in every year.
_FAST_PATH_PATTERNS = {
    "string": r'[^,"]*+',
    "bigint": r"-?[0-9]{1,18}+",
    "timestamp": (
        r"[1-9][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
        r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31) (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    ),
}
_FAST_PATH_NUMBER_PATTERN = r"-?(?:[0-9]{1,18}+(?:\.[0-9]*+)?+|\.[0-9]++)"


def _build_fast_path_predicate(layout: Layout) -> str:
    field_patterns = [
        f"(?:{_FAST_PATH_PATTERNS.get(data_type, _FAST_PATH_NUMBER_PATTERN)})?+"
        for data_type in layout.values()
    ]
    return matches("line_text", ",".join(field_patterns))


def _build_validated_fields_sql(layout: Layout) -> str:
    """Build SQL that splits a line into an array of fields, replacing those that fail type validation with null."""
    cases = []
    for data_type in dict.fromkeys(layout.values()):
        positions = ", ".join(
            str(position)
            for position, col_type in enumerate(layout.values())
            if col_type == data_type
        )
        cases.append(
            f"WHEN position IN ({positions}) AND field != '' AND {parse_as_type('field', data_type)} IS NULL THEN NULL"
        )
    return f"transform({split_csv_fields('line_text')}, (field, position) -> CASE {' '.join(cases)} ELSE field END)"


def _with_fields(lines_df: DataFrame, layout: Layout) -> DataFrame:
    fields_sql = f"IF({_build_fast_path_predicate(layout)}, split(line_text, ','), {_build_validated_fields_sql(layout)})"
    # The generator blocks predicate pushdown. Without it, Spark would inline the whole validation into every filter.
    return lines_df.selectExpr("*", f"{fields_sql} AS _checked").selectExpr(
        *lines_df.columns, "explode(array(_checked)) _fields"
    )


def _build_rejection_reason_sql(layout: Layout, ignore_surplus: bool) -> str:
    """Build SQL for a line's rejection reason, which is null for a valid line."""
    # A field is never a newline, so array_contains returns null if and only if the array contains a null.
    has_invalid_field = r"array_contains(_fields, '\n') IS NULL"
    return f"""CASE
        WHEN size(_fields) < {len(layout)} THEN 'too_few_fields'
        WHEN size(_fields) > {len(layout)} AND NOT {ignore_surplus} THEN 'too_many_fields'
        WHEN {has_invalid_field} THEN 'bad_value'
    END"""


def _get_passthrough_columns(lines_df: DataFrame) -> list[str]:
    return [name for name in lines_df.columns if name != "line_text"]


def _build_value_exprs(layout: Layout, as_written: Collection[str] = ()) -> list[str]:
    return [
        f"{converted(f'get(_fields, {position})', 'string' if name in as_written else data_type)} AS {name}"
        for position, (name, data_type) in enumerate(layout.items())
    ]


def parse_lines_permissive(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse every line into a row. Missing or invalid fields become null; extra fields are ignored."""
    return _with_fields(lines_df, layout).selectExpr(
        *_get_passthrough_columns(lines_df), *_build_value_exprs(layout)
    )


def parse_and_validate_lines(
    lines_df: DataFrame,
    layout: Layout,
    ignore_surplus: bool = False,
    as_written: Collection[str] = (),
) -> DataFrame:
    """Parse every line into a row, keeping ``line_text`` for invalid lines and setting it to null for valid ones.

    Columns listed in ``as_written`` are validated like the others but remain strings.
    """
    rejected_text_expr = f"nvl2({_build_rejection_reason_sql(layout, ignore_surplus)}, line_text, NULL) AS line_text"
    return _with_fields(lines_df, layout).selectExpr(
        *_get_passthrough_columns(lines_df),
        *_build_value_exprs(layout, as_written),
        rejected_text_expr,
    )


def parse_valid_lines(
    lines_df: DataFrame,
    layout: Layout,
    ignore_surplus: bool = False,
    as_written: Collection[str] = (),
) -> DataFrame:
    """Parse lines with `parse_and_validate_lines` and return only the valid rows."""
    return (
        parse_and_validate_lines(lines_df, layout, ignore_surplus, as_written)
        .where("line_text IS NULL")
        .drop("line_text")
    )


def find_rejected_lines(
    lines_df: DataFrame, layout: Layout, ignore_surplus: bool = False
) -> DataFrame:
    """Return the raw lines that `parse_valid_lines` rejects, with a ``reason`` and the first ``bad_column``."""
    invalid_field_cases = " ".join(
        f"WHEN _fields[{position}] IS NULL THEN '{name}'"
        for position, name in enumerate(layout)
    )
    bad_column_expr = (
        f"IF(reason = 'bad_value', CASE {invalid_field_cases} END, NULL) AS bad_column"
    )
    return (
        _with_fields(
            lines_df.where(f"NOT {_build_fast_path_predicate(layout)}"), layout
        )
        .selectExpr(
            "*", f"{_build_rejection_reason_sql(layout, ignore_surplus)} AS reason"
        )
        .where("reason IS NOT NULL")
        .selectExpr(
            *_get_passthrough_columns(lines_df), "reason", bad_column_expr, "line_text"
        )
    )
