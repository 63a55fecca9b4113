"""Labels and short codes for the IDs in trip records."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    lit,
    map_from_arrays,
    regexp_extract_all,
    try_element_at,
    udf,
    when,
)

# Taximeter vendor names by vendor ID.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def map_code_to_label(code: Column | str, labels: Mapping[int, str]) -> Column:
    """Return the label for an integer code, or null if the code is unmapped."""
    codes = lit(list(labels)).cast("array<bigint>")
    return try_element_at(map_from_arrays(codes, lit(list(labels.values()))), code)


def base_code(base: Column) -> Column:
    """Return the short code for a dispatching base, e.g. ``s/00e`` for ``B00014``.

    The number after the first character is formatted as hex, zero-padded to three digits, and prefixed with ``s/``
    for multiples of 7, ``a/`` for other multiples of 3 and ``e/`` otherwise. Returns null if there is no number.
    """
    base_number = get(
        regexp_extract_all(base, lit(r"(?s)\A. *([0-9]{1,18}) *\z")), 0
    ).cast("bigint")
    prefix = (
        when(base_number % 7 == 0, "s/")
        .when(base_number % 3 == 0, "a/")
        .otherwise("e/")
    )
    return when(
        base_number.isNotNull(), concat(prefix, format_string("%03x", base_number))
    )


def make_text_udf(func: Callable[[str], str | None]) -> Callable[[Column], Column]:
    """Wrap a Python string function in a null-safe, Arrow-optimized UDF."""
    return udf(
        lambda text: None if text is None else func(text), "string", useArrow=True
    )
