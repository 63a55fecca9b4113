"""SQL expressions for finiteness checks and decimal conversion."""

# The decimal type used for distances and amounts in the warehouse.
DECIMAL_TYPE = "decimal(38,9)"


def is_finite(expr: str) -> str:
    """Return a SQL predicate that ``expr`` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"abs({expr}) < double('Infinity')"


def _fits_decimal_scale(double: str) -> str:
    return f"abs({double}) < 1e6 AND rint({double} * 1e9) / 1e9 = {double}"


def exact(double: str) -> str:
    """Return SQL that converts a double to `DECIMAL_TYPE`, rounding half up; null if it is not representable.

    Spark's cast formats the double as a string and parses it. Values with at most nine decimal places, which covers
    nearly every amount, take a much faster integer arithmetic path that gives the same result.
    """
    fast_path = f"CAST(bigint(rint({double} * 1e9)) AS decimal(28,0)) * 0.000000001"
    return f"IF({_fits_decimal_scale(double)}, {fast_path}, try_cast({double} AS {DECIMAL_TYPE}))"


def comparable(double: str) -> str:
    """Return SQL for the double nearest to the `exact` decimal. It sorts and groups the same way, and round-trips."""
    return f"IF({_fits_decimal_scale(double)}, {double}, double(try_cast({double} AS {DECIMAL_TYPE})))"
