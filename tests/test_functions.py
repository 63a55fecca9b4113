"""Tests for column expressions, checked against results computed in plain Python."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, struct

from fareloom.functions import times
from fareloom.functions.identity import format_plain_decimal, row_hash, surrogate_key
from fareloom.functions.labels import (
    VENDOR_NAMES,
    base_code,
    map_code_to_label,
    make_text_udf,
)
from fareloom.functions.numbers import DECIMAL_TYPE, comparable, exact
from fareloom.functions.parsing import split_csv_fields, parse_as_type
from fareloom.functions.sketches import approx_distinct
from fareloom.session import settings_applied
from fareloom.sources.tables import create_dataframe


def evaluate_expression(
    spark, expression: Column | str, data_type: str, values
) -> list:
    """Evaluate the expression over ``values``, loaded as column ``x``, and return the results."""
    column = expr(expression) if isinstance(expression, str) else expression
    return [
        row[0]
        for row in create_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            "bigint",
            {"007": 7, "-0": 0, str(-(2**63)): -(2**63)},
            ["", " 1", "+1", "1.0", "1\n", "٣", str(2**63)],
        ),
        (
            "double",
            {"8": 8.0, ".30": 0.3, "-1.": -1.0},
            [".", "-", "1e3", "NaN", "Infinity", "1d", "9" * 400],
        ),
        ("float", {"1.5": 1.5}, ["9" * 39]),
        (DECIMAL_TYPE, {"0.0000000005": Decimal("1e-9")}, ["1" + "0" * 29, "1e2"]),
        (
            "timestamp",
            {"2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59)},
            [
                "2021-02-29 00:00:00",
                "2021-01-01 24:00:00",
                "2021-01-01 00:00:60",
                "2021-1-1 0:0:0",
                "2021",
            ],
        ),
        ("string", {" a ": " a "}, [""]),
    ],
)
def test_text_is_parsed_strictly(spark, kind, fitting, unfit):
    assert evaluate_expression(
        spark, parse_as_type("x", kind), "string", fitting
    ) == list(fitting.values())
    assert evaluate_expression(spark, parse_as_type("x", kind), "string", unfit) == [
        None
    ] * len(unfit)


def test_parse_as_type_rejects_unsupported_type():
    with pytest.raises(ValueError, match="boolean"):
        parse_as_type("x", "boolean")


def test_split_csv_fields_respects_quotes(spark):
    cases = {
        "a,,": ["a", "", ""],
        '"a,b",""': ["a,b", ""],
        '"a ""b""", c': ['a "b"', " c"],
        'a,"b,c': ["a", '"b,c'],
    }
    assert evaluate_expression(spark, split_csv_fields("x"), "string", cases) == list(
        cases.values()
    )


def test_exact_amounts_match_python_decimal_rounding(spark):
    rng = random.Random(1)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-3, 9), rng.randint(0, 12))
        for _ in range(3000)
    ]
    values += [0.0, -0.0, 5e-10, -5e-10, 999999.999999999, 1e6]
    decimal_context = Context(prec=38, rounding=ROUND_HALF_UP)
    expected = [
        decimal_context.quantize(Decimal(repr(value)), Decimal("1e-9"))
        for value in values
    ]
    assert evaluate_expression(spark, exact("x"), "double", values) == expected
    assert evaluate_expression(spark, comparable("x"), "double", values) == list(
        map(float, expected)
    )
    assert (
        evaluate_expression(spark, exact(comparable("x")), "double", values) == expected
    )
    assert (
        evaluate_expression(
            spark, exact("x"), "double", [None, math.nan, math.inf, -1e30]
        )
        == [None] * 4
    )


def test_format_plain_decimal_omits_exponent_and_trailing_zeros(spark):
    cases = {
        8.0: "8",
        -0.0: "0",
        0.3: "0.3",
        -1.5: "-1.5",
        12345678.0: "12345678",
        1e-7: "0.0000001",
        None: None,
    }
    assert evaluate_expression(
        spark, format_plain_decimal("x"), "double", cases
    ) == list(cases.values())


def test_surrogate_key_distinguishes_rows_with_colliding_row_hash(spark):
    df = create_dataframe(
        spark,
        [("1", "23"), ("12", "3"), (None, "123"), ("123", None)],
        "a string, b string",
    )
    assert df.select(row_hash(map(col, "ab"))).distinct().count() == 1
    assert df.select(surrogate_key(map(col, "ab"))).distinct().count() == 4


def test_base_codes(spark):
    cases = {
        "B00014": "s/00e",
        "b 9 ": "a/009",
        "B00001": "e/001",
        "B0": "s/000",
        "x65537": "e/10001",
    }
    assert evaluate_expression(spark, base_code(col("x")), "string", cases) == list(
        cases.values()
    )
    invalid_inputs = [None, "", "B", "B-1", " B1", "B1\n", "B" + "1" * 19]
    assert evaluate_expression(
        spark, base_code(col("x")), "string", invalid_inputs
    ) == [None] * len(invalid_inputs)


def test_text_udf_skips_nulls(spark):
    assert evaluate_expression(
        spark, make_text_udf(str.swapcase)(col("x")), "string", ["Ab", None]
    ) == ["aB", None]


def test_code_without_label_is_null(spark):
    assert evaluate_expression(
        spark, map_code_to_label("x", VENDOR_NAMES), "bigint", [2, 3, None]
    ) == [VENDOR_NAMES[2], None, None]


def test_timestamps_are_truncated_in_utc_even_before_epoch(spark):
    truncated = struct(
        times.utc_date("x"),
        times.truncate_to_month("x"),
        times.format_utc_timestamp("x"),
    )
    with settings_applied(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        [actual] = evaluate_expression(
            spark, truncated, "timestamp", [datetime(1969, 12, 31, 23, 59, 59, 900_000)]
        )
    assert tuple(actual) == (
        date(1969, 12, 31),
        datetime(1969, 12, 1),
        "1969-12-31 23:59:59",
    )


def test_minutes_between_counts_minute_boundaries(spark):
    start_time = lit(datetime(2021, 1, 1, 0, 0, 59))
    end_times = [
        datetime(2021, 1, 1, 0, 1, 1),
        datetime(2021, 1, 1),
        datetime(2020, 12, 31, 23, 59, 59),
        None,
    ]
    assert evaluate_expression(
        spark, times.minutes_between(start_time, "x"), "timestamp", end_times
    ) == [1, 0, -1, None]


def test_approx_distinct_is_within_tolerance_and_counts_empty_strings(spark):
    assert evaluate_expression(
        spark, approx_distinct("x"), "string", ["", "", "a", "A", None]
    ) == [3]
    pairs_df = spark.range(200_000).selectExpr("id % 300 AS a", "id % 299 AS b")
    assert pairs_df.select(approx_distinct("a", "b")).first()[0] == pytest.approx(
        300 * 299, rel=0.02
    )


def test_approx_distinct_is_unaffected_by_duplicates_at_high_cardinality(spark):
    bases_df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "concat('B', id) AS base"
    )
    estimate, estimate_with_duplicates = (
        df.agg(approx_distinct("base")).first()[0]
        for df in (bases_df, bases_df.union(bases_df))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(20_000, rel=0.03)
