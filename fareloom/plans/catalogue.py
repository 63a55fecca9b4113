"""Compute average prices from the downloaded JSON pages of a product catalogue."""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    desc_nulls_last,
    expr,
    lit,
    struct,
    try_element_at,
    udf,
)

from fareloom.folders import create_scratch_dir
from fareloom.functions.json_text import parse_json_object
from fareloom.session import settings_applied
from fareloom.sources.tables import read_table

MISSING_PLACEHOLDER = "N/A"
REPORT_COLUMNS = ("brand", "price")
# A price has up to 38 digits. The high and low 19 digits are summed separately to avoid decimal overflow.
_DIGIT_SPLIT_BASE = 10**19


def extract_products(
    pages_df: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Return one row per object in the ``products`` array of each ``page_json``, skipping pages without that array.

    The selected keys become variant columns, so every value keeps its JSON type. Missing keys default to ``N/A``.
    """
    products_expr = f"try_cast({parse_json_object('page_json', ['products'])}.products AS array<variant>)"
    placeholder = lit(MISSING_PLACEHOLDER).cast("variant")
    return (
        pages_df.selectExpr(f"explode({products_expr}) AS product")
        .where("startswith(schema_of_variant(product), 'OBJECT')")
        .selectExpr("CAST(product AS map<string, variant>) AS product")
        .select(
            *[
                coalesce(try_element_at("product", lit(name)), placeholder).alias(name)
                for name in columns
            ]
        )
    )


def _compute_rounded_mean(sums: list[Row]) -> float | None:
    """Compute the rounded mean from per-exponent partial aggregates: a price count and high and low digit sums."""
    if not (count := sum(row.prices for row in sums)):
        return None
    total = sum(
        (int(row.high) * _DIGIT_SPLIT_BASE + int(row.low)) * Fraction(10) ** row.power
        for row in sums
        if row.prices
    )
    cents = int(abs(total) * 100 / count + Fraction(1, 2))
    return float(Decimal(cents if total > 0 else -cents) / 100)


def average_price_by_brand(products_df: DataFrame) -> DataFrame:
    """Return the mean of each brand's numeric prices, rounded half away from zero to cents, in descending order.

    The mean is exact at any magnitude. Each price is split into an integer significand and a base-10 exponent, and
    significands are summed per exponent. The few partial sums per brand are then combined and rounded once.
    """
    is_numeric = "schema_of_variant(price) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    mean_udf = udf(_compute_rounded_mean, "double", useArrow=False)
    return (
        products_df.selectExpr(
            "string(brand) AS brand",
            f"IF({is_numeric}, split(to_json(price), 'E'), NULL) AS parts",
        )
        .selectExpr(
            "brand",
            "try_cast(replace(parts[0], '.') AS decimal(38,0)) AS digits",
            "coalesce(int(get(parts, 1)), 0) - length(split_part(parts[0], '.', 2)) AS power",
        )
        .groupBy("brand", "power")
        .agg(
            F.count("digits").alias("prices"),
            F.sum(
                expr(
                    f"(digits - digits % {_DIGIT_SPLIT_BASE}) / {_DIGIT_SPLIT_BASE}"
                ).cast("decimal(38,0)")
            ).alias("high"),
            F.sum(expr(f"digits % {_DIGIT_SPLIT_BASE}").cast("decimal(38,0)")).alias(
                "low"
            ),
        )
        .groupBy("brand")
        .agg(
            mean_udf(collect_list(struct("power", "prices", "high", "low"))).alias(
                "avg_price"
            )
        )
        .orderBy(desc_nulls_last("avg_price"))
    )


def report_prices(
    pages_df: DataFrame, output_path: str, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Overwrite ``output_path`` with the extracted products as JSON, and compute the price report from those files."""
    # Allow duplicate JSON keys; otherwise a single product with one would make its whole page fail to parse.
    with settings_applied(
        pages_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        extract_products(pages_df, columns).write.json(output_path, "overwrite")
    return average_price_by_brand(
        pages_df.sparkSession.read.schema("brand variant, price variant").json(
            output_path
        )
    )


def product_price_by_brand(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Return the average price of each brand in the catalogue."""
    return report_prices(
        read_table(spark, data_dir, "product_pages"),
        create_scratch_dir(spark, "products"),
        columns,
    )
