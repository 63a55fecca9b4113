"""Readers for files without a declared schema: CSV lookup tables, unknown CSV files and JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.ranking import rank_top_n_per_key

# Standard CSV: a header row, quotes escaped by doubling, and leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup_csv(
    spark: SparkSession, path: str, infer_schema: bool = False
) -> DataFrame:
    """Read a lookup CSV with a header. Columns are strings unless ``infer_schema`` is set; empty fields are null."""
    return spark.read.options(
        **CSV_OPTIONS, multiLine=True, inferSchema=infer_schema
    ).csv(path)


def read_first_lines(spark: SparkSession, path: str, num_lines: int) -> DataFrame:
    """Read the first ``num_lines`` non-empty lines of each text file as file_name, line_no and line_text."""
    lines_df = (
        spark.read.text(path)
        .where("value != ''")
        .selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS stretch",
            "monotonically_increasing_id() AS arrival",
            "value AS line_text",
        )
    )
    return rank_top_n_per_key(
        lines_df, ["file_name"], ["stretch", "arrival"], num_lines, "line_no"
    ).drop("stretch", "arrival")


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as a single row with its full contents in ``page_json``."""
    return spark.read.text(path, wholetext=True).toDF("page_json")
