"""Union DataFrames whose schemas may differ."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def get_common_columns(first_df: DataFrame, *other_dfs: DataFrame) -> list[str]:
    """Return the columns common to all DataFrames, matched case-insensitively, in the order of ``first_df``."""
    column_sets = [{name.lower() for name in df.columns} for df in other_dfs]
    return [
        name
        for name in first_df.columns
        if all(name.lower() in column_set for column_set in column_sets)
    ]


def union_with_source_tag(sources: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the sources on their common columns and append ``tag_col`` with each row's source name."""
    common_cols = get_common_columns(*sources.values())
    return union_all(
        df.select(*common_cols, lit(name).alias(tag_col))
        for name, df in sources.items()
    )
