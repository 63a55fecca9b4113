"""Skew-resistant duplicate key audits. No step collects all rows of a key in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, xxhash64

from fareloom.folders import materialize
from fareloom.operators.sizes import broadcast_if_small, is_broadcastable


def find_duplicate_candidates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the key columns of every row whose key may be duplicated.

    The result can include false positives, so it needs an exact count afterwards. For large tables, only an 8-byte
    hash of each key is shuffled to filter out unique keys.
    """
    keys_df = df.select(*key_cols)
    key_hash = xxhash64(*key_cols)
    if is_broadcastable(df):
        return keys_df
    duplicate_hashes_df = (
        keys_df.groupBy(key_hash.alias("_hash"))
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
        .drop("_rows")
    )
    return keys_df.join(
        broadcast_if_small(materialize(duplicate_hashes_df, "shared_hashes")),
        key_hash == col("_hash"),
        "left_semi",
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and ``distinct_rows``, which is 1 for exact duplicates."""
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key_cols)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .where("row_count > 1")
    )


def find_key_collisions(
    df: DataFrame, key_cols: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return keys whose rows differ in ``compare_cols``, with the number of variants a merge would drop.

    A monthly insert-only merge keeps only the variants from a key's first ``file_month``.
    """
    return (
        df.groupBy(*key_cols, *compare_cols)
        .agg(count("*").alias("copies"), F.min("file_month").alias("first_seen"))
        .groupBy(*key_cols, "first_seen")
        .agg(F.sum("copies").alias("copies"), count("*").alias("new_variants"))
        .groupBy(*key_cols)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("new_variants").alias("variants"),
            F.min("first_seen").alias("first_month"),
            (F.sum("new_variants") - min_by("new_variants", "first_seen")).alias(
                "variants_lost"
            ),
        )
        .where("variants > 1")
    )
