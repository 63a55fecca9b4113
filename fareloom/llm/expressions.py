"""Tokenization and shingling using built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    concat_ws,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``. The default matches tokens separated by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode the ``words`` array into one row per ``shingle`` of ``width`` consecutive words joined by spaces.

    An array shorter than ``width`` produces a single shingle of all its words, and an empty array produces no rows.
    """
    num_shingles = greatest(size("words") - (width - 1), lit(1))
    windows = arrays_zip(
        *(F.slice("words", offset + 1, num_shingles) for offset in range(width))
    )
    word_cols = [f"word_{offset}" for offset in range(width)]
    other_cols = [name for name in df.columns if name != "words"]
    exploded_df = df.select(*other_cols, inline(windows).alias(*word_cols))
    return exploded_df.select(*other_cols, concat_ws(" ", *word_cols).alias("shingle"))
