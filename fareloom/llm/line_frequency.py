"""Quality filters that detect boilerplate lines by per-host frequency and flag documents that are mostly boilerplate.

Uses only built-in Spark functions. The assessment shuffles line hashes, never the document text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fareloom.llm.corpus import stored, select_texts, apply_line_removals
from fareloom.llm.expressions import WORD_PATTERN, let, extract_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for the line-level and document-level quality filters.

    A line is boilerplate if it appears in more than both ``line_documents`` and ``line_share`` of its host's documents.
    A document is flagged ``depleted`` if removing boilerplate drops more than ``removed_share`` of its letters or
    leaves fewer than ``min_letters``. It fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``repeat_percent`` percent of its words are in repeated windows.
    """

    line_documents: int = 5
    line_share: float = 0.01
    removed_share: float = 0.5
    min_letters: int = 50
    min_words: int = 20
    repeat_percent: int = 30


def _all_windows_distinct(words: Column) -> Column:
    """Check whether all window hashes are distinct, which cheaply rules out repeated windows."""
    hashes = words
    for step in (1, 2, 4):
        hashes = let(
            hashes,
            lambda prev: zip_with(
                prev, F.slice(prev, step + 1, size(prev)), _hash_pair
            ),
        )
    num_windows = size(words) - (WINDOW_WORDS - 1)
    return size(array_distinct(F.slice(hashes, 1, num_windows))) == num_windows


def _hash_pair(left: Column, right: Column) -> Column:
    return xxhash64(left, right)


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def build_window(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["phrase"].isin(
                get(sorted_windows, i - 1)["phrase"],
                get(sorted_windows, i + 1)["phrase"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    windows = transform(sequence(lit(0), size(words) - WINDOW_WORDS), build_window)
    num_repeated = let(
        let(sort_array(windows), find_duplicate_starts), count_covered_words
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(_all_windows_distinct(words), 0)
        .otherwise(num_repeated)
    )


def compute_text_stats(text: Column) -> Column:
    """Return a generator expression that computes per-text statistics.

    It produces the columns ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    """
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats_struct(words: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_window_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    return inline(transform(array(extract_words(text)), build_stats_struct))


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Hash every line that contains letters, ignoring case, digits and punctuation."""
    normalized_lines = split(
        regexp_replace(lower("text"), r"[^\p{L}\p{M}\n]+", ""), "\n"
    )
    lines = texts.select(
        "doc_id", "host", "text", xxhash64("text").alias("content")
    ).select(
        "doc_id",
        "host",
        "content",
        posexplode(normalized_lines).alias("line_no", "letters"),
    )
    return lines.where("letters != ''").withColumns(
        {"line": xxhash64("host", "letters"), "letters": length("letters")}
    )


def _find_boilerplate_lines(lines: DataFrame, limits: FilterThresholds) -> DataFrame:
    host_counts = lines.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("content").alias("documents")
    )
    frequent_lines = line_counts.where(col("documents") > limits.line_documents).join(
        stored(host_counts, "hosts"), "host"
    )
    return frequent_lines.where(
        col("documents") > limits.line_share * col("host_documents")
    ).select("line", "documents")


def assess(
    docs: DataFrame,
    host: str | Column = "source",
    limits: FilterThresholds = FilterThresholds(),
) -> DataFrame:
    """Evaluate the quality filters for each document.

    Returns the `compute_text_stats` columns, ``base_failed``, ``kept``, ``depleted`` and zero-based ``removed_lines``.

    ``host`` is a column or an expression, such as the host part of a URL; null is treated as a separate host. Exact
    duplicates count as one document, so duplication alone does not make a text boilerplate. Lines without letters are
    never removed. Null and empty texts have zero counts and fail the base rules. See `corpus` for input requirements.
    """
    texts = select_texts(docs, xxhash64(host).alias("host"))
    lines = stored(_hash_lines(texts), "lines")
    is_boilerplate = col("documents").isNotNull()
    removal_stats = (
        lines.join(
            stored(_find_boilerplate_lines(lines, limits), "boilerplate"),
            "line",
            "left",
        )
        .groupBy("doc_id")
        .agg(
            F.sum("letters").alias("letters"),
            F.sum(when(is_boilerplate, col("letters"))).alias("lost"),
            sort_array(collect_list(when(is_boilerplate, col("line_no")))).alias(
                "removed_lines"
            ),
        )
        .where("lost > 0")
    )
    n_removed = col("lost")
    n_letters = col("letters")
    n_words = col("n_words")
    is_depleted = (
        (n_removed > limits.removed_share * n_letters)
        | (n_letters - n_removed < limits.min_letters)
    ).eqNullSafe(True)
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.repeat_percent * n_words
    )
    text_stats = texts.select("doc_id", compute_text_stats(col("text")))
    return text_stats.join(stored(removal_stats, "losses"), "doc_id", "left").select(
        *text_stats.columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )


def apply_quality_filters(
    docs: DataFrame,
    host: str | Column = "source",
    limits: FilterThresholds = FilterThresholds(),
) -> DataFrame:
    """Return the documents that pass `assess`, with all columns preserved and boilerplate lines removed."""
    passing_docs = (
        assess(docs, host, limits).where("kept").select("doc_id", "removed_lines")
    )
    return apply_line_removals(docs, stored(passing_docs, "kept"))
