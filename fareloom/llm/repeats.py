"""Find line occurrences that are exact or near duplicates of an earlier line.

An *occurrence* is a row with ``doc_id``, a zero-based ``line_no`` and ``id``, a 64-bit hash of the normalized line.
Lines with equal hashes are treated as identical, so each distinct line is searched and verified only once, no matter
how often it occurs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    split,
    struct,
    transform,
)

from fareloom.llm.buckets import (
    Verifier,
    deduplicate_candidate_buckets,
    find_verified_components,
)
from fareloom.llm.components import assign_component
from fareloom.llm.corpus import hash_join_results, stored
from fareloom.llm.expressions import let


def aggregate_distinct_lines(occurrences: DataFrame, *feature_cols: str) -> DataFrame:
    """Return one row per ``id`` with its ``first`` occurrence, its count of ``occurrences`` and its ``feature_cols``.

    The feature columns must depend only on the line's content.
    """
    aggregations = F.min(struct("doc_id", "line_no")).alias("first"), count("*").alias(
        "occurrences"
    )
    return stored(
        occurrences.groupBy("id", *feature_cols).agg(*aggregations), "distinct_lines"
    )


def _join_line_texts(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``id``, features and ``text`` of distinct lines. Each document is joined and split only once."""
    output_cols = [
        name for name in lines.columns if name not in ("first", "occurrences")
    ]
    lines_by_doc = lines.groupBy("first.doc_id").agg(
        collect_list(struct(*output_cols, "first.line_no")).alias("wanted")
    )

    def attach_text(all_lines: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("text", all_lines[line["line_no"]])
        )

    return (
        hash_join_results(texts, lines_by_doc, "inner")
        .select(inline(let(split("text", "\n"), attach_text)))
        .drop("line_no")
    )


def find_duplicate_occurrences(
    occurrences: DataFrame,
    distinct_lines: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    verifier: Verifier,
) -> DataFrame:
    """Return all but the first occurrence in each connected component of lines.

    ``kept_doc_id`` and ``kept_line_no`` identify the retained occurrence. Two lines are connected if they share a
    bucket in ``candidates``, which has ``(bucket, id)`` rows, and pass the verifier.
    """
    bucket_members = deduplicate_candidate_buckets(candidates)
    candidate_lines = _join_line_texts(
        distinct_lines.join(bucket_members, "id", "left_semi"), texts
    )
    components = stored(
        find_verified_components(bucket_members.join(candidate_lines, "id"), verifier),
        "line_components",
    )
    roots = components.select(
        col("component").alias("id"), lit(True).alias("is_root")
    ).distinct()
    grouped_lines = assign_component(distinct_lines, components, "id", "group").join(
        roots, "id", "left"
    )
    duplicate_lines = stored(
        grouped_lines.where("occurrences > 1 OR group != id OR is_root"),
        "repeated_lines",
    )
    first_occurrences = stored(
        duplicate_lines.groupBy("group").agg(F.min("first").alias("kept")), "kept_lines"
    )
    return (
        occurrences.join(
            duplicate_lines.join(first_occurrences, "group").select("id", "kept"), "id"
        )
        .where(struct("doc_id", "line_no") != col("kept"))
        .selectExpr("*", "kept.doc_id AS kept_doc_id", "kept.line_no AS kept_line_no")
        .drop("id", "kept")
    )
