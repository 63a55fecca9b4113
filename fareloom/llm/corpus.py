"""Utilities for document tables: deduplicating by id, applying filters and edits, and materializing intermediates.

All operators follow these *corpus rules*:

- A document is identified by its id. Rows with a null id are dropped. Rows that share an id are deduplicated,
  keeping the one whose text sorts last.
- Null text is treated as an empty string. Text is never truncated.
- Ties between documents are broken by ascending id.
- An empty input produces an empty result with the usual schema.
- Extra columns never affect results, whatever their names and values. Functions that return documents preserve them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from fareloom.folders import materialize
from fareloom.llm.expressions import let
from fareloom.operators.sizes import MAX_TASKS, broadcast_if_small
from fareloom.session import settings_applied

MIN_BYTES_PER_TASK = 2**22
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def _estimate_input_bytes(df: DataFrame) -> int:
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        plan_leaves.apply(i).stats().sizeInBytes() for i in range(plan_leaves.size())
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss, and clean up its shuffle files.

    Shuffle partitions are sized for the full corpus, but many steps read only a small fraction of it. To avoid
    writing many small files, the number of write tasks is capped by input size. The cap is at least two per core.
    """
    spark = df.sparkSession
    num_tasks = max(
        _estimate_input_bytes(df) // MIN_BYTES_PER_TASK,
        2 * spark.sparkContext.defaultParallelism,
    )
    with settings_applied(spark, _MATERIALIZE_CONF):
        return materialize(
            df.coalesce(num_tasks) if num_tasks < MAX_TASKS else df, label
        )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null ids and keep the row whose content sorts last per id. Content is shuffled only if duplicates exist."""
    valid_df = df.where(col(id_col).isNotNull())
    if (
        valid_df.groupBy(id_col)
        .agg(count("*").alias("rows"))
        .where("rows > 1")
        .isEmpty()
    ):
        return valid_df
    row_struct = struct(*map(_quoted_column, df.columns))
    ranked = valid_df.select(
        id_col,
        row_struct.alias("row"),
        struct(content_col, to_json(row_struct)).alias("rank"),
    )
    return (
        ranked.groupBy(id_col).agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row per document with ``doc_id`` cast to long, a non-null ``text`` and any extra columns."""
    doc_id = col("doc_id").cast("long")
    text = coalesce("text", lit(""))
    return deduplicate_by_id(docs).select(
        doc_id.alias("doc_id"), text.alias("text"), *extra_cols
    )


def hash_join_results(
    texts: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join texts to at most one result row each, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(results.hint("shuffle_hash"), "doc_id", how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    excluded_ids = stored(excluded.select("doc_id"), "unwanted")
    retained_docs = deduplicate_by_id(docs).join(
        broadcast_if_small(excluded_ids), "doc_id", "left_anti"
    )
    return retained_docs.select(*map(_quoted_column, docs.columns))


def remove_lines_from_text(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given zero-based indices. The text is unchanged if ``line_indices`` is null."""

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), line_indices)
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    return when(
        size(line_indices) > 0, let(split(text, "\n"), join_retained_lines)
    ).otherwise(text)


def apply_line_removals(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return only the documents listed in ``edits``, dropping their ``removed_lines`` and preserving all columns.

    The ``n_chars`` column is recomputed if present.
    """
    join_condition = col("doc.doc_id") == col("edit.doc_id")
    joined = (
        deduplicate_by_id(docs)
        .alias("doc")
        .join(edits.hint("shuffle_hash").alias("edit"), join_condition)
    )
    text = remove_lines_from_text(col("doc.text"), col("edit.removed_lines")).alias(
        "text"
    )
    edited = joined.select(
        *(
            text if name == "text" else _quoted_column(name, "doc.")
            for name in docs.columns
        )
    )
    if "n_chars" not in docs.columns:
        return edited
    return edited.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``doc_id`` hashes. The sample is independent of partitioning."""
    normalized_hash = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    oversample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return stored(
        df.where(normalized_hash < oversample_fraction)
        .orderBy(normalized_hash, "doc_id")
        .limit(max_rows),
        "sample",
    )


def _quoted_column(name: str, qualifier: str = "") -> Column:
    return col(f"{qualifier}`{name.replace('`', '``')}`")
