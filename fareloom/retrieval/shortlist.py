"""Prune passages that cannot be in any question's top k while scanning the store.

A passage outside its own batch's top ``k`` for every question cannot be in the global top ``k``, so pruning loses no
matches. Only the remaining passages need to be shuffled and joined with the question terms.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fareloom.folders import materialize
from fareloom.operators.sizes import estimate_size_bytes, is_broadcastable
from fareloom.retrieval.scoring import top_k_in_tile

# Limit the size of the question postings, because they are sent to every task.
MAX_QUESTION_BYTES = 2**20
# Half of Spark's default Arrow batch size. Above this, pruning may remove too little of each batch.
MAX_MATCHES = 5000

QuestionTerms = list[tuple[str, int, float]]


def _build_inverted_index(
    batch: pa.RecordBatch, words: set[str]
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Map each of ``words`` found in the batch to its row indices and per-row term counts."""
    word_lists = batch["words"]
    counts = batch["counts"].flatten().cast(pa.int64())
    postings = pa.table(
        {
            "word": word_lists.flatten(),
            "row": pc.list_parent_indices(word_lists),
            "count": counts,
        }
    )
    matching_postings = postings.filter(
        pc.is_in(postings["word"], pa.array(words, pa.string()))
    )
    by_word = matching_postings.group_by("word", use_threads=False).aggregate(
        [("row", "list"), ("count", "list")]
    )
    return {
        word.as_py(): (row_indices.values.to_numpy(), counts.values.to_numpy())
        for word, row_indices, counts in zip(
            by_word["word"], by_word["row_list"], by_word["count_list"]
        )
    }


def _select_candidates(
    batch: pa.RecordBatch, questions: Sequence[QuestionTerms], k: int
) -> pa.RecordBatch:
    """Return all units flagged ``repeated``, plus each question's top ``k`` among the remaining units."""
    is_duplicate = batch["repeated"].to_numpy(zero_copy_only=False)
    unit_norms = batch["norm"].to_numpy()
    inverted_index = _build_inverted_index(
        batch, {word for question in questions for word, _, _ in question}
    )
    keep_mask = is_duplicate.copy()
    for question in questions:
        dot_products = np.zeros(len(batch))
        question_norms = np.zeros(len(batch))
        for word, count, norm in question:
            if word in inverted_index:
                row_indices, counts = inverted_index[word]
                dot_products[row_indices] += count * counts
                question_norms[row_indices] = np.maximum(
                    question_norms[row_indices], norm
                )
        candidates = np.flatnonzero((dot_products > 0) & ~is_duplicate)
        if len(candidates):
            similarities = dot_products[candidates] / (
                unit_norms[candidates] * question_norms[candidates]
            )
            _, top_indices = top_k_in_tile(similarities[np.newaxis], k)
            keep_mask[candidates[top_indices]] = True
    return batch.filter(pa.array(keep_mask))


def shortlist(
    units_df: DataFrame,
    key: Sequence[str],
    duplicate_ids_df: DataFrame,
    question_postings_df: DataFrame,
    k: int,
) -> DataFrame:
    """Prune stored units to a superset of each question's top ``k``. Return all units if there are too many questions.

    Ties go to the smaller ``key``. Units of documents that share an id are scored together and may span batches, so
    units whose document id is in ``duplicate_ids_df`` are never pruned.
    """
    if estimate_size_bytes(
        question_postings_df
    ) > MAX_QUESTION_BYTES or not is_broadcastable(duplicate_ids_df):
        return units_df
    terms_by_question = defaultdict(list)
    for posting in question_postings_df.collect():
        terms_by_question[posting.item_id].append(
            (posting.word, posting.question_count, posting.question_norm)
        )
    if not 0 < len(terms_by_question) * k <= MAX_MATCHES:
        return units_df

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(
                [(name, "ascending") for name in key], null_placement="at_start"
            )
            yield _select_candidates(
                sorted_batch, list(terms_by_question.values()), k
            ).drop_columns("repeated")

    flags_df = broadcast(
        duplicate_ids_df.selectExpr("doc_id AS repeated_id", "true AS repeated")
    )
    flagged_df = (
        units_df.join(flags_df, expr("doc_id <=> repeated_id"), "left")
        .drop("repeated_id")
        .fillna({"repeated": False})
    )
    return materialize(
        flagged_df.mapInArrow(prune_batches, units_df.schema), "shortlist"
    )
