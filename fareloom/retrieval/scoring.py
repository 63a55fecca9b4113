"""Top-k selection per question, first within each tile of the similarity matrix and then across tiles."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rint

from fareloom.operators.ranking import rank_top_n_per_key

# Round similarities to nine decimal places so that floating-point noise does not affect the ranking.
SIMILARITY_ROUNDING_SCALE = 1e9


def top_k_in_tile(similarities: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` entries, skipping -inf. Ties go to the lowest column."""
    scores = np.rint(similarities * SIMILARITY_ROUNDING_SCALE)
    row_indices = np.arange(len(similarities))
    top_indices = np.empty((k, len(row_indices)), np.int64)
    is_match = np.empty((k, len(row_indices)), bool)
    for rank in range(k):
        top_indices[rank] = scores.argmax(axis=1)
        is_match[rank] = scores[row_indices, top_indices[rank]] > -np.inf
        scores[row_indices, top_indices[rank]] = -np.inf
    return np.nonzero(is_match)[1], top_indices[is_match]


def top_k_per_question(
    candidates_df: DataFrame, question_col: str, unit_cols: Sequence[str], k: int
) -> DataFrame:
    """Return each question's ``k`` most similar candidates with a ``match_rank``, breaking ties by ``unit_cols``."""
    score = rint(col("similarity") * SIMILARITY_ROUNDING_SCALE)
    return rank_top_n_per_key(
        candidates_df, [question_col], [score.desc(), *unit_cols], k, "match_rank"
    )
