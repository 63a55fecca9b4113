"""Exact and approximate nearest-neighbour search by cosine similarity.

Question and stored vectors are cogrouped into tiles of bounded size. Each tile is scored by matrix multiplication and
emits only each question's top k, so the full cross join is never materialized. Exact search scans all tiles once.
Approximate search clusters the store into `cells` and joins each question only with its nearest cells.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.folders import materialize
from fareloom.operators.ranking import take_top_n_per_key, rank_top_n_per_key
from fareloom.operators.sizes import broadcast_if_small
from fareloom.retrieval.cells import (
    normalize_vectors,
    fit_centroids,
    find_nearest_cells,
)
from fareloom.retrieval.scoring import top_k_in_tile, top_k_per_question
from fareloom.sources.tables import read_table

DIMENSIONS = 64
TILE_UNITS, TILE_QUESTIONS = 8192, 32_768

_QUESTIONS_PER_BATCH = 128


def filter_valid_vectors(
    rows: DataFrame, key: str, vector_col: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows whose vector is finite, non-zero and of the expected length."""
    # With a null element, array_contains returns null rather than false, so those vectors are filtered out too.
    return rows.selectExpr(f"{key} AS id", f"{vector_col} AS vector").where(
        f"""
        size(vector) = {dimensions} AND NOT array_contains(vector, float('NaN'))
        AND greatest(array_max(vector), -array_min(vector)) NOT IN (0D, double('Infinity'))"""
    )


def choose_cell_count(num_vectors: int) -> int:
    """Return ceil(sqrt(n)) cells: 1,000 for a million vectors, or 100,000 (50 MB of centroids) for ten billion."""
    return math.ceil(math.sqrt(num_vectors))


def choose_probe_count(num_cells: int) -> int:
    """Return the number of cells to probe for about 80% recall on weakly clustered 64-dimensional vectors.

    That is 45% of 45 cells, 18% of 1,000 and 4% of 100,000. Well-clustered vectors need far fewer probes.
    """
    return math.ceil(1.4 * num_cells**0.7)


def _search_tile(
    questions: pa.Table, units: pa.Table, k: int, skip_self: bool, schema: pa.Schema
) -> pa.Table:
    if not questions.num_rows or not units.num_rows:
        return schema.empty_table()
    units = units.sort_by("id")
    question_vectors = normalize_vectors(questions["vector"])
    unit_vectors = normalize_vectors(units["vector"])
    self_indices = np.full(len(question_vectors), -1)
    if skip_self:
        self_indices = (
            pc.index_in(questions["id"], units["id"]).fill_null(-1).to_numpy()
        )
    has_self_match = self_indices >= 0
    matches = []
    for start in range(0, len(question_vectors), _QUESTIONS_PER_BATCH):
        batch = slice(start, start + _QUESTIONS_PER_BATCH)
        scores = question_vectors[batch] @ unit_vectors.T
        scores[has_self_match[batch], self_indices[batch][has_self_match[batch]]] = (
            -np.inf
        )
        row_indices, col_indices = top_k_in_tile(scores, k)
        matches.append((row_indices + start, col_indices))
    row_indices, col_indices = map(np.concatenate, zip(*matches))
    # Recompute each dot product separately so that floating-point rounding does not depend on the tile.
    similarities = (question_vectors[row_indices] * unit_vectors[col_indices]).sum(
        axis=1
    )
    return pa.table(
        [
            questions["id"].take(row_indices),
            units["id"].take(col_indices),
            similarities,
        ],
        schema=schema,
    )


class VectorIndex:
    """A k-nearest-neighbour index over (``id``, ``vector``) rows, queried with questions of the same schema.

    With ``skip_self``, a question never matches the stored vector with the same id.
    """

    def __init__(self, store: DataFrame, k: int = 3, skip_self: bool = False):
        self.spark = store.sparkSession
        self.k = k
        self.skip_self = skip_self
        # Ties go to the smaller id, so only the first k + 1 duplicates of a vector can ever be returned.
        self.units = materialize(
            take_top_n_per_key(store, [col("vector").cast("string")], ["id"], k + 1),
            "vector_index",
        )

    def exact(self, questions: DataFrame) -> DataFrame:
        """Return each question's ``k`` most similar vectors as question_id, match_rank, unit_id and similarity."""
        candidates_df = self._search(
            *(
                df.selectExpr("id", "vector", "0 AS cell")
                for df in (questions, self.units)
            )
        )
        ranked_df = top_k_per_question(
            candidates_df, "question_id", ["unit_id"], self.k
        )
        return ranked_df.select("question_id", "match_rank", "unit_id", "similarity")

    def approximate(
        self, questions: DataFrame, num_probes: int | None = None
    ) -> DataFrame:
        """Like `exact`, but search only each question's ``num_probes`` nearest cells (default: `choose_probe_count`)."""
        candidates_df = self._search(*self.routed(questions, num_probes))
        ranked_df = rank_top_n_per_key(
            candidates_df,
            ["question_id"],
            [desc("similarity"), "unit_id"],
            self.k,
            "match_rank",
        )
        return ranked_df.select("question_id", "match_rank", "unit_id", "similarity")

    def routed(
        self, questions: DataFrame, num_probes: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the questions with one row per probed ``cell``, and the stored vectors with their nearest cell."""
        if not (num_cells := choose_cell_count(self.units.count())):
            return questions.withColumn("cell", lit(0)), self.units.withColumn(
                "cell", lit(0)
            )
        centroids = fit_centroids(self.units, num_cells)

        def assign_cells(rows: DataFrame, num_nearest: int) -> DataFrame:
            assigned_df = materialize(
                rows.withColumn(
                    "cells", find_nearest_cells(self.spark, centroids, num_nearest)
                ),
                "vector_cells",
            )
            return assigned_df.selectExpr("id", "vector", "explode(cells) AS cell")

        return assign_cells(
            questions, num_probes or choose_probe_count(num_cells)
        ), assign_cells(self.units, 1)

    def _search(self, questions_df: DataFrame, units_df: DataFrame) -> DataFrame:
        """Return each question's top candidates per tile, salting both sides to split oversized cells."""
        slices_df = questions_df.groupBy("cell").agg(
            expr(f"int(ceil(count(*) / {TILE_QUESTIONS})) AS slices")
        )
        shards_df = units_df.groupBy("cell").agg(
            expr(f"int(ceil(count(*) / {TILE_UNITS})) AS shards")
        )
        counts_by_cell = slices_df.unionByName(
            shards_df, allowMissingColumns=True
        ).groupBy("cell")
        tiling_df = counts_by_cell.agg(
            F.max("slices").alias("slices"), F.max("shards").alias("shards")
        ).dropna()
        tiling_df = broadcast_if_small(materialize(tiling_df, "tiling"))
        salted_questions_df = questions_df.join(tiling_df, "cell").selectExpr(
            "id",
            "vector",
            "cell",
            "pmod(hash(id), slices) AS slice",
            "explode(sequence(0, shards - 1)) AS shard",
        )
        salted_units_df = units_df.join(tiling_df, "cell").selectExpr(
            "id",
            "vector",
            "cell",
            "pmod(hash(id), shards) AS shard",
            "explode(sequence(0, slices - 1)) AS slice",
        )
        tile_keys = ("cell", "shard", "slice")
        k = self.k
        skip_self = self.skip_self
        match_schema = (
            StructType()
            .add("question_id", salted_questions_df.schema["id"].dataType)
            .add("unit_id", salted_units_df.schema["id"].dataType)
            .add("similarity", "double")
        )
        tiles = salted_questions_df.groupBy(*tile_keys).cogroup(
            salted_units_df.groupBy(*tile_keys)
        )
        return tiles.applyInArrow(
            lambda questions, units: _search_tile(
                questions, units, k, skip_self, to_arrow_schema(match_schema)
            ),
            match_schema,
        )


def _read_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )


def similar_units_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact three nearest neighbours of each stored vector, excluding itself."""
    vectors_df = _read_stored_vectors(spark, data_dir)
    return VectorIndex(vectors_df, skip_self=True).exact(vectors_df)


def similar_units_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three approximate nearest neighbours of each stored vector, excluding itself, with about 80% recall."""
    vectors_df = _read_stored_vectors(spark, data_dir)
    return VectorIndex(vectors_df, skip_self=True).approximate(vectors_df)
