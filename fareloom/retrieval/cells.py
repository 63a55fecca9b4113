"""Partition vectors into inverted file (IVF) cells using spherical k-means over the full dataset."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    expr,
    lit,
    posexplode,
    sqrt,
    xxhash64,
)

KMEANS_ITERATIONS = 3
_MAX_SCORES_PER_BATCH = 2**22
# Unit vectors are quantized to integers before summing, so the centroids do not depend on row order.
_QUANTIZATION_SCALE = 2**20


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one L2-normalized vector per row."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_nearest_cells(spark: SparkSession, centroids: np.ndarray, k: int) -> Column:
    """Return the indices of the ``k`` centroids nearest to each value of the ``vector`` column."""
    broadcast_centroids, k = spark.sparkContext.broadcast(centroids), min(
        k, len(centroids)
    )
    block_size = max(_MAX_SCORES_PER_BATCH // len(centroids), 1)

    @arrow_udf("array<int>")
    def nearest_cells_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            scores = (
                normalize_vectors(vectors.slice(start, block_size))
                @ broadcast_centroids.value.T
                for start in range(0, len(vectors), block_size)
            )
            cell_ids = np.concatenate(
                [
                    np.argpartition(-block, k - 1)[:, :k].astype(np.int32)
                    for block in scores
                ]
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * k, cell_ids.ravel()
            )

    return nearest_cells_udf("vector")


def fit_centroids(vectors_df: DataFrame, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` centroids to a non-empty DataFrame with ``id`` and ``vector`` columns.

    Centroids are initialized from the vectors with the lowest ID hashes. Each iteration assigns and sums all vectors
    in Spark and collects only the per-cell sums. A cell whose vectors sum to zero keeps its previous centroid.
    """
    centroids = normalize_vectors(
        vectors_df.orderBy(xxhash64("id"), "id").limit(num_cells).toArrow()["vector"]
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    for _ in range(KMEANS_ITERATIONS):
        nearest_cell = find_nearest_cells(vectors_df.sparkSession, centroids, 1)[0]
        assigned_df = vectors_df.select(
            nearest_cell.alias("cell"), norm.alias("length"), "vector"
        )
        elements_df = assigned_df.select(
            "cell", "length", posexplode("vector").alias("axis", "element")
        )
        cell_sums = (
            elements_df.groupBy("cell", "axis")
            .agg(expr(f"sum(bigint(element / length * {_QUANTIZATION_SCALE}))"))
            .toArrow()
        )
        cell_ids, dims, sums = (column.to_numpy() for column in cell_sums.columns)
        centroids[cell_ids, dims] = centroids[cell_ids, dims] / 2 + sums
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids
