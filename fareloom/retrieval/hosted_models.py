"""Embedding and retrieval-augmented generation with externally hosted models.

A model is any picklable function that maps a list of requests to a list of results, such as a thin client for a
hosted service. Executors call it in parallel on small batches and retry on failure. The two default models are
offline stubs that let the jobs run without a service; they are not language models.
"""

import re
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_type

from fareloom.folders import materialize, create_scratch_dir
from fareloom.operators.sizes import broadcast_if_small, estimate_task_count
from fareloom.retrieval.passages import (
    CHUNK_KEY,
    chunk_documents,
    question_context_retrieval,
)
from fareloom.retrieval.vectors import DIMENSIONS, VectorIndex, filter_valid_vectors
from fareloom.sinks.files import write_report
from fareloom.sources.tables import read_table

Model = Callable[[list], Sequence]

REQUESTS_PER_CALL = 100
# Keep tasks small, because a retried task repeats all of its model calls.
INPUT_BYTES_PER_TASK = 16 * 2**20
RETRY_BACKOFF_SECONDS = (0.5, 2, 10, 30)
PROMPT_INSTRUCTIONS = "Answer the question from the passages alone. If they do not hold the answer, say so."
FALLBACK_ANSWER = "The passages do not hold the answer."


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def hashed_words(texts: list[str]) -> list[np.ndarray]:
    """Embed texts with signed feature hashing of their words. Offline stub for an embedding model."""
    vectors = []
    for text in texts:
        hashes = np.array(
            [zlib.crc32(word.encode()) for word in _words(text)], np.int64
        )
        vector = np.bincount(hashes % DIMENSIONS, 1 - 2 * (hashes >> 31), DIMENSIONS)
        vectors.append((vector / (np.linalg.norm(vector) or 1)).astype(np.float32))
    return vectors


def closest_sentence(prompts: list[dict]) -> list[str]:
    """Return the passage sentence sharing the most words with each question. Offline stub for a chat model."""
    answers = []
    for prompt in prompts:
        question_words = set(_words(prompt["question"] or ""))
        sentences = [
            part.strip()
            for passage in prompt["passages"]
            for part in re.split(r"(?<=[.!?])\s|\n", passage)
        ]
        answers.append(
            max(
                sentences,
                key=lambda sentence: len(question_words & set(_words(sentence))),
                default=FALLBACK_ANSWER,
            )
        )
    return answers


def _call_with_retries(model: Model, requests: list) -> Sequence:
    for delay in RETRY_BACKOFF_SECONDS:
        try:
            return model(requests)
        except OSError:
            time.sleep(delay)
    return model(requests)


def call_model(model: Model, request: Column, result_type: pa.DataType) -> Column:
    """Return the model's result for each row's request, retrying connection errors and timeouts with backoff."""

    @arrow_udf(from_arrow_type(result_type))
    def call_model_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            request_batches = batched(batch.to_pylist(), REQUESTS_PER_CALL)
            yield pa.array(
                [
                    result
                    for requests in request_batches
                    for result in _call_with_retries(model, list(requests))
                ],
                result_type,
            )

    # Spark may evaluate a deterministic UDF more than once, and every model call is billed.
    return call_model_udf.asNondeterministic()(request)


def embed_texts(
    texts: DataFrame, keys: Sequence[str], text_column: str, model: Model
) -> DataFrame:
    """Add an ``embedding`` column, repartitioning first so that a long document does not cause task skew."""
    repartitioned_df = texts.repartition(
        estimate_task_count(texts, INPUT_BYTES_PER_TASK), *keys
    )
    return repartitioned_df.withColumn(
        "embedding", call_model(model, col(text_column), pa.list_(pa.float32()))
    )


def rebuild_embeddings(documents_df: DataFrame, store: str, model: Model) -> DataFrame:
    """Chunk and embed ``documents_df``, overwrite the store's embeddings, and return them."""
    return write_report(
        embed_texts(chunk_documents(documents_df), CHUNK_KEY, "unit_text", model),
        f"{store}/embeddings",
    )


def retrieve_by_embedding(
    questions_df: DataFrame,
    store: str,
    model: Model,
    dimensions: int = DIMENSIONS,
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` nearest chunks for each question, with the same columns as `passages.retrieve_passages`.

    ``model`` must be the same model that embedded the chunks.
    """
    chunks_df = questions_df.sparkSession.read.parquet(f"{store}/embeddings")
    question_vectors_df = materialize(
        embed_texts(questions_df.where("text IS NOT NULL"), ["item_id"], "text", model),
        "question_vectors",
    )
    index = VectorIndex(
        filter_valid_vectors(
            chunks_df.withColumn("unit", struct(*CHUNK_KEY)),
            "unit",
            "embedding",
            dimensions,
        ),
        k,
    )
    matches_df = materialize(
        index.exact(
            filter_valid_vectors(
                question_vectors_df, "item_id", "embedding", dimensions
            )
        ),
        "matches",
    )
    with_text_df = (
        broadcast_if_small(matches_df)
        .select("*", "unit_id.*")
        .join(chunks_df, list(CHUNK_KEY))
    )
    return with_text_df.selectExpr(
        "question_id AS item_id", "match_rank", *CHUNK_KEY, "similarity", "unit_text"
    )


def answer_questions(
    questions_df: DataFrame, matches_df: DataFrame, model: Model
) -> DataFrame:
    """Return each question with its generated ``answer`` and its ``sources`` in rank order.

    The model receives one prompt per question: a dict with ``instructions``, ``question`` and ``passages`` keys.
    """
    ranked_context = expr(
        "sort_array(collect_list(struct(match_rank, doc_id, unit_no, unit_text))) AS context"
    )
    prompt = struct(
        lit(PROMPT_INSTRUCTIONS).alias("instructions"),
        col("text").alias("question"),
        expr("coalesce(context.unit_text, array()) AS passages"),
    )
    sources_expr = "concat_ws(', ', transform(context, unit -> concat(unit.doc_id, '#', unit.unit_no))) AS sources"
    with_context_df = questions_df.join(
        matches_df.groupBy("item_id").agg(ranked_context), "item_id", "left"
    )
    repartitioned_df = with_context_df.repartition(
        estimate_task_count(questions_df, INPUT_BYTES_PER_TASK), "item_id"
    )
    answers_df = repartitioned_df.withColumn(
        "answer", call_model(model, prompt, pa.string())
    )
    return answers_df.selectExpr("item_id", "text AS question", "answer", sources_expr)


def embed_document_units(
    spark: SparkSession, data_dir: str, model: Model = hashed_words
) -> DataFrame:
    """Chunk and embed all documents, and return the stored chunks with their embeddings."""
    return rebuild_embeddings(
        read_table(spark, data_dir, "documents"),
        create_scratch_dir(spark, "store"),
        model,
    )


def embedded_context_retrieval(
    spark: SparkSession, data_dir: str, model: Model = hashed_words
) -> DataFrame:
    """Retrieve the three nearest passages for each question, embedding both with the same model."""
    store = create_scratch_dir(spark, "store")
    rebuild_embeddings(read_table(spark, data_dir, "documents"), store, model)
    return retrieve_by_embedding(read_table(spark, data_dir, "benchmark"), store, model)


def answer_with_context(
    spark: SparkSession, data_dir: str, model: Model = closest_sentence
) -> DataFrame:
    """Answer each question from its top three passages. The answers are persisted to avoid repeated model calls."""
    questions_df = read_table(spark, data_dir, "benchmark")
    matches_df = question_context_retrieval(spark, data_dir)
    return write_report(
        answer_questions(questions_df, matches_df, model),
        create_scratch_dir(spark, "answers"),
    )
