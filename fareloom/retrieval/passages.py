"""A store of overlapping document chunks (passages), with exact retrieval by cosine similarity of word counts.

A *posting* is a word in a chunk together with its count. Postings are joined to the questions' words, so a question
is scored only against chunks that share a word with it. They are partitioned by chunk rather than by word to avoid
skew from common words. Each task aggregates the scores of its own chunks and emits only its top k per question.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lower, regexp_replace

from fareloom.folders import materialize, create_scratch_dir
from fareloom.operators.sizes import broadcast_if_small, estimate_task_count
from fareloom.retrieval.scoring import top_k_per_question
from fareloom.retrieval.shortlist import shortlist
from fareloom.sinks.files import write_report
from fareloom.sources.tables import read_table

UNIT_SIZE, UNIT_OVERLAP = 1000, 200
CHUNK_KEY = ("doc_id", "unit_no")
VECTOR_BYTES_PER_TASK = 8 * 2**20

# Counting words costs far more than reading them, so use small row groups to split even one file across many tasks.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2 * 2**20}


def chunk_documents(
    documents: DataFrame, size: int = UNIT_SIZE, overlap: int = UNIT_OVERLAP
) -> DataFrame:
    """Split each ``text`` into chunks of ``size`` code points, each overlapping the previous one by ``overlap``.

    A single regex pass finds all chunks. Taking substrings would rescan the text from the start for each chunk.
    """
    if not 0 <= overlap < size:
        raise ValueError("the overlap must be smaller than the unit size")
    stride = size - overlap
    # Capture a chunk and advance one stride, at the start of the text or wherever more than the overlap remains.
    chunk_pattern = (
        rf"(?s)\G(?:\A|(?=.{{{overlap + 1}}}))(?=(.{{1,{size}}}+)).{{1,{stride}}}+"
    )
    return (
        documents.selectExpr(
            "doc_id",
            f"posexplode_outer(regexp_extract_all(text, r'{chunk_pattern}')) AS (unit_no, unit_text)",
        )
        .where("unit_no IS NOT NULL")
        .selectExpr(*CHUNK_KEY, f"unit_no * {stride}L AS start_char", "unit_text")
    )


def _count_words(texts: pa.Array) -> pa.Array:
    """Return the distinct words of each space-separated text, their counts, and the L2 norm of the counts."""
    tokens = pc.split_pattern(texts, " ")
    encoded_tokens = tokens.flatten().dictionary_encode()
    vocab_size = len(encoded_tokens.dictionary)
    row_word_keys = (
        pc.list_parent_indices(tokens).to_numpy() * vocab_size
        + encoded_tokens.indices.to_numpy()
    )
    is_word = pc.not_equal(tokens.flatten(), "").to_numpy(zero_copy_only=False)
    unique_keys, counts = np.unique(row_word_keys[is_word], return_counts=True)
    row_indices, word_indices = np.divmod(unique_keys, vocab_size)
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    columns = {
        "words": pa.ListArray.from_arrays(
            offsets, encoded_tokens.dictionary.take(word_indices)
        ),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        "norm": pa.array(np.sqrt(np.bincount(row_indices, counts**2, len(texts)))),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def build_word_vectors(texts: DataFrame, keys: tuple[str, ...], text: str) -> DataFrame:
    """Compute each text's ``words`` (lowercased runs of letters), ``counts`` and L2 ``norm`` without a shuffle."""
    count_words_udf = arrow_udf(
        _count_words, "words array<string>, counts array<int>, norm double"
    )
    normalized_text = lower(regexp_replace(text, r"[^\p{L} ]++", " "))
    return texts.select(*keys, count_words_udf(normalized_text).alias("vector")).select(
        *keys, "vector.*"
    )


def _build_postings(
    vectors: DataFrame, keys: tuple[str, ...], prefix: str
) -> DataFrame:
    explode_expr = f"inline(arrays_zip(words, counts)) AS (word, {prefix}_count)"
    return vectors.selectExpr(*keys, f"norm AS {prefix}_norm", explode_expr)


def best_matches(asked: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` chunks per question, given materialized question postings (``asked``) and chunk vectors.

    If the question postings are too large to broadcast, the join shuffles by word and Spark splits skewed partitions.
    """
    chunk_postings_df = _build_postings(
        vectors.repartition(
            estimate_task_count(vectors, VECTOR_BYTES_PER_TASK), *CHUNK_KEY
        ),
        CHUNK_KEY,
        "unit",
    )
    scores_df = (
        chunk_postings_df.join(broadcast_if_small(asked), "word")
        .groupBy(*CHUNK_KEY, "item_id")
        .agg(
            expr(
                "sum(bigint(unit_count) * question_count) / max(unit_norm * question_norm) AS similarity"
            )
        )
    )
    return top_k_per_question(scores_df, "item_id", CHUNK_KEY, k)


def rebuild_chunks(
    documents: DataFrame, store: str, with_vectors: bool = False
) -> DataFrame:
    """Overwrite the store's chunks with those of ``documents``, and return them.

    If ``with_vectors`` is set, each chunk's word counts are computed in the same pass and stored with its text.
    """
    chunks_df = chunk_documents(documents)
    if with_vectors:
        chunks_df = build_word_vectors(chunks_df, tuple(chunks_df.columns), "unit_text")
    return write_report(chunks_df, f"{store}/units", **_SMALL_ROW_GROUP_OPTIONS)


def rebuild_store(documents: DataFrame, store: str) -> None:
    """Overwrite the store's chunks, their word vectors and the list of duplicate document IDs."""
    rebuild_chunks(documents, store, with_vectors=True)
    write_report(
        documents.groupBy("doc_id").count().where("count > 1").select("doc_id"),
        f"{store}/repeated_ids",
    )


def retrieve_passages(questions: DataFrame, store: str, k: int = 3) -> DataFrame:
    """For each question (``item_id``, ``text``), return the ``k`` most similar chunks that share a word with it."""
    spark = questions.sparkSession
    question_postings_df = materialize(
        _build_postings(
            build_word_vectors(questions, ("item_id",), "text"),
            ("item_id",),
            "question",
        ),
        "asked",
    )
    chunks_df = spark.read.parquet(f"{store}/units")
    duplicate_ids_df = spark.read.schema(chunks_df.select("doc_id").schema).parquet(
        f"{store}/repeated_ids"
    )
    candidates_df = shortlist(
        chunks_df, CHUNK_KEY, duplicate_ids_df, question_postings_df, k
    )
    # Materialize the matches so their size is known. If small, they are broadcast to avoid shuffling the chunk text.
    matches_df = materialize(
        best_matches(question_postings_df, candidates_df, k), "matches"
    )
    with_text_df = broadcast_if_small(matches_df).join(candidates_df, list(CHUNK_KEY))
    return with_text_df.select(
        "item_id", "match_rank", *CHUNK_KEY, "similarity", "unit_text"
    )


def document_store_rebuild(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Split all documents into overlapping chunks and write them to the store, replacing any existing chunks."""
    return rebuild_chunks(
        read_table(spark, data_dir, "documents"),
        store or create_scratch_dir(spark, "store"),
    )


def question_context_retrieval(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rebuild the store from the documents and retrieve the top three passages for each question."""
    store = store or create_scratch_dir(spark, "store")
    rebuild_store(read_table(spark, data_dir, "documents"), store)
    return retrieve_passages(read_table(spark, data_dir, "benchmark"), store)
