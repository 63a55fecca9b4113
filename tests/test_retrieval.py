"""Tests for passage and vector search, checked against brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, randn

from fareloom.operators import sizes
from fareloom.retrieval import (
    hosted_models,
    passages,
    passages_sql,
    shortlist,
    vectors,
    vectors_sql,
)
from fareloom.session import settings_applied
from fareloom.sources.tables import create_dataframe, read_table
from tests.comparing import assert_same_rows, collect_sorted_rows, run_duckdb_query

# Synthetic documents and questions.
DOCUMENTS = [
    (1, "Green cabs serve the outer districts. Yellow cabs wait at the airport."),
    (2, "Tolls are extra."),
]
QUESTIONS = [(1, "Which cabs wait at the airport?"), (2, "Zebras?"), (3, None)]


def test_chunks_reconstruct_original_text(spark):
    texts = [("a🚕\n" * 20)[:length] for length in range(40)]
    chunks_df = passages.chunk_documents(
        create_dataframe(spark, enumerate(texts), "doc_id int, text string"),
        size=10,
        overlap=3,
    )
    reconstructed = [""] * len(texts)
    for doc_id, chunk_index, start, text in collect_sorted_rows(chunks_df):
        assert text == texts[doc_id][start : start + 10] and (
            chunk_index == 0 or len(text) > 3
        )
        reconstructed[doc_id] += text[3:] if chunk_index else text
    assert reconstructed == texts


def test_rebuild_overwrites_previous_store(spark, tmp_path):
    for document in DOCUMENTS:
        passages.rebuild_store(
            create_dataframe(spark, [document], "doc_id bigint, text string"),
            str(tmp_path),
        )
    questions_df = create_dataframe(
        spark, [(1, "cabs and tolls")], "item_id bigint, text string"
    )
    assert collect_sorted_rows(
        passages.retrieve_passages(questions_df, str(tmp_path)), "doc_id"
    ) == [(2,)]


def test_passage_search_is_exact_across_many_tasks_without_broadcast(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(passages, "VECTOR_BYTES_PER_TASK", 20_000)
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    expected = run_duckdb_query(data_dir, passages_sql.TOP_PASSAGES_SQL)
    assert_same_rows(passages.question_context_retrieval(spark, data_dir), expected)


def test_store_is_not_scanned_on_build_and_scanned_once_on_search(
    spark, tmp_path, files_read
):
    passages.rebuild_store(
        create_dataframe(spark, DOCUMENTS, "doc_id bigint, text string"), str(tmp_path)
    )
    assert files_read == []
    matches_df = passages.retrieve_passages(
        create_dataframe(spark, QUESTIONS, "item_id bigint, text string"), str(tmp_path)
    )
    assert collect_sorted_rows(matches_df, "doc_id", "unit_text") == DOCUMENTS[:1]
    assert {
        files_read.count(file) for file in files_read if f"{tmp_path}/units" in file
    } == {1}


def test_only_top_k_candidates_are_scored_when_duplicates_tie(
    spark, tmp_path, monkeypatch
):
    duplicates_df = create_dataframe(
        spark, [(50 - i, "cabs wait") for i in range(50)], "doc_id bigint, text string"
    ).coalesce(1)
    passages.rebuild_store(duplicates_df, str(tmp_path))
    scored_dfs = []
    original_best_matches = passages.best_matches
    monkeypatch.setattr(
        passages,
        "best_matches",
        lambda questions_df, chunks_df, k: scored_dfs.append(chunks_df)
        or original_best_matches(questions_df, chunks_df, k),
    )
    passages.retrieve_passages(
        create_dataframe(spark, QUESTIONS, "item_id bigint, text string"), str(tmp_path)
    )
    assert collect_sorted_rows(scored_dfs[0], "doc_id") == [(1,), (2,), (3,)]


def test_shortlist_preserves_matches_with_null_or_duplicate_ids_and_empty_texts(
    spark, tmp_path, monkeypatch
):
    # Generate synthetic texts from a small vocabulary so that many scores tie.
    rng = np.random.default_rng(3)
    texts = [
        " ".join(rng.choice(list("abcdef"), rng.integers(1, 6))) for _ in range(90)
    ]
    edge_cases = [
        (None, "a"),
        (80, None),
        (81, ""),
        (82, "12 ?"),
        (83, "g"),
        (84, "g h"),
        (83, "g" + " z" * 9),
    ]
    documents = [
        *zip(rng.permutation(70).tolist(), texts),
        *edge_cases,
        (5, texts[0]),
        (85, "b y"),
        (85, "b y"),
    ]
    questions = [
        *enumerate(texts[70:]),
        *edge_cases,
        (0, "g g h"),
        (None, "c"),
        (90, "a"),
        (91, "b"),
        (92, "g"),
    ]
    passages.rebuild_store(
        create_dataframe(spark, documents, "doc_id bigint, text string").coalesce(1),
        str(tmp_path),
    )
    questions_df = create_dataframe(spark, questions, "item_id bigint, text string")
    for k, batch_size in ((1, 1000), (3, 13)):
        with settings_applied(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
        ):
            actual = collect_sorted_rows(
                passages.retrieve_passages(questions_df, str(tmp_path), k)
            )
        with monkeypatch.context() as patch:
            patch.setattr(shortlist, "MAX_MATCHES", 0)
            assert actual == collect_sorted_rows(
                passages.retrieve_passages(questions_df, str(tmp_path), k)
            )
        assert [row[2:5] for row in actual if row[:2] == (91, 1)] == [
            (85, 0, pytest.approx(2**0.5))
        ] * 2


@pytest.mark.parametrize(
    ("documents", "questions"),
    [([], QUESTIONS), ([(1, "?")], QUESTIONS), (DOCUMENTS, [])],
)
def test_no_matches_when_documents_or_questions_have_no_words(
    spark, tmp_path, documents, questions
):
    passages.rebuild_store(
        create_dataframe(spark, documents, "doc_id bigint, text string"), str(tmp_path)
    )
    assert (
        collect_sorted_rows(
            passages.retrieve_passages(
                create_dataframe(spark, questions, "item_id bigint, text string"),
                str(tmp_path),
            )
        )
        == []
    )


def test_vector_search_is_exact_when_oversized_cells_are_split(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(vectors, "TILE_UNITS", 8)
    monkeypatch.setattr(vectors, "TILE_QUESTIONS", 200)
    expected = run_duckdb_query(data_dir, vectors_sql.THREE_NEAREST_VECTORS_SQL)
    assert_same_rows(vectors.similar_units_top3(spark, data_dir), expected)


def test_exact_search_matches_brute_force_on_tight_clusters(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(12, 8)).repeat(50, axis=0) + rng.normal(0, 0.1, (600, 8))
    vectors_df = create_dataframe(
        spark, enumerate(points.tolist()), "id bigint, vector array<double>"
    )
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected_neighbours = np.argsort(-normalized @ normalized.T, axis=1)[:, 1:4]
    actual_df = vectors.VectorIndex(vectors_df, skip_self=True).exact(vectors_df)
    assert [
        neighbour_id for _, _, neighbour_id, _ in collect_sorted_rows(actual_df)
    ] == expected_neighbours.ravel().tolist()


@pytest.mark.parametrize(("count", "matches"), [(0, 0), (1, 0), (2, 2)])
def test_index_smaller_than_k_returns_all_neighbours(spark, count, matches):
    vectors_df = create_dataframe(
        spark,
        [(1, [1.0, 0.0]), (2, [-1.0, 0.0])][:count],
        "id bigint, vector array<float>",
    )
    index = vectors.VectorIndex(vectors_df, skip_self=True)
    assert (
        index.exact(vectors_df).count()
        == index.approximate(vectors_df).count()
        == matches
    )


def test_approximate_search_scores_smaller_fraction_of_pairs_as_index_grows(spark):
    scored_fractions = []
    for size in (400, 20_000):
        vectors_df = spark.range(size).select(
            "id", array(*(randn(seed) for seed in range(0, 800, 100))).alias("vector")
        )
        routed_dfs = vectors.VectorIndex(vectors_df).routed(vectors_df)
        probes_per_cell, vectors_per_cell = (
            dict(df.groupBy("cell").count().collect()) for df in routed_dfs
        )
        scored_fractions.append(
            sum(
                probes_per_cell[cell] * vectors_per_cell[cell]
                for cell in vectors_per_cell
            )
            / size**2
        )
    assert scored_fractions[1] < 0.65 * scored_fractions[0]


def test_approximate_search_meets_recall_target_with_exact_cosine_similarity(
    spark, data_dir
):
    exact_pdf = run_duckdb_query(
        data_dir, vectors_sql.THREE_NEAREST_VECTORS_SQL
    ).to_pandas()
    third_best_similarity = exact_pdf.groupby("question_id").similarity.min()
    embeddings_by_id = dict(
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = collect_sorted_rows(vectors.similar_units_approx(spark, data_dir))
    assert sum(
        similarity >= third_best_similarity[question_id] - 1e-9
        for question_id, *_, similarity in actual
    ) >= 0.7 * len(exact_pdf)
    for question_id, _, neighbour_id, similarity in actual:
        question_vector, neighbour_vector = (
            np.array(embeddings_by_id[vec_id])
            / np.linalg.norm(embeddings_by_id[vec_id])
            for vec_id in (question_id, neighbour_id)
        )
        assert question_id != neighbour_id and similarity == pytest.approx(
            question_vector @ neighbour_vector
        )
    assert collect_sorted_rows(vectors.similar_units_approx(spark, data_dir)) == actual


def test_embedding_retrieval_returns_nearest_stored_embeddings(spark, data_dir):
    chunks_df = hosted_models.embed_document_units(spark, data_dir)
    assert_same_rows(
        chunks_df.drop("embedding"),
        run_duckdb_query(data_dir, passages_sql.DOCUMENT_CHUNKS_SQL),
    )
    chunk_embeddings = np.array([row.embedding for row in chunks_df.collect()])
    questions = dict(
        read_table(spark, data_dir, "benchmark")
        .dropna()
        .select("item_id", "text")
        .collect()
    )
    question_embeddings = dict(
        zip(questions, hosted_models.hashed_words(list(questions.values())))
    )
    matches = hosted_models.embedded_context_retrieval(spark, data_dir).collect()
    assert len(matches) == 3 * sum(
        vector.any() for vector in question_embeddings.values()
    )
    for match in matches:
        question_vector, [passage_vector] = question_embeddings[
            match.item_id
        ], hosted_models.hashed_words([match.unit_text])
        assert match.similarity == pytest.approx(
            np.sort(chunk_embeddings @ question_vector)[-match.match_rank], abs=1e-5
        )
        assert match.similarity == pytest.approx(
            question_vector @ passage_vector, abs=1e-5
        )


def test_answers_are_grounded_in_retrieved_passages(spark, tmp_path):
    passages.rebuild_store(
        create_dataframe(spark, DOCUMENTS, "doc_id bigint, text string"), str(tmp_path)
    )
    questions_df = create_dataframe(spark, QUESTIONS, "item_id bigint, text string")
    matches_df = passages.retrieve_passages(questions_df, str(tmp_path))
    answers_df = hosted_models.answer_questions(
        questions_df, matches_df, hosted_models.closest_sentence
    )
    assert collect_sorted_rows(answers_df, "item_id", "answer", "sources") == [
        (1, "Yellow cabs wait at the airport.", "1#0"),
        (2, hosted_models.FALLBACK_ANSWER, ""),
        (3, hosted_models.FALLBACK_ANSWER, ""),
    ]


def test_each_question_gets_one_prompt_with_its_passages(spark, data_dir):
    answers_df = hosted_models.answer_with_context(
        spark,
        data_dir,
        lambda prompts: ["|".join(prompt["passages"]) for prompt in prompts],
    )
    expected_sql = f"""SELECT item_id, coalesce(string_agg(unit_text, '|' ORDER BY match_rank), '') AS answer
                 FROM benchmark LEFT JOIN ({passages_sql.TOP_PASSAGES_SQL}) USING (item_id) GROUP BY 1"""
    assert_same_rows(
        answers_df.select("item_id", "answer"), run_duckdb_query(data_dir, expected_sql)
    )


def test_model_calls_are_batched_and_retried_on_connection_error(spark):
    calls = []

    def flaky_model(requests):
        calls.append(len(requests))
        if len(calls) == 1:
            raise ConnectionError
        return [len(requests)] * len(requests)

    batch_sizes_df = spark.range(0, 250, numPartitions=1).select(
        hosted_models.call_model(flaky_model, col("id"), pa.int64())
    )
    assert collect_sorted_rows(batch_sizes_df) == [(50,)] * 50 + [(100,)] * 200
