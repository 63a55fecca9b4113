"""Test the quality rules, the quality and toxicity classifiers, and benchmark decontamination."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from fareloom.llm import (
    decontamination,
    line_frequency,
    noisy_or,
    queries,
    queries_sql,
    toxicity,
    weak_labels,
)
from fareloom.sources.tables import read_table
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.prose import Writer, collect_by_id, create_documents_df

REFERENCE_SQL = {
    queries.line_frequency_rules: queries_sql.LINE_FREQUENCY_VERDICTS_SQL,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES_SQL,
    queries.benchmark_containment: queries_sql.CONTAMINATED_DOCUMENTS_SQL,
}


@pytest.fixture
def corpus_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_same_rows(
        query(spark, corpus_dir), run_duckdb_query(corpus_dir, REFERENCE_SQL[query])
    )


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_plain_python(spark):
    writer = Writer(1)
    texts = ["a " * count for count in (7, 8, 9, 30)] + [
        "😀é x <b>\x0b#\r\n\n \n \nq\nq\nq\r",
        "a\x1cb\x85c",
    ]
    texts += [" ".join(writer.choices("ab", k=60)) for _ in range(30)]
    result = collect_by_id(
        line_frequency.assess(create_documents_df(spark, texts), lit("one host"))
    )
    assert [result[n][1:6] for n in range(len(texts))] == list(map(plain_counts, texts))


def test_boilerplate_is_counted_per_host_and_duplicate_documents_count_once(spark):
    writer = Writer(2)
    banner = writer.words(25)
    duplicate_text = writer.document()
    articles = [writer.document() for _ in range(8)]
    rows = [
        (f"{banner.upper()} ({2000 + n})\n{article}\n---", "busy")
        for n, article in enumerate(articles[:6])
    ]
    rows += [
        (f"{banner}\n{writer.words(10)}", "busy"),
        (f"{banner}\n{articles[7]}", None),
        *[(duplicate_text, "busy")] * 9,
    ]
    docs_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, text string, source string",
    )
    result = collect_by_id(
        line_frequency.apply_quality_filters(docs_df.withColumn("n_chars", lit(0)))
    )
    expected = {
        n: f"{articles[n]}\n---" if n < 6 else text
        for n, (text, _) in enumerate(rows)
        if n != 6
    }
    assert {n: row.text for n, row in result.items()} == expected
    assert all(row.n_chars == len(row.text) for row in result.values())


def get_shingles(text: str, width: int) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[offset:] for offset in range(width))))


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_containment_search_matches_brute_force(spark, threshold):
    writer = Writer(3)
    items = [
        "zq xq",
        *(writer.words(size) for size in (4, 5, 6, 9, 14, 14, 20, 21, 36, 37, 70, 150)),
    ]
    texts = [
        writer.words(20_000) + " " + items[4],
        " ".join(items),
        items[2].upper().replace(" ", ",\n"),
        "zq",
    ]
    for item in items:
        words = item.split()
        variants = [
            item,
            writer.edited(item),
            *(
                " ".join(words[: len(words) - num_dropped])
                for num_dropped in (1, 2, 3, 7, 14)
            ),
        ]
        texts += [
            f"{writer.words(60)} {variant} {writer.words(9)}" for variant in variants
        ]
    expected = []
    for item_id, item in enumerate(items):
        item_shingles = get_shingles(item, width := min(len(item.split()), 5))
        containments = (
            len(item_shingles & get_shingles(text, width)) / len(item_shingles)
            for text in texts
        )
        expected += [
            (doc_id, item_id, containment)
            for doc_id, containment in enumerate(containments)
            if containment >= threshold
        ]
    benchmark_df = create_documents_df(spark, items).withColumnRenamed(
        "doc_id", "item_id"
    )
    matches_df = decontamination.find_contamination_matches(
        create_documents_df(spark, texts), benchmark_df, threshold=threshold
    )
    assert sorted(matches_df.collect()) == sorted(expected)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(4)
    accuracies = np.array([0.95, 0.85, 0.75, 0.9, 0.55])
    true_labels = np.where(rng.random(40_000) < 0.7, 1, -1)
    is_correct = rng.random((len(true_labels), 5)) < accuracies
    has_vote = rng.random((len(true_labels), 5)) < 0.8
    votes = np.where(is_correct, 1, -1) * true_labels[:, None] * has_vote
    model = weak_labels.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)


def test_quality_classifier_agrees_with_unseen_labels(spark, corpus_dir):
    result_df = weak_labels.classify(
        read_table(spark, corpus_dir, "documents"), max_training_documents=500
    )
    labeled_df = result_df.join(read_table(spark, corpus_dir, "labels"), "doc_id")
    keep_rate_by_label = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.1


def test_noisy_or_gradient_matches_finite_differences():
    bags = noisy_or.Bags(
        np.array([2, 0, 3]), np.array([0, 0, 1, 3, 4]), np.array([0, 1, 1, 2, 0])
    )
    labels = np.array([1, 1, 0])
    parameters = np.array([0.5, 1.0, 0.2, -2.0, -1.5])

    def compute_loss(weights: np.ndarray) -> float:
        probabilities = noisy_or.predict_probabilities(bags, weights)[0]
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert noisy_or.compute_gradient(bags, labels, parameters) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_toxic_sentences_are_learned_from_document_labels(spark):
    writer = Writer(5)
    # The insults are synthetic. Their suffixes vary, so the model can only learn their stems.
    insults = [
        (
            f"{writer.words(4)} {writer.choice(['Wyrx', 'hjolq'])}{writer.word()} {writer.words(3)}"
            if n % 4 == 0
            else ""
        )
        for n in range(400)
    ]
    texts = [
        f"{writer.document(1 + n % 7)} {insult}! {writer.paragraph()}"
        for n, insult in enumerate(insults)
    ]
    docs_df = create_documents_df(spark, [*texts, writer.document(800)])
    labels = [(n, int(bool(insult))) for n, insult in enumerate(insults[:300])] + [
        (0, 0),
        (1, None),
        (9999, 1),
    ]
    result = collect_by_id(
        toxicity.score(
            docs_df,
            toxicity.train(
                docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
            ),
        )
    )
    for n in range(300, 400):
        assert (result[n].score >= 0.5) == bool(insults[n])
        assert (
            "".join(texts[n][span.start : span.end] for span in result[n].offending)
            == insults[n]
        )
    assert result[400].score < 0.5


def test_held_out_toxicity_labels_are_predicted_without_leakage(
    spark, corpus_dir, tmp_path
):
    labels_df = read_table(spark, corpus_dir, "labels")
    result_df = queries.sentence_toxicity(spark, corpus_dir)
    held_out_rows = result_df.where("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in held_out_rows]) >= 0.95

    read_table(spark, corpus_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels_df = labels_df.join(result_df, "doc_id").selectExpr(
        "doc_id", "IF(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rerun_df = queries.sentence_toxicity(spark, str(tmp_path))
    before, after = (
        dict(scores_df.select("doc_id", "score").collect())
        for scores_df in (result_df, rerun_df)
    )
    assert after == pytest.approx(before)
