"""Check that every operator and stage follows the corpus rules on edge-case tables."""

import os

import pytest
from pyspark.sql.functions import col, lit, when
from fareloom.folders import create_scratch_dir
from fareloom.llm import (
    corpus,
    decontamination,
    fuzzy_lines,
    line_frequency,
    paragraph_dedup,
    simhash_dedup,
    suffix_dedup,
    toxicity,
    warc,
    weak_labels,
)
from tests.llm.prose import Writer, collect_by_id

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "id bucket words shingle host line line_no fingerprint component_id score kept features label weight tokens toxic "
    "start end offset length data spans first row rows rank removed_lines count doc edit payload refers_to a.b we`ird"
).split()
PLAIN = 1
TIED = 2
REPEATED = 3
CONTESTED = 4
NULL = 5
EMPTY = 6
BLANK = 7
LONG = 2**40
NEGATIVE = -9
WRITER = Writer(0)
TEXTS = {
    PLAIN: (_shared := WRITER.document()),
    TIED: _shared,
    REPEATED: WRITER.document(),
    CONTESTED: "Zu " + WRITER.document(),
    NULL: None,
    EMPTY: "",
    BLANK: " \n\t\n",
    LONG: WRITER.words(40_000) + ".\n" + WRITER.document(500),
    NEGATIVE: WRITER.document(),
}
WORDLESS_DOC_IDS = {NULL, EMPTY, BLANK}


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(doc_id, text, None, None, None) for doc_id, text in TEXTS.items()]
    rows += [
        rows[2],
        (CONTESTED, "A lesser text", "en", "site", 13),
        (None, WRITER.document(), "en", "site", 1),
    ]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    return corpus.stored(
        df.select(
            "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
        ).coalesce(2),
        "odd",
    )


def archived(docs):
    pages_df = docs.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )
    archive_dir = create_scratch_dir(docs.sparkSession, "archives")
    warc.write_archives(pages_df, archive_dir)
    return warc.build_page_index(
        warc.read_archives(docs.sparkSession, archive_dir)
    ).withColumnRenamed("page_id", "doc_id")


def toxicity_scores(docs):
    labels_df = docs.select("doc_id", when(col("doc_id") != NULL, 0).alias("toxic"))
    return toxicity.score(docs, toxicity.train(docs, labels_df, iterations=2))


def contamination(docs):
    benchmark_df = docs.where(
        col("doc_id").isin(REPEATED, *WORDLESS_DOC_IDS)
    ).withColumn("item_id", lit(None).cast("long"))
    return decontamination.flag_contaminated(docs, benchmark_df)


# Each entry holds the operator, a predicate on its output rows, and the document IDs expected to match.
OPERATORS = {
    "line_frequency": (
        line_frequency.assess,
        lambda row: not row.kept and row.n_words == 0,
        WORDLESS_DOC_IDS,
    ),
    "weak_labels": (
        weak_labels.classify,
        lambda row: not row.kept and row.score == 0,
        WORDLESS_DOC_IDS,
    ),
    "paragraphs": (paragraph_dedup.deduplicate, lambda row: row.n_removed > 0, {TIED}),
    "archives": (archived, lambda row: row.record_type == "revisit", {TIED, EMPTY}),
    "suffixes": (suffix_dedup.deduplicate, lambda row: row.n_removed > 0, {TIED}),
    "toxicity": (toxicity_scores, lambda row: 0 < row.score < 0.5, set(TEXTS)),
    "contamination": (contamination, lambda row: len(row.matches) == 1, {REPEATED}),
    "lines": (fuzzy_lines.deduplicate, lambda row: row.n_removed > 0, {TIED}),
    "simhash": (
        simhash_dedup.group_near_duplicates,
        lambda row: row.component_id < row.doc_id,
        {TIED, EMPTY, BLANK},
    ),
}
DROPPED_BY_STAGE = {
    "quality_rules": WORDLESS_DOC_IDS,
    "line_dedup": {TIED},
    "near_dedup": {TIED, EMPTY, BLANK},
    "decontamination": set(),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_expected_row_per_id(odd, name):
    operator, predicate, expected_ids = OPERATORS[name]
    result = collect_by_id(operator(odd))
    assert set(result) == set(TEXTS)
    assert {doc_id for doc_id, row in result.items() if predicate(row)} == expected_ids


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(odd, name):
    result_df = OPERATORS[name][0](odd.limit(0))
    assert "doc_id" in result_df.columns and result_df.collect() == []


def test_sample_by_hash_is_independent_of_partitioning(spark):
    ids_df = spark.range(1000).toDF("doc_id")
    first, second = (
        sorted(corpus.sample_by_hash(ids_df.repartition(num_partitions), 30).collect())
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 30
