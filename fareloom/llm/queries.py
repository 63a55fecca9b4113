"""Query entry points that run the operators with production settings, given a Spark session and a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from fareloom.folders import create_scratch_dir
from fareloom.llm import (
    decontamination,
    fuzzy_lines,
    line_frequency,
    packing,
    paragraph_dedup,
    simhash_dedup,
    suffix_dedup,
    tokenizing,
    toxicity,
    warc,
    weak_labels,
)
from fareloom.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenizing.tokenize_documents(docs, tokenizer_file).withColumn(
        "ids_crc32", crc32("ids")
    )


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics and quality filter results for each document, using its source as the host."""
    return line_frequency.assess(read_table(spark, data_dir, "documents")).drop(
        "removed_lines"
    )


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's quality with a model trained only on heuristic labels."""
    return weak_labels.classify(read_table(spark, data_dir, "documents"))


def paragraph_minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and long passages from each document and report the removed spans."""
    return paragraph_dedup.deduplicate(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's payload metadata and type."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def repeated_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings, with a digest of the rest."""
    deduplicated = suffix_dedup.deduplicate(read_table(spark, data_dir, "documents"))
    n_spans = size("spans").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest, "spans"
    )


def sentence_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def benchmark_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the benchmark items with at least 80% of their five-word shingles in that document."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contaminated(docs, items)
    return flagged.withColumn("n_items", size("matches").cast("long")).drop("matches")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum instead of its ids."""
    pieces = tokenize_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_sequences(
        pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines from each document."""
    return fuzzy_lines.deduplicate(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and connected component, linking at a Hamming distance of at most 3."""
    groups = simhash_dedup.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
