"""Toxicity classifier that trains on document labels and locates offending sentences by multiple-instance learning.

Each document is a bag of sentences whose probabilities are combined with `noisy_or`. Sentence features are words and
their stems, in any language, so that inflected forms share evidence. Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, log

from fareloom.llm import arrays, noisy_or
from fareloom.llm.corpus import sample_by_hash, stored, select_texts
from fareloom.llm.folding import to_code_points, find_words, join_texts
from fareloom.operators.sizes import broadcast_if_small

SENTENCE_TERMINATORS = to_code_points(".!?\n…。！？")
STEM_LENGTH = 4
BATCH_BYTES = 2**20
DOCUMENTS_PER_TASK = 10_000
# Critical value for p < 0.005 under the null hypothesis that a feature is independent of the label.
G_TEST_CRITICAL_VALUE = 7.88
L2_PENALTY = 0.02
SCORE_SCHEMA = "doc_id long, score double, offending array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected features, and the `noisy_or` parameters in the same order."""

    vocabulary: np.ndarray
    parameters: np.ndarray


class _Sentences(NamedTuple):
    """The sentences of a batch of texts, and their features.

    ``texts``, ``starts`` and ``ends`` hold the text index and character span of each sentence. ``hashes`` and
    ``holders`` hold the hash and sentence index of each feature occurrence.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    holders: np.ndarray


def _split_sentences(texts: pa.Array) -> _Sentences:
    joined = join_texts(texts.to_pylist())
    words = find_words(joined.codes)
    is_sentence_start = arrays.run_start_mask(
        np.searchsorted(
            np.flatnonzero(np.isin(joined.codes, SENTENCE_TERMINATORS)), words.starts
        )
    )
    first_word_indices, word_counts = arrays.run_starts_and_lengths(is_sentence_start)
    sentence_indices = np.cumsum(is_sentence_start) - 1
    text_indices = joined.text_at(words.starts[first_word_indices])

    word_lengths = words.ends - words.starts
    stemmed_indices = np.flatnonzero(word_lengths > STEM_LENGTH)
    stem_lengths = np.full(len(stemmed_indices), STEM_LENGTH)
    stem_hashes = arrays.hash_runs(
        words.letters[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(word_lengths)[stemmed_indices], stem_lengths
            )
        ],
        stem_lengths,
    )
    return _Sentences(
        text_indices,
        words.starts[first_word_indices] - joined.starts[text_indices],
        words.ends[first_word_indices + word_counts - 1] - joined.starts[text_indices],
        np.append(words.hashes, ~stem_hashes).view(np.int64),
        np.append(sentence_indices, sentence_indices[stemmed_indices]),
    )


def _build_bags(
    sentences: _Sentences, num_texts: int, vocabulary: np.ndarray
) -> noisy_or.Bags:
    feature_indices = (
        pc.index_in(sentences.hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    packed_pairs = np.unique(
        sentences.holders[feature_indices >= 0] << 32
        | feature_indices[feature_indices >= 0]
    )
    return noisy_or.Bags(
        np.bincount(sentences.texts, minlength=num_texts),
        packed_pairs >> 32,
        packed_pairs.astype(np.int32),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
        sentences = _split_sentences(batch["text"])
        text_indices = sentences.texts[sentences.holders]
        occurrences = pa.table(
            {
                "feature": sentences.hashes,
                "text": text_indices,
                "toxic": batch["toxic"].take(text_indices),
            }
        )
        distinct_occurrences = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([])
        counts = distinct_occurrences.group_by("feature", use_threads=False).aggregate(
            [("toxic", "sum"), ("toxic", "count")]
        )
        yield from counts.rename_columns(
            {"toxic_sum": "toxic", "toxic_count": "documents"}
        ).to_batches()


def _select_features(
    examples: DataFrame, base_rate: float, max_features: int
) -> pa.Table:
    """Select the features most significantly associated with toxic documents, with the G statistic as ``evidence``."""
    counts = examples.mapInArrow(
        _count_features, "feature long, toxic long, documents long"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")
    )
    toxic_count = col("toxic")
    doc_count = col("documents")
    g_statistic = 2 * sum(
        coalesce(observed * log(observed / (doc_count * expected_rate)), lit(0))
        for observed, expected_rate in (
            (toxic_count, base_rate),
            (doc_count - toxic_count, 1 - base_rate),
        )
    )
    above_base_rate = totals.where(toxic_count > doc_count * base_rate).withColumn(
        "evidence", g_statistic
    )
    significant = above_base_rate.where(col("evidence") > G_TEST_CRITICAL_VALUE)
    return (
        significant.orderBy(desc("evidence"), "feature").limit(max_features).toArrow()
    )


def _encode_examples(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode each block of documents as one row containing their labels and the three `noisy_or.Bags` arrays."""
    for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
        bags = _build_bags(_split_sentences(batch["text"]), len(batch), vocabulary)
        columns = {"labels": batch["toxic"].to_numpy(), **bags._asdict()}
        yield pa.record_batch(
            {name: [values.astype(np.int32)] for name, values in columns.items()}
        )


def _sum_gradients(
    batches: Iterator[pa.RecordBatch], parameters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(parameters))
    for batch in batches:
        for block in zip(*batch.columns):
            labels, *bag_arrays = (cell.values.to_numpy() for cell in block)
            total += noisy_or.compute_gradient(
                noisy_or.Bags(*bag_arrays), labels, parameters
            )
    yield pa.record_batch({"gradient": [total]})


def _initialize_parameters(features: pa.Table, base_rate: float) -> np.ndarray:
    """Return initial parameters that weight each feature by how far its smoothed toxic rate exceeds the base rate."""
    toxic_counts = features["toxic"].to_numpy()
    doc_counts = features["documents"].to_numpy()
    excess_rate = np.maximum(toxic_counts / (doc_counts + 4) - base_rate, 0) / (
        1 - base_rate
    )
    return np.append(12 * excess_rate**2, [-9.0, -5.0])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_features: int = 2**14,
    iterations: int = 25,
) -> ToxicityModel:
    """Fit a model on the documents that appear in ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) columns.

    At most ``max_documents`` are used, sampled by a hash of the id. Null labels and labels for unknown documents are
    ignored, and a document with conflicting labels counts as toxic. Without toxic examples, nothing will score as
    toxic. The `corpus` input rules apply.
    """
    texts = select_texts(docs)
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    sample = sample_by_hash(
        doc_labels.dropna().join(texts, "doc_id", "left_semi"), max_documents
    )
    doc_count, toxic_count = sample.agg(count("*"), count_if(col("toxic") == 1)).first()
    base_rate = (toxic_count + 0.5) / (doc_count + 1)
    examples = texts.join(broadcast_if_small(sample), "doc_id")
    features = _select_features(examples, base_rate, max_features)
    vocabulary = features["feature"].to_numpy()

    schema = (
        "labels array<int>, sizes array<int>, instances array<int>, features array<int>"
    )
    blocks = stored(
        examples.mapInArrow(partial(_encode_examples, vocabulary=vocabulary), schema),
        "bags",
    )
    blocks = blocks.coalesce(doc_count // DOCUMENTS_PER_TASK + 1)

    def compute_total_gradient(parameters: np.ndarray) -> np.ndarray:
        partial_sums = blocks.mapInArrow(
            partial(_sum_gradients, parameters=parameters), "gradient array<double>"
        ).toArrow()
        return (
            pc.list_flatten(partial_sums["gradient"])
            .to_numpy()
            .reshape(-1, len(parameters))
            .sum(axis=0)
        )

    return ToxicityModel(
        vocabulary,
        noisy_or.minimize_rprop(
            compute_total_gradient,
            _initialize_parameters(features, base_rate),
            L2_PENALTY,
            iterations,
        ),
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
        sentences = _split_sentences(batch["text"])
        bags = _build_bags(sentences, len(batch), model.vocabulary)
        doc_scores, sentence_scores = noisy_or.predict_probabilities(
            bags, model.parameters
        )
        max_sentence_scores = np.zeros(len(batch))
        np.maximum.at(max_sentence_scores, sentences.texts, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold,
            np.minimum(max_sentence_scores, threshold),
            threshold,
        )
        is_offending = sentence_scores >= cutoffs[sentences.texts]
        spans = [
            sentences.starts[is_offending].astype(np.int32),
            sentences.ends[is_offending].astype(np.int32),
            sentence_scores[is_offending],
        ]
        counts = np.bincount(sentences.texts[is_offending], minlength=len(batch))
        offending = arrays.to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end", "score"]), counts
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": doc_scores, "offending": offending}
        )


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` from 0 to 1, and the character spans of its ``offending`` sentences.

    A sentence is offending if its score reaches the threshold. If a document reaches the threshold but none of its
    sentences does, its highest-scoring sentence is reported. Null and empty texts, and texts without words, get the
    model's leak probability, which is the minimum possible score. The `corpus` input rules apply.
    """
    return select_texts(docs).mapInArrow(
        partial(_score_batches, model=model, threshold=threshold), SCORE_SCHEMA
    )
