"""Remove near-duplicate paragraphs using MinHash locality-sensitive hashing (LSH).

Each line is treated as a paragraph. Its MinHash signature over word shingles is split into bands, paragraphs that share
a band are verified by exact Jaccard similarity, and the first paragraph of each connected component is kept.

Paragraph similarity misses a passage copied into two otherwise unrelated paragraphs. To catch those, the same shingle
hashes are winnowed to select *excerpts*: runs of words that start at the minimum hash of a sliding window. Any long
enough passage contains an excerpt at the same relative position wherever it appears, and excerpts that occur in an
earlier document are also removed. The outermost matches are then shifted outward word by word to find the boundaries
of the shared passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, explode, expr, struct, when

from fareloom.llm import arrays
from fareloom.llm.buckets import Verifier
from fareloom.llm.corpus import hash_join_results, stored, select_texts
from fareloom.llm.folding import (
    NEWLINE,
    JoinedTexts,
    WordSpans,
    find_words,
    normalize_words,
    join_texts,
)
from fareloom.llm.repeats import aggregate_distinct_lines, find_duplicate_occurrences
from fareloom.llm.spans import remove_spans, span_removal_schema, to_span_lists

EXCERPT_SCHEMA = "doc_id long, word_no int, start int, end int, id long"


@dataclass(frozen=True)
class DedupConfig:
    """Settings for paragraph and passage deduplication.

    Paragraphs of at least ``min_words`` words match if the Jaccard similarity of their shingles reaches ``similarity``.
    Bands are tuned to find a pair at exactly that threshold with probability ``recall``, using at most ``max_hashes``
    hash functions. A verbatim passage of ``passage_words`` words is always detected, regardless of its position.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    min_words: int = 20
    recall: float = 0.999
    max_hashes: int = 96
    passage_words: int = 50

    def __post_init__(self):
        if not 0 < self.shingle_words <= min(self.min_words, self.excerpt_words):
            raise ValueError(
                "paragraphs and excerpts must be at least as long as a shingle"
            )

    @property
    def excerpt_words(self) -> int:
        """Excerpt length in words, chosen so consecutive excerpts overlap and cover a repeated passage without gaps."""
        return self.passage_words * 2 // 3


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the ``(bands, rows)`` that achieve ``recall`` with the most rows per band, to minimize false positives."""
    for rows in range(max_hashes, 0, -1):
        bands = (
            math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
            if similarity < 1
            else 1
        )
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
    )


def _compute_band_keys(
    shingles: np.ndarray, shingle_counts: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Compute LSH band keys for each run of shingle hashes. Each hash function uses a different odd multiplier."""
    values = (shingles >> np.uint64(32)).astype(np.uint32) | 1
    offsets = arrays.lengths_to_offsets(shingle_counts)
    multipliers = (
        arrays.mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    signatures = np.stack(
        [
            np.minimum.reduceat(values * multiplier, offsets)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return arrays.hash_runs(
        signatures.ravel(), np.full(len(shingle_counts) * bands, rows)
    )


def _compute_paragraph_signatures(
    batches: Iterator[pa.RecordBatch], settings: DedupConfig
) -> Iterator[pa.RecordBatch]:
    bands, rows = tune_bands(settings.similarity, settings.recall, settings.max_hashes)
    for batch in arrays.split_batches(batches, "text"):
        joined = join_texts(batch["text"].to_pylist())
        words = find_words(joined.codes)
        line_ends = np.flatnonzero(joined.codes == NEWLINE)
        word_counts = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
        line_indices = np.flatnonzero(word_counts >= settings.min_words)
        shingle_counts = word_counts[line_indices] - (settings.shingle_words - 1)
        shingles = arrays.hash_windows(words.hashes, settings.shingle_words)
        shingles = shingles[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(word_counts)[line_indices], shingle_counts
            )
        ]
        band_keys = _compute_band_keys(shingles, shingle_counts, bands, rows).view(
            np.int64
        )
        doc_indices = joined.text_at(line_ends[line_indices])
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "line_no": (
                line_indices - np.searchsorted(line_ends, joined.starts)[doc_indices]
            ).astype(np.int32),
            "start": (
                np.append(0, line_ends + 1)[line_indices] - joined.starts[doc_indices]
            ).astype(np.int32),
            "end": (line_ends[line_indices] - joined.starts[doc_indices]).astype(
                np.int32
            ),
            "id": arrays.hash_runs(shingles, shingle_counts).view(np.int64),
            "bands": arrays.to_list_array(band_keys, np.full(len(line_indices), bands)),
        }
        yield pa.record_batch(columns)


def _build_excerpt_batch(
    doc_ids: pa.Array,
    joined: JoinedTexts,
    words: WordSpans,
    hashes: np.ndarray,
    start_indices: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build an `EXCERPT_SCHEMA` batch for the excerpts that begin at the word positions ``start_indices``."""
    doc_indices = joined.text_at(words.starts[start_indices])
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "word_no": (
            start_indices - np.searchsorted(words.starts, joined.starts)[doc_indices]
        ).astype(np.int32),
        "start": (words.starts[start_indices] - joined.starts[doc_indices]).astype(
            np.int32
        ),
        "end": (
            words.ends[start_indices + width - 1] - joined.starts[doc_indices]
        ).astype(np.int32),
        "id": hashes[start_indices].view(np.int64),
    }
    return pa.record_batch(columns)


def _find_excerpts(
    batches: Iterator[pa.RecordBatch], settings: DedupConfig
) -> Iterator[pa.RecordBatch]:
    width = settings.excerpt_words
    for batch in arrays.split_batches(batches, "text"):
        joined = join_texts(batch["text"].to_pylist())
        words = find_words(joined.codes)
        shingles = arrays.hash_windows(words.hashes, settings.shingle_words)
        excerpt_hashes = arrays.hash_windows(shingles, width, settings.shingle_words)
        hash_position_keys = shingles[: len(excerpt_hashes)] << np.uint64(
            32
        ) | np.arange(len(excerpt_hashes), dtype=np.uint64)
        minima = arrays.sliding_window_min(
            hash_position_keys, settings.passage_words - width + 1
        )
        start_indices = minima[arrays.run_start_mask(minima)].astype(np.uint32)
        start_indices = start_indices[
            joined.text_at(words.starts[start_indices])
            == joined.text_at(words.starts[start_indices + width - 1])
        ]
        yield _build_excerpt_batch(
            batch["doc_id"], joined, words, excerpt_hashes, start_indices, width
        )


def _extract_excerpts_at(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the excerpts that begin at each text's ``word_nos``, skipping any that are out of bounds."""
    for batch in arrays.split_batches(batches, "text"):
        joined = join_texts(batch["text"].to_pylist())
        words = find_words(joined.codes)
        doc_bounds = np.append(
            np.searchsorted(words.starts, joined.starts), len(words.starts)
        )
        word_nos, counts = arrays.flatten_lists(batch["word_nos"])
        start_indices = np.repeat(doc_bounds[:-1], counts) + word_nos
        start_indices = start_indices[
            (word_nos >= 0)
            & (start_indices + width <= np.repeat(doc_bounds[1:], counts))
        ]
        yield _build_excerpt_batch(
            batch["doc_id"],
            joined,
            words,
            arrays.hash_windows(words.hashes, width),
            start_indices,
            width,
        )


def _build_shingle_set(paragraph: dict, width: int) -> frozenset[str]:
    words = normalize_words(paragraph["text"])
    return frozenset(map(" ".join, zip(*(words[offset:] for offset in range(width)))))


def _meets_jaccard_threshold(
    one: frozenset, other: frozenset, similarity: float
) -> bool:
    intersection_size = len(one & other)
    return intersection_size / (len(one) + len(other) - intersection_size) >= similarity


def _match_duplicate_paragraphs(texts: DataFrame, settings: DedupConfig) -> DataFrame:
    schema = "doc_id long, line_no int, start int, end int, id long, bands array<long>"
    paragraphs = stored(
        texts.mapInArrow(
            partial(_compute_paragraph_signatures, settings=settings), schema
        ),
        "paragraphs",
    )
    candidates = paragraphs.dropDuplicates(["id"]).select(
        explode("bands").alias("bucket"), "id"
    )
    verifier = Verifier(
        partial(_build_shingle_set, width=settings.shingle_words),
        partial(_meets_jaccard_threshold, similarity=settings.similarity),
    )
    return find_duplicate_occurrences(
        paragraphs.drop("bands"),
        aggregate_distinct_lines(paragraphs),
        candidates,
        texts,
        verifier,
    )


def _find_shared_excerpts(occurrences: DataFrame) -> DataFrame:
    """Return occurrences of excerpts found in multiple documents, with the smallest ``doc_id`` as ``kept_doc_id``."""
    excerpts = stored(occurrences, "excerpts")
    doc_id_ranges = excerpts.groupBy("id").agg(
        F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last")
    )
    return excerpts.join(
        stored(
            doc_id_ranges.where("kept_doc_id < last").drop("last"), "shared_excerpts"
        ),
        "id",
    )


def _find_boundary_excerpt_starts(
    shared_excerpts: DataFrame, settings: DedupConfig
) -> DataFrame:
    """Return each document's candidate start positions (``word_nos``) for a shared passage's first or last excerpt.

    A passage ends within ``max_shift`` words of a matched excerpt. If no other match covers those words, they are
    checked in every document that contains the excerpt, because any earlier document may have the longest overlap.
    """
    width = settings.excerpt_words
    max_shift = settings.passage_words - settings.excerpt_words
    doc_window = Window.partitionBy("doc_id").orderBy("word_no")
    occurrence_margins = shared_excerpts.where("doc_id > kept_doc_id").select(
        "id",
        when(
            count("*").over(doc_window.rangeBetween(-width, -max_shift)) == 0, max_shift
        )
        .otherwise(0)
        .alias("before"),
        when(count("*").over(doc_window.rangeBetween(max_shift, width)) == 0, max_shift)
        .otherwise(0)
        .alias("after"),
    )
    boundary_excerpts = occurrence_margins.where("before + after > 0").groupBy("id")
    margins = stored(
        boundary_excerpts.agg(
            F.max("before").alias("before"), F.max("after").alias("after")
        ),
        "margins",
    )
    candidate_starts = expr(
        "array_distinct(flatten(collect_list(sequence(word_no - before, word_no + after)))) AS word_nos"
    )
    return shared_excerpts.join(margins, "id").groupBy("doc_id").agg(candidate_starts)


def _find_duplicate_excerpts(texts: DataFrame, settings: DedupConfig) -> DataFrame:
    shared_excerpts = stored(
        _find_shared_excerpts(
            texts.mapInArrow(partial(_find_excerpts, settings=settings), EXCERPT_SCHEMA)
        ),
        "matches",
    )
    texts_with_starts = hash_join_results(
        texts, _find_boundary_excerpt_starts(shared_excerpts, settings), "inner"
    )
    boundary_matches = _find_shared_excerpts(
        texts_with_starts.mapInArrow(
            partial(_extract_excerpts_at, width=settings.excerpt_words), EXCERPT_SCHEMA
        )
    )
    return shared_excerpts.unionByName(boundary_matches).where("doc_id > kept_doc_id")


def find_duplicate_paragraphs(
    docs: DataFrame, settings: DedupConfig = DedupConfig()
) -> DataFrame:
    """Find paragraphs that are exact or near duplicates of earlier ones, ignoring case and punctuation.

    Returns ``doc_id``, ``line_no``, the character offsets ``start`` and ``end``, and the retained paragraph's location
    as ``kept_doc_id`` and ``kept_line_no``. See `corpus` for input requirements.
    """
    return _match_duplicate_paragraphs(select_texts(docs), settings)


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        yield remove_spans(
            batch["doc_id"], batch["text"], to_span_lists(batch["spans"])
        )


def deduplicate(docs: DataFrame, settings: DedupConfig = DedupConfig()) -> DataFrame:
    """Remove duplicate paragraphs (see `find_duplicate_paragraphs`) and duplicate excerpts from every document.

    Returns ``doc_id``, ``n_chars``, ``n_removed`` characters, the merged removed ``spans`` and the remaining ``text``.
    Nothing is removed from null, empty or short texts. See `corpus` for input requirements.
    """
    texts = select_texts(docs)
    paragraph_spans, excerpt_spans = (
        find_duplicates(texts, settings).select(
            "doc_id", struct("start", "end").alias("span")
        )
        for find_duplicates in (_match_duplicate_paragraphs, _find_duplicate_excerpts)
    )
    spans = stored(
        paragraph_spans.union(excerpt_spans)
        .groupBy("doc_id")
        .agg(collect_list("span").alias("spans")),
        "spans",
    )
    deduplicated = hash_join_results(texts, spans).mapInArrow(
        _remove_duplicate_spans, span_removal_schema("string")
    )
    return deduplicated.withColumnsRenamed({"size": "n_chars", "kept": "text"})
