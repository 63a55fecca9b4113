"""Exact and near-duplicate line removal across a corpus.

Each line is normalized to its lowercase letters and digits. Two candidates are linked if their edit similarity meets
the threshold, and the first occurrence in each connected component is kept.

Lines whose SimHash fingerprints are within a small Hamming distance are always candidates. They are matched on two
levels of pigeonhole keys: the first partitions them into buckets, and the second sorts each bucket within its task.
More than a typo or two pushes a fingerprint beyond that distance, so `gram_bands` finds those lines. Line text is
only shuffled for candidates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode,
    size,
    sort_array,
)
from xxhash import xxh3_64_intdigest

from fareloom.llm import edit_distance, gram_bands
from fareloom.llm.arrays import (
    to_list_array,
    mix64,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    split_batches,
    lengths_to_offsets,
)
from fareloom.llm.buckets import Verifier, drop_nested_buckets
from fareloom.llm.components import Pairs, reduce_to_star_edges
from fareloom.llm.corpus import (
    hash_join_results,
    stored,
    remove_lines_from_text,
    select_texts,
    apply_line_removals,
)
from fareloom.llm.folding import (
    NEWLINE,
    SPACE,
    JoinedTexts,
    fold_code_points,
    normalize_letters,
    join_texts,
)
from fareloom.llm.pigeonhole import ALL_BITS_MASK, split_mask, choose_key_masks
from fareloom.llm.repeats import aggregate_distinct_lines, find_duplicate_occurrences
from fareloom.operators.sizes import broadcast_if_small

GRAM_CHARS = 4
# Very long lines contain nearly every short n-gram of their language, so their fingerprints would all be similar.
DOUBLE_GRAMS_MIN_LENGTH = 4096
GRAM_BITS = 24
LINES_PER_SORT = 2 ** (32 - GRAM_BITS)
TARGET_BUCKET_SIZE = 2**13
BUCKET_CAPACITY = 2**18
BATCHES_PER_BUCKETING_STEP = 32
# A bucket id holds the key hash in its high bits and the mask index in its low bits.
MASK_ID_RANGE = 2**20
MAX_PREFILTER_RUN_LENGTH = 8192
NEIGHBOURS_PER_STEP = 32


def _hash_distinct_ngrams(
    letters: np.ndarray, lengths: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the distinct n-grams of up to `LINES_PER_SORT` lines, and the count per line.

    A line shorter than `GRAM_CHARS` uses its id as its only n-gram. Past offset `DOUBLE_GRAMS_MIN_LENGTH` in a line,
    n-grams are twice as long.
    """
    ngrams = np.zeros(len(letters), np.uint32)
    for offset in range(GRAM_CHARS):
        ngrams[: len(letters[offset:])] += letters[offset:]
        ngrams *= np.uint32(0x9E3779B1)
    starts = lengths_to_offsets(lengths)
    fill_values = np.where(lengths >= GRAM_CHARS, ngrams[starts], ids.astype(np.uint32))
    for offset_from_end in range(1, GRAM_CHARS):
        ngrams[starts + np.maximum(lengths - offset_from_end, 0)] = fill_values
    for line in np.flatnonzero(lengths > DOUBLE_GRAMS_MIN_LENGTH):
        tail = ngrams[
            starts[line] + DOUBLE_GRAMS_MIN_LENGTH : starts[line] + lengths[line]
        ]
        tail[:-GRAM_CHARS] += tail[GRAM_CHARS:] * np.uint32(0x85EBCA6B)
    line_bits = np.arange(len(lengths), dtype=np.uint32) << GRAM_BITS
    ngrams >>= 32 - GRAM_BITS
    ngrams |= np.repeat(line_bits, lengths)
    ngrams.sort()
    ngrams = ngrams[run_start_mask(ngrams)]
    hashes = (ngrams | np.uint32(2**32 - 2**GRAM_BITS)) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes, np.diff(np.searchsorted(ngrams, line_bits), append=len(ngrams))


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each non-empty run of 64-bit hashes, the bits that are set in more than half of them.

    Each sum counts eight bit positions in one-byte lanes, so runs are summed in chunks of at most 255 to avoid overflow.
    """
    chunk_counts = -(-counts // 255)
    chunk_starts = np.repeat(
        lengths_to_offsets(counts), chunk_counts
    ) + 255 * concat_ranges(0, chunk_counts)
    sums = np.empty((len(chunk_starts), 8), np.uint64)
    lanes = np.empty_like(hashes)
    for bit in range(8):
        np.right_shift(hashes, np.uint64(bit), out=lanes)
        lanes &= np.uint64(0x0101010101010101)
        sums[:, bit] = np.add.reduceat(lanes, chunk_starts)
    bit_counts = (
        sums.view(np.uint8).reshape(-1, 8, 8).transpose(0, 2, 1).reshape(-1, 64)
    )
    majority = (
        2
        * np.add.reduceat(bit_counts, lengths_to_offsets(chunk_counts), dtype=np.int64)
        > counts[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def _split_lines(joined: JoinedTexts) -> tuple[np.ndarray, ...]:
    """Return all line end offsets, plus the indices, letters, lengths and ids of lines with a letter or digit."""
    folded = fold_code_points(joined.codes)
    line_ends = np.flatnonzero(folded == NEWLINE)
    is_letter = folded > SPACE
    lengths = np.add.reduceat(
        is_letter, np.append(0, line_ends[:-1] + 1), dtype=np.int32
    )
    line_indices = np.flatnonzero(lengths)
    letters = folded[is_letter]
    lengths = lengths[line_indices]
    bounds = np.append(0, np.cumsum(lengths)).tolist()
    ids = np.array(
        [xxh3_64_intdigest(letters[start:end]) for start, end in pairwise(bounds)],
        np.uint64,
    )
    return line_ends, line_indices, letters, lengths, ids


def _compute_line_signatures(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        *_, letters, lengths, ids = _split_lines(join_texts(batch["text"].to_pylist()))
        yield from gram_bands.compute_signatures(letters, lengths, ids, similarity)


def _fingerprint_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        joined = join_texts(batch["text"].to_pylist())
        line_ends, line_indices, letters, lengths, ids = _split_lines(joined)
        bounds = np.append(0, np.cumsum(lengths)).tolist()
        fingerprints = np.empty_like(ids)
        for start in range(0, len(line_indices), LINES_PER_SORT):
            end = min(start + LINES_PER_SORT, len(line_indices))
            ngram_hashes, counts = _hash_distinct_ngrams(
                letters[bounds[start] : bounds[end]], lengths[start:end], ids[start:end]
            )
            fingerprints[start:end] = majority_bits(ngram_hashes, counts)

        doc_indices = joined.text_at(line_ends[line_indices])
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "line_no": (
                line_indices - np.searchsorted(line_ends, joined.starts)[doc_indices]
            ).astype(np.int32),
            "id": ids.view(np.int64),
            "fingerprint": fingerprints.view(np.int64),
        }
        yield pa.record_batch(columns)


def compute_line_fingerprints(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``line_no``, hash ``id`` and SimHash ``fingerprint`` for each line with a letter or digit."""
    return texts.mapInArrow(
        _fingerprint_lines, "doc_id long, line_no int, id long, fingerprint long"
    )


def _find_close_pairs(
    fingerprints: np.ndarray, block_masks: list[int], radius: int
) -> Iterator[Pairs]:
    """Yield index pairs that connect all fingerprints within Hamming distance ``radius``.

    Runs of equal block keys longer than `MAX_PREFILTER_RUN_LENGTH` are linked without checking the distance.
    """
    for block_mask in block_masks:
        keys = mix64(fingerprints & np.uint64(block_mask)).astype(np.uint16)
        order = np.argsort(keys, kind="stable")
        sorted_fingerprints = fingerprints[order]
        starts, lengths = run_starts_and_lengths(run_start_mask(keys[order]))
        remaining_in_run = np.repeat(starts + lengths - 1, lengths) - np.arange(
            len(order)
        )
        in_oversized_run = np.repeat(lengths > MAX_PREFILTER_RUN_LENGTH, lengths)
        chain_indices = np.flatnonzero(in_oversized_run & (remaining_in_run > 0))
        yield order[chain_indices], order[chain_indices + 1]
        padded = np.append(
            sorted_fingerprints, sorted_fingerprints[-1].repeat(NEIGHBOURS_PER_STEP)
        )
        windows = sliding_window_view(padded, NEIGHBOURS_PER_STEP)
        pending = np.flatnonzero(~in_oversized_run)
        offset = 1
        while len(pending := pending[remaining_in_run[pending] >= offset]):
            differences = windows[pending + offset]
            differences ^= sorted_fingerprints[pending, None]
            row, col = np.divmod(
                np.flatnonzero(np.bitwise_count(differences) <= radius),
                NEIGHBOURS_PER_STEP,
            )
            yield order[pending[row]], order.take(
                pending[row] + offset + col, mode="clip"
            )
            offset += NEIGHBOURS_PER_STEP


def _assign_to_buckets(
    batches: Iterator[pa.RecordBatch], masks: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per bucket for each chunk of lines, with the bucket id and its line ids and fingerprints."""
    for lines in map(
        pa.Table.from_batches, batched(batches, BATCHES_PER_BUCKETING_STEP)
    ):
        ids = lines["id"].to_numpy()
        fingerprints = lines["fingerprint"].to_numpy()
        for mask_id, mask in enumerate(masks):
            bucket_ids = (
                mix64(fingerprints.view(np.uint64) & np.uint64(mask)).view(np.int64)
                & -MASK_ID_RANGE
                | mask_id
            )
            order = np.argsort(bucket_ids)
            starts, lengths = run_starts_and_lengths(run_start_mask(bucket_ids[order]))
            list_columns = {
                "ids": to_list_array(ids[order], lengths),
                "fingerprints": to_list_array(fingerprints[order], lengths),
            }
            yield pa.record_batch({"bucket": bucket_ids[order[starts]], **list_columns})


def _prefilter_bucket(
    bucket: pa.Table, inner_blocks: list[list[int]], radius: int
) -> pa.Table:
    """Split a bucket into connected components of close fingerprints, dropping lines with no match."""
    ids, fingerprints = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("ids", "fingerprints")
    )
    bucket_id = bucket["bucket"][0].as_py()
    pairs = _find_close_pairs(
        fingerprints.view(np.uint64), inner_blocks[bucket_id % MASK_ID_RANGE], radius
    )
    roots, leaves = reduce_to_star_edges(pairs)
    unique_roots = np.unique(roots)
    return pa.table(
        {
            "bucket": ids[np.append(roots, unique_roots)] ^ bucket_id,
            "id": ids[np.append(leaves, unique_roots)],
        }
    )


def find_candidate_sets(
    distinct_lines: DataFrame, radius: int, capacity: int = BUCKET_CAPACITY
) -> DataFrame:
    """Return ``(bucket, id)`` rows in which any two lines within SimHash Hamming distance ``radius`` share a bucket.

    Buckets with more than ``capacity`` lines are too large to prefilter in one task, so they are passed through
    unfiltered and verified in shards.
    """
    masks = choose_key_masks(radius, distinct_lines.count(), TARGET_BUCKET_SIZE)
    inner_blocks = [split_mask(ALL_BITS_MASK - mask, radius + 1) for mask in masks]
    bucketed = distinct_lines.select("id", "fingerprint").mapInArrow(
        partial(_assign_to_buckets, masks=masks),
        "bucket long, ids array<long>, fingerprints array<long>",
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(F.sum(size("ids")).alias("lines"))
    oversized_buckets = stored(bucket_sizes.where(F.col("lines") > capacity), "crowded")
    regular_rows, oversized_rows = (
        bucketed.join(broadcast_if_small(oversized_buckets), "bucket", how)
        for how in ("left_anti", "left_semi")
    )
    prefiltered = regular_rows.groupBy("bucket").applyInArrow(
        lambda bucket: _prefilter_bucket(bucket, inner_blocks, radius),
        "bucket long, id long",
    )
    return prefiltered.union(oversized_rows.select("bucket", explode("ids")))


def _normalize_line(line: dict) -> str:
    return normalize_letters(line["text"])


def _match_duplicate_lines(
    texts: DataFrame, max_distance: int, similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return all line occurrences and the subset that duplicate an earlier line."""
    lines = stored(compute_line_fingerprints(texts), "lines")
    distinct_lines = aggregate_distinct_lines(lines, "fingerprint")
    signatures = texts.mapInArrow(
        partial(_compute_line_signatures, similarity=similarity),
        gram_bands.SIGNATURE_SCHEMA,
    )
    minhash_candidates = gram_bands.candidate_sets(signatures, similarity)
    candidates = stored(
        find_candidate_sets(distinct_lines, max_distance).union(minhash_candidates),
        "candidates",
    )
    verifier = Verifier(
        _normalize_line,
        partial(edit_distance.are_similar, similarity=similarity),
        partial(edit_distance.possibly_similar, similarity=similarity),
        partial(edit_distance.share_enough_grams, similarity=similarity),
        partial(edit_distance.plainly_similar, similarity=similarity),
    )
    occurrences = lines.drop("fingerprint")
    distinct_lines = distinct_lines.drop("fingerprint")
    return lines, find_duplicate_occurrences(
        occurrences, distinct_lines, drop_nested_buckets(candidates), texts, verifier
    )


def _collect_removed_lines(duplicates: DataFrame) -> DataFrame:
    return duplicates.groupBy("doc_id").agg(
        sort_array(collect_list("line_no")).alias("removed_lines")
    )


def find_duplicate_lines(
    docs: DataFrame, max_distance: int = 6, similarity: float = 0.8
) -> DataFrame:
    """Return the lines to remove as ``doc_id`` and zero-based ``line_no``, with ``kept_doc_id`` and ``kept_line_no``.

    Similarity is ``1 - Levenshtein distance / longer length``. The occurrence with the smallest ``doc_id`` and line
    number is kept. Lines without a letter or digit are always kept. The rules in `corpus` apply.
    Lines within SimHash Hamming distance ``max_distance`` are always compared, but more distant lines can also match.
    """
    return _match_duplicate_lines(select_texts(docs), max_distance, similarity)[1]


def deduplicate(
    docs: DataFrame, max_distance: int = 6, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_removed``, ``removed_lines`` and the remaining ``text`` for each document.

    See `find_duplicate_lines` for which lines are removed.
    """
    texts = select_texts(docs)
    removed = stored(
        _collect_removed_lines(
            _match_duplicate_lines(texts, max_distance, similarity)[1]
        ),
        "removed_lines",
    )
    line_numbers = coalesce("removed_lines", array())
    return hash_join_results(texts, removed).select(
        "doc_id",
        size(line_numbers).cast("long").alias("n_removed"),
        line_numbers.alias("removed_lines"),
        remove_lines_from_text(F.col("text"), line_numbers).alias("text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, max_distance: int = 6, similarity: float = 0.8
) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines`, preserving all columns.

    A document is dropped if all of its lines with a letter or digit are removed.
    """
    texts = select_texts(docs)
    lines, duplicates = _match_duplicate_lines(texts, max_distance, similarity)
    retained_docs = (
        texts.join(_collect_removed_lines(duplicates), "doc_id", "left")
        .join(lines.groupBy("doc_id").count(), "doc_id", "left")
        .where("removed_lines IS NULL OR size(removed_lines) < count")
    )
    return apply_line_removals(
        docs, stored(retained_docs.select("doc_id", "removed_lines"), "survivors")
    )
