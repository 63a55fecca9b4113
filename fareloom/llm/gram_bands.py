"""Candidate generation for edit distance checks, using MinHash LSH over character n-grams.

Editing a fifth of a line makes its SimHash nearly as distant as an unrelated line's, but leaves many n-grams intact.
Lines are therefore compared when they match on a band of two consecutive MinHash values. They become candidates if
their lengths allow the required similarity and their full signatures agree more than expected by chance.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, cycle, islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from fareloom.llm.arrays import (
    to_binary_array,
    concat_binary_values,
    mix64,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    split_batches,
    lengths_to_offsets,
    hash_windows,
)
from fareloom.llm.components import Pairs, reduce_to_star_edges
from fareloom.llm.corpus import stored

SIGNATURE_SCHEMA = "id long, length int, width int, signature binary"
NUM_HASHES = 128
NUM_BANDS = NUM_HASHES // 2
# The n-gram width grows by one at each of these line lengths, so unrelated lines share few n-grams at any length.
GRAM_WIDTH_THRESHOLDS = 16 * 3 ** np.arange(18)
MIN_GRAM_WIDTH = 3
# Signatures are compared on `PLANES` bits per hash. Jaccard estimates below `NOISE` are indistinguishable from chance.
PLANES, NOISE = 4, 0.18
LINES_PER_BUCKET = 2**14
# Spark has per-row overhead when passing signatures to a task, so several are packed into each stored row.
LINES_PER_BUNDLE, LINES_PER_DEAL = 16, 2**16
# Bands are shuffled a few at a time to limit disk usage. This does not affect the resulting candidates.
LEAST_BANDS_PER_PASS, ENTRIES_PER_PASS = 4, 2**22
PAIRS_PER_STEP, NEIGHBOURS_PER_STEP = 2**15, 16

_PACKED_SIGNATURE_SCHEMA = "id binary, length binary, width binary, signature binary"
_NUMERIC_DTYPES = {"id": np.int64, "length": np.int32, "width": np.int32}
# An entry is a row of 64-bit words: the id, the sort key (n-gram width, band key and length), and the bit planes.
_WORDS_PER_ENTRY = 2 + PLANES * NUM_HASHES // 64


def compute_signatures(
    letters: np.ndarray, lengths: np.ndarray, ids: np.ndarray, similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield `SIGNATURE_SCHEMA` rows for concatenated non-empty lines, storing the MinHash values as eight bit planes.

    Each line gets a signature for its own n-gram width and for the width of any longer line it could be similar to.
    """
    multipliers = (
        mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    char_hashes = mix64(np.arange(letters.max(initial=0) + 1, dtype=np.uint64))
    min_widths, max_widths = MIN_GRAM_WIDTH + np.searchsorted(
        GRAM_WIDTH_THRESHOLDS,
        [lengths, _max_similar_length(lengths, similarity)],
        "right",
    )
    for width in range(MIN_GRAM_WIDTH, max_widths.max(initial=0) + 1):
        selected = (min_widths <= width) & (width <= max_widths)
        if not selected.any():
            continue
        selected_lengths = lengths[selected]
        padding = width - 1
        starts = lengths_to_offsets(selected_lengths + padding)
        padded = np.zeros((selected_lengths + padding).sum() + padding, np.uint64)
        is_letter = np.ones(len(padded), bool)
        is_letter[starts[:, None] + np.arange(padding)] = is_letter[-padding:] = False
        padded[is_letter] = char_hashes.take(letters[np.repeat(selected, lengths)])
        ngram_hashes = (hash_windows(padded, width) >> np.uint64(32)).astype(
            np.uint32
        ) | 1
        permuted = np.empty_like(ngram_hashes)
        minhashes = np.empty((NUM_HASHES, len(selected_lengths)), np.uint32)
        for multiplier, minhash_row in zip(multipliers[:, None], minhashes):
            np.minimum.reduceat(
                np.multiply(ngram_hashes, multiplier, out=permuted),
                starts,
                out=minhash_row,
            )
        hashes = mix64(minhashes.astype(np.uint64)).astype(np.uint8).T.copy()
        planes = np.hstack([np.packbits(hashes & 1 << bit, axis=1) for bit in range(8)])
        columns = {
            "id": ids[selected].view(np.int64),
            "length": selected_lengths,
            "width": np.full(len(selected_lengths), width, np.int32),
            "signature": to_binary_array(
                planes, np.full(len(selected_lengths), NUM_HASHES)
            ),
        }
        yield pa.record_batch(columns)


def _max_similar_length(lengths: np.ndarray, similarity: float) -> np.ndarray:
    """Return, for each line length, the maximum length of a line that can be similar to it."""
    return np.minimum(lengths / max(similarity, 2**-31) + 1e-3, 2**31).astype(np.int64)


def _compute_band_keys(signatures: np.ndarray, band: int) -> np.ndarray:
    """Return 16-bit band keys by gathering the band's two hashes from all bit planes."""
    bits = signatures[:, band // 4 :: NUM_HASHES // 8].copy() >> 6 - 2 * (band % 4) & 3
    return bits @ 4 ** np.arange(8, dtype=np.uint16)


def _pack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack up to `LINES_PER_BUNDLE` rows of `SIGNATURE_SCHEMA` into each row of binary columns."""
    for batch in filter(len, batches):
        counts = np.diff(np.arange(0, len(batch), LINES_PER_BUNDLE), append=len(batch))
        columns = {name: batch[name].to_numpy() for name in _NUMERIC_DTYPES}
        columns["signature"] = concat_binary_values(batch["signature"]).reshape(
            -1, NUM_HASHES
        )
        yield pa.record_batch(
            {
                name: to_binary_array(values, counts * values[0].nbytes)
                for name, values in columns.items()
            }
        )


def _unpack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack the output of `_pack_signatures` into batches of about `LINES_PER_DEAL` lines."""
    for packed_batch in split_batches(
        batches, "signature", LINES_PER_DEAL * NUM_HASHES
    ):
        columns = {
            name: concat_binary_values(packed_batch[name]).view(dtype)
            for name, dtype in _NUMERIC_DTYPES.items()
        }
        signatures = to_binary_array(
            concat_binary_values(packed_batch["signature"]),
            np.full(len(columns["id"]), NUM_HASHES),
        )
        yield pa.record_batch({**columns, "signature": signatures})


def _assign_to_buckets(
    batches: Iterator[pa.RecordBatch], bands: tuple[int, ...], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per bucket for each batch, containing the packed entries assigned to that bucket."""
    for batch in batches:
        signatures = concat_binary_values(batch["signature"]).reshape(-1, NUM_HASHES)
        ids, lengths, widths = (
            batch[name].to_numpy().astype(np.int64) for name in _NUMERIC_DTYPES
        )
        entries = np.column_stack(
            [ids, lengths, signatures.view(np.int64)[:, : _WORDS_PER_ENTRY - 2]]
        )
        for band in bands:
            keys = widths << 16 | _compute_band_keys(signatures, band)
            entries[:, 1] = keys << 32 | lengths
            bucket_ids = (keys % buckets).astype(np.min_scalar_type(buckets))
            order = np.argsort(bucket_ids, kind="stable")
            starts, counts = run_starts_and_lengths(run_start_mask(bucket_ids[order]))
            packed = to_binary_array(
                entries.take(order, axis=0), counts * 8 * _WORDS_PER_ENTRY
            )
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[starts]] + np.int64(band * buckets),
                    "entries": packed,
                }
            )


def _assign_packed_to_buckets(
    batches: Iterator[pa.RecordBatch], bands: tuple[int, ...], buckets: int
) -> Iterator[pa.RecordBatch]:
    return _assign_to_buckets(_unpack_signatures(batches), bands, buckets)


def _min_matching_hashes(widths: np.ndarray, similarity: float) -> np.ndarray:
    """Return the required number of matching hashes, somewhat below that expected for randomly scattered edits."""
    intact_fraction = similarity**widths
    jaccard = np.maximum(0.8 * intact_fraction / (2 - intact_fraction), NOISE)
    return (NUM_HASHES * (jaccard + (1 - jaccard) / 2**PLANES)).astype(np.uint8)


def _agreement(differences: Iterator[np.ndarray]) -> np.ndarray:
    """Count the matching hashes in pairs of signatures, given the XOR of each of their 64-bit words in order."""
    mismatch_masks = list(islice(differences, NUM_HASHES // 64))
    for mask, xor_words in zip(cycle(mismatch_masks), differences):
        mask |= xor_words
    return NUM_HASHES - reduce(np.add, map(np.bitwise_count, mismatch_masks))


def _find_pairs_at_offsets(
    planes: np.ndarray, needed: np.ndarray, lines: np.ndarray, offsets: range
) -> Iterator[Pairs]:
    """Yield pairs that are one of ``offsets`` apart in ``lines`` and have at least ``needed`` matching hashes."""
    padded_planes = planes.take(
        np.append(lines, np.full(offsets.stop, len(needed))), axis=1
    )
    shifted = sliding_window_view(padded_planes, len(lines), axis=1)
    needed = needed[lines]
    for offset_batch in batched(offsets, max(PAIRS_PER_STEP // len(lines), 1)):
        match_counts = _agreement(
            words[offset_batch[0] : offset_batch[-1] + 1] ^ words[0]
            for words in shifted
        )
        offset_idx, line_idx = np.divmod(
            np.flatnonzero(match_counts >= needed), len(lines)
        )
        in_bounds = line_idx + offset_batch[0] + offset_idx < len(lines)
        yield lines[line_idx[in_bounds]], lines[
            (line_idx + offset_batch[0] + offset_idx)[in_bounds]
        ]


def _find_neighbour_pairs(
    planes: np.ndarray, needed: np.ndarray, pending: np.ndarray, cursors: np.ndarray
) -> Iterator[Pairs]:
    """Compare each pending line with `NEIGHBOURS_PER_STEP` entries starting at its cursor and yield matching pairs."""
    windows = sliding_window_view(planes, NEIGHBOURS_PER_STEP, axis=1)
    for lines in np.array_split(
        pending, 1 + len(pending) * NEIGHBOURS_PER_STEP // PAIRS_PER_STEP
    ):
        starts = cursors[lines]
        match_counts = _agreement(words[starts] ^ words[lines, :1] for words in windows)
        row, col = np.divmod(
            np.flatnonzero(match_counts >= needed[lines, None]), NEIGHBOURS_PER_STEP
        )
        yield lines[row], starts[row] + col


def _merge_groups(
    groups: np.ndarray, pairs: Iterator[Pairs], ends: np.ndarray
) -> np.ndarray:
    """Merge the groups linked by ``pairs``, ignoring pairs whose second line is past the first's neighbour range."""
    edges = (
        (groups[src[in_range]], groups[dst[in_range]])
        for src, dst in pairs
        if (in_range := dst < ends[src]).any()
    )
    roots, leaves = reduce_to_star_edges(
        (src[src != dst], dst[src != dst]) for src, dst in edges
    )
    if not len(leaves):
        return groups
    labels = np.arange(len(groups))
    labels[leaves] = roots
    return labels[groups]


def _find_next_outside_group(
    groups: np.ndarray, lines: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return, for each line, the first index at or after its entry in ``starts`` that belongs to a different group."""
    bounds = np.append(np.flatnonzero(run_start_mask(groups)), len(groups))
    next_indices = starts.copy()
    same_group = groups[starts] == groups[lines]
    next_indices[same_group] = bounds[
        np.searchsorted(bounds, starts[same_group], "right")
    ]
    return next_indices


def _cluster_entries(entries: np.ndarray, similarity: float) -> np.ndarray:
    """Label each entry with the first index in its connected component. Entries must be ordered by sort key.

    Lines with neighbours left to check are compared with a shifted copy of the array at increasing offsets. A line
    that reaches a long run of its own group is deferred to a second phase that skips such runs, so large clusters of
    near-duplicates are resolved quickly.
    """
    sort_keys = entries[:, 1].copy()
    lengths = entries[:, 1] & 2**32 - 1
    ends = np.searchsorted(
        sort_keys,
        sort_keys - lengths + _max_similar_length(lengths, similarity),
        "right",
    )
    min_matches = _min_matching_hashes(
        np.arange(MIN_GRAM_WIDTH + len(GRAM_WIDTH_THRESHOLDS) + 1), similarity
    )[sort_keys >> 48]
    planes = np.zeros(
        (_WORDS_PER_ENTRY - 2, len(entries) + NEIGHBOURS_PER_STEP), np.uint64
    )
    planes[:, : len(entries)] = entries[:, 2:].T
    groups = np.arange(len(entries))
    pending = np.arange(len(entries))
    cursors = ends.copy()
    offsets = range(1, 7)
    while len(pending := pending[pending + offsets.start < ends[pending]]):
        starts = pending + offsets.start
        deferred = (
            _find_next_outside_group(groups, pending, starts)
            >= starts + NEIGHBOURS_PER_STEP
        )
        cursors[pending[deferred]] = starts[deferred]
        if len(pending := pending[~deferred]):
            stops = np.minimum(
                np.append(pending[1:], len(entries)),
                np.minimum(ends[pending], pending + offsets.stop),
            )
            groups = _merge_groups(
                groups,
                _find_pairs_at_offsets(
                    planes,
                    min_matches,
                    concat_ranges(pending, stops - pending),
                    offsets,
                ),
                ends,
            )
        offsets = range(offsets.stop, 2 * offsets.stop)
    pending = np.flatnonzero(cursors < ends)
    while len(pending := pending[cursors[pending] < ends[pending]]):
        cursors[pending] = _find_next_outside_group(groups, pending, cursors[pending])
        pending = pending[cursors[pending] < ends[pending]]
        groups = _merge_groups(
            groups, _find_neighbour_pairs(planes, min_matches, pending, cursors), ends
        )
        cursors[pending] += NEIGHBOURS_PER_STEP
    return groups


def _prefilter_bucket(bucket: pa.Table, similarity: float) -> pa.Table:
    """Return a bucket's connected components, keyed by minimum id so that overlapping sets merge across bands."""
    entries = (
        concat_binary_values(bucket["entries"])
        .view(np.int64)
        .reshape(-1, _WORDS_PER_ENTRY)
    )
    entries = entries.take(np.argsort(entries[:, 1]), axis=0)
    ids = entries[:, 0].copy()
    groups = _cluster_entries(entries, similarity)
    min_ids = ids.copy()
    np.minimum.at(min_ids, groups, ids)
    has_match = np.bincount(groups)[groups] > 1
    return pa.table({"bucket": min_ids[groups[has_match]], "id": ids[has_match]})


def candidate_sets(signatures: DataFrame, similarity: float) -> DataFrame:
    """Return ``(bucket, id)`` rows in which lines that may meet the edit ``similarity`` threshold share a bucket."""
    packed_signatures = stored(
        signatures.distinct().mapInArrow(_pack_signatures, _PACKED_SIGNATURE_SCHEMA),
        "signatures",
    )
    num_signatures = (
        packed_signatures.agg(F.sum(octet_length("id"))).first()[0] or 8
    ) // 8
    candidate_dfs = []
    for bands in batched(
        range(NUM_BANDS), max(LEAST_BANDS_PER_PASS, ENTRIES_PER_PASS // num_signatures)
    ):
        assign_buckets = partial(
            _assign_packed_to_buckets,
            bands=bands,
            buckets=-(-num_signatures // LINES_PER_BUCKET),
        )
        buckets = packed_signatures.mapInArrow(
            assign_buckets, "bucket long, entries binary"
        ).groupBy("bucket")
        prefiltered = buckets.applyInArrow(
            lambda bucket: _prefilter_bucket(bucket, similarity), "bucket long, id long"
        )
        candidate_dfs.append(stored(prefiltered.distinct(), "band_sets"))
    return reduce(DataFrame.union, candidate_dfs).distinct()
