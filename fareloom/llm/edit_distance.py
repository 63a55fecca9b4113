"""Exact threshold checks on the Levenshtein distance between strings."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fareloom.llm.arrays import (
    mix64,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    lengths_to_offsets,
    chunk_by_weight,
    hash_windows,
)
from fareloom.llm.folding import to_code_points

BLOCK_CHARS = 8
# Below this many pairs, individual comparisons are faster than the vectorized path.
LEAST_BULK_PAIRS = 16
MAX_BATCH_CHARS = 2**26
# Distance matrices are computed in square tiles with one bit per row, in batches sized to fit the CPU cache.
TILE, TILES_PER_STEP = 64, 2**12
QGRAM_CHARS = 3
# The q-gram count matrix has this many columns per character of the mean text length, capped by a total cell count.
COLUMNS_PER_CHAR, COUNTER_CELLS = 32, 2**22


def _greedy_alignment_within_limit(one: str, other: str, limit: int) -> bool:
    """Return whether a greedy block alignment costs at most ``limit``, counting unmatched spans as edits."""
    cost = start = aligned_end = other_aligned_end = 0
    length = len(one)
    while start < length:
        if cost + start - aligned_end > limit:
            return False
        block = one[start : start + BLOCK_CHARS]
        match_pos = other.find(
            block,
            other_aligned_end,
            other_aligned_end + min(limit, 4 * (start - aligned_end)) + 4 * BLOCK_CHARS,
        )
        if match_pos < 0:
            start += BLOCK_CHARS
            continue
        cost = cost + max(start - aligned_end, match_pos - other_aligned_end)
        shift = match_pos - start
        for size in (8 * BLOCK_CHARS, BLOCK_CHARS):
            while start < length and other.startswith(
                one[start : start + size], start + shift
            ):
                start += size
        aligned_end = min(start, length)
        other_aligned_end = aligned_end + shift
    return cost + max(length - aligned_end, len(other) - other_aligned_end) <= limit


def _common_prefix_length(one: str, other: str) -> int:
    length = min(len(one), len(other))
    mismatches = to_code_points(one[:length]) != to_code_points(other[:length])
    return int(mismatches.argmax()) if mismatches.any() else length


def is_within_edit_distance(one: str, other: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``limit``.

    A cheap greedy alignment accepts most similar pairs. Otherwise, the common prefix and suffix are trimmed and the
    rest is compared using bit vectors of the distance matrix's vertical deltas (Myers, 1999). Values along a diagonal
    increase by zero or one, so tracking the diagonal that ends in the final cell usually allows an early exit.
    """
    if abs(len(one) - len(other)) > limit:
        return False
    if _greedy_alignment_within_limit(one, other, limit):
        return True
    for _ in range(2):
        prefix_length = _common_prefix_length(one, other)
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    shorter, longer = sorted((one, other), key=len)
    distance = length_diff = len(longer) - len(shorter)
    if distance > limit or len(longer) <= limit:
        return distance <= limit

    match_masks: dict[str, int] = {}
    for position, char in enumerate(longer):
        match_masks[char] = match_masks.get(char, 0) | 1 << position
    v_pos = full_mask = (1 << len(longer)) - 1
    v_neg = 0
    for column, char in enumerate(shorter):
        matches = match_masks.get(char, 0)
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos | matches | v_neg) & full_mask
        distance += 1 - (diag_zero >> (column + length_diff) & 1)
        if distance > limit or distance + len(shorter) - column - 1 <= limit:
            break
        h_pos = (v_neg | full_mask ^ (diag_zero | v_pos)) << 1 | 1
        v_pos = ((diag_zero & v_pos) << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = diag_zero & h_pos
    return distance <= limit


def _max_edit_distance(one: str, other: str, similarity: float) -> int:
    return int(round((1 - similarity) * max(len(one), len(other)), 6))


def are_similar(one: str, other: str, similarity: float) -> bool:
    """Return whether the edit similarity, ``1 - distance / longer length``, is at least ``similarity``."""
    return is_within_edit_distance(
        one, other, _max_edit_distance(one, other, similarity)
    )


def plainly_similar(one: str, other: str, similarity: float) -> bool:
    """Approximate `are_similar` quickly, with no false positives. Most lightly edited texts pass."""
    limit = _max_edit_distance(one, other, similarity)
    return abs(len(one) - len(other)) <= limit and _greedy_alignment_within_limit(
        one, other, limit
    )


def _count_qgrams(texts: list[str], lengths: np.ndarray) -> np.ndarray:
    """Return hashed q-gram counts with one row per text. Each repeat of a q-gram is hashed as a distinct q-gram."""
    num_columns = max(
        min(COLUMNS_PER_CHAR * int(lengths.mean()), COUNTER_CELLS // len(texts)), 1
    )
    codes = to_code_points("".join(texts) + " " * QGRAM_CHARS).astype(np.uint64)
    qgrams_per_text = np.maximum(lengths - QGRAM_CHARS + 1, 0)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint64), qgrams_per_text)
    hashes = hash_windows(mix64(codes), QGRAM_CHARS)[
        concat_ranges(lengths_to_offsets(lengths), qgrams_per_text)
    ]
    qgrams = np.sort(rows << 32 | hashes >> 32)
    occurrences = concat_ranges(
        0, run_starts_and_lengths(run_start_mask(qgrams))[1]
    ).view(np.uint64)
    cells = rows * num_columns + (
        (mix64(qgrams << 32 | occurrences) >> 32) * num_columns >> 32
    )
    counts = np.zeros(len(texts) * num_columns, np.float32)
    np.add.at(counts, cells.view(np.int64), np.float32(1))
    return counts.reshape(len(texts), num_columns)


def share_enough_grams(
    texts: list[str], ones: slice, others: slice, similarity: float
) -> np.ndarray:
    """Return a boolean matrix of ``texts[ones]`` by ``texts[others]`` that is false only where `are_similar` fails.

    One edit changes at most q q-grams, which gives a lower bound on how many similar texts share (Ukkonen, 1992).
    One matrix product gives an upper bound on the shared q-grams of every pair; hash collisions can only raise it.
    """
    lengths = np.array([len(text) for text in texts])
    limits = np.round((1 - similarity) * lengths, 6).astype(np.int64)
    min_shared = (lengths + 1 - QGRAM_CHARS * (limits + 1)).astype(np.float32)
    counts = _count_qgrams(texts, lengths)
    min_lengths = lengths - limits
    shared = counts[ones] @ counts[others].T
    passes_length_filter = (lengths[others] >= min_lengths[ones, None]) & (
        lengths[ones, None] >= min_lengths[others]
    )
    is_longer = lengths[ones, None] >= lengths[others]
    return passes_length_filter & (
        is_longer & (shared >= min_shared[ones, None])
        | ~is_longer & (shared >= min_shared[others])
    )


def _encode_symbols(texts: list[str]) -> tuple[np.ndarray, int]:
    """Encode the concatenated texts as dense ids. Return sliding windows of `TILE` ids and the alphabet size."""
    codes = to_code_points("".join(texts) + " " * TILE)
    present = np.zeros(codes.max() + 1, bool)
    present[codes] = True
    symbol_ids = (np.cumsum(present) - present).astype(
        np.min_scalar_type(present.sum())
    )
    return sliding_window_view(symbol_ids[codes], TILE), int(present.sum())


def _build_match_masks(
    symbols: np.ndarray,
    alphabet_size: int,
    row_starts: np.ndarray,
    col_starts: np.ndarray,
) -> np.ndarray:
    """Return, per column and tile, a bitmask of the rows that match the column's character."""
    row_starts, inverse = np.unique(row_starts, return_inverse=True)
    masks = np.zeros(len(row_starts) * alphabet_size, np.uint64)
    cells = symbols[row_starts] + np.arange(len(row_starts))[:, None] * alphabet_size
    np.add.at(
        masks,
        cells.ravel(),
        np.tile(1 << np.arange(TILE, dtype=np.uint64), len(row_starts)),
    )
    return masks.take(symbols[col_starts].T.copy() + inverse * alphabet_size)


def _fill_tiles(
    levels: np.ndarray, vertical: np.ndarray, horizontal: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the deltas along each tile's right and bottom edges from those along its left and top edges.

    Uses the same recurrence as `is_within_edit_distance`. ``levels`` holds the output of `_build_match_masks` and is
    overwritten in place with bitmasks of the cells whose diagonal delta is zero.
    """
    (v_pos, v_neg), (edge_pos, edge_neg), high_bit = (
        vertical,
        horizontal,
        np.array(TILE - 1, np.uint64),
    )
    for diag_zero in levels:
        carry_pos = edge_pos >> high_bit
        carry_neg = edge_neg >> high_bit
        diag_zero |= carry_neg
        diag_zero |= (diag_zero & v_pos) + v_pos ^ v_pos | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        h_pos_shifted = h_pos + h_pos | carry_pos
        h_neg_shifted = h_neg + h_neg | carry_neg
        edge_pos = edge_pos + edge_pos | h_pos >> high_bit
        edge_neg = edge_neg + edge_neg | h_neg >> high_bit
        v_pos = h_neg_shifted | ~(diag_zero | h_pos_shifted)
        v_neg = diag_zero & h_pos_shifted
    return np.stack([v_pos, v_neg]), np.stack([edge_pos, edge_neg])


def _verify_pairs_vectorized(
    texts: list[str], pairs: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs within their edit distance limits and of the pairs still undecided.

    The first text of each pair must be non-empty and no longer than the second. All distance matrices are computed
    together, one antidiagonal of tiles at a time and only in the band that a path within the limit can reach. A pair
    is pruned once the diagonal ending in its final cell exceeds the limit, which happens early for unrelated texts.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    (
        (symbols, alphabet_size),
        (short_lengths, long_lengths),
        (col_starts, row_starts),
    ) = (_encode_symbols(texts), lengths[pairs.T], lengths_to_offsets(lengths)[pairs.T])
    length_diffs = long_lengths - short_lengths
    heights = -(-long_lengths // TILE)
    widths = -(-short_lengths // TILE)
    upper_band, lower_band = (
        ((limits - length_diffs) // 2 + offset + TILE - 1) // TILE
        for offset in (0, length_diffs)
    )
    edge_offsets, (vertical, horizontal) = lengths_to_offsets(heights), np.zeros(
        (2, 2, heights.sum()), np.uint64
    )
    vertical[0] = horizontal[0] = 2**TILE - 1
    distances = length_diffs.copy()
    pending = np.arange(len(pairs))
    antidiagonal = 0
    tile_columns = np.arange(TILE)[:, None]
    while len(pending) >= LEAST_BULK_PAIRS:
        first_row = np.maximum(
            (antidiagonal - upper_band[pending] + 1) // 2,
            antidiagonal + 1 - widths[pending],
        ).clip(0)
        end_row = np.minimum(
            (antidiagonal + lower_band[pending]) // 2 + 1, heights[pending]
        ).clip(first_row, antidiagonal + 1)
        pair_indices = np.repeat(pending, end_row - first_row)
        rows = concat_ranges(first_row, end_row - first_row)
        for start in range(0, len(rows), TILES_PER_STEP):
            pair = pair_indices[start : start + TILES_PER_STEP]
            row = rows[start : start + TILES_PER_STEP]
            top = row * TILE
            left = (antidiagonal - row) * TILE
            v_idx = edge_offsets[pair] + row
            h_idx = edge_offsets[pair] + antidiagonal - row
            masks = _build_match_masks(
                symbols, alphabet_size, row_starts[pair] + top, col_starts[pair] + left
            )
            input_deltas = vertical.take(v_idx, axis=1), horizontal.take(h_idx, axis=1)
            vertical[:, v_idx], horizontal[:, h_idx] = _fill_tiles(masks, *input_deltas)
            diag_offset = left + length_diffs[pair] - top
            remaining_cols = short_lengths[pair] - left
            diag_tiles = np.flatnonzero(abs(diag_offset) < TILE)
            diag_deltas = (
                ~masks.take(diag_tiles, axis=1)
                >> (diag_offset[diag_tiles] + tile_columns).view(np.uint64)
            ).astype(np.uint8)
            np.add.at(
                distances,
                pair[diag_tiles],
                (diag_deltas & (tile_columns < remaining_cols[diag_tiles])).sum(
                    axis=0, dtype=np.int64
                ),
            )
        antidiagonal += 1
        pending = pending[
            (distances[pending] <= limits[pending])
            & (antidiagonal + 1 < heights[pending] + widths[pending])
        ]
    return (
        np.setdiff1d(np.flatnonzero(distances <= limits), pending, assume_unique=True),
        pending,
    )


def possibly_similar(
    texts: list[str],
    pairs: list[tuple[int, int]],
    similarity: float,
    proven: set | None = None,
) -> Iterator[list[int]]:
    """Yield pairs of indices into ``texts``, dropping those that vectorized checks show to fail `are_similar`.

    Pairs that the vectorized distance check confirms as similar are added to ``proven`` before they are yielded.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    pairs = np.fromiter(chain.from_iterable(pairs), np.int64).reshape(-1, 2)
    pairs = np.where(
        lengths[pairs[:, :1]] <= lengths[pairs[:, 1:]], pairs, pairs[:, ::-1]
    )
    short_lengths, long_lengths = lengths[pairs].T
    limits = np.round((1 - similarity) * long_lengths, 6).astype(np.int64)
    yield from pairs[long_lengths <= limits].tolist()
    candidates = np.flatnonzero(
        (long_lengths - short_lengths <= limits) & (limits < long_lengths)
    )
    for chunk in chunk_by_weight(long_lengths[candidates], MAX_BATCH_CHARS):
        chunk_pairs = pairs[candidates[chunk]]
        verified, undecided = _verify_pairs_vectorized(
            texts, chunk_pairs, limits[candidates[chunk]]
        )
        if proven is not None:
            proven.update(map(tuple, chunk_pairs[verified].tolist()))
        yield from chunk_pairs[np.append(verified, undecided)].tolist()
