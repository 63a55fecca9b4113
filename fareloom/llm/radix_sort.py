"""Depth-limited suffix sorting using most-significant-digit (MSD) radix sort."""

import numpy as np

DIGIT_BYTES = 8


def extract_radix_digits(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a big-endian integer, zero-padded past the end of the data."""
    return np.ndarray(len(data), ">u8", data + bytes(DIGIT_BYTES), strides=1)


def sort_suffixes(
    data: bytes, positions: np.ndarray, group_starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``positions`` by their first ``depth`` bytes, within the buckets marked by ``group_starts``.

    Returns the sorted positions and a mask marking the start of each group of suffixes that are equal to that depth.
    Each pass reads one more digit of the suffixes that are still tied and reorders only the groups that it splits.
    The sort is stable.
    """
    all_digits = extract_radix_digits(data)
    positions = positions.copy()
    group_starts = group_starts.copy()
    tied = np.arange(len(positions))
    for offset in range(0, depth, DIGIT_BYTES):
        is_start = group_starts[tied]
        digits = all_digits[offset:][positions[tied]] >> np.uint64(
            8 * max(offset + DIGIT_BYTES - depth, 0)
        )
        split_points = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_start[1:])
        if len(split_points):
            group_ids = np.cumsum(is_start, dtype=np.int32)
            is_split = np.zeros(group_ids[-1] + 1, bool)
            is_split[group_ids[split_points]] = True
            indices = np.flatnonzero(is_split[group_ids])
            sorted_indices = indices[np.lexsort((digits[indices], group_ids[indices]))]
            positions[tied[indices]], digits[indices] = (
                positions[tied[sorted_indices]],
                digits[sorted_indices],
            )
            is_start[1:] |= digits[1:] != digits[:-1]
            group_starts[tied] = is_start
            tied = tied[~(is_start & np.append(is_start[1:], True))]
    return positions, group_starts
