"""NumPy and Arrow building blocks for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays made from a slice stay in the processor's cache.
SLICE_BYTES = 2**18

_HASH_MULTIPLIER_A = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_B = np.uint64(0xD6E8FEB86659FD93)


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into stretches that weigh less than ``limit`` without their last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights) // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of a text or binary column."""
    for batch in batches:
        for rows in chunk_by_weight(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths are laid end to end."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them. The first does."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def run_starts_and_lengths(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin where ``heads`` is true."""
    starts = np.flatnonzero(heads)
    return starts, np.diff(starts, append=len(heads))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``start, ..., start + length - 1``, one range after another."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The inverse of `flattened`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def concat_binary_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The bytes of all values of a non-empty binary column without nulls, laid end to end."""
    values = column.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """The bytes of a contiguous array, cut into values of the given sizes without being copied."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, so that every output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(32))
    for factor in (_HASH_MULTIPLIER_B, _HASH_MULTIPLIER_A):
        mixed *= factor
        mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the non-empty runs into which ``lengths`` cuts ``values``. Order matters."""
    places = concat_ranges(1, lengths).view(np.uint64)
    return np.add.reduceat(
        mix64(values + places * _HASH_MULTIPLIER_A), lengths_to_offsets(lengths)
    )


def hash_windows(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """A 64-bit hash of every ``width`` successive items, from well-mixed hashes of every ``covered`` of them."""
    while covered < width:
        step = min(covered, width - covered)
        values = values[:-step] * _HASH_MULTIPLIER_A + values[step:]
        values ^= values >> np.uint64(29)
        covered += step
    return values


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` successive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
