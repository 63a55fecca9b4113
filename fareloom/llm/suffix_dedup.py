"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Every byte covered by a window that occurred earlier is removed. A *window* is the first ``window`` bytes of a suffix,
so suffixes that compare equal at that depth are exactly the duplicate windows. Shuffling a hundred bytes per byte of
text is too expensive, so suffixes are bucketed by minimizer, as in k-mer counting:

1. A window's *anchor* (minimizer) is the minimum hash over its substrings of a third of its length. Equal windows
   have equal anchors, and dozens of consecutive windows, called a *run*, share the same anchor.
2. Runs are counted per anchor, without shuffling their text. A non-periodic run with a unique anchor contains no
   duplicates and needs no further processing.
3. The remaining runs are shuffled with their bytes to their anchor's bucket, where `radix_sort` sorts their suffixes.
   Skewed buckets are first deduplicated and recursively split using longer anchors, until none is skewed.
4. The first occurrence in each group of equal suffixes is emitted. Any window not emitted in step 2 or 4 is a
   duplicate.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from fareloom.llm import arrays
from fareloom.llm.corpus import hash_join_results, stored, select_texts
from fareloom.llm.radix_sort import DIGIT_BYTES, extract_radix_digits, sort_suffixes
from fareloom.llm.spans import (
    SPAN_ARRAY_TYPE,
    remove_spans,
    span_removal_schema,
    find_gaps,
    to_span_lists,
)
from fareloom.operators.sizes import broadcast_if_small

RUN_SCHEMA = "anchor long, doc_id long, start int, windows int"
MAX_WINDOWS_PER_BUCKET = 2**16


class _Segment(NamedTuple):
    """A slice of a document that begins at byte offset ``start`` and contains at least one complete window."""

    doc_id: int
    start: int
    data: bytes


def _iter_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[list[_Segment]]:
    """Yield size-bounded lists of segments covering the windows not already listed in ``first``.

    Long documents are split into overlapping segments.
    """
    segments, buffered_bytes = [], 0
    for batch in arrays.split_batches(batches, "data"):
        rows = zip(
            *(batch[name].to_pylist() for name in ("doc_id", "start", "data")),
            to_span_lists(batch["first"]),
        )
        for doc_id, base_offset, data, first_spans in rows:
            for gap_start, gap_end in find_gaps(first_spans, len(data) - window + 1):
                for start in range(gap_start, gap_end, arrays.SLICE_BYTES):
                    end = min(start + arrays.SLICE_BYTES, gap_end) + window - 1
                    segments.append(
                        _Segment(doc_id, base_offset + start, data[start:end])
                    )
                    buffered_bytes += end - start
                    if buffered_bytes >= arrays.SLICE_BYTES:
                        yield segments
                        segments, buffered_bytes = [], 0
    if segments:
        yield segments


def _deduplicate_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first row for each distinct ``data`` value. A duplicate run cannot contain a first occurrence."""
    dictionary_indices = runs["data"].dictionary_encode().indices.to_numpy()
    return runs.filter(arrays.run_start_mask(np.maximum.accumulate(dictionary_indices)))


def _find_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    seed_bytes = min(anchor_bytes, DIGIT_BYTES)
    for segments in _iter_segments(batches, window):
        doc_ids, doc_starts, chunks = zip(*segments)
        data, lengths = b"".join(chunks), np.array([len(chunk) for chunk in chunks])
        seeds = arrays.mix64(
            extract_radix_digits(data) >> np.uint64(8 * (DIGIT_BYTES - seed_bytes))
        )
        hashes = arrays.hash_windows(seeds, anchor_bytes, seed_bytes)
        anchors = arrays.sliding_window_min(hashes, window - anchor_bytes + 1)[
            : len(data) - window + 1
        ]

        offsets = arrays.lengths_to_offsets(lengths)
        window_start_limits = offsets + lengths - window + 1
        is_run_start = arrays.run_start_mask(anchors)
        is_run_start[offsets] = is_run_start[window_start_limits[:-1]] = True
        starts, window_counts = arrays.run_starts_and_lengths(is_run_start)
        # A run can contain duplicate windows only if it continues after an occurrence of its anchor leaves the window.
        recurring_anchor_positions = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
        )
        is_periodic = np.zeros(len(starts), bool)
        is_periodic[
            np.searchsorted(starts, recurring_anchor_positions, "right") - 1
        ] = True
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_start_limits[segment_indices]
        starts, window_counts, segment_indices = (
            starts[in_bounds],
            window_counts[in_bounds],
            segment_indices[in_bounds],
        )

        columns = {
            "anchor": anchors[starts].view(np.int64),
            "doc_id": np.array(doc_ids)[segment_indices],
            "start": (
                (np.array(doc_starts) - offsets)[segment_indices] + starts
            ).astype(np.int32),
            "windows": window_counts.astype(np.int32),
        }
        if with_bytes:
            ends = starts + window_counts + window - 1
            columns["data"] = [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield _deduplicate_runs(
                pa.record_batch(columns).sort_by(
                    [("doc_id", "ascending"), ("start", "ascending")]
                )
            )
        else:
            yield pa.record_batch({**columns, "periodic": is_periodic[in_bounds]})


def _extract_runs(
    texts: DataFrame, window: int, anchor_bytes: int, with_bytes: bool
) -> DataFrame:
    """Extract runs from each row's ``data``, which begins at document offset ``start``.

    Returns the `RUN_SCHEMA` columns plus the run's ``data`` if ``with_bytes`` is set, or otherwise a ``periodic`` flag
    for runs that may contain duplicate windows. Windows listed in the optional ``first`` column are skipped.
    """
    first_spans = (
        col("first") if "first" in texts.columns else lit(None).cast(SPAN_ARRAY_TYPE)
    )
    return texts.select(
        "doc_id", "start", "data", first_spans.alias("first")
    ).mapInArrow(
        partial(
            _find_runs, window=window, anchor_bytes=anchor_bytes, with_bytes=with_bytes
        ),
        f"{RUN_SCHEMA}, {'data binary' if with_bytes else 'periodic boolean'}",
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch runs sorted by anchor so that no bucket is split and each batch has a bounded number of windows."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        starts, _ = arrays.run_starts_and_lengths(
            arrays.run_start_mask(batch["anchor"].to_numpy())
        )
        window_counts = np.add.reduceat(batch["windows"].to_numpy(), starts)
        for bucket_range in arrays.chunk_by_weight(
            window_counts[:-1], MAX_WINDOWS_PER_BUCKET
        ):
            yield batch[starts[bucket_range.start] : starts[bucket_range.stop]]
        carryover = [batch[starts[-1] :]]
    yield from carryover


def _find_first_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of first-occurrence windows. Input runs must be sorted by anchor, document and start."""
    for runs in map(_deduplicate_runs, _rebatch_by_bucket(batches)):
        window_counts = runs["windows"].to_numpy()
        offsets = arrays.lengths_to_offsets(window_counts + window - 1)
        is_bucket_start = arrays.run_start_mask(
            np.repeat(runs["anchor"].to_numpy(), window_counts)
        )
        data = b"".join(runs["data"].to_pylist())
        positions, is_group_start = sort_suffixes(
            data, arrays.concat_ranges(offsets, window_counts), is_bucket_start, window
        )
        is_first = np.zeros(len(data), bool)
        is_first[positions[is_group_start]] = True
        starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        run_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = (runs["start"].to_numpy() - offsets)[run_indices]
        spans = {
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
        }
        yield pa.record_batch({"doc_id": runs["doc_id"].take(run_indices), **spans})


def _split_skewed_buckets(
    runs: DataFrame,
    skewed_anchors: DataFrame,
    window: int,
    anchor_bytes: int,
    bucket_windows: int,
) -> DataFrame:
    """Recursively replace the runs of ``skewed_anchors`` with runs computed from longer anchors.

    Each level keeps the earliest of identical runs and halves the part of the window not covered by the anchor. This
    roughly doubles the rows that are still skewed. Recursion stops at the latest when the anchor is the whole window.
    """
    if skewed_anchors.isEmpty():
        return runs
    unskewed_runs, skewed_runs = (
        runs.join(broadcast_if_small(skewed_anchors), "anchor", how)
        for how in ("left_anti", "left_semi")
    )
    earliest_runs = skewed_runs.groupBy("anchor", "windows", "data").agg(
        F.min(struct("doc_id", "start")).alias("place")
    )
    distinct_runs = earliest_runs.select("anchor", "place.*", "windows", "data")
    if anchor_bytes == window:
        return unskewed_runs.unionByName(distinct_runs)
    next_anchor_bytes = (anchor_bytes + window + 1) // 2
    split_runs = stored(
        _extract_runs(distinct_runs, window, next_anchor_bytes, with_bytes=True), "runs"
    )
    bucket_sizes = split_runs.groupBy("anchor").agg(F.sum("windows").alias("windows"))
    still_skewed = stored(
        bucket_sizes.where(col("windows") > bucket_windows).select("anchor"),
        "crowded_anchors",
    )
    return unskewed_runs.unionByName(
        _split_skewed_buckets(
            split_runs, still_skewed, window, next_anchor_bytes, bucket_windows
        )
    )


def _merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Collect disjoint spans into one ``first`` array per document, merging adjacent spans."""
    grouped = spans.repartition("doc_id").groupBy("doc_id")
    boundaries = grouped.agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    starts = sort_array(array_except("starts", "ends"))
    ends = sort_array(array_except("ends", "starts"))
    return stored(
        boundaries.select(
            "doc_id", arrays_zip(starts, ends).cast(SPAN_ARRAY_TYPE).alias("first")
        ),
        "first_windows",
    )


def _find_singletons_and_skewed_anchors(
    runs: DataFrame, bucket_windows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document spans of windows in single-run buckets, and the anchors of skewed buckets."""
    bucket_stats = runs.groupBy("anchor").agg(
        F.sum(1 + col("periodic").cast("int")).alias("runs"),
        F.sum("windows").alias("windows"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    )
    singleton_or_skewed = bucket_stats.where(f"runs = 1 OR windows > {bucket_windows}")
    singleton_or_skewed = stored(
        singleton_or_skewed.withColumn("anchor", when(col("runs") > 1, col("anchor"))),
        "census",
    )
    singleton_spans = singleton_or_skewed.where("runs = 1").selectExpr(
        "doc_id", "start", "int(start + windows) AS end"
    )
    skewed_anchors = singleton_or_skewed.where("runs > 1").select("anchor")
    return _merge_spans_per_document(singleton_spans), stored(
        skewed_anchors, "crowded_anchors"
    )


def _remove_duplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "data"):
        duplicate_spans = [
            [
                (start, end + window - 1)
                for start, end in find_gaps(first_spans, size - window + 1)
            ]
            for first_spans, size in zip(
                to_span_lists(batch["first"]),
                pc.binary_length(batch["data"]).to_pylist(),
            )
        ]
        yield remove_spans(batch["doc_id"], batch["data"], duplicate_spans)


def deduplicate(
    docs: DataFrame, window: int = 100, bucket_windows: int = MAX_WINDOWS_PER_BUCKET
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``window`` bytes that also occurs earlier in the input.

    Occurrences are ordered by document id, then by offset, and may overlap. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes, which may end in the middle of a character.
    Nothing is removed from null, empty or short texts. The `corpus` input rules apply. ``bucket_windows`` limits the
    memory used by a single sort and does not affect the result.
    """
    if window < 2:
        raise ValueError("a window must have at least two bytes")
    texts = select_texts(docs).selectExpr(
        "doc_id", "0 AS start", "binary(text) AS data"
    )
    anchor_bytes = max(window // 3, 1)
    singletons, skewed_anchors = _find_singletons_and_skewed_anchors(
        _extract_runs(texts, window, anchor_bytes, with_bytes=False), bucket_windows
    )

    runs = stored(
        _extract_runs(
            hash_join_results(texts, singletons), window, anchor_bytes, with_bytes=True
        ),
        "runs",
    )
    bucketed_runs = _split_skewed_buckets(
        runs, skewed_anchors, window, anchor_bytes, bucket_windows
    ).repartition("anchor")
    first_occurrences = bucketed_runs.sortWithinPartitions(
        "anchor", "doc_id", "start"
    ).mapInArrow(
        partial(_find_first_windows, window=window), "doc_id long, start int, end int"
    )

    first_spans = _merge_spans_per_document(
        first_occurrences.union(singletons.select("doc_id", inline("first")))
    )
    deduplicated = hash_join_results(texts, first_spans).mapInArrow(
        partial(_remove_duplicate_windows, window=window), span_removal_schema("binary")
    )
    return deduplicated.withColumnRenamed("size", "n_bytes")
