"""Utilities for half-open ``(start, end)`` spans and for removing them from text."""

from collections.abc import Iterable

import pyarrow as pa

SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"

Span = tuple[int, int]


def find_gaps(spans: Iterable[Span], length: int) -> list[Span]:
    """Return the maximal ranges in ``[0, length)`` not covered by any span. Spans may overlap and be unsorted."""
    gaps, covered_end = [], 0
    for start, end in [*sorted(spans), (length, length)]:
        if start > covered_end:
            gaps.append((covered_end, start))
        covered_end = max(covered_end, end)
    return gaps


def to_span_lists(column: pa.Array) -> list[list[Span]]:
    """Convert a `SPAN_ARRAY_TYPE` column to one list of spans per row. Nulls become empty lists."""
    return [
        [(span["start"], span["end"]) for span in row or []]
        for row in column.to_pylist()
    ]


def remove_spans(
    doc_ids: pa.Array, texts: pa.Array, spans: list[list[Span]]
) -> pa.RecordBatch:
    """Remove the given spans from each text or byte string.

    Returns ``doc_id``, the original ``size``, ``n_removed``, the merged ``spans`` and the remaining content as ``kept``.
    """
    sizes, merged_spans, kept_texts = [], [], []
    for text, spans_to_remove in zip(texts.to_pylist(), spans):
        spans_to_keep = find_gaps(spans_to_remove, len(text))
        sizes.append(len(text))
        merged_spans.append(find_gaps(spans_to_keep, len(text)))
        kept_texts.append(
            text[:0].join(text[start:end] for start, end in spans_to_keep)
        )
    columns = {
        "doc_id": doc_ids,
        "size": pa.array(sizes, pa.int64()),
        "n_removed": pa.array(
            [size - len(kept_text) for size, kept_text in zip(sizes, kept_texts)],
            pa.int64(),
        ),
        "spans": pa.array(
            merged_spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        ),
        "kept": pa.array(kept_texts, texts.type),
    }
    return pa.record_batch(columns)


def span_removal_schema(text_type: str) -> str:
    """Return the Spark schema of the `remove_spans` output for texts of the given type."""
    return f"doc_id long, size long, n_removed long, spans {SPAN_ARRAY_TYPE}, kept {text_type}"
