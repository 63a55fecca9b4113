"""Avro binary encoding and schema resolution for flat records of primitives and unions of primitives.

Spark's Avro functions require an extra package, accept only one writer schema, and ignore trailing bytes after a
record. These functions are vectorized over Arrow batches: each step reads or writes one field across all records.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "bytes": pa.binary(),
}

# Maps each writer type to the reader types it can be promoted to.
TYPE_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}

_FIXED_WIDTH_DTYPES = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}
_MAX_VARINT_BYTES = 10


@dataclass(frozen=True)
class Field:
    """An Avro record field. ``branches`` holds a single type name unless the field is a union."""

    name: str
    branches: tuple[str, ...]
    is_union: bool
    has_default: bool
    default: object

    @property
    def arrow_type(self) -> pa.DataType:
        """The Arrow type of the field's first non-null branch."""
        return next(ARROW_TYPES[branch] for branch in self.branches if branch != "null")


def parse_record_fields(schema_json: str) -> list[Field]:
    """Parse an Avro record schema and return its fields in order."""

    def get_type_name(branch) -> str:
        if isinstance(branch, str):
            return branch
        return (
            branch["type"]
            if branch["type"] in (*ARROW_TYPES, "null")
            else json.dumps(branch, sort_keys=True)
        )

    def parse_field(field_def: dict) -> Field:
        is_union = isinstance(field_def["type"], list)
        branches = tuple(
            map(get_type_name, field_def["type"] if is_union else [field_def["type"]])
        )
        return Field(
            field_def["name"],
            branches,
            is_union,
            "default" in field_def,
            field_def.get("default"),
        )

    return [parse_field(field_def) for field_def in json.loads(schema_json)["fields"]]


def first_problem(reader_json: str, writer_json: str) -> str | None:
    """Return the name of the first reader field that is incompatible with the writer schema, or None."""
    writer_types = {
        field.name: field.branches for field in parse_record_fields(writer_json)
    }

    def is_compatible(field: Field) -> bool:
        if field.name not in writer_types:
            return field.has_default
        return all(
            {branch, *TYPE_PROMOTIONS.get(branch, ())} & set(field.branches)
            for branch in writer_types[field.name]
        )

    return next(
        (
            field.name
            for field in parse_record_fields(reader_json)
            if not is_compatible(field)
        ),
        None,
    )


def _slice_buffer(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract ascending byte ranges from a buffer as a binary array.

    Arrow offsets are contiguous, so this builds an array that includes the gaps and takes every second element.
    """
    offsets = np.concatenate([[0], np.column_stack([starts, ends]).ravel()]).astype(
        np.int64
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return with_gaps.take(np.arange(1, len(with_gaps), 2))


class _BatchDecoder:
    """Vectorized decoder that tracks a read offset per record. Malformed records are marked False in ``intact``."""

    def __init__(self, records: pa.Array):
        records = records.cast(pa.large_binary())
        offsets = np.frombuffer(records.buffers()[1], np.int64)[records.offset :][
            : len(records) + 1
        ]
        self.data = np.concatenate(
            [np.frombuffer(records.buffers()[2], np.uint8), np.zeros(8, np.uint8)]
        )
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.intact = np.ones(len(records), bool)

    def advance(self, row_mask: np.ndarray, sizes) -> np.ndarray:
        self.intact &= ~row_mask | ((sizes >= 0) & (sizes <= self.end - self.at))
        starts, self.at = self.at, self.at + np.where(row_mask & self.intact, sizes, 0)
        return starts

    def varint(self, row_mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(row_mask), np.uint64)
        has_more = row_mask
        for byte_index in range(_MAX_VARINT_BYTES):
            byte = np.where(has_more, self.data[self.advance(has_more, 1)], 0).astype(
                np.uint64
            )
            zigzag |= (byte & 0x7F) << (7 * byte_index)
            has_more = (byte >= 0x80) & self.intact
            if byte_index == _MAX_VARINT_BYTES - 1:
                self.intact &= byte <= 1
            elif not has_more.any():
                break
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def primitive(self, avro_type: str, row_mask: np.ndarray) -> pa.Array:
        if avro_type in ("int", "long"):
            values = self.varint(row_mask)
            self.intact &= (avro_type == "long") | (values == values.astype(np.int32))
            return pa.array(values, mask=~row_mask)
        if avro_type in _FIXED_WIDTH_DTYPES:
            width = _FIXED_WIDTH_DTYPES[avro_type].itemsize
            values = self.data[
                self.advance(row_mask, width)[:, None] + np.arange(width)
            ].view(_FIXED_WIDTH_DTYPES[avro_type])[:, 0]
            if avro_type == "boolean":
                self.intact &= ~row_mask | (values <= 1)
            return pa.array(values, mask=~row_mask)
        if avro_type in ("string", "bytes"):
            starts = self.advance(row_mask, self.varint(row_mask))
            return pc.if_else(row_mask, _slice_buffer(self.data, starts, self.at), None)
        self.intact &= ~row_mask | (avro_type == "null")
        return pa.nulls(len(row_mask))

    def converted(self, values: pa.Array, target_type: pa.DataType) -> pa.Array:
        try:
            return values.cast(target_type, safe=target_type == pa.string())
        except pa.ArrowInvalid:
            is_utf8 = np.array(
                [
                    not raw or raw.decode(errors="ignore").encode() == raw
                    for raw in values.to_pylist()
                ]
            )
            self.intact &= is_utf8
            return pc.if_else(is_utf8, values, None).cast(target_type)


def decode(
    records: pa.Array, writer_fields: list[Field], reader_fields: list[Field]
) -> pa.StructArray:
    """Decode records from a compatible writer schema into the reader schema.

    Records that are malformed or have trailing bytes decode to null.
    """
    decoder = _BatchDecoder(records)
    reader_by_name = {field.name: field for field in reader_fields}
    columns = {}
    all_rows = np.ones(len(records), bool)
    for field in writer_fields:
        branch_index = (
            decoder.varint(all_rows)
            if field.is_union
            else np.zeros(len(records), np.int64)
        )
        decoder.intact &= (branch_index >= 0) & (branch_index < len(field.branches))
        branch_values = [
            decoder.primitive(branch, branch_index == index)
            for index, branch in enumerate(field.branches)
        ]
        if field.name in reader_by_name:
            target_type = reader_by_name[field.name].arrow_type
            columns[field.name] = pc.coalesce(
                *(decoder.converted(values, target_type) for values in branch_values)
            )
    for name in reader_by_name.keys() - columns.keys():
        columns[name] = pa.repeat(
            pa.scalar(reader_by_name[name].default, reader_by_name[name].arrow_type),
            len(records),
        )
    is_malformed = ~decoder.intact | (decoder.at != decoder.end)
    return pa.StructArray.from_arrays(
        [columns[name] for name in reader_by_name],
        list(reader_by_name),
        mask=pa.array(is_malformed),
    )


def _encode_varints(values: np.ndarray) -> pa.Array:
    zigzag = ((values.astype(np.int64) << 1) ^ (values.astype(np.int64) >> 63)).view(
        np.uint64
    )
    shifted = zigzag[:, None] >> (7 * np.arange(_MAX_VARINT_BYTES, dtype=np.uint64))
    has_more = shifted >= 0x80
    data = (shifted & 0x7F).astype(np.uint8) | (has_more.astype(np.uint8) << 7)
    starts = _MAX_VARINT_BYTES * np.arange(len(values))
    return _slice_buffer(data.ravel(), starts, starts + has_more.sum(axis=1) + 1)


def encode(records: pa.StructArray, writer_fields: list[Field]) -> pa.Array:
    """Encode records as Avro binary. Each field must be a primitive or a union of null and one primitive."""
    empty_bytes = pa.scalar(b"", pa.large_binary())
    chunks = []
    for field, values in zip(writer_fields, records.flatten(), strict=True):
        avro_type = next(branch for branch in field.branches if branch != "null")
        if field.is_union:
            null_index = field.branches.index("null") if "null" in field.branches else 0
            chunks.append(
                _encode_varints(
                    np.where(
                        values.is_valid(), field.branches.index(avro_type), null_index
                    )
                )
            )
        if avro_type in ("string", "bytes"):
            raw = values.cast(pa.large_binary()).fill_null(b"")
            encoded = pc.binary_join_element_wise(
                _encode_varints(pc.binary_length(raw).to_numpy()), raw, empty_bytes
            )
        elif avro_type in _FIXED_WIDTH_DTYPES:
            numbers = (
                values.cast(pa.from_numpy_dtype(_FIXED_WIDTH_DTYPES[avro_type]))
                .fill_null(0)
                .to_numpy()
            )
            starts = numbers.itemsize * np.arange(len(numbers))
            encoded = _slice_buffer(
                numbers.view(np.uint8), starts, starts + numbers.itemsize
            )
        else:
            encoded = _encode_varints(values.fill_null(0).to_numpy())
        chunks.append(pc.if_else(values.is_valid(), encoded, empty_bytes))
    return pc.binary_join_element_wise(*chunks, empty_bytes).cast(pa.binary())
