"""Tests for the batched Avro codec and the jobs that use it, against a record-at-a-time reference decoder."""

import io
import json
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.functions import avro
from fareloom.functions.parsing_sql import valid_lines_sql
from fareloom.services import YELLOW
from fareloom.streaming import avro_topics
from fareloom.streaming.avro_topics import build_record_schema
from tests.comparing import collect_sorted_rows, run_duckdb_query

ALL_TYPES_SCHEMA = build_record_schema(
    "Sample",
    a="int",
    b="long",
    c="string",
    d="bytes",
    e="float",
    f="double",
    g="boolean",
    h=["null", "string"],
)
RECORD_STRATEGY = st.fixed_dictionaries(
    {
        "a": st.integers(-(2**31), 2**31 - 1),
        "b": st.integers(-(2**63), 2**63 - 1),
        "c": st.text(),
        "d": st.binary(max_size=200),
        "e": st.floats(width=32, allow_nan=False),
        "f": st.floats(allow_nan=False),
        "g": st.booleans(),
        "h": st.none() | st.text(),
    }
)
# Writer schemas compatible with the current ride schema: the original, one that adds a zone, and one with reordered fields.
COMPATIBLE_RIDE_SCHEMA_IDS = (3, 4, 8)


def read_value(stream: io.BytesIO, avro_type):
    if isinstance(avro_type, list):
        return read_value(stream, avro_type[read_value(stream, "long")])
    if avro_type in ("int", "long"):
        zigzag = shift = 0
        while (byte := stream.read(1)[0]) >= 128:
            zigzag = zigzag + (byte - 128 << shift)
            shift = shift + 7
        zigzag += byte << shift
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    if avro_type in ("string", "bytes"):
        size = read_value(stream, "long")
        [raw] = struct.unpack(f"{size}s", stream.read(size))
        return raw.decode() if avro_type == "string" else raw
    struct_format = {"float": "<f", "double": "<d", "boolean": "?"}.get(avro_type)
    return (
        struct_format
        and struct.unpack(struct_format, stream.read(struct.calcsize(struct_format)))[0]
    )


def read_record(payload: bytes, schema_json: str) -> dict | None:
    stream = io.BytesIO(payload)
    try:
        record = {
            field["name"]: read_value(stream, field["type"])
            for field in json.loads(schema_json)["fields"]
        }
    except (IndexError, struct.error, UnicodeDecodeError):
        return None
    return None if stream.read() else record


def parse_schema_id(message: bytes | None) -> int | None:
    return (
        int.from_bytes(message[1:5])
        if message and len(message) >= 5 and message[0] == 0
        else None
    )


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in run_duckdb_query(data_dir, sql).columns))
    )


def fetch_stored_messages(data_dir: str, topic: str) -> list[tuple]:
    columns = "partition_id, msg_offset, msg_key, msg_value"
    return fetch_rows(
        data_dir,
        f"SELECT {columns} FROM avro_messages WHERE topic = '{topic}' ORDER BY 1, 2",
    )


@pytest.fixture(scope="module")
def unframe(data_dir):
    registry = dict(
        fetch_rows(data_dir, "SELECT schema_id, schema_json FROM avro_schemas")
    )

    def decode_message(message: bytes | None, *accepted_ids: int) -> dict | None:
        return (
            read_record(message[5:], registry[parse_schema_id(message)])
            if parse_schema_id(message) in accepted_ids
            else None
        )

    return decode_message


@settings(deadline=None, database=None)
@given(st.lists(RECORD_STRATEGY, min_size=1, max_size=8), st.integers(0))
def test_valid_records_round_trip_and_corrupt_payloads_decode_to_null(
    records, truncate_at
):
    fields = avro.parse_record_fields(ALL_TYPES_SCHEMA)
    struct_array = pa.array(
        records, pa.struct([(field.name, field.arrow_type) for field in fields])
    )
    payloads = avro.encode(struct_array, fields).to_pylist()
    assert [read_record(payload, ALL_TYPES_SCHEMA) for payload in payloads] == records
    mixed_payloads = [
        payloads[0][: truncate_at % len(payloads[0])],
        *payloads,
        payloads[0] + b"\0",
    ]
    assert avro.decode(pa.array(mixed_payloads), fields, fields).to_pylist() == [
        None,
        *records,
        None,
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=40), min_size=1))
def test_decoder_handles_arbitrary_bytes(payloads):
    fields = avro.parse_record_fields(avro_topics.RIDE_SCHEMA)
    assert len(avro.decode(pa.array(payloads), fields, fields)) == len(payloads)


@pytest.mark.parametrize(
    ("reader", "writer", "problem"),
    [
        ({"a": "double", "b": "bytes"}, {"b": "string", "a": "int", "c": "long"}, None),
        ({"a": ["null", "long"]}, {}, None),
        ({"a": ["null", "long"]}, {"a": "int"}, None),
        ({"a": "long"}, {"a": ["null", "long"]}, "a"),
        ({"a": "int", "b": "int", "c": "int"}, {"a": "int", "b": "long"}, "b"),
        ({"a": "string"}, {"A": "string"}, "a"),
    ],
)
def test_schema_resolution(reader, writer, problem):
    assert (
        avro.first_problem(
            build_record_schema("Reader", **reader),
            build_record_schema("Writer", **writer),
        )
        == problem
    )


def test_published_fares_match_source_trips(spark, data_dir, unframe):
    expected_sql = """SELECT * FROM (
                   SELECT try_cast(vendorid AS INT) AS key, key AS vendor, passenger_count, trip_distance::FLOAT,
                          payment_type, total_amount::FLOAT
                   FROM yellow_trips)
               WHERE COLUMNS(*) IS NOT NULL"""
    messages = avro_topics.publish_fares_avro(spark, data_dir).collect()
    decoded = [
        (*unframe(key, 1).values(), *unframe(value, 2).values())
        for key, value in messages
    ]
    assert Counter(decoded) == Counter(fetch_rows(data_dir, expected_sql))


def test_published_rides_match_valid_csv_lines(spark, data_dir, unframe):
    expected_sql = f"SELECT vendorid AS key, vendorid, passenger_count, trip_distance {valid_lines_sql(YELLOW, ['vendorid'])}"
    messages = avro_topics.publish_rides_avro(spark, data_dir).collect()
    decoded = [(key.decode(), *unframe(value, 3).values()) for key, value in messages]
    assert Counter(decoded) == Counter(
        row for row in fetch_rows(data_dir, expected_sql) if None not in row
    )


def test_decoded_fares_match_reference_decoder(spark, data_dir, unframe):
    expected = [
        (*partition_offset, *unframe(key, 1).values(), *unframe(value, 2).values())
        for *partition_offset, key, value in fetch_stored_messages(
            data_dir, "fares_avro"
        )
        if unframe(key, 1) and unframe(value, 2)
    ]
    assert (
        expected
        and collect_sorted_rows(avro_topics.avro_fares_decode(spark, data_dir))
        == expected
    )


def test_ride_decoding_handles_every_schema_version(spark, data_dir, unframe):
    def get_expected_result(value):
        if ride := unframe(value, *COMPATIBLE_RIDE_SCHEMA_IDS):
            return (
                "ok",
                ride["vendor_id"],
                ride["passenger_count"],
                ride["trip_distance"],
                ride.get("pu_location_id"),
            )
        if parse_schema_id(value) in (None, *COMPATIBLE_RIDE_SCHEMA_IDS):
            return "corrupt", *[None] * 4
        return (
            "incompatible" if 1 <= parse_schema_id(value) <= 8 else "unknown_schema"
        ), *[None] * 4

    expected = [
        (*partition_offset, *get_expected_result(value))
        for *partition_offset, _, value in fetch_stored_messages(data_dir, "rides_avro")
    ]
    assert {row[2] for row in expected} == {
        "ok",
        "corrupt",
        "incompatible",
        "unknown_schema",
    }
    assert (
        collect_sorted_rows(avro_topics.avro_rides_evolved(spark, data_dir)) == expected
    )


def test_compatibility_report(spark, data_dir):
    report = avro_topics.avro_schema_compatibility(spark, data_dir).collect()
    assert len(report) == 6 * 5
    incompatible_fields = {
        row.writer_version: row.first_problem
        for row in report
        if row.reader_version == 2
    }
    assert incompatible_fields == {
        1: None,
        3: "vendor_id",
        4: "vendor_id",
        5: "vendor_id",
        6: None,
    }
    v1_message_count = sum(
        parse_schema_id(value) == 3
        for *_, value in fetch_rows(data_dir, "SELECT msg_value FROM avro_messages")
    )
    assert {row.writer_messages for row in report if row.writer_version == 1} == {
        v1_message_count
    }
