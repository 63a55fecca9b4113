"""Edge-case rows for every table. All data, including the corrupted text, is synthetic."""

import json
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fareloom.services import FOR_HIRE, GREEN, SERVICES, YELLOW, Service, published_name
from tests.samples import (
    at,
    make_csv_line,
    make_fare_message,
    make_message,
    make_ride_event,
    make_trip,
)

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    "[{}]",
    '"{}"',
    "{",
    "{} {}",
    "{}x",
    "{'a': 1}",
    '{"a": 1}, 2',
]


def _make_trip_rows(service: Service) -> list[dict]:
    overrides = [
        *[{}] * 300,
        *({name: None} for name in ("pickup", "dropoff", *service.layout)),
        {"pickup": None, "pulocationid": None},
        {"pickup": None, "pulocationid": None, "file_month": "2019-03"},
        {"file_month": "2021-02"},
        {"file_month": "2021-02", "fare_amount": 9.0, "total_amount": 10.25},
        {"fare_amount": -8.0, "total_amount": -9.25},
        {"pickup": at(59.999999), "dropoff": at(61), "store_and_fwd_flag": " y"},
        {
            "pickup": datetime(1969, 12, 31, 23, 59, 59, 500),
            "vendorid": 2**40,
            "pulocationid": -1,
        },
        {
            "pickup": at(1),
            "extra": math.nan,
            "mta_tax": math.inf,
            "improvement_surcharge": 1e30,
        },
        {
            "pickup": at(2),
            "extra": 12345678.91,
            "mta_tax": 0.1234567895,
            "improvement_surcharge": -0.0,
        },
        *(
            {"dispatching_base_num": base}
            for base in ("", "B", "b 21 ", "é4096", "B-7", "B١٢", "B" + "9" * 19)
        ),
        {
            "dropoff": datetime(2019, 3, 31, 23, 59, 59),
            "dispatching_base_num": "B00987",
        },
    ]
    return [make_trip(service, **override) for override in overrides]


def _lines(service: Service) -> list[str]:
    valid_line = make_csv_line(service)
    timestamps = (
        "2021-02-29 00:00:00",
        "2020-02-29 23:59:59",
        "2021-01-15 24:00:00",
        "2021-01-15T12:00:00",
        "2021-01-15",
    )
    zones = (
        "007",
        "-7",
        "+7",
        " 7",
        "7.0",
        "٧",
        str(2**63 - 1),
        str(2**63),
        '"7"',
        '""',
        '"7,8"',
    )
    amounts = (".30", "8.", "-0", "1e3", "NaN", ".", "1.2.3", "12345678.5", "0.0005")
    texts = ('"a,b"', '"say ""no"""', " n ", "\x1f", "ñ")
    return [
        *(
            valid_line,
            valid_line,
            "",
            " ",
            service.header,
            "#note",
            valid_line + ",",
            valid_line + ",more",
            valid_line[:30],
            '"' + valid_line,
        ),
        "," * (len(service.layout) - 1),
        *(
            make_csv_line(service, pickup=timestamp)
            for timestamp in (*timestamps, None)
        ),
        *(make_csv_line(service, pulocationid=zone) for zone in zones),
        *(make_csv_line(service, fare_amount=amount) for amount in amounts),
        *(
            make_csv_line(service, store_and_fwd_flag=text, dispatching_base_num=text)
            for text in texts
        ),
    ]


def _make_csv_file_rows() -> list[dict]:
    return [
        {
            "file_name": f"{service.name}_tripdata_{month}_odd.csv",
            "service": service.name,
            "file_month": month,
            "line_no": line_no,
            "line_text": line,
        }
        for service in SERVICES.values()
        for month in ("2019-01", "2021-01")
        for line_no, line in enumerate([service.header, *_lines(service)], 1)
    ]


def _make_topic_rows(topic: str | None, values: list, key=None) -> list[dict]:
    return [
        {
            **make_message(value, key, sent=offset, partition=99),
            "msg_offset": offset,
            "topic": topic,
        }
        for offset, value in enumerate(values)
    ]


def _make_json_variants(base_record: dict, *overrides: dict) -> list[str | None]:
    return [
        *INVALID_JSON_OBJECTS,
        "{}",
        *(json.dumps({**base_record, **override}) for override in ({}, *overrides)),
    ]


def _make_ride_event_rows() -> list[dict]:
    values = [
        *INVALID_JSON_OBJECTS,
        *(
            "{}",
            f" {make_ride_event()}\n",
            make_ride_event() + "}",
            make_ride_event().replace("PULocationID", "pulocationid"),
        ),
        *(
            make_ride_event(zone=zone)
            for zone in (None, "7", 7.0, True, [7], {"id": 7}, 2**63 - 1, 2**63)
        ),
        *(
            make_ride_event(total_amount=amount)
            for amount in (None, 10, "10.0", "NaN", "")
        ),
        *(
            make_ride_event(tpep_pickup_datetime=millis)
            for millis in (None, -1, 0, 1.5, 253402300800000)
        ),
        make_ride_event(note={"PULocationID": "inner"}),
        *(make_ride_event(seconds) for seconds in (24.999, 19.999, 25, 19.999, 20)),
        *[make_ride_event(30)] * 300,
    ]
    return _make_topic_rows(None, values)


def _make_feed_rows() -> list[dict]:
    green_record = dict(
        zip(map(published_name, GREEN.layout), make_csv_line(GREEN).split(","))
    )
    amount_fields = {
        name: "1.0000000005"
        for name, data_type in YELLOW.layout.items()
        if data_type == "double"
    }
    int_fields = dict.fromkeys(
        ("passenger_count", "rate_code_id", "pu_location_id", "do_location_id"), 1
    )
    string_fields = dict.fromkeys(
        ("vendor_id", "store_and_fwd_flag", "payment_type"), ""
    )
    timestamp = str(at(0))
    ride_details = {
        **amount_fields,
        **int_fields,
        **string_fields,
        YELLOW.pickup: timestamp,
        YELLOW.dropoff: [timestamp],
    }
    invalid_timestamps = (
        [],
        [timestamp, timestamp],
        [None],
        [[timestamp]],
        json.dumps([timestamp]),
        5,
    )
    values_by_topic = {
        "fares": [
            *INVALID_JSON_OBJECTS,
            *(
                make_fare_message(vendorId=vendor)
                for vendor in ("1", " 1", "", None, 1.0, True, 2**63)
            ),
            *(
                make_fare_message(total_amount=amount)
                for amount in (40, 39.999, -50, "40", None)
            ),
            make_fare_message(passenger_count="2", payment_type=None),
        ],
        "counters": _make_json_variants(
            {"test_data": 1, "event_timestamp": 1617235200000.9},
            *({"event_timestamp": millis} for millis in (None, -0.5, 7, "7", 1e300)),
            {"test_data": None},
        ),
        "green_rows": [
            *_make_json_variants(
                green_record,
                *({"VendorID": vendor} for vendor in ("", None, 1, "1.0", ["1"])),
                {"extra": "x"},
            ),
            json.dumps({**green_record, "VendorID": 1}).replace(
                '"VendorID":', '"VendorID" :'
            ),
            json.dumps({**green_record, "VendorID": 1}).replace(
                "VendorID", "Vendor\\u0049D"
            ),
        ],
        "ride_details": _make_json_variants(
            ride_details,
            *({YELLOW.pickup: value} for value in invalid_timestamps),
            {"extra": 1.5},
        ),
        "text_rides": [
            None,
            "",
            "007",
            f", {timestamp}",
            f"3,{timestamp}",
            f"-4, {timestamp}, x, 1, .5, 1, {'9' * 50}, more",
        ],
    }
    return [
        row
        for topic, values in values_by_topic.items()
        for row in _make_topic_rows(topic, values)
    ]


def _make_dispatch_rows() -> list[dict]:
    rides = _make_json_variants(
        {"VendorID": "1", YELLOW.dropoff: str(at(0))},
        {"VendorID": None},
        {"VendorID": 1},
    )
    pickup_time_overrides = (
        {YELLOW.pickup: str(at(seconds))} for seconds in (-660, -659, 659, 660)
    )
    pickups = _make_json_variants(
        {"PULocationID": 7, YELLOW.pickup: str(at(0))},
        *pickup_time_overrides,
        {"PULocationID": "7"},
    )
    return [
        *_make_topic_rows("rides", rides, key="7"),
        *_make_topic_rows("pickups", pickups),
    ]


def _make_avro_message_rows() -> list[dict]:
    payload = b"\0\0\0\0\3" + b"\x021" + b"\x04" + bytes(8)
    values = [
        None,
        b"",
        b"\0\0\0",
        payload,
        payload[:5],
        payload[:-1],
        payload + b"\0",
        b"\1" + payload[1:],
        b"\0\xff" + payload[2:],
    ]
    return [
        *_make_topic_rows("rides_avro", values),
        *_make_topic_rows("fares_avro", values, key=b"\0\0\0\0\1\2"),
    ]


def _make_page_rows() -> list[dict]:
    products = [
        *({"brand": "Halves", "price": price} for price in (1.005, "9", None, True)),
        *(
            {"brand": brand, "price": -2.675}
            for brand in (None, "", "N/A", 7, False, 'a"é')
        ),
        *({}, None, 3, [{"brand": "Nested", "price": 1}]),
    ]
    pages = [
        *INVALID_JSON_OBJECTS,
        '{"products": null}',
        '{"products": 1}',
        json.dumps({"products": products}, indent=1),
    ]
    pages.append('{"products": [{"id": 1, "id": 2, "brand": "Twice", "price": 3}]}')
    return [
        {"page_id": -index, "page_json": page} for index, page in enumerate(pages, 1)
    ]


def _make_text_rows(key: str) -> list[dict]:
    texts = [
        None,
        "",
        "12 34",
        "Zürich zurich ZÜRICH",
        "🚕" * 1000,
        "🚕 a\n" * 250 + "b",
        *["zürich quokka"] * 6,
    ]
    return [{key: -index, "text": text} for index, text in enumerate(texts, 1)]


def _vectors() -> list[dict]:
    ones = [1.0] * 63
    invalid_vectors = [
        None,
        [],
        ones,
        [0.0] * 64,
        [*ones, None],
        [*ones, math.nan],
        [*ones, -math.inf],
    ]
    vectors = [*invalid_vectors, *[[*ones, 1.0]] * 200, [2.0] * 64, [-1.0] * 64]
    return [
        {"vec_id": -index, "embedding": vector}
        for index, vector in enumerate(vectors, 1)
    ]


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy the jobs' input tables to the target directory, appending edge-case rows to each."""
    rows_by_table = {
        "yellow_trips": _make_trip_rows(YELLOW),
        "green_trips": _make_trip_rows(GREEN),
        "fhv_trips": _make_trip_rows(FOR_HIRE),
        "trip_csv_lines": _make_csv_file_rows(),
        "ride_events": _make_ride_event_rows(),
        "feed_messages": _make_feed_rows(),
        "dispatch_messages": _make_dispatch_rows(),
        "avro_messages": _make_avro_message_rows(),
        "avro_schemas": [],
        "product_pages": _make_page_rows(),
        "documents": _make_text_rows("doc_id"),
        "benchmark": _make_text_rows("item_id"),
        "embeddings": _vectors(),
        "taxi_zones": [
            {"locationid": -1, "borough": "", "zone_name": ' Two\r\nlines, "quoted" \\'}
        ],
        "payment_types": [{"payment_type": 77}],
    }
    for table_name, rows in rows_by_table.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{table_name}.parquet",
        )
