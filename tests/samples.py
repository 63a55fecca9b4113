"""Factories for synthetic trips, CSV files and messages used in the tests."""

import gzip
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fareloom.services import YELLOW, Service
from fareloom.sources.tables import create_dataframe
from fareloom.streaming.topics import FolderTopic

NOON = datetime(2021, 1, 15, 12)

_DEFAULT_TRIP = {
    "vendorid": 1,
    "pickup": NOON,
    "dropoff": NOON + timedelta(minutes=9),
    "passenger_count": 2,
    "trip_distance": 1.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 7,
    "dolocationid": 8,
    "payment_type": 1,
    "trip_type": 1,
    "fare_amount": 8.0,
    "tip_amount": 1.25,
    "total_amount": 9.25,
    "hvfhs_license_num": "HV0003",
    "dispatching_base_num": "B00014",
    "sr_flag": None,
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after `NOON`."""
    return NOON + timedelta(seconds=seconds)


def make_trip(service: Service = YELLOW, **overrides) -> dict:
    """Build a trip with the service's columns plus file_month. Set its timestamps with ``pickup`` and ``dropoff``."""
    values = {**_DEFAULT_TRIP, "file_month": "2021-01", **overrides}
    values |= {service.pickup: values["pickup"], service.dropoff: values["dropoff"]}
    return {name: values.get(name, 0.0) for name in (*service.layout, "file_month")}


def create_trips_df(
    spark: SparkSession, service: Service, *row_overrides: dict
) -> DataFrame:
    """Create a DataFrame with one row per dict of overrides to the default trip."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {**service.layout, "file_month": "string"}.items()
    )
    return create_dataframe(
        spark,
        [make_trip(service, **overrides).values() for overrides in row_overrides],
        schema,
    )


def make_csv_line(service: Service = YELLOW, **overrides) -> str:
    """Format a trip as a CSV line. Overrides are written verbatim, without quoting or validation."""
    values = make_trip(service, **overrides)
    return ",".join(
        "" if values[name] is None else str(values[name]) for name in service.layout
    )


def write_landing_file(
    folder: Path, service: Service, month: str, *lines: str, suffix: str = ".csv"
) -> None:
    """Write a CSV file with a header to a landing folder, gzipped if the suffix ends in ``.gz``."""
    folder.mkdir(exist_ok=True)
    csv_bytes = "\n".join([service.header, *lines, ""]).encode()
    content = gzip.compress(csv_bytes) if suffix.endswith(".gz") else csv_bytes
    (folder / f"{service.name}_tripdata_{month}{suffix}").write_bytes(content)


def make_ride_event(seconds: float = 0, zone: int | None = 7, **overrides) -> str:
    """Build a JSON ride event with a pickup time ``seconds`` after `NOON`."""
    pickup_millis = round(at(seconds).replace(tzinfo=UTC).timestamp() * 1000)
    defaults = {
        "PULocationID": zone,
        "DOLocationID": 8,
        "trip_distance": 1.5,
        "total_amount": 10.0,
    }
    return json.dumps({**defaults, "tpep_pickup_datetime": pickup_millis, **overrides})


def make_fare_message(**overrides) -> str:
    """Build a JSON payload for the fare topic."""
    defaults = {
        "vendorId": 1,
        "passenger_count": 2,
        "trip_distance": 1.5,
        "payment_type": 1,
        "total_amount": 9.25,
    }
    return json.dumps({**defaults, **overrides})


def make_message(
    value: str | bytes | None,
    key: str | bytes | None = None,
    sent: float = 0,
    partition: int = 0,
) -> dict:
    """Build a message without an offset, timestamped ``sent`` seconds after `NOON`."""
    return {
        "partition_id": partition,
        "msg_time": at(sent),
        "msg_key": key,
        "msg_value": value,
    }


class FolderTopicProducer:
    """Appends messages to a folder topic with increasing offsets, writing one Parquet file per call."""

    SCHEMA = pa.schema(
        {
            "partition_id": pa.int64(),
            "msg_offset": pa.int64(),
            "msg_time": pa.timestamp("us", "UTC"),
            "msg_key": pa.string(),
            "msg_value": pa.string(),
        }
    )

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.sent = 0
        self.topic = FolderTopic(spark, str(folder))

    def send(self, *messages: dict | str) -> None:
        """Append messages, each given as a full message dict or just its value."""
        records = [
            message if isinstance(message, dict) else make_message(message)
            for message in messages
        ]
        rows = [
            {**record, "msg_offset": offset}
            for offset, record in enumerate(records, self.sent)
        ]
        # Write to a temporary file and rename it so that a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(rows, self.SCHEMA), self.folder / "_draft")
        (self.folder / "_draft").rename(self.folder / f"{self.sent:06d}.parquet")
        self.sent += len(rows)
