"""Batch jobs that publish stored trips and CSV lines as messages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, from_json, inline, lit, unix_millis

from fareloom.functions.numbers import is_finite
from fareloom.services import GREEN, YELLOW, published_name
from fareloom.sources.csv_lines import parse_valid_lines
from fareloom.sources.landing import create_scratch_landing
from fareloom.sources.tables import read_table
from fareloom.streaming.encoding import encode_delimited_messages, encode_json_messages
from fareloom.streaming.topics import FolderTopic

RIDE_EVENT_COLUMNS = {
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_distance": "double",
    "total_amount": "double",
    "tpep_pickup_datetime": "bigint",
}
TEXT_RIDE_COLUMNS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "total_amount",
)
KEYED_RIDE_COLUMNS = {**YELLOW.layout, "vendorid": "string", "payment_type": "string"}
PICKUP_COLUMNS = {"pulocationid": "bigint", "tpep_pickup_datetime": "timestamp"}


def _get_published_name_mapping(columns: Sequence[str]) -> dict[str, str]:
    return {published_name(column): column for column in columns}


def ride_event_messages(trips: DataFrame) -> DataFrame:
    """Encode yellow trips that have all five event fields as JSON, with the pickup time in epoch milliseconds."""
    events_df = trips.withColumn(YELLOW.pickup, unix_millis(YELLOW.pickup))
    is_complete = " AND ".join(
        is_finite(f"double({name})") for name in RIDE_EVENT_COLUMNS
    )
    return encode_json_messages(
        events_df.where(is_complete), _get_published_name_mapping(RIDE_EVENT_COLUMNS)
    )


def keyed_ride_messages(
    trips: DataFrame,
    key: str = "dolocationid",
    columns: Sequence[str] = tuple(KEYED_RIDE_COLUMNS),
) -> DataFrame:
    """Encode yellow trips as keyed JSON messages, with the vendor and payment type cast to strings."""
    typed_df = trips.selectExpr(
        *[
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in KEYED_RIDE_COLUMNS.items()
        ]
    )
    return encode_json_messages(typed_df, _get_published_name_mapping(columns), key)


def pickup_messages(trips: DataFrame) -> DataFrame:
    """Encode each yellow trip's pickup zone and time as JSON keyed by zone, skipping trips where either is null."""
    return encode_json_messages(
        trips.dropna(subset=list(PICKUP_COLUMNS)),
        _get_published_name_mapping(PICKUP_COLUMNS),
        "pulocationid",
    )


def text_ride_messages(lines: DataFrame) -> DataFrame:
    """Encode seven raw fields of each valid yellow CSV line as a delimited message keyed by vendor."""
    parsed_df = parse_valid_lines(lines, YELLOW.layout, as_written=TEXT_RIDE_COLUMNS)
    return encode_delimited_messages(
        parsed_df, TEXT_RIDE_COLUMNS, coalesce("vendorid", lit(""))
    )


def green_row_messages(lines: DataFrame) -> DataFrame:
    """Encode each 20-field green CSV line as a JSON object of unvalidated strings. Empty fields become empty strings."""
    parsed_df = parse_valid_lines(lines, dict.fromkeys(GREEN.layout, "string"))
    return encode_json_messages(
        parsed_df.fillna(""), _get_published_name_mapping(GREEN.layout)
    )


def publish_to_scratch(messages: DataFrame) -> FolderTopic:
    """Publish messages to a new topic in scratch space."""
    topic = FolderTopic.scratch(
        messages.sparkSession, dict(messages.dtypes)["msg_value"]
    )
    topic.publish(messages)
    return topic


def _read_with_parsed_fields(
    topic: FolderTopic, message_columns: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Read ``message_columns`` from the topic along with the fields parsed from each JSON payload."""
    schema = ", ".join(
        f"{published_name(name)} {dtype}" for name, dtype in columns.items()
    )
    record = from_json(
        "msg_value",
        schema,
        {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"},
    )
    return (
        topic.read()
        .select(*message_columns, inline(array(record)))
        .toDF(*message_columns, *columns)
    )


def publish_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yellow trips as ride events and return the messages with their parsed fields."""
    topic = publish_to_scratch(
        ride_event_messages(read_table(spark, data_dir, YELLOW.table))
    )
    return _read_with_parsed_fields(
        topic, ["msg_value"], RIDE_EVENT_COLUMNS
    ).withColumnRenamed(YELLOW.pickup, "pickup_ms")


def publish_keyed_rides(
    spark: SparkSession,
    data_dir: str,
    key: str = "dolocationid",
    columns: Sequence[str] = tuple(KEYED_RIDE_COLUMNS),
) -> DataFrame:
    """Publish yellow trips, keyed by drop-off zone by default, and return the messages with their parsed fields."""
    topic = publish_to_scratch(
        keyed_ride_messages(read_table(spark, data_dir, YELLOW.table), key, columns)
    )
    return _read_with_parsed_fields(
        topic,
        ["msg_key", "msg_value"],
        {name: KEYED_RIDE_COLUMNS[name] for name in columns},
    )


def publish_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yellow pickups keyed by zone for the drop-off join and return the messages with their parsed fields."""
    topic = publish_to_scratch(
        pickup_messages(read_table(spark, data_dir, YELLOW.table))
    )
    return _read_with_parsed_fields(topic, ["msg_key", "msg_value"], PICKUP_COLUMNS)


def publish_text_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow CSV lines as short delimited messages and return their keys and values."""
    lines = create_scratch_landing(spark, data_dir, YELLOW).delivery_lines(YELLOW)
    return (
        publish_to_scratch(text_ride_messages(lines))
        .read()
        .select("msg_key", "msg_value")
    )


def publish_green_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green CSV lines as JSON objects of strings and return the messages with their parsed fields."""
    lines = create_scratch_landing(spark, data_dir, GREEN).delivery_lines(GREEN)
    topic = publish_to_scratch(green_row_messages(lines))
    return _read_with_parsed_fields(
        topic, ["msg_value"], dict.fromkeys(GREEN.layout, "string")
    )
