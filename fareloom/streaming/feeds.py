"""Streaming jobs for three JSON feeds: counter events, green trips with string fields, and ride details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, trunc

from fareloom.functions.numbers import DECIMAL_TYPE
from fareloom.functions.parsing import parse_as_type
from fareloom.functions.times import SECONDS_PER_MINUTE, utc_date
from fareloom.services import GREEN, published_name
from fareloom.streaming.decoding import (
    FRACTIONAL_EPOCH_MILLIS,
    INTEGER,
    STRING,
    TIMESTAMP_OR_SINGLETON_ARRAY,
    decode_json,
    filter_valid_messages,
    json_string_as,
)
from fareloom.streaming.job import StreamJob, run_to_completion
from fareloom.streaming.topics import POSITION_COLUMNS, FolderTopic
from fareloom.streaming.windows import tumbling

COUNTER_EVENT_FIELDS = {
    "test_data": INTEGER,
    "event_timestamp": FRACTIONAL_EPOCH_MILLIS,
}

# The feed's two timestamp fields are stored as raw strings.
GREEN_ROW_FIELDS = {
    published_name(name): json_string_as(
        "string" if dtype == "timestamp" else dtype, empty_is_null=True
    )
    for name, dtype in GREEN.layout.items()
}

_DECIMAL_STRING = json_string_as(DECIMAL_TYPE)
RIDE_DETAILS_FIELDS = {
    "vendor_id": STRING,
    "tpep_pickup_datetime": TIMESTAMP_OR_SINGLETON_ARRAY,
    "tpep_dropoff_datetime": TIMESTAMP_OR_SINGLETON_ARRAY,
    "passenger_count": INTEGER,
    "trip_distance": _DECIMAL_STRING,
    "rate_code_id": INTEGER,
    "store_and_fwd_flag": STRING,
    "pu_location_id": INTEGER,
    "do_location_id": INTEGER,
    "payment_type": STRING,
    "fare_amount": _DECIMAL_STRING,
    "extra": _DECIMAL_STRING,
    "mta_tax": _DECIMAL_STRING,
    "tip_amount": _DECIMAL_STRING,
    "tolls_amount": _DECIMAL_STRING,
    "improvement_surcharge": _DECIMAL_STRING,
    "total_amount": _DECIMAL_STRING,
    "congestion_surcharge": _DECIMAL_STRING,
}


def open_feed_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Open the named feed topic stored in ``data_dir``."""
    return FolderTopic.stored(spark, data_dir, "feed_messages", name)


def copy_counters(job: StreamJob, messages: DataFrame) -> None:
    """Append valid counter events to ``counters``, with timestamps truncated to milliseconds."""
    job.append_checked(
        "counters",
        decode_json(messages, COUNTER_EVENT_FIELDS),
        list(COUNTER_EVENT_FIELDS),
    )


def counter_minute_hits(job: StreamJob, messages: DataFrame) -> None:
    """Upsert event counts per event-time minute and counter value into ``minute_hits``, with a one-second watermark."""
    events_df = filter_valid_messages(decode_json(messages, COUNTER_EVENT_FIELDS))
    hits_df = tumbling(
        events_df,
        "event_timestamp",
        SECONDS_PER_MINUTE,
        "1 second",
        ["test_data"],
        [count("*").alias("num_hits")],
    )
    job.upsert(
        "minute_hits",
        hits_df,
        ["window_start", "test_data"],
        trunc(utc_date("window_start"), "week"),
    )


def copy_green_rows(job: StreamJob, messages: DataFrame) -> None:
    """Append green trips whose numeric fields all parse to ``green_rows``.

    Event time is parsed from the pickup string, with a 15-second watermark. The query is stateless and drops no
    late rows, so the watermark is only visible in the query progress.
    """
    decoded_df = decode_json(messages, GREEN_ROW_FIELDS).withColumn(
        "event_time", expr(parse_as_type(GREEN.pickup, "timestamp"))
    )
    job.append_checked(
        "green_rows",
        decoded_df.withWatermark("event_time", "15 seconds"),
        list(GREEN.layout),
    )


def copy_ride_details(job: StreamJob, messages: DataFrame) -> None:
    """Append rides that have all required fields to ``ride_details``, with amounts as exact decimals."""
    job.append_checked(
        "ride_details",
        decode_json(messages, RIDE_DETAILS_FIELDS, required=True),
        [*POSITION_COLUMNS, *RIDE_DETAILS_FIELDS],
    )


def stream_counter_minute_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits per minute and counter value from the counter feed."""
    return run_to_completion(
        spark, counter_minute_hits, open_feed_topic(spark, data_dir, "counters")
    ).read("minute_hits")


def stream_green_rows_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green trip feed as a typed table."""
    return run_to_completion(
        spark, copy_green_rows, open_feed_topic(spark, data_dir, "green_rows")
    ).read("green_rows")


def stream_ride_details_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages from the ride details feed as typed rows."""
    return run_to_completion(
        spark, copy_ride_details, open_feed_topic(spark, data_dir, "ride_details")
    ).read("ride_details")
