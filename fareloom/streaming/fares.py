"""Streaming jobs for fare messages: small JSON records in which every field is required."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from fareloom.functions.times import SECONDS_PER_MINUTE
from fareloom.streaming.decoding import (
    INTEGER,
    NUMBER,
    STRING_OR_INTEGER,
    decode_json,
    filter_valid_messages,
)
from fareloom.streaming.encoding import encode_json_messages
from fareloom.streaming.job import QUARANTINE_SINK, StreamJob, run_to_completion
from fareloom.streaming.topics import POSITION_COLUMNS, FolderTopic
from fareloom.streaming.windows import tumbling

FARE_FIELDS = {
    "vendorId": STRING_OR_INTEGER,
    "passenger_count": INTEGER,
    "trip_distance": NUMBER,
    "payment_type": INTEGER,
    "total_amount": NUMBER,
}
FARE_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "total_amount",
)
HIGH_AMOUNT_THRESHOLD = 40.0


def decode_fares(messages: DataFrame) -> DataFrame:
    """Add typed fare columns, or a ``fault``, to each message. Vendor IDs become strings, so 2 and "2" are equal."""
    return decode_json(messages, FARE_FIELDS, required=True).withColumnRenamed(
        "vendorid", "vendor_id"
    )


def validate_fares(job: StreamJob, messages: DataFrame) -> None:
    """Append valid messages to ``fares`` as typed records and quarantine the rest."""
    job.append_checked(
        "fares", decode_fares(messages), [*POSITION_COLUMNS, *FARE_COLUMNS]
    )


def route_by_amount(job: StreamJob, messages: DataFrame) -> None:
    """Write each valid message unchanged to the ``high_amount`` or ``low_amount`` partition of ``routed``.

    If the job has brokers configured, also publish it to the Kafka topic of the same name.
    """
    fares_df = decode_fares(messages)
    route = when(col("total_amount") >= HIGH_AMOUNT_THRESHOLD, "high_amount").otherwise(
        "low_amount"
    )
    job.append_checked(
        "routed", fares_df, [*POSITION_COLUMNS, "route", "msg_key", "msg_value"], route
    )
    if job.brokers:
        for name in ("high_amount", "low_amount"):
            job.publish(
                name,
                filter_valid_messages(fares_df)
                .where(route == name)
                .select("msg_key", "msg_value"),
            )


def vendor_ride_counts(job: StreamJob, messages: DataFrame) -> None:
    """Upsert the running count of valid messages per vendor into ``vendor_rides``, regardless of message key."""
    counts_df = (
        filter_valid_messages(decode_fares(messages))
        .groupBy("vendor_id")
        .agg(count("*").alias("rides"))
    )
    job.upsert("vendor_rides", counts_df, ["vendor_id"], lit("all"))


def vendor_minute_counts(job: StreamJob, messages: DataFrame) -> None:
    """Publish ride counts per vendor and minute of message time to ``minute_rides``, with a one-hour watermark."""
    fares_df = filter_valid_messages(decode_fares(messages))
    counts_df = tumbling(
        fares_df,
        "msg_time",
        SECONDS_PER_MINUTE,
        "1 hour",
        ["vendor_id"],
        [count("*").alias("rides")],
    )
    updates_df = encode_json_messages(
        counts_df,
        {name: name for name in counts_df.columns},
        "vendor_id",
        keep=counts_df.columns,
    )
    job.publish("minute_rides", updates_df, "update", ["window_start", "vendor_id"])


def _open_fare_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic.stored(spark, data_dir, "feed_messages", "fares")


def stream_validate_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fare message's status: valid, not_json, or missing_field or wrong_type with the field name."""
    job = run_to_completion(spark, validate_fares, _open_fare_topic(spark, data_dir))
    valid_df = job.read("fares").selectExpr(
        *POSITION_COLUMNS, "'valid' AS status", "string(NULL) AS bad_field"
    )
    return valid_df.union(
        job.read(QUARANTINE_SINK).select(*POSITION_COLUMNS, "fault", "bad_field")
    )


def stream_route_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid fare message with its assigned route."""
    return run_to_completion(
        spark, route_by_amount, _open_fare_topic(spark, data_dir)
    ).read("routed")


def stream_vendor_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count per vendor after all fare messages are processed."""
    return run_to_completion(
        spark, vendor_ride_counts, _open_fare_topic(spark, data_dir)
    ).read("vendor_rides")


def stream_vendor_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published count for each vendor and minute."""
    job = run_to_completion(
        spark, vendor_minute_counts, _open_fare_topic(spark, data_dir)
    )
    return job.read("minute_rides").drop("msg_key", "msg_value")
