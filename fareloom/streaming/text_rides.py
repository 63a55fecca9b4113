"""Streaming jobs for plain-text ride messages: seven fields delimited by a comma and a space."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fareloom.folders import create_scratch_dir
from fareloom.streaming.decoding import decode_delimited
from fareloom.streaming.encoding import encode_delimited_messages
from fareloom.streaming.feeds import open_feed_topic
from fareloom.streaming.job import StreamJob, run_to_completion
from fareloom.streaming.windows import sliding

log = logging.getLogger(__name__)

TEXT_RIDE_SCHEMA = {
    "vendor_id": "bigint",
    "tpep_pickup_datetime": "timestamp",
    "tpep_dropoff_datetime": "timestamp",
    "passenger_count": "bigint",
    "trip_distance": "float",
    "payment_type": "bigint",
    "total_amount": "float",
}
DISTINCT_VENDORS_TEMPLATE = (
    "SELECT count(DISTINCT vendor_id) AS distinct_vendors FROM {table}"
)
RIDES_BY_VENDOR_AND_PAYMENT_TEMPLATE = """
SELECT vendor_id, payment_type, count(*) AS rides, avg(passenger_count) AS avg_passengers,
       avg(trip_distance) AS avg_distance, sum(total_amount) AS revenue,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_dropoff_datetime) AS last_dropoff
FROM {table} GROUP BY vendor_id, payment_type
"""


def copy_text_rides(job: StreamJob, messages: DataFrame, console: bool = False) -> None:
    """Append one typed row per message to ``rides``. If ``console`` is set, also print the rows."""
    rides = decode_delimited(messages, TEXT_RIDE_SCHEMA)
    job.append("rides", rides)
    if console:
        job.show("console", rides)


def live_rides(job: StreamJob, messages: DataFrame, table: str = "live_rides") -> None:
    """Append decoded rides to a table that can be queried with SQL while the job runs."""
    job.append_live(table, decode_delimited(messages, TEXT_RIDE_SCHEMA))


def _counts_to_messages(counts: DataFrame) -> DataFrame:
    return encode_delimited_messages(
        counts, ["trips"], "vendor_id", keep=counts.columns
    )


def vendor_trips(job: StreamJob, messages: DataFrame) -> None:
    """Publish each vendor's running trip count to ``vendor_trips``, which can be queried while the job runs."""
    counts = (
        decode_delimited(messages, TEXT_RIDE_SCHEMA)
        .groupBy("vendor_id")
        .agg(count("*").alias("trips"))
    )
    job.publish("vendor_trips", _counts_to_messages(counts), "update", ["vendor_id"])


def vendor_activity(job: StreamJob, messages: DataFrame) -> None:
    """Write three outputs concurrently: ``rides``, ``vendor_trips`` and ``window_trips``.

    ``window_trips`` holds trip counts per vendor in ten-minute windows that slide every five minutes. It uses complete
    output mode, so every micro-batch republishes all of it.
    """
    rides = decode_delimited(messages, TEXT_RIDE_SCHEMA)
    trip_count = count("*").alias("trips")
    counts = sliding(
        rides,
        "tpep_pickup_datetime",
        "10 minutes",
        "5 minutes",
        ["vendor_id"],
        [trip_count],
    )
    job.publish("window_trips", _counts_to_messages(counts), "complete")
    vendor_trips(job, messages)
    copy_text_rides(job, messages)


def stream_text_rides_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delimited ride messages and return one typed row per message."""
    return run_to_completion(
        spark, copy_text_rides, open_feed_topic(spark, data_dir, "text_rides")
    ).read("rides")


def stream_vendor_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts per vendor and sliding window, with the published message keys and values."""
    return run_to_completion(
        spark, vendor_activity, open_feed_topic(spark, data_dir, "text_rides")
    ).read("window_trips")


def stream_live_distinct_vendors(
    spark: SparkSession, data_dir: str, sql: str = DISTINCT_VENDORS_TEMPLATE
) -> DataFrame:
    """Run ``sql`` against a running stream's rides once it has processed the backlog, then stop the stream."""
    job = StreamJob(spark, create_scratch_dir(spark, "stream"), trigger="default")
    try:
        job.start(live_rides, open_feed_topic(spark, data_dir, "text_rides")).catch_up()
        log.info("stream status: %s", job.status())
        return job.sql("live_rides", sql)
    finally:
        job.stop()
