"""Streaming jobs that detect late events using a per-message, per-partition watermark.

Spark's built-in watermark is global and only advances between micro-batches, so the rides it drops depend on
batch boundaries. Here, a message's watermark is the maximum preceding event time in its partition minus the allowed
lateness, and a ride is late if its window ends at or before that watermark. This makes replays deterministic.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_millis

from fareloom.functions.times import truncate_to_period, utc_date
from fareloom.operators.running import with_preceding_max
from fareloom.sinks.keyed_table import KeyedTable
from fareloom.sources.tables import read_output
from fareloom.streaming.decoding import filter_valid_messages
from fareloom.streaming.job import StreamJob, run_to_completion
from fareloom.streaming.rides import (
    decode_rides,
    open_ride_topic,
    trip_and_revenue_aggregates,
)
from fareloom.streaming.topics import POSITION_COLUMNS

WINDOW_SECONDS = 10
ALLOWED_LATENESS_SECONDS = 5

_LATE_RIDE_SCHEMA = "partition_id bigint, msg_offset bigint, event_time timestamp, window_start timestamp, behind_ms bigint"
_MAX_EVENT_TIME_SCHEMA = "partition_id bigint, event_time timestamp"


def flag_late_events(events_df: DataFrame, previous_max_df: DataFrame) -> DataFrame:
    """Add window_start, behind_ms (watermark minus event time) and ``late`` to events with an ``event_time``."""
    watermark = unix_millis("earlier_peak") - 1000 * ALLOWED_LATENESS_SECONDS
    window_start = truncate_to_period("event_time", WINDOW_SECONDS)
    window_end = unix_millis(window_start) + 1000 * WINDOW_SECONDS
    lateness_columns = {
        "window_start": window_start,
        "behind_ms": watermark - unix_millis("event_time"),
        "late": coalesce(window_end <= watermark, lit(False)),
    }
    return (
        with_preceding_max(events_df, *POSITION_COLUMNS, "event_time", previous_max_df)
        .withColumns(lateness_columns)
        .drop("earlier_peak")
    )


def _foreach_flagged_batch(
    job: StreamJob,
    name: str,
    messages: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_fn`` on each batch of flagged rides, saving each partition's max event time for the next batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            previous_max_df = job.carried(name, batch_id, _MAX_EVENT_TIME_SCHEMA)
            event_times_df = batch_df.select(*previous_max_df.columns).union(
                previous_max_df
            )
            job.carry(
                name,
                batch_id,
                event_times_df.groupBy("partition_id").agg(
                    F.max("event_time").alias("event_time")
                ),
            )
            batch_fn(flag_late_events(batch_df, previous_max_df), batch_id)
        finally:
            batch_df.unpersist()

    rides_df = filter_valid_messages(decode_rides(messages)).where(
        "pickup_datetime IS NOT NULL"
    )
    columns = [
        *POSITION_COLUMNS,
        "pickup_datetime AS event_time",
        "pulocationid",
        "total_amount",
    ]
    job.each_batch(name, rides_df.selectExpr(*columns), process_batch)


def late_rides(job: StreamJob, messages: DataFrame) -> None:
    """Append rides that arrive after their window has closed to the side output ``late_rides``."""

    def write_late_rides(batch_df: DataFrame, batch_id: int) -> None:
        late_df = batch_df.where("late").select(
            *POSITION_COLUMNS, "event_time", "window_start", "behind_ms"
        )
        late_df.write.parquet(
            f"{job.path('late_rides')}/batch_id={batch_id}", "overwrite"
        )

    _foreach_flagged_batch(job, "late_rides", messages, write_late_rides)
    job.expose(
        "late_rides",
        lambda: read_output(job.spark, job.path("late_rides"), _LATE_RIDE_SCHEMA).drop(
            "batch_id"
        ),
    )


def ten_second_revenue(job: StreamJob, messages: DataFrame) -> None:
    """Accumulate ``revenue`` per window and pickup zone. Late rides are excluded and counted in ``dropped``."""
    keys = ["window_start", "pulocationid"]
    table = KeyedTable(job.spark, job.path("revenue"), keys, utc_date("window_start"))

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = (
            batch_df.groupBy(*keys, "late")
            .agg(*trip_and_revenue_aggregates())
            .persist()
        )
        try:
            dropped_count_df = totals_df.where("late").selectExpr(
                "coalesce(sum(num_trips), 0) AS rides"
            )
            dropped_count_df.write.parquet(
                f"{job.path('dropped')}/batch_id={batch_id}", "overwrite"
            )
            table.accumulate(totals_df.where("NOT late").drop("late"), batch_id)
        finally:
            totals_df.unpersist()

    _foreach_flagged_batch(job, "revenue", messages, accumulate_batch)
    job.expose("revenue", lambda: table.read().drop("last_batch"))
    job.expose(
        "dropped",
        lambda: read_output(
            job.spark, job.path("dropped"), "rides bigint, batch_id bigint"
        ),
    )


def stream_late_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides dropped from ten-second windows by a five-second watermark, and how far they lag behind it."""
    return run_to_completion(spark, late_rides, open_ride_topic(spark, data_dir)).read(
        "late_rides"
    )


def stream_ten_second_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and revenue per ten-second window and pickup zone, excluding late rides."""
    return run_to_completion(
        spark, ten_second_revenue, open_ride_topic(spark, data_dir)
    ).read("revenue")
