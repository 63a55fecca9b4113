"""Streaming jobs for the dispatch topics: completed rides keyed by drop-off zone, and new pickups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fareloom.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    period_index,
    seconds_between,
)
from fareloom.services import published_name
from fareloom.streaming.decoding import (
    INTEGER,
    NUMBER,
    STRING,
    TIMESTAMP,
    decode_json,
    filter_valid_messages,
    require_fields,
)
from fareloom.streaming.encoding import encode_delimited_messages, encode_json_messages
from fareloom.streaming.job import StreamJob, run_to_completion
from fareloom.streaming.publishing import KEYED_RIDE_COLUMNS
from fareloom.streaming.topics import POSITION_COLUMNS, FolderTopic
from fareloom.streaming.windows import periods_in_reach, tumbling

COUNT_WINDOW_SECONDS = 10
UPDATES_PER_RUN = 100_000

# A drop-off and a pickup match if their event times are at most 10 minutes apart (truncated to whole minutes)
# and their message times are at most 20 minutes apart.
MAX_EVENT_GAP = 11 * SECONDS_PER_MINUTE - 1
MAX_MESSAGE_GAP = 20 * SECONDS_PER_MINUTE
JOIN_GRACE = "5 minutes"
JOIN_SALTS = 4
_EVENT_TIME_BUCKET_SIZE = 2 * MAX_EVENT_GAP
_MESSAGE_TIME_BUCKET_SIZE = 6 * SECONDS_PER_HOUR

MATCH_FIELDS = {
    "VendorID": "vendor_id",
    "PULocationID": "pulocationid",
    "pickupTime": "pickup_time",
    "lastDropoffTime": "last_dropoff_time",
}

_JSON_TYPES = {
    "string": STRING,
    "timestamp": TIMESTAMP,
    "bigint": INTEGER,
    "double": NUMBER,
}
KEYED_RIDE_FIELDS = {
    published_name(name): _JSON_TYPES[data_type]
    for name, data_type in KEYED_RIDE_COLUMNS.items()
}


def copy_keyed_rides(job: StreamJob, messages: DataFrame) -> None:
    """Append each completed ride whose 18 fields all decode to ``rides``, along with its message key."""
    job.append_checked(
        "rides",
        decode_json(messages, KEYED_RIDE_FIELDS),
        [*POSITION_COLUMNS, "msg_key", *KEYED_RIDE_COLUMNS],
    )


def repartition_by_zone(
    job: StreamJob, messages: DataFrame, partitions: int = FolderTopic.partitions
) -> None:
    """Republish pickups to ``pickups_by_zone``, keeping each zone's messages ordered within a single partition.

    Message values are unchanged. Messages that are malformed or have no zone are quarantined.
    """
    pickups_df = require_fields(
        decode_json(messages, {"PULocationID": INTEGER}), "PULocationID"
    )
    job.forward("pickups_by_zone", pickups_df, "pulocationid", partitions)


def _filter_keyed_messages(messages: DataFrame) -> DataFrame:
    return messages.where("msg_key IS NOT NULL AND msg_value IS NOT NULL").selectExpr(
        "msg_key AS zone_key", "msg_time"
    )


def explode_running_counts(
    totals_df: DataFrame, run: int = UPDATES_PER_RUN
) -> DataFrame:
    """For each zone_key, generate one row per ``ride_count`` from ``previous + 1`` to ``total``, in ascending order.

    The counts do not depend on which ride produced them, so the rides are never shuffled or sorted. Counts are
    generated in chunks of ``run`` rows that are distributed across the cluster, even for a heavily skewed key.
    """
    chunks_df = totals_df.where("total > previous").selectExpr(
        "*", f"explode(sequence(previous + 1, total, {run})) AS first"
    )
    num_partitions = totals_df.sparkSession.sparkContext.defaultParallelism
    sort_cols = ["zone_key", "first"]
    repartitioned_df = chunks_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return repartitioned_df.selectExpr(
        "zone_key",
        f"explode(sequence(first, least(first + {run - 1}, total))) AS ride_count",
    )


def zone_count_changelog(job: StreamJob, messages: DataFrame) -> None:
    """Publish the zone key's running ride count to ``zone_counts`` for every ride.

    Spark's update mode would emit only the final count of each micro-batch, so the job manages its own state.
    """
    topic = job.topic("zone_counts")

    def publish_updates(batch_df: DataFrame, batch_id: int) -> None:
        state_df = job.carried("zone_counts", batch_id, "zone_key string, total bigint")
        increments_df = batch_df.selectExpr(
            "zone_key", "0L AS previous", "1L AS total"
        ).union(state_df.select("*", "total"))
        totals_df = increments_df.groupBy("zone_key").agg(
            F.sum("previous").alias("previous"), F.sum("total").alias("total")
        )
        updates_df = explode_running_counts(
            job.carry("zone_counts", batch_id, totals_df)
        )
        topic.publish(
            encode_delimited_messages(updates_df, ["ride_count"], "zone_key"),
            batch_id,
            ordered=True,
        )

    job.each_batch(
        "zone_counts",
        _filter_keyed_messages(messages).select("zone_key"),
        publish_updates,
    )
    job.expose(
        "zone_counts",
        lambda: topic.read().selectExpr(
            "msg_key AS zone_key", "bigint(msg_value) AS ride_count"
        ),
    )


def zone_window_counts(job: StreamJob, messages: DataFrame) -> None:
    """Publish 10-second window counts per zone key to ``window_counts`` in update mode, with a 5-second watermark."""
    aggregations = [count("*").alias("ride_count")]
    window_end_expr = (
        f"window_start + INTERVAL {COUNT_WINDOW_SECONDS} SECONDS AS window_end"
    )
    counts_df = tumbling(
        _filter_keyed_messages(messages),
        "msg_time",
        COUNT_WINDOW_SECONDS,
        "5 seconds",
        ["zone_key"],
        aggregations,
    )
    counts_df = counts_df.selectExpr(
        "window_start", window_end_expr, "zone_key", "ride_count"
    )
    updates_df = encode_json_messages(
        counts_df,
        {name: name for name in counts_df.columns},
        "zone_key",
        keep=counts_df.columns,
    )
    job.publish("window_counts", updates_df, "update", ["window_start", "zone_key"])


def match_dropoffs_with_pickups(
    ride_messages: DataFrame, pickup_messages: DataFrame, salts: int = JOIN_SALTS
) -> DataFrame:
    """Join each ride's drop-off to the pickups in the same zone within the event-time and message-time bounds.

    The join key includes event-time and message-time buckets. Joining on zone alone would compare each message with
    all of that zone's state. The key is also salted to handle skew within a bucket: each ride gets one of ``salts``
    values, and each pickup is replicated across all of them. The number of salts must not change across restarts.
    """
    rides_df = (
        filter_valid_messages(
            decode_json(
                ride_messages, {"VendorID": STRING, "tpep_dropoff_datetime": TIMESTAMP}
            )
        )
        .where("msg_key IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL")
        .selectExpr(
            "msg_key AS zone_key",
            "msg_time AS ride_sent",
            "vendorid AS vendor_id",
            "tpep_dropoff_datetime AS last_dropoff_time",
            f"pmod(hash(partition_id, msg_offset), {salts}) AS salt",
        )
        .withColumn(
            "event_period", period_index("last_dropoff_time", _EVENT_TIME_BUCKET_SIZE)
        )
        .withColumn(
            "message_period", period_index("ride_sent", _MESSAGE_TIME_BUCKET_SIZE)
        )
        .withWatermark("ride_sent", JOIN_GRACE)
    )
    pickups_df = (
        filter_valid_messages(
            decode_json(
                pickup_messages,
                {"PULocationID": INTEGER, "tpep_pickup_datetime": TIMESTAMP},
            )
        )
        .where("pulocationid IS NOT NULL")
        .selectExpr(
            "string(pulocationid) AS zone_key",
            "msg_time AS pickup_sent",
            "pulocationid",
            "tpep_pickup_datetime AS pickup_time",
            f"explode(sequence(0, {salts - 1})) AS salt",
        )
        .withColumn(
            "event_period",
            periods_in_reach("pickup_time", MAX_EVENT_GAP, _EVENT_TIME_BUCKET_SIZE),
        )
        .withColumn(
            "message_period",
            periods_in_reach("pickup_sent", MAX_MESSAGE_GAP, _MESSAGE_TIME_BUCKET_SIZE),
        )
        .withWatermark("pickup_sent", JOIN_GRACE)
    )
    join_key_conditions = [
        rides_df[name] == pickups_df[name]
        for name in ("zone_key", "event_period", "message_period", "salt")
    ]
    gap_interval = f"INTERVAL {MAX_MESSAGE_GAP} SECONDS"
    within_message_gap = expr(
        f"pickup_sent >= ride_sent - {gap_interval} AND pickup_sent <= ride_sent + {gap_interval}"
    )
    within_event_gap = (
        F.abs(seconds_between("last_dropoff_time", "pickup_time")) <= MAX_EVENT_GAP
    )
    return rides_df.join(
        pickups_df, [*join_key_conditions, within_message_gap, within_event_gap]
    ).select(*MATCH_FIELDS.values())


def dropoff_pickup_join(
    job: StreamJob,
    ride_messages: DataFrame,
    pickup_messages: DataFrame,
    salts: int = JOIN_SALTS,
) -> None:
    """Publish each matched drop-off and pickup to ``matches`` as JSON keyed by zone."""
    matches_df = match_dropoffs_with_pickups(ride_messages, pickup_messages, salts)
    job.publish(
        "matches",
        encode_json_messages(
            matches_df, MATCH_FIELDS, "pulocationid", keep=matches_df.columns
        ),
    )


def _open_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    return FolderTopic.stored(spark, data_dir, "dispatch_messages", name)


def stream_keyed_rides_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages from the completed rides topic as typed rows."""
    return run_to_completion(
        spark, copy_keyed_rides, _open_topic(spark, data_dir, "rides")
    ).read("rides")


def stream_zone_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published running count: 1 to n for a zone key with n rides."""
    return run_to_completion(
        spark, zone_count_changelog, _open_topic(spark, data_dir, "rides")
    ).read("zone_counts")


def stream_zone_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published count for each 10-second window and zone key."""
    job = run_to_completion(
        spark, zone_window_counts, _open_topic(spark, data_dir, "rides")
    )
    return job.read("window_counts").drop("msg_key", "msg_value")


def stream_dropoff_pickup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published match between a ride's drop-off and a pickup in the same zone."""
    job = run_to_completion(
        spark,
        dropoff_pickup_join,
        _open_topic(spark, data_dir, "rides"),
        _open_topic(spark, data_dir, "pickups"),
    )
    return job.read("matches").drop("msg_key", "msg_value")
