"""Streaming jobs for ride events: JSON messages with five fields, using the pickup time as event time."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, year, zeroifnull

from fareloom.functions.numbers import is_finite
from fareloom.functions.sketches import approx_distinct
from fareloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    utc_date,
    utc_month,
)
from fareloom.services import YELLOW
from fareloom.session import settings_applied
from fareloom.sinks.database import Database
from fareloom.sources.tables import read_table
from fareloom.streaming.decoding import (
    EPOCH_MILLIS,
    INTEGER,
    NUMBER,
    decode_json,
    filter_valid_messages,
    require_fields,
)
from fareloom.streaming.job import StreamJob, run_to_completion
from fareloom.streaming.publishing import publish_to_scratch, ride_event_messages
from fareloom.streaming.topics import POSITION_COLUMNS, FolderTopic
from fareloom.streaming.windows import tumbling

RIDE_EVENT_FIELDS = {
    "PULocationID": INTEGER,
    "DOLocationID": INTEGER,
    "trip_distance": NUMBER,
    "total_amount": NUMBER,
    "tpep_pickup_datetime": EPOCH_MILLIS,
}
RIDE_COLUMNS = (
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "total_amount",
    "pickup_datetime",
)
HOURLY_REVENUE_SCHEMA = {
    "window_start": "TIMESTAMP",
    "pulocationid": "BIGINT",
    "num_trips": "BIGINT",
    "total_revenue": "DOUBLE PRECISION",
}

# To support chained aggregations, Spark filters late events with the previous micro-batch's watermark.
# A single aggregation does not need that lag.
_CURRENT_WATERMARK_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def open_ride_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the ``ride_events`` topic in a data directory."""
    return FolderTopic.stored(spark, data_dir, "ride_events")


def decode_rides(messages: DataFrame) -> DataFrame:
    """Add the typed ride columns to each message, or an error if it cannot be decoded."""
    return decode_json(messages, RIDE_EVENT_FIELDS).withColumnRenamed(
        "tpep_pickup_datetime", "pickup_datetime"
    )


def trip_and_revenue_aggregates() -> list[Column]:
    """Return the aggregate expressions for num_trips and total_revenue."""
    return [
        F.count("*").alias("num_trips"),
        F.sum("total_amount").alias("total_revenue"),
    ]


def copy_rides(
    job: StreamJob, messages: DataFrame, database: Database, table: str = "rides"
) -> None:
    """Append valid rides to a database table and quarantine invalid messages.

    Values that overflow a double are stored as null, because not every database supports infinity.
    """
    rides = decode_rides(messages)
    finite_columns = {
        name: expr(f"IF({is_finite(name)}, {name}, NULL)")
        for name in ("trip_distance", "total_amount")
    }
    job.append_to_database(
        table,
        filter_valid_messages(rides).withColumns(finite_columns).select(*RIDE_COLUMNS),
        database,
    )
    job.quarantine(rides)


def hourly_zone_revenue(
    job: StreamJob, messages: DataFrame, database: Database | None = None
) -> None:
    """Upsert trip counts and revenue per hour and pickup zone into ``hourly_revenue``, with a five-second watermark.

    The table is stored in the job's directory, or in ``database`` if one is given.
    """
    rides = decode_rides(messages)
    keys = ["window_start", "pulocationid"]
    totals = tumbling(
        filter_valid_messages(rides),
        "pickup_datetime",
        SECONDS_PER_HOUR,
        "5 seconds",
        ["pulocationid"],
        trip_and_revenue_aggregates(),
    )
    if database:
        job.upsert_to_database("hourly_revenue", totals, keys, database)
    else:
        job.upsert("hourly_revenue", totals, keys, utc_month("window_start"))
    job.quarantine(rides)


def hourly_revenue_to_database(
    job: StreamJob,
    messages: DataFrame,
    database: Database,
    table: str = "hourly_revenue",
) -> None:
    """Upsert trip counts and revenue into a database table whose primary key is the hour and the pickup zone.

    The table is created if it does not exist. An hourly window closes once an earlier micro-batch has contained a ride
    five seconds past the window's end: its state is evicted and late rides are dropped. Messages that are malformed or
    lack the pickup zone or time are quarantined. Revenue that overflows a double is stored as null.
    """
    keys = ["window_start", "pulocationid"]
    decoded = require_fields(
        decode_json(messages, RIDE_EVENT_FIELDS), "PULocationID", "tpep_pickup_datetime"
    )
    totals = tumbling(
        filter_valid_messages(decoded),
        "tpep_pickup_datetime",
        SECONDS_PER_HOUR,
        "5 seconds",
        keys[1:],
        trip_and_revenue_aggregates(),
    )
    finite_totals = totals.withColumn(
        "total_revenue", expr(f"IF({is_finite('total_revenue')}, total_revenue, NULL)")
    )
    database.ensure_table(table, HOURLY_REVENUE_SCHEMA, keys)
    with settings_applied(job.spark, _CURRENT_WATERMARK_CONF):
        job.each_batch(
            table,
            finite_totals,
            lambda batch_df, _: database.merge(table, batch_df, keys),
            "update",
        )
    job.expose(table, lambda: database.read_split(table, "pulocationid"))
    job.quarantine(decoded)


def zone_totals(job: StreamJob, messages: DataFrame) -> None:
    """Upsert running trip counts and revenue per pickup zone into ``zone_totals``. Late rides are never dropped."""
    totals = (
        filter_valid_messages(decode_rides(messages))
        .groupBy("pulocationid")
        .agg(*trip_and_revenue_aggregates())
    )
    job.upsert("zone_totals", totals, ["pulocationid"], lit("all"))


def daily_routes(job: StreamJob, messages: DataFrame) -> None:
    """Upsert each day's trip count and distinct route count, estimated with a small sketch, into ``daily_routes``."""
    aggregates = [
        F.count("*").alias("trips"),
        approx_distinct("pulocationid", "dolocationid").alias("approx_routes"),
    ]
    daily_counts = tumbling(
        filter_valid_messages(decode_rides(messages)),
        "pickup_datetime",
        SECONDS_PER_DAY,
        "1 day",
        [],
        aggregates,
    )
    daily_counts = daily_counts.select(
        utc_date("window_start").alias("pickup_date"), "trips", "approx_routes"
    )
    job.upsert("daily_routes", daily_counts, ["pickup_date"], year("pickup_date"))


def reconcile_daily_totals(trips: DataFrame, hourly_revenue: DataFrame) -> DataFrame:
    """Compare batch and streaming totals of yellow trips per pickup date, and count trips missing from the stream."""
    batch_df = trips.where(isnotnull(YELLOW.pickup)).select(
        utc_date(YELLOW.pickup).alias("pickup_date"),
        lit(1).alias("batch_trips"),
        col("total_amount").alias("batch_revenue"),
    )
    stream_df = hourly_revenue.select(
        utc_date("window_start").alias("pickup_date"),
        col("num_trips").alias("stream_trips"),
        col("total_revenue").alias("stream_revenue"),
    )
    combined_df = batch_df.unionByName(stream_df, allowMissingColumns=True)
    totals = combined_df.groupBy("pickup_date").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[1:]]
    )
    return totals.withColumn("missing_trips", col("batch_trips") - col("stream_trips"))


def get_first_rides(messages: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` valid rides, ordered by message time, partition and offset."""
    return (
        filter_valid_messages(decode_rides(messages))
        .orderBy("msg_time", *POSITION_COLUMNS)
        .select(*POSITION_COLUMNS, *RIDE_COLUMNS)
        .limit(count)
    )


def topic_peek(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` valid rides in the ride topic."""
    return get_first_rides(open_ride_topic(spark, data_dir).read(), count)


def stream_rides_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ride topic into the session's database and return the resulting table."""
    copy_to_database = partial(copy_rides, database=Database.of_session(spark))
    return run_to_completion(
        spark, copy_to_database, open_ride_topic(spark, data_dir)
    ).read("rides")


def stream_hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ride topic and return trip counts and revenue per hour and pickup zone."""
    return run_to_completion(
        spark, hourly_zone_revenue, open_ride_topic(spark, data_dir)
    ).read("hourly_revenue")


def stream_distinct_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ride topic and return each day's trip count and approximate distinct route count."""
    return run_to_completion(
        spark, daily_routes, open_ride_topic(spark, data_dir)
    ).read("daily_routes")


def replay_trips_through_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored yellow trips through the hourly streaming job and reconcile its daily totals with batch totals."""
    trips = read_table(spark, data_dir, YELLOW.table)
    job = run_to_completion(
        spark, hourly_zone_revenue, publish_to_scratch(ride_event_messages(trips))
    )
    return reconcile_daily_totals(trips, job.read("hourly_revenue"))
