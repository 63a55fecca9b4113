"""Test streaming jobs across micro-batches and restarts. Each run processes the messages sent since the previous run."""

import json
import os
import random
from functools import partial
from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from fareloom.sinks.database import Database
from fareloom.sources.tables import create_dataframe
from fareloom.streaming import (
    dispatch,
    fares,
    feeds,
    lateness,
    rides,
    rides_sql,
    text_rides,
)
from fareloom.streaming.decoding import decode_delimited
from fareloom.streaming.encoding import encode_delimited_messages
from fareloom.streaming.job import QUARANTINE_SINK, StreamJob, run_to_completion
from fareloom.streaming.topics import KafkaTopic, open_topic
from tests.comparing import assert_same_rows, collect_sorted_rows, run_duckdb_query
from tests.samples import (
    NOON,
    FolderTopicProducer,
    at,
    make_fare_message,
    make_message,
    make_ride_event,
)


class FailBeforeCommitJob(StreamJob):
    """A job that fails after writing a micro-batch, before Spark commits it to the checkpoint."""

    def each_batch(self, name, df, batch_fn, mode="append"):
        def write_then_fail(batch_df, batch_id):
            batch_fn(batch_df, batch_id)
            raise InterruptedError

        super().each_batch(name, df, write_then_fail, mode)


@pytest.fixture
def sender(spark, tmp_path) -> FolderTopicProducer:
    return FolderTopicProducer(spark, tmp_path / "topic")


@pytest.fixture
def run(spark, tmp_path, sender):
    def start_and_wait(
        definition, *other_topics, job_type=StreamJob, **options
    ) -> StreamJob:
        job = job_type(spark, str(tmp_path / "job"), "available")
        return job.start(definition, sender.topic, *other_topics, **options).wait()

    return start_and_wait


def dropoff(seconds: float, zone: str, sent: float) -> dict:
    return make_message(
        json.dumps({"VendorID": "1", "tpep_dropoff_datetime": str(at(seconds))}),
        zone,
        sent,
    )


def pickup(seconds: float, zone: int, sent: float) -> dict:
    return make_message(
        json.dumps({"PULocationID": zone, "tpep_pickup_datetime": str(at(seconds))}),
        sent=sent,
    )


@pytest.mark.parametrize("in_database", [False, True])
def test_hourly_revenue_updates_open_windows_and_drops_late_rides(
    spark, sender, run, in_database
):
    definition = partial(
        rides.hourly_zone_revenue,
        database=Database.of_session(spark) if in_database else None,
    )
    sender.send(
        make_ride_event(0),
        make_ride_event(3605),
        make_ride_event(3605, zone=None),
        "made-up junk",
    )
    run(definition)
    sender.send(
        make_ride_event(1),
        make_ride_event(3600),
        make_ride_event(3600, zone=None, total_amount=None),
    )
    job = run(definition)
    assert collect_sorted_rows(job.read("hourly_revenue")) == [
        (NOON, 7, 1, 10),
        (at(3600), None, 2, 10),
        (at(3600), 7, 2, 20),
    ]
    assert job.status()["hourly_revenue"]["dropped_as_late"] == 1
    assert collect_sorted_rows(job.read(QUARANTINE_SINK), "msg_value", "fault") == [
        ("made-up junk", "not_json")
    ]


@pytest.mark.parametrize(
    ("definition", "output", "column", "wanted"),
    [
        (rides.zone_totals, "zone_totals", "num_trips", [3]),
        (lateness.ten_second_revenue, "revenue", "num_trips", [3]),
        (dispatch.zone_count_changelog, "zone_counts", "ride_count", [1, 2, 3]),
        (dispatch.zone_window_counts, "window_counts", "ride_count", [3]),
        (rides.copy_rides, "rides", "pulocationid", [7, 7, 7]),
        (rides.hourly_revenue_to_database, "hourly_revenue", "num_trips", [3]),
        (dispatch.repartition_by_zone, "pickups_by_zone", "msg_offset", [0, 1, 2]),
    ],
)
def test_batch_replay_is_idempotent(
    spark, sender, run, definition, output, column, wanted
):
    if definition in (rides.copy_rides, rides.hourly_revenue_to_database):
        definition = partial(definition, database=Database.of_session(spark))
    ride = make_message(make_ride_event(), key="7")
    sender.send(ride)
    run(definition)
    sender.send(ride, ride)
    with pytest.raises(StreamingQueryException):
        run(definition, job_type=FailBeforeCommitJob)
    assert collect_sorted_rows(run(definition).read(output), column) == list(
        zip(wanted)
    )


def test_lateness_is_independent_of_batch_boundaries(spark, sender, run):
    rng = random.Random(4)
    events = [
        make_message(
            make_ride_event(n - rng.choice([0, 0, 4, 20])), partition=rng.randrange(3)
        )
        for n in range(150)
    ]

    def define_lateness_queries(job, messages_df):
        lateness.late_rides(job, messages_df)
        lateness.ten_second_revenue(job, messages_df)

    for batch in batched(events, 50):
        sender.send(*batch)
        incremental_job = run(define_lateness_queries)
    single_run_job = run_to_completion(spark, define_lateness_queries, sender.topic)
    for output in ("late_rides", "revenue"):
        assert_same_rows(incremental_job.read(output), single_run_job.read(output))
    assert (
        collect_sorted_rows(incremental_job.read("dropped"), "sum(rides)")
        == [(single_run_job.read("late_rides").count(),)]
        != [(0,)]
    )


def test_changelog_emits_updated_count_for_each_ride(sender, run):
    sender.send(
        make_message("{}", "100"),
        make_message("{}", "200"),
        make_message("{}", None),
        make_message(None, "200"),
    )
    assert collect_sorted_rows(
        run(dispatch.zone_count_changelog).read("zone_counts")
    ) == [("100", 1), ("200", 1)]
    sender.send(make_message("{}", "100"))
    assert collect_sorted_rows(
        run(dispatch.zone_count_changelog).read("zone_counts")
    ) == [("100", 1), ("100", 2), ("200", 1)]


def test_running_counts_for_hot_key_are_distributed_across_tasks(spark):
    totals_df = create_dataframe(
        spark,
        [("busy", 5, 1000), ("idle", 3, 3)],
        "zone_key string, previous bigint, total bigint",
    )
    counts = (
        dispatch.explode_running_counts(totals_df, run=7)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.ride_count for row in counts) == list(range(6, 1001))
    assert len({row.task for row in counts}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_counts_for_each_key_are_published_in_order_to_one_partition(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path))
    for previous, total in ((0, 100), (100, 100), (100, 230)):
        rows = [(key, previous, total) for key in "abc"]
        totals_df = create_dataframe(
            spark, rows, "zone_key string, previous long, total long"
        )
        topic.publish(
            encode_delimited_messages(
                dispatch.explode_running_counts(totals_df, run=7),
                ["ride_count"],
                "zone_key",
            ),
            ordered=True,
        )
    published = topic.read().orderBy("msg_offset").collect()
    for key in "abc":
        assert [
            int(update.msg_value) for update in published if update.msg_key == key
        ] == list(range(1, 231))
        assert (
            len({update.partition_id for update in published if update.msg_key == key})
            == 1
        )


def test_salted_join_distributes_skewed_zone_and_matches_unsalted_join(
    spark, tmp_path, sender
):
    pickup_producer = FolderTopicProducer(spark, tmp_path / "pickups")
    sender.send(*(dropoff(second, "7", sent=0) for second in range(40)))
    pickup_producer.send(*(pickup(second, 7, sent=0) for second in range(5)))
    unsalted_df, salted_df = (
        run_to_completion(
            spark,
            partial(dispatch.dropoff_pickup_join, salts=num_salts),
            sender.topic,
            pickup_producer.topic,
        ).read("matches")
        for num_salts in (1, dispatch.JOIN_SALTS)
    )
    assert_same_rows(salted_df, unsalted_df)
    assert (
        salted_df.count() == 200
        and salted_df.select(input_file_name()).distinct().count() > 1
    )


def test_join_evicts_expired_state(spark, tmp_path, sender, run):
    pickup_producer = FolderTopicProducer(spark, tmp_path / "pickups")
    state_row_counts = []
    for second, count in ((0, 50), (86400, 1)):
        sender.send(*[dropoff(second, "7", sent=second)] * count)
        pickup_producer.send(pickup(second, 8, sent=second))
        state_row_counts.append(
            run(dispatch.dropoff_pickup_join, pickup_producer.topic).status()[
                "matches"
            ]["rows_in_state"]
        )
    assert state_row_counts[0] > 50 > state_row_counts[1]


def counter_event(seconds: float) -> dict:
    timestamp_ms = json.loads(make_ride_event(seconds))["tpep_pickup_datetime"]
    return make_message(
        json.dumps({"test_data": 1, "event_timestamp": timestamp_ms}), "7", sent=seconds
    )


@pytest.mark.parametrize(
    ("definition", "output", "column", "closes_at"),
    [
        (feeds.counter_minute_hits, "minute_hits", "num_hits", 60 + 1),
        (dispatch.zone_window_counts, "window_counts", "ride_count", 10 + 5),
    ],
)
def test_window_accepts_late_events_within_allowed_lateness(
    sender, run, definition, output, column, closes_at
):
    for event_seconds in ([0, closes_at - 0.01], [1, closes_at], [2]):
        sender.send(*map(counter_event, event_seconds))
        job = run(definition)
    assert collect_sorted_rows(
        job.read(output).where(col("window_start") == NOON), column
    ) == [(2,)]


def test_copy_green_rows_has_fifteen_second_watermark_and_keeps_late_rows(sender, run):
    for seconds in (100, 0):
        sender.send(json.dumps({"lpep_pickup_datetime": str(at(seconds))}))
        job = run(feeds.copy_green_rows)
    assert job.status()["green_rows"]["watermark"] == f"{at(85).isoformat()}.000Z"
    assert job.read("green_rows").count() == 2


def test_spark_sql_returns_new_rides_from_live_table(spark, tmp_path, sender):
    job = StreamJob(spark, str(tmp_path / "job"), "default")
    query = "SELECT vendor_id, passenger_count FROM live_rides"
    try:
        job.start(text_rides.live_rides, sender.topic)
        assert collect_sorted_rows(spark.sql(query)) == []
        for vendor_id in (1, 2):
            sender.send(f"{vendor_id}, , , 3")
            job.catch_up()
            assert collect_sorted_rows(spark.sql(query)) == [(1, 3), (2, 3)][:vendor_id]
    finally:
        job.stop()


def test_batch_limit_splits_backlog_into_multiple_batches(spark, sender):
    for seconds in (0, 1, 2):
        sender.send(make_ride_event(seconds))
    job = run_to_completion(
        spark, lateness.late_rides, open_topic(spark, str(sender.folder), batch_limit=2)
    )
    assert len(list(Path(job.path("late_rides")).glob("batch_id=*"))) == 2


def test_double_overflow_is_stored_as_null(spark, sender, run):
    sender.send(make_ride_event().replace("10.0", "1e999"))
    job = run(partial(rides.copy_rides, database=Database.of_session(spark)))
    assert (
        collect_sorted_rows(job.read("rides")) == [(7, 8, 1.5, None, NOON)]
        and job.read(QUARANTINE_SINK).count() == 0
    )


def test_join_enforces_time_bounds_and_restores_state_after_restart(
    spark, tmp_path, sender, run
):
    pickup_producer = FolderTopicProducer(spark, tmp_path / "pickups")
    sender.send(dropoff(0, "7", sent=-1), dropoff(0, " 7", sent=0))
    pickup_producer.send(
        pickup(-659, 7, sent=-1201),
        pickup(-660, 7, sent=0),
        pickup(1, 7, sent=-1201.5),
        pickup(0, 8, sent=0),
    )
    run(dispatch.dropoff_pickup_join, pickup_producer.topic)
    pickup_producer.send(
        pickup(659, 7, sent=1199), pickup(660, 7, sent=0), pickup(2, 7, sent=1199.5)
    )
    matches_df = run(dispatch.dropoff_pickup_join, pickup_producer.topic).read(
        "matches"
    )
    assert collect_sorted_rows(matches_df, "msg_key", "pickup_time") == [
        ("7", at(-659)),
        ("7", at(659)),
    ]
    assert json.loads(matches_df.first().msg_value)["lastDropoffTime"] == str(NOON)


def test_starting_at_latest_skips_backlog_only_on_first_run(sender, run):
    for value in (1, 2, 3):
        sender.send(json.dumps({"test_data": value}))
        job = run(feeds.copy_counters, starting="latest")
    assert collect_sorted_rows(job.read("counters"), "test_data") == [(2,), (3,)]


def test_minute_count_state_expires_after_one_hour(sender, run):
    sender.send(
        *(make_message(make_fare_message(), sent=sent) for sent in (0, 120, 3700))
    )
    run(fares.vendor_minute_counts)
    sender.send(
        *(make_message(make_fare_message(vendorId="1"), sent=sent) for sent in (1, 121))
    )
    counts_df = run(fares.vendor_minute_counts).read("minute_rides")
    assert collect_sorted_rows(counts_df, "window_start", "rides") == [
        (NOON, 1),
        (at(120), 2),
        (at(3660), 1),
    ]


def test_routed_output_is_partitioned_by_route(sender, run):
    sender.send(
        make_fare_message(total_amount=40),
        make_fare_message(total_amount=39.99),
        make_fare_message(total_amount=None),
    )
    job = run(fares.route_by_amount)
    route_partitions = {
        partition_dir.name for partition_dir in Path(job.path("routed")).glob("route=*")
    }
    assert route_partitions == {
        "route=high_amount",
        "route=low_amount",
        "route=quarantine",
    }
    assert collect_sorted_rows(job.read(QUARANTINE_SINK), "fault", "bad_field") == [
        ("missing_field", "total_amount")
    ]


def test_sinks_sharing_a_topic_use_separate_checkpoints(sender, run):
    for seconds in (0, -86400):
        sender.send(f"1, {at(seconds)}")
        job = run(text_rides.vendor_activity)
    assert [
        job.read(name).count() for name in ("rides", "vendor_trips", "window_trips")
    ] == [2, 1, 4]
    assert len(list(Path(job.folder).glob("checkpoints/*"))) == 3


def test_running_job_supports_sql_and_wait_for_any_returns_when_one_query_stops(
    spark, tmp_path, sender
):
    def show_and_count(job, messages_df):
        text_rides.copy_text_rides(job, messages_df, console=True)
        job.hold_in_memory(
            "live",
            decode_delimited(messages_df, {"vendor": "bigint"})
            .groupBy("vendor")
            .count(),
        )

    sender.send("1", "2", "02")
    job = StreamJob(spark, str(tmp_path / "job"), "default").start(
        show_and_count, sender.topic
    )
    try:
        assert collect_sorted_rows(
            job.catch_up().sql("live", "SELECT * FROM {table}")
        ) == [(1, 1), (2, 2)]
        next(query for query in spark.streams.active if query.name == "live").stop()
        active_by_query = {
            name: status["active"]
            for name, status in job.wait_for_any().status().items()
        }
        assert active_by_query == {"rides": True, "console": True, "live": False}
    finally:
        job.stop()


def test_decode_delimited_rejects_batch_dataframe(sender):
    with pytest.raises(ValueError, match="stream"):
        decode_delimited(sender.topic.read(), text_rides.TEXT_RIDE_SCHEMA)


def test_published_messages_have_unique_partition_offset_pairs(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path))
    for _ in range(2):
        topic.publish(
            spark.range(10).selectExpr("string(id) AS msg_key", "'' AS msg_value")
        )
    assert topic.read().select("partition_id", "msg_offset").distinct().count() == 20


def test_consumer_does_not_reprocess_replayed_batch(spark, sender, run):
    for _ in range(2):
        sender.topic.publish(
            create_dataframe(
                spark, [(None, make_ride_event())], "msg_key string, msg_value string"
            ),
            batch_id=0,
        )
        job = run(rides.zone_totals)
    assert collect_sorted_rows(job.read("zone_totals"), "num_trips") == [(1,)]


def test_session_config_is_passed_to_kafka_client(spark):
    session = spark.newSession()
    session.conf.set("spark.fareloom.kafka.security.protocol", "SSL")
    options = open_topic(session, "rides", "unused:9092").client_options()
    assert options == {
        "kafka.security.protocol": "SSL",
        "kafka.bootstrap.servers": "unused:9092",
    }


def test_kafka_records_are_converted_to_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = create_dataframe(spark, [(None, b"{}", 2, 5, NOON)], schema)
    assert collect_sorted_rows(
        KafkaTopic(spark, "unused", "rides").as_messages(records_df)
    ) == [(2, 5, NOON, None, "{}")]


def test_approx_daily_distinct_routes_are_within_tolerance(spark, data_dir):
    counts_sql = f"""SELECT pickup_datetime::DATE, count(*), count(DISTINCT pulocationid || '>' || dolocationid)
                 FROM ({rides_sql.VALID_RIDES_SQL}) WHERE pickup_ms IS NOT NULL GROUP BY 1 ORDER BY 1"""
    exact_counts = map(dict.values, run_duckdb_query(data_dir, counts_sql).to_pylist())
    expected = [
        (day, trips, pytest.approx(routes, rel=0.05, abs=3))
        for day, trips, routes in exact_counts
    ]
    assert (
        collect_sorted_rows(rides.stream_distinct_routes_approx(spark, data_dir))
        == expected
    )


def test_revenue_upsert_preserves_existing_rows_and_drops_late_ride_in_next_batch(
    spark, tmp_path, sender
):
    database = Database.of_session(spark)
    key_columns = ["window_start", "pulocationid"]
    schema = "window_start timestamp, pulocationid long, num_trips long, total_revenue double"
    database.ensure_table("hours", rides.HOURLY_REVENUE_SCHEMA, key_columns)
    database.merge(
        "hours", create_dataframe(spark, [(at(-7200), -3, 5, 1.0)], schema), key_columns
    )
    sender.send(
        make_ride_event(0),
        make_ride_event(3604.999),
        make_ride_event(9000, zone=None),
        "made-up junk",
    )
    sender.send(
        make_ride_event(1),
        make_ride_event(3605, total_amount=None),
        make_ride_event(tpep_pickup_datetime=None),
    )
    sender.send(make_ride_event(2), make_ride_event(3600, zone=8, total_amount=None))
    for mtime, file in enumerate(sorted(sender.folder.iterdir())):
        os.utime(file, (mtime, mtime))
    definition = partial(
        rides.hourly_revenue_to_database, database=database, table="hours"
    )
    rate_limited_topic = open_topic(spark, str(sender.folder), batch_limit=1)
    job = (
        StreamJob(spark, str(tmp_path / "job"), "available")
        .start(definition, rate_limited_topic)
        .wait()
    )
    assert collect_sorted_rows(job.read("hours")) == [
        (at(-7200), -3, 5, 1),
        (NOON, 7, 2, 20),
        (at(3600), 7, 2, 10),
        (at(3600), 8, 1, None),
    ]
    assert job.status()["hours"]["rows_in_state"] == 2
    assert collect_sorted_rows(job.read(QUARANTINE_SINK), "fault", "bad_field") == [
        ("missing_field", "PULocationID"),
        ("missing_field", "tpep_pickup_datetime"),
        ("not_json", None),
    ]


def test_repartitioned_topic_rejects_partition_count_change(sender, run):
    sender.send(
        make_message(make_ride_event(), key="other"),
        make_ride_event(zone=None),
        "made-up junk",
        make_ride_event(zone=8),
    )
    job = run(partial(dispatch.repartition_by_zone, partitions=1))
    assert collect_sorted_rows(
        job.topic("pickups_by_zone").read(), "msg_offset", "msg_key"
    ) == [(0, "7"), (1, "8")]
    assert collect_sorted_rows(job.read(QUARANTINE_SINK), "msg_offset", "fault") == [
        (1, "missing_field"),
        (2, "not_json"),
    ]
    sender.send(make_ride_event())
    with pytest.raises(StreamingQueryException, match="its keys would move"):
        run(partial(dispatch.repartition_by_zone, partitions=2))
