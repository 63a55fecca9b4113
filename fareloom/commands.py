"""Job entry points for schedulers. Each takes a SparkSession and simple options, and may return a report DataFrame."""

import logging
import os
import pkgutil
from datetime import UTC, date, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from fareloom.ml import tips
from fareloom.ml.linear import LinearModel
from fareloom.operators.views import run_sql
from fareloom.plans import (
    backfill as backfills,
    build as builds,
    catalogue,
    incremental,
    ingest,
    lake,
    quality,
    raw_loads,
    revenue,
    table_layouts,
)
from fareloom.plans.models import Sources, Target
from fareloom.retrieval import hosted_models, passages
from fareloom.retrieval.vectors import DIMENSIONS
from fareloom.services import GREEN, SERVICES, YELLOW
from fareloom.sinks.database import Database
from fareloom.sinks.files import write_report
from fareloom.sinks.warehouse import ByDate, Warehouse
from fareloom.sources.documents import read_first_lines, read_json_documents
from fareloom.sources.landing import Landing, format_month_label
from fareloom.sources.tables import read_all_tables, read_parquet
from fareloom.streaming import (
    avro_topics,
    dispatch,
    fares,
    feeds,
    lateness,
    publishing,
    rides,
    text_rides,
)
from fareloom.streaming.job import StreamJob
from fareloom.streaming.topics import open_topic

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "FARELOOM_DB_PASSWORD"

AnyService = Literal[*SERVICES]
MeteredService = Literal[GREEN.name, YELLOW.name]

STREAM_JOBS = {
    job.__name__: job
    for job in (
        rides.copy_rides,
        rides.hourly_zone_revenue,
        rides.hourly_revenue_to_database,
        rides.zone_totals,
        rides.daily_routes,
        lateness.late_rides,
        lateness.ten_second_revenue,
        feeds.copy_counters,
        feeds.counter_minute_hits,
        feeds.copy_green_rows,
        feeds.copy_ride_details,
        text_rides.copy_text_rides,
        text_rides.live_rides,
        text_rides.vendor_trips,
        text_rides.vendor_activity,
        fares.validate_fares,
        fares.route_by_amount,
        fares.vendor_ride_counts,
        fares.vendor_minute_counts,
        dispatch.copy_keyed_rides,
        dispatch.repartition_by_zone,
        dispatch.zone_count_changelog,
        dispatch.zone_window_counts,
        dispatch.dropoff_pickup_join,
        avro_topics.consume_fares,
        avro_topics.consume_rides,
    )
}
TRIP_MESSAGE_BUILDERS = {
    "ride_events": publishing.ride_event_messages,
    "keyed_rides": publishing.keyed_ride_messages,
    "pickups": publishing.pickup_messages,
}
LINE_MESSAGE_BUILDERS = {
    "text_rides": (YELLOW, publishing.text_ride_messages),
    "avro_rides": (YELLOW, avro_topics.ride_messages),
    "green_rows": (GREEN, publishing.green_row_messages),
}


def _create_database_client(
    spark: SparkSession,
    url: str,
    user: str | None,
    batch_size: int = Database.batch_size,
) -> Database:
    credentials = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        spark,
        url,
        {name: value for name, value in credentials.items() if value},
        batch_size,
    )


def load_database(
    spark: SparkSession,
    landing: str,
    url: str,
    quarantine: str,
    user: str | None = None,
    service: AnyService = "yellow",
    year: int = 2021,
    month: int = 1,
    target_table: str = "yellow_taxi_data",
    batch_size: int = Database.batch_size,
) -> None:
    """Overwrite a database table with one month of CSV data.

    The database password, if required, is read from the FARELOOM_DB_PASSWORD environment variable.
    """
    database = _create_database_client(spark, url, user, batch_size)
    ingest.load_month_into_database(
        Landing(spark, landing),
        SERVICES[service],
        format_month_label(year, month),
        database,
        target_table,
        quarantine,
    )


def convert(
    spark: SparkSession, landing: str, service: MeteredService, output: str
) -> DataFrame:
    """Convert the valid rows of CSV deliveries to Parquet, skipping deliveries that are already converted."""
    statuses = lake.convert_deliveries(
        Landing(spark, landing), SERVICES[service], output
    )
    return lake.build_conversion_report(
        spark, SERVICES[service], output, statuses
    ).orderBy("file_month")


def convert_lookup(
    spark: SparkSession, csv: str, output: str, infer_types: bool = False
) -> DataFrame:
    """Write a CSV lookup table to a new Parquet directory, with string columns or inferred types."""
    return ingest.convert_lookup(spark, csv, output, infer_types)


def propose_schemas(spark: SparkSession, csv: str, lines: int = 1000) -> DataFrame:
    """Infer the schema of each CSV file from its first lines. The line count includes the header."""
    return ingest.propose_schemas(read_first_lines(spark, csv, lines), lines).orderBy(
        "file_name", "column_no"
    )


def preview(
    spark: SparkSession,
    landing: str,
    service: AnyService,
    files: list[str],
    columns: list[str] = ("*",),
    rows: int = 10,
) -> DataFrame:
    """Preview the CSV files that match the given glob patterns, without ingesting them."""
    table = table_layouts.create_external_table(
        f"{service}_trip_files", Landing(spark, landing), SERVICES[service], files
    )
    return table_layouts.preview_table(table, columns, rows)


def build_lake(
    spark: SparkSession,
    landing: str,
    service: AnyService,
    output: str,
    files: int | None = None,
) -> None:
    """Convert all CSV rows of a service, including malformed ones, to Parquet partitioned by year and month."""
    lake.build_lake(Landing(spark, landing), SERVICES[service], output, files)


def merge(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    service: MeteredService,
    year: int,
    month: list[int],
    through_staging: bool = False,
    database: str = "trips",
) -> None:
    """Insert the new rows of one or more monthly deliveries into a service's raw table."""
    merge_fn = (
        raw_loads.merge_through_staging
        if through_staging
        else raw_loads.merge_into_warehouse
    )
    months = [format_month_label(year, month_number) for month_number in month]
    merge_fn(
        Landing(spark, landing),
        Warehouse(spark, warehouse, database),
        SERVICES[service],
        months,
    )


def backfill(
    spark: SparkSession,
    trips: str,
    service: MeteredService,
    output: str,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Backfill typed deliveries for a range of yyyy-MM months, skipping months that are already loaded."""
    backfills.backfill(
        read_parquet(spark, trips), SERVICES[service], output, first, last
    )
    return backfills.build_backfill_report(spark, SERVICES[service], output)


def build(
    spark: SparkSession,
    sources: str,
    output: str,
    target: str = Target.name,
    start: date = Target.start,
    end: date = Target.end,
    database: str = "trips",
) -> DataFrame:
    """Build and test all warehouse models. The dev target only includes pickups in [start, end)."""
    warehouse = Warehouse(spark, output, database)
    return builds.build_models(
        Sources.read(spark, sources), warehouse, Target(target, start, end)
    )


def upsert_facts(
    spark: SparkSession, sources: str, table: str, months: list[str]
) -> None:
    """Upsert yyyy-MM deliveries into a fact table, including corrections and late-arriving trips."""
    incremental.upsert_deliveries(
        incremental.get_fact_table(spark, table), Sources.read(spark, sources), months
    )


def check_freshness(spark: SparkSession, sources: str) -> None:
    """Check the freshness of each raw trip source by its latest pickup time, and fail if any is stale."""
    results = quality.source_freshness(spark, sources, [datetime.now(UTC)]).collect()
    for row in results:
        log.info(
            "%s: %s, newest pickup %s", row.source_table, row.status, row.max_loaded_at
        )
    if stale_tables := [row.source_table for row in results if row.status == "error"]:
        raise SystemExit(f"too old: {', '.join(stale_tables)}")


def store_table(
    spark: SparkSession,
    trips: str,
    warehouse: str,
    name: str,
    date_of: str,
    cluster_by: list[str] = (),
    database: str = "trips",
) -> None:
    """Overwrite a table with trips, partitioned by the date of a timestamp column and optionally clustered."""
    Warehouse(spark, warehouse, database).replace(
        name, read_parquet(spark, trips), ByDate(date_of, tuple(cluster_by))
    )


def monthly_report(
    spark: SparkSession, input_green: str, input_yellow: str, output: str
) -> DataFrame:
    """Write monthly revenue per pickup zone and service as a single Parquet file."""
    return revenue.write_monthly_report(spark, input_green, input_yellow, output)


def raw_to_report(
    spark: SparkSession, raw_root: str, lake_root: str, output: str, files: int = 4
) -> DataFrame:
    """Load green and yellow CSV files from SERVICE/YYYY/MM directories into a data lake and report monthly revenue."""
    return lake.build_report_from_raw_folders(spark, raw_root, lake_root, output, files)


def monthly_table(
    spark: SparkSession,
    input_green: str,
    input_yellow: str,
    output: str,
    table_format: str = "parquet",
    staging: str | None = None,
) -> DataFrame:
    """Save monthly revenue per pickup zone and service as a named warehouse table."""
    return revenue.save_monthly_table(
        spark, input_green, input_yellow, output, table_format, staging
    )


def hourly_reports(
    spark: SparkSession,
    input_green: str,
    input_yellow: str,
    output: str,
    start: date = revenue.HOURLY_START_DATE,
    files: int = revenue.HOURLY_FILE_COUNT,
) -> DataFrame:
    """Write hourly revenue per pickup zone for each service, plus a report that joins the two."""
    green_df = read_parquet(spark, input_green)
    yellow_df = read_parquet(spark, input_yellow)
    return revenue.write_hourly_reports(green_df, yellow_df, output, start, files)


def price_report(
    spark: SparkSession,
    pages: str,
    output: str,
    columns: list[str] = catalogue.REPORT_COLUMNS,
) -> DataFrame:
    """Select columns from JSON catalogue pages and report the average price per brand."""
    return catalogue.report_prices(read_json_documents(spark, pages), output, columns)


def publish_trips(
    spark: SparkSession,
    trips: str,
    form: Literal[*TRIP_MESSAGE_BUILDERS],
    topic: str,
    brokers: str | None = None,
) -> None:
    """Publish yellow trips as JSON messages. If no brokers are given, the topic is a directory path."""
    open_topic(spark, topic, brokers).publish(
        TRIP_MESSAGE_BUILDERS[form](read_parquet(spark, trips))
    )


def publish_lines(
    spark: SparkSession,
    landing: str,
    form: Literal[*LINE_MESSAGE_BUILDERS],
    topic: str,
    brokers: str | None = None,
) -> None:
    """Publish CSV lines as messages. If no brokers are given, the topic is a directory path."""
    service, build_messages = LINE_MESSAGE_BUILDERS[form]
    open_topic(spark, topic, brokers).publish(
        build_messages(Landing(spark, landing).delivery_lines(service))
    )


def publish_fares(
    spark: SparkSession,
    trips: str,
    topic: str,
    refused: str,
    brokers: str | None = None,
) -> None:
    """Publish yellow trips as Avro fare records, and quarantine those that fail schema validation."""
    avro_topics.publish_fares(
        read_parquet(spark, trips), open_topic(spark, topic, brokers), refused
    )


def peek(
    spark: SparkSession, topic: str, brokers: str | None = None, count: int = 10
) -> DataFrame:
    """Show the first parseable rides in a topic."""
    return rides.get_first_rides(open_topic(spark, topic, brokers).read(), count)


def stream(
    spark: SparkSession,
    job: Literal[*STREAM_JOBS],
    topics: list[str],
    output: str,
    brokers: str | None = None,
    trigger: str = "10 seconds",
    starting: Literal["earliest", "latest"] = "earliest",
    registry: str | None = None,
    url: str | None = None,
    user: str | None = None,
    table: str | None = None,
    partitions: int | None = None,
    console: bool = False,
    salts: int | None = None,
    batch_limit: int | None = None,
) -> None:
    """Start or resume a streaming job, writing its outputs and checkpoints under one directory.

    The trigger is an interval, "default", "once" or "available". The Avro jobs require a schema registry table.
    copy_rides and hourly_revenue_to_database require a database URL and accept a table name; hourly_zone_revenue
    accepts a URL. repartition_by_zone accepts a partition count, copy_text_rides can print to the console, and
    dropoff_pickup_join accepts a salt count to mitigate skew from hot zones. The batch limit caps the files (directory
    topics) or messages (broker topics) per micro-batch. When it is set, a watermarked job may treat part of a backlog
    as late data.
    """
    job_options = {
        "registry": registry and read_parquet(spark, registry),
        "database": url and _create_database_client(spark, url, user),
        "table": table,
        "partitions": partitions,
        "console": console or None,
        "salts": salts,
    }
    job_fn = partial(
        STREAM_JOBS[job],
        **{name: value for name, value in job_options.items() if value is not None},
    )
    sources = [
        open_topic(
            spark, topic, brokers, "binary" if registry else "string", batch_limit
        )
        for topic in topics
    ]
    stream_job = StreamJob(spark, output, trigger, brokers)
    try:
        stream_job.start(job_fn, *sources, starting=starting)
        if stream_job.ends_by_itself:
            stream_job.wait()
        else:
            stream_job.wait_for_any()
        log.info("stream status: %s", stream_job.status())
    finally:
        stream_job.stop()


def train_tips(
    spark: SparkSession, trips: str, model: str, tune: bool = False
) -> DataFrame:
    """Train and save the tip model on yellow trips, optionally tuning its regularization parameters."""
    return (tips.tune if tune else tips.train)(
        tips.build_labelled_features(read_parquet(spark, trips)), model
    )


def score_tips(
    spark: SparkSession,
    trips: str,
    model: str,
    output: str,
    ask: Literal["predict", "explain", "evaluate"] = "predict",
) -> DataFrame:
    """Score yellow trips with a saved tip model and write predictions, explanations or evaluation metrics."""
    tip_model = LinearModel.load(spark, model, tips.TIP_FORMULA)
    return write_report(
        getattr(tip_model, ask)(
            tips.build_labelled_features(read_parquet(spark, trips))
        ),
        output,
    )


def index_documents(
    spark: SparkSession, documents: str, store: str, embedder: str | None = None
) -> None:
    """Rebuild a passage store from a table with doc_id and text columns.

    Specify the embedding model as module:function. Without one, passages are indexed by term frequency.
    """
    if embedder:
        hosted_models.rebuild_embeddings(
            read_parquet(spark, documents), store, pkgutil.resolve_name(embedder)
        )
    else:
        passages.rebuild_store(read_parquet(spark, documents), store)


def answer(
    spark: SparkSession,
    questions: str,
    store: str,
    output: str,
    model: str | None = None,
    embedder: str | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Answer the questions in a table with item_id and text columns, using a passage store.

    Specify the chat and embedding models as module:function. The embedding model must be the one used for indexing.
    """
    questions_df = read_parquet(spark, questions)
    if embedder:
        matches_df = hosted_models.retrieve_by_embedding(
            questions_df, store, pkgutil.resolve_name(embedder), dimensions
        )
    else:
        matches_df = passages.retrieve_passages(questions_df, store)
    chat_model = (
        pkgutil.resolve_name(model) if model else hosted_models.closest_sentence
    )
    return write_report(
        hosted_models.answer_questions(questions_df, matches_df, chat_model), output
    )


def sql(
    spark: SparkSession, text: str, data: str, output: str | None = None
) -> DataFrame:
    """Run Spark SQL against the tables in a data directory."""
    result_df = run_sql(spark, text, read_all_tables(spark, data))
    return write_report(result_df, output) if output else result_df


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a named query from this package, such as plans.quality.model_test_report, against a data directory."""
    result_df = pkgutil.resolve_name(f"{__package__}.{name}")(spark, data)
    return write_report(result_df, output) if output else result_df


COMMANDS = (
    load_database,
    convert,
    convert_lookup,
    propose_schemas,
    preview,
    build_lake,
    merge,
    backfill,
    build,
    upsert_facts,
    check_freshness,
    store_table,
    monthly_report,
    raw_to_report,
    monthly_table,
    hourly_reports,
    price_report,
    publish_trips,
    publish_lines,
    publish_fares,
    peek,
    stream,
    train_tips,
    score_tips,
    index_documents,
    answer,
    sql,
    query,
)
