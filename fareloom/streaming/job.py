"""Streaming jobs made up of named sinks that run concurrently, each with its own query and checkpoint.

Job definitions are functions ``(job, messages)`` that attach sinks. Restarting a definition with the same folder
resumes from its checkpoints. All sinks here are idempotent, so a replayed micro-batch does not create duplicates.
"""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareloom import folders
from fareloom.operators.ranking import take_top_n_per_key
from fareloom.operators.views import run_sql
from fareloom.session import settings_applied
from fareloom.sinks.database import Database
from fareloom.sinks.files import write_report
from fareloom.sinks.keyed_table import KeyedTable
from fareloom.sources.tables import create_dataframe, read_output
from fareloom.streaming.topics import (
    MESSAGE_COLUMNS,
    POSITION_COLUMNS,
    FolderTopic,
    Topic,
    get_latest_batch_id,
    open_topic,
)

# Any other trigger is treated as a processing-time interval, such as "10 seconds".
TRIGGERS = {
    "default": {"processingTime": "0 seconds"},
    "once": {"once": True},
    "available": {"availableNow": True},
}

QUARANTINE_SINK = "quarantine"
QUARANTINE_COLUMNS = (*MESSAGE_COLUMNS, "fault", "bad_field")


def _get_query_status(query: StreamingQuery) -> dict:
    recent_progress = query.recentProgress
    return {
        "active": query.isActive,
        "message": query.status["message"],
        "watermark": (
            recent_progress[-1].eventTime.get("watermark") if recent_progress else None
        ),
        "rows_in_state": sum(
            op.numRowsTotal
            for progress in recent_progress[-1:]
            for op in progress.stateOperators
        ),
        "dropped_as_late": sum(
            op.numRowsDroppedByWatermark
            for progress in recent_progress
            for op in progress.stateOperators
        ),
    }


class StreamJob:
    """Streaming queries with outputs and checkpoints under ``folder``. Output topics use Kafka if ``brokers`` is set."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger: str = "10 seconds",
        brokers: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.trigger = trigger
        self.brokers = brokers
        self._queries: dict[str, StreamingQuery] = {}
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._live_tables: set[str] = set()

    @classmethod
    def for_backlog(cls, spark: SparkSession) -> "StreamJob":
        """Create a scratch job that processes the backlog in one micro-batch, so no message is late, then stops."""
        return cls(spark, folders.create_scratch_dir(spark, "stream"), "available")

    @property
    def ends_by_itself(self) -> bool:
        """Whether the queries terminate after processing the available messages."""
        return self.trigger in ("once", "available")

    def start(
        self,
        definition: Callable[..., None],
        *topics: Topic,
        starting: str = "earliest",
    ) -> "StreamJob":
        """Start a job definition on the given topics. With ``starting="latest"``, a new job skips their backlog."""
        if starting not in ("earliest", "latest"):
            raise ValueError(f"a job starts at earliest or latest, not {starting}")
        if starting == "latest" and not folders.glob_names(
            self.spark, f"{self._checkpoint('*')}/commits/[0-9]*"
        ):
            skip_backlog_job = StreamJob(
                self.spark, self.folder, "available", self.brokers
            )
            definition(
                skip_backlog_job, *(topic.stream(skip_backlog=True) for topic in topics)
            )
            skip_backlog_job.wait()
        definition(self, *(topic.stream() for topic in topics))
        return self

    def wait_for_any(self) -> "StreamJob":
        """Block until any query terminates. If it failed, stop the others and raise its exception."""
        return self._wait_while(all)

    def wait(self) -> "StreamJob":
        """Block until all queries terminate. If one fails, stop the others and raise its exception."""
        return self._wait_while(any)

    def catch_up(self) -> "StreamJob":
        """Block until every query has processed the available messages, leaving the queries running."""
        for query in self._queries.values():
            query.processAllAvailable()
        return self

    def stop(self) -> None:
        """Stop all queries."""
        for query in self._queries.values():
            query.stop()

    def status(self) -> dict[str, dict]:
        """Return each query's active flag, status message, watermark, state size and recent count of dropped late rows."""
        return {name: _get_query_status(query) for name, query in self._queries.items()}

    def read(self, name: str) -> DataFrame:
        """Return the current contents of a sink."""
        return self._readers[name]()

    def sql(self, name: str, template: str) -> DataFrame:
        """Run SQL on the current contents of a sink. ``{table}`` in the template is replaced with the sink name."""
        snapshots = {} if name in self._live_tables else {name: self.read(name)}
        return run_sql(self.spark, template.replace("{table}", name), snapshots)

    def path(self, name: str) -> str:
        """Return the output directory of a sink."""
        return f"{self.folder}/{name}"

    def topic(self, name: str) -> Topic:
        """Open the named output topic."""
        return open_topic(
            self.spark, name if self.brokers else self.path(name), self.brokers
        )

    def expose(self, name: str, reader: Callable[[], DataFrame]) -> None:
        """Register the function that `read` calls to load a sink."""
        self._readers[name] = reader

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        mode="append",
    ) -> None:
        """Call ``batch_fn`` with each micro-batch and its ID. It must be idempotent, as the last batch may be replayed."""
        self._start(name, df.writeStream.outputMode(mode).foreachBatch(batch_fn))

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a Parquet table."""
        writer = df.writeStream.format("parquet").option("path", self.path(name))
        self._start(name, writer.partitionBy(*partition_by) if partition_by else writer)
        self.expose(name, lambda: read_output(self.spark, self.path(name), df.schema))

    def append_live(self, name: str, df: DataFrame) -> None:
        """Append rows to Parquet files backing the temp view ``name``, which reflects all batches written so far."""

        def write_batch_if_absent(batch_df: DataFrame, batch_id: int) -> None:
            batch_dir = f"{self.path(name)}/batch_id={batch_id}"
            if not folders.exists(self.spark, f"{batch_dir}/_SUCCESS"):
                batch_df.write.parquet(batch_dir, "overwrite")

        # A view defined in SQL re-lists its files on every query. Write an empty file so its schema can be inferred.
        write_batch_if_absent(create_dataframe(self.spark, [], df.schema), -1)
        columns = ", ".join(df.columns)
        self.spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT {columns} FROM parquet.`{self.path(name)}`"
        )
        self.each_batch(name, df, write_batch_if_absent)
        self._expose_live(name)

    def append_checked(
        self,
        name: str,
        decoded_df: DataFrame,
        columns: Sequence[str],
        route: Column | None = None,
    ) -> None:
        """Append ``columns`` of the valid messages and quarantine the invalid messages unchanged.

        Both go to one table partitioned by ``route``, so each message is decoded once and each batch commits atomically.
        """
        is_invalid = isnotnull("fault")
        raw_columns = {
            column: when(is_invalid, col(column))
            for column in ("msg_key", "msg_value")
            if column not in columns
        }
        routed_df = decoded_df.withColumns(
            {
                **raw_columns,
                "route": when(is_invalid, QUARANTINE_SINK).otherwise(
                    "accepted" if route is None else route
                ),
            }
        )
        self.append(
            name,
            routed_df.selectExpr(
                *dict.fromkeys([*QUARANTINE_COLUMNS, *columns, "route"])
            ),
            ["route"],
        )
        read_all = self._readers[name]
        is_quarantined = col("route") == QUARANTINE_SINK
        self.expose(
            name, lambda: read_all().where(~is_quarantined).selectExpr(*columns)
        )
        self.expose(
            QUARANTINE_SINK,
            lambda: read_all().where(is_quarantined).selectExpr(*QUARANTINE_COLUMNS),
        )

    def quarantine(self, decoded_df: DataFrame) -> None:
        """Append invalid messages unchanged to the quarantine sink."""
        self.append(
            QUARANTINE_SINK,
            decoded_df.where("fault IS NOT NULL").selectExpr(*QUARANTINE_COLUMNS),
        )

    def upsert(
        self, name: str, agg_df: DataFrame, keys: Sequence[str], partition: Column
    ) -> None:
        """Upsert the results of a streaming aggregation into a keyed table."""
        table = KeyedTable(self.spark, self.path(name), keys, partition)
        self.each_batch(
            name,
            agg_df,
            lambda updates_df, _: table.upsert(updates_df, check_keys=False),
            "update",
        )
        self.expose(
            name,
            lambda: (
                table.read()
                if table.exists()
                else create_dataframe(self.spark, [], agg_df.schema)
            ),
        )

    def append_to_database(self, table: str, df: DataFrame, database: Database) -> None:
        """Append rows to a database table. The job's first batch creates or replaces the table."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == 0:
                database.create_for_stream(table, batch_df.limit(0))
            database.append_batch(table, batch_df, batch_id)

        self.each_batch(table, df, append_batch)
        self.expose(table, lambda: database.read(table).drop("batch_id"))

    def upsert_to_database(
        self, table: str, agg_df: DataFrame, keys: Sequence[str], database: Database
    ) -> None:
        """Upsert a streaming aggregation into a database table. The first batch creates or replaces the table."""

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if batch_id == 0:
                database.create_keyed(
                    table, create_dataframe(self.spark, [], agg_df.schema)
                )
            database.upsert(table, updates_df, keys)

        self.each_batch(table, agg_df, upsert_batch, "update")
        self.expose(table, lambda: database.read(table).select(*agg_df.columns))

    def publish(
        self,
        name: str,
        messages: DataFrame,
        mode: str = "append",
        keys: Sequence[str] = (),
    ) -> None:
        """Publish msg_key and msg_value to an output topic. A folder topic also stores the other columns.

        `read` returns all messages in ``append`` mode, the latest message per ``keys`` in ``update`` mode,
        and the latest batch in ``complete`` mode. For a Kafka topic it always returns all messages.
        """
        topic = self.topic(name)

        def read_snapshot() -> DataFrame:
            if mode == "complete":
                latest_batch_id = get_latest_batch_id(self.spark, self.path(name))
                return read_output(
                    self.spark,
                    f"{self.path(name)}/batch_id={latest_batch_id}",
                    messages.schema,
                )
            schema = f"{messages.schema.toNullable().toDDL()}, batch_id bigint"
            published_df = read_output(self.spark, self.path(name), schema)
            return (
                take_top_n_per_key(published_df, keys, [desc("batch_id")])
                if mode == "update"
                else published_df
            ).drop("batch_id")

        self.each_batch(name, messages, topic.publish, mode)
        self.expose(name, topic.read if self.brokers else read_snapshot)

    def forward(
        self, name: str, decoded_df: DataFrame, key: str, partitions: int
    ) -> None:
        """Republish valid messages in order, rekeyed by the ``key`` column, and quarantine the rest.

        A folder topic uses ``partitions`` and records each message's source partition and offset.
        A Kafka topic keeps its own partition count.
        """
        topic = (
            self.topic(name)
            if self.brokers
            else FolderTopic(self.spark, self.path(name), partitions=partitions)
        )
        rekey_exprs = [
            "partition_id source_partition",
            "msg_offset source_offset",
            f"string({key}) msg_key",
            "msg_value",
        ]

        def forward_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                invalid_df = batch_df.where("fault IS NOT NULL").select(
                    *QUARANTINE_COLUMNS
                )
                invalid_df.write.parquet(
                    f"{self.path(QUARANTINE_SINK)}/batch_id={batch_id}", "overwrite"
                )
                topic.forward(
                    batch_df.where("fault IS NULL").selectExpr(*rekey_exprs), batch_id
                )
            finally:
                batch_df.unpersist()

        def read_sink(sink_name: str, *columns: str) -> DataFrame:
            return read_output(
                self.spark, self.path(sink_name), decoded_df.selectExpr(*columns).schema
            ).drop("batch_id")

        self.each_batch(name, decoded_df, forward_batch)
        self.expose(
            name,
            (
                topic.read
                if self.brokers
                else lambda: read_sink(name, *rekey_exprs, *POSITION_COLUMNS)
            ),
        )
        self.expose(
            QUARANTINE_SINK, lambda: read_sink(QUARANTINE_SINK, *QUARANTINE_COLUMNS)
        )

    def show(self, name: str, df: DataFrame, mode: str = "append") -> None:
        """Print each batch to the console untruncated, on a five-second trigger unless the job is self-terminating."""
        trigger = self.trigger if self.ends_by_itself else "5 seconds"
        self._start(
            name,
            df.writeStream.outputMode(mode).format("console").option("truncate", False),
            trigger,
        )

    def hold_in_memory(self, name: str, agg_df: DataFrame) -> None:
        """Write the complete result of a small aggregation to a memory sink, queryable as the view ``name``."""
        self._start(
            name,
            agg_df.writeStream.outputMode("complete").format("memory").queryName(name),
        )
        self._expose_live(name)

    def carried(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """Load the state that the previous batch saved with `carry`."""
        if batch_id == 0:
            return create_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            self._carry_slot(name, batch_id - 1)
        )

    def carry(self, name: str, batch_id: int, state_df: DataFrame) -> DataFrame:
        """Save state for the next batch. Batches alternate between two directories, so a replay reads the same input."""
        return write_report(state_df, self._carry_slot(name, batch_id))

    def _expose_live(self, name: str) -> None:
        self._live_tables.add(name)
        self.expose(name, lambda: self.spark.table(name))

    def _carry_slot(self, name: str, batch_id: int) -> str:
        return f"{self.folder}/carried/{name}/{batch_id % 2}"

    def _checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def _start(
        self, name: str, writer: DataStreamWriter, trigger: str | None = None
    ) -> None:
        trigger = trigger or self.trigger
        writer = writer.trigger(**TRIGGERS.get(trigger, {"processingTime": trigger}))
        self._queries[name] = writer.option(
            "checkpointLocation", self._checkpoint(name)
        ).start()

    def _wait_while(self, predicate: Callable) -> "StreamJob":
        while True:
            active_flags = [query.isActive for query in self._queries.values()]
            for query in self._queries.values():
                if error := query.exception():
                    self.stop()
                    raise error
            if not active_flags or not predicate(active_flags):
                return self
            time.sleep(0.02)


def run_to_completion(
    spark: SparkSession, definition: Callable[..., None], *topics: Topic
) -> StreamJob:
    """Run a job definition on all available messages in the topics and return the terminated job.

    The job is never resumed, so the final no-data micro-batch, which would only evict state, is disabled.
    """
    with settings_applied(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        job = StreamJob.for_backlog(spark).start(definition, *topics)
    return job.wait()
