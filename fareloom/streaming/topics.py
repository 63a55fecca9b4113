"""Message topics backed by Kafka or by a directory of Parquet files.

Both kinds are read with the columns partition_id, msg_offset, msg_time, msg_key and msg_value, and are written from
the columns msg_key and msg_value.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
)

from fareloom import folders
from fareloom.operators.running import POSITIONS_PER_BUCKET, with_row_position
from fareloom.sources.tables import get_table_path

POSITION_COLUMNS = ("partition_id", "msg_offset")
SOURCE_POSITION_COLUMNS = ("source_partition", "source_offset")
MESSAGE_COLUMNS = (*POSITION_COLUMNS, "msg_time", "msg_key", "msg_value")

# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def _build_limit_option(option: str, limit: int | None) -> dict[str, int]:
    return {option: limit} if limit else {}


def get_latest_batch_id(spark: SparkSession, path: str) -> int:
    """Return the highest ID among the ``batch_id=`` directories under a path, or -1 if there are none."""
    names = folders.glob_names(spark, f"{path}/batch_id=*")
    return max((int(name.removeprefix("batch_id=")) for name in names), default=-1)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. ``name`` selects one topic when several share the same files.

    A stream reads at most ``batch_limit`` files per micro-batch, oldest first. Published messages are distributed
    across ``partitions`` topic partitions.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    payload: str = "string"
    batch_limit: int | None = None
    partitions: int = 32

    @classmethod
    def stored(
        cls,
        spark: SparkSession,
        data_dir: str,
        table: str,
        name: str | None = None,
        payload: str = "string",
    ) -> "FolderTopic":
        """Open a topic stored in one of a data directory's message tables."""
        return cls(spark, get_table_path(data_dir, table), name, payload)

    @classmethod
    def scratch(cls, spark: SparkSession, payload: str = "string") -> "FolderTopic":
        """Create an empty temporary topic that lasts until the application ends."""
        return cls(spark, folders.create_scratch_dir(spark, "topic"), payload=payload)

    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return self._own_messages(self._load(self.spark.read))

    def stream(self, skip_backlog: bool = False) -> DataFrame:
        """Read the topic as a stream. With ``skip_backlog``, files are marked as consumed without being opened."""
        stream_df = self._load(
            self.spark.readStream.options(
                **_build_limit_option("maxFilesPerTrigger", self.batch_limit)
            )
        )
        return self._own_messages(
            stream_df.where("_metadata.file_size < 0") if skip_backlog else stream_df
        )

    def publish(
        self, messages: DataFrame, batch_id: int | None = None, ordered: bool = False
    ) -> None:
        """Append messages to the topic. The write is idempotent per ``batch_id``.

        Messages are partitioned by key hash, or by Spark partition ID if the key is null. Offsets increase, with gaps,
        in batch order and then row order, regardless of ``ordered``. No shuffle is required.
        """
        if batch_id is None:
            batch_id = get_latest_batch_id(self.spark, self.path) + 1
        batch_dir = f"{self.path}/batch_id={batch_id}"
        if folders.exists(self.spark, f"{batch_dir}/_SUCCESS"):
            # Consumers would treat rewritten files as new messages. Still evaluate the batch to advance its state.
            messages.write.save(format="noop", mode="append")
            return
        messages.selectExpr(
            f"bigint(pmod(nvl2(msg_key, hash(msg_key), spark_partition_id()), {self.partitions})) AS partition_id",
            f"{self._first_offset(batch_id)} + monotonically_increasing_id() AS msg_offset",
            "current_timestamp() AS msg_time",
            "*",
        ).write.parquet(batch_dir, "overwrite")

    def forward(self, messages: DataFrame, batch_id: int) -> None:
        """Append the next batch of another topic's messages, ordered by source_partition and source_offset.

        Messages are partitioned by key hash, and each partition's offsets are contiguous from 0. The write is
        idempotent per ``batch_id``. The topic must have no other writer, and its partition count must not change.
        """
        batch_dir = f"{self.path}/batch_id={batch_id}"
        offsets_dir = f"{self.path}/_end_offsets"
        if folders.exists(self.spark, f"{offsets_dir}/{batch_id}"):
            return
        start_offsets = [0] * self.partitions
        if batch_id:
            start_offsets = json.loads(
                folders.read_text_file(self.spark, f"{offsets_dir}/{batch_id - 1}")
            )
        if len(start_offsets) != self.partitions:
            raise ValueError(
                f"{self.path} has {len(start_offsets)} partitions; with {self.partitions} its keys would move"
            )
        if not folders.exists(self.spark, f"{batch_dir}/_SUCCESS"):
            self._numbered_from(start_offsets, messages).write.parquet(
                batch_dir, "overwrite"
            )
        partition_counts = dict(
            self.spark.read.parquet(batch_dir).groupBy("partition_id").count().collect()
        )
        end_offsets = [
            start + partition_counts.get(partition, 0)
            for partition, start in enumerate(start_offsets)
        ]
        folders.write_note(
            self.spark, f"{offsets_dir}/{batch_id}", json.dumps(end_offsets)
        )

    def _numbered_from(
        self, start_offsets: list[int], messages: DataFrame
    ) -> DataFrame:
        """Assign each message a partition and a contiguous offset, counting from ``start_offsets``.

        Buckets of source offsets are numbered separately, so a hot key's partition is spread across many tasks.
        """
        partitioned_df = messages.selectExpr(
            "*", f"bigint(pmod(hash(msg_key), {self.partitions})) AS partition_id"
        )
        offset_bucket = expr(
            f"struct(source_partition, source_offset DIV {POSITIONS_PER_BUCKET})"
        )
        return with_row_position(
            partitioned_df, ["partition_id"], SOURCE_POSITION_COLUMNS, offset_bucket
        ).select(
            "partition_id",
            (
                lit(start_offsets)[col("partition_id").cast("int")] + col("position")
            ).alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            *messages.columns,
        )

    def _first_offset(self, batch_id: int) -> int:
        """Return a start offset above any that the previous batch's tasks could use, persisting it before use."""
        offsets_dir = f"{self.path}/_first_offsets"
        if not folders.exists(self.spark, f"{offsets_dir}/{batch_id}"):
            recorded_batch_ids = [
                int(name)
                for name in folders.glob_names(self.spark, f"{offsets_dir}/*")
                if name.isdigit()
            ]
            first_offset = 0
            if recorded_batch_ids:
                part_files = folders.glob_names(
                    self.spark, f"{self.path}/batch_id={max(recorded_batch_ids)}/part-*"
                )
                num_tasks = 1 + max(
                    (int(file.split("-")[1]) for file in part_files), default=0
                )
                first_offset = (
                    self._first_offset(max(recorded_batch_ids))
                    + num_tasks * _ROWS_PER_TASK
                )
            folders.write_note(
                self.spark, f"{offsets_dir}/{batch_id}", str(first_offset)
            )
        return int(folders.read_text_file(self.spark, f"{offsets_dir}/{batch_id}"))

    def _load(self, reader) -> DataFrame:
        if not folders.glob_names(self.spark, self.path):
            raise FileNotFoundError(f"there is no topic at {self.path}")
        metadata_schema = (
            "topic string, partition_id bigint, msg_offset bigint, msg_time timestamp"
        )
        reader = reader.schema(
            f"{metadata_schema}, msg_key {self.payload}, msg_value {self.payload}"
        )
        # The streaming file source accepts a directory or a glob but not a single file, so turn the path into a glob.
        parent, separator, basename = self.path.rstrip("/").rpartition("/")
        return reader.option("recursiveFileLookup", True).parquet(
            f"{parent}{separator}{{{basename}}}"
        )

    def _own_messages(self, df: DataFrame) -> DataFrame:
        return (df.where(col("topic") == self.name) if self.name else df).selectExpr(
            *MESSAGE_COLUMNS
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector and publishes with at-least-once delivery.

    Session settings such as ``spark.fareloom.kafka.security.protocol`` are passed through to the Kafka client. A stream
    reads at most ``batch_limit`` messages per micro-batch.
    """

    spark: SparkSession
    brokers: str
    name: str
    payload: str = "string"
    batch_limit: int | None = None

    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return self._load(self.spark.read)

    def stream(self, skip_backlog: bool = False) -> DataFrame:
        """Read the topic as a stream. An existing job checkpoint overrides the starting offsets."""
        reader = self.spark.readStream.options(
            **_build_limit_option("maxOffsetsPerTrigger", self.batch_limit)
        )
        return self._load(
            reader.option("startingOffsets", "latest" if skip_backlog else "earliest")
        )

    def publish(
        self, messages: DataFrame, batch_id: int | None = None, ordered: bool = False
    ) -> None:
        """Append messages to the topic. The broker assigns offsets on arrival, so ``batch_id`` is ignored.

        If ``ordered`` is set, all messages with the same key are sent by a single task, in row order.
        """
        if ordered:
            indexed_df = messages.withColumn("_turn", monotonically_increasing_id())
            messages = indexed_df.repartition("msg_key").sortWithinPartitions("_turn")
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.format("kafka").options(
            **self.client_options(), topic=self.name
        ).save()

    def forward(self, messages: DataFrame, batch_id: int) -> None:
        """Append another topic's messages, ordered by source_partition and source_offset within each key."""
        self.publish(
            messages.repartition("msg_key").sortWithinPartitions(
                *SOURCE_POSITION_COLUMNS
            ),
            batch_id,
        )

    def client_options(self) -> dict[str, str]:
        """Return the connector options for connecting to the brokers."""
        session_options = {
            name.removeprefix("spark.fareloom."): value
            for name, value in self.spark.conf.getAll.items()
            if name.startswith("spark.fareloom.kafka.")
        }
        return {**session_options, "kafka.bootstrap.servers": self.brokers}

    def as_messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka connector records to this package's message schema."""
        return records.selectExpr(
            "bigint(partition) AS partition_id",
            "offset AS msg_offset",
            "timestamp AS msg_time",
            f"CAST(key AS {self.payload}) AS msg_key",
            f"CAST(value AS {self.payload}) AS msg_value",
        )

    def _load(self, reader) -> DataFrame:
        return self.as_messages(
            reader.format("kafka")
            .options(**self.client_options(), subscribe=self.name)
            .load()
        )


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession,
    name: str,
    brokers: str | None = None,
    payload: str = "string",
    batch_limit: int | None = None,
) -> Topic:
    """Open a Kafka topic if ``brokers`` is given, otherwise a file-backed topic.

    For a file-backed topic, ``name`` is a directory, or ``directory#topic`` if several topics share it.
    """
    if brokers:
        return KafkaTopic(spark, brokers, name, payload, batch_limit)
    path, _, topic = name.partition("#")
    return FolderTopic(spark, path, topic or None, payload, batch_limit)
