"""Producers and consumers for Avro topics backed by a schema registry.

A framed message consists of a zero magic byte, a 4-byte big-endian writer schema ID and exactly one record. The
registry is a lookup table with the columns schema_id, subject, schema_version and schema_json.
"""

import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, isnull, lit, struct, udf
from pyspark.sql.pandas.types import from_arrow_type

from fareloom.folders import create_scratch_dir
from fareloom.functions import avro
from fareloom.operators.sizes import broadcast_if_small
from fareloom.services import YELLOW
from fareloom.session import run_concurrently
from fareloom.sources.csv_lines import parse_valid_lines
from fareloom.sources.landing import create_scratch_landing
from fareloom.sources.tables import read_table
from fareloom.streaming.job import QUARANTINE_SINK, StreamJob, run_to_completion
from fareloom.streaming.publishing import publish_to_scratch
from fareloom.streaming.topics import POSITION_COLUMNS, FolderTopic, Topic


def build_record_schema(name: str, **field_types: str | list[str]) -> str:
    """Build the JSON for a flat Avro record schema. Unions whose first branch is null default to null."""
    fields = [
        {
            "name": field_name,
            "type": avro_type,
            **({"default": None} if avro_type[0] == "null" else {}),
        }
        for field_name, avro_type in field_types.items()
    ]
    return json.dumps({"type": "record", "name": name, "fields": fields})


# Registry IDs of the schemas this module publishes with.
FARE_KEY_ID = 1
FARE_VALUE_ID = 2
FIRST_RIDE_ID = 3
FARE_KEY_SCHEMA = build_record_schema("FareKey", vendor_id="int")
FARE_VALUE_SCHEMA = build_record_schema(
    "Fare",
    vendor_id="int",
    passenger_count="int",
    trip_distance="float",
    payment_type="int",
    total_amount="float",
)
RIDE_SCHEMA_V1 = build_record_schema(
    "Ride", vendor_id="string", passenger_count="int", trip_distance="double"
)
RIDE_SCHEMA = build_record_schema(
    "Ride",
    vendor_id="string",
    passenger_count="int",
    trip_distance="double",
    pu_location_id=["null", "long"],
)


def _get_field_names(schema_json: str) -> list[str]:
    return [field.name for field in avro.parse_record_fields(schema_json)]


def extract_writer_schema_id(message_col: str) -> Column:
    """Extract the writer schema ID from a message header, or null if the message is not framed."""
    is_framed = f"length({message_col}) >= 5 AND substr({message_col}, 1, 1) = X'00'"
    return F.expr(
        f"IF({is_framed}, bigint(conv(hex(substr({message_col}, 2, 4)), 16, 10)), NULL)"
    )


def encode_framed(schema_id: int, schema_json: str) -> Column:
    """Serialize the columns named in the schema as a framed message. Column types must match the schema."""
    fields = avro.parse_record_fields(schema_json)

    @arrow_udf("binary")
    def encode_records(records: pa.Array) -> pa.Array:
        return avro.encode(records, fields)

    return concat(
        lit(b"\0" + schema_id.to_bytes(4)),
        encode_records(struct(*_get_field_names(schema_json))),
    )


def decode_framed(
    messages: DataFrame,
    message_col: str,
    registry: DataFrame,
    reader_schema: str,
    output_col: str,
) -> DataFrame:
    """Decode messages into the struct ``output_col``, which holds a ``record`` in the reader schema or a ``fault``.

    The fault is ``corrupt`` for an invalid header or a payload that is not exactly one record, ``unknown_schema`` if
    the ID is not in the registry, and ``incompatible`` if the reader schema cannot read everything that the writer
    schema allows.
    """
    reader_fields = avro.parse_record_fields(reader_schema)
    record_type = pa.struct([(field.name, field.arrow_type) for field in reader_fields])
    result_type = pa.struct([("compatible", pa.bool_()), ("record", record_type)])

    @arrow_udf(from_arrow_type(result_type))
    def decode_records(
        payloads: pa.Array, schema_ids: pa.Array, writer_schemas: pa.Array
    ) -> pa.Array:
        ids = schema_ids.fill_null(-1).to_numpy()
        sort_indices = np.argsort(ids, kind="stable")
        chunks = []
        for row_indices in np.split(
            sort_indices, np.flatnonzero(np.diff(ids[sort_indices])) + 1
        ):
            writer_schema = writer_schemas[int(row_indices[0])].as_py()
            is_compatible = (
                writer_schema is not None
                and avro.first_problem(reader_schema, writer_schema) is None
            )
            records = pa.nulls(len(row_indices), record_type)
            if is_compatible:
                records = avro.decode(
                    payloads.take(row_indices),
                    avro.parse_record_fields(writer_schema),
                    reader_fields,
                )
            chunks.append(
                pa.StructArray.from_arrays(
                    [pa.repeat(is_compatible, len(row_indices)), records],
                    type=result_type,
                )
            )
        return pa.concat_arrays(chunks).take(np.argsort(sort_indices))

    fault_sql = """CASE
        WHEN _id IS NULL THEN 'corrupt'
        WHEN _writer IS NULL THEN 'unknown_schema'
        WHEN NOT _read.compatible THEN 'incompatible'
        WHEN _read.record IS NULL THEN 'corrupt'
    END"""
    return (
        messages.withColumn("_id", extract_writer_schema_id(message_col))
        .join(
            broadcast_if_small(
                registry.selectExpr("schema_id AS _id", "schema_json AS _writer")
            ),
            "_id",
            "left",
        )
        .withColumn(
            "_read",
            decode_records(F.expr(f"substr({message_col}, 6)"), "_id", "_writer"),
        )
        .selectExpr(
            *messages.columns,
            f"struct({fault_sql} AS fault, _read.record) AS {output_col}",
        )
    )


def publish_fares(trips_df: DataFrame, topic: Topic, rejected_path: str) -> None:
    """Publish yellow trips as fare records. Trips with a null or a 32-bit integer overflow go to ``rejected_path``."""
    cast_exprs = {
        field.name: f"try_cast({'vendorid' if field.name == 'vendor_id' else field.name} AS {field.branches[0]})"
        for field in avro.parse_record_fields(FARE_VALUE_SCHEMA)
    }
    is_valid = " AND ".join(f"{expr} IS NOT NULL" for expr in cast_exprs.values())
    fares_df = trips_df.where(is_valid).selectExpr(
        *[f"{expr} AS {name}" for name, expr in cast_exprs.items()]
    )
    key = encode_framed(FARE_KEY_ID, FARE_KEY_SCHEMA)
    value = encode_framed(FARE_VALUE_ID, FARE_VALUE_SCHEMA)
    run_concurrently(
        trips_df.sparkSession,
        lambda: topic.publish(
            fares_df.select(key.alias("msg_key"), value.alias("msg_value"))
        ),
        lambda: trips_df.where(f"NOT ({is_valid})").write.parquet(
            rejected_path, "append"
        ),
    )


def ride_messages(lines: DataFrame) -> DataFrame:
    """Encode valid yellow CSV lines as v1 ride records keyed by vendor, dropping rides with any null field."""
    rides_df = (
        parse_valid_lines(lines, YELLOW.layout, as_written=["vendorid"])
        .selectExpr(
            "vendorid AS vendor_id",
            "try_cast(passenger_count AS int) AS passenger_count",
            "trip_distance",
        )
        .dropna()
    )
    return rides_df.select(
        F.expr("binary(vendor_id) AS msg_key"),
        encode_framed(FIRST_RIDE_ID, RIDE_SCHEMA_V1).alias("msg_value"),
    )


def consume_fares(job: StreamJob, messages: DataFrame, registry: DataFrame) -> None:
    """Append messages whose key and value both decode to ``fares``, and quarantine the rest."""
    decoded_keys_df = decode_framed(
        messages, "msg_key", registry, FARE_KEY_SCHEMA, "key"
    )
    fares_df = decode_framed(
        decoded_keys_df, "msg_value", registry, FARE_VALUE_SCHEMA, "value"
    ).selectExpr(
        *messages.columns,
        "key.record.vendor_id AS key_vendor_id",
        "value.record.*",
        "coalesce(key.fault, value.fault) AS fault",
        "CASE WHEN key.fault IS NOT NULL THEN 'msg_key' WHEN value.fault IS NOT NULL THEN 'msg_value' END AS bad_field",
    )
    job.append_checked(
        "fares",
        fares_df,
        [*POSITION_COLUMNS, "key_vendor_id", *_get_field_names(FARE_VALUE_SCHEMA)],
    )


def consume_rides(job: StreamJob, messages: DataFrame, registry: DataFrame) -> None:
    """Append messages of any version that the current ride schema can read to ``rides``, and quarantine the rest."""
    rides_df = decode_framed(
        messages, "msg_value", registry, RIDE_SCHEMA, "value"
    ).selectExpr(
        *messages.columns,
        "value.record.*",
        "value.fault",
        "nvl2(value.fault, 'msg_value', NULL) AS bad_field",
    )
    job.append_checked(
        "rides", rides_df, [*POSITION_COLUMNS, *_get_field_names(RIDE_SCHEMA)]
    )


def build_compatibility_report(registry: DataFrame, messages: DataFrame) -> DataFrame:
    """Report compatibility for each reader/writer version pair of a subject, with the writer's message count."""
    readers_df = registry.selectExpr(
        "subject", "schema_version AS reader_version", "schema_json AS reader"
    )
    message_counts_df = messages.groupBy(
        extract_writer_schema_id("msg_value").alias("schema_id")
    ).count()
    writers_df = registry.join(message_counts_df, "schema_id", "left").selectExpr(
        "subject",
        "schema_version AS writer_version",
        "schema_json AS writer",
        "coalesce(count, 0) AS writer_messages",
    )
    return (
        readers_df.join(writers_df, "subject")
        .where("reader_version != writer_version")
        .withColumn(
            "first_problem",
            udf(avro.first_problem, "string", useArrow=True)("reader", "writer"),
        )
        .withColumn("compatible", isnull("first_problem"))
        .select(
            "subject",
            "reader_version",
            "writer_version",
            "compatible",
            "first_problem",
            "writer_messages",
        )
    )


def _consume(spark: SparkSession, data_dir: str, consumer_fn, name: str) -> StreamJob:
    topic = FolderTopic.stored(spark, data_dir, "avro_messages", name, "binary")
    return run_to_completion(
        spark,
        partial(consumer_fn, registry=read_table(spark, data_dir, "avro_schemas")),
        topic,
    )


def publish_fares_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yellow trips as Avro messages with explicit key and value schemas, and return the messages."""
    topic = FolderTopic.scratch(spark, "binary")
    publish_fares(
        read_table(spark, data_dir, YELLOW.table),
        topic,
        create_scratch_dir(spark, "refused_fares"),
    )
    return topic.read().select("msg_key", "msg_value")


def publish_rides_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow CSV files as Avro rides keyed by vendor ID, and return the messages."""
    lines = create_scratch_landing(spark, data_dir, YELLOW).delivery_lines(YELLOW)
    return (
        publish_to_scratch(ride_messages(lines)).read().select("msg_key", "msg_value")
    )


def avro_fares_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the keys and values of the Avro fare messages using their registered schemas."""
    return _consume(spark, data_dir, consume_fares, "fares_avro").read("fares")


def avro_rides_evolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a topic with mixed schema versions, returning each message's status and, if ``ok``, its fields."""
    job = _consume(spark, data_dir, consume_rides, "rides_avro")
    quarantined_df = job.read(QUARANTINE_SINK).selectExpr(
        *POSITION_COLUMNS, "fault AS status"
    )
    return quarantined_df.unionByName(
        job.read("rides").withColumn("status", lit("ok")), allowMissingColumns=True
    )


def avro_schema_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which versions of each registered schema are compatible with each other."""
    registry = read_table(spark, data_dir, "avro_schemas")
    return build_compatibility_report(
        registry, read_table(spark, data_dir, "avro_messages")
    )
