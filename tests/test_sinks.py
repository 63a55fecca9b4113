"""Tests for the file, keyed table, warehouse and database sinks, including partial write failures."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, lit, spark_partition_id

from fareloom import folders
from fareloom.operators import sizes
from fareloom.session import settings_applied
from fareloom.sinks import keyed_table
from fareloom.sinks.database import Database
from fareloom.sinks.files import write_report
from fareloom.sinks.keyed_table import DuplicateKeyError, KeyedTable
from fareloom.sinks.warehouse import ByDate, Warehouse
from fareloom.sources.tables import create_dataframe, read_parquet
from tests.comparing import collect_sorted_rows

EXISTING_ROWS = [(None, "none"), (1, "one"), (2, "two"), (11, "eleven")]


def pairs(spark, *rows):
    return create_dataframe(spark, rows, "id int, name string")


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path), ["id"], expr("id DIV 10"))
    table.upsert(pairs(spark, *EXISTING_ROWS))
    return table


def test_scratch_dir_is_under_session_checkpoint_dir(spark):
    assert folders.create_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    dst_gap_timestamp = datetime(2021, 3, 14, 2, 30, 0, 5)
    pq.write_table(pa.table({"time": [dst_gap_timestamp]}), tmp_path / "times.parquet")
    with settings_applied(spark, {"spark.sql.session.timeZone": "America/Denver"}):
        assert collect_sorted_rows(read_parquet(spark, f"{tmp_path}/*.parquet")) == [
            (dst_gap_timestamp,)
        ]


def test_write_report_respects_save_mode_and_file_count(spark, tmp_path):
    path = str(tmp_path / "report")
    assert len(write_report(spark.range(300), path, files=3).inputFiles()) == 3
    assert write_report(spark.range(1), path, mode="ignore").count() == 300
    assert write_report(spark.range(1), path, mode="append").count() == 301
    with pytest.raises(AnalysisException):
        write_report(spark.range(1), path, mode="errorifexists")
    assert write_report(spark.range(1), path).count() == 1


def test_upsert_updates_inserts_and_rewrites_only_files_with_matching_keys(
    spark, table
):
    table.append(pairs(spark, (3, "three")))
    untouched_files = {
        row[0]
        for row in table.read()
        .where("id IN (3, 11)")
        .select(input_file_name())
        .collect()
    }
    for _ in range(2):
        table.upsert(pairs(spark, (None, "new"), (1, None), (25, "added")))
        assert collect_sorted_rows(table.read()) == [
            (None, "new"),
            (1, None),
            (2, "two"),
            (3, "three"),
            (11, "eleven"),
            (25, "added"),
        ]
    assert len(untouched_files) == 2 and untouched_files < set(
        table.read().inputFiles()
    )


def test_large_upsert_scans_existing_keys_once_and_skips_lookup_for_new_partitions(
    spark, table, files_read, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 10_000)
    [unmatched_file] = table.read(["1"]).inputFiles()
    # Long, incompressible names make the batch too large to broadcast.
    name_expr = "array_join(transform(sequence(1, 100), n -> md5(concat(id, '-', n))), '') AS name"
    large_df = spark.range(50, 60).selectExpr("int(id) AS id", name_expr)
    table.upsert(large_df.union(pairs(spark, (None, "new"), (1, None), (12, "late"))))
    [new_file] = table.read(["5"]).inputFiles()
    # The duplicate key check runs two actions: one on the hashes and one on the candidate duplicates.
    assert (files_read.count(unmatched_file), files_read.count(new_file)) == (1, 2)
    expected = [
        (None, "new"),
        (1, None),
        (2, "two"),
        (11, "eleven"),
        (12, "late"),
        *collect_sorted_rows(large_df),
    ]
    assert collect_sorted_rows(table.read()) == expected
    with pytest.raises(DuplicateKeyError):
        table.upsert(pairs(spark, (1, "a"), (70, "b"), (70, "c")))
    table.upsert(pairs(spark))
    assert collect_sorted_rows(table.read()) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, sizes.MAX_BROADCAST_BYTES])
def test_hash_collisions_and_special_partition_values_do_not_drop_or_duplicate_rows(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(F, "xxhash64", lambda *cols: F.hash(*cols) % 1)
    table = KeyedTable(spark, str(tmp_path), ["id", "name"], col("name"))
    names = [None, "", "a+b c/d", "50%2B", "{x,y}*"]
    table.upsert(pairs(spark, *((key, name) for key in (None, 1) for name in names)))
    table.upsert(
        pairs(spark, *((key, name) for key in (None, 2) for name in names)).withColumn(
            "new", lit(True)
        )
    )
    assert collect_sorted_rows(table.read().groupBy("id", "new").count()) == [
        (None, True, 5),
        (1, None, 5),
        (2, True, 5),
    ]


def test_small_files_in_partition_are_compacted_at_threshold(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "SMALL_FILES", 3)
    for key in (12, 13, 14):
        table.upsert(pairs(spark, (key, "more")))
    assert len(table.read(["1"]).inputFiles()) == 2 and collect_sorted_rows(
        table.read(["1"]), "id"
    ) == [(11,), (12,), (13,), (14,)]


def test_partition_values_can_be_arbitrary_strings(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"], col("name"))
    partition_values = ["", "a b/c", "{x,y}*", "50%"]
    table.upsert(pairs(spark, *((1, value) for value in partition_values)))
    table.upsert(pairs(spark, (2, "a b/c")))
    expected = [(1, ""), (1, "50%"), (1, "{x,y}*"), (2, "a b/c")]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(Warehouse.scratch(spark).attach("names", table))
        == expected
    )


def test_reads_only_selected_partitions(table):
    assert table.partitions() == ["0", "1", keyed_table.NULL_PARTITION]
    assert collect_sorted_rows(table.read(["1", "7"])) == [(11, "eleven")]


def test_upsert_evolves_schema_even_for_empty_batch(spark, table):
    table.upsert(create_dataframe(spark, [(7, 1)], "size int, id int"))
    table.upsert(create_dataframe(spark, [], "id int, note string"))
    assert table.read().columns == ["id", "name", "size", "note"]
    assert collect_sorted_rows(table.read().where("id < 3")) == [
        (1, None, 7, None),
        (2, "two", None, None),
    ]


def test_upsert_rejects_duplicate_keys(spark, table):
    with pytest.raises(DuplicateKeyError):
        table.upsert(pairs(spark, (None, "a"), (None, "b")))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_rejected_initial_load_leaves_no_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], col("id"))
    with pytest.raises(DuplicateKeyError):
        table.upsert(pairs(spark, (1, "a"), (1, "b")))
    assert not table.exists()
    table.upsert(pairs(spark, (2, "c")))
    assert collect_sorted_rows(table.read()) == [(2, "c")]


def test_failed_task_leaves_table_unchanged(spark, table):
    failing_df = spark.range(3).selectExpr(
        "int(id) AS id", "string(raise_error('made-up failure')) AS name"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_failed_commit_keeps_previous_version_readable_directly_and_via_sql(
    spark, table, monkeypatch
):
    warehouse = Warehouse.scratch(spark)
    warehouse.attach("names", table)

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "write_note", fail_commit)
        table.upsert(pairs(spark, (1, "new"), (12, "added")))
    files = sorted(Path(table.path).rglob("*"))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(warehouse.table("names"))
        == collect_sorted_rows(warehouse.attach("names", table))
        == EXISTING_ROWS
    )
    assert (
        sorted(Path(table.path).rglob("*")) == files and len(table.unused_files()) == 3
    )


def test_reads_concurrent_with_upsert_see_consistent_snapshot(
    spark, table, monkeypatch
):
    original_write_note = folders.write_note
    snapshots = []
    pre_upsert_df = table.read()

    def read_then_commit(*args):
        snapshots.append(collect_sorted_rows(table.read()))
        original_write_note(*args)

    monkeypatch.setattr(folders, "write_note", read_then_commit)
    table.upsert(pairs(spark, (1, "new")))
    assert snapshots == [EXISTING_ROWS] == [collect_sorted_rows(pre_upsert_df)]
    assert collect_sorted_rows(table.read().where("id = 1")) == [(1, "new")]


def test_accumulate_is_idempotent_for_replayed_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], lit("all"))
    for batch_id, rows in enumerate(
        [[(1, 5), (2, None), (None, 1)], [(1, None), (2, 3), (None, 1), (4, 4)]]
    ):
        for _ in range(2):
            table.accumulate(
                create_dataframe(spark, rows, "id int, total int"), batch_id
            )
    assert collect_sorted_rows(table.read(), "id", "total") == [
        (None, 2),
        (1, 5),
        (2, 3),
        (4, 4),
    ]


def test_clustered_table_is_sorted_within_partitions_and_fully_overwritten(spark):
    warehouse = Warehouse.scratch(spark)
    layout = ByDate("time", cluster_by=("vendor",))
    df = spark.range(72).selectExpr(
        "timestamp_seconds(nullif(id, 0) * 3600) AS time", "id * 7 % 3 AS vendor"
    )
    stored_df = warehouse.replace("trips", df, layout)
    assert (
        stored_df.where(layout.between(date(1970, 1, 2), date(1970, 1, 3))).count()
        == 48
    )
    files = list(Path(warehouse.path("trips")).glob("*/*.parquet"))
    vendors_per_file = [
        pq.read_table(file, partitioning=None)["vendor"].to_pylist() for file in files
    ]
    assert len({file.parent for file in files}) == 4 and vendors_per_file == list(
        map(sorted, vendors_per_file)
    )

    assert (
        warehouse.replace(
            "trips", df.where("time = '1970-01-02 05:00:00'"), layout
        ).count()
        == 1
    )
    assert len(list(Path(warehouse.path("trips")).glob("*/*.parquet"))) == 1


def test_cluster_key_ranges_in_partition_overlap_only_at_file_boundaries(spark):
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "timestamp_seconds(id) AS time",
        "IF(id % 3 = 0, 1, id % 7) AS vendor",
        "md5(string(id)) AS load",
    )
    with settings_applied(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        stored_df = Warehouse.scratch(spark).replace(
            "trips", df, ByDate("time", cluster_by=("vendor",))
        )
    file_stats_df = stored_df.groupBy("_metadata.file_path").agg(
        F.min("vendor"), F.max("vendor")
    )
    ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert len(ranges) >= 3 and all(
        previous[1] <= current[0] for previous, current in zip(ranges, ranges[1:])
    )


@pytest.mark.parametrize("layout", [None, ByDate("time")])
def test_failed_replace_leaves_table_unchanged(spark, layout):
    warehouse = Warehouse.scratch(spark)
    df = spark.range(3).selectExpr("id", "timestamp_seconds(id) AS time")
    warehouse.replace("trips", df, layout)
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(
            "trips",
            df.withColumn("id", expr("bigint(raise_error('made-up failure'))")),
            layout,
        )
    assert collect_sorted_rows(warehouse.table("trips"), "id") == [(0,), (1,), (2,)]


def test_database_read_partitions_are_balanced_despite_skewed_values(spark):
    database = Database.of_session(spark)
    database.replace(
        "copies", spark.range(0, 8192, numPartitions=2).select(lit(7).alias("zone"))
    )
    assert (
        collect_sorted_rows(
            database.read("copies").groupBy(spark_partition_id()).count(), "count"
        )
        == [(1024,)] * 8
    )


def test_database_load_recovers_from_duplicate_task_write(spark, monkeypatch):
    database = Database.of_session(spark)
    original_write = Database._write
    duplicated_tables = []

    def duplicate_first_append(self, table, df, mode):
        original_write(self, table, df, mode)
        if mode == "append" and not duplicated_tables:
            duplicated_tables.append(table)
            original_write(self, table, df.limit(1), mode)

    monkeypatch.setattr(Database, "_write", duplicate_first_append)
    database.replace("names", pairs(spark, *EXISTING_ROWS))
    assert (
        duplicated_tables
        and collect_sorted_rows(database.read("names")) == EXISTING_ROWS
    )


def test_database_appends_and_upserts_are_idempotent_on_replay(spark):
    database = Database.of_session(spark)
    database.create_for_stream("appended", pairs(spark))
    database.create_keyed("upserted", pairs(spark))
    for batch_id, rows in [
        (0, EXISTING_ROWS[:2]),
        (1, [(None, "new")]),
        (1, [(None, "new")]),
    ]:
        database.append_batch("appended", pairs(spark, *rows), batch_id)
        database.upsert("upserted", pairs(spark, *rows), ["id"])
    assert collect_sorted_rows(database.read("appended"), "id", "name") == [
        (None, "new"),
        (None, "none"),
        (1, "one"),
    ]
    assert collect_sorted_rows(database.read("upserted"), "id", "name") == [
        (None, "new"),
        (1, "one"),
    ]
