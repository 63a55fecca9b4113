"""Tests for which columns fact table loads and audits shuffle, based on their write and query plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from fareloom.operators import sizes
from fareloom.operators.expectations import count_failures, expect_unique
from fareloom.plans import build, incremental
from fareloom.plans.models import FACT_CONTRACT, TRIP_KEY
from fareloom.session import settings_applied
from fareloom.sinks import keyed_table
from fareloom.sinks.warehouse import Warehouse
from tests.comparing import collect_sorted_rows
from tests.test_models import TRIP_OVERRIDES, make_sources

WIDE_COLUMNS = {"trip_id", "pickup_zone", "payment_type_description"}


@pytest.fixture
def shuffles(spark, capsys, monkeypatch):
    """Yield a function that lists each shuffle's input columns for plans written or explained since its last call."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def get_shuffled_columns() -> list[set[str]]:
        exchange_inputs = re.findall(
            r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.MULTILINE
        )
        return [
            set(re.findall(r"(\w+)#", exchange_input))
            for exchange_input in exchange_inputs
        ]

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_shuffled_columns


def test_load_and_audit_do_not_shuffle_wide_columns(spark, data_dir, shuffles):
    incremental.incremental_missed_trips(spark, data_dir).explain("formatted")
    assert not set.union(*shuffles()) & WIDE_COLUMNS


def test_audit_detects_minimal_change_in_any_column(spark):
    facts_df = make_sources(spark, {"dolocationid": 7}).facts().localCheckpoint()
    perturbation_by_type = {
        "string": "{} || ' '",
        "timestamp": "{} + INTERVAL 1 MICROSECOND",
        "bigint": "{} + 1",
    }
    compared_columns = {
        name: dtype
        for name, dtype in FACT_CONTRACT.items()
        if name not in ("trip_id", *TRIP_KEY)
    }
    rebuilt_df = facts_df.drop("vendor_id").crossJoin(
        spark.range(2 * len(compared_columns) + 1).toDF("vendor_id")
    )
    perturbed_columns = {
        name: when(
            col("vendor_id") == 2 * i,
            expr(perturbation_by_type.get(dtype, "{} + 1e-9").format(name)).cast(dtype),
        ).when(col("vendor_id") != 2 * i + 1, col(name))
        for i, (name, dtype) in enumerate(compared_columns.items())
    }
    stale_df = incremental.find_missing_or_stale_trips(
        rebuilt_df, rebuilt_df.withColumns(perturbed_columns)
    )
    assert collect_sorted_rows(stale_df, "vendor_id", "problem") == [
        (i, "stale") for i in range(2 * len(compared_columns))
    ]


def test_initial_upsert_does_not_shuffle_wide_columns(spark, data_dir, shuffles):
    incremental.fact_trips_upsert(spark, data_dir, deliveries_per_merge=1000)
    assert not set.union(*shuffles()) & WIDE_COLUMNS


def test_large_upsert_avoids_shuffling_existing_rows_and_rejects_duplicate_keys(
    spark, tmp_path, shuffles, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 5000)
    monkeypatch.setattr(keyed_table, "SMALL_FILE_BYTES", 0)
    table = keyed_table.KeyedTable(spark, str(tmp_path), ["id"], col("id") % 2)

    def make_batch(start_id: int, name: str):
        return spark.range(start_id, start_id + 10_000).selectExpr(
            "nullif(id, 9999) AS id", f"'{name}' AS name"
        )

    table.upsert(make_batch(0, "old"), grouped=True)
    table.upsert(make_batch(9990, "new"), grouped=True)
    assert "name" not in set.union(*shuffles())
    with pytest.raises(keyed_table.DuplicateKeyError):
        table.upsert(make_batch(0, "a").union(make_batch(9999, "b")))
    assert collect_sorted_rows(table.read().groupBy("name").count()) == [
        ("new", 10_000),
        ("old", 9990),
    ]


def test_initial_build_does_not_shuffle_full_fact_rows(spark, shuffles):
    build.build_models(make_sources(spark, *TRIP_OVERRIDES), Warehouse.scratch(spark))
    assert not set.union(*shuffles()) & {"dropoff_zone", "payment_type_description"}


def test_large_table_uniqueness_check_shuffles_hashes_and_handles_collisions(
    spark, shuffles, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(F, "xxhash64", lambda *cols: F.hash(*cols) % 100)
    df = spark.range(107).selectExpr("md5(string(nullif(id % 100, 0))) AS key")
    assert collect_sorted_rows(
        count_failures(df, [expect_unique("key")]), "failures"
    ) == [(6,)]
    assert shuffles() == [{"_groupingexpression", "count"}]
