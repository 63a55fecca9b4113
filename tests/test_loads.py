"""Tests for loading CSV files and typed monthly batches: retained rows, idempotency and recovery after failure."""

import hashlib
from pathlib import Path

import pytest

from fareloom import cli
from fareloom.plans import backfill, lake, raw_loads
from fareloom.plans.table_layouts import (
    create_external_table,
    partition_pruning_savings,
    preview_table,
)
from fareloom.services import GREEN, YELLOW
from fareloom.sinks.warehouse import Warehouse
from fareloom.sources.landing import Landing
from tests.comparing import collect_sorted_rows, run_duckdb_query
from tests.samples import NOON, at, make_csv_line, write_landing_file, create_trips_df

MERGE_FUNCTIONS = [raw_loads.merge_through_staging, raw_loads.merge_into_warehouse]


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    """January has a duplicate and a malformed line; February a duplicate, a correction and a new trip; March is empty."""
    folder = tmp_path / "landing"
    write_landing_file(
        folder,
        YELLOW,
        "2021-01",
        make_csv_line(),
        "",
        make_csv_line(),
        make_csv_line(trip_distance="far"),
        suffix=".csv.gz",
    )
    write_landing_file(
        folder,
        YELLOW,
        "2021-02",
        make_csv_line(),
        make_csv_line(fare_amount="9.50"),
        make_csv_line(pickup=at(86400)),
    )
    write_landing_file(folder, YELLOW, "2021-03")
    return Landing(spark, str(folder))


def test_landing_discovers_files_by_service(landing):
    assert landing.months(YELLOW) == ["2021-01", "2021-02", "2021-03"]
    assert landing.months(GREEN) == []
    assert landing.delivery_lines(GREEN).count() == 0


def test_cli_loads_year_and_month_folders(spark, tmp_path, capsys):
    (tmp_path / "raw/yellow/2021").mkdir(parents=True)
    for month in ("01", "02"):
        write_landing_file(
            tmp_path / "raw/yellow/2021" / month,
            YELLOW,
            f"2021_{month}",
            make_csv_line(vendorid=77),
            suffix=".csv.gz",
        )
    source_args = ["--landing", str(tmp_path / "raw"), "--service", "yellow"]
    cli.main(["build-lake", *source_args, "--output", str(tmp_path)])
    assert collect_sorted_rows(
        lake.read_lake(spark, YELLOW, str(tmp_path)), "file_month"
    ) == [("2021-01",), ("2021-02",)]
    cli.main(
        ["preview", *source_args, "--files", "*_02.csv.gz", "--columns", "vendorid"]
    )
    assert capsys.readouterr().out.count("|77 ") == 1


def test_reloading_corrected_file_clears_quarantined_rows(spark, landing):
    warehouse = Warehouse.scratch(spark)
    quarantine_counts = []
    for _ in range(2):
        raw_loads.merge_through_staging(landing, warehouse, YELLOW, ["2021-01"])
        quarantine_counts.append(
            spark.read.parquet(f"{warehouse.path('quarantine')}/yellow").count()
        )
        write_landing_file(
            Path(landing.root), YELLOW, "2021-01", make_csv_line(), suffix=".csv.gz"
        )
    assert quarantine_counts == [1, 0]


@pytest.mark.parametrize("merge", MERGE_FUNCTIONS)
def test_merge_reads_only_affected_date_partitions(spark, tmp_path, merge):
    late_line = make_csv_line()
    null_pickup_line = make_csv_line(pickup=None)
    write_landing_file(
        tmp_path,
        YELLOW,
        "2021-01",
        late_line,
        null_pickup_line,
        make_csv_line(pickup=at(-86400)),
    )
    write_landing_file(
        tmp_path,
        YELLOW,
        "2021-02",
        late_line,
        null_pickup_line,
        make_csv_line(pickup=at(30 * 86400)),
    )
    landing = Landing(spark, str(tmp_path))
    warehouse = Warehouse.scratch(spark)
    merge(landing, warehouse, YELLOW, ["2021-01"])
    # Temporarily corrupt the partition that February does not touch, so that reading it would fail the load.
    [unaffected_file] = Path(warehouse.location).glob("*/*=2021-01-14/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    target_df = merge(landing, warehouse, YELLOW, ["2021-02"])
    unaffected_file.write_bytes(original_bytes)
    assert target_df.count() == 4


def test_lake_keeps_malformed_lines_and_partitions_by_year_and_month(
    spark, landing, tmp_path
):
    for _ in range(2):
        lake.build_lake(landing, YELLOW, str(tmp_path), files_per_month=1)
    january_df = lake.read_lake(spark, YELLOW, str(tmp_path)).where(
        "file_month = '2021-01'"
    )
    assert collect_sorted_rows(january_df, "trip_distance", "fare_amount") == [
        (None, 8.0),
        (1.5, 8.0),
        (1.5, 8.0),
    ]
    assert len(list(tmp_path.glob("yellow/year=2021/month=0[12]/*.parquet"))) == 2


def test_lake_writes_requested_file_count_regardless_of_partition_size(spark, tmp_path):
    for month, line_count in {"2021-01": 90, "2021-02": 900}.items():
        write_landing_file(
            tmp_path / "landing",
            GREEN,
            month,
            *(
                make_csv_line(GREEN, vendorid=vendor_id)
                for vendor_id in range(line_count)
            ),
        )
    lake.build_lake(
        Landing(spark, str(tmp_path / "landing")),
        GREEN,
        str(tmp_path),
        files_per_month=3,
    )
    assert [
        len(list(tmp_path.glob(f"green/*/month={month}/*.parquet")))
        for month in ("01", "02")
    ] == [3, 3]
    assert lake.read_lake(spark, GREEN, str(tmp_path)).count() == 990


def test_conversion_rewrites_partial_output_and_skips_completed_output(
    spark, landing, tmp_path
):
    output_dir = str(tmp_path / "converted")
    lake.convert_deliveries(landing, YELLOW, output_dir, ["2021-01"])
    completed_files = sorted(Path(output_dir).glob("yellow/*2021-01/*.parquet"))
    create_trips_df(spark, YELLOW, {}).drop("file_month").write.parquet(
        f"{output_dir}/yellow/file_month=2021-02"
    )

    statuses = lake.convert_deliveries(landing, YELLOW, output_dir)
    report_df = lake.build_conversion_report(spark, YELLOW, output_dir, statuses)
    assert collect_sorted_rows(report_df, "file_month", "status", "rows_stored") == [
        ("2021-01", "skipped", 2),
        ("2021-02", "converted", 3),
        ("2021-03", "empty", 0),
    ]
    assert sorted(Path(output_dir).glob("yellow/*2021-01/*.parquet")) == completed_files


@pytest.mark.parametrize(
    ("merge", "fares"), list(zip(MERGE_FUNCTIONS, ([8, 8, 8, 9.5], [8, 8, 8])))
)
def test_merge_inserts_only_new_ids_and_is_idempotent(spark, landing, merge, fares):
    warehouse = Warehouse.scratch(spark)
    for months in (["2021-01"], ["2021-02"], landing.months(YELLOW)):
        target_df = merge(landing, warehouse, YELLOW, months)
    assert collect_sorted_rows(target_df, "fare_amount") == list(zip(fares))
    quarantine_df = spark.read.parquet(warehouse.path("quarantine/yellow"))
    assert collect_sorted_rows(quarantine_df, "reason", "bad_column") == [
        ("bad_value", "trip_distance")
    ]


@pytest.mark.parametrize("merge", MERGE_FUNCTIONS)
def test_merge_detects_existing_rows_when_catalog_is_empty(spark, landing, merge):
    original_warehouse = Warehouse.scratch(spark)
    merge(landing, original_warehouse, YELLOW, ["2021-01"])
    reopened_warehouse = Warehouse(
        spark, original_warehouse.location, f"{original_warehouse.database}_again"
    )
    assert merge(landing, reopened_warehouse, YELLOW, ["2021-01"]).count() == 2


def test_row_ids_and_column_descriptions(spark, landing):
    warehouse = Warehouse.scratch(spark)
    staged_row, raw_row = (
        merge(landing, warehouse, YELLOW, ["2021-01"]).first()
        for merge in MERGE_FUNCTIONS
    )
    assert (
        staged_row.unique_row_id
        == hashlib.md5(f"1{NOON}{at(540)}7881.5".encode()).hexdigest()
    )
    assert (
        raw_row.unique_row_id
        == hashlib.md5(f"1{NOON}+00{at(540)}+0078".encode()).digest()
    )
    assert staged_row.filename == raw_row.filename == "yellow_tripdata_2021-01.csv"
    columns = spark.catalog.listColumns(warehouse.qualified("yellow_trips_raw"))
    assert all(column.description or column.isPartition for column in columns)


def test_external_table_reads_files_matching_globs(landing):
    external_df = create_external_table(
        "files", landing, YELLOW, ["yellow_*-02.csv", "yellow_*.gz", "none_*"]
    )
    assert external_df.count() == 5
    assert collect_sorted_rows(preview_table(external_df, ["vendorid"], rows=2)) == [
        (1,),
        (1,),
    ]


def test_backfill_recovers_from_failure_between_data_and_ledger_writes(
    spark, tmp_path, monkeypatch
):
    february = {"file_month": "2021-02"}
    trips_df = create_trips_df(
        spark,
        GREEN,
        {},
        {},
        february,
        {**february, "vendorid": None},
        {"file_month": "2021-03"},
    )
    output_dir = str(tmp_path)
    original_replace_partitions = backfill.replace_partitions
    backfill.backfill(trips_df, GREEN, output_dir, last="2021-01")

    def write_then_fail(*args):
        original_replace_partitions(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "replace_partitions", write_then_fail)
        backfill.backfill(trips_df, GREEN, output_dir)
    for _ in range(2):
        backfill.backfill(trips_df, GREEN, output_dir)

    assert spark.read.parquet(f"{output_dir}/green_trips").count() == 3
    assert collect_sorted_rows(
        backfill.build_backfill_report(spark, GREEN, output_dir)
    ) == [
        ("green", "2021-01", 2, 2, 0, 2),
        ("green", "2021-02", 2, 1, 1, 3),
        ("green", "2021-03", 1, 0, 1, 3),
    ]


def test_partition_pruning_skips_dates_outside_filter(spark, data_dir):
    scan_metrics = {
        row.layout: row for row in partition_pruning_savings(spark, data_dir).collect()
    }
    june_predicate = "strftime(tpep_pickup_datetime, '%Y-%m') = '2019-06'"
    [trip_counts] = run_duckdb_query(
        data_dir,
        f"SELECT count(*) total, count_if({june_predicate}) june FROM yellow_trips",
    ).to_pylist()
    assert (scan_metrics["plain"].rows_read, scan_metrics["partitioned"].rows_read) == (
        trip_counts["total"],
        trip_counts["june"],
    )
    assert 0 < scan_metrics["partitioned"].files_read <= 30
