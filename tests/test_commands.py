"""End-to-end CLI tests, from argument parsing to output files."""

import json
import shlex

import pytest
from pyspark.errors import AnalysisException

from fareloom.cli import main
from fareloom.services import GREEN, YELLOW
from fareloom.session import build_object_store_settings
from fareloom.sinks.database import Database
from fareloom.sinks.keyed_table import KeyedTable
from tests.comparing import collect_sorted_rows
from tests.samples import make_csv_line, write_landing_file


@pytest.fixture
def fareloom(spark, data_dir, tmp_path, capsys):
    """Run a CLI command and return its stdout. ``DATA`` and ``TMP`` expand to ``data_dir`` and ``tmp_path``."""
    for service in (GREEN, YELLOW):
        write_landing_file(
            tmp_path / "landing",
            service,
            "2021-01",
            make_csv_line(service),
            make_csv_line(service, vendorid=2),
            "cut,short",
        )

    def run_command(command: str) -> str:
        main(
            [
                arg.replace("DATA", data_dir).replace("TMP", str(tmp_path))
                for arg in shlex.split(command)
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture
def keyed(spark, tmp_path):
    """Read a keyed table's current files as plain Parquet, as an external reader would."""
    return lambda name: spark.read.parquet(
        KeyedTable(spark, str(tmp_path / name), [], None).location()
    )


def test_error_names_missing_required_option(fareloom, capsys):
    with pytest.raises(SystemExit):
        fareloom("monthly-report --input_green a --input_yellow b")
    assert "required: --output" in capsys.readouterr().err


def test_object_store_settings_include_key_file():
    settings = build_object_store_settings("key.json")
    assert "key.json" in settings.values() and all(
        name.startswith("spark.hadoop.fs.") for name in settings
    )


def test_revenue_reports(spark, fareloom, stored):
    input_args = (
        "--input_green DATA/green_*.parquet --input-yellow DATA/yellow_trips.parquet"
    )
    for _ in range(2):
        assert "revenue_zone" in fareloom(
            f"monthly-report {input_args} --output TMP/monthly"
        )
    assert len(stored("monthly").inputFiles()) == 1
    fareloom(f"monthly-table {input_args} --output monthly")
    assert spark.table("monthly").count() == stored("monthly").count()
    fareloom(
        f"hourly-reports {input_args} --output TMP/hourly --files 2 --start 2021-01-01"
    )
    assert len(stored("hourly/yellow").inputFiles()) == 2
    assert collect_sorted_rows(stored("hourly/combined"), "year(min(pickup_hour))") == [
        (2021,)
    ]


def test_load_database_is_idempotent(spark, fareloom, stored):
    database = Database.of_session(spark)
    for _ in range(2):
        fareloom(
            f"load-database --landing TMP/landing --url {database.url} --quarantine TMP/bad --batch-size 1"
        )
    assert collect_sorted_rows(database.read("yellow_taxi_data"), "vendorid") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(stored("bad/yellow"), "line_text") == [("cut,short",)]


@pytest.mark.parametrize(
    ("command", "output", "rows"),
    [
        ("convert --service green --output TMP/out", "out/green", 2),
        ("build-lake --service green --output TMP/out", "out/green", 3),
        (
            "merge --service green --year 2021 --month 1 2 --warehouse TMP/out --database a",
            "out/green_trips_raw",
            2,
        ),
        (
            "merge --service green --year 2021 --month 1 --warehouse TMP/out --through-staging",
            "out/green_tripdata",
            2,
        ),
        ("publish-lines --form green_rows --topic TMP/out", "out", 2),
    ],
)
def test_landing_commands_write_expected_row_count(
    fareloom, stored, command, output, rows
):
    fareloom(f"{command} --landing TMP/landing")
    assert stored(output).count() == rows


def test_convert_lookup_defaults_to_strings_and_never_overwrites(
    fareloom, stored, tmp_path
):
    (tmp_path / "zones.csv").write_text('id,name\n01," Two\nlines, ""quoted"""\n2,\n')
    fareloom("convert-lookup --csv TMP/zones.csv --output TMP/zones")
    assert collect_sorted_rows(stored("zones")) == [
        ("01", ' Two\nlines, "quoted"'),
        ("2", None),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        fareloom("convert-lookup --csv TMP/zones.csv --output TMP/zones")
    fareloom("convert-lookup --csv TMP/zones.csv --output TMP/typed --infer-types")
    assert collect_sorted_rows(stored("typed"), "id") == [(1,), (2,)]


def test_propose_schemas_infers_types_from_first_lines(fareloom, tmp_path):
    (tmp_path / "unknown.csv").write_text("riders,miles\n1,2\n\n3,.5\nmany,far\n")
    stdout = fareloom("propose-schemas --csv TMP/unknown.csv --lines 3").replace(
        " ", ""
    )
    assert "|riders|bigint|2|" in stdout and "|miles|double|2|" in stdout


def test_price_report_from_json_files(spark, fareloom, tmp_path):
    products = [
        {"brand": "Acme", "price": 1, "id": 1},
        {"brand": "Acme", "price": 2.01},
    ]
    (tmp_path / "page.json").write_text(json.dumps({"products": products}, indent=2))
    assert "|Acme |1.51" in fareloom(
        "price-report --pages TMP/*.json --output TMP/products --columns id brand price"
    )
    assert collect_sorted_rows(spark.read.json(str(tmp_path / "products")), "id") == [
        ("1",),
        ("N/A",),
    ]


def test_warehouse_jobs(fareloom, stored, keyed):
    assert "fact_trips" in fareloom(
        "build --sources DATA --output TMP/models --target dev --database dev"
    )
    assert collect_sorted_rows(
        stored("models/monthly_zone_revenue"), "count(DISTINCT revenue_month)"
    ) == [(1,)]
    fareloom("upsert-facts --sources DATA --table TMP/facts --months 2020-05")
    assert keyed("facts").count() > 0
    fareloom(
        "backfill --trips DATA/green_trips.parquet --service green --output TMP --first 2020-05 --last 2020-06"
    )
    assert collect_sorted_rows(stored("green_ledger"), "file_month") == [
        ("2020-05",),
        ("2020-06",),
    ]


def test_streaming_job_consumes_published_trips(fareloom, stored, keyed):
    fareloom(
        "publish-trips --trips DATA/yellow_trips.parquet --form ride_events --topic TMP/rides"
    )
    assert "pickup_datetime" in fareloom("peek --topic TMP/rides")
    fareloom(
        "stream --job zone_totals --topics TMP/rides --output TMP/job --trigger once"
    )
    assert collect_sorted_rows(keyed("job/zone_totals"), "sum(num_trips)") == [
        (stored("rides").count(),)
    ]


def test_streaming_job_consumes_published_avro(spark, data_dir, fareloom, stored):
    fareloom(
        "publish-fares --trips DATA/yellow_trips.parquet --topic TMP/fares --refused TMP/refused"
    )
    registry_arg = "--registry DATA/avro_schemas.parquet"
    fareloom(
        f"stream --job consume_fares --topics TMP/fares --output TMP/job --trigger available {registry_arg}"
    )
    accepted_count = stored("job/fares").where("route = 'accepted'").count()
    rejected_count = stored("refused").count()
    assert (
        rejected_count
        and accepted_count + rejected_count
        == spark.read.parquet(f"{data_dir}/yellow_trips.parquet").count()
    )


def test_trained_model_scores_trips(fareloom):
    common_args = "--trips DATA/yellow_trips.parquet --model TMP/model"
    fareloom(f"train-tips {common_args}")
    assert "r2_score" in fareloom(
        f"score-tips {common_args} --ask evaluate --output TMP/errors"
    )


@pytest.mark.parametrize(
    "embedder", ["", "--embedder fareloom.retrieval.hosted_models:hashed_words"]
)
def test_answers_cite_indexed_documents(fareloom, stored, embedder):
    fareloom(
        f"index-documents --documents DATA/documents.parquet --store TMP/store {embedder}"
    )
    model_args = f"--model fareloom.retrieval.hosted_models:closest_sentence {embedder}"
    fareloom(
        f"answer --questions DATA/benchmark.parquet --store TMP/store --output TMP/answers {model_args}"
    )
    assert stored("answers").where("sources != ''").count() > 0


def test_stream_reads_single_topic_from_multi_topic_table(
    spark, data_dir, fareloom, stored
):
    fareloom(
        "stream --job validate_fares --topics DATA/feed_messages.parquet#fares --output TMP --trigger available"
    )
    messages_df = spark.read.parquet(f"{data_dir}/feed_messages.parquet")
    assert stored("fares").count() == messages_df.where("topic = 'fares'").count()


def test_stale_source_fails_freshness_check(fareloom):
    with pytest.raises(SystemExit, match="too old: green_trips"):
        fareloom("check-freshness --sources DATA")


def test_sql_result_is_stored_partitioned_by_date(spark, fareloom):
    single_day_sql = shlex.quote(
        "SELECT * FROM fhv_trips WHERE date(pickup_datetime) = '2021-01-15'"
    )
    fareloom(f"sql --text {single_day_sql} --data DATA --output TMP/day")
    layout_args = "--date-of pickup_datetime --cluster-by dispatching_base_num"
    fareloom(
        f"store-table --trips TMP/day --warehouse TMP/tables --database layouts --name day {layout_args}"
    )
    assert collect_sorted_rows(spark.sql("SHOW PARTITIONS layouts.day")) == [
        ("partition_date=2021-01-15",)
    ]


def test_runs_query_by_name(fareloom):
    assert (
        fareloom(
            "--show 2 query --name plans.for_hire.fhv_top_bases --data DATA"
        ).count("|B")
        == 2
    )


def test_raw_to_report_derives_service_and_month_from_folder_path(
    fareloom, stored, tmp_path
):
    for folder, lines in {
        "yellow/2020/12": [make_csv_line(), "cut,short"],
        "green/2021/03": [],
    }.items():
        (tmp_path / "raw" / folder).mkdir(parents=True)
        write_landing_file(
            tmp_path / "raw" / folder, YELLOW, "1999_09", *lines, suffix=".csv.gz"
        )
    output_args = "--lake-root TMP/lake --output TMP/report"
    for _ in range(2):
        fareloom(f"raw-to-report --raw-root TMP/raw {output_args}")
    with pytest.raises(FileNotFoundError):
        fareloom(f"raw-to-report --raw-root TMP/mistyped {output_args}")
    assert (
        collect_sorted_rows(stored("lake/yellow"), "year", "month") == [(2020, 12)] * 2
    )
    report = collect_sorted_rows(
        stored("report"),
        "service_type",
        "month(revenue_month)",
        "revenue_monthly_total_amount",
    )
    assert report == [("yellow", None, None), ("yellow", 1, 9.25)]
    assert len(list((tmp_path / "report").glob("*.parquet"))) == 1
