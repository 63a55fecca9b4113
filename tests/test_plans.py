"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from fareloom.operators import sizes
from fareloom.operators.merging import find_new_rows
from fareloom.plans import for_hire, models, revenue, table_layouts
from fareloom.plans.models import Sources
from fareloom.retrieval import passages
from fareloom.services import FOR_HIRE, YELLOW
from fareloom.session import settings_applied
from fareloom.sources.csv_lines import parse_valid_lines
from fareloom.sources.documents import read_first_lines
from fareloom.sources.tables import read_table
from fareloom.streaming import rides
from tests.samples import create_trips_df


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's formatted plan, with auto-broadcast joins disabled."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_facts_are_partially_deduplicated_before_a_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(Sources.read(spark, data_dir).facts())
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "BroadcastHashJoin"),
    ) == (1, 3)
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_merge_above_broadcast_limit_splits_skewed_key(spark, plan_of, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    ids_df = spark.range(0, 90_000, numPartitions=9)
    source_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key",
        "string(id % 2) AS delivery",
        "md5(string(id)) AS load",
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings_applied(spark, scaled_down_conf):
        new_rows_df = find_new_rows(
            source_df, source_df.limit(0), "key", "delivery", ["0", "1"]
        )
        assert new_rows_df.toArrow().num_rows == 75_000
        assert "skew=true" in plan_of(new_rows_df)


def test_monthly_revenue_prunes_columns_and_aggregates_before_shuffle(
    spark, data_dir, plan_of
):
    sources = Sources.read(spark, data_dir)
    plan = plan_of(revenue.compute_monthly_revenue(sources.green, sources.yellow))
    assert (
        count_plan_nodes(plan, "Exchange") == 1
        and "partial_sum" in plan
        and "dolocationid" not in plan
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (for_hire.fhv_trips_on_day, "LessThan(pickup_datetime"),
        (for_hire.fhv_operator_trips, "EqualTo(hvfhs_license_num"),
        (models.trips_dev_sample, "GreaterThanOrEqual(tpep_pickup_datetime"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, plan_of, query, pushed):
    assert pushed in plan_of(query(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [for_hire.fhv_top_zone_pairs, for_hire.fhv_longest_trip_days, rides.topic_peek],
)
def test_top_n_queries_avoid_global_sort(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject"),
        count_plan_nodes(plan, "Sort"),
    ) == (1, 0)


def test_json_and_csv_are_parsed_once_without_python_udfs(spark, data_dir, plan_of):
    json_plan = plan_of(rides.topic_peek(spark, data_dir))
    csv_plan = plan_of(
        parse_valid_lines(read_table(spark, data_dir, "trip_csv_lines"), YELLOW.layout)
    )
    typed_parse_field = "PULocationID"
    fallback_parse_field = "pair"
    assert re.findall(r"from_json\(StructField\((\w+)", json_plan) == [
        typed_parse_field,
        fallback_parse_field,
    ]
    assert csv_plan.count("regexp_extract_all(") == 1
    assert "Python" not in json_plan + csv_plan


def test_word_vectors_are_built_without_shuffle(spark, data_dir, plan_of):
    chunks_df = passages.chunk_documents(read_table(spark, data_dir, "documents"))
    plan = plan_of(
        passages.build_word_vectors(chunks_df, passages.CHUNK_KEY, "unit_text")
    )
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "ArrowEvalPython"),
    ) == (0, 1)


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (table_layouts.partitioned_vendors_in_month, 1),
        (table_layouts.clustered_vendor_trip_count, 2),
        (table_layouts.fhv_clustered_base_count, 1),
    ],
)
def test_date_filters_prune_partitions(spark, tmp_path, plan_of, query, tables):
    for service in (YELLOW, FOR_HIRE):
        create_trips_df(spark, service, {}).write.parquet(
            f"{tmp_path}/{service.table}.parquet"
        )
    date_range_pattern = (
        r"PartitionFilters: .*partition_date#\d+ >= 2019-.*partition_date#\d+ <= 20"
    )
    assert (
        len(re.findall(date_range_pattern, plan_of(query(spark, str(tmp_path)))))
        == tables
    )


def test_read_first_lines_applies_large_limit_before_shuffle(spark, tmp_path, plan_of):
    (tmp_path / "long.csv").write_text("line\n" * 3000)
    assert "row_number(), 2500, Partial" in plan_of(
        read_first_lines(spark, str(tmp_path), 2500)
    )
