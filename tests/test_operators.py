"""Tests for the generic operators, checked against brute-force results."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import desc

from fareloom.operators import expectations as expect
from fareloom.operators.medians import build_exact_median_exprs
from fareloom.operators.merging import filter_after_high_water_mark, find_new_rows
from fareloom.operators.ranking import rank_top_n_per_key
from fareloom.operators.running import with_preceding_max, with_row_position
from fareloom.operators.stacking import union_with_source_tag
from fareloom.sources.tables import create_dataframe
from tests.comparing import collect_sorted_rows
from tests.samples import NOON, at


def test_top_n_per_key_treats_null_as_a_key(spark):
    df = create_dataframe(
        spark, [(None, 1), (None, 3), (None, 2), ("a", 5)], "key string, value int"
    )
    assert collect_sorted_rows(
        rank_top_n_per_key(df, ["key"], [desc("value")], 2, "place")
    ) == [(None, 2, 2), (None, 3, 1), ("a", 5, 1)]


def test_union_keeps_common_columns_in_first_source_order(spark):
    first_df = create_dataframe(spark, [(1, 2, 3)], "b int, only int, a int")
    second_df = create_dataframe(spark, [(4, 5)], "A int, b int")
    unioned_df = union_with_source_tag({"first": first_df, "second": second_df}, "feed")
    assert unioned_df.columns == ["b", "a", "feed"]
    assert collect_sorted_rows(unioned_df) == [(1, 3, "first"), (5, 4, "second")]


def test_multi_delivery_merge_matches_sequential_merges(spark):
    rng = random.Random(2)
    delivery_order = ["march", "april", "may"]
    source_rows = [
        (rng.choice([0, rng.randrange(200)]), rng.choice(delivery_order))
        for _ in range(600)
    ]
    seen_keys, expected = set(range(190, 210)), []
    target_df = create_dataframe(spark, [(key,) for key in seen_keys], "key int")
    for delivery in delivery_order:
        expected += [
            row for row in source_rows if row[1] == delivery and row[0] not in seen_keys
        ]
        seen_keys |= {key for key, _ in expected}
    new_rows_df = find_new_rows(
        create_dataframe(spark, source_rows, "key int, delivery string"),
        target_df,
        "key",
        "delivery",
        delivery_order,
    )
    assert collect_sorted_rows(new_rows_df) == sorted(expected)


@pytest.mark.parametrize(
    ("stored", "kept"),
    [([at(1), None], [at(2)]), ([None], [None, at(0), at(1), at(2)])],
)
def test_high_water_mark_is_exclusive_and_optional(spark, stored, kept):
    source_df = create_dataframe(
        spark, zip([None, at(0), at(1), at(2)]), "time timestamp"
    )
    filtered_df = filter_after_high_water_mark(
        source_df, create_dataframe(spark, zip(stored), "time timestamp"), "time"
    )
    assert collect_sorted_rows(filtered_df) == list(zip(kept))


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_preceding_max_is_independent_of_bucket_size(spark, stretch):
    rng = random.Random(3)
    rows = [
        (group, position, rng.randrange(1000))
        for group in (1, 2)
        for position in rng.sample(range(-20, 200), 60)
    ]
    prior_rows = [(2, -99, 500), (3, -99, 1)]

    def compute_preceding_max(group, position):
        return max(
            (
                row[2]
                for row in rows + prior_rows
                if row[0] == group and row[1] < position
            ),
            default=None,
        )

    df, prior_df = (
        create_dataframe(spark, data, "grp int, place bigint, value int")
        for data in (rows, prior_rows)
    )
    actual_df = with_preceding_max(
        df, "grp", "place", "value", prior_df.drop("place"), stretch
    )
    assert collect_sorted_rows(actual_df) == [
        (*row, compute_preceding_max(*row[:2])) for row in sorted(rows)
    ]


@pytest.mark.parametrize("count", [1, 2, 5000, 5001])
def test_medians_are_exact_after_multiple_narrowing_passes(spark, count):
    rng = random.Random(count)
    rows = [
        (rng.gauss(0, 9), rng.choice([1.0, 1.0, rng.random()]), float(i % 2), None)
        for i in range(count)
    ]
    df = create_dataframe(
        spark, rows, "spread double, heaped double, halves double, empty double"
    )
    actual = df.agg(
        *build_exact_median_exprs(df, df.columns, max_values=10).values()
    ).first()
    assert list(actual) == pytest.approx(
        [*(statistics.median(column) for column in list(zip(*rows))[:3]), None]
    )


def test_only_not_null_expectation_fails_on_nulls(spark):
    df = create_dataframe(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, None), (None, None)],
        "id int, code string",
    )
    parent_df = create_dataframe(spark, [(1,), (1,), (None,)], "parent int")
    expectations = [
        expect.not_null("id"),
        expect.accepted_values("code", ["a"]),
        expect.expect_relationships("id", parent_df, "parent"),
        expect.expect_unique("id"),
        expect.expect_unique("id", "code"),
    ]
    assert collect_sorted_rows(
        expect.count_failures(df, expectations), "test_name", "column_name", "failures"
    ) == [
        ("accepted_values", "code", 2),
        ("not_null", "id", 2),
        ("relationships", "id", 1),
        ("unique", "id", 1),
        ("unique", "id,code", 1),
    ]
    assert (
        collect_sorted_rows(expect.count_failures(df.limit(0), expectations), "passed")
        == [(True,)] * 5
    )
    assert collect_sorted_rows(
        expect.find_failing_rows(df, expectations[1:3], ["id"]), "id", "bad_value"
    ) == [(1, "b"), (2, "2"), (2, "c")]


def test_row_level_expectations_count_each_row_once(spark):
    df = create_dataframe(spark, [(1,), (1,), (2,), (None,)], "id int")
    expectations = [
        expect.expect_unique("id"),
        expect.expect_relationships("id", df.toDF("parent"), "parent"),
    ]
    report_df = expect.count_failures(df, expectations, with_row_count=True)
    assert collect_sorted_rows(report_df, "test_name", "failures", "row_count") == [
        ("relationships", 0, 4),
        ("unique", 1, None),
    ]


def test_contract_error_lists_all_schema_mismatches(spark):
    df = create_dataframe(spark, [], "a int, b string, extra int")
    with pytest.raises(
        expect.ContractError,
        match="c is missing; extra is not declared; a is int, not bigint",
    ):
        expect.enforce_contract(df, {"a": "bigint", "b": "string", "c": "date"})
    assert expect.enforce_contract(
        df, {"extra": "int", "b": "string", "a": "int"}
    ).columns == ["extra", "b", "a"]


def test_freshness_thresholds_are_inclusive(spark):
    df = create_dataframe(spark, [(NOON,), (None,)], "loaded timestamp")
    check_times = [NOON + timedelta(hours=hours) for hours in (-1, 24, 24.5, 48, 48.5)]
    results = (
        expect.check_freshness(df, "loaded", check_times)
        .orderBy("checked_at")
        .collect()
    )
    assert [result.status for result in results] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]
    assert (
        expect.check_freshness(df.limit(0), "loaded", [NOON]).first().status == "error"
    )


@pytest.mark.parametrize("groups", [[], ["kind"]])
def test_bucketed_row_position_matches_single_window(spark, groups):
    df = spark.range(200).selectExpr(
        "IF(id % 3 = 0, 0, id % 5) AS kind", "id * id - 900 AS turn"
    )
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({'PARTITION BY kind' if groups else ''} ORDER BY turn) - 1",
    )
    assert collect_sorted_rows(
        with_row_position(df, groups, ["turn"], (df.turn / 500).cast("long"))
    ) == collect_sorted_rows(expected_df)
