"""Declarative data quality tests, schema contracts and freshness checks.

All tests except `not_null` ignore nulls. All row-level tests on a table run in a single scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, when

from fareloom.operators.repeats import find_duplicate_candidates
from fareloom.operators.sizes import broadcast_if_small
from fareloom.operators.stacking import union_all


@dataclass(frozen=True)
class Expectation:
    """A data quality test, built with `not_null`, `expect_unique`, `accepted_values` or `expect_relationships`."""

    name: str
    columns: tuple[str, ...]
    accepted: tuple = ()
    parents: DataFrame | None = None

    @property
    def labels(self) -> str:
        """SQL for the ``test_name`` and ``column_name`` columns that identify the test in reports."""
        return f"'{self.name}' AS test_name, '{','.join(self.columns)}' AS column_name"


class ContractError(ValueError):
    """Raised when a table's columns or types do not match its schema contract."""


def not_null(column: str) -> Expectation:
    """Build a test that fails for each row where ``column`` is null."""
    return Expectation("not_null", (column,))


def expect_unique(*columns: str) -> Expectation:
    """Build a test that fails once for each duplicated value or combination of values."""
    return Expectation("unique", columns)


def accepted_values(column: str, values: Sequence) -> Expectation:
    """Build a test that fails for each row whose value is not in ``values``."""
    return Expectation("accepted_values", (column,), accepted=tuple(values))


def expect_relationships(
    column: str, parent_df: DataFrame, parent_column: str
) -> Expectation:
    """Build a referential integrity test that fails for each row whose value is missing from the parent table."""
    return Expectation(
        "relationships", (column,), parents=parent_df.select(parent_column).distinct()
    )


def _with_failure_flags(
    df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Add one flag column per row-level expectation, in order: ``_failed_0``, ``_failed_1``, ..."""
    failure_flags = {}
    for i, expectation in enumerate(expectations):
        value = col(expectation.columns[0])
        if expectation.name == "not_null":
            failed = value.isNull()
        elif expectation.name == "accepted_values":
            failed = ~value.isin(*expectation.accepted)
        elif expectation.name == "relationships":
            parent_key = f"_parent_{i}"
            df = df.join(
                broadcast_if_small(expectation.parents.toDF(parent_key)),
                value == col(parent_key),
                "left",
            )
            failed = value.isNotNull() & isnull(parent_key)
        else:
            raise ValueError(f"{expectation.name} is not a test of single rows")
        failure_flags[f"_failed_{i}"] = failed
    return df.withColumns(failure_flags)


def find_failing_rows(
    df: DataFrame, expectations: Sequence[Expectation], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and failed test: ``id_cols``, test_name, column_name and bad_value as a string."""
    failure_structs = ", ".join(
        f"IF(_failed_{i}, struct({test.labels}, string({test.columns[0]}) AS bad_value), NULL)"
        for i, test in enumerate(expectations)
    )
    return (
        _with_failure_flags(df, expectations)
        .where(" OR ".join(f"_failed_{i}" for i in range(len(expectations))))
        .selectExpr(*id_cols, f"inline(array({failure_structs}))")
        .where("test_name IS NOT NULL")
    )


def count_failures(
    df: DataFrame, expectations: Sequence[Expectation], with_row_count: bool = False
) -> DataFrame:
    """Return one row per test: test_name, column_name, failures and passed.

    ``with_row_count`` adds the table's row_count, computed in the same scan as the row-level tests. It is null for
    `expect_unique` tests.
    """
    report_dfs = [
        find_duplicate_candidates(
            df.where(" AND ".join(f"{column} IS NOT NULL" for column in test.columns)),
            test.columns,
        )
        .groupBy(*test.columns)
        .agg(count("*").alias("_rows"))
        .selectExpr(
            f"inline(array(struct({test.labels}, count_if(_rows > 1) AS failures)))",
            "NULL AS row_count",
        )
        for test in expectations
        if test.name == "unique"
    ]
    if row_level_tests := [test for test in expectations if test.name != "unique"]:
        count_structs = ", ".join(
            f"struct({test.labels}, count_if(_failed_{i}) AS failures)"
            for i, test in enumerate(row_level_tests)
        )
        report_dfs.append(
            _with_failure_flags(df, row_level_tests).selectExpr(
                f"inline(array({count_structs}))", "count(*) AS row_count"
            )
        )
    report_df = union_all(report_dfs).selectExpr("*", "failures = 0 AS passed")
    return report_df if with_row_count else report_df.drop("row_count")


def enforce_contract(df: DataFrame, contract: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in the contract's column order, or raise a `ContractError` listing every schema mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [f"{name} is missing" for name in contract if name not in actual_types]
    mismatches += [
        f"{name} is not declared" for name in actual_types if name not in contract
    ]
    mismatches += [
        f"{name} is {actual_types[name]}, not {expected_type}"
        for name, expected_type in contract.items()
        if actual_types.get(name, expected_type) != expected_type
    ]
    if mismatches:
        raise ContractError("; ".join(mismatches))
    return df.selectExpr(*contract)


def check_freshness(
    df: DataFrame,
    loaded_at_col: str,
    check_times: Sequence[datetime],
    warn_hours: float = 24,
    error_hours: float = 48,
) -> DataFrame:
    """Return the latest row's age and a pass, warn or error status at each check time. Empty tables get error."""
    age = col("age_hours")
    return (
        df.agg(F.max(loaded_at_col).alias("max_loaded_at"))
        .select(explode(lit(list(check_times))).alias("checked_at"), "max_loaded_at")
        .selectExpr(
            "*",
            "(unix_micros(checked_at) - unix_micros(max_loaded_at)) / 3.6e9 AS age_hours",
        )
        .withColumn(
            "status",
            when(age <= warn_hours, "pass")
            .when(age <= error_hours, "warn")
            .otherwise("error"),
        )
    )
