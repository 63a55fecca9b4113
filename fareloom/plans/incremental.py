"""Incremental fact table loads by high-water mark or upsert, and an audit of what the high-water mark misses."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from fareloom.folders import create_scratch_dir
from fareloom.functions.times import utc_month
from fareloom.operators.expectations import enforce_contract
from fareloom.operators.merging import filter_after_high_water_mark
from fareloom.plans.models import (
    FACT_CONTRACT,
    TRIP_KEY,
    Sources,
    deduplicate_trips,
    build_trip_facts,
    build_zone_dimension,
)
from fareloom.sinks.keyed_table import NULL_PARTITION, KeyedTable


def get_fact_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the fact table. A trip ID determines the pickup time, so trips never move between month partitions."""
    return KeyedTable(spark, path, ["trip_id"], utc_month("pickup_datetime"))


def merge_newer_trips(
    table: KeyedTable,
    facts_df: DataFrame,
    contract: Mapping[str, str] = FACT_CONTRACT,
    grouped: bool = False,
) -> None:
    """Merge the trips picked up after the table's high-water mark, or all trips on the initial load.

    A trip ID determines the pickup time, so newer trips cannot match an existing ID and the merge is an append. This
    scans little data but misses late-arriving trips and corrections, which `find_missing_or_stale_trips` reports.
    Set ``grouped`` if the facts are already clustered by month, to avoid another shuffle.
    """
    facts_df = enforce_contract(facts_df, contract)
    if table.exists():
        latest_month = [
            month for month in table.partitions() if month != NULL_PARTITION
        ][-1:]
        facts_df = filter_after_high_water_mark(
            facts_df, table.read(latest_month), "pickup_datetime"
        )
    table.append(facts_df, grouped)


def upsert_deliveries(
    table: KeyedTable, sources: Sources, months: Sequence[str]
) -> None:
    """Upsert monthly batches, updating corrected trips and inserting late-arriving ones.

    Each trip is taken from the latest batch that contains it. This is equivalent to applying the batches
    sequentially, but needs only one deduplication and one merge.
    """
    incoming_df = sources.where(col("file_month").isin(*months)).unioned(
        keep=("file_month",)
    )
    latest_df = deduplicate_trips(
        incoming_df, sources.payment_types, prefer=(desc("file_month"),), by_month=True
    )
    table.upsert(
        build_trip_facts(latest_df, build_zone_dimension(sources.zones)), grouped=True
    )


def _with_row_digest(facts_df: DataFrame) -> DataFrame:
    """Return each trip's key, total amount and a 128-bit ``digest`` of its losslessly encoded non-key columns."""
    lossless_encodings = {"string": "binary({})", "timestamp": "unix_micros({})"}
    struct_fields = ", ".join(
        f"{lossless_encodings.get(dtype, '{}').format(f'CAST({name} AS {dtype})')} AS `{index}`"
        for index, (name, dtype) in enumerate(FACT_CONTRACT.items())
        if name not in ("trip_id", *TRIP_KEY)
    )
    return facts_df.selectExpr(
        *TRIP_KEY,
        "total_amount",
        f"unhex(md5(to_json(struct({struct_fields})))) AS digest",
    )


def find_missing_or_stale_trips(
    rebuilt_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return trips from a full rebuild that are absent (``missing``) or differ (``stale``) in the stored fact table.

    Both sides are reduced to row digests before the shuffle and sort, as digests are much smaller than full rows.
    """
    join_keys = dict.fromkeys(["pickup_datetime", *TRIP_KEY])
    join_condition = expr(
        " AND ".join(f"rebuilt.{name} <=> stored.{name}" for name in join_keys)
    )
    return (
        _with_row_digest(rebuilt_df)
        .alias("rebuilt")
        .join(_with_row_digest(stored_df).alias("stored"), join_condition, "left")
        .where("NOT rebuilt.digest <=> stored.digest")
        .selectExpr(
            *[f"rebuilt.{name}" for name in TRIP_KEY],
            "IF(stored.digest IS NULL, 'missing', 'stale') AS problem",
            "rebuilt.total_amount AS full_total_amount",
            "stored.total_amount AS stored_total_amount",
        )
    )


def _load_in_two_runs(
    sources: Sources, first_run_until: str, added_cols: Sequence[str] = ()
) -> DataFrame:
    spark = sources.green.sparkSession
    table = get_fact_table(spark, create_scratch_dir(spark, "fact_trips"))
    initial_facts_df = (
        sources.where(col("file_month") <= first_run_until)
        .facts(by_month=True)
        .drop(*added_cols)
    )
    initial_contract = {
        name: dtype for name, dtype in FACT_CONTRACT.items() if name not in added_cols
    }
    merge_newer_trips(table, initial_facts_df, initial_contract, grouped=True)
    merge_newer_trips(table, sources.facts(by_month=True), grouped=True)
    return table.read()


def fact_trips_incremental(
    spark: SparkSession, data_dir: str, first_run_until: str = "2020-12"
) -> DataFrame:
    """Return the fact table after an initial load through ``first_run_until`` and an incremental run on all months."""
    return _load_in_two_runs(Sources.read(spark, data_dir), first_run_until)


def fact_trips_new_column(
    spark: SparkSession, data_dir: str, first_run_until: str = "2020-12"
) -> DataFrame:
    """Return the fact table after an incremental run adds ``payment_type_description``, null for existing rows."""
    return _load_in_two_runs(
        Sources.read(spark, data_dir), first_run_until, ["payment_type_description"]
    )


def fact_trips_upsert(
    spark: SparkSession, data_dir: str, deliveries_per_merge: int = 24
) -> DataFrame:
    """Upsert all monthly batches, oldest first, into an empty fact table and return the result."""
    sources = Sources.read(spark, data_dir)
    month_rows = (
        sources.green.select("file_month")
        .union(sources.yellow.select("file_month"))
        .distinct()
        .collect()
    )
    table = get_fact_table(spark, create_scratch_dir(spark, "fact_trips"))
    for months in list(
        batched(sorted(row.file_month for row in month_rows), deliveries_per_merge)
    ) or [()]:
        upsert_deliveries(table, sources, months)
    return table.read()


def incremental_missed_trips(
    spark: SparkSession, data_dir: str, first_run_until: str = "2020-12"
) -> DataFrame:
    """Return the trips and corrections missed by the high-water mark load."""
    sources = Sources.read(spark, data_dir)
    return find_missing_or_stale_trips(
        sources.facts(), _load_in_two_runs(sources, first_run_until)
    )
