"""Warehouse models: staged trips, deduplicated trips, the fact table, its dimensions and the revenue mart.

Each model is a DataFrame transformation, so chained models form a single Spark plan that shuffles the
trips once.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    unix_micros,
)

from fareloom.functions.identity import surrogate_key
from fareloom.functions.labels import VENDOR_NAMES, map_code_to_label
from fareloom.functions.numbers import DECIMAL_TYPE, comparable, exact
from fareloom.functions.times import minutes_between, utc_month, in_date_range
from fareloom.operators.expectations import enforce_contract
from fareloom.operators.ranking import take_top_n_per_key
from fareloom.operators.sizes import broadcast_if_small
from fareloom.operators.stacking import union_with_source_tag
from fareloom.operators.views import register_view
from fareloom.services import GREEN, YELLOW, Service
from fareloom.sinks.files import rebalance_for_write
from fareloom.sinks.warehouse import Warehouse
from fareloom.sources.tables import read_table

STAGED_COLUMNS = {
    "vendor_id": "bigint",
    "rate_code_id": "bigint",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "store_and_fwd_flag": "string",
    "passenger_count": "bigint",
    "trip_distance": DECIMAL_TYPE,
    "trip_type": "bigint",
    "fare_amount": DECIMAL_TYPE,
    "extra": DECIMAL_TYPE,
    "mta_tax": DECIMAL_TYPE,
    "tip_amount": DECIMAL_TYPE,
    "tolls_amount": DECIMAL_TYPE,
    "ehail_fee": DECIMAL_TYPE,
    "improvement_surcharge": DECIMAL_TYPE,
    "total_amount": DECIMAL_TYPE,
    "payment_type": "bigint",
}

# Schema contract: the fact table columns that downstream consumers can rely on.
FACT_CONTRACT = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "service_type": "string",
    "rate_code_id": "bigint",
    "pickup_location_id": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dropoff_location_id": "bigint",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "store_and_fwd_flag": "string",
    "passenger_count": "bigint",
    "trip_distance": DECIMAL_TYPE,
    "trip_type": "bigint",
    "trip_duration_minutes": "bigint",
    "fare_amount": DECIMAL_TYPE,
    "extra": DECIMAL_TYPE,
    "mta_tax": DECIMAL_TYPE,
    "tip_amount": DECIMAL_TYPE,
    "tolls_amount": DECIMAL_TYPE,
    "ehail_fee": DECIMAL_TYPE,
    "improvement_surcharge": DECIMAL_TYPE,
    "total_amount": DECIMAL_TYPE,
    "payment_type": "bigint",
    "payment_type_description": "string",
}

TRIP_KEY = ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")
SERVICE_TYPES = ("Green", "Yellow")
MART_AMOUNTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)


@dataclass(frozen=True)
class Target:
    """Target environment for a build. ``dev`` keeps only pickups from ``start`` (inclusive) to ``end`` (exclusive)."""

    name: str = "prod"
    start: date = date(2019, 1, 1)
    end: date = date(2019, 2, 1)


PRODUCTION_TARGET = Target()


def standardize_trips(
    raw_df: DataFrame,
    service: Service,
    keep: tuple[str, ...] = (),
    amount: Callable[[str], str] = comparable,
) -> DataFrame:
    """Rename and cast a service's raw trips to the staging schema, and drop rows with a null vendor.

    Values that cannot be cast become null. Columns listed in ``keep`` are passed through. ``amount`` builds the
    SQL expression for amounts stored as doubles. By default they remain doubles until `with_decimal_amounts`,
    because wide decimals are slow to sort.
    """
    raw_names = {
        "vendor_id": "vendorid",
        "rate_code_id": "ratecodeid",
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
        "pickup_datetime": service.pickup,
        "dropoff_datetime": service.dropoff,
    }
    double_columns = {
        name.lower() for name, dtype in raw_df.dtypes if dtype == "double"
    }

    def build_cast_expr(raw_name: str, dtype: str) -> str:
        return (
            amount(raw_name)
            if dtype == DECIMAL_TYPE and raw_name in double_columns
            else f"try_cast({raw_name} AS {dtype})"
        )

    select_exprs = [
        f"{build_cast_expr(raw_name, dtype)} AS {name}"
        for name, dtype in STAGED_COLUMNS.items()
        if (raw_name := raw_names.get(name, name)) in service.layout
    ]
    return raw_df.selectExpr(*select_exprs, *keep).where("vendor_id IS NOT NULL")


def with_decimal_amounts(trips_df: DataFrame) -> DataFrame:
    """Cast the distance and amount columns of standardized trips to decimals."""
    double_columns = {
        name
        for name, dtype in trips_df.dtypes
        if dtype == "double" and STAGED_COLUMNS.get(name) == DECIMAL_TYPE
    }
    return trips_df.selectExpr(
        *[
            f"{exact(name)} AS {name}" if name in double_columns else name
            for name in trips_df.columns
        ]
    )


def stage_trips(
    raw_df: DataFrame, service: Service, target: Target = PRODUCTION_TARGET
) -> DataFrame:
    """Build the staging model: standardized trips with decimal amounts, filtered by date for a ``dev`` target."""
    staged_df = standardize_trips(raw_df, service, amount=exact)
    return (
        staged_df.where(in_date_range("pickup_datetime", target.start, target.end))
        if target.name == "dev"
        else staged_df
    )


def union_services(green_df: DataFrame, yellow_df: DataFrame) -> DataFrame:
    """Union green and yellow trips. Yellow cabs are street-hail only, so they get trip type 1 and a zero e-hail fee."""
    yellow_df = yellow_df.selectExpr("*", "1L AS trip_type", "0 AS ehail_fee")
    return union_with_source_tag(
        dict(zip(SERVICE_TYPES, (green_df, yellow_df))), "service_type"
    )


def deduplicate_trips(
    unioned_df: DataFrame,
    payment_types_df: DataFrame,
    prefer: tuple[Column, ...] = (),
    by_month: bool = False,
) -> DataFrame:
    """Keep one row per trip key, and add a stable surrogate key and the payment type description.

    Duplicates are ranked by ``prefer``, then by earliest drop-off, then by highest total, which favours a charge
    over its reversal. The remaining columns break ties, so the result does not depend on input order.

    ``by_month`` rebalances the trips by pickup month for a partitioned write. The shuffle runs before ids and
    names are added, since they would make it several times larger.
    """
    ranking_columns = ("dropoff_datetime", "total_amount")
    tiebreakers = [
        name for name in STAGED_COLUMNS if name not in (*TRIP_KEY, *ranking_columns)
    ]
    order_by = [
        *prefer,
        asc_nulls_last(ranking_columns[0]),
        desc_nulls_last(ranking_columns[1]),
        *map(asc_nulls_last, tiebreakers),
    ]
    trip_id = surrogate_key(
        unix_micros(name) if name == "pickup_datetime" else col(name)
        for name in TRIP_KEY
    )
    # Spark sorts by a cached prefix of the first key, so put the highest-cardinality column first.
    partition_keys = list(dict.fromkeys(["pickup_datetime", *TRIP_KEY]))
    trips_df = take_top_n_per_key(unioned_df, partition_keys, order_by).select(
        "service_type", *STAGED_COLUMNS
    )
    if by_month:
        trips_df = rebalance_for_write(
            trips_df.withColumn("_month", utc_month("pickup_datetime")), ["_month"]
        )
    return (
        with_decimal_amounts(trips_df)
        .withColumn("payment_type", coalesce("payment_type", lit(0)))
        .join(broadcast_if_small(payment_types_df), "payment_type", "left")
        .withColumn("trip_id", trip_id)
        .selectExpr(
            "trip_id",
            "vendor_id",
            "service_type",
            *[name for name in STAGED_COLUMNS if name != "vendor_id"],
            "coalesce(description, 'Unknown') AS payment_type_description",
        )
    )


def build_zone_dimension(zones_df: DataFrame) -> DataFrame:
    """Map the zone lookup to the warehouse column names."""
    return zones_df.selectExpr(
        "bigint(locationid) AS location_id", "borough", "zone_name", "service_zone"
    )


def build_trip_facts(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Enrich deduplicated trips with pickup and drop-off zone names and duration. Trips in unknown zones are kept."""
    for prefix in ("pickup", "dropoff"):
        zone_lookup_df = zones_df.selectExpr(
            f"location_id AS {prefix}_location_id",
            f"borough AS {prefix}_borough",
            f"zone_name AS {prefix}_zone",
        )
        trips_df = trips_df.join(
            broadcast_if_small(zone_lookup_df), f"{prefix}_location_id", "left"
        )
    trips_df = trips_df.withColumn(
        "trip_duration_minutes", minutes_between("pickup_datetime", "dropoff_datetime")
    )
    return enforce_contract(trips_df, FACT_CONTRACT)


def build_vendor_dimension(trips_df: DataFrame) -> DataFrame:
    """Return the distinct vendors in the trips, with their names where known."""
    return (
        trips_df.select("vendor_id")
        .distinct()
        .withColumn("vendor_name", map_code_to_label("vendor_id", VENDOR_NAMES))
    )


def get_revenue_column_name(amount: str) -> str:
    """Return the name of the report column that holds the sum of an amount column."""
    return (
        "revenue_monthly_fare"
        if amount == "fare_amount"
        else f"revenue_monthly_{amount}"
    )


def build_revenue_mart(facts_df: DataFrame) -> DataFrame:
    """Aggregate decimal revenue totals, trip counts and averages by pickup zone name, month and service."""
    return facts_df.groupBy(
        coalesce("pickup_zone", lit("Unknown Zone")).alias("pickup_zone"),
        utc_month("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *[
            F.sum(amount).alias(get_revenue_column_name(amount))
            for amount in MART_AMOUNTS
        ],
        count("*").alias("total_monthly_trips"),
        avg("passenger_count").alias("avg_monthly_passenger_count"),
        (F.sum("trip_distance").cast("double") / count("trip_distance")).alias(
            "avg_monthly_trip_distance"
        ),
    )


@dataclass(frozen=True)
class Sources:
    """Raw trips and lookup tables that the models are built from. Methods chain models without materializing them."""

    green: DataFrame
    yellow: DataFrame
    payment_types: DataFrame
    zones: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Read the four source tables from a data directory."""
        table_names = (GREEN.table, YELLOW.table, "payment_types", "taxi_zones")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    def where(self, condition: Column) -> "Sources":
        """Return a copy with the raw trips filtered by a condition."""
        return replace(
            self, green=self.green.where(condition), yellow=self.yellow.where(condition)
        )

    def unioned(self, keep: tuple[str, ...] = ()) -> DataFrame:
        """Return the union of standardized green and yellow trips, ready for deduplication."""
        return union_services(
            standardize_trips(self.green, GREEN, keep),
            standardize_trips(self.yellow, YELLOW, keep),
        )

    def facts(self, by_month: bool = False) -> DataFrame:
        """Build the fact table rows, rebalanced by pickup month if ``by_month`` is set."""
        trips_df = deduplicate_trips(
            self.unioned(), self.payment_types, by_month=by_month
        )
        return build_trip_facts(trips_df, build_zone_dimension(self.zones))


def read_staged_trips(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    target: Target = PRODUCTION_TARGET,
) -> DataFrame:
    """Read and stage one service's trips from a data directory."""
    return stage_trips(read_table(spark, data_dir, service.table), service, target)


def read_unioned_trips(
    spark: SparkSession, data_dir: str, target: Target = PRODUCTION_TARGET
) -> DataFrame:
    """Read, stage and union the green and yellow trips from a data directory."""
    return union_services(
        read_staged_trips(spark, data_dir, GREEN, target),
        read_staged_trips(spark, data_dir, YELLOW, target),
    )


def staging_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of the green trips that have a vendor, in the staging schema."""
    return register_view(
        "staging_green_trips", read_staged_trips(spark, data_dir, GREEN)
    )


def staging_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of the yellow trips that have a vendor, in the staging schema."""
    return register_view(
        "staging_yellow_trips", read_staged_trips(spark, data_dir, YELLOW)
    )


def trips_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staged green and yellow trips as one table with a common schema."""
    return Warehouse.scratch(spark).replace(
        "trips_unioned", read_unioned_trips(spark, data_dir)
    )


def trips_dev_sample(
    spark: SparkSession, data_dir: str, target: Target = Target("dev")
) -> DataFrame:
    """Return the unioned trips in a fixed date range as a cheap, reproducible sample for model development."""
    return read_unioned_trips(spark, data_dir, target)


def trips_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the deduplicated trips with their surrogate keys and payment type descriptions."""
    warehouse = Warehouse.scratch(spark)
    payment_types_df = warehouse.replace(
        "payment_types", read_table(spark, data_dir, "payment_types")
    )
    return warehouse.replace(
        "trips_deduplicated",
        deduplicate_trips(read_unioned_trips(spark, data_dir), payment_types_df),
    )


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the full fact table, validated against its schema contract."""
    return Warehouse.scratch(spark).replace(
        "fact_trips", Sources.read(spark, data_dir).facts()
    )


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup table and materialize the zone dimension from it."""
    warehouse = Warehouse.scratch(spark)
    zones_df = warehouse.replace(
        "taxi_zones", read_table(spark, data_dir, "taxi_zones")
    )
    return warehouse.replace("dim_zones", build_zone_dimension(zones_df))


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the vendor dimension. Deduplication never removes a vendor, so the staged trips are sufficient."""
    return Warehouse.scratch(spark).replace(
        "dim_vendors", build_vendor_dimension(read_unioned_trips(spark, data_dir))
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the revenue mart, computed from the raw trips in a single plan."""
    return Warehouse.scratch(spark).replace(
        "monthly_zone_revenue",
        build_revenue_mart(Sources.read(spark, data_dir).facts()),
    )
