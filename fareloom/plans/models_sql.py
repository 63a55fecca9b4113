"""DuckDB SQL equivalents of the warehouse models."""


def _cast_to_decimal_sql(*columns: str) -> str:
    return ", ".join(
        f"try_cast({name}::VARCHAR AS DECIMAL(38, 9)) AS {name}" for name in columns
    )


STAGED_GREEN_SQL = f"""
SELECT vendorid AS vendor_id, ratecodeid AS rate_code_id, pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id, lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, passenger_count, {_cast_to_decimal_sql("trip_distance")},
       trip_type, {_cast_to_decimal_sql("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee")},
       {_cast_to_decimal_sql("improvement_surcharge", "total_amount")}, payment_type
FROM green_trips WHERE vendorid IS NOT NULL
"""

STAGED_YELLOW_SQL = f"""
SELECT vendorid AS vendor_id, ratecodeid AS rate_code_id, pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, passenger_count, {_cast_to_decimal_sql("trip_distance")},
       {_cast_to_decimal_sql("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")},
       {_cast_to_decimal_sql("improvement_surcharge", "total_amount")}, payment_type
FROM yellow_trips WHERE vendorid IS NOT NULL
"""


def build_unioned_sql(predicate: str = "true", extra_column: str = "") -> str:
    """Build a query that stages and unions the raw trips matching ``predicate``, with an optional extra raw column."""
    green_sql, yellow_sql = (
        sql.replace("\nFROM", f", {extra_column}\nFROM")
        for sql in (STAGED_GREEN_SQL, STAGED_YELLOW_SQL)
    )
    return f"""
        SELECT *, 'Green' AS service_type FROM ({green_sql} AND {predicate})
        UNION ALL BY NAME
        SELECT *, 1::BIGINT AS trip_type, 0::DECIMAL(38, 9) AS ehail_fee, 'Yellow' AS service_type
        FROM ({yellow_sql} AND {predicate})"""


def build_deduplicated_sql(unioned_sql: str) -> str:
    """Build a query that deduplicates the unioned trips to one row per trip key."""
    return f"""
        SELECT md5(concat_ws('|', vendor_id, coalesce(epoch_us(pickup_datetime)::VARCHAR, '\\N'),
                             coalesce(pickup_location_id::VARCHAR, '\\N'), service_type)) AS trip_id,
               vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
               dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
               mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
               coalesce(trips.payment_type, 0) AS payment_type,
               coalesce(description, 'Unknown') AS payment_type_description
        FROM ({unioned_sql}) trips LEFT JOIN payment_types ON payment_types.payment_type = coalesce(trips.payment_type, 0)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
            ORDER BY dropoff_datetime, total_amount DESC NULLS LAST, rate_code_id, dropoff_location_id,
                     store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax,
                     tip_amount, tolls_amount, ehail_fee, improvement_surcharge, trips.payment_type)"""


def build_facts_sql(unioned_sql: str) -> str:
    """Build a query that derives the fact table rows from the unioned trips."""
    return f"""
        SELECT trip_id, vendor_id, service_type, rate_code_id,
               pickup_location_id, origin.borough AS pickup_borough, origin.zone_name AS pickup_zone,
               dropoff_location_id, destination.borough AS dropoff_borough, destination.zone_name AS dropoff_zone,
               pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
               (floor(epoch(dropoff_datetime) / 60) - floor(epoch(pickup_datetime) / 60))::BIGINT
                   AS trip_duration_minutes,
               fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
               payment_type, payment_type_description
        FROM ({build_deduplicated_sql(unioned_sql)})
        LEFT JOIN taxi_zones origin ON origin.locationid = pickup_location_id
        LEFT JOIN taxi_zones destination ON destination.locationid = dropoff_location_id"""


UNIONED_TRIPS_SQL = build_unioned_sql()
JANUARY_2019_TRIPS_SQL = f"""
SELECT * FROM ({UNIONED_TRIPS_SQL}) WHERE pickup_datetime >= '2019-01-01' AND pickup_datetime < '2019-02-01'
"""
DEDUPLICATED_TRIPS_SQL = build_deduplicated_sql(UNIONED_TRIPS_SQL)
FACT_TRIPS_SQL = build_facts_sql(UNIONED_TRIPS_SQL)

ZONE_DIMENSION_SQL = (
    "SELECT locationid AS location_id, borough, zone_name, service_zone FROM taxi_zones"
)

VENDOR_DIMENSION_SQL = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({FACT_TRIPS_SQL})
"""

REVENUE_MART_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       date_trunc('month', pickup_datetime)::DATE AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount, sum(ehail_fee) AS revenue_monthly_ehail_fee,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount, count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count, avg(trip_distance) AS avg_monthly_trip_distance
FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3
"""
