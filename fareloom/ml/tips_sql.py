"""DuckDB SQL for the tip model's features and their summary statistics."""

TIP_FEATURES_SQL = """
SELECT passenger_count, trip_distance, pulocationid::VARCHAR AS pulocationid, dolocationid::VARCHAR AS dolocationid,
       payment_type::VARCHAR AS payment_type, fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount <> 0
"""

LABELLED_TRIPS_SQL = f"{TIP_FEATURES_SQL} AND tip_amount IS NOT NULL"

_NUMERIC_STATS_QUERIES = [
    f"""SELECT '{name}' AS feature, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value,
               avg({name}) AS mean_value, median({name}) AS median_value, stddev_samp({name}) AS stddev_value,
               NULL::BIGINT AS category_count, count(*) - count({name}) AS null_count
        FROM labelled"""
    for name in ("passenger_count", "trip_distance", "fare_amount", "tolls_amount")
]
_CATEGORICAL_STATS_QUERIES = [
    f"SELECT '{name}', NULL, NULL, NULL, NULL, NULL, count(DISTINCT {name}), count(*) - count({name}) FROM labelled"
    for name in ("pulocationid", "dolocationid", "payment_type")
]

FEATURE_STATISTICS_SQL = (
    f"WITH labelled AS ({LABELLED_TRIPS_SQL}) "
    + " UNION ALL ".join(_NUMERIC_STATS_QUERIES + _CATEGORICAL_STATS_QUERIES)
)
