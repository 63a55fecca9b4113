"""DuckDB reference SQL for the fact table after incremental loads."""

from fareloom.plans.models_sql import FACT_TRIPS_SQL, build_facts_sql, build_unioned_sql

_TWO_RUNS_CTE = f"""
WITH first_run AS ({build_facts_sql(build_unioned_sql("file_month <= '2020-12'"))}),
     mark AS (SELECT max(pickup_datetime) FROM first_run),
     second_run AS (FROM ({FACT_TRIPS_SQL}) WHERE (FROM mark) IS NULL OR pickup_datetime > (FROM mark))
"""

FACTS_AFTER_TWO_RUNS_SQL = (
    f"{_TWO_RUNS_CTE} SELECT * FROM first_run UNION ALL SELECT * FROM second_run"
)

FACTS_WITH_ADDED_COLUMN_SQL = f"""{_TWO_RUNS_CTE}
SELECT * REPLACE (NULL AS payment_type_description) FROM first_run UNION ALL SELECT * FROM second_run
"""

FACTS_OF_LATEST_DELIVERY_SQL = build_facts_sql(f"""
SELECT * FROM ({build_unioned_sql(extra_column="file_month")})
QUALIFY file_month = max(file_month) OVER (PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type)
""")

MISSED_TRIPS_SQL = f"""
WITH stored_facts AS ({FACTS_AFTER_TWO_RUNS_SQL}), differing AS (FROM ({FACT_TRIPS_SQL}) EXCEPT FROM stored_facts)
SELECT d.vendor_id, d.pickup_datetime, d.pickup_location_id, d.service_type,
       CASE WHEN s.trip_id IS NULL THEN 'missing' ELSE 'stale' END AS problem,
       d.total_amount AS full_total_amount, s.total_amount AS stored_total_amount
FROM differing d LEFT JOIN stored_facts s ON s.trip_id = d.trip_id
"""
