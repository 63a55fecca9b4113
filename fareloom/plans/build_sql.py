"""DuckDB reference SQL for the results of full warehouse builds."""

from fareloom.plans.models_sql import REVENUE_MART_SQL
from fareloom.plans.quality_sql import ALL_MODELS_CTE
from fareloom.plans.raw_loads_sql import RAW_GREEN_TABLE_SQL, RAW_YELLOW_TABLE_SQL

MODEL_SIZES_SQL = f"""{ALL_MODELS_CTE}
SELECT 'staging_green_trips' AS model, 'view' AS materialized, count(*) AS row_count FROM staging_green_trips
UNION ALL SELECT 'staging_yellow_trips', 'view', count(*) FROM staging_yellow_trips
UNION ALL SELECT 'trips_unioned', 'table', count(*) FROM trips_unioned
UNION ALL SELECT 'trips_deduplicated', 'table', count(*) FROM trips_deduplicated
UNION ALL SELECT 'dim_zones', 'table', count(*) FROM dim_zones
UNION ALL SELECT 'fact_trips', 'incremental', count(*) FROM fact_trips
UNION ALL SELECT 'dim_vendors', 'table', count(*) FROM dim_vendors
UNION ALL SELECT 'monthly_zone_revenue', 'table', count(*) FROM monthly_zone_revenue
"""

_INTEGER_IDS = ", ".join(
    f"{name}::BIGINT AS {name}"
    for name in ("vendorid", "ratecodeid", "pulocationid", "dolocationid")
)

REVENUE_MART_FROM_CSV_SQL = f"""
WITH green_trips AS (SELECT * REPLACE ({_INTEGER_IDS}, trip_type::BIGINT AS trip_type) FROM ({RAW_GREEN_TABLE_SQL})),
     yellow_trips AS (SELECT * REPLACE ({_INTEGER_IDS}) FROM ({RAW_YELLOW_TABLE_SQL}))
{REVENUE_MART_SQL}
"""
