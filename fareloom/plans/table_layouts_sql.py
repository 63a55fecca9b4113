"""DuckDB reference queries for the results that every table layout must return."""

from fareloom.functions.parsing_sql import valid_lines_sql
from fareloom.services import FOR_HIRE, YELLOW

YELLOW_FILE_ROWS_SQL = f"""
SELECT {", ".join(YELLOW.layout)} {valid_lines_sql(YELLOW)}
AND (file_name GLOB 'yellow_tripdata_2019-*.csv' OR file_name GLOB 'yellow_tripdata_2020-*.csv')
"""

FOR_HIRE_FILE_TOTALS_SQL = f"""
SELECT count(*) AS trips, count(DISTINCT dispatching_base_num) AS distinct_bases
{valid_lines_sql(FOR_HIRE)} AND file_name GLOB 'fhv_tripdata_2019-*.csv'
"""

TRIPS_PER_PICKUP_DATE_SQL = """
SELECT tpep_pickup_datetime::DATE AS partition_date, count(*) AS total_rows
FROM yellow_trips GROUP BY 1 ORDER BY 2 DESC
"""

JUNE_2019_VENDORS_SQL = """
SELECT DISTINCT unnest(['plain', 'partitioned']) AS layout, vendorid
FROM yellow_trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2019-06'
"""

FIRST_VENDOR_TRIPS_SQL = """
SELECT unnest(['partitioned', 'clustered']) AS layout, count(*) AS trips
FROM yellow_trips WHERE vendorid = 1 AND tpep_pickup_datetime >= '2019-06-01' AND tpep_pickup_datetime < '2021-01-01'
"""

THREE_BASES_TRIPS_SQL = """
SELECT unnest(['plain', 'clustered']) AS layout, count(*) AS trips
FROM fhv_trips
WHERE year(dropoff_datetime) = 2019 AND quarter(dropoff_datetime) = 1
  AND dispatching_base_num IN ('B00987', 'B02279', 'B02060')
"""
