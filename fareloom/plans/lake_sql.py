"""DuckDB SQL equivalents of the lake tables and the conversion report."""

from fareloom.functions.parsing_sql import parsed_lines_sql, valid_lines_sql
from fareloom.services import FOR_HIRE, GREEN, YELLOW

YELLOW_LAKE_SQL = (
    f"SELECT file_month, {', '.join(YELLOW.layout)} FROM ({parsed_lines_sql(YELLOW)})"
)
GREEN_LAKE_SQL = (
    f"SELECT file_month, {', '.join(GREEN.layout)} FROM ({parsed_lines_sql(GREEN)})"
)
FOR_HIRE_LAKE_SQL = f"SELECT file_month, {', '.join(FOR_HIRE.layout)} FROM ({parsed_lines_sql(FOR_HIRE)})"

RESUMED_CONVERSION_SQL = f"""
WITH deliveries AS (
         SELECT service, file_month, bool_or(line_no <> 1 AND line_text <> '') AS has_data
         FROM trip_csv_lines WHERE service IN ('green', 'yellow') GROUP BY ALL),
     good AS (
         SELECT service, file_month, line_no, total_amount {valid_lines_sql(GREEN)}
         UNION ALL SELECT service, file_month, line_no, total_amount {valid_lines_sql(YELLOW)})
SELECT service, file_month,
       CASE WHEN NOT has_data THEN 'empty' WHEN file_month < '2020-01' THEN 'skipped' ELSE 'converted' END AS status,
       count(line_no) AS rows_stored, sum(total_amount) AS total_amount
FROM deliveries LEFT JOIN good USING (service, file_month) GROUP BY ALL
"""
