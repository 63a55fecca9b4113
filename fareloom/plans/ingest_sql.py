"""DuckDB reference SQL for CSV validation, schema inference and the database load."""

from fareloom.functions.parsing_sql import (
    SPLIT_LINES_SQL,
    parsed_lines_sql,
    valid_lines_sql,
    try_cast_sql,
)
from fareloom.services import SERVICES, YELLOW

JANUARY_2021_YELLOW_ROWS_SQL = f"SELECT {', '.join(YELLOW.layout)} {valid_lines_sql(YELLOW)} AND file_month = '2021-01'"

REJECTED_LINES_SQL = " UNION ALL ".join(
    f"""SELECT file_name, line_no,
               CASE sign(field_count - {len(service.layout)})
                   WHEN -1 THEN 'too_few_fields' WHEN 1 THEN 'too_many_fields' ELSE 'bad_value' END AS reason,
               CASE reason WHEN 'bad_value' THEN first_misfit END AS bad_column, line_text
        FROM ({parsed_lines_sql(service)}) WHERE field_count <> {len(service.layout)} OR first_misfit IS NOT NULL"""
    for service in SERVICES.values()
)

PROPOSED_SCHEMAS_SQL = f"""
WITH lines AS ({SPLIT_LINES_SQL}),
     first_lines AS (
         SELECT file_name, f FROM lines WHERE line_no <> 1
         QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 1000),
     headers AS (
         SELECT file_name, generate_subscripts(f, 1)::INTEGER AS column_no, unnest(f) AS header
         FROM lines WHERE line_no = 1)
SELECT file_name, column_no, coalesce(header, '') AS column_name,
       CASE count(f[column_no])
           WHEN 0 THEN 'string'
           WHEN count({try_cast_sql("f[column_no]", "bigint")}) THEN 'bigint'
           WHEN count({try_cast_sql("f[column_no]", "double")}) THEN 'double'
           WHEN count({try_cast_sql("f[column_no]", "timestamp")}) THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(f[column_no]) AS sampled_values
FROM headers LEFT JOIN first_lines USING (file_name) GROUP BY 1, 2, 3
"""
