"""DuckDB SQL for late and on-time rides, computing the watermark with a window function over each full partition."""

from fareloom.streaming.rides_sql import VALID_RIDES_SQL

_WATERMARKED_RIDES_SQL = f"""
SELECT *, to_timestamp(floor(pickup_ms / 10000) * 10) AS window_start,
       max(pickup_ms) OVER (
           PARTITION BY partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) - 5000 AS watermark_ms,
       coalesce(epoch_ms(window_start) + 10000 <= watermark_ms, false) AS dropped
FROM ({VALID_RIDES_SQL}) WHERE pickup_ms IS NOT NULL
"""

LATE_RIDES_SQL = f"""
SELECT partition_id, msg_offset, pickup_datetime AS event_time, window_start, watermark_ms - pickup_ms AS behind_ms
FROM ({_WATERMARKED_RIDES_SQL}) WHERE dropped
"""

TEN_SECOND_REVENUE_SQL = f"""
SELECT window_start, pulocationid, count(*) AS num_trips, sum(total_amount) AS total_revenue
FROM ({_WATERMARKED_RIDES_SQL}) WHERE NOT dropped GROUP BY ALL
"""
