"""DuckDB SQL for the baseline duration model's predictions."""

PREDICTED_DURATIONS_SQL = """
SELECT vendorid, lpep_pickup_datetime, pulocationid, dolocationid, trip_distance,
       if(isnan(trip_distance), NULL, 5 * trip_distance) AS predicted_duration
FROM green_trips
"""
