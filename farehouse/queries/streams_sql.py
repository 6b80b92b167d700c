"""DuckDB batch queries for each stream's expected final result. ``_VALUES`` queries omit generated keys."""

from farehouse.queries.dashboard_sql import (
    headline_kpis_sql,
    hourly,
    payment_revenue_sql,
)
from farehouse.queries.sql import TRIP_COLUMNS_SQL, TRUNCATED_TIMES_SQL, statement

STREAM_INGEST_VALUES = statement("SELECT * FROM delivered_trips")

STREAM_PROMOTE_BRONZE_VALUES = statement(
    f"SELECT {TRIP_COLUMNS_SQL} FROM typed_rows EXCEPT SELECT {TRIP_COLUMNS_SQL} FROM trips"
)

STREAM_STAR_APPEND_VALUES = statement(
    f"SELECT * EXCLUDE (batch_id) REPLACE ({TRUNCATED_TIMES_SQL}) FROM trips"
)

STREAM_HOURLY_REPORT = statement(
    hourly(f"(SELECT DISTINCT {TRIP_COLUMNS_SQL} FROM typed_rows)")
)

STREAM_SUMMARY_STATS = statement(headline_kpis_sql("trips"))

STREAM_DEMAND_WINDOWS = """
    SELECT vendor_id, time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(back) AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trip_count,
           sum(passenger_count)::BIGINT AS passengers
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM silver_trips WHERE pickup_datetime IS NOT NULL)
    GROUP BY 1, 2"""

STREAM_KEYED_UPSERT = statement(
    f"SELECT trip_id, write_id, written_at, {TRIP_COLUMNS_SQL} FROM winners"
)

STREAM_REVENUE_CORRECTIONS = statement(payment_revenue_sql("corrected"))
