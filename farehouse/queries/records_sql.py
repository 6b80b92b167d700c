"""DuckDB SQL equivalents of ``queries.records``."""

from farehouse.queries.sql import (
    DISTANCE_BAND_SQL,
    BAND_ORDER_SQL,
    CALENDAR_COLUMNS_SQL,
    PAYMENT_LABEL_SQL,
    RATE_CODE_LABEL_SQL,
    TRIP_COLUMNS_SQL,
    TRUNCATED_TIMES_SQL,
    each,
    statement,
    format_timestamp_sql,
)
from farehouse.schema import INT_COLUMNS, SOURCE_COLUMN_NAMES, TIMESTAMP_COLUMNS

RAW_RECORDS = f"SELECT {TRIP_COLUMNS_SQL} FROM bronze_trips"

STORED_TRIPS = statement("SELECT * FROM trips")

TRIP_VALUES = statement(f"SELECT {TRIP_COLUMNS_SQL} FROM trips")

RECORDS_UNDER_SOURCE_NAMES = f"""
    SELECT {", ".join(f"{name} AS {source}" for name, source in SOURCE_COLUMN_NAMES.items())} FROM bronze_trips"""

TYPED_RECORDS = statement("SELECT * FROM typed_rows")

DISTINCT_RECORDS = statement(f"SELECT DISTINCT {TRIP_COLUMNS_SQL} FROM typed_rows")

_TIME_VARIANTS_SQL = each(
    f"""typed.@_datetime, {format_timestamp_sql("typed.@_datetime", "T")} AS @_iso,
        date_trunc('second', typed.@_datetime) AS @_whole_second""",
    ["pickup", "dropoff"],
)

NORMALIZE_TIMESTAMPS = statement(f"SELECT trip_id, {_TIME_VARIANTS_SQL} FROM raw_rows")

PARSED_TIMES = statement(
    "SELECT trip_id, typed.pickup_datetime, typed.dropoff_datetime FROM raw_rows"
)

ISO_TIMES = f"""SELECT trip_id, {each(format_timestamp_sql("@", "T") + " AS @", TIMESTAMP_COLUMNS)} FROM silver_trips"""

WHOLE_SECOND_TIMES = f"SELECT trip_id, {TRUNCATED_TIMES_SQL} FROM silver_trips"

CALENDAR_PARTS = f"SELECT trip_id, {CALENDAR_COLUMNS_SQL} FROM silver_trips"

CODE_LABELS = f"""
    SELECT trip_id, {PAYMENT_LABEL_SQL} AS payment_type_desc, {RATE_CODE_LABEL_SQL} AS rate_code_desc FROM silver_trips"""

TRIP_DISTANCE_BANDS = statement(
    f"""
    SELECT trip_id, trip_distance, {DISTANCE_BAND_SQL} AS distance_category, {BAND_ORDER_SQL} AS band_order FROM trips"""
)

EXPORT_SOURCE_CSV = statement(f"""
    SELECT * EXCLUDE (trip_id, batch_id) REPLACE (
        {each("@::VARCHAR AS @", INT_COLUMNS)},
        {each(format_timestamp_sql("@", " ") + " AS @", TIMESTAMP_COLUMNS)},
        nullif(store_and_fwd_flag, '') AS store_and_fwd_flag)
    FROM trips""")
