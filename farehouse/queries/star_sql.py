"""DuckDB reference queries for ``queries.star``. Queries whose names end in ``_VALUES`` omit generated keys."""

from farehouse.queries.sql import (
    DISTANCE_BAND_SQL,
    BAND_ORDER_SQL,
    CALENDAR_COLUMNS_SQL,
    SURROGATE_KEYS,
    NATURAL_KEYS,
    PAYMENT_LABEL_SQL,
    RATE_CODE_LABEL_SQL,
    TRIP_COLUMNS_SQL,
    TRUNCATED_TIMES_SQL,
    cleaned,
    same,
    star_row_counts_sql,
    statement,
)
from farehouse.schema import (
    DROPOFF_COLUMNS,
    MONEY_COLUMNS,
    PICKUP_COLUMNS,
    TIMESTAMP_COLUMNS,
)

SILVER_TO_GOLD_VALUES = statement(f"""
    SELECT * EXCLUDE (batch_id) REPLACE ({TRUNCATED_TIMES_SQL}), {CALENDAR_COLUMNS_SQL},
           {RATE_CODE_LABEL_SQL} AS rate_code_desc, {PAYMENT_LABEL_SQL} AS payment_type_desc
    FROM trips""")

_INHERITED_KEY_LOOKUPS = {
    table: f"(SELECT min({SURROGATE_KEYS[table]}) FROM inherited_{table} m WHERE {same('m', 't', NATURAL_KEYS[table])})"
    for table in sorted(NATURAL_KEYS)
}
_NEW_MEMBERS_SQL = ", ".join(
    f"if({key} IS NULL, '{table}', NULL)"
    for table, key in _INHERITED_KEY_LOOKUPS.items()
)

INHERITED_KEYS = statement(f"""
    SELECT trip_id, {", ".join(f"{key}::VARCHAR AS {SURROGATE_KEYS[table]}" for table, key in _INHERITED_KEY_LOOKUPS.items())}
    FROM shown_trips t""")

STAR_REPAIR_VALUES = statement(f"""
    SELECT * EXCLUDE (batch_id), {CALENDAR_COLUMNS_SQL}, {RATE_CODE_LABEL_SQL} AS rate_code_desc, {PAYMENT_LABEL_SQL} AS payment_type_desc,
           [name FOR name IN [{_NEW_MEMBERS_SQL}] IF name IS NOT NULL] AS new_members
    FROM shown_trips t""")

EXPIRE_REPLACED_STARS = statement(
    """
    SELECT published_at, last_batch_id, replaced_at,
           CASE WHEN replaced_at IS NULL THEN 'current'
                WHEN replaced_at + INTERVAL 720 HOUR < present THEN 'expired'
                ELSE 'retained' END AS status,
           fact_rows, if(status = 'expired', 0, 8) AS tables_left,
           if(status = 'expired', NULL, revenue) AS total_revenue
    FROM stars, (SELECT max(finished_at) AS present FROM run_log)""",
    month_ends="""
        SELECT max(finished_at) AS published_at, max(max(batch_id)) OVER (ORDER BY max(finished_at)) AS last_batch_id
        FROM run_log WHERE stage = 'gold' GROUP BY date_trunc('month', finished_at)""",
    stars="""
        SELECT published_at, last_batch_id, lead(published_at) OVER (ORDER BY published_at) AS replaced_at,
               count(*) AS fact_rows, coalesce(sum(total_amount), 0) AS revenue
        FROM month_ends JOIN trips ON batch_id <= last_batch_id GROUP BY 1, 2""",
)

GOLD_TABLE_SIZES = statement(star_row_counts_sql("trips"))

GOLD_EXTEND_NEW_BATCHES = statement(
    star_row_counts_sql("afterwards"),
    pending=f"SELECT {TRIP_COLUMNS_SQL} FROM typed_rows ANTI JOIN finished_batches USING (batch_id)",
    afterwards=f"SELECT {TRIP_COLUMNS_SQL} FROM trips UNION ALL (FROM pending EXCEPT SELECT {TRIP_COLUMNS_SQL} FROM trips)",
)

STAR_VIEWS = statement(
    f"""
    SELECT * FROM ({star_row_counts_sql("trips")})
    WHERE table_name NOT IN ('rate_code_dim', 'pickup_location_dim', 'dropoff_location_dim')"""
)

STAR_INTEGRITY_CHECK = statement(f"""
    SELECT table_name, row_count AS members,
           0::BIGINT AS repeated_keys, 0::BIGINT AS unused_members, 0::BIGINT AS unresolved_facts
    FROM ({star_row_counts_sql("trips")}) WHERE table_name != 'fact_table'""")

GOLD_REBUILD_RESTART = statement(
    f"""
    SELECT 'stopped' AS moment, * FROM ({star_row_counts_sql("earlier")})
    UNION ALL SELECT unnest(['restarted', 'empty_input']), * FROM ({star_row_counts_sql("trips")})""",
    earlier="FROM trips QUALIFY batch_id < max(batch_id) OVER ()",
)


def _change_counts_sql(
    table: str, key_columns: str, updated_count_sql: str = "0"
) -> str:
    before, after = (
        f"SELECT DISTINCT {key_columns} FROM {view}" for view in ("trips", "corrected")
    )
    return f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM ({before})) AS rows_before,
               (SELECT count(*) FROM ({after} EXCEPT {before})) AS inserted, ({updated_count_sql})::BIGINT AS updated,
               (SELECT count(*) FROM ({before} EXCEPT {after})) AS deleted,
               (SELECT count(*) FROM ({after})) AS rows_after"""


_UPDATED_FACT_COUNT_SQL = f"SELECT count(*) FROM trips a JOIN corrected b USING (trip_id) WHERE NOT ({same('a', 'b')})"

GOLD_INCREMENTAL_REFRESH = statement(
    " UNION ALL ".join(
        [
            _change_counts_sql("fact_table", "trip_id", _UPDATED_FACT_COUNT_SQL),
            *(
                _change_counts_sql(table, ", ".join(natural_key))
                for table, natural_key in NATURAL_KEYS.items()
            ),
        ]
    )
)

DIM_DATETIME_VALUES = f"""
    SELECT {TRUNCATED_TIMES_SQL}, {CALENDAR_COLUMNS_SQL} FROM (SELECT DISTINCT pickup_datetime, dropoff_datetime FROM silver_trips)"""

DIM_PASSENGER_COUNT_VALUES = "SELECT DISTINCT passenger_count FROM silver_trips"

DIM_TRIP_DISTANCE_VALUES = statement(
    f"""
    SELECT DISTINCT trip_distance, {DISTANCE_BAND_SQL} AS distance_category, {BAND_ORDER_SQL} AS band_order FROM trips"""
)

DIM_RATE_CODE_VALUES = f"SELECT DISTINCT rate_code_id, {RATE_CODE_LABEL_SQL} AS rate_code_desc FROM silver_trips"

DIM_PAYMENT_TYPE_VALUES = f"SELECT DISTINCT payment_type, {PAYMENT_LABEL_SQL} AS payment_type_desc FROM silver_trips"

DIM_PICKUP_LOCATION_VALUES = statement(
    "SELECT DISTINCT pickup_latitude, pickup_longitude FROM trips"
)

DIM_DROPOFF_LOCATION_VALUES = statement(
    "SELECT DISTINCT dropoff_latitude, dropoff_longitude FROM trips"
)

DIM_LOCATIONS_VALUES = statement("""
    SELECT 'pickup' AS side, pickup_latitude AS latitude, pickup_longitude AS longitude FROM trips
    UNION SELECT 'dropoff', dropoff_latitude, dropoff_longitude FROM trips""")

DIM_CODES_VALUES = f"""
    SELECT 'payment_type' AS dimension, payment_type AS code, {PAYMENT_LABEL_SQL} AS label FROM silver_trips
    UNION SELECT 'rate_code', rate_code_id, {RATE_CODE_LABEL_SQL} FROM silver_trips
    UNION SELECT 'passenger_count', passenger_count, NULL FROM silver_trips"""


def issued_keys_sql(
    table: str, surrogate_key: str, natural_key: tuple[str, ...]
) -> str:
    """Select each natural key in a key table with its lowest surrogate key as ``issued_id`` and its ``key_count``."""
    columns = (
        name if name in TIMESTAMP_COLUMNS else cleaned(name) for name in natural_key
    )
    return f"SELECT {', '.join(columns)}, min({surrogate_key}) AS issued_id, count(*) AS key_count FROM {table} GROUP BY 1, 2"


ISSUED_KEY_VIEWS = {
    "pickups": issued_keys_sql("pickup_keys", "pickup_loc_id", PICKUP_COLUMNS),
    "dropoffs": issued_keys_sql("dropoff_keys", "dropoff_loc_id", DROPOFF_COLUMNS),
    "moments": issued_keys_sql("datetime_keys", "datetime_id", TIMESTAMP_COLUMNS),
}

PICKUP_DIMENSION_MERGE_VALUES = statement(
    f"""
    SELECT m.*, (SELECT issued_id FROM pickups k WHERE {same("k", "m", PICKUP_COLUMNS)}) AS issued_id,
           (SELECT count(*) FROM trips t WHERE {same("t", "m", PICKUP_COLUMNS)}) AS trip_count
    FROM (SELECT pickup_latitude, pickup_longitude FROM pickups UNION SELECT pickup_latitude, pickup_longitude
        FROM trips) m""",
    **ISSUED_KEY_VIEWS,
)

FACT_TRIPS_VALUES = statement(
    f"SELECT trip_id, vendor_id, store_and_fwd_flag, {', '.join(MONEY_COLUMNS)} FROM trips"
)

LOOKUP_LOCATION_KEYS = statement(
    f"""
    SELECT trip_id, p.issued_id AS pickup_loc_id, d.issued_id AS dropoff_loc_id
    FROM trips t LEFT JOIN pickups p ON {same("t", "p", PICKUP_COLUMNS)} LEFT JOIN dropoffs d ON {same("t", "d", DROPOFF_COLUMNS)}""",
    **ISSUED_KEY_VIEWS,
)


def _key_lookup_sql(view: str, surrogate_key: str, natural_key: tuple[str, ...]) -> str:
    query = f"""
        SELECT trip_id, issued_id AS {surrogate_key}, coalesce(key_count, 0) AS candidate_count
        FROM trips t LEFT JOIN {view} k ON {same("t", "k", natural_key)}"""
    return statement(query, **ISSUED_KEY_VIEWS)


LOOKUP_DATETIME_KEY = _key_lookup_sql("moments", "datetime_id", TIMESTAMP_COLUMNS)

LOOKUP_PICKUP_KEY = _key_lookup_sql("pickups", "pickup_loc_id", PICKUP_COLUMNS)

LOOKUP_DROPOFF_KEY = _key_lookup_sql("dropoffs", "dropoff_loc_id", DROPOFF_COLUMNS)

LOOKUP_PASSENGER_KEY_VALUES = "SELECT trip_id, passenger_count FROM silver_trips"

LOOKUP_DISTANCE_KEY_VALUES = statement("SELECT trip_id, trip_distance FROM trips")

LOOKUP_RATE_CODE_KEY_VALUES = "SELECT trip_id, rate_code_id FROM silver_trips"

LOOKUP_PAYMENT_KEY_VALUES = "SELECT trip_id, payment_type FROM silver_trips"

FACTS_WITH_DISTANCE = statement(
    f"""
    SELECT trip_id, vendor_id, total_amount, trip_distance, {DISTANCE_BAND_SQL} AS distance_category FROM trips"""
)

FACTS_WITH_TIME_AND_DISTANCE = statement(
    f"""
    SELECT trip_id, tip_amount, COLUMNS('^pick_'), trip_distance FROM (SELECT *, {CALENDAR_COLUMNS_SQL} FROM trips)"""
)

FACTS_WITH_PAYMENT = statement(
    f"""
    SELECT trip_id, total_amount, payment_type, {PAYMENT_LABEL_SQL} AS payment_type_desc FROM trips"""
)
