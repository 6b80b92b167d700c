"""DuckDB SQL equivalents of ``queries.quality``."""

from farehouse.queries.analysis_sql import connected_components_sql
from farehouse.queries.sql import (
    SURROGATE_KEYS,
    TRIP_COLUMNS_SQL,
    grid_cell_sql,
    each,
    null_if_missing_sql,
    same,
    statement,
    valid_coordinates_sql,
)
from farehouse.queries.star_sql import ISSUED_KEY_VIEWS
from farehouse.schema import (
    CHARGE_COLUMNS,
    DROPOFF_COLUMNS,
    NUMERIC_COLUMNS,
    PICKUP_COLUMNS,
    TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
)


def _column_profile_sql(name: str) -> str:
    numeric_expr = (
        f"typed.{name}::DOUBLE" if name in NUMERIC_COLUMNS else "NULL::DOUBLE"
    )
    return f"""
        SELECT batch_id, '{name}' AS column_name, count(*) - count({null_if_missing_sql(name)}) AS missing_count,
               count({null_if_missing_sql(name)}) - count(typed.{name}) AS unreadable_count, count(typed.{name}) AS readable_count,
               count(DISTINCT {null_if_missing_sql(name)}) AS distinct_texts, max(length({null_if_missing_sql(name)}))::INT AS max_length,
               min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
        FROM raw_rows GROUP BY 1"""


BRONZE_COLUMN_PROFILE = statement(
    " UNION ALL ".join(map(_column_profile_sql, TRIP_COLUMNS))
)

BRONZE_SILVER_RECONCILIATION = statement(
    f"""
    SELECT b.trip_id, b.batch_id,
           CASE WHEN NOT valid THEN 'rejected' WHEN count(s.trip_id) > 0 THEN 'loaded'
                WHEN b.batch_id IN (FROM finished_batches) THEN 'lost' ELSE 'pending' END AS status,
           CASE WHEN valid THEN min(s.trip_id) END AS silver_trip_id
    FROM raw_rows b LEFT JOIN trips s ON {same("b.typed", "s")} GROUP BY b.trip_id, b.batch_id, valid"""
)

TRIP_PLAUSIBILITY_CHECKS = statement(
    f"""
    SELECT trip_id, 'no_time' AS check_name FROM trips WHERE pickup_datetime IS NULL OR dropoff_datetime IS NULL
    UNION ALL SELECT trip_id, 'time_order' FROM trips WHERE dropoff_datetime <= pickup_datetime
    UNION ALL SELECT trip_id, 'no_distance' FROM trips WHERE coalesce(trip_distance, 0) <= 0
    UNION ALL SELECT trip_id, 'bad_position' FROM trips WHERE NOT {valid_coordinates_sql("pickup")} OR NOT {valid_coordinates_sql("dropoff")}
    UNION ALL SELECT trip_id, 'no_passenger' FROM trips WHERE passenger_count < 1
    UNION ALL SELECT trip_id, 'unlisted_code' FROM trips
              WHERE payment_type NOT BETWEEN 1 AND 6 OR rate_code_id NOT BETWEEN 1 AND 6
    UNION ALL SELECT trip_id, 'negative_total' FROM trips WHERE total_amount < 0
    UNION ALL SELECT trip_id, 'total_mismatch' FROM differences WHERE difference > 0.005 AND NOT isnan(difference)""",
    differences=f"""
        SELECT trip_id, abs(total_amount - ({each("coalesce(@, 0)", CHARGE_COLUMNS, " + ")})) AS difference FROM trips""",
)

ROUTE_FARE_OUTLIERS = statement(f"""
    SELECT trip_id, fare_amount, median(fare_amount) OVER route AS route_median_fare, count(*) OVER route AS route_trips
    FROM (SELECT *, {grid_cell_sql("pickup", 100, "from_")}, {grid_cell_sql("dropoff", 100, "to_")}
          FROM trips WHERE fare_amount > 0 AND {valid_coordinates_sql("pickup")} AND {valid_coordinates_sql("dropoff")})
    WINDOW route AS (PARTITION BY from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell)
    QUALIFY fare_amount > 2 * route_median_fare""")

LATE_ARRIVAL_REPORT = statement(
    """
    SELECT batch_id, loaded_at, count(*) AS trip_count, count(*) - count(pickup_datetime) AS undated_count,
           if(loaded_at IS NULL, NULL, count(*) FILTER (late)) AS late_count,
           if(loaded_at IS NULL, NULL, count(DISTINCT pickup_datetime::DATE) FILTER (late)) AS late_days,
           if(loaded_at IS NULL, NULL, coalesce(sum(total_amount) FILTER (late), 0)) AS late_revenue,
           if(loaded_at IS NULL, NULL, count(*) FILTER (pickup_datetime > loaded_at)) AS future_count
    FROM (SELECT *, pickup_datetime + INTERVAL 192 HOUR < loaded_at AS late FROM trips LEFT JOIN loads USING (batch_id))
    GROUP BY 1, 2""",
    loads="SELECT batch_id, min(finished_at) AS loaded_at FROM run_log WHERE stage = 'bronze' GROUP BY 1",
)

VENDOR_FEED_GAPS = statement(
    """
    SELECT *, (SELECT count(*) FROM silver_trips other
               WHERE other.vendor_id != gaps.vendor_id AND pickup_datetime > gap_start AND pickup_datetime < gap_end)
              AS other_vendor_trips
    FROM gaps""",
    gaps="""
        SELECT vendor_id, lag(pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY pickup_datetime) AS gap_start,
               pickup_datetime AS gap_end
        FROM silver_trips QUALIFY gap_end > gap_start + INTERVAL 3600 SECOND""",
)

_CHANGED_COLUMNS_SQL = each(
    "CASE WHEN @ IS DISTINCT FROM lag(@) OVER history THEN '@' END"
)

TRIP_VERSION_HISTORY = statement(
    """
    SELECT * REPLACE (if(version_no = 1, NULL, [name FOR name IN changed_columns IF name IS NOT NULL])
           AS changed_columns)
    FROM compared""",
    versions="FROM writes UNION ALL BY NAME FROM trips SEMI JOIN writes USING (trip_id)",
    compared=f"""
        SELECT trip_id, (row_number() OVER history)::INT AS version_no, write_id, written_at AS valid_from,
               lead(written_at) OVER history AS valid_to, total_amount, [{_CHANGED_COLUMNS_SQL}] AS changed_columns
        FROM versions WINDOW history AS (PARTITION BY trip_id ORDER BY written_at NULLS FIRST, write_id)""",
)

_REFUND_JOIN_KEYS = ("vendor_id", *TIMESTAMP_COLUMNS, *PICKUP_COLUMNS, *DROPOFF_COLUMNS)

REFUND_MATCHING = statement(
    f"""
    SELECT r.trip_id AS refund_trip_id, c.trip_id AS charge_trip_id, -r.total_amount AS refund_amount
    FROM numbered r LEFT JOIN numbered c
      ON {same("r", "c", _REFUND_JOIN_KEYS)} AND c.total_amount = -r.total_amount AND c.turn = r.turn
    WHERE r.total_amount < 0""",
    numbered=f"""
        SELECT *, row_number() OVER (PARTITION BY {", ".join(_REFUND_JOIN_KEYS)}, total_amount ORDER BY batch_id, trip_id)
               AS turn
        FROM trips""",
)

SAME_RIDE_GROUPS = statement(
    """
    SELECT node AS trip_id, label AS ride_id, count(*) OVER (PARTITION BY label) AS group_size
    FROM rides QUALIFY group_size > 1""",
    located=f"SELECT trip_id AS node, * FROM trips WHERE pickup_datetime IS NOT NULL AND {valid_coordinates_sql('pickup')}",
    linked=f"""
        SELECT x.node AS a, y.node AS b FROM located x JOIN located y
               ON {same("x", "y", ["vendor_id", *PICKUP_COLUMNS, *TIMESTAMP_COLUMNS])}
        UNION
        SELECT x.node, y.node FROM located x JOIN located y
          ON {same("x", "y", ["vendor_id", *PICKUP_COLUMNS, *DROPOFF_COLUMNS, "trip_distance"])}
         AND abs(epoch_us(x.pickup_datetime) - epoch_us(y.pickup_datetime)) <= 60000000""",
    rides=connected_components_sql("located", "linked"),
)

FACT_KEY_COLLISIONS = statement(f"""
    SELECT vendor_id, pickup_datetime, dropoff_datetime, count(*) AS trip_count,
           count(DISTINCT ({TRIP_COLUMNS_SQL})) AS distinct_trips,
           (sum(count(*)) OVER (PARTITION BY pickup_datetime, dropoff_datetime))::BIGINT AS pair_trip_count
    FROM trips GROUP BY 1, 2, 3 QUALIFY trip_count > 1""")


def _key_audit_sql(table: str, view: str, natural_key: tuple[str, ...]) -> str:
    join_condition = same("t", "k", natural_key)
    return f"""
        SELECT '{table}' AS key_table, (SELECT count(*) FROM {table}) AS key_rows,
               (SELECT count(*) FROM {view}) AS members,
               (SELECT count(*) FROM {view} WHERE key_count > 1) AS doubled_members,
               (SELECT count(*) FROM {view} k ANTI JOIN trips t ON {join_condition}) AS unused_members,
               count(*) FILTER (key_count IS NULL) AS trips_unkeyed,
               count(*) FILTER (key_count = 1) AS trips_keyed_once,
               count(*) FILTER (key_count > 1) AS trips_ambiguous
        FROM trips t LEFT JOIN {view} k ON {join_condition}"""


DIMENSION_KEY_AUDIT = statement(
    f"""
    {_key_audit_sql("pickup_keys", "pickups", PICKUP_COLUMNS)}
    UNION ALL {_key_audit_sql("dropoff_keys", "dropoffs", DROPOFF_COLUMNS)}
    UNION ALL {_key_audit_sql("datetime_keys", "moments", TIMESTAMP_COLUMNS)}""",
    **ISSUED_KEY_VIEWS,
)

_DIFFERING_COLUMNS_SQL = each("CASE WHEN t.@ IS DISTINCT FROM g.@ THEN '@' END")

SILVER_GOLD_RECONCILIATION = statement(
    """
    SELECT trip_id, batch_id, coalesce(fault, if(len(differing) > 0, 'changed', 'equal')) AS status,
           if(status = 'changed', differing, NULL) AS changed_columns, silver_total, gold_total
    FROM compared""",
    resolved="FROM inherited_facts "
    + " ".join(
        f"JOIN inherited_{table} USING ({key})" for table, key in SURROGATE_KEYS.items()
    ),
    compared=f"""
        SELECT coalesce(t.trip_id, f.trip_id) AS trip_id, t.batch_id, t.total_amount AS silver_total,
               f.total_amount AS gold_total, [name FOR name IN [{_DIFFERING_COLUMNS_SQL}] IF name IS NOT NULL] AS differing,
               CASE WHEN t.trip_id IS NULL THEN 'extra' WHEN f.trip_id IS NULL THEN 'missing'
                    WHEN g.trip_id IS NULL THEN 'unresolved' END AS fault
        FROM shown_trips t FULL JOIN inherited_facts f ON t.trip_id = f.trip_id
        LEFT JOIN resolved g ON g.trip_id = f.trip_id""",
)
