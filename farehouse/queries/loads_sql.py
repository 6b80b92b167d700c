"""DuckDB SQL equivalents of ``queries.loads``. Queries ending in ``_VALUES`` exclude generated IDs."""

from farehouse.queries.dashboard_sql import (
    distance_band_stats_sql,
    headline_kpis_sql,
    hourly,
    payment_revenue_sql,
)
from farehouse.queries.landing_sql import STAGED_BY_DELIVERY
from farehouse.queries.sql import (
    TRIP_COLUMNS_SQL,
    validated_rows_sql,
    each,
    read,
    same,
    star_row_counts_sql,
    statement,
)
from farehouse.schema import DOUBLE_COLUMNS, TIMESTAMP_COLUMNS

WAREHOUSE_FIRST_RUN = statement(f"""
    {star_row_counts_sql("delivered_trips")}
    UNION ALL SELECT 'bronze', count(*) FROM records
    UNION ALL SELECT 'staging', count(*) FROM records
    UNION ALL SELECT 'rejects', count(*) FROM delivered WHERE NOT valid
    UNION ALL SELECT 'silver', count(*) FROM delivered_trips""")

WAREHOUSE_CATCH_UP_RUN = statement(
    f"""
    {star_row_counts_sql("afterwards")}
    UNION ALL SELECT 'bronze', count(*) + (SELECT count(*) FROM bronze_trips) FROM new_records
    UNION ALL SELECT 'staging', count(*) FROM new_records
    UNION ALL SELECT 'rejects', count(*) FROM promoted WHERE NOT valid
    UNION ALL SELECT 'silver', count(*) FROM afterwards""",
    promoted="""
        SELECT typed, valid FROM new_records
        UNION ALL SELECT typed, valid FROM raw_rows ANTI JOIN finished_batches USING (batch_id)""",
    added=f"SELECT typed.* FROM promoted WHERE valid EXCEPT SELECT {TRIP_COLUMNS_SQL} FROM trips",
    afterwards=f"SELECT {TRIP_COLUMNS_SQL} FROM trips UNION ALL FROM added",
)

_RUN_AUDIT_TEMPLATE = """
    SELECT (row_number() OVER (ORDER BY delivery))::INT AS run_no,
           (SELECT count(*) FROM records r WHERE r.delivery {reads} run.delivery) AS records_read,
           (SELECT count(*) FROM staged_rows s WHERE s.delivery = run.delivery) AS staged,
           (SELECT count(*) FROM staged_rows s WHERE s.delivery = run.delivery AND NOT valid) AS rejected,
           (SELECT count(*) FROM first_seen f WHERE f.delivery = run.delivery) AS silver_added,
           (SELECT count(*) FROM staged_rows s WHERE s.delivery <= run.delivery) AS bronze_rows,
           (SELECT count(*) FROM first_seen f WHERE f.delivery <= run.delivery) AS silver_rows,
           (SELECT count(*) FROM first_seen f WHERE f.delivery <= run.delivery) AS fact_rows
    FROM (SELECT delivery FROM landing_files UNION SELECT 'infinity'::DOUBLE) run"""
_RUN_VIEWS = {
    "staged_rows": STAGED_BY_DELIVERY,
    "first_seen": "SELECT min(delivery) AS delivery FROM delivered WHERE valid GROUP BY typed",
}

WAREHOUSE_RUNS_BY_DELIVERY = statement(
    _RUN_AUDIT_TEMPLATE.format(reads="<="), **_RUN_VIEWS
)

WAREHOUSE_INCREMENTAL_RUNS = statement(
    _RUN_AUDIT_TEMPLATE.format(reads="="), **_RUN_VIEWS
)

CSV_TO_DASHBOARD = statement(
    """
    SELECT 'kpi' AS report, 'total_trips' AS label, total_trips::DOUBLE AS value FROM cards
    UNION ALL SELECT 'kpi', 'total_revenue', total_revenue FROM cards
    UNION ALL SELECT 'kpi', 'avg_distance', avg_distance FROM cards
    UNION ALL SELECT 'trips_by_hour', pick_hour::VARCHAR, trip_count FROM by_hour
    UNION ALL SELECT 'tips_by_hour', pick_hour::VARCHAR, tip_count FROM by_hour
    UNION ALL SELECT 'revenue_by_payment', payment_type_desc, total_amount FROM by_payment
    UNION ALL SELECT 'trips_by_distance', distance_category, trip_count FROM by_band""",
    cards=headline_kpis_sql("delivered_trips"),
    by_hour=hourly("delivered_trips"),
    by_payment=payment_revenue_sql("delivered_trips"),
    by_band=distance_band_stats_sql("delivered_trips"),
)


def _appended_trips_sql(source_view: str) -> str:
    return f"""
        SELECT {TRIP_COLUMNS_SQL}, min(batch_id) AS batch_id FROM {source_view} b ANTI JOIN trips s ON {same("b", "s")} GROUP BY ALL"""


APPENDED_TRIPS = statement(_appended_trips_sql("typed_rows"))

BRONZE_TO_SILVER_VALUES = statement(
    f"SELECT {TRIP_COLUMNS_SQL}, batch_id FROM trips UNION ALL {_appended_trips_sql('typed_rows')}"
)

RESUME_STOPPED_LOADS_VALUES = statement(
    _appended_trips_sql("pending"),
    pending="FROM typed_rows ANTI JOIN finished_batches USING (batch_id)",
)

STRICT_BATCH_LOAD = statement(
    """
    SELECT batch_id, if(invalid_count > 0, 'refused', 'loaded') AS status, row_count, invalid_count,
           (SELECT count(*) FROM added WHERE added.batch_id = batches.batch_id) AS silver_added
    FROM batches""",
    batches="""
        SELECT batch_id, count(*) AS row_count, count(*) FILTER (NOT valid) AS invalid_count
        FROM raw_rows GROUP BY 1""",
    added="""
        SELECT min(batch_id) AS batch_id FROM raw_rows JOIN batches USING (batch_id)
        WHERE invalid_count = 0 GROUP BY typed""",
)

STAGES_WITHOUT_INPUT = """
    SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze_trips
    UNION ALL SELECT 'staging', 0
    UNION ALL SELECT unnest(['silver', 'fact_table']), count(*) FROM silver_trips"""

ENSURED_TABLES = """
    SELECT 'bronze' AS table_name, count(*) AS row_count, false AS created FROM bronze_trips
    UNION ALL SELECT 'silver', count(*), false FROM silver_trips
    UNION ALL SELECT unnest(['staging', 'rejects']), 0, true"""

REJECT_QUARANTINE = statement(
    f"SELECT trip_id, {TRIP_COLUMNS_SQL}, batch_id, errors FROM raw_rows WHERE NOT valid"
)

_REPAIRED_COLUMNS_SQL = ", ".join(
    [
        each(
            r"regexp_replace(@, '^ *(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d) *$', '\3-\1-\2 \4') AS @",
            TIMESTAMP_COLUMNS,
        ),
        each(
            r"regexp_replace(@, '^ *(?:[$]([-+.\deE]+)|([-+.\deE]+) miles) *$', '\1\2') AS @",
            DOUBLE_COLUMNS,
        ),
    ]
)

REPLAY_REJECTS = statement(
    f"SELECT trip_id, batch_id, valid AS recovered, {each('CASE WHEN valid THEN typed.@ END AS @')} FROM reread",
    respelled=f"SELECT * REPLACE ({_REPAIRED_COLUMNS_SQL}) FROM bronze_trips ANTI JOIN typed_rows USING (trip_id)",
    reread=validated_rows_sql("respelled"),
)

LOAD_AUDIT = statement(
    """
    SELECT batch_id, count(*) AS rows_read, count(*) FILTER (NOT valid) AS rejected,
           count(*) FILTER (valid) - count(DISTINCT typed) FILTER (valid) AS repeated_in_batch,
           count(DISTINCT typed) FILTER (valid AND known) AS already_stored,
           count(DISTINCT typed) FILTER (valid AND NOT known) AS written
    FROM marked GROUP BY batch_id""",
    marked=f"""
        SELECT batch_id, typed, valid,
               batch_id > min(batch_id) OVER (PARTITION BY valid, typed)
               OR EXISTS (FROM trips s WHERE {same("b.typed", "s")}) AS known
        FROM raw_rows b""",
)

KEYED_UPSERT = statement(
    """
    SELECT corrected.* EXCLUDE (write_id), batch_id, write_id FROM corrected LEFT JOIN silver_trips USING (trip_id)"""
)

SILVER_DEDUP_REWRITE = statement(
    f"""
    SELECT *, count(*) OVER (PARTITION BY {TRIP_COLUMNS_SQL}) AS copies FROM trips
    QUALIFY row_number() OVER (PARTITION BY {TRIP_COLUMNS_SQL} ORDER BY batch_id, trip_id) = 1"""
)

DAILY_SUMMARY_REFRESH = statement(
    """
    SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
           coalesce(sum(total_amount), 0) AS total_revenue,
           avg(DISTINCT trip_distance) AS avg_distance,
           CASE WHEN bool_and(newest) THEN 'added' WHEN bool_or(newest) THEN 'restated'
               ELSE 'unchanged' END AS refresh_status
    FROM (SELECT *, batch_id = max(batch_id) OVER () AS newest FROM trips) GROUP BY 1"""
)

COMPACT_WAREHOUSE = f"""
    SELECT table_name, date_trunc('month', pickup)::DATE AS pickup_month, count(*) AS row_count,
           list_sort(list(DISTINCT batch_id)) AS batch_ids, min(pickup) AS first_pickup, max(pickup) AS last_pickup
    FROM (SELECT 'silver' AS table_name, batch_id, pickup_datetime AS pickup FROM silver_trips
          UNION ALL SELECT 'bronze', batch_id, {read("pickup_datetime", "timestamp_ntz")} FROM bronze_trips)
    GROUP BY 1, 2"""
