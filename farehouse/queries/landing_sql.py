"""DuckDB SQL equivalents of ``queries.landing``. Queries ending in ``_VALUES`` exclude generated IDs."""

from farehouse.queries.sql import TRIP_COLUMNS_SQL, each, same, statement
from farehouse.schema import DROPOFF_COLUMNS, PICKUP_COLUMNS, SOURCE_COLUMN_NAMES

CSV_DIRECTORY_SCAN = statement(f"SELECT {TRIP_COLUMNS_SQL} FROM records")

ARCHIVED_RECORDS = statement(
    f"SELECT file_id, line_no, {TRIP_COLUMNS_SQL} FROM records"
)

_EXPECTED_HEADER_COLUMNS = list(SOURCE_COLUMN_NAMES.values())

LANDING_FILE_REPORT = statement(
    """
    SELECT file_path, record_count IS NOT NULL AS is_trip_file, contents.* EXCLUDE (file_id)
    FROM landing_files LEFT JOIN contents USING (file_id)""",
    contents=f"""
        SELECT f.file_id,
               [name FOR name IN {_EXPECTED_HEADER_COLUMNS} IF NOT list_contains(f.names, name)] AS absent_columns,
               [name FOR name IN f.names IF NOT list_contains({_EXPECTED_HEADER_COLUMNS}, name)] AS extra_columns,
               count(*) FILTER (kind = 'record') AS record_count,
               count(*) FILTER (kind = 'record' AND len(fields) < len(f.names)) AS short_count,
               count(*) FILTER (kind = 'malformed') AS malformed_count,
               count(*) FILTER (kind = 'blank') AS blank_count
        FROM trip_files f LEFT JOIN file_lines USING (file_id) GROUP BY f.file_id, f.names""",
)

MISSING_RECORDS = statement(
    f"SELECT file_id, line_no, {TRIP_COLUMNS_SQL} FROM new_records"
)

RECONCILIATION_STATUS = statement("""
    SELECT file_id, line_no, if(count(trip_id) > 0, 'both', 'left_only') AS status, count(trip_id) AS stored_copies
    FROM delivered LEFT JOIN raw_rows USING (spelling) GROUP BY file_id, line_no""")

_CHANGED_COLUMNS_SQL = each("CASE WHEN d.typed.@ IS DISTINCT FROM b.@ THEN '@' END")

EDITED_RECORD_DETECTION = statement(
    """
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY len(changed_columns), trip_id) = 1
        AND len(changed_columns) > 0""",
    pairs=f"""
        SELECT file_id, line_no, trip_id, [name FOR name IN [{_CHANGED_COLUMNS_SQL}] IF name IS NOT NULL] AS changed_columns,
               b.total_amount AS old_total_amount, d.typed.total_amount AS new_total_amount
        FROM delivered d JOIN typed_rows b
          ON d.typed.pickup_datetime = b.pickup_datetime AND d.typed.dropoff_datetime = b.dropoff_datetime
         AND {same("d.typed", "b", ["vendor_id", *PICKUP_COLUMNS, *DROPOFF_COLUMNS])}
        WHERE d.valid""",
)

INGEST_BRONZE_FIRST_LOAD_VALUES = statement(
    f"SELECT {TRIP_COLUMNS_SQL}, 1::BIGINT AS batch_id FROM records"
)

_NEW_BATCH_SQL = f"SELECT {TRIP_COLUMNS_SQL}, (SELECT coalesce(max(batch_id), 0) + 1 FROM bronze_trips) AS batch_id FROM new_records"

INGEST_BRONZE_INCREMENTAL_VALUES = statement(
    f"SELECT {TRIP_COLUMNS_SQL}, batch_id FROM bronze_trips UNION ALL {_NEW_BATCH_SQL}"
)

BRONZE_DUAL_SINK = statement(_NEW_BATCH_SQL)

# A record is staged by the first delivery that contains its raw values (the `spelling` column).
STAGED_BY_DELIVERY = (
    "FROM delivered QUALIFY delivery = min(delivery) OVER (PARTITION BY spelling)"
)

INGEST_BRONZE_BY_DELIVERY = statement(
    """
    SELECT row_number() OVER (ORDER BY delivery) AS batch_id,
           (SELECT count(*) FROM records r WHERE r.delivery <= run.delivery) AS records_read,
           (SELECT count(*) FROM staged_rows s WHERE s.delivery = run.delivery) AS staged,
           (SELECT count(*) FROM staged_rows s WHERE s.delivery <= run.delivery) AS bronze_rows
    FROM (SELECT DISTINCT delivery FROM landing_files) run""",
    staged_rows=STAGED_BY_DELIVERY,
)

STAGING_RESET = statement(
    f"""
    SELECT {TRIP_COLUMNS_SQL}, (SELECT count(DISTINCT delivery) FROM landing_files) AS batch_id
    FROM ({STAGED_BY_DELIVERY}) WHERE delivery = (SELECT max(delivery) FROM landing_files)"""
)

MALFORMED_LINE_QUARANTINE = statement(
    """
    SELECT file_path, line_text, count(*) AS copies FROM file_lines WHERE kind = 'malformed' GROUP BY ALL"""
)
