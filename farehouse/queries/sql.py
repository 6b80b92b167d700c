"""SQL fragments for the DuckDB reference queries that the Spark jobs are tested against.

The queries favor simplicity over scalability and compare full values rather than hashes. They share only column
lists, tokens and labels with the Spark code. Each input table is available as a view of the same name.
"""

import re
from collections.abc import Iterable, Mapping

from farehouse.schema import (
    DOUBLE_COLUMNS,
    DROPOFF_COLUMNS,
    INPUT_TABLES,
    INT_COLUMNS,
    NULL_TOKENS,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    PAYMENT_LABELS,
    PICKUP_COLUMNS,
    RATE_CODE_LABELS,
    SOURCE_COLUMN_NAMES,
    TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
    TRIP_TYPES,
)

TRIP_COLUMNS_SQL = ", ".join(TRIP_COLUMNS)

NATURAL_KEYS = {
    "datetime_dim": TIMESTAMP_COLUMNS,
    "passenger_count_dim": ("passenger_count",),
    "trip_distance_dim": ("trip_distance",),
    "payment_type_dim": ("payment_type",),
    "rate_code_dim": ("rate_code_id",),
    "pickup_location_dim": PICKUP_COLUMNS,
    "dropoff_location_dim": DROPOFF_COLUMNS,
}

BAND_ORDER_SQL = """CASE
    WHEN trip_distance <= 0 THEN NULL WHEN trip_distance <= 1 THEN 1 WHEN trip_distance <= 2 THEN 2
    WHEN trip_distance <= 5 THEN 3 WHEN trip_distance <= 10 THEN 4 WHEN trip_distance > 10 THEN 5 END"""
BAND_LABELS_SQL = "['0-1 mile', '1-2 miles', '2-5 miles', '5-10 miles', '10+ miles']"
DISTANCE_BAND_SQL = f"{BAND_LABELS_SQL}[{BAND_ORDER_SQL}]"


def each(
    template: str, columns: Iterable[str] = TRIP_COLUMNS, separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def same(left: str, right: str, columns: Iterable[str] = TRIP_COLUMNS) -> str:
    return each(f"{left}.@ IS NOT DISTINCT FROM {right}.@", columns, " AND ")


def _code_label_sql(column: str, labels: Mapping[int, str]) -> str:
    return (
        f"CASE {column} "
        + " ".join(f"WHEN {code} THEN '{label}'" for code, label in labels.items())
        + " END"
    )


PAYMENT_LABEL_SQL = _code_label_sql("payment_type", PAYMENT_LABELS)
RATE_CODE_LABEL_SQL = _code_label_sql("rate_code_id", RATE_CODE_LABELS)

CALENDAR_COLUMNS_SQL = ", ".join(
    f"""hour({column})::INT AS {prefix}_hour, day({column})::INT AS {prefix}_day, month({column})::INT AS {prefix}_month,
        year({column})::INT AS {prefix}_year, (isodow({column}) - 1)::INT AS {prefix}_weekday"""
    for prefix, column in zip(("pick", "drop"), TIMESTAMP_COLUMNS, strict=True)
)
TRUNCATED_TIMES_SQL = each("date_trunc('second', @) AS @", TIMESTAMP_COLUMNS)


def cleaned(name: str) -> str:
    # Parquet statistics exclude NaN, so DuckDB constant-folds isnan() to false. Check the string form instead.
    return f"CASE WHEN {name}::VARCHAR LIKE '%nan' THEN NULL WHEN {name} = 0 THEN 0 ELSE {name} END AS {name}"


def valid_coordinates_sql(side: str) -> str:
    return f"""coalesce({side}_latitude BETWEEN -90 AND 90 AND {side}_longitude BETWEEN -180 AND 180
        AND NOT ({side}_latitude = 0 AND {side}_longitude = 0), false)"""


def grid_cell_sql(side: str, cells_per_degree: int, prefix: str = "") -> str:
    return f"""floor({side}_latitude * {cells_per_degree})::INT AS {prefix}lat_cell,
        floor({side}_longitude * {cells_per_degree})::INT AS {prefix}lon_cell"""


def format_timestamp_sql(timestamp: str, separator: str) -> str:
    return f"regexp_replace(strftime({timestamp}, '%Y-%m-%d{separator}%H:%M:%S.%f'), '[.]000000$', '')"


def null_if_missing_sql(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {NULL_TOKENS} THEN {expr} END"


def read(expr: str, data_type: str) -> str:
    """Return SQL that parses a string field as ``data_type``, yielding null if it is missing or invalid."""
    if data_type == "string":
        return null_if_missing_sql(expr)
    if data_type == "timestamp_ntz":
        pattern = r" *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *"
        value = f"try_cast(trim({expr}) AS TIMESTAMP)"
        return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND year({value}) > 0 THEN {value} END"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    is_number = rf"regexp_full_match({expr}, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *') AND isfinite({value})"
    if data_type == "int":
        return f"CASE WHEN {is_number} AND {value} = floor({value}) THEN try_cast({value} AS INT) END"
    return f"CASE WHEN {is_number} THEN if({value} = 0, 0, {value}) END"


def validated_rows_sql(table: str) -> str:
    """Select raw rows with their ``typed`` values, parse ``errors`` and normalized deduplication key (``spelling``)."""
    typed_fields = ", ".join(
        f"{name} := {read(name, data_type)}" for name, data_type in TRIP_TYPES.items()
    )
    error_checks = ", ".join(
        f"CASE WHEN typed.{name} IS NULL AND ({name in INT_COLUMNS} OR {null_if_missing_sql(name)} IS NOT NULL) THEN '{name}' END"
        for name in TRIP_COLUMNS
    )
    normalized_values = ", ".join(
        (
            f"coalesce('number ' || {read(name, 'double')}, 'text ' || {null_if_missing_sql(name)}, '')"
            if name in NUMERIC_COLUMNS
            else f"coalesce({null_if_missing_sql(name)}, '')"
        )
        for name in TRIP_COLUMNS
    )
    return f"""
        SELECT *, [name FOR name IN [{error_checks}] IF name IS NOT NULL] AS errors, len(errors) = 0 AS valid
        FROM (SELECT *, struct_pack({typed_fields}) AS typed, [{normalized_values}] AS spelling FROM {table})"""


def star_row_counts_sql(trips: str) -> str:
    """Select the ``table_name`` and ``row_count`` of each of the eight gold tables built from ``trips``."""
    dimension_counts = (
        f"SELECT '{table}', count(*) FROM (SELECT DISTINCT {', '.join(natural_key)} FROM {trips})"
        for table, natural_key in NATURAL_KEYS.items()
    )
    return " UNION ALL ".join(
        [
            f"SELECT 'fact_table' AS table_name, count(*) AS row_count FROM {trips}",
            *dimension_counts,
        ]
    )


def _fields(line: str) -> str:
    field_pattern = '("(?:[^"]|"")*"|[^",]*)'
    return f"""CASE WHEN regexp_full_match({line} || ',', '(?:{field_pattern},)+') THEN
        [if(text LIKE '"%', replace(text[2:-2], '""', '"'), text)
            FOR text IN regexp_extract_all({line} || ',', '{field_pattern},', 1)]
        END"""


_CLEANED_DOUBLES_SQL = ", ".join(map(cleaned, DOUBLE_COLUMNS))
_HEADER_SQL = "nullif(regexp_replace(header_line, '^' || chr(65279), ''), '')"
_ALIGNED_COLUMNS_SQL = ", ".join(
    null_if_missing_sql(f"fields[list_position(names, '{source}')]") + f" AS {name}"
    for name, source in SOURCE_COLUMN_NAMES.items()
)

SURROGATE_KEYS = {
    "datetime_dim": "datetime_id",
    "passenger_count_dim": "passenger_count_id",
    "trip_distance_dim": "trip_distance_id",
    "payment_type_dim": "payment_type_id",
    "rate_code_dim": "rate_code_dim_id",
    "pickup_location_dim": "pickup_loc_id",
    "dropoff_location_dim": "dropoff_loc_id",
}


def _latest_per_key_sql(table: str, key: str, columns: Iterable[str]) -> str:
    """Select the latest row per key from a legacy star table, with doubles normalized and timestamps truncated."""
    source = f"stored_{table}"
    if source not in INPUT_TABLES:
        aliased_columns = (
            f"row_id, member_id AS {key}, code AS {NATURAL_KEYS[table][0]}"
        )
        source = f"(SELECT {aliased_columns} FROM stored_code_dims WHERE table_name = '{table}')"
    normalized = {name: cleaned(name) for name in DOUBLE_COLUMNS} | {
        n: f"date_trunc('second', {n}) AS {n}" for n in TIMESTAMP_COLUMNS
    }
    return f"""
        SELECT {key}, {", ".join(normalized.get(name, name) for name in columns)} FROM {source} WHERE {key} IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY {key})"""


# Shared CTEs in dependency order: each may reference those defined above it.
_VIEWS = {
    "trips": f"SELECT * REPLACE ({_CLEANED_DOUBLES_SQL}) FROM silver_trips",
    "writes": f"SELECT DISTINCT * REPLACE ({_CLEANED_DOUBLES_SQL}) FROM trip_rewrites",
    "winners": """
        FROM writes QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY written_at DESC, write_id DESC) = 1""",
    "corrected": f"""
        SELECT trip_id, {TRIP_COLUMNS_SQL}, write_id FROM winners
        UNION ALL SELECT trip_id, {TRIP_COLUMNS_SQL}, NULL FROM trips ANTI JOIN winners USING (trip_id)""",
    "trip_files": f"""
        SELECT *, coalesce({_fields(_HEADER_SQL)}, []) AS names
        FROM landing_files WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'""",
    "file_lines": f"""
        SELECT *, CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank'
                       WHEN len(fields) <= len(names) THEN 'record' ELSE 'malformed' END AS kind
        FROM (SELECT *, {_fields("line_text")} AS fields FROM landing_lines) JOIN trip_files USING (file_id)""",
    "records": f"SELECT file_id, line_no, delivery, {_ALIGNED_COLUMNS_SQL} FROM file_lines WHERE kind = 'record'",
    "delivered": validated_rows_sql("records"),
    "delivered_trips": "SELECT DISTINCT typed.* FROM delivered WHERE valid",
    "raw_rows": validated_rows_sql("bronze_trips"),
    "typed_rows": "SELECT trip_id, batch_id, typed.* FROM raw_rows WHERE valid",
    "new_records": "FROM delivered ANTI JOIN raw_rows USING (spelling)",
    "finished_batches": "SELECT DISTINCT batch_id FROM run_log WHERE stage = 'silver'",
    "shown_trips": f"SELECT * REPLACE ({TRUNCATED_TIMES_SQL}) FROM trips",
    "inherited_facts": _latest_per_key_sql(
        "fact_table",
        "trip_id",
        ["vendor_id", *SURROGATE_KEYS.values(), "store_and_fwd_flag", *MONEY_COLUMNS],
    ),
    **{
        f"inherited_{table}": _latest_per_key_sql(table, SURROGATE_KEYS[table], columns)
        for table, columns in NATURAL_KEYS.items()
    },
}


def statement(query: str, **views: str) -> str:
    """Build a self-contained statement by prepending the shared and custom ``views`` the query needs as CTEs."""
    ctes = []
    for name, definition in reversed((_VIEWS | views).items()):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS MATERIALIZED ({definition})")
    return f"WITH RECURSIVE {', '.join(ctes)} {query}" if ctes else query
