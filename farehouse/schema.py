"""Trip columns, code lookups, and the schema of every table the library reads or writes."""

from collections.abc import Mapping

TRIP_TYPES = {
    "vendor_id": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "rate_code_id": "int",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
}

TRIP_COLUMNS = tuple(TRIP_TYPES)
INT_COLUMNS = tuple(name for name, dtype in TRIP_TYPES.items() if dtype == "int")
DOUBLE_COLUMNS = tuple(name for name, dtype in TRIP_TYPES.items() if dtype == "double")
NUMERIC_COLUMNS = INT_COLUMNS + DOUBLE_COLUMNS
TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
PICKUP_COLUMNS = ("pickup_latitude", "pickup_longitude")
DROPOFF_COLUMNS = ("dropoff_latitude", "dropoff_longitude")
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)
MONEY_COLUMNS = (*CHARGE_COLUMNS, "total_amount")

# Maps each table column to its header name in the source CSV files.
SOURCE_COLUMN_NAMES = {name: name for name in TRIP_COLUMNS} | {
    "vendor_id": "VendorID",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "rate_code_id": "RatecodeID",
}

# Strings that export tools use to represent null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Labels for the payment codes reported by taxi meters.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD, CASH = 1, 2

# Labels for the rate codes reported by taxi meters.
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Dashboard distance bands and their lower bounds in miles. The next band's lower bound is the inclusive upper bound.
DISTANCE_BANDS = {
    "0-1 mile": 0,
    "1-2 miles": 1,
    "2-5 miles": 2,
    "5-10 miles": 5,
    "10+ miles": 10,
}

CALENDAR_PARTS = ("hour", "day", "month", "year", "weekday")


def _get_column_types(*columns: str) -> dict[str, str]:
    return {name: TRIP_TYPES[name] for name in columns}


def _counts(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "bigint")


_RAW_SCHEMA = {
    "trip_id": "string",
    **dict.fromkeys(TRIP_COLUMNS, "string"),
    "batch_id": "bigint",
}
_SILVER_SCHEMA = {"trip_id": "string", **TRIP_TYPES, "batch_id": "bigint"}
_WRITE_METADATA_SCHEMA = {
    "trip_id": "string",
    "write_id": "bigint",
    "written_at": "timestamp_ntz",
}
_RUN_LOG_SCHEMA = {
    "batch_id": "bigint",
    "stage": "string",
    "finished_at": "timestamp_ntz",
}
_FILE_VERSION_SCHEMA = {"encoded_name": "string", **_counts("size", "modified_millis")}
_CALENDAR_SCHEMA = {
    f"{prefix}_{part}": "int" for prefix in ("pick", "drop") for part in CALENDAR_PARTS
}

INPUT_TABLES = {
    "landing_files": {
        "file_id": "bigint",
        "file_path": "string",
        "delivery": "int",
        "header_line": "string",
    },
    "landing_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "bronze_trips": _RAW_SCHEMA,
    "silver_trips": _SILVER_SCHEMA,
    "trip_rewrites": _WRITE_METADATA_SCHEMA | TRIP_TYPES,
    "pickup_keys": {"pickup_loc_id": "string", **_get_column_types(*PICKUP_COLUMNS)},
    "dropoff_keys": {"dropoff_loc_id": "string", **_get_column_types(*DROPOFF_COLUMNS)},
    "datetime_keys": {"datetime_id": "string", **_get_column_types(*TIMESTAMP_COLUMNS)},
    "run_log": _RUN_LOG_SCHEMA,
    "kpi_responses": {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "stored_fact_table": {
        "row_id": "bigint",
        "trip_id": "string",
        "vendor_id": "int",
        **_counts(
            "datetime_id", "passenger_count_id", "trip_distance_id", "rate_code_dim_id"
        ),
        **_counts("pickup_loc_id", "dropoff_loc_id", "payment_type_id"),
        **_get_column_types("store_and_fwd_flag", *MONEY_COLUMNS),
    },
    "stored_datetime_dim": _counts("row_id", "datetime_id")
    | _get_column_types(*TIMESTAMP_COLUMNS)
    | _CALENDAR_SCHEMA,
    "stored_trip_distance_dim": _counts("row_id", "trip_distance_id")
    | _get_column_types("trip_distance"),
    "stored_pickup_location_dim": _counts("row_id", "pickup_loc_id")
    | _get_column_types(*PICKUP_COLUMNS),
    "stored_dropoff_location_dim": _counts("row_id", "dropoff_loc_id")
    | _get_column_types(*DROPOFF_COLUMNS),
    "stored_code_dims": {
        "row_id": "bigint",
        "table_name": "string",
        "member_id": "bigint",
        "code": "int",
        "label": "string",
    },
}

LOAD_TABLES = {
    "staging": _RAW_SCHEMA,
    "bronze": _RAW_SCHEMA,
    "malformed_lines": {
        "file_name": "string",
        "line_text": "string",
        **_counts("copies", "batch_id"),
    },
    "loaded_files": _FILE_VERSION_SCHEMA,
    "followed_files": _FILE_VERSION_SCHEMA,
    "file_receipts": {
        "file_name": "string",
        **_counts("record_count", "rejected", "reformatted", "new_trips"),
    },
    "rejects": _RAW_SCHEMA | {"errors": "array<string>"},
    "silver": _SILVER_SCHEMA | _WRITE_METADATA_SCHEMA,
    "refused_rows": {
        "table_name": "string",
        "row": "string",
        "reasons": "array<string>",
    },
    "run_log": _RUN_LOG_SCHEMA,
    "table_audit": {
        "batch_id": "bigint",
        "stage": "string",
        "table_name": "string",
        **_counts("rows_read", "rows_written", "rows_stored"),
    },
}

GOLD_TABLES = {
    "fact_table": {
        "trip_id": "string",
        "vendor_id": "int",
        "datetime_id": "string",
        "passenger_count_id": "string",
        "trip_distance_id": "string",
        "rate_code_dim_id": "string",
        "store_and_fwd_flag": "string",
        "pickup_loc_id": "string",
        "dropoff_loc_id": "string",
        "payment_type_id": "string",
        **_get_column_types(*MONEY_COLUMNS),
    },
    "datetime_dim": {
        "datetime_id": "string",
        **_get_column_types(*TIMESTAMP_COLUMNS),
        **_CALENDAR_SCHEMA,
    },
    "passenger_count_dim": {"passenger_count_id": "string", "passenger_count": "int"},
    "trip_distance_dim": {
        "trip_distance_id": "string",
        "trip_distance": "double",
        "distance_category": "string",
        "band_order": "int",
    },
    "rate_code_dim": {
        "rate_code_dim_id": "string",
        "rate_code_id": "int",
        "rate_code_desc": "string",
    },
    "pickup_location_dim": INPUT_TABLES["pickup_keys"],
    "dropoff_location_dim": INPUT_TABLES["dropoff_keys"],
    "payment_type_dim": {
        "payment_type_id": "string",
        "payment_type": "int",
        "payment_type_desc": "string",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
