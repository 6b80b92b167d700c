"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse.runtime import literal_table
from farehouse.schema import INPUT_TABLES, SOURCE_COLUMN_NAMES, TRIP_COLUMNS
from farehouse.session import CONFIG_PREFIX

HEADER = ",".join(SOURCE_COLUMN_NAMES.values())

DEFAULT_TRIP = {
    "vendor_id": 1,
    "pickup_datetime": datetime(2024, 1, 1, 0, 10),
    "dropoff_datetime": datetime(2024, 1, 1, 0, 20),
    "passenger_count": 1,
    "trip_distance": 1.0,
    "pickup_longitude": -73.98,
    "pickup_latitude": 40.75,
    "rate_code_id": 1,
    "store_and_fwd_flag": "N",
    "dropoff_longitude": -73.97,
    "dropoff_latitude": 40.76,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 13.3,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def session_with_low_limits(spark: SparkSession, **overrides: int) -> SparkSession:
    """Return a new session whose hot-key and broadcast thresholds are low enough for small inputs to exceed."""
    session = spark.newSession()
    low_limits = {
        "hotKeyRows": 20,
        "broadcastRows": 6,
        "taskEdges": 16,
        "directCandidates": 2,
        "directPairs": 2,
    }
    for name, value in (low_limits | overrides).items():
        session.conf.set(CONFIG_PREFIX + name, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


def make_trips_df(
    spark: SparkSession, *row_overrides: dict, table: str = "silver_trips"
) -> DataFrame:
    """Build a typed DataFrame with one row per dict of overrides to ``DEFAULT_TRIP``."""
    rows = [
        {"trip_id": f"t{n:04d}", "batch_id": 1, **DEFAULT_TRIP, **overrides}
        for n, overrides in enumerate(row_overrides)
    ]
    return literal_table(
        spark,
        INPUT_TABLES[table],
        [[row[name] for name in INPUT_TABLES[table]] for row in rows],
    )


def make_bronze_df(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build a bronze DataFrame with one row per dict of overrides to the stringified ``DEFAULT_TRIP``."""
    string_defaults = {name: str(value) for name, value in DEFAULT_TRIP.items()}
    return make_trips_df(
        spark,
        *(string_defaults | overrides for overrides in row_overrides),
        table="bronze_trips",
    )


def csv_line(**overrides) -> str:
    return ",".join(str((DEFAULT_TRIP | overrides)[name]) for name in TRIP_COLUMNS)


def write_csv(path: Path, *lines: str, header: str = HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table, column_types in INPUT_TABLES.items():
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in column_types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table, []), schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{round(value, 6) + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, regardless of how they were computed."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _values_match(actual, expected) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if actual == 0 == expected:
        return math.copysign(1, actual) >= math.copysign(1, expected)
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
        math.isnan(actual) and math.isnan(expected)
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order.

    Doubles may differ by summation error, but NaN does not match null and -0.0 does not match an expected 0.0.
    """
    actual_rows = sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else sorted_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"\n     got {left}\nexpected {right}"
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]
