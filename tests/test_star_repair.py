"""Tests for repairing a star schema whose existing surrogate keys are too many to broadcast."""

from pyspark.sql.functions import floor, when

from farehouse import Star
from farehouse.operators.records import truncate_timestamps
from farehouse.plans import gold, silver
from farehouse.schema import TRIP_COLUMNS
from farehouse.star import (
    DATETIME,
    DIMENSIONS,
    DROPOFF_LOCATION,
    FACT_TABLE,
    PICKUP_LOCATION,
)
from tests.support import assert_rows_equal, make_bronze_df, session_with_low_limits
from tests.test_corrections import make_warehouse_with_silver
from tests.test_star_join import DISTINCT_KEY_TRIPS, count_shuffles_with_column


def capture_writes(warehouse, monkeypatch):
    """Patch ``warehouse.write`` and return a dict that tracks the last DataFrame written to each table."""
    written_dfs, original_write = {}, warehouse.write

    def record_write(table, df, *args, **kwargs):
        written_dfs[table] = df
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(warehouse, "write", record_write)
    return written_dfs


def test_repair_shuffles_trips_and_each_dimension_once(spark, tmp_path, monkeypatch):
    warehouse = make_warehouse_with_silver(
        session_with_low_limits(spark), tmp_path, *DISTINCT_KEY_TRIPS
    )
    silver.promote(warehouse, make_bronze_df(warehouse.spark, {}), 1)
    trips_df = truncate_timestamps(warehouse.read("silver"))
    existing_df = trips_df.filter("pickup_latitude > 2")
    legacy_key = floor("pickup_latitude")
    legacy_star = Star(
        {
            dim.table: existing_df.select(legacy_key.alias(dim.key), *dim.natural)
            for dim in DIMENSIONS
        }
    )
    written_dfs = capture_writes(warehouse, monkeypatch)
    gold.repair_star(warehouse, legacy_star)

    assert count_shuffles_with_column(written_dfs[FACT_TABLE], "trip_id") == 1
    assert [
        count_shuffles_with_column(written_dfs[dim.table], dim.natural[0])
        for dim in DIMENSIONS
    ] == [1] * len(DIMENSIONS)
    joined_df = Star.published(warehouse).join(*DIMENSIONS)
    assert_rows_equal(
        joined_df.select("trip_id", *TRIP_COLUMNS),
        trips_df.select("trip_id", *TRIP_COLUMNS),
    )
    large_dims = DATETIME, PICKUP_LOCATION, DROPOFF_LOCATION
    expected_keys = [
        when(legacy_key > 2, legacy_key.cast("string")).otherwise(dim.key_value())
        for dim in large_dims
    ]
    assert_rows_equal(
        warehouse.read(FACT_TABLE).select("trip_id", *(dim.key for dim in large_dims)),
        trips_df.select("trip_id", *expected_keys),
    )
