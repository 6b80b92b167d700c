"""Tests for joining a stored fact table to dimensions that are too large to broadcast."""

import re
from datetime import datetime

import pyarrow.parquet as pq

from farehouse import Star
from farehouse.functions.keys import pack_key, unpack_key
from farehouse.plans import gold
from farehouse.runtime import literal_table
from farehouse.star import DIMENSIONS, FACT_TABLE, PICKUP_LOCATION
from tests.support import assert_rows_equal, session_with_low_limits, make_trips_df
from tests.test_corrections import make_warehouse_with_silver

DISTINCT_KEY_TRIPS = [
    {
        "pickup_datetime": datetime(2024, 1 + n % 2, 1, n, 0, 0, n % 3),
        "pickup_latitude": n,
        "dropoff_latitude": n,
    }
    for n in range(12)
]


def count_shuffles_with_column(df, column):
    """Count the shuffles in the DataFrame's physical plan whose input includes ``column``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(
        f"{column}#" in columns
        for columns in re.findall(r"\(\d+\) Exchange\nInput (.*)", plan)
    )


def test_fact_table_is_zstd_compressed_and_shuffled_once(spark, tmp_path):
    warehouse = make_warehouse_with_silver(
        session_with_low_limits(spark), tmp_path, *DISTINCT_KEY_TRIPS
    )
    gold.rebuild_star(warehouse)
    assert (
        count_shuffles_with_column(
            Star.published(warehouse).join(*DIMENSIONS), "trip_id"
        )
        == 1
    )
    files = (tmp_path / "warehouse" / FACT_TABLE).rglob("*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}


def test_star_join_matches_plain_left_joins(spark):
    session = session_with_low_limits(spark)
    duplicates = [{"trip_id": "copy"}] * 25 + [
        {"trip_id": None, "pickup_latitude": None, "pickup_longitude": None}
    ] * 2
    valid_star = Star.over(
        make_trips_df(session, *DISTINCT_KEY_TRIPS, *duplicates), *DIMENSIONS
    )
    join_key = PICKUP_LOCATION.key
    # Inject faults: a missing dimension row, a duplicated one, and a null join key in both the fact and the dimension.
    pickup_dim_df = valid_star[PICKUP_LOCATION].filter("NOT pickup_latitude <=> 2")
    duplicate_df = pickup_dim_df.filter("pickup_latitude = 1")
    corrupted_tables = {
        FACT_TABLE: valid_star.fact.unionByName(
            valid_star.fact.filter("trip_id = 't0003'").drop(join_key),
            allowMissingColumns=True,
        ),
        PICKUP_LOCATION.table: pickup_dim_df.union(duplicate_df).unionByName(
            duplicate_df.drop(join_key), allowMissingColumns=True
        ),
    }
    star = Star.stored({**valid_star.tables, **corrupted_tables})
    expected_df = star.fact
    for dim in DIMENSIONS:
        expected_df = expected_df.join(star[dim], dim.key, "left")
    assert_rows_equal(star.join(*DIMENSIONS).select(*expected_df.columns), expected_df)


def test_pack_key_halves_hash_size_and_round_trips_any_key(spark):
    hex_hash = "8F" * 16
    keys = [
        hex_hash,
        f"2024010100_{hex_hash}",
        f"é{hex_hash}",
        hex_hash.lower(),
        hex_hash[1:],
        "Z" * 32,
        "12",
        "012",
        "",
        None,
    ]
    packed_df = literal_table(
        spark, {"key": "string"}, [(key,) for key in keys]
    ).withColumn("packed", pack_key("key"))
    assert_rows_equal(
        packed_df.select("key", unpack_key("packed")), [(key, key) for key in keys]
    )
    assert len(packed_df.first().packed) == 17
