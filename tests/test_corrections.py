"""Tests for in-place table updates and their idempotency."""

import math
from dataclasses import replace
from datetime import datetime

import pytest

from farehouse import Warehouse
from farehouse.plans import gold, silver
from farehouse.plans.corrections import apply_corrections, merge_members, merge_writes
from farehouse.plans.daily_summary import build_summary, refresh_summary
from farehouse.quality.keys import check_star_integrity
from farehouse.queries import star
from farehouse.runtime import literal_table
from farehouse.schema import GOLD_TABLES
from farehouse.sources.tables import read_table, read_trips, create_scratch_warehouse
from farehouse.star import PICKUP_LOCATION, Star
from tests.support import assert_rows_equal, make_bronze_df, sorted_rows, make_trips_df


def make_warehouse_with_silver(spark, base_dir, *row_overrides):
    make_trips_df(spark, *row_overrides).write.parquet(str(base_dir / "trips"))
    warehouse = Warehouse(spark, base_dir / "warehouse")
    warehouse.adopt({"silver": str(base_dir / "trips")})
    return warehouse


def assert_star_matches_full_rebuild(warehouse):
    snapshot = Warehouse(warehouse.spark, warehouse.files.folder)
    gold.rebuild_star(warehouse)
    for table in GOLD_TABLES:
        assert snapshot.parts(table) != warehouse.parts(table)
        assert_rows_equal(snapshot.read(table), warehouse.read(table))


def test_corrected_and_extended_star_matches_full_rebuild(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir, silver="silver_trips")
    apply_corrections(warehouse, read_table(spark, awkward_dir, "trip_rewrites"))
    corrected_parts = warehouse.parts("fact_table")
    silver.promote(
        warehouse,
        make_bronze_df(
            spark, {"vendor_id": "55"}, {"pickup_datetime": "2001-01-01 00:00:00"}
        ),
        2,
    )
    gold.extend_star(warehouse)
    new_trip_id = warehouse.read("silver").filter("vendor_id = 55").first().trip_id
    correction = {
        "trip_id": new_trip_id,
        "write_id": 1,
        "written_at": datetime(2024, 2, 1),
        "trip_distance": 77.0,
    }
    apply_corrections(
        warehouse, make_trips_df(spark, correction, table="trip_rewrites")
    )
    *earlier_parts, appended_part, rewritten_part = warehouse.parts("fact_table")
    assert (
        earlier_parts == corrected_parts
        and appended_part.entries == ["pickup_month=200101"]
        and rewritten_part.rows == 1
    )
    assert_star_matches_full_rebuild(warehouse)


def test_extend_star_detects_rewritten_silver(spark, tmp_path):
    warehouse = make_warehouse_with_silver(spark, tmp_path, {}, {})
    gold.extend_star(warehouse)
    silver.deduplicate_silver(warehouse)
    gold.extend_star(warehouse)
    assert warehouse.rows("fact_table") == 1


def test_merge_rewrites_only_affected_parts(spark, tmp_path):
    warehouse = make_warehouse_with_silver(spark, tmp_path, {})
    for vendor_id in "23":
        silver.promote(warehouse, make_bronze_df(spark, {"vendor_id": vendor_id}), 1)
    adopted_part, second_part, third_part = warehouse.parts("silver")
    for part, unchanged_parts in [
        (second_part, [adopted_part, third_part]),
        (adopted_part, [third_part]),
    ]:
        trip_id = warehouse.read_parts("silver", [part]).first().trip_id
        correction = {
            "trip_id": trip_id,
            "write_id": 1,
            "written_at": datetime(2024, 2, 1),
            "vendor_id": 9,
        }
        merge_writes(warehouse, make_trips_df(spark, correction, table="trip_rewrites"))
        assert warehouse.parts("silver")[: len(unchanged_parts)] == unchanged_parts
    assert sorted_rows(warehouse.read("silver").select("vendor_id")) == [
        (3,),
        (9,),
        (9,),
    ]


def test_merge_ignores_late_arriving_stale_write(spark, tmp_path):
    warehouse = make_warehouse_with_silver(
        spark, tmp_path, {"trip_id": "a", "batch_id": 3}
    )
    for write_id, day, tip in [(1, 5, None), (2, 4, 7.0), (1, 5, None)]:
        correction = {
            "trip_id": "a",
            "write_id": write_id,
            "written_at": datetime(2024, 2, day),
            "tip_amount": tip,
        }
        merge_writes(warehouse, make_trips_df(spark, correction, table="trip_rewrites"))
        assert_rows_equal(
            warehouse.read("silver").select(
                "trip_id", "batch_id", "write_id", "tip_amount"
            ),
            [("a", 3, 1, None)],
        )


def test_location_dimension_merge_is_idempotent(spark, awkward_dir):
    warehouse = create_scratch_warehouse(
        spark, awkward_dir, pickup_location_dim="pickup_keys"
    )
    trips_df = read_trips(spark, awkward_dir)
    first_df, second_df = (
        merge_members(warehouse, PICKUP_LOCATION, trips_df).drop("issued_id")
        for _ in range(2)
    )
    assert_rows_equal(second_df, first_df)
    assert_rows_equal(
        warehouse.read("pickup_location_dim"), first_df.drop("trip_count")
    )


def test_existing_surrogate_keys_are_preserved_across_star_updates(
    either_way, tmp_path
):
    warehouse = make_warehouse_with_silver(
        either_way, tmp_path, {}, {"pickup_latitude": 1.0}
    )
    gold.rebuild_star(warehouse)
    existing_members = [
        ("k1", 40.75, -73.98),
        ("k2", 40.75, -73.98),
        *((f"k{n}", float(n), -73.98) for n in range(3, 10)),
    ]
    table = PICKUP_LOCATION.table
    warehouse.publish(
        append=[
            warehouse.write(
                table, literal_table(either_way, GOLD_TABLES[table], existing_members)
            )
        ]
    )

    def assert_keys_preserved(*referenced_keys):
        members = sorted_rows(warehouse.read(table))
        assert set(members) >= {existing_members[0], *existing_members[2:]} and len(
            {member[1:] for member in members}
        ) == len(members)
        foreign_keys = [
            key
            for (key,) in sorted_rows(
                warehouse.read("fact_table").select("pickup_loc_id")
            )
        ]
        assert set(foreign_keys) <= {member[0] for member in members} and [
            key for key in foreign_keys if key[0] == "k"
        ] == [*referenced_keys]

    merge_members(warehouse, PICKUP_LOCATION, warehouse.read("silver"))
    assert_keys_preserved("k1")
    silver.promote(warehouse, make_bronze_df(either_way, {"pickup_latitude": "3"}), 1)
    gold.extend_star(warehouse)
    assert_keys_preserved("k1", "k3")
    correction = {
        "trip_id": "t0000",
        "write_id": 1,
        "written_at": datetime(2024, 2, 1),
        "pickup_latitude": 4.0,
    }
    apply_corrections(
        warehouse, make_trips_df(either_way, correction, table="trip_rewrites")
    )
    assert_keys_preserved("k3", "k4")
    assert_star_matches_full_rebuild(warehouse)
    gold.append_to_star(
        warehouse,
        make_trips_df(either_way, {"trip_id": "late", "pickup_latitude": 5.0}),
        1,
    )
    assert_keys_preserved("k3", "k4", "k5")


def test_integrity_check_counts_each_violation_type(spark):
    valid_star = Star.over(
        make_trips_df(spark, *({"pickup_latitude": float(n // 3)} for n in range(12))),
        *star.DIMENSIONS,
    )
    members_df = valid_star[PICKUP_LOCATION]
    # Inject one duplicate key, two unreferenced members, and a missing member that orphans three fact rows.
    unreferenced_df = literal_table(
        spark, GOLD_TABLES[PICKUP_LOCATION.table], [("a", 8.0, 8.0), ("b", 9.0, 9.0)]
    )
    corrupt_df = (
        members_df.filter("pickup_latitude > 0")
        .union(members_df.filter("pickup_latitude = 1"))
        .union(unreferenced_df)
    )
    report_df = check_star_integrity(
        Star({**valid_star.tables, PICKUP_LOCATION.table: corrupt_df})
    )
    other_dimension_rows = [
        (dimension.table, 1, 0, 0, 0)
        for dimension in star.DIMENSIONS
        if dimension != PICKUP_LOCATION
    ]
    assert_rows_equal(
        report_df, [(PICKUP_LOCATION.table, 5, 1, 2, 3), *other_dimension_rows]
    )


def test_silver_deduplication_is_idempotent(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir, silver="silver_trips")
    first_df, second_df = (silver.deduplicate_silver(warehouse) for _ in range(2))
    assert_rows_equal(warehouse.read("silver"), first_df.drop("copies"))
    assert second_df.filter("copies > 1").isEmpty()


def test_daily_summary_refresh_is_idempotent(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir, silver="silver_trips")
    build_summary(warehouse, read_trips(spark, awkward_dir).filter("batch_id < 7"))
    first_df, second_df = (refresh_summary(warehouse, 7) for _ in range(2))
    assert_rows_equal(second_df, first_df)
