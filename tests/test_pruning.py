"""Incremental jobs read and rewrite only the affected files in a warehouse with a year of synthetic trips."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from farehouse import Warehouse, run_load
from farehouse.operators.reconcile import anti_join_large_table
from farehouse.plans.corrections import apply_corrections, merge_writes
from farehouse.plans.daily_summary import build_summary, refresh_summary
from farehouse.streaming import corrections, loads
from farehouse.streaming.runner import replay
from tests.support import (
    assert_rows_equal,
    csv_line,
    get_executed_plan,
    make_bronze_df,
    session_with_low_limits,
    make_trips_df,
    write_csv,
)
from tests.test_corrections import assert_star_matches_full_rebuild

MONTH_PARTITIONED_TABLES = ("bronze", "silver", "fact_table", "datetime_dim")
YEAR_OF_TRIPS = [
    {
        "pickup_datetime": datetime(2023, month, day, 9),
        "pickup_latitude": month + day / 100,
        "dropoff_latitude": day,
    }
    for month in range(1, 13)
    for day in range(1, 11)
]
KNOWN = YEAR_OF_TRIPS[50]
NEW = YEAR_OF_TRIPS[50] | {"pickup_datetime": datetime(2023, 6, 20, 9)}


@pytest.fixture(scope="module")
def small_files(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 5)
    return session


@pytest.fixture(scope="module")
def year_folder(small_files, tmp_path_factory):
    folder = tmp_path_factory.mktemp("year")
    undated_lines = [csv_line(pickup_datetime="NA"), csv_line(pickup_datetime="soon")]
    write_csv(
        folder / "landing" / "year.csv",
        *(csv_line(**trip) for trip in YEAR_OF_TRIPS),
        *undated_lines,
    )
    warehouse = run_load(small_files, folder / "landing", folder / "warehouse")
    build_summary(warehouse, warehouse.read("silver"))
    return folder / "warehouse"


@pytest.fixture
def year(spark, year_folder, tmp_path):
    return Warehouse(spark, shutil.copytree(year_folder, tmp_path / "warehouse"))


@pytest.fixture
def only_june(year, tmp_path):
    """Corrupt every partition except June, so that a scan without partition pruning fails the job."""
    for table in MONTH_PARTITIONED_TABLES:
        partitions = {
            path.name
            for path in (tmp_path / "warehouse" / table).glob("*/pickup_month=*")
        }
        assert partitions == {
            f"pickup_month={month}" for month in (0, *range(202301, 202313))
        }
        for path in (tmp_path / "warehouse" / table).rglob("*.parquet"):
            if path.parent.name != "pickup_month=202306":
                path.write_bytes(b"not Parquet")
    return year


def row_count_deltas(warehouse, year_folder):
    baseline = Warehouse(warehouse.spark, year_folder)
    return [
        warehouse.rows(table) - baseline.rows(table)
        for table in MONTH_PARTITIONED_TABLES
    ]


def test_incremental_load_and_summary_refresh_prune_partitions(
    spark, only_june, year_folder, tmp_path
):
    write_csv(tmp_path / "landing" / "day.csv", csv_line(**KNOWN), csv_line(**NEW))
    warehouse = run_load(
        spark, tmp_path / "landing", only_june.files.folder, incremental=True
    )
    assert row_count_deltas(warehouse, year_folder) == [1, 1, 1, 1]
    assert_rows_equal(
        refresh_summary(warehouse, 2).groupBy("refresh_status").count(),
        [("added", 1), ("unchanged", 121)],
    )


def test_file_stream_prunes_partitions(only_june, year_folder, tmp_path):
    write_csv(tmp_path / "landing" / "day.csv", csv_line(**KNOWN), csv_line(**NEW))
    loads.follow_folder(
        only_june, tmp_path / "landing", to_star=True
    ).awaitTermination()
    assert row_count_deltas(only_june, year_folder) == [1, 1, 1, 1]


def test_bronze_and_silver_streams_prune_partitions(spark, only_june, year_folder):
    bronze_df = make_bronze_df(
        spark,
        *({name: str(value) for name, value in trip.items()} for trip in (KNOWN, NEW)),
    )
    replay(
        bronze_df, lambda stream_df: loads.follow_bronze(only_june, stream_df), drops=1
    )
    june_df = only_june.read("silver", partitions=[202306])
    replay(
        june_df, lambda stream_df: loads.follow_silver(only_june, stream_df), drops=1
    )
    assert row_count_deltas(only_june, year_folder) == [0, 1, 1, 1]


def test_revenue_corrections_read_only_affected_buckets(spark, year, tmp_path):
    trip_id = year.read("silver").first().trip_id
    correction = {
        "trip_id": trip_id,
        "write_id": 1,
        "written_at": datetime(2024, 2, 1),
        "payment_type": 2,
    }
    corrections_df = make_trips_df(spark, correction, table="trip_rewrites")
    (tmp_path / "feed").mkdir()
    stream_df = spark.readStream.schema(corrections_df.schema).parquet(
        str(tmp_path / "feed")
    )
    corrections.follow_revenue(year, stream_df, bucket_rows=20).awaitTermination()

    # Corrupt all of silver and the unaffected buckets, so that reading them fails the job.
    bucket_files = list(
        (tmp_path / "warehouse" / corrections.ORIGINAL_PAYMENTS).rglob("*.parquet")
    )
    unaffected_files = [
        path
        for path in bucket_files
        if trip_id not in pq.read_table(path)["trip_id"].to_pylist()
    ]
    assert len(unaffected_files) == 6
    for path in [
        *unaffected_files,
        *(tmp_path / "warehouse" / "silver").rglob("*.parquet"),
    ]:
        path.write_bytes(b"not Parquet")

    corrections_df.write.mode("append").parquet(str(tmp_path / "feed"))
    corrections.follow_revenue(year, stream_df).awaitTermination()
    assert_rows_equal(
        corrections.corrected_revenue(year),
        [("Cash", 1, 13.3), ("Credit card", 120, 120 * 13.3)],
    )


def test_single_correction_rewrites_one_file_per_affected_table(spark, year):
    tables = (
        "silver",
        "fact_table",
        "datetime_dim",
        "pickup_location_dim",
        "dropoff_location_dim",
    )
    files_before = {table: set(year.read(table).inputFiles()) for table in tables}
    trip_id = year.read("silver").filter("pickup_latitude = 3.01").first().trip_id
    correction = {
        "trip_id": trip_id,
        "write_id": 1,
        "written_at": datetime(2024, 2, 1),
        **NEW,
    }
    apply_corrections(year, make_trips_df(spark, correction, table="trip_rewrites"))

    assert [
        len(files_before[table] - set(year.read(table).inputFiles()))
        for table in tables
    ] == [1, 1, 1, 1, 0]
    assert_rows_equal(
        year.count_rows(tables), [(table, year.rows(table)) for table in tables]
    )
    assert_star_matches_full_rebuild(year)


def test_correction_reuses_unaffected_external_files(spark, tmp_path):
    trips_df = make_trips_df(spark, *({"batch_id": i % 3} for i in range(6)))
    trips_df.coalesce(2).write.partitionBy("batch_id").parquet(
        str(tmp_path / "old trips")
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.adopt({"silver": str(tmp_path / "old trips")})
    correction = {"trip_id": "t0004", "write_id": 1, "written_at": datetime(2024, 2, 1)}
    merge_writes(warehouse, make_trips_df(spark, correction, table="trip_rewrites"))
    assert [part.rows for part in warehouse.parts("silver")] == [5, 1]
    assert_rows_equal(warehouse.read("silver").select(*trips_df.columns), trips_df)


def test_anti_join_prefilters_existing_keys_before_shuffle_when_batch_exceeds_broadcast_limit(
    spark,
):
    session = session_with_low_limits(spark, broadcastRows=100)
    unmatched_df = anti_join_large_table(
        session.range(99_500, 100_500), session.range(100_000), "id", 1000
    )
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(unmatched_df).rpartition("Exchange hashpartitioning")[2]
    )
    assert_rows_equal(unmatched_df, [(i,) for i in range(100_000, 100_500)])
