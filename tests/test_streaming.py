"""Streaming writes must be idempotent: a micro-batch that was published but not checkpointed reruns after a restart."""

import math
import os
import time
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from farehouse import Warehouse
from farehouse.schema import GOLD_TABLES
from farehouse.streaming import corrections, loads, reports
from farehouse.streaming.runner import replay, start_stream
from tests.support import (
    assert_rows_equal,
    csv_line,
    make_bronze_df,
    make_trips_df,
    write_csv,
)


class CrashAfterPublishWarehouse(Warehouse):
    def publish(self, **parts):
        super().publish(**parts)
        raise ConnectionError("made-up outage")


def crash_and_resume(spark, folder, start_query, source):
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        start_query(
            CrashAfterPublishWarehouse(spark, folder / "warehouse"), source
        ).awaitTermination()
    warehouse = Warehouse(spark, folder / "warehouse")
    start_query(warehouse, source).awaitTermination()
    return warehouse


def run_stream_with_crash(spark, folder, start_query, first_df, second_df):
    """Process ``first_df`` normally, then crash right after publishing ``second_df`` and restart the query."""
    first_df.coalesce(1).write.parquet(str(folder / "feed"))
    stream_df = spark.readStream.schema(first_df.schema).parquet(str(folder / "feed"))
    start_query(Warehouse(spark, folder / "warehouse"), stream_df).awaitTermination()
    second_df.coalesce(1).write.mode("append").parquet(str(folder / "feed"))
    return crash_and_resume(spark, folder, start_query, stream_df)


def writes(spark, *rows):
    records = (
        {
            "trip_id": trip_id,
            "write_id": write_id,
            "written_at": datetime(2024, 2, day),
            **overrides,
        }
        for trip_id, write_id, day, overrides in rows
    )
    return make_trips_df(spark, *records, table="trip_rewrites")


def test_restart_after_bronze_commit_completes_load_to_star(spark, tmp_path):
    Warehouse(spark, tmp_path / "warehouse").ensure(
        "bronze", "staging", "malformed_lines"
    )
    write_csv(
        tmp_path / "landing" / "a.csv",
        csv_line(),
        csv_line(),
        csv_line(vendor_id="two"),
        'x"',
    )
    warehouse = crash_and_resume(
        spark,
        tmp_path,
        partial(loads.follow_folder, to_star=True),
        tmp_path / "landing",
    )
    expected_counts = {
        "bronze": 3,
        "malformed_lines": 1,
        "rejects": 1,
        "silver": 1,
        "fact_table": 1,
    }
    assert {
        table: warehouse.rows(table) for table in expected_counts
    } == expected_counts


def test_trips_and_rejects_are_written_exactly_once(spark, tmp_path):
    second_df = make_bronze_df(
        spark,
        {"trip_id": "copy", "fare_amount": "1e1"},
        {"vendor_id": "2"},
        {"vendor_id": "two"},
    )
    warehouse = run_stream_with_crash(
        spark, tmp_path, loads.follow_bronze, make_bronze_df(spark, {}), second_df
    )
    assert (warehouse.rows("silver"), warehouse.rows("rejects")) == (2, 1)


def test_fact_and_dimension_rows_are_written_exactly_once(spark, tmp_path):
    second_df = make_trips_df(
        spark, {}, *[{"trip_id": "b", "trip_distance": math.nan}] * 2
    )
    warehouse = run_stream_with_crash(
        spark, tmp_path, loads.follow_silver, make_trips_df(spark, {}), second_df
    )
    assert [warehouse.rows(table) for table in GOLD_TABLES] == [2, 1, 1, 2, 1, 1, 1, 1]


def test_hourly_report_deduplicates_trips_across_restarts(spark, tmp_path):
    second_df = make_bronze_df(spark, {"fare_amount": "10.00"}, {"tip_amount": "4"})
    warehouse = run_stream_with_crash(
        spark,
        tmp_path,
        reports.follow_hourly_report,
        make_bronze_df(spark, {}),
        second_df,
    )
    assert_rows_equal(reports.hourly_report(warehouse), [(0, 2, 1.0, 6.0, 3.0)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_far_future_event_time_does_not_close_windows(spark, tmp_path):
    first_df = make_trips_df(spark, {}, {"pickup_datetime": datetime(2037, 1, 1)})
    warehouse = run_stream_with_crash(
        spark,
        tmp_path,
        reports.follow_demand,
        first_df,
        make_trips_df(spark, {"passenger_count": 3}),
    )
    windows_df = warehouse.read(reports.DEMAND_WINDOWS).selectExpr(
        "year(window_end)", "trip_count", "passengers"
    )
    assert_rows_equal(windows_df, [(2024, 2, 4), (2037, 1, 1)] * 4)


def test_small_correction_batch_is_appended_and_merged_on_read(spark, tmp_path):
    first_df = writes(spark, *((str(i), i, 5, {}) for i in range(40)))
    second_df = writes(
        spark, ("0", 50, 4, {"tip_amount": 9.0}), ("1", 51, 5, {"tip_amount": None})
    )
    warehouse = run_stream_with_crash(
        spark, tmp_path, corrections.follow_writes, first_df, second_df
    )
    assert len(warehouse.parts(corrections.LATEST_WRITES)) > 1
    expected = [("1", 51, None), *((str(i), i, 2.0) for i in range(40) if i != 1)]
    assert_rows_equal(
        corrections.read_latest_records(warehouse).select(
            "trip_id", "write_id", "tip_amount"
        ),
        expected,
    )


def test_revenue_correction_retracts_infinite_amount(spark, tmp_path):
    first_df = writes(
        spark,
        ("a", 1, 5, {"total_amount": math.inf}),
        ("b", 2, 5, {}),
        ("c", 3, 5, {"payment_type": 4}),
    )
    second_df = writes(
        spark,
        ("a", 4, 6, {"total_amount": 0.1}),
        ("b", 5, 4, {"payment_type": 3}),
        ("c", 6, 5, {"payment_type": 2}),
    )
    warehouse = run_stream_with_crash(
        spark, tmp_path, corrections.follow_revenue, first_df, second_df
    )
    assert_rows_equal(
        corrections.corrected_revenue(warehouse),
        [("Credit card", 2, 13.4), ("Cash", 1, 13.3)],
    )


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = loads.follow_folder(warehouse, landing_dir, every="200 milliseconds")
    try:
        for vendor_id, filename in enumerate(["1.csv", "2.csv", "_3.csv"], 1):
            write_csv(
                landing_dir / "uploading.part",
                csv_line(),
                csv_line(vendor_id=vendor_id),
            )
            (landing_dir / "uploading.part").rename(landing_dir / filename)
            deadline = time.monotonic() + 120
            while warehouse.rows("silver") < vendor_id and time.monotonic() < deadline:
                query.awaitTermination(0.2)
            assert (warehouse.rows("bronze"), warehouse.rows("silver")) == (
                vendor_id + 1,
                vendor_id,
            )
    finally:
        query.stop()


def test_files_of_any_age_name_and_time_format_are_loaded_once_across_restarts(
    spark, tmp_path
):
    for age_years, filename in enumerate(
        ["a.csv", "late 10:00.csv", "_hidden.csv", None]
    ):
        if filename:
            write_csv(
                tmp_path / "landing" / filename,
                csv_line(pickup_datetime=f"1/{age_years + 1}/2024 9:30"),
            )
            os.utime(
                tmp_path / "landing" / filename,
                (time.time() - age_years * 366 * 86400,) * 2,
            )
        warehouse = Warehouse(spark, tmp_path / "warehouse")
        loads.follow_folder(
            warehouse, tmp_path / "landing", time_formats=["M/d/yyyy H:mm"]
        ).awaitTermination()
    assert_rows_equal(
        warehouse.read("silver").selectExpr("day(pickup_datetime)", "batch_id"),
        [(1, 1), (2, 2), (3, 3)],
    )
    assert warehouse.batches("run_log") == {1, 2, 3}


def test_stream_fails_on_invalid_rows_when_on_error_is_fail(spark, tmp_path):
    write_csv(tmp_path / "landing" / "a.csv", csv_line(), csv_line(vendor_id="two"))
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    with pytest.raises(StreamingQueryException, match="Invalid rows per batch"):
        loads.follow_folder(
            warehouse, tmp_path / "landing", on_error="fail"
        ).awaitTermination()
    assert not warehouse.rows("silver")


def test_replay_splits_duplicate_rows_across_micro_batches(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    batch_sizes = []

    def start_query(stream_df):
        return start_stream(
            warehouse,
            "copies",
            stream_df,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            None,
        )

    replay(spark.range(40).selectExpr("'same' AS value"), start_query)
    assert len(batch_sizes) == 2 and min(batch_sizes) > 0 and sum(batch_sizes) == 40
