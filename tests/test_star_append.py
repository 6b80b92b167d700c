"""Tests for appending to the star schema when batches are too large to broadcast."""

from farehouse import Star, Warehouse
from farehouse.plans import gold
from farehouse.star import DIMENSIONS, FACT_TABLE
from tests.support import assert_rows_equal, session_with_low_limits, make_trips_df
from tests.test_star_join import count_shuffles_with_column
from tests.test_star_repair import capture_writes


def make_numbered_trips(spark, trip_numbers):
    return make_trips_df(
        spark,
        *({"trip_id": f"t{n}", "pickup_latitude": float(n)} for n in trip_numbers),
    )


def test_append_avoids_shuffling_new_trips_and_deduplicates_overlapping_batches(
    spark, tmp_path, monkeypatch
):
    session = session_with_low_limits(spark)
    warehouse = Warehouse(session, tmp_path)
    written_dfs = capture_writes(warehouse, monkeypatch)
    for new_batch in (range(10), range(10, 20)):
        gold.append_to_star(
            warehouse, make_numbered_trips(session, new_batch), len(new_batch)
        )
        assert count_shuffles_with_column(written_dfs[FACT_TABLE], "total_amount") == 0
    for overlapping_batch in ([*range(18, 30), 19, 25, 25], [*range(32), *range(32)]):
        gold.append_to_star(
            warehouse,
            make_numbered_trips(session, overlapping_batch),
            len(overlapping_batch),
        )
        assert count_shuffles_with_column(written_dfs[FACT_TABLE], "datetime_id") == 0
    for table, expected_df in Star.over(
        make_numbered_trips(session, range(32)), *DIMENSIONS
    ).tables.items():
        assert_rows_equal(warehouse.read(table), expected_df)
