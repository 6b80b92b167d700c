"""Tests for jobs with no SQL equivalent, each checked against the exact result within its error bound."""

import bisect
import math

import numpy as np
import pytest

from farehouse.operators.records import get_valid_rows
from farehouse.queries import (
    analysis,
    analysis_sql,
    landing,
    landing_sql,
    records,
    star_sql,
)
from farehouse.queries.sql import (
    DISTANCE_BAND_SQL,
    TRIP_COLUMNS_SQL,
    statement,
    valid_coordinates_sql,
)
from farehouse.schema import TRIP_COLUMNS
from tests.support import assert_rows_equal, sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_dimension_sizes_are_within_three_percent(spark, data_dir):
    exact = dict(sorted_rows(run_sql(data_dir, star_sql.GOLD_TABLE_SIZES)))
    del exact["fact_table"]
    assert dict(
        sorted_rows(analysis.approx_dimension_sizes(spark, data_dir))
    ) == pytest.approx(exact, rel=0.03)


def test_merged_daily_sketches_estimate_distinct_locations(spark, data_dir):
    query = statement(f"""
        SELECT grain, start, count(*), count(DISTINCT (pickup_latitude, pickup_longitude))
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
                     unnest([pickup_datetime, date_trunc('month', pickup_datetime), NULL])::DATE AS start
              FROM trips WHERE pickup_datetime IS NOT NULL AND {valid_coordinates_sql("pickup")})
        GROUP BY 1, 2""")
    exact = {row[:3]: row[3] for row in sorted_rows(run_sql(data_dir, query))}
    estimated = {
        row[:3]: row[3]
        for row in sorted_rows(
            analysis.approx_location_counts_by_period(spark, data_dir)
        )
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = f"""
        SELECT {DISTANCE_BAND_SQL}, list(total_amount) FROM trips WHERE trip_distance > 0 AND total_amount IS NOT NULL GROUP BY 1"""
    totals_by_band = {
        band: sorted(amounts)
        for band, amounts in sorted_rows(run_sql(data_dir, statement(query)))
    }
    quantiles = sorted_rows(analysis.approx_fare_quantiles(spark, data_dir))
    assert len(quantiles) == 6 * len(totals_by_band)
    for band, percentile, count, amount in quantiles:
        min_rank = bisect.bisect_left(totals_by_band[band], amount) + 1
        max_rank = bisect.bisect_right(totals_by_band[band], amount)
        tolerance = 0.001 * count + 1
        assert count == len(totals_by_band[band]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_known_record_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    is_known = {
        row[:2]: row[2] == "both"
        for row in sorted_rows(run_sql(data_dir, landing_sql.RECONCILIATION_STATUS))
    }
    maybe_known = {
        row[:2]: row[2]
        for row in sorted_rows(landing.approx_known_record_screen(spark, data_dir))
    }
    assert maybe_known.keys() == is_known.keys()
    assert all(maybe_known[key] for key in is_known if is_known[key])
    assert sum(maybe_known.values()) - sum(is_known.values()) <= 0.005 * len(is_known)


def test_cell_ranks_match_exact_pagerank(spark, data_dir):
    flows = sorted_rows(run_sql(data_dir, analysis_sql.ORIGIN_DESTINATION_FLOWS))
    cell_indices = {
        cell: index
        for index, cell in enumerate(
            {flow[start : start + 2] for flow in flows for start in (0, 2)}
        )
    }
    trip_counts = np.zeros((len(cell_indices), len(cell_indices)), int)
    for flow in flows:
        trip_counts[cell_indices[flow[:2]], cell_indices[flow[2:4]]] = flow[4]
    outflow = trip_counts.sum(axis=1)
    inflow = trip_counts.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(cell_indices)) - 0.85 * trip_counts.T / np.maximum(outflow, 1),
        np.ones(len(cell_indices)),
    )
    expected = [
        (
            *cell,
            int(outflow[index]),
            int(inflow[index]),
            float(scores[index] / scores.sum()),
        )
        for cell, index in cell_indices.items()
    ]
    assert_rows_equal(analysis.cell_flow_rank(spark, data_dir), expected)


def test_content_keys_match_if_and_only_if_rows_are_duplicates(spark, data_dir):
    keys = dict(sorted_rows(records.content_keys(spark, data_dir)))
    duplicate_groups = sorted_rows(
        run_sql(
            data_dir,
            statement(f"SELECT list(trip_id) FROM trips GROUP BY {TRIP_COLUMNS_SQL}"),
        )
    )
    assert all(
        len({keys[trip_id] for trip_id in trip_ids}) == 1
        for (trip_ids,) in duplicate_groups
    )
    assert len(set(keys.values())) == len(duplicate_groups)


def test_trips_round_trip_through_text(spark, sample_dir):
    parsed_rows = sorted_rows(
        get_valid_rows(records.trips_as_text(spark, sample_dir), "trip_id")
    )
    assert parsed_rows == sorted_rows(
        records.stored_trips(spark, sample_dir).select("trip_id", *TRIP_COLUMNS)
    )
    assert not any(
        isinstance(value, float) and math.isnan(value)
        for row in parsed_rows
        for value in row
    )
