"""Test the query plan properties that determine whether a job scales to 1000x the data."""

import re

import pytest

from farehouse import Star
from farehouse.models import anomalies
from farehouse.operators.reconcile import new_trips
from farehouse.operators.records import get_valid_rows
from farehouse.queries import analysis, landing, models, quality, records, star
from farehouse.reports import dashboard
from farehouse.sources.tables import read_table, read_trips
from tests.support import assert_rows_equal, get_executed_plan, session_with_low_limits


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that treats every table as too large to broadcast."""
    session = session_with_low_limits(spark, hotKeyRows=50_000)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    session.conf.set("spark.sql.debug.maxToStringFields", 1000)
    return session


def shuffle_keys(df):
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(df))
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_fact_trips_has_no_join_or_shuffle(large, sample_dir):
    assert not re.search(
        "Join|Exchange", get_executed_plan(star.fact_trips(large, sample_dir))
    )


def test_new_trips_shuffles_each_side_once(large, sample_dir):
    valid_df = get_valid_rows(read_table(large, sample_dir, "bronze_trips"), "batch_id")
    assert valid_df._jdf.queryExecution().optimizedPlan().constraints().size() < 100
    assert shuffle_keys(
        new_trips(valid_df, read_table(large, sample_dir, "silver_trips"))
    ) == ["digest", "digest"]


def test_reconciliation_computes_each_digest_once(large, sample_dir):
    assert (
        get_executed_plan(landing.reconciliation_status(large, sample_dir)).count(
            "unhex("
        )
        == 2
    )


def test_hourly_report_prunes_columns_and_avoids_fact_shuffle(spark, sample_dir):
    report_df = dashboard.hourly_stats(
        Star.published(star.build_star_warehouse(spark, sample_dir))
    )
    assert (
        "ReadSchema: struct<datetime_id:string,trip_distance_id:string,tip_amount:double>"
        in get_executed_plan(report_df)
    )
    assert not any("_id" in key for key in shuffle_keys(report_df))


def test_fact_is_preaggregated_before_joining_large_distance_dim(spark, sample_dir):
    session = session_with_low_limits(spark, broadcastRows=5000)
    published_star = Star.published(star.build_star_warehouse(session, sample_dir))
    large_dim_star = Star(
        published_star.tables, {**published_star.rows, "trip_distance_dim": 5001}
    )
    plan_above_fact_scan = get_executed_plan(
        dashboard.hourly_stats(large_dim_star)
    ).partition("FileScan")[0]
    assert "partial_count" in plan_above_fact_scan.rpartition("Exchange")[2]
    for report in (dashboard.hourly_stats, dashboard.distance_bands):
        assert_rows_equal(report(large_dim_star), report(published_star))


@pytest.mark.parametrize(
    "job",
    [
        landing.missing_records,
        records.distinct_records,
        star.fact_trips,
        models.fare_model,
        lambda spark, data_dir: anomalies.compute_anomaly_metrics(
            read_trips(spark, data_dir)
        ),
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, sample_dir, capsys, job):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    job(session, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_top_pickup_locations_uses_partial_window_group_limit(large, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(analysis.top_pickup_locations(large, sample_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        landing.missing_records,
        star.lookup_location_keys,
        star.facts_with_time_and_distance,
        quality.bronze_silver_reconciliation,
        quality.route_fare_outliers,
        quality.refund_matching,
        quality.vendor_feed_gaps,
    ],
)
def test_large_inputs_avoid_broadcasts_cartesian_products_and_python_udfs(
    large, sample_dir, job
):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_executed_plan(job(large, sample_dir))
    )
