"""Backfills of each streaming job from the input tables, including a stop and restart mid-stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse.queries.star import RESOLVED_COLUMNS
from farehouse.schema import TRIP_COLUMNS
from farehouse.sources.tables import read_archive, read_table, create_scratch_warehouse
from farehouse.star import DIMENSIONS, Star
from farehouse.streaming import corrections, loads, reports
from farehouse.streaming.runner import replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery's CSV files through bronze as they arrive and return the silver table."""
    warehouse = create_scratch_warehouse(spark)
    landing_folder = read_archive(spark, data_dir).restore()
    for delivery in landing_folder.deliveries:
        loads.follow_folder(
            warehouse, landing_folder.deliver(delivery)
        ).awaitTermination()
    return warehouse.read("silver").select("trip_id", *TRIP_COLUMNS)


def stream_promote_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze rows into silver and return the newly added trips."""
    warehouse = create_scratch_warehouse(spark, data_dir, silver="silver_trips")
    replay(
        read_table(spark, data_dir, "bronze_trips"),
        partial(loads.follow_bronze, warehouse),
    )
    return warehouse.read("silver", adopted=False).select("trip_id", *TRIP_COLUMNS)


def stream_star_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stream of silver rows to the star schema and return the fact table joined to every dimension."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        read_table(spark, data_dir, "silver_trips"),
        partial(loads.follow_silver, warehouse),
    )
    return Star.published(warehouse).join(*DIMENSIONS).select(*RESOLVED_COLUMNS)


def stream_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly demand and tip report, updated incrementally from a stream of bronze rows."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        read_table(spark, data_dir, "bronze_trips"),
        partial(reports.follow_hourly_report, warehouse),
    )
    return reports.hourly_report(warehouse)


def stream_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs, updated incrementally from a stream of trips."""
    warehouse = create_scratch_warehouse(spark)
    trips_df = read_table(spark, data_dir, "silver_trips").select(
        "trip_distance", "total_amount"
    )
    replay(trips_df, partial(reports.follow_headline, warehouse))
    return warehouse.read(reports.LIVE_KPIS)


def stream_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and passengers per vendor over one-hour windows that slide every 15 minutes."""
    warehouse = create_scratch_warehouse(spark)
    trips_df = read_table(spark, data_dir, "silver_trips").select(
        "vendor_id", "pickup_datetime", "passenger_count"
    )
    replay(trips_df, partial(reports.follow_demand, warehouse))
    return warehouse.read(reports.DEMAND_WINDOWS)


def stream_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream with late, duplicate and same-timestamp writes and return the latest version of each trip."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        read_table(spark, data_dir, "trip_rewrites"),
        partial(corrections.follow_writes, warehouse),
    )
    return corrections.read_latest_records(warehouse)


def stream_revenue_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by payment type, updated incrementally from a stream of corrections to silver trips."""
    warehouse = create_scratch_warehouse(spark, data_dir, silver="silver_trips")
    replay(
        read_table(spark, data_dir, "trip_rewrites"),
        partial(corrections.follow_revenue, warehouse),
    )
    return corrections.corrected_revenue(warehouse)
