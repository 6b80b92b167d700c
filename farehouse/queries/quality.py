"""Data quality checks on the warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from farehouse.quality import gold, keys, raw, rides, trips
from farehouse.schema import DROPOFF_COLUMNS, PICKUP_COLUMNS, TIMESTAMP_COLUMNS
from farehouse.sources.tables import (
    read_normalized_table,
    read_legacy_star,
    read_table,
    read_trips,
)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column per batch to detect drift in missing values, parse failures and value ranges."""
    return raw.profile_columns(read_table(spark, data_dir, "bronze_trips"))


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every bronze row with silver to detect rows lost by completed runs."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("bronze_trips", "silver_trips", "run_log")
    )
    return raw.reconcile_bronze_with_silver(*tables)


def silver_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver with the legacy star schema to detect missing, extra or mismatched trips."""
    return gold.reconcile_trips_with_star(
        read_trips(spark, data_dir), read_legacy_star(spark, data_dir)
    )


def trip_plausibility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver trips that have valid types but implausible values, with one row per failed check."""
    return trips.find_failed_checks(read_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely overcharges: trips whose fare is more than twice the median for their route."""
    return trips.find_fare_outliers(read_trips(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per batch the trips loaded more than eight days after pickup, with the revenue and days they restate."""
    return trips.summarize_late_arrivals(
        read_trips(spark, data_dir), read_table(spark, data_dir, "run_log")
    )


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a vendor reported no pickups, which may indicate missing deliveries."""
    return trips.find_feed_gaps(read_trips(spark, data_dir))


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each updated trip with its validity interval and changed columns.

    This preserves the history that a last-write-wins upsert discards.
    """
    return rides.build_version_history(
        read_trips(spark, data_dir),
        read_normalized_table(spark, data_dir, "trip_rewrites"),
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the single charge it reverses, keeping unmatched refunds."""
    return rides.match_refunds(read_trips(spark, data_dir))


def same_ride_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group silver rows for the same ride: duplicates, amendments, refunds and resubmissions with clock skew."""
    return rides.group_same_ride_trips(read_trips(spark, data_dir))


def fact_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that would overwrite each other in a fact table keyed by vendor, pickup time and dropoff time."""
    return keys.find_fact_key_collisions(read_trips(spark, data_dir))


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the pickup, dropoff and datetime surrogate key tables against the silver trips."""
    silver = read_trips(spark, data_dir)
    audits = (
        keys.audit_keys(
            silver, read_normalized_table(spark, data_dir, table), natural_key
        ).selectExpr(f"'{table}' AS key_table", "*")
        for table, natural_key in {
            "pickup_keys": PICKUP_COLUMNS,
            "dropoff_keys": DROPOFF_COLUMNS,
            "datetime_keys": TIMESTAMP_COLUMNS,
        }.items()
    )
    return reduce(DataFrame.union, audits)
