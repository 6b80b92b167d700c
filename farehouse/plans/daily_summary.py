"""Summary table with one row per pickup date, refreshed incrementally for each batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when

from farehouse.functions.numbers import sum_money
from farehouse.operators.records import normalize_doubles
from farehouse.operators.upsert import get_last_per_key
from farehouse.plans.history import read_matching_pickup_days
from farehouse.sources.warehouse import Warehouse

TABLE = "daily_summary"


def _select_with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "trip_id",
        "batch_id",
        "date(pickup_datetime) AS pickup_date",
        "trip_distance",
        "total_amount",
    )


def _summarize(dated_trips: DataFrame, version: int) -> DataFrame:
    per_distance = dated_trips.groupBy("pickup_date", "trip_distance").agg(
        expr("count(*) AS trips"),
        sum_money("total_amount").alias("revenue"),
        F.min("batch_id").alias("batch_id"),
    )
    return per_distance.groupBy("pickup_date").agg(
        F.sum("trips").alias("trip_count"),
        sum_money("revenue").alias("total_revenue"),
        avg("trip_distance").alias("avg_distance"),
        F.min("batch_id").alias("first_batch_id"),
        lit(version).alias("version"),
    )


def read_summary(warehouse: Warehouse) -> DataFrame:
    """Return the latest summary row for each pickup date."""
    return get_last_per_key(warehouse.read(TABLE), ["pickup_date"], ["version"])


def build_summary(warehouse: Warehouse, trips: DataFrame) -> None:
    """Overwrite the summary with each day's trip count, revenue and mean of distinct distances."""
    warehouse.replace(
        TABLE, _summarize(_select_with_pickup_date(trips), warehouse.version)
    )


def refresh_summary(warehouse: Warehouse, batch_id: int | None) -> DataFrame:
    """Write a new version of only the pickup dates in silver batch ``batch_id``, including late-arriving ones.

    A mean of distinct values is not additive, so those dates are recomputed from all of their trips. This also makes
    the refresh idempotent. Returns the full summary with each date's ``refresh_status``.
    """
    batch_id_col = lit(batch_id)
    version = warehouse.version
    affected_df = _select_with_pickup_date(
        normalize_doubles(
            read_matching_pickup_days(
                warehouse, "silver", warehouse.read_batches("silver", [batch_id])
            )
        )
    )
    warehouse.publish(append=[warehouse.write(TABLE, _summarize(affected_df, version))])
    status = when(col("version") < version, "unchanged").when(
        col("first_batch_id") == batch_id_col, "added"
    )
    refreshed_df = read_summary(warehouse).withColumn(
        "refresh_status", status.otherwise("restated")
    )
    return refreshed_df.drop("first_batch_id", "version")
