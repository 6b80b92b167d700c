"""Incremental reports backed by Spark's state store, so a micro-batch's cost depends only on its own rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, hour, lit, window
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.numbers import sum_money
from farehouse.operators.records import normalize_doubles, get_valid_rows, value_digest
from farehouse.operators.upsert import upsert
from farehouse.reports.dashboard import compute_kpis_from_distances, aggregate_totals_by
from farehouse.runtime import materialize
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.runner import start_stream

HOURLY_SUMS = "live_hourly_sums"
LIVE_KPIS = "live_headline"
DEMAND_WINDOWS = "live_demand_windows"


def _aggregate_hourly_sums(df: DataFrame, *extra_group_cols: str) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("trips", "measured", "tipped", "miles")
    )
    return df.groupBy("pick_hour", *extra_group_cols).agg(
        *sum_exprs, sum_money("tips").alias("tips")
    )


def follow_hourly_report(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the sums for ``hourly_report`` from bronze rows, counting each valid trip once.

    A streaming ``dropDuplicates`` would send every duplicate of a trip to one task. An aggregation combines duplicates
    before the shuffle instead. A trip is new if all of its occurrences arrived in the current micro-batch.
    """
    trips = (
        get_valid_rows(raw)
        .filter("pickup_datetime IS NOT NULL")
        .withColumn("arrived", current_timestamp())
    )
    deduplicated_df = trips.groupBy(
        value_digest().alias("digest"),
        hour("pickup_datetime").alias("pick_hour"),
        "trip_distance",
        "tip_amount",
    ).agg(expr("min(arrived) = max(arrived) AS is_new"))

    def update_hourly_sums(batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = batch_df.filter("is_new").selectExpr(
            "pick_hour",
            f"{batch_id}L AS micro_batch",
            "1L AS trips",
            "nvl2(trip_distance, 1L, 0L) AS measured",
            "nvl2(tip_amount, 1L, 0L) AS tipped",
            "trip_distance AS miles",
            "tip_amount AS tips",
        )
        if warehouse.exists(HOURLY_SUMS):
            # Store the latest micro-batch's sums separately from earlier ones, so that replaying it is idempotent.
            previous_df = warehouse.read(HOURLY_SUMS).filter(
                f"micro_batch < {batch_id}"
            )
            metrics_df = metrics_df.unionByName(
                previous_df.withColumn("micro_batch", lit(batch_id - 1))
            )
        warehouse.replace(
            HOURLY_SUMS, _aggregate_hourly_sums(metrics_df, "micro_batch")
        )

    return start_stream(
        warehouse, HOURLY_SUMS, deduplicated_df, update_hourly_sums, every, "update"
    )


def hourly_report(warehouse: Warehouse) -> DataFrame:
    """Return the running trip count, mean distance, mean tip and sum of tips (as ``tip_count``) per pickup hour."""
    return _aggregate_hourly_sums(warehouse.read(HOURLY_SUMS)).selectExpr(
        "pick_hour",
        "trips AS trip_count",
        "try_divide(miles, measured) AS avg_trip_distance",
        "tips AS tip_count",
        "try_divide(tips, tipped) AS avg_tip_amount",
    )


def follow_headline(
    warehouse: Warehouse, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the KPIs from silver rows. The state has one row per distinct distance."""

    def write_kpis(distance_totals_df: DataFrame, _: int) -> None:
        warehouse.replace(LIVE_KPIS, compute_kpis_from_distances(distance_totals_df))

    return start_stream(
        warehouse,
        LIVE_KPIS,
        aggregate_totals_by(normalize_doubles(trips), "trip_distance"),
        write_kpis,
        every,
        "complete",
    )


def follow_demand(
    warehouse: Warehouse, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate silver rows into pickups and passengers per vendor, over one-hour windows sliding every 15 minutes."""
    key_cols = ["vendor_id", "window_start"]
    windows_df = (
        trips.groupBy(
            "vendor_id", window("pickup_datetime", "60 minutes", "15 minutes")
        )
        .agg(expr("count(*) AS trip_count"), expr("sum(passenger_count) AS passengers"))
        .selectExpr(
            "vendor_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "trip_count",
            "passengers",
        )
    )

    def upsert_windows(batch_df: DataFrame, _: int) -> None:
        if warehouse.exists(DEMAND_WINDOWS):
            updates = materialize(batch_df)
            batch_df = upsert(
                warehouse.read(DEMAND_WINDOWS), updates.frame, key_cols, updates.rows
            )
        warehouse.replace(DEMAND_WINDOWS, batch_df)

    return start_stream(
        warehouse, DEMAND_WINDOWS, windows_df, upsert_windows, every, "update"
    )
