"""Data quality checks for cleaned, typed trips: implausible values, fare outliers, late arrivals and vendor feed gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, explode, expr, lag, lit, when

from farehouse.functions.geo import ROUTE_COLUMNS, is_valid_position, route_cell_columns
from farehouse.functions.numbers import sum_money
from farehouse.functions.times import hour_start
from farehouse.operators.ordered import RunningSum, exact_medians, scan_groups
from farehouse.operators.skew import lookup_join
from farehouse.runtime import materialize
from farehouse.schema import CHARGE_COLUMNS, PAYMENT_LABELS, RATE_CODE_LABELS


def find_failed_checks(trips: DataFrame) -> DataFrame:
    """Return one row per trip and failed plausibility check. The load does not reject trips that fail these checks."""
    charge_sum_expr = " + ".join(f"nvl({name}, 0D)" for name in CHARGE_COLUMNS)
    failure_conditions = {
        "no_time": expr("pickup_datetime IS NULL OR dropoff_datetime IS NULL"),
        "time_order": expr("dropoff_datetime <= pickup_datetime"),
        "no_distance": expr("trip_distance IS NULL OR trip_distance <= 0"),
        "bad_position": ~(is_valid_position("pickup") & is_valid_position("dropoff")),
        "no_passenger": expr("passenger_count < 1"),
        "unlisted_code": ~(
            col("payment_type").isin(*PAYMENT_LABELS)
            & col("rate_code_id").isin(*RATE_CODE_LABELS)
        ),
        "negative_total": expr("total_amount < 0"),
        "total_mismatch": expr(
            f"nanvl(abs(total_amount - ({charge_sum_expr})), 0D) > 0.005D"
        ),
    }
    failed_checks = array(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return trips.select("trip_id", explode(failed_checks).alias("check_name")).filter(
        "check_name IS NOT NULL"
    )


def find_fare_outliers(trips: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return trips whose fare exceeds ``factor`` times the exact median for the same pickup and dropoff grid cells."""
    valid_trips = trips.filter(
        expr("fare_amount > 0")
        & is_valid_position("pickup")
        & is_valid_position("dropoff")
    )
    route_fares = valid_trips.select("trip_id", "fare_amount", *route_cell_columns())
    medians = materialize(exact_medians(route_fares, ROUTE_COLUMNS, "fare_amount"))
    return (
        lookup_join(
            route_fares, medians.frame, ROUTE_COLUMNS, "inner", table_rows=medians.rows
        )
        .filter(col("fare_amount") > factor * col("median"))
        .selectExpr(
            "trip_id",
            "fare_amount",
            "median AS route_median_fare",
            "value_count AS route_trips",
        )
    )


def summarize_late_arrivals(
    trips: DataFrame, run_log: DataFrame, late_after_hours: int = 192
) -> DataFrame:
    """Count late-arriving trips per batch, along with the revenue and number of days they restate."""
    load_times = (
        run_log.filter("stage = 'bronze'")
        .groupBy("batch_id")
        .agg(expr("min(finished_at) AS loaded_at"))
    )
    is_late = f"pickup_datetime < loaded_at - INTERVAL {late_after_hours} HOURS"
    lateness_metrics = {
        "late_count": expr(f"count_if({is_late})"),
        "late_days": expr(
            f"count(DISTINCT if({is_late}, date(pickup_datetime), NULL))"
        ),
        "late_revenue": sum_money(f"if({is_late}, total_amount, NULL)"),
        "future_count": expr("count_if(pickup_datetime > loaded_at)"),
    }
    pickups = trips.select("trip_id", "batch_id", "pickup_datetime", "total_amount")
    return (
        lookup_join(pickups, load_times, ["batch_id"], table_rows=run_log.count())
        .groupBy("batch_id", "loaded_at")
        .agg(
            expr("count(*) AS trip_count"),
            expr("count_if(pickup_datetime IS NULL) AS undated_count"),
            *(
                when(expr("loaded_at IS NOT NULL"), metric).alias(name)
                for name, metric in lateness_metrics.items()
            ),
        )
    )


def find_feed_gaps(trips: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between a vendor's pickups, and count other vendors' trips during each gap."""
    pickups = trips.filter("pickup_datetime IS NOT NULL").select(
        "trip_id",
        "vendor_id",
        "pickup_datetime",
        hour_start("pickup_datetime").alias("hour"),
    )
    # A gap always crosses an hour boundary, so the per-vendor window only needs each hour's first and last pickup.
    hourly_bounds = pickups.groupBy("vendor_id", "hour").agg(
        expr("min(pickup_datetime) AS gap_end"), expr("max(pickup_datetime) AS last")
    )
    gap_start = (
        lag("last")
        .over(Window.partitionBy("vendor_id").orderBy("hour"))
        .alias("gap_start")
    )
    gaps = materialize(
        hourly_bounds.select("vendor_id", gap_start, "gap_end").filter(
            "gap_end - gap_start > INTERVAL 1 HOUR"
        )
    )

    # A vendor has no trips in its own gap, so the count is a difference of running totals over all vendors. Exact
    # timestamps are only needed in hours where a gap starts or ends; every other hour is aggregated to one row.
    boundary_hours = gaps.frame.select(
        explode(array(hour_start("gap_start"), hour_start("gap_end"))).alias("hour")
    )
    boundary_flags = boundary_hours.distinct().withColumn("is_edge", lit(True))
    flagged_pickups = lookup_join(
        pickups, boundary_flags, ["hour"], table_rows=2 * gaps.rows
    )
    pickup_counts = flagged_pickups.groupBy(
        expr("if(is_edge, pickup_datetime, hour) AS instant")
    ).count()
    running_totals = scan_groups(
        pickup_counts, [], ["instant"], so_far=RunningSum("count")
    )
    return (
        gaps.frame.join(
            running_totals.selectExpr(
                "instant AS gap_start", "so_far AS through_start"
            ),
            "gap_start",
        )
        .join(
            running_totals.selectExpr(
                "instant AS gap_end", "so_far - count AS before_end"
            ),
            "gap_end",
        )
        .selectExpr(
            "vendor_id",
            "gap_start",
            "gap_end",
            "before_end - through_start AS other_vendor_trips",
        )
    )
