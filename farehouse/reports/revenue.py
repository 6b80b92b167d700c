"""Revenue reports: monthly statements, trends, subtotals and KPI history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour, unix_date, when

from farehouse.functions.labels import band_label, decode
from farehouse.functions.numbers import sum_money, round_to_cents
from farehouse.operators.ordered import RunningSum, exact_medians, scan_groups
from farehouse.schema import CARD, CASH, CHARGE_COLUMNS, MONEY_COLUMNS, RATE_CODE_LABELS


def monthly_statement(trips: DataFrame) -> DataFrame:
    """Sum each money column in exact cents by month and rate code, and reconcile totals against itemized charges."""
    month_keys = expr("year(pickup_datetime) AS pick_year"), expr(
        "month(pickup_datetime) AS pick_month"
    )
    statement = trips.groupBy(*month_keys, "rate_code_id").agg(
        decode("rate_code_id", RATE_CODE_LABELS).alias("rate_code_desc"),
        expr("count(*) AS trip_count"),
        *(F.sum(round_to_cents(name)).alias(f"{name}_cents") for name in MONEY_COLUMNS),
    )
    charges_sql = " + ".join(f"{name}_cents" for name in CHARGE_COLUMNS)
    return statement.withColumn(
        "unexplained_cents", expr(f"total_amount_cents - ({charges_sql})")
    )


def revenue_cube(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and tips by vendor, hour, payment type and distance band, with all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the dimensions a row aggregates over: 8, 4, 2 and 1, in that order.
    """
    dimensions = ["vendor_id", "pick_hour", "payment_type", "distance_category"]
    # Pre-aggregate to the finest grain, because the cube expands each input row into sixteen.
    base_totals = (
        trips.withColumns(
            {
                "pick_hour": hour("pickup_datetime"),
                "distance_category": band_label("trip_distance"),
            }
        )
        .groupBy(*dimensions)
        .agg(
            expr("count(*) AS trips"),
            sum_money("total_amount").alias("paid"),
            sum_money("tip_amount").alias("tips"),
        )
    )
    cube = base_totals.cube(*dimensions).agg(
        expr("int(grouping_id()) AS rolled_up"),
        expr("sum(trips) AS trip_count"),
        sum_money("paid").alias("total_revenue"),
        sum_money("tips").alias("total_tips"),
    )
    return cube.select(
        "rolled_up", *dimensions, "trip_count", "total_revenue", "total_tips"
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return each vendor's daily revenue with its running total, seven-day moving average and seven-day lag."""
    daily = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy("vendor_id", expr("date(pickup_datetime) AS pickup_date"))
        .agg(expr("count(*) AS trip_count"), sum_money("total_amount").alias("revenue"))
    )
    # Each window partition has one row per calendar day, regardless of the vendor's trip volume.
    vendor_window = Window.partitionBy("vendor_id").orderBy("day_number")
    revenue = F.sum("revenue")
    trend_columns = {
        "running_revenue": revenue.over(
            vendor_window.rangeBetween(Window.unboundedPreceding, 0)
        ),
        "avg_revenue_7d": revenue.over(vendor_window.rangeBetween(-6, 0)) / 7,
        "revenue_week_before": revenue.over(vendor_window.rangeBetween(-7, -7)),
    }
    return (
        daily.withColumn("day_number", unix_date("pickup_date"))
        .withColumns(trend_columns)
        .drop("day_number")
    )


def fit_distance_fare_regression(trips: DataFrame) -> DataFrame:
    """Return the correlation and least-squares fit of total amount against distance for each rate code."""
    moments = (
        trips.filter("trip_distance > 0 AND total_amount IS NOT NULL")
        .selectExpr("rate_code_id", "trip_distance AS x", "total_amount AS y")
        .groupBy("rate_code_id")
        .agg(
            expr("count(*) AS trip_count"),
            expr("covar_pop(x, y) AS covariance"),
            *(expr(f"avg({axis}) AS mean_{axis}") for axis in "xy"),
            # Detect constant columns with min and max, because rounding error can make their variance nonzero.
            *(
                expr(
                    f"if(min({axis}) < max({axis}), var_pop({axis}), NULL) AS variance_{axis}"
                )
                for axis in "xy"
            ),
        )
    )
    return moments.selectExpr(
        "rate_code_id",
        "trip_count",
        "try_divide(covariance, sqrt(variance_x) * sqrt(variance_y)) AS correlation",
        "try_divide(covariance, variance_x) AS dollars_per_mile",
        "mean_y - try_divide(covariance, variance_x) * mean_x AS base_amount",
    )


def passenger_count_stats(trips: DataFrame) -> DataFrame:
    """Return trip share, mean distance, exact median total and payment type breakdown for each passenger count."""
    stats = trips.groupBy("passenger_count").agg(
        expr("count(*) AS trip_count"),
        expr("avg(trip_distance) AS avg_trip_distance"),
        expr(f"count_if(payment_type = {CARD}) AS card_trips"),
        expr(f"count_if(payment_type = {CASH}) AS cash_trips"),
    )
    medians = exact_medians(trips, ["passenger_count"], "total_amount")
    return stats.join(medians, "passenger_count", "left").select(
        "passenger_count",
        "trip_count",
        (col("trip_count") / trips.selectExpr("count(*)").scalar()).alias("trip_share"),
        "avg_trip_distance",
        expr("median AS median_total_amount"),
        "card_trips",
        "cash_trips",
        expr("trip_count - card_trips - cash_trips AS other_trips"),
    )


def kpi_history(trips: DataFrame) -> DataFrame:
    """Return the cumulative KPIs as of each batch.

    Each distinct distance is counted in the first batch that contains it. Every KPI then derives from running sums,
    which avoids joining trips to all later batches.
    """
    per_distance = trips.groupBy("trip_distance", "batch_id").agg(
        expr("count(*) AS trips"), sum_money("total_amount").alias("revenue")
    )
    is_first_batch = col("batch_id") == F.min("batch_id").over(
        Window.partitionBy("trip_distance")
    )
    deltas = {
        "trips": F.sum("trips"),
        "revenue": sum_money("revenue"),
        "measured": expr("sum(nvl2(trip_distance, trips, 0))"),
        "miles": expr("sum(nvl(trip_distance * trips, 0D))"),
        "distances": count("new_distance"),
        "distinct_miles": expr("sum(nvl(new_distance, 0D))"),
    }
    per_batch = (
        per_distance.withColumn(
            "new_distance", when(is_first_batch, col("trip_distance"))
        )
        .groupBy("batch_id")
        .agg(*(agg_expr.alias(name) for name, agg_expr in deltas.items()))
    )
    return scan_groups(
        per_batch,
        [],
        ["batch_id"],
        **{f"total_{name}": RunningSum(name) for name in deltas},
    ).selectExpr(
        "batch_id",
        "total_trips",
        "total_revenue",
        "total_distances AS distinct_distances",
        "try_divide(total_distinct_miles, total_distances) AS avg_distance",
        "try_divide(total_miles, total_measured) AS avg_distance_per_trip",
    )
