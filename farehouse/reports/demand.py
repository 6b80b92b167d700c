"""Demand reports: weekly patterns, peak hours and peak concurrent trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, row_number, when

from farehouse.functions.numbers import sum_money
from farehouse.functions.times import hour_start, seconds_between
from farehouse.operators.ordered import RunningSum, scan_groups


def weekly_patterns(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue and mean duration for all 168 hours of the week, including hours with no trips."""
    seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    duration = when(expr("dropoff_datetime > pickup_datetime"), seconds)
    hourly_stats = trips.groupBy(
        expr("weekday(pickup_datetime) * 24L + hour(pickup_datetime) AS id")
    ).agg(
        expr("count(*) AS trips"),
        sum_money("total_amount").alias("revenue"),
        avg(duration).alias("avg_duration_seconds"),
    )
    return (
        trips.sparkSession.range(0, 7 * 24, numPartitions=1)
        .join(hourly_stats, "id", "left")
        .selectExpr(
            "int(id DIV 24) AS pick_weekday",
            "int(id % 24) AS pick_hour",
            "coalesce(trips, 0) AS trip_count",
            "coalesce(revenue, 0D) AS total_revenue",
            "avg_duration_seconds",
        )
    )


def peak_hours(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each day's ``top_n`` busiest pickup hours and their share of its trips. Ties go to the earlier hour."""
    hourly_counts = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            expr("date(pickup_datetime) AS pickup_date"),
            expr("hour(pickup_datetime) AS pick_hour"),
        )
        .agg(expr("count(*) AS trip_count"))
    )
    day_window = Window.partitionBy("pickup_date")
    return hourly_counts.select(
        "pickup_date",
        row_number()
        .over(day_window.orderBy(desc("trip_count"), "pick_hour"))
        .alias("peak_rank"),
        "pick_hour",
        "trip_count",
        (col("trip_count") / F.sum("trip_count").over(day_window)).alias("day_share"),
    ).filter(f"peak_rank <= {top_n}")


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the maximum number of concurrent trips for each clock hour in which a trip starts.

    Uses a sweep line: each trip emits +1 at pickup and -1 at dropoff, so its cost does not depend on its duration.
    The running sum of these deltas is the number of trips in progress.
    """
    deltas = (
        trips.filter("dropoff_datetime > pickup_datetime")
        .selectExpr(
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (instant, step)"
        )
        .groupBy("instant")
        .agg(expr("sum(step) AS change"), expr("count_if(step > 0) AS started"))
    )
    concurrency = scan_groups(deltas, [], ["instant"], level=RunningSum("change"))
    # The level before a change also counts toward that hour, unless the change falls exactly on the start of the hour.
    peak = expr(
        "max(if(instant > hour_start, greatest(level, level - change), level)) AS peak_under_way"
    )
    by_hour = concurrency.withColumn("hour_start", hour_start("instant")).groupBy(
        "hour_start"
    )
    return by_hour.agg(expr("sum(started) AS trips_started"), peak).filter(
        "trips_started > 0"
    )
