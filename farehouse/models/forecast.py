"""Week-ahead forecast of hourly pickups for each district-sized grid cell.

Hourly counts per cell are noisy, so each of the 168 hour-of-week slots is averaged over all past weeks and shrunk
towards a prior: the cell's volume times the citywide weekly seasonality. Slots with fewer trips are shrunk more. Older
weeks are down-weighted, as are weeks with lower volume than recent ones, such as holidays and outages.
"""

import statistics
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    try_divide,
    when,
)

from farehouse.functions.geo import is_valid_position, grid_cell_columns
from farehouse.functions.times import hour_start
from farehouse.operators.skew import lookup_join
from farehouse.runtime import literal_table, materialize

HOURS_PER_WEEK = 168
CELL_COLUMNS = ("lat_cell", "lon_cell")

# Expected trip count at which a slot's own history and the citywide prior have equal weight.
SMOOTHING_PRIOR_TRIPS = 20


def _compute_week_weights(
    history_df: DataFrame, half_life_weeks: float
) -> tuple[dict[int, float], float]:
    """Return the weight of each non-empty week, and the effective number of typical weeks they add up to."""
    totals = dict(history_df.groupBy("week").agg(F.sum("trips")).collect())
    recent_weeks = sorted(totals, reverse=True)[:3]
    baseline = statistics.median_low([totals[week] for week in recent_weeks] or [1])
    volume_ratios = {
        week: min(1.0, trip_count / baseline) for week, trip_count in totals.items()
    }
    weights = {
        week: 0.5 ** ((recent_weeks[0] - week) / half_life_weeks) * ratio**2
        for week, ratio in volume_ratios.items()
    }
    return (
        weights,
        sum(weights[week] * volume_ratios[week] for week in sorted(totals)) or 1.0,
    )


def _count_by_slot(
    trips: DataFrame, start_sql: str, cells_per_degree: int
) -> DataFrame:
    """Count trips by cell, ``week`` (0 from ``start_sql``, negative before it) and hour-of-week ``slot``."""
    offset = f"((hour - {start_sql}) DIV INTERVAL 1 HOUR)"
    return (
        trips.filter(
            is_valid_position("pickup")
            & expr(f"pickup_datetime < {start_sql} + INTERVAL {HOURS_PER_WEEK} HOURS")
        )
        .select(
            *grid_cell_columns("pickup", cells_per_degree),
            hour_start("pickup_datetime").alias("hour"),
        )
        .selectExpr(
            *CELL_COLUMNS,
            f"floor({offset} / {HOURS_PER_WEEK}) AS week",
            f"int(pmod({offset}, {HOURS_PER_WEEK})) AS slot",
        )
        .groupBy(*CELL_COLUMNS, "week", "slot")
        .agg(expr("count(*) AS trips"))
    )


def _aggregate_slot_history(
    counts_df: DataFrame, weights: dict[int, float]
) -> DataFrame:
    """Aggregate by cell and slot: the weighted history (``seen``) and the counts for the forecast and previous weeks."""
    weights_df = literal_table(
        counts_df.sparkSession, {"week": "bigint", "weight": "double"}, weights.items()
    )
    counts_df = lookup_join(counts_df, weights_df, ["week"], table_rows=len(weights))
    past_weeks = collect_list(when(col("week") < 0, struct("trips", "weight")))
    slots_df = counts_df.groupBy(*CELL_COLUMNS, "slot").agg(
        expr("sum(if(week = 0, trips, 0)) AS actual_trips"),
        expr("sum(if(week = -1, trips, 0)) AS trips_week_before"),
        sort_array(past_weeks, asc=False).alias("past"),
    )
    # Cap one-off spikes at slightly above the slot's second-highest weekly count.
    peak_week = "get(past, 0)"
    second_highest = "nvl(get(past, 1).trips, 0)"
    excess = f"nvl({peak_week}.weight * greatest({peak_week}.trips - {second_highest} - 3 * sqrt({second_highest} + 1), 0), 0)"
    weighted_sum = (
        "aggregate(past, 0D, (total, week) -> total + week.weight * week.trips)"
    )
    return slots_df.withColumn(
        "seen", expr(f"{weighted_sum} - {excess}" if len(weights) > 1 else weighted_sum)
    )


def forecast_demand(
    trips: DataFrame,
    cutoff: datetime,
    half_life_weeks: float = 13,
    cells_per_degree: int = 20,
) -> DataFrame:
    """Forecast the 168 hours from ``cutoff``, which must be on the hour, for every cell with an earlier pickup.

    Uses all trips before the cutoff and no others. Rows include the actual and previous-week counts for comparison.
    """
    start_sql = f"TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    counts_df = materialize(_count_by_slot(trips, start_sql, cells_per_degree)).frame
    weights, effective_weeks = _compute_week_weights(
        counts_df.filter("week < 0"), half_life_weeks
    )
    slots_df = _aggregate_slot_history(counts_df, weights)

    # One row per hour-of-week slot, so the unpartitioned window and the broadcast hold at most 168 rows.
    citywide_df = slots_df.groupBy("slot").agg(F.sum("seen").alias("seen"))
    seasonality_df = citywide_df.select(
        "slot",
        try_divide("seen", F.sum("seen").over(Window.partitionBy())).alias("share"),
    )

    cells_df = counts_df.filter("week < 0").select(*CELL_COLUMNS).distinct()
    grid_df = cells_df.selectExpr(
        *CELL_COLUMNS, f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
    )
    filled_df = (
        grid_df.join(slots_df, [*CELL_COLUMNS, "slot"], "left")
        .join(broadcast(seasonality_df), "slot", "left")
        .fillna(0)
    )
    expected = col("share") * F.sum("seen").over(Window.partitionBy(*CELL_COLUMNS))
    smoothed_ratio = (col("seen") + SMOOTHING_PRIOR_TRIPS) / (
        expected + SMOOTHING_PRIOR_TRIPS
    )
    return filled_df.select(
        *CELL_COLUMNS,
        expr(f"{start_sql} + INTERVAL 1 HOUR * slot AS hour_start"),
        "actual_trips",
        "trips_week_before",
        (expected * smoothed_ratio / effective_weeks).alias("forecast_trips"),
    )
