"""Reports that use fixed-size sketches where an exact aggregation would shuffle every trip."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    when,
)

from farehouse.functions.geo import is_valid_position
from farehouse.functions.labels import band_label
from farehouse.operators.skew import is_hot_key, key_hash
from farehouse.schema import PICKUP_COLUMNS
from farehouse.session import get_parallelism
from farehouse.star import DIMENSIONS

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8% and counts small sets exactly.
SKETCH_BITS = 14
PERCENTILES = (5, 25, 50, 75, 95, 99)


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size rather than data size, as all partial sketches merge in one place."""
    return df.coalesce(2 * get_parallelism(df.sparkSession))


def _distinct_sketch(*columns: str) -> Column:
    null_safe_args = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return expr(f"hll_sketch_agg(xxhash64({null_safe_args}), {SKETCH_BITS})")


def estimate_dimension_cardinalities(trips: DataFrame) -> DataFrame:
    """Estimate the cardinality of each dimension in a single pass over the trips."""
    estimates = [
        hll_sketch_estimate(_distinct_sketch(*dim.natural)).alias(dim.table)
        for dim in DIMENSIONS
    ]
    return (
        _limit_partitions(trips)
        .agg(*estimates)
        .unpivot([], None, "table_name", "estimated_members")
    )


def daily_position_sketches(trips: DataFrame) -> DataFrame:
    """Return the exact trip count and a mergeable HLL sketch of pickup positions for each pickup date."""
    return (
        trips.filter(is_valid_position("pickup") & expr("pickup_datetime IS NOT NULL"))
        .groupBy(expr("date(pickup_datetime) AS day"))
        .agg(
            expr("count(*) AS trips"),
            _distinct_sketch(*PICKUP_COLUMNS).alias("positions"),
        )
    )


def estimate_positions_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up trip counts and approximate distinct pickup positions by day, month and overall, from sketches alone."""
    periods = daily_sketches.withColumn("month", trunc("day", "month")).rollup(
        "month", "day"
    )
    return periods.agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'all' END AS grain"
        ),
        expr("coalesce(day, month) AS period_start"),
        expr("sum(trips) AS trip_count"),
        expr("hll_sketch_estimate(hll_union_agg(positions)) AS estimated_positions"),
    ).drop("month", "day")


def estimate_total_amount_quantiles(
    trips: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate total amount percentiles per distance band, with a relative rank error of at most ``1 / accuracy``."""
    valid_trips = _limit_partitions(
        trips.filter("trip_distance > 0 AND total_amount IS NOT NULL")
    )
    per_band = valid_trips.groupBy(
        band_label("trip_distance").alias("distance_category")
    ).agg(
        expr("count(*) AS value_count"),
        percentile_approx(
            "total_amount", [percent / 100 for percent in PERCENTILES], accuracy
        ).alias("amounts"),
    )
    by_percentile = explode(map_from_arrays(lit([*PERCENTILES]), "amounts")).alias(
        "percentile", "total_amount"
    )
    return per_band.select("*", by_percentile).select(
        "distance_category", "percentile", "value_count", "total_amount"
    )


def frequent_pickups(trips: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return the exact pickup positions that account for at least ``1 / inverse_support`` of trips with a position.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates, with no false negatives. A second scan
    counts only those candidates, so the millions of rare positions are never shuffled.
    """
    positions = trips.select(*PICKUP_COLUMNS).dropna()
    hashes = _limit_partitions(
        positions.selectExpr(f"{key_hash(PICKUP_COLUMNS)} AS position")
    )
    candidates = hashes.freqItems(
        ["position"], support=1 / (2 * inverse_support)
    ).first()[0]
    group_keys = [
        when(is_hot_key(PICKUP_COLUMNS, candidates), col(name)).alias(name)
        for name in PICKUP_COLUMNS
    ]
    counts = positions.groupBy(*group_keys).agg(expr("count(*) AS estimated_trips"))
    # The unpartitioned window is small: one row per candidate, plus one for all other positions combined.
    with_total = counts.withColumn(
        "total_trips", F.sum("estimated_trips").over(Window.partitionBy())
    )
    return with_total.filter(
        f"pickup_latitude IS NOT NULL AND estimated_trips * {inverse_support} >= total_trips"
    )
