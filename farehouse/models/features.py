"""Numeric features available at the start of a trip, kept finite even for invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from farehouse.functions.geo import (
    encode_cell_id,
    is_valid_position,
    grid_cell_columns,
    straight_miles,
)
from farehouse.schema import RATE_CODE_LABELS

# Sentinel cell ID for trips without a valid pickup position. It is neither a real cell nor adjacent to one.
UNKNOWN_CELL_ID = 2**60

WEEKEND_FEATURE = "int(nvl(weekday(pickup_datetime), 0) >= 5)"
TIME_OF_DAY_FEATURES = [
    f"nvl({trig_fn}({harmonic} * day_angle), 0D)"
    for harmonic in (1, 2, 3)
    for trig_fn in ("sin", "cos")
]
RATE_CODE_FEATURES = [
    f"int(rate_code_id = {code})" for code in RATE_CODE_LABELS if code != 1
]


def clamp_sql(expr: str, low: float, high: float) -> str:
    """Return SQL that clamps ``expr`` to ``[low, high]``, mapping null to ``low``."""
    return f"least(greatest({expr}, {low}D), {high}D)"


def with_features(trips: DataFrame) -> DataFrame:
    """Add ``miles``, ``likely_miles``, the time of day as ``day_angle``, and the pickup's grid cell ID as ``place``.

    ``likely_miles`` is the metered distance, or an estimate from the straight-line distance if that is implausibly long.
    """
    features_df = trips.select("*", *grid_cell_columns("pickup", 100)).withColumns(
        {
            "miles": F.expr(clamp_sql("trip_distance", 0, 100)),
            "straight_miles": straight_miles(),
            "day_angle": F.expr(
                "(hour(pickup_datetime) + minute(pickup_datetime) / 60) * pi() / 12"
            ),
            "place": when(
                is_valid_position("pickup"), encode_cell_id("lat_cell", "lon_cell")
            ).otherwise(UNKNOWN_CELL_ID),
        }
    )
    is_implausible = "straight_miles > 0.1D AND miles > 3 * straight_miles + 2"
    return features_df.withColumn(
        "likely_miles", F.expr(f"if({is_implausible}, 1.3D * straight_miles, miles)")
    )
