"""Unsupervised trip anomaly detection using robust z-scores.

Each trip is described by a few ratios that are stable for legitimate rides with a working meter. Their median and scale
are estimated per rate code from percentiles, which are robust to the anomalous trips themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, percentile_approx

from farehouse.functions.labels import decode
from farehouse.functions.times import seconds_between
from farehouse.models.features import RATE_CODE_FEATURES, clamp_sql, with_features
from farehouse.models.regression import fit_robust_regression
from farehouse.runtime import materialize
from farehouse.schema import CHARGE_COLUMNS, RATE_CODE_LABELS

# Metric name -> (SQL expression, minimum scale). The minimum stops low-variance metrics from flagging tiny deviations.
# asinh acts as a log transform that also accepts the zero and negative values reported by faulty meters.
ANOMALY_METRICS = {
    "fare": ("asinh(fare_amount) - asinh(expected_fare)", 0.1),
    "speed": ("asinh(10 * trip_distance) - asinh(minutes)", 0.2),
    "detour": ("asinh(2 * trip_distance) - asinh(2 * straight_miles)", 0.15),
    "tip": ("asinh(tip_amount / greatest(abs(fare_amount), 5D))", 0.15),
    "total": (f"asinh(total_amount - ({' + '.join(CHARGE_COLUMNS)}))", 0.25),
}


def _fit_expected_fare(trips: DataFrame) -> str:
    train_df = trips.filter(
        "fare_amount BETWEEN 1 AND 500 AND trip_distance > 0 AND minutes BETWEEN 1 AND 180"
    )
    if train_df.isEmpty():
        return "double(NULL)"
    meter_cols = ["likely_miles", "likely_minutes"]
    features = [
        *meter_cols,
        *(
            f"{rate} * {term}"
            for rate in RATE_CODE_FEATURES
            for term in ("1", *meter_cols)
        ),
    ]
    formula = fit_robust_regression(train_df, "fare_amount", features, usual_error=0.5)
    return f"if(trip_distance IS NULL, NULL, greatest({formula}, 1D))"


def compute_anomaly_metrics(trips: DataFrame) -> DataFrame:
    """Fit the expected fare, then return each trip's ``ANOMALY_METRICS`` and its peer group, ``peers``."""
    minutes = seconds_between("pickup_datetime", "dropoff_datetime") / 60
    likely_minutes = F.expr("if(minutes BETWEEN 0 AND 180, minutes, 4 * likely_miles)")
    features_df = (
        with_features(trips)
        .withColumn("minutes", minutes)
        .withColumn("likely_minutes", likely_minutes)
    )
    return features_df.withColumn(
        "expected_fare", F.expr(_fit_expected_fare(features_df))
    ).select(
        "trip_id",
        coalesce(decode("rate_code_id", RATE_CODE_LABELS), lit("unlisted")).alias(
            "peers"
        ),
        *(
            F.expr(f"float({expr}) AS {name}")
            for name, (expr, _) in ANOMALY_METRICS.items()
        ),
    )


def _robust_z_score(name: str) -> Column:
    """Return a metric's absolute robust z-score, capped so that infinite values get a large finite score."""
    scale = f"greatest((usual_{name}[2] - usual_{name}[0]) / 2, {ANOMALY_METRICS[name][1]}D)"
    return F.expr(clamp_sql(f"abs({name} - usual_{name}[1]) / {scale}", 0, 1000)).alias(
        name
    )


def score_anomalies(trips: DataFrame, review_threshold: float = 6.0) -> DataFrame:
    """Return each trip's ``anomaly_score`` (the norm of its z-scores), ``needs_review`` and, if flagged, ``main_reason``.

    Null metrics are treated as normal; missing values are handled by ``find_failed_checks``.
    """
    metrics_df = materialize(compute_anomaly_metrics(trips)).frame
    percentiles_df = metrics_df.groupBy("peers").agg(
        *(
            percentile_approx(name, [0.16, 0.5, 0.84], 200).alias(f"usual_{name}")
            for name in ANOMALY_METRICS
        )
    )
    # Safe to broadcast: there is one row of percentiles per listed rate code, plus one for all others.
    z_scores_df = metrics_df.join(broadcast(percentiles_df), "peers", "left").select(
        "trip_id", *map(_robust_z_score, ANOMALY_METRICS)
    )
    reason_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in ANOMALY_METRICS)
    return z_scores_df.selectExpr(
        "trip_id",
        f"sqrt({' + '.join(f'{name} * {name}' for name in ANOMALY_METRICS)}) AS anomaly_score",
        f"anomaly_score > {review_threshold} AS needs_review",
        f"if(needs_review, CASE greatest({', '.join(ANOMALY_METRICS)}) {reason_cases} END, NULL) AS main_reason",
    )
