"""Per-group Huber regression by iterative aggregation and refinement (after Park and Klabjan, 2016).

Each iteration bins the points finely around the current line and keeps each bin's centroid and weight. This reduces a
group of any size to a bounded summary, on which the next line is fitted. The loss is convex, so the optimal loss on the
centroids is a lower bound for that on the points: a group has converged when its loss is provably close to that bound.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.skew import lookup_join
from farehouse.operators.upsert import get_first_per_key
from farehouse.runtime import materialize, ship_package
from farehouse.schema import to_ddl

# Abort after this many consecutive iterations in which no group converges and the optimality gap does not shrink.
MAX_STALLED_ITERATIONS = 5


class FitStalledError(ArithmeticError):
    """Raised when a group's fit cannot be proven to be within tolerance of the optimum."""


def fit_weighted_huber(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Return the intercept, slope and a lower bound on the optimal mean loss, using IRLS from the zero line."""
    x_scale = np.abs(x).max() or 1.0
    x, fitted = x / x_scale, np.zeros_like(y)
    for _ in range(5000):
        irls_weights = weights / np.maximum(np.abs(y - fitted), 1)
        mean_x = np.average(x, weights=irls_weights)
        mean_y = np.average(y, weights=irls_weights)
        variance = np.sum(irls_weights * (x - mean_x) ** 2)
        slope = (
            np.sum(irls_weights * (x - mean_x) * (y - mean_y)) / variance
            if variance
            else 0.0
        )
        previous = fitted
        fitted = mean_y + slope * (x - mean_x)
        max_change = np.abs(fitted - previous).max()
        if max_change < 1e-5:
            break
    abs_residual = np.abs(y - fitted)
    loss = np.average(
        np.where(
            abs_residual > 1, abs_residual - 0.5, np.minimum(abs_residual, 1) ** 2 / 2
        ),
        weights=weights,
    )
    # By duality, the last step's largest change in a fitted value (``max_change``) bounds the remaining improvement.
    return (
        mean_y - slope * mean_x,
        slope / x_scale,
        (loss * (1 - max_change) - max_change**2 / 2) / (1 + max_change),
    )


def _refit_line(bins: pd.DataFrame) -> pd.DataFrame:
    intercept_delta, slope_delta, lower_bound = fit_weighted_huber(
        *(bins[name].to_numpy(float) for name in ("x", "residual", "points"))
    )
    num_points = bins["points"].sum()
    return bins.loc[:0, ["group", "centre", "spread", "intercept", "slope"]].assign(
        points=num_points,
        mean_loss=bins["loss"].sum() / num_points,
        shift=intercept_delta,
        turn=slope_delta,
        floor=lower_bound,
    )


def _init_lines_from_quartiles(points_df: DataFrame) -> DataFrame:
    quartiles = (
        F.expr(f"percentile_approx({axis}, array(0.25, 0.5, 0.75), 100) AS {axis}s")
        for axis in "xy"
    )
    return (
        points_df.groupBy("group")
        .agg(*quartiles, F.expr("max(x) - min(x) AS reach"))
        .where("reach > 0")
        .selectExpr(
            "group",
            "ys",
            "xs[1] AS centre",
            "if(xs[2] > xs[0], xs[2] - xs[0], reach) AS spread",
        )
        .withColumn("slope", F.expr("(ys[2] - ys[0]) / spread"))
        .selectExpr(
            "group", "centre", "spread", "ys[1] - slope * centre AS intercept", "slope"
        )
    )


def _bin_by_residual(
    points_df: DataFrame, lines_df: DataFrame, line_count: int
) -> DataFrame:
    """Return one row per bin with its group's line and the count, centroid and exact loss of its points."""
    # Bins widen with distance from the line and from the median x. Clipping limits them to about 2000 by 300 per group.
    bins = [
        F.expr(f"floor({bins_per_unit} * greatest(-20D, least(20D, asinh({expr}))))")
        for expr, bins_per_unit in (("residual", 50), ("(x - centre) / spread", 8))
    ]
    return (
        lookup_join(points_df, lines_df, ["group"], "inner", table_rows=line_count)
        .withColumn("residual", F.expr("y - intercept - slope * x"))
        .groupBy(*lines_df.columns, *bins)
        .agg(
            F.expr("count(*) AS points"),
            F.expr("avg(x) AS x"),
            F.expr("avg(residual) AS residual"),
            F.expr(
                "sum(if(abs(residual) > 1, abs(residual) - 0.5D, residual * residual / 2)) AS loss"
            ),
        )
        .select(*lines_df.columns, "points", "x", "residual", "loss")
    )


def fit_huber_lines(points_df: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Fit a line per ``group`` of finite ``(x, y)`` points, returning its ``points`` count, coefficients and ``mean_loss``.

    Groups with fewer than two distinct x values are dropped. The loss is Huber's with delta 1. Every returned line is
    proven to be within ``tolerance`` of the optimum; if that cannot be established, ``FitStalledError`` is raised.
    """
    double_cols = (
        "centre",
        "spread",
        "intercept",
        "slope",
        "mean_loss",
        "shift",
        "turn",
        "floor",
    )
    schema = to_ddl(
        {"group": dict(points_df.dtypes)["group"], "points": "bigint"}
        | dict.fromkeys(double_cols, "double")
    )
    can_improve = f"mean_loss > floor * {1 + tolerance}D + {tolerance / 10}D"
    gap = F.expr(f"sum(if({can_improve}, log1p(mean_loss - floor), 0D))")

    ship_package(points_df.sparkSession)
    initial_lines = materialize(_init_lines_from_quartiles(points_df))
    lines_df = initial_lines.frame
    num_unconverged = initial_lines.rows
    candidate_dfs = []
    best_gap, stalled_iterations = math.inf, 0
    while True:
        refit_df = (
            _bin_by_residual(points_df, lines_df, num_unconverged)
            .groupBy("group")
            .applyInPandas(_refit_line, schema)
        )
        result = materialize(
            refit_df, unfinished=F.expr(f"count_if({can_improve})"), gap=gap
        )
        candidate_dfs.append(
            result.frame.select("group", "points", "intercept", "slope", "mean_loss")
        )
        if not result.metrics["unfinished"]:
            break
        made_progress = (
            result.metrics["unfinished"] < num_unconverged
            or result.metrics["gap"] < 0.99 * best_gap
        )
        stalled_iterations = 0 if made_progress else stalled_iterations + 1
        num_unconverged = result.metrics["unfinished"]
        best_gap = min(best_gap, result.metrics["gap"])
        if stalled_iterations == MAX_STALLED_ITERATIONS:
            raise FitStalledError(
                f"{num_unconverged} lines are still not within {tolerance} of their bound"
            )
        lines_df = result.frame.where(can_improve).selectExpr(
            "group",
            "centre",
            "spread",
            "intercept + shift AS intercept",
            "slope + turn AS slope",
        )
    return get_first_per_key(
        reduce(DataFrame.union, candidate_dfs), ["group"], ["mean_loss"]
    )


def fit_fare_lines(trips: DataFrame) -> DataFrame:
    """Estimate each rate code's base fare and price per mile, robust to outlier fares."""
    points_df = trips.selectExpr(
        "trip_id", "rate_code_id AS group", "trip_distance AS x", "fare_amount AS y"
    )
    lines_df = fit_huber_lines(
        points_df.where("x > 0 AND y > 0 AND greatest(x, y) < double('inf')")
    )
    return lines_df.toDF(
        "rate_code_id", "trip_count", "base_fare", "fare_per_mile", "mean_loss"
    )
