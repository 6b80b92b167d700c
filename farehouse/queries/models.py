"""Queries that train each model on the silver trips and return its results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import anomalies, forecast, hotspots, robust_line, trip_models
from farehouse.sources.tables import read_trips

BACKTEST_WEEK = datetime(2024, 3, 11)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual fares for the three latest batches."""
    return trip_models.predict_fares(read_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual trip durations for the three latest batches."""
    return trip_models.predict_durations(read_trips(spark, data_dir))


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tips for the latest card trips and estimate the unrecorded tips for all cash trips."""
    return trip_models.predict_tips(read_trips(spark, data_dir))


def card_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of card rather than cash payment for each trip in the three latest batches."""
    return trip_models.predict_card_payments(read_trips(spark, data_dir))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per district for the week starting at ``BACKTEST_WEEK``."""
    return forecast.forecast_demand(read_trips(spark, data_dir), BACKTEST_WEEK)


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations into twelve hotspots and return the cluster centers."""
    return hotspots.cluster_pickups(read_trips(spark, data_dir))


def robust_fare_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rate code's base fare and price per mile, using robust regression to limit the effect of meter faults."""
    return robust_line.fit_fare_lines(read_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every trip so that possible meter faults or fraud can be reviewed."""
    return anomalies.score_anomalies(read_trips(spark, data_dir))
