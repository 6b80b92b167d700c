"""Jobs for the dashboard's KPI cards and charts, both combined and individually."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.numbers import sum_money
from farehouse.functions.parsing import parse_formatted_number
from farehouse.queries.star import build_star_warehouse
from farehouse.reports import dashboard
from farehouse.sources.tables import read_table, read_trips, create_scratch_warehouse
from farehouse.star import DATETIME, DISTANCE, PAYMENT_TYPE, Star, facts, star_tables


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, register its tables as SQL views, and return the data for all six charts in long format."""
    star = Star.published(build_star_warehouse(spark, data_dir))
    star.create_views()
    return dashboard.build_chart_datasets(star)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and distance dimension, and return their KPIs as numbers, display strings and JSON."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.publish(
        replace=warehouse.write_all(
            star_tables(read_trips(spark, data_dir), [DISTANCE])
        )
    )
    kpis = dashboard.compute_kpis(Star.published(warehouse))
    return dashboard.with_formatted_kpis(kpis.drop("distinct_distances"))


def hourly_trip_and_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, mean distance, total tips and mean tip for each hour of the day."""
    return dashboard.hourly_stats(
        Star.over(read_trips(spark, data_dir), DATETIME, counted=[DISTANCE])
    )


def hourly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the two hourly trip charts: trip count and mean distance."""
    return hourly_trip_and_tip_stats(spark, data_dir).select(
        "pick_hour", "trip_count", "avg_trip_distance"
    )


def hourly_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the two hourly tip charts: total and mean tips. ``tip_count`` is a sum, despite its name."""
    return hourly_trip_and_tip_stats(spark, data_dir).select(
        "pick_hour", "tip_count", "avg_tip_amount"
    )


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per payment type label."""
    return dashboard.revenue_by_payment(
        Star.over(read_trips(spark, data_dir), PAYMENT_TYPE)
    )


def payment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per payment type label and its share of all positive revenue."""
    return dashboard.with_revenue_share(revenue_by_payment_type(spark, data_dir))


def distance_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, mean distance and mean total with error bars for each distance band."""
    return dashboard.distance_bands(
        Star.over(read_trips(spark, data_dir), counted=[DISTANCE])
    )


def error_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare chart's error bars: each band's mean total plus or minus one standard deviation."""
    bands = distance_band_stats(spark, data_dir)
    return bands.select(
        "distance_category", "error_low", "avg_total_amount", "error_high"
    )


def chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's axis labels in display order."""
    star = Star.over(
        read_trips(spark, data_dir), DATETIME, PAYMENT_TYPE, counted=[DISTANCE]
    )
    charts = dashboard.build_chart_datasets(star)
    return (
        charts.select("report", "label_order", "label")
        .distinct()
        .orderBy("report", "label_order")
    )


def _compute_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.with_formatted_kpis(
        dashboard.compute_kpis(Star.over(read_trips(spark, data_dir), DISTANCE))
    )


def total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total trip count."""
    return facts(read_trips(spark, data_dir)).selectExpr("count(*) AS total_trips")


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of ``total_amount``, including refunds and unknown payment codes."""
    return facts(read_trips(spark, data_dir)).agg(
        sum_money("total_amount").alias("total_revenue")
    )


def avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of distinct distances, which the dashboard shows, and the mean distance per trip."""
    return _compute_headline_kpis(spark, data_dir).select(
        "avg_distance", "avg_distance_per_trip"
    )


def headline_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three KPIs formatted for the dashboard cards."""
    return _compute_headline_kpis(spark, data_dir).select(
        *(f"{name}_text" for name in dashboard.KPI_NAMES)
    )


def headline_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three KPIs as the JSON payload that dashboard clients fetch."""
    return _compute_headline_kpis(spark, data_dir).select("kpis_json")


def parse_kpi_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric values from the KPI responses stored by dashboard clients."""
    return dashboard.parse_responses(read_table(spark, data_dir, "kpi_responses"))


def displayed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze row's distance and total, accepting dollar signs, thousands separators and units."""
    amounts = (
        parse_formatted_number(name).alias(name)
        for name in ("trip_distance", "total_amount")
    )
    return read_table(spark, data_dir, "bronze_trips").select("trip_id", *amounts)
