"""Analytical reports beyond the dashboard: revenue, demand, locations and sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.reports import demand, estimates, places, revenue
from farehouse.sources.tables import read_trips, create_scratch_warehouse


def rate_code_fare_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly fare breakdown per rate code, exact to the cent."""
    return revenue.monthly_statement(read_trips(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and tips by vendor, hour, payment type and distance band, with all subtotals."""
    return revenue.revenue_cube(read_trips(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's daily revenue with its running total, 7-day moving average and 7-day lag."""
    return revenue.daily_trend(read_trips(spark, data_dir))


def distance_fare_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation and linear fit of total amount against distance for each rate code."""
    return revenue.fit_distance_fare_regression(read_trips(spark, data_dir))


def passenger_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip share, mean distance, median total and payment type breakdown by passenger count."""
    return revenue.passenger_count_stats(read_trips(spark, data_dir))


def kpi_history_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative dashboard KPIs as of each batch."""
    return revenue.kpi_history(read_trips(spark, data_dir))


def weekly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and mean trip duration for each hour of the week."""
    return demand.weekly_patterns(read_trips(spark, data_dir))


def daily_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest pickup hours of each day."""
    return demand.peak_hours(read_trips(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips in each clock hour, which is the fleet size required."""
    return demand.peak_concurrent_trips(read_trips(spark, data_dir))


def top_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest exact pickup positions for each hour of the day."""
    return places.top_pickups(read_trips(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix of trips between grid cells, with reverse-direction counts."""
    return places.flows(read_trips(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grid cells by PageRank over the graph of observed trips."""
    return places.rank_cells_by_pagerank(read_trips(spark, data_dir))


def busy_pickup_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-demand grid cells into pickup hotspots."""
    return places.find_pickup_hotspots(read_trips(spark, data_dir))


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's cardinality before the star schema is rebuilt."""
    return estimates.estimate_dimension_cardinalities(read_trips(spark, data_dir))


def approx_location_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily pickup position sketches and use them to estimate distinct positions per day, per month and overall."""
    sketches = estimates.daily_position_sketches(read_trips(spark, data_dir))
    return estimates.estimate_positions_by_period(
        create_scratch_warehouse(spark).replace("daily_position_sketches", sketches)
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total amount quantiles per distance band, showing the shape that mean and standard deviation miss."""
    return estimates.estimate_total_amount_quantiles(read_trips(spark, data_dir))


def approx_frequent_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: exact pickup positions that each account for at least 0.5% of trips."""
    return estimates.frequent_pickups(read_trips(spark, data_dir))
