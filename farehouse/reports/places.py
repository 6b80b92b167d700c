"""Location reports: top pickup positions, hotspots and flows between grid cells. Invalid positions are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    min_by,
    row_number,
    when,
)

from farehouse.functions.geo import (
    ROUTE_COLUMNS,
    encode_cell_id,
    neighborhood_cell_ids,
    is_valid_position,
    grid_cell_columns,
    route_cell_columns,
)
from farehouse.functions.numbers import sum_money
from farehouse.operators.components import connected_components
from farehouse.operators.pagerank import pagerank
from farehouse.operators.skew import lookup_join
from farehouse.runtime import materialize
from farehouse.schema import PICKUP_COLUMNS


def top_pickups(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` busiest exact pickup positions for each hour of the day."""
    positions = (
        trips.filter(is_valid_position("pickup") & expr("pickup_datetime IS NOT NULL"))
        .groupBy(expr("hour(pickup_datetime) AS pick_hour"), *PICKUP_COLUMNS)
        .agg(
            expr("count(*) AS trip_count"),
            sum_money("total_amount").alias("total_revenue"),
        )
    )
    # Spark applies the rank filter before the shuffle, so only a few rows per task reach the 24 window partitions.
    rank = row_number().over(
        Window.partitionBy("pick_hour").orderBy(desc("trip_count"), *PICKUP_COLUMNS)
    )
    ranked = positions.select(
        "pick_hour",
        rank.alias("location_rank"),
        *PICKUP_COLUMNS,
        "trip_count",
        "total_revenue",
    )
    return ranked.filter(f"location_rank <= {top_n}")


def _aggregate_routes(trips: DataFrame) -> DataFrame:
    valid_trips = trips.filter(
        is_valid_position("pickup") & is_valid_position("dropoff")
    )
    return valid_trips.groupBy(*route_cell_columns()).agg(
        expr("count(*) AS trip_count"), expr("avg(trip_distance) AS avg_trip_distance")
    )


def flows(trips: DataFrame) -> DataFrame:
    """Return trip count, mean distance and reverse-direction trip count for each origin-destination cell pair."""
    origin = encode_cell_id(*ROUTE_COLUMNS[:2])
    dest = encode_cell_id(*ROUTE_COLUMNS[2:])
    two_way_count = F.sum("trip_count").over(
        Window.partitionBy(least(origin, dest), greatest(origin, dest))
    )
    return_count = when(origin == dest, col("trip_count")).otherwise(
        two_way_count - col("trip_count")
    )
    return _aggregate_routes(trips).withColumn("return_count", return_count)


def rank_cells_by_pagerank(trips: DataFrame) -> DataFrame:
    """Rank grid cells by PageRank: the share of time a cab spends in each on a random walk over the observed trips."""
    endpoints = encode_cell_id(*ROUTE_COLUMNS[:2]).alias("source"), encode_cell_id(
        *ROUTE_COLUMNS[2:]
    ).alias("target")
    edges = materialize(
        _aggregate_routes(trips).select(
            *ROUTE_COLUMNS, *endpoints, expr("trip_count AS weight")
        )
    )
    cells = (
        edges.frame.selectExpr(
            """stack(2, source, from_lat_cell, from_lon_cell, weight, 0L, target, to_lat_cell, to_lon_cell, 0L, weight)
               AS (node, lat_cell, lon_cell, leaving, arriving)"""
        )
        .groupBy("node", "lat_cell", "lon_cell")
        .agg(expr("sum(leaving) AS trips_out"), expr("sum(arriving) AS trips_in"))
    )
    return cells.join(pagerank(edges), "node").drop("node")


def find_pickup_hotspots(
    trips: DataFrame, cells_per_degree: int = 500, inverse_support: int = 5000
) -> DataFrame:
    """Cluster adjacent dense cells, including diagonals, into areas identified by the cell with the lowest ID.

    A cell is dense if it has at least two pickups and at least ``1 / inverse_support`` of all pickups. There are
    therefore at most ``inverse_support`` dense cells, which bounds the data size after the first aggregation.
    """
    by_cell = trips.filter(is_valid_position("pickup")).groupBy(
        *grid_cell_columns("pickup", cells_per_degree)
    )
    counts = materialize(
        by_cell.agg(expr("count(*) AS trip_count")),
        total=expr("coalesce(sum(trip_count), 0)"),
    )
    dense_cells = counts.frame.filter(
        f"trip_count >= 2 AND trip_count * {inverse_support} >= {counts.metrics['total']}"
    )
    nodes = dense_cells.withColumn("node", encode_cell_id("lat_cell", "lon_cell"))

    neighbor_edges = nodes.select(
        expr("node AS a"), explode(neighborhood_cell_ids("node")).alias("b")
    )
    components = connected_components(
        neighbor_edges.join(nodes.selectExpr("node AS b"), "b", "semi")
    )

    area_window = Window.partitionBy(coalesce("component", "node"))
    return lookup_join(
        nodes, components.frame, ["node"], table_rows=components.rows
    ).select(
        "lat_cell",
        "lon_cell",
        "trip_count",
        min_by("lat_cell", "node").over(area_window).alias("area_lat_cell"),
        min_by("lon_cell", "node").over(area_window).alias("area_lon_cell"),
        count("*").over(area_window).alias("area_cells"),
        F.sum("trip_count").over(area_window).alias("area_trips"),
    )
