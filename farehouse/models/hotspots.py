"""Pickup hotspots where taxis can wait, found by k-means over distinct pickup positions weighted by trip count.

MLlib's k-means does not accept initial centroids from Python. Initialising from the busiest grid cells makes the result
reproducible, and never worse than using the centroids of those cells directly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from farehouse.functions.geo import grid_cell_columns
from farehouse.runtime import literal_table, materialize
from farehouse.schema import PICKUP_COLUMNS

SERVICE_AREA_FILTER = (
    "pickup_latitude BETWEEN 40 AND 42 AND pickup_longitude BETWEEN -75 AND -73"
)
CLUSTER_COLUMN_TYPES = {
    "cluster_no": "int",
    "latitude": "double",
    "longitude": "double",
    "trip_count": "bigint",
    "squared_error": "double",
}

Position = tuple[float, float]


def _find_busiest_cells(positions_df: DataFrame, num_cells: int) -> list[Position]:
    weighted_means = (
        expr(f"sum({axis} * trips) / sum(trips) AS {axis}") for axis in PICKUP_COLUMNS
    )
    cells_df = positions_df.groupBy(*grid_cell_columns("pickup", 20)).agg(
        expr("sum(trips) AS trips"), *weighted_means
    )
    return [
        tuple(row)
        for row in cells_df.orderBy(desc("trips"), "lat_cell", "lon_cell")
        .select(*PICKUP_COLUMNS)
        .take(num_cells)
    ]


def _compute_cluster_stats(
    positions_df: DataFrame, centroids: list[Position]
) -> DataFrame:
    """Return each non-empty cluster's trip count, squared error, offset to its mean, and highest-error position."""
    # Pass centroids as an array rather than inline literals, so that every iteration reuses the same generated code.
    coordinates = ", ".join(
        f"{value!r}D" for centroid in centroids for value in centroid
    )
    squared_distances = ", ".join(
        f"pow(pickup_latitude - centres[{2 * index}], 2) + pow(pickup_longitude - centres[{2 * index + 1}], 2)"
        for index in range(len(centroids))
    )
    return (
        positions_df.withColumn("centres", expr(f"array({coordinates})"))
        .withColumn("errors", expr(f"array({squared_distances})"))
        .selectExpr(
            "*",
            "array_min(errors) AS error",
            "int(array_position(errors, array_min(errors))) - 1 AS centre",
        )
        .groupBy("centre")
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(trips * error) AS error"),
            expr(
                "sum(trips * (pickup_latitude - centres[2 * centre])) / sum(trips) AS north"
            ),
            expr(
                "sum(trips * (pickup_longitude - centres[2 * centre + 1])) / sum(trips) AS east"
            ),
            *(
                expr(f"max_by({axis}, trips * error) AS {axis}")
                for axis in PICKUP_COLUMNS
            ),
        )
    )


def cluster_pickups(
    trips: DataFrame,
    k: int = 12,
    tolerance: float = 5e-4,
    area_filter: str = SERVICE_AREA_FILTER,
) -> DataFrame:
    """Return ``k`` centroids, numbered south to north, each within ``tolerance`` degrees of its cluster's mean.

    Fewer are returned only if ``area_filter`` matches fewer than ``k`` distinct pickup positions.
    """
    positions_df = materialize(
        trips.filter(area_filter)
        .groupBy(*PICKUP_COLUMNS)
        .agg(expr("count(*) AS trips"))
    ).frame
    centroids, clusters = sorted(_find_busiest_cells(positions_df, k)), []
    while centroids:
        clusters = _compute_cluster_stats(positions_df, centroids).collect()
        # Reseed missing or empty clusters at the highest-error positions.
        splittable = sorted(
            (row for row in clusters if row.error > 0), key=lambda row: -row.error
        )
        reseeded = [
            (row.pickup_latitude, row.pickup_longitude)
            for row in splittable[: k - len(clusters)]
        ]
        if not reseeded and all(
            math.hypot(row.north, row.east) <= tolerance for row in clusters
        ):
            break
        updated = [
            (centroids[row.centre][0] + row.north, centroids[row.centre][1] + row.east)
            for row in clusters
        ]
        centroids = sorted({*updated, *reseeded})
    numbered_clusters = enumerate(sorted(clusters, key=lambda row: row.centre), 1)
    rows = [
        (cluster_no, *centroids[row.centre], row.trips, row.error)
        for cluster_no, row in numbered_clusters
    ]
    return literal_table(trips.sparkSession, CLUSTER_COLUMN_TYPES, rows)
