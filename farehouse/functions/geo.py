"""Geospatial expressions for coordinates and grid cells. ``side`` is ``"pickup"`` or ``"dropoff"``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

EARTH_RADIUS_MILES = 3958.8
CELL_ROW_STRIDE = 2**32

ROUTE_COLUMNS = ("from_lat_cell", "from_lon_cell", "to_lat_cell", "to_lon_cell")


def is_valid_position(side: str) -> Column:
    """Check that the coordinates are in range and not (0, 0), which meters report without a GPS fix. Never null."""
    latitude = f"{side}_latitude"
    longitude = f"{side}_longitude"
    in_range = f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
    return expr(f"({in_range} AND ({latitude} != 0 OR {longitude} != 0)) IS TRUE")


def grid_cell_columns(
    side: str, cells_per_degree: int, prefix: str = ""
) -> list[Column]:
    """Return the grid cell of a valid position as ``<prefix>lat_cell`` and ``<prefix>lon_cell``."""
    return [
        expr(
            f"try_cast(floor({side}_{axis} * {cells_per_degree}D) AS INT) AS {prefix}{axis[:3]}_cell"
        )
        for axis in ("latitude", "longitude")
    ]


def encode_cell_id(lat_cell: str, lon_cell: str) -> Column:
    """Encode a cell as one ID that sorts like the (lat, lon) pair. The next cell north is ``CELL_ROW_STRIDE`` higher."""
    return expr(f"({lat_cell}) * {CELL_ROW_STRIDE}L + ({lon_cell})")


def neighborhood_cell_ids(cell_id: str) -> Column:
    """Return the IDs of a cell and its eight neighbors."""
    offsets = (
        lat_offset * CELL_ROW_STRIDE + lon_offset
        for lat_offset in (-1, 0, 1)
        for lon_offset in (-1, 0, 1)
    )
    return expr(f"array({', '.join(f'{cell_id} + {offset}L' for offset in offsets)})")


def route_cell_columns(cells_per_degree: int = 100) -> list[Column]:
    """Return a trip's pickup and dropoff cells, named as in ``ROUTE_COLUMNS``."""
    return grid_cell_columns("pickup", cells_per_degree, "from_") + grid_cell_columns(
        "dropoff", cells_per_degree, "to_"
    )


def straight_miles() -> Column:
    """Return the great-circle distance from pickup to dropoff, or null if either position is invalid."""
    haversine = """
        pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
          * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)"""
    miles = expr(f"2 * {EARTH_RADIUS_MILES}D * asin(sqrt(least({haversine}, 1D)))")
    return when(is_valid_position("pickup") & is_valid_position("dropoff"), miles)
