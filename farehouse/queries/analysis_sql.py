"""DuckDB reference queries giving the exact results for ``queries.analysis``."""

from farehouse.queries.sql import (
    DISTANCE_BAND_SQL,
    RATE_CODE_LABEL_SQL,
    grid_cell_sql,
    each,
    statement,
    valid_coordinates_sql,
)
from farehouse.schema import CHARGE_COLUMNS, MONEY_COLUMNS

RATE_CODE_FARE_BREAKDOWN = statement(f"""
    SELECT year(pickup_datetime)::INT AS pick_year, month(pickup_datetime)::INT AS pick_month, rate_code_id,
           {RATE_CODE_LABEL_SQL} AS rate_code_desc, count(*) AS trip_count,
           {each("sum(if(isfinite(@), round(@ * 100), 0)::BIGINT)::BIGINT AS @_cents", MONEY_COLUMNS)},
           total_amount_cents - {each("@_cents", CHARGE_COLUMNS, " - ")} AS unexplained_cents
    FROM trips GROUP BY 1, 2, 3""")

REVENUE_CUBE = statement(
    f"""
    SELECT grouping(vendor_id, pick_hour, payment_type, distance_category)::INT AS rolled_up,
           vendor_id, pick_hour, payment_type, distance_category, count(*) AS trip_count,
           coalesce(sum(total_amount), 0) AS total_revenue, coalesce(sum(tip_amount), 0) AS total_tips
    FROM (SELECT *, hour(pickup_datetime)::INT AS pick_hour, {DISTANCE_BAND_SQL} AS distance_category FROM trips)
    GROUP BY CUBE (vendor_id, pick_hour, payment_type, distance_category) HAVING count(*) > 0"""
)

DAILY_REVENUE_TREND = statement(
    """
    SELECT d.vendor_id, d.pickup_date, d.trip_count, d.revenue, sum(e.revenue) AS running_revenue,
           sum(e.revenue) FILTER (d.pickup_date - e.pickup_date < 7) / 7 AS avg_revenue_7d,
           sum(e.revenue) FILTER (d.pickup_date - e.pickup_date = 7) AS revenue_week_before
    FROM daily d JOIN daily e ON d.vendor_id = e.vendor_id AND e.pickup_date <= d.pickup_date GROUP BY 1, 2, 3, 4""",
    daily="""
        SELECT vendor_id, pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
               coalesce(sum(total_amount), 0) AS revenue
        FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2""",
)

DISTANCE_FARE_CORRELATION = statement(
    """
    SELECT rate_code_id, count(*) AS trip_count,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
                THEN sum(dx * dy) / sqrt(sum(dx * dx) * sum(dy * dy)) END AS correlation,
           CASE WHEN count(DISTINCT x) > 1 THEN sum(dx * dy) / sum(dx * dx) END AS dollars_per_mile,
           avg(y) - dollars_per_mile * avg(x) AS base_amount
    FROM centred GROUP BY 1""",
    centred="""
        SELECT rate_code_id, trip_distance AS x, total_amount AS y,
               x - avg(x) OVER (PARTITION BY rate_code_id) AS dx, y - avg(y) OVER (PARTITION BY rate_code_id) AS dy
        FROM trips WHERE trip_distance > 0 AND total_amount IS NOT NULL""",
)

PASSENGER_ANALYSIS = statement("""
    SELECT passenger_count, count(*) AS trip_count, count(*) / sum(count(*)) OVER () AS trip_share,
           avg(trip_distance) AS avg_trip_distance, median(total_amount) AS median_total_amount,
           count(*) FILTER (payment_type = 1) AS card_trips, count(*) FILTER (payment_type = 2) AS cash_trips,
           count(*) FILTER (payment_type NOT IN (1, 2)) AS other_trips
    FROM trips GROUP BY 1""")

KPI_HISTORY_BY_BATCH = statement(
    """
    SELECT run.batch_id, count(*) AS total_trips, coalesce(sum(total_amount), 0) AS total_revenue,
           count(DISTINCT trip_distance) AS distinct_distances, avg(DISTINCT trip_distance) AS avg_distance,
           avg(trip_distance) AS avg_distance_per_trip
    FROM (SELECT DISTINCT batch_id FROM trips) run JOIN trips ON trips.batch_id <= run.batch_id GROUP BY 1"""
)

WEEKLY_PATTERNS = statement("""
    SELECT (slot // 24)::INT AS pick_weekday, (slot % 24)::INT AS pick_hour, count(trip_id) AS trip_count,
           coalesce(sum(total_amount), 0) AS total_revenue,
           avg((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6)
               FILTER (dropoff_datetime > pickup_datetime) AS avg_duration_seconds
    FROM range(168) week(slot) LEFT JOIN trips ON slot = (isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime)
    GROUP BY slot""")

DAILY_PEAK_HOURS = """
    SELECT pickup_date,
           (row_number() OVER (PARTITION BY pickup_date ORDER BY trip_count DESC, pick_hour))::INT AS peak_rank,
           pick_hour, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY pickup_date) AS day_share
    FROM (SELECT pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INT AS pick_hour, count(*) AS trip_count
          FROM silver_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
    QUALIFY peak_rank <= 3"""

# The concurrent trip count only increases at a pickup, so it peaks at a pickup or at the start of the hour.
TRIPS_UNDER_WAY = statement(
    """
    SELECT hour_start, (SELECT count(*) FROM rides WHERE rides.hour_start = levels.hour_start) AS trips_started,
           max(level) AS peak_under_way
    FROM levels GROUP BY hour_start""",
    rides="""
        SELECT date_trunc('hour', pickup_datetime) AS hour_start, pickup_datetime, dropoff_datetime
        FROM silver_trips WHERE dropoff_datetime > pickup_datetime""",
    instants="SELECT hour_start, pickup_datetime AS instant FROM rides UNION SELECT hour_start, hour_start FROM rides",
    levels="""
        SELECT instants.hour_start, count(*) AS level
        FROM instants JOIN rides ON pickup_datetime <= instant AND instant < dropoff_datetime GROUP BY 1, instant""",
)

TOP_PICKUP_LOCATIONS = statement(
    """
    SELECT pick_hour,
           (row_number() OVER (PARTITION BY pick_hour ORDER BY trip_count DESC, pickup_latitude, pickup_longitude))::INT
               AS location_rank,
           pickup_latitude, pickup_longitude, trip_count, total_revenue
    FROM positions QUALIFY location_rank <= 10""",
    positions=f"""
        SELECT hour(pickup_datetime)::INT AS pick_hour, pickup_latitude, pickup_longitude, count(*) AS trip_count,
               coalesce(sum(total_amount), 0) AS total_revenue
        FROM trips WHERE pickup_datetime IS NOT NULL AND {valid_coordinates_sql("pickup")} GROUP BY 1, 2, 3""",
)

ORIGIN_DESTINATION_FLOWS = statement(
    """
    SELECT a.*, coalesce(b.trip_count, 0) AS return_count
    FROM routes a LEFT JOIN routes b
      ON a.from_lat_cell = b.to_lat_cell AND a.from_lon_cell = b.to_lon_cell
     AND a.to_lat_cell = b.from_lat_cell AND a.to_lon_cell = b.from_lon_cell""",
    routes=f"""
        SELECT {grid_cell_sql("pickup", 100, "from_")}, {grid_cell_sql("dropoff", 100, "to_")},
               count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance
        FROM trips WHERE {valid_coordinates_sql("pickup")} AND {valid_coordinates_sql("dropoff")} GROUP BY ALL""",
)


def connected_components_sql(nodes: str, edges: str) -> str:
    """Build SQL that assigns each ``node`` the smallest node in its connected component as ``label``.

    ``edges`` must contain each pair (a, b) in both directions.
    """
    return f"""
        WITH RECURSIVE labels(node, label) USING KEY (node) AS (
            SELECT node, node FROM {nodes}
            UNION ALL
            SELECT b, min(changed.label)
            FROM labels changed JOIN {edges} ON a = changed.node JOIN recurring.labels known ON known.node = b
            WHERE changed.label < known.label GROUP BY b)
        FROM labels"""


BUSY_PICKUP_AREAS = statement(
    """
    SELECT busy.lat_cell, busy.lon_cell, busy.trip_count, head.lat_cell AS area_lat_cell,
           head.lon_cell AS area_lon_cell,
           count(*) OVER (PARTITION BY label) AS area_cells,
           (sum(busy.trip_count) OVER (PARTITION BY label))::BIGINT AS area_trips
    FROM busy JOIN areas USING (node) JOIN busy head ON head.node = label""",
    counted=f"""
        SELECT {grid_cell_sql("pickup", 500)}, count(*) AS trip_count FROM trips WHERE {valid_coordinates_sql("pickup")} GROUP BY 1, 2
        QUALIFY trip_count >= 2 AND trip_count * 5000 >= sum(count(*)) OVER ()""",
    busy="SELECT *, row_number() OVER (ORDER BY lat_cell, lon_cell) AS node FROM counted",
    touching="""
        SELECT x.node AS a, y.node AS b
        FROM busy x JOIN busy y ON abs(x.lat_cell - y.lat_cell) <= 1 AND abs(x.lon_cell - y.lon_cell) <= 1""",
    areas=connected_components_sql("busy", "touching"),
)

APPROX_FREQUENT_PICKUPS = statement("""
    SELECT pickup_latitude, pickup_longitude, count(*) AS estimated_trips,
           (sum(count(*)) OVER ())::BIGINT AS total_trips
    FROM trips WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL GROUP BY 1, 2
    QUALIFY estimated_trips * 200 >= total_trips""")
