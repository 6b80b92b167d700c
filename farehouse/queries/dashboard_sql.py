"""DuckDB reference queries for ``queries.dashboard``.

They read the denormalized trips, so comparing results also validates the star schema.
"""

from farehouse.queries.sql import (
    BAND_LABELS_SQL,
    BAND_ORDER_SQL,
    PAYMENT_LABEL_SQL,
    each,
    read,
    statement,
)


def hourly(trips_table: str) -> str:
    return f"""
        SELECT hour(pickup_datetime)::INT AS pick_hour, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance,
               coalesce(sum(tip_amount), 0) AS tip_count, avg(tip_amount) AS avg_tip_amount
        FROM {trips_table} WHERE pickup_datetime IS NOT NULL GROUP BY 1"""


def payment_revenue_sql(trips_table: str) -> str:
    return f"""
        SELECT {PAYMENT_LABEL_SQL} AS payment_type_desc, count(*) AS trip_count,
               round(coalesce(sum(total_amount), 0), 8) AS total_amount
        FROM {trips_table} WHERE payment_type BETWEEN 1 AND 6 GROUP BY 1"""


def distance_band_stats_sql(trips_table: str) -> str:
    # DuckDB's stddev_samp raises an error on infinite values, whereas IEEE 754 arithmetic gives NaN.
    return f"""
        SELECT {BAND_LABELS_SQL}[band] AS distance_category, band::INT AS band_order, count(trip_distance) AS trip_count,
               avg(total_amount) AS avg_total_amount,
               if(bool_or(isinf(total_amount)) AND count(total_amount) > 1, 'nan'::DOUBLE,
                  stddev_samp(total_amount) FILTER (isfinite(total_amount))) AS std_total_amount,
               avg(trip_distance) AS avg_trip_distance
        FROM range(1, 6) all_bands(band) LEFT JOIN {trips_table} ON band = {BAND_ORDER_SQL} GROUP BY band"""


def headline_kpis_sql(trips_table: str) -> str:
    return f"""
        SELECT count(*) AS total_trips, coalesce(sum(total_amount), 0) AS total_revenue,
               count(DISTINCT trip_distance) AS distinct_distances, avg(DISTINCT trip_distance) AS avg_distance,
               avg(trip_distance) AS avg_distance_per_trip
        FROM {trips_table}"""


def _unpivot_sql(
    report: str, view: str, label_column: str, order_by: str, metrics: str
) -> str:
    return f"""
        FROM (SELECT '{report}' AS report, {label_column}::VARCHAR AS label,
        (row_number() OVER (ORDER BY {order_by}))::INT AS label_order,
                     {each("@::DOUBLE AS @", metrics.split(", "))} FROM {view})
        UNPIVOT INCLUDE NULLS (value FOR metric IN ({metrics}))"""


_VIEWS = {
    "by_hour": hourly("trips"),
    "by_payment": payment_revenue_sql("trips"),
    "by_band": f"""
        SELECT *, avg_total_amount - std_total_amount AS error_low, avg_total_amount + std_total_amount AS error_high
        FROM ({distance_band_stats_sql("trips")})""",
    "charts": " UNION ALL ".join(
        [
            _unpivot_sql(
                "hourly",
                "by_hour",
                "pick_hour",
                "pick_hour",
                "trip_count, avg_trip_distance, tip_count, avg_tip_amount",
            ),
            _unpivot_sql(
                "payment",
                "by_payment",
                "payment_type_desc",
                "payment_type_desc",
                "total_amount",
            ),
            _unpivot_sql(
                "distance",
                "by_band",
                "distance_category",
                "band_order",
                "trip_count, avg_total_amount, std_total_amount, avg_trip_distance",
            ),
        ]
    ),
    "cards": f"""
        SELECT * EXCLUDE (distinct_distances),
               printf('%,d', total_trips) AS total_trips_text,
               '$' || printf('%,.2f', total_revenue) AS total_revenue_text,
               coalesce(printf('%.2f', avg_distance), 'nan') || ' miles' AS avg_distance_text,
               printf('{{"total_trips":"%s","total_revenue":"%s","avg_distance":"%s"}}',
                      total_trips_text, total_revenue_text, avg_distance_text) AS kpis_json
        FROM ({headline_kpis_sql("trips")})""",
}

DASHBOARD_DATASETS = statement(
    "SELECT report, label, metric, label_order, value FROM charts", **_VIEWS
)

CHART_LABELS = statement(
    "SELECT DISTINCT report, label_order, label FROM charts", **_VIEWS
)

SUMMARY_STATS = statement("SELECT * FROM cards", **_VIEWS)

TOTAL_TRIPS = statement("SELECT total_trips FROM cards", **_VIEWS)

TOTAL_REVENUE = statement("SELECT total_revenue FROM cards", **_VIEWS)

AVG_DISTANCE = statement(
    "SELECT avg_distance, avg_distance_per_trip FROM cards", **_VIEWS
)

HEADLINE_TEXTS = statement(
    "SELECT total_trips_text, total_revenue_text, avg_distance_text FROM cards",
    **_VIEWS,
)

HEADLINE_JSON = statement("SELECT kpis_json FROM cards", **_VIEWS)

HOURLY_TRIP_AND_TIP_STATS = statement("SELECT * FROM by_hour", **_VIEWS)

HOURLY_TRIP_STATS = statement(
    "SELECT pick_hour, trip_count, avg_trip_distance FROM by_hour", **_VIEWS
)

HOURLY_TIP_STATS = statement(
    "SELECT pick_hour, tip_count, avg_tip_amount FROM by_hour", **_VIEWS
)

REVENUE_BY_PAYMENT_TYPE = statement(
    "SELECT payment_type_desc, total_amount FROM by_payment", **_VIEWS
)

PAYMENT_REVENUE_SHARE = statement(
    """
    SELECT payment_type_desc, total_amount,
           CASE WHEN total_amount > 0
               THEN total_amount / sum(total_amount) FILTER (total_amount > 0) OVER () END AS share
    FROM by_payment""",
    **_VIEWS,
)

DISTANCE_BAND_STATS = statement("SELECT * FROM by_band", **_VIEWS)

ERROR_BOUNDS = statement(
    "SELECT distance_category, error_low, avg_total_amount, error_high FROM by_band",
    **_VIEWS,
)


def _parse_display_value_sql(
    expr: str, pattern: str = r"-?(\d+\.?\d*|\.\d+)", sql_type: str = "DOUBLE"
) -> str:
    numeric_text = f"regexp_replace({expr}, '[^0-9.-]', '', 'g')"
    value = f"try_cast({numeric_text} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({numeric_text}, '{pattern}') AND isfinite({value}) THEN {value} END"


PARSE_KPI_RESPONSES = statement(
    f"""
    SELECT response_id, parsed IS NOT NULL AS is_json_object,
           {_parse_display_value_sql("parsed ->> 'total_trips'", "[0-9]+", "BIGINT")} AS total_trips,
           {_parse_display_value_sql("parsed ->> 'total_revenue'")} AS total_revenue,
           {_parse_display_value_sql("parsed ->> 'avg_distance'")} AS avg_distance
    FROM objects""",
    objects="""
        SELECT response_id, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS parsed
        FROM kpi_responses""",
)


def _parse_formatted_amount_sql(column: str) -> str:
    stripped = f"regexp_replace(regexp_replace(trim({column}), '^(-?)[$]', '\\1'), ' (miles?|USD)$', '')"
    has_separators = (
        rf"regexp_full_match({stripped}, '[-+]?[1-9]\d?\d?(,\d\d\d)+(\.\d*)?')"
    )
    value = read(
        f"if({has_separators}, replace({stripped}, ',', ''), {stripped})", "double"
    )
    return f"CASE WHEN {stripped} NOT LIKE '% %' THEN {value} END AS {column}"


DISPLAYED_AMOUNTS = f"SELECT trip_id, {_parse_formatted_amount_sql('trip_distance')}, {_parse_formatted_amount_sql('total_amount')} FROM bronze_trips"
