"""Metrics for the dashboard's KPI cards and six charts, computed from the star schema."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, dense_rank, expr, from_json, try_divide

from farehouse.functions.numbers import (
    format_count,
    format_dollars,
    format_miles,
    sum_money,
)
from farehouse.functions.parsing import parse_display_count, parse_display_number
from farehouse.operators.skew import fits_broadcast, lookup_join
from farehouse.runtime import with_pushdown_barrier, literal_table, materialize
from farehouse.schema import DISTANCE_BANDS
from farehouse.star import DATETIME, DISTANCE, PAYMENT_TYPE, Star, clock_hour_key

KPI_NAMES = ("total_trips", "total_revenue", "avg_distance")


def _can_broadcast_distances(star: Star) -> bool:
    """Return whether the distance dimension can be broadcast. If not, callers pre-aggregate facts by the join key."""
    return fits_broadcast(star[DISTANCE], star.rows.get(DISTANCE.table))


def hourly_stats(star: Star) -> DataFrame:
    """Compute trip count, mean distance, mean tip and the sum of tips (as ``tip_count``) per pickup hour of day."""
    trip_aggs = (
        expr("count(*) AS trips"),
        sum_money("tip_amount").alias("tips"),
        expr("count(tip_amount) AS tipped"),
    )
    clock_hours_df = (
        star[DATETIME]
        .filter("pick_hour IS NOT NULL")
        .select(clock_hour_key(), "pick_hour")
        .distinct()
    )
    if _can_broadcast_distances(star):
        distance_aggs = expr("sum(trip_distance) AS miles"), expr(
            "count(trip_distance) AS measured"
        )
        per_clock_hour_df = (
            star.join(DISTANCE)
            .groupBy(clock_hour_key())
            .agg(*trip_aggs, *distance_aggs)
        )
        subtotals_df = per_clock_hour_df.join(clock_hours_df, "clock_hour_key")
    else:
        hour_lookup = materialize(clock_hours_df)
        fact_df = star.fact.select(
            "trip_id", clock_hour_key(), DISTANCE.key, "tip_amount"
        )
        with_hour_df = lookup_join(
            fact_df,
            hour_lookup.frame,
            ["clock_hour_key"],
            "inner",
            table_rows=hour_lookup.rows,
        )
        per_distance_df = (
            with_hour_df.groupBy("pick_hour", DISTANCE.key)
            .agg(*trip_aggs)
            .join(star[DISTANCE], DISTANCE.key, "left")
        )
        subtotals_df = per_distance_df.selectExpr(
            "*",
            "trip_distance * trips AS miles",
            "nvl2(trip_distance, trips, 0) measured",
        )
    return subtotals_df.groupBy("pick_hour").agg(
        expr("sum(trips) AS trip_count"),
        expr("try_divide(sum(miles), sum(measured)) AS avg_trip_distance"),
        sum_money("tips").alias("tip_count"),
        try_divide(sum_money("tips"), F.sum("tipped")).alias("avg_tip_amount"),
    )


def revenue_by_payment(star: Star) -> DataFrame:
    """Sum revenue per payment label. Trips with an unknown payment code have no label and are excluded."""
    per_code_df = star.fact.groupBy(PAYMENT_TYPE.key).agg(
        sum_money("total_amount").alias("total_amount")
    )
    labelled_df = per_code_df.join(star[PAYMENT_TYPE], PAYMENT_TYPE.key).filter(
        "payment_type_desc IS NOT NULL"
    )
    return labelled_df.select("payment_type_desc", "total_amount")


def with_revenue_share(revenue_df: DataFrame) -> DataFrame:
    """Add each label's ``share`` of total positive revenue, or null if its revenue is not positive."""
    positive_revenue = expr("if(nanvl(total_amount, 0D) > 0, total_amount, NULL)")
    # The unpartitioned window is safe: there is one row per payment label, so six at most.
    return revenue_df.withColumn(
        "share", positive_revenue / F.sum(positive_revenue).over(Window.partitionBy())
    )


def _distance_band_metrics(star: Star) -> DataFrame:
    if _can_broadcast_distances(star):
        return (
            star.join(DISTANCE)
            .groupBy("band_order")
            .agg(
                expr("count(*) AS trips"),
                expr("avg(total_amount) AS avg_total_amount"),
                expr("stddev_samp(total_amount) AS std_total_amount"),
                expr("avg(trip_distance) AS avg_trip_distance"),
            )
        )
    amount_stats_df = star.fact.groupBy(DISTANCE.key).agg(
        expr("count(*) AS trips"),
        expr("count(total_amount) AS priced"),
        expr("avg(total_amount) AS mean"),
        expr("var_pop(total_amount) AS variance"),
    )
    per_distance_df = materialize(
        amount_stats_df.join(star[DISTANCE], DISTANCE.key)
    ).frame
    # One row per band, so safe to broadcast. Band variance is the within-distance plus the between-distance variance.
    band_means_df = per_distance_df.groupBy("band_order").agg(
        expr("try_divide(sum(priced * mean), sum(priced)) AS band_mean")
    )
    sum_of_squares = "sum(priced * (variance + pow(mean - band_mean, 2)))"
    return (
        per_distance_df.join(broadcast(band_means_df), "band_order")
        .groupBy("band_order")
        .agg(
            expr("sum(trips) AS trips"),
            expr("first(band_mean) AS avg_total_amount"),
            expr(
                f"sqrt(try_divide({sum_of_squares}, sum(priced) - 1)) AS std_total_amount"
            ),
            expr("sum(trip_distance * trips) / sum(trips) AS avg_trip_distance"),
        )
    )


def distance_bands(star: Star) -> DataFrame:
    """Compute trip count, mean distance and mean total with error bars per distance band, including empty bands."""
    schema = {"band_order": "int", "distance_category": "string"}
    bands_df = literal_table(
        star.fact.sparkSession, schema, enumerate(DISTANCE_BANDS, 1)
    )
    return bands_df.join(_distance_band_metrics(star), "band_order", "left").selectExpr(
        "distance_category",
        "band_order",
        "coalesce(trips, 0) AS trip_count",
        "avg_total_amount",
        "std_total_amount",
        "avg_trip_distance",
        "avg_total_amount - std_total_amount AS error_low",
        "avg_total_amount + std_total_amount AS error_high",
    )


def aggregate_totals_by(trips_df: DataFrame, column: str) -> DataFrame:
    """Group by ``column`` and return the number of ``trips`` and their total ``revenue``."""
    return trips_df.groupBy(column).agg(
        expr("count(*) AS trips"), sum_money("total_amount").alias("revenue")
    )


def compute_kpis_from_distances(per_distance_df: DataFrame) -> DataFrame:
    """Compute the KPIs from per-distance totals (see ``aggregate_totals_by``).

    ``avg_distance``, which the dashboard displays, is the unweighted mean of the distinct distances. The trip-weighted
    mean that most readers would expect is ``avg_distance_per_trip``.
    """
    return per_distance_df.agg(
        expr("coalesce(sum(trips), 0) AS total_trips"),
        sum_money("revenue").alias("total_revenue"),
        expr("count(trip_distance) AS distinct_distances"),
        expr("avg(trip_distance) AS avg_distance"),
        expr(
            "sum(trip_distance * trips) / sum(nvl2(trip_distance, trips, NULL)) AS avg_distance_per_trip"
        ),
    )


def compute_kpis(star: Star) -> DataFrame:
    """Return the KPIs as a single row."""
    return compute_kpis_from_distances(
        star[DISTANCE].join(
            aggregate_totals_by(star.fact, DISTANCE.key), DISTANCE.key, "full"
        )
    )


def with_formatted_kpis(kpis_df: DataFrame) -> DataFrame:
    """Add display strings for the three KPI cards and the JSON payload that dashboard clients fetch."""
    formatted_columns = {
        "total_trips_text": format_count("total_trips"),
        "total_revenue_text": format_dollars("total_revenue"),
        "avg_distance_text": format_miles("avg_distance"),
    }
    json_fields = ", ".join(f"{name}_text AS {name}" for name in KPI_NAMES)
    return kpis_df.withColumns(formatted_columns).withColumn(
        "kpis_json", expr(f"to_json(struct({json_fields}))")
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse the KPIs from the JSON response ``body`` stored by a dashboard client."""
    # Spark's JSON parser ignores trailing content. To detect it, wrap the body in an array followed by a sentinel it
    # cannot contain (its own MD5). The body is a single complete object only if the sentinel is the second element.
    schema_fields = ", ".join(f"{name} STRING" for name in (*KPI_NAMES, "seal"))
    wrapped_body = expr("""concat('[', body, ',{"seal":"', md5(body), '"}]')""")
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed_df = with_pushdown_barrier(
        responses_df,
        "items",
        from_json(wrapped_body, f"ARRAY<STRUCT<{schema_fields}>>", strict_options),
    )
    is_json_object = "(size(items) = 2 AND get(items, 0) IS NOT NULL AND get(items, 1).seal = md5(body)) IS TRUE"

    def extract_field_sql(name: str) -> str:
        field = f"get(items, 0).{name}"
        # from_json returns large unquoted numbers in scientific notation (1.2E7). Parsing as a variant keeps the digits.
        exact_value = (
            f"nvl(try_variant_get(try_parse_json(body), '$.{name}', 'string'), {field})"
        )
        return f"CASE WHEN is_json_object THEN if(contains({field}, 'E'), {exact_value}, {field}) END AS {name}"

    extracted_df = parsed_df.withColumn(
        "is_json_object", expr(is_json_object)
    ).selectExpr("*", *map(extract_field_sql, KPI_NAMES))
    return extracted_df.select(
        "response_id",
        "is_json_object",
        parse_display_count("total_trips").alias("total_trips"),
        parse_display_number("total_revenue").alias("total_revenue"),
        parse_display_number("avg_distance").alias("avg_distance"),
    )


def _unpivot_metrics(
    df: DataFrame, report: str, label_expr: str, order_expr: str, metrics: list[str]
) -> DataFrame:
    labelled_df = df.selectExpr(
        f"'{report}' AS report",
        f"string({label_expr}) AS label",
        f"{order_expr} AS position",
        *(f"double({metric}) AS {metric}" for metric in metrics),
    )
    return labelled_df.unpivot(
        ["report", "label", "position"], metrics, "metric", "value"
    )


def build_chart_datasets(star: Star) -> DataFrame:
    """Return the data for all six charts in long format. ``label_order`` is the order along each chart's axis."""
    hourly_metrics = ["trip_count", "avg_trip_distance", "tip_count", "avg_tip_amount"]
    band_metrics = [
        "trip_count",
        "avg_total_amount",
        "std_total_amount",
        "avg_trip_distance",
    ]
    report_dfs = [
        _unpivot_metrics(
            hourly_stats(star), "hourly", "pick_hour", "pick_hour", hourly_metrics
        ),
        _unpivot_metrics(
            revenue_by_payment(star),
            "payment",
            "payment_type_desc",
            "0",
            ["total_amount"],
        ),
        _unpivot_metrics(
            distance_bands(star),
            "distance",
            "distance_category",
            "band_order",
            band_metrics,
        ),
    ]
    label_order = (
        dense_rank()
        .over(Window.partitionBy("report").orderBy("position", "label"))
        .alias("label_order")
    )
    return reduce(DataFrame.unionByName, report_dfs).select(
        "report", "label", "metric", label_order, "value"
    )


def build_dashboard_summary(star: Star) -> DataFrame:
    """Return the KPIs and the main chart series as rows of ``report``, ``label`` and ``value``."""
    series_expr = """
        CASE concat(report, '.', metric)
          WHEN 'hourly.trip_count' THEN 'trips_by_hour'
          WHEN 'hourly.tip_count' THEN 'tips_by_hour'
          WHEN 'payment.total_amount' THEN 'revenue_by_payment'
          WHEN 'distance.trip_count' THEN 'trips_by_distance'
        END AS report"""
    charts_df = (
        build_chart_datasets(star)
        .selectExpr(series_expr, "label", "value")
        .filter("report IS NOT NULL")
    )
    kpis_df = _unpivot_metrics(
        compute_kpis(star), "kpi", "NULL", "0", [*KPI_NAMES]
    ).selectExpr("report", "metric AS label", "value")
    return kpis_df.unionByName(charts_df)
