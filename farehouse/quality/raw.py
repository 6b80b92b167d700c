"""Data quality checks for the bronze layer: column profiling, promotion outcomes and reconciliation with silver."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from farehouse.functions.parsing import nullify_missing, parse_as, parse_timestamp
from farehouse.functions.times import format_timestamp, truncate_to_second
from farehouse.operators.records import (
    normalize_doubles,
    validate_rows,
    value_digest,
    with_value_digest,
)
from farehouse.operators.skew import lookup_join
from farehouse.runtime import materialize
from farehouse.schema import (
    DOUBLE_COLUMNS,
    INT_COLUMNS,
    NUMERIC_COLUMNS,
    TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
)


def normalize_times(raw: DataFrame) -> DataFrame:
    """Return pickup and dropoff times as timestamps, as canonical ISO strings and truncated to the second.

    Unparseable values become null.
    """
    time_columns = []
    for prefix in ("pickup", "dropoff"):
        column = f"{prefix}_datetime"
        time_columns += [
            column,
            format_timestamp(column).alias(f"{prefix}_iso"),
            truncate_to_second(column).alias(f"{prefix}_whole_second"),
        ]
    return raw.withColumns(
        {name: parse_timestamp(name) for name in TIMESTAMP_COLUMNS}
    ).select("trip_id", *time_columns)


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each trip column per batch: missing, unparseable, parseable and distinct counts, max length and range.

    Values are grouped by raw string first, so each is parsed once and no separate distinct aggregation is needed.
    """
    unpivoted = raw.unpivot("batch_id", [*TRIP_COLUMNS], "column_name", "text")
    value_counts = (
        unpivoted.groupBy("batch_id", "column_name", "text")
        .count()
        .withColumn("text", nullify_missing("text"))
    )

    def is_column_in(names: tuple[str, ...]) -> Column:
        return col("column_name").isin(*names)

    numeric_value = when(is_column_in(INT_COLUMNS), parse_as("text", "int")).when(
        is_column_in(DOUBLE_COLUMNS), parse_as("text", "double")
    )
    is_parseable = (
        when(is_column_in(NUMERIC_COLUMNS), expr("number IS NOT NULL"))
        .when(is_column_in(TIMESTAMP_COLUMNS), parse_timestamp("text").isNotNull())
        .otherwise(expr("text IS NOT NULL"))
    )
    return (
        value_counts.withColumn("number", numeric_value)
        .withColumn("readable", is_parseable)
        .groupBy("batch_id", "column_name")
        .agg(
            expr("sum(if(text IS NULL, count, 0)) AS missing_count"),
            expr(
                "sum(if(text IS NOT NULL AND NOT readable, count, 0)) AS unreadable_count"
            ),
            expr("sum(if(readable, count, 0)) AS readable_count"),
            expr("count(text) AS distinct_texts"),
            expr("max(length(text)) AS max_length"),
            expr("min(number) AS min_value"),
            expr("max(number) AS max_value"),
        )
    )


def _compute_row_digests(raw: DataFrame) -> DataFrame:
    """Return each row's trip ID, batch ID and the digest of its typed values, which is null for invalid rows."""
    return validate_rows(raw).select(
        "trip_id", "batch_id", when(col("valid"), value_digest("typed")).alias("digest")
    )


def count_promotion_outcomes(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count row outcomes per bronze batch for a dry run that promotes all batches to silver in order.

    The four outcome counts sum to ``rows_read``.
    """
    digest_counts = _compute_row_digests(bronze).groupBy("digest", "batch_id").count()
    silver_digests = (
        with_value_digest(normalize_doubles(silver))
        .select("digest")
        .distinct()
        .withColumn("in_silver", lit(True))
    )
    # Each window partition has at most one row per batch, regardless of how many duplicates a trip has.
    is_first_batch = col("batch_id") == F.min("batch_id").over(
        Window.partitionBy("digest")
    )
    trips = digest_counts.join(silver_digests, "digest", "left").withColumn(
        "is_new", is_first_batch & expr("in_silver IS NULL")
    )
    return trips.groupBy("batch_id").agg(
        expr("sum(count) AS rows_read"),
        expr("sum(nvl2(digest, 0, count)) AS rejected"),
        expr("sum(nvl2(digest, count - 1, 0)) AS repeated_in_batch"),
        expr("count_if(digest IS NOT NULL AND NOT is_new) AS already_stored"),
        expr("count_if(digest IS NOT NULL AND is_new) AS written"),
    )


def reconcile_bronze_with_silver(
    bronze: DataFrame, silver: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Return each bronze row's matching silver trip ID and its status: rejected, loaded, pending or lost.

    A row is lost if it is valid but missing from silver after its batch's silver run has finished.
    """
    silver_ids = (
        with_value_digest(normalize_doubles(silver))
        .groupBy("digest")
        .agg(expr("min(trip_id) AS silver_trip_id"))
    )
    finished_batches = (
        run_log.filter("stage = 'silver'")
        .selectExpr("batch_id", "true AS finished")
        .distinct()
    )
    with_silver_ids = lookup_join(
        materialize(_compute_row_digests(bronze)).frame, silver_ids, ["digest"]
    )
    status_expr = """
        CASE
          WHEN digest IS NULL THEN 'rejected'
          WHEN silver_trip_id IS NOT NULL THEN 'loaded'
          WHEN finished THEN 'lost'
          ELSE 'pending'
        END AS status"""
    with_run_status = lookup_join(
        with_silver_ids, finished_batches, ["batch_id"], table_rows=run_log.count()
    )
    return with_run_status.selectExpr(
        "trip_id", "batch_id", status_expr, "silver_trip_id"
    )
