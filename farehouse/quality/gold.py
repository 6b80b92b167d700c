"""Reconcile a star schema against its source trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from farehouse.functions.keys import changed_fields
from farehouse.operators.records import truncate_timestamps
from farehouse.schema import TRIP_COLUMNS
from farehouse.star import DIMENSIONS, Star


def reconcile_trips_with_star(trips: DataFrame, star: Star) -> DataFrame:
    """Compare clean trips with a star that has unique keys. Return a ``status`` and both totals for each ``trip_id``.

    A fact without a trip is ``extra``, and a trip without a fact is ``missing``. A fact is ``unresolved`` if one of its
    foreign keys has no dimension row, ``changed`` if its values differ from the trip's (see ``changed_columns``), and
    ``equal`` otherwise.
    """
    flagged_star = Star.stored(
        {
            name: table.withColumn(f"in_{name}", lit(True))
            for name, table in star.tables.items()
        }
    )
    resolved_sql = " AND ".join(
        f"in_{dimension.table} IS TRUE" for dimension in DIMENSIONS
    )
    trip_struct = struct(*TRIP_COLUMNS)
    gold = flagged_star.join(*DIMENSIONS).select(
        "trip_id", expr(resolved_sql).alias("resolved"), trip_struct.alias("gold")
    )
    silver = truncate_timestamps(trips).select(
        "trip_id", "batch_id", trip_struct.alias("silver")
    )
    status_sql = """
        CASE
          WHEN silver IS NULL THEN 'extra'
          WHEN gold IS NULL THEN 'missing'
          WHEN NOT resolved THEN 'unresolved'
          WHEN silver = gold THEN 'equal'
          ELSE 'changed'
        END"""
    return (
        silver.join(gold, "trip_id", "full")
        .withColumn("status", expr(status_sql))
        .select(
            "trip_id",
            "batch_id",
            "status",
            when(
                col("status") == "changed",
                changed_fields("gold", "silver", TRIP_COLUMNS),
            ).alias("changed_columns"),
            expr("silver.total_amount AS silver_total"),
            expr("gold.total_amount AS gold_total"),
        )
    )
