"""Partition pruning: read only the partitions of a stored table that are relevant to a batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, to_date

from farehouse.functions.months import month_key, parse_pickup_time
from farehouse.operators.skew import lookup_join
from farehouse.runtime import materialize
from farehouse.sources.warehouse import MONTH_PARTITIONERS, Warehouse

# Finding a batch's dates costs an extra scan, which only pays off once the table is this many times the batch's size.
PARTITION_PRUNING_THRESHOLD = 10


def read_matching_pickup_days(
    warehouse: Warehouse, table: str, batch: DataFrame
) -> DataFrame:
    """Read the bronze or silver rows that share a pickup date with a typed or raw batch, pruning all other months."""
    pickup_days = batch.select(
        to_date(parse_pickup_time(batch)).alias("_day")
    ).distinct()
    pickup_days = materialize(pickup_days, months=collect_set(month_key(col("_day"))))
    stored_df = warehouse.read(table, partitions=set(pickup_days.metrics["months"]))
    dated_df = stored_df.withColumn("_day", to_date(parse_pickup_time(stored_df)))
    return lookup_join(
        dated_df,
        pickup_days.frame,
        ["_day"],
        "semi",
        table_rows=pickup_days.rows,
        match_nulls=True,
    ).drop("_day")


def read_duplicate_candidates(
    warehouse: Warehouse, table: str, batch: DataFrame, batch_rows: int
) -> DataFrame:
    """Read a superset of the bronze or silver rows that could duplicate a row in the batch."""
    should_prune = warehouse.rows(table) > PARTITION_PRUNING_THRESHOLD * batch_rows
    return (
        read_matching_pickup_days(warehouse, table, batch)
        if should_prune
        else warehouse.read(table)
    )


def get_partitions_to_scan(
    warehouse: Warehouse, table: str, batch: DataFrame, batch_rows: int
) -> set[int] | None:
    """Return the table partitions that the batch's rows map to, or None if the table is small enough to scan fully."""
    if warehouse.rows(table) <= PARTITION_PRUNING_THRESHOLD * batch_rows:
        return None
    return set(batch.agg(collect_set(MONTH_PARTITIONERS[table](batch))).first()[0])
