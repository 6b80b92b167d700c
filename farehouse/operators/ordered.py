"""Skew-tolerant running totals, lag/lead and medians over groups of any size.

A window function sends a whole group to one task, so plain windows are used only for groups that are small enough. A
hot group is range-partitioned into consecutive slices that are scanned independently, and one summary row per slice
carries state across the slice boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from farehouse.operators.skew import is_hot_key, join_null_safe, find_stored_hot_keys
from farehouse.runtime import materialize
from farehouse.session import get_parallelism

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of a non-null column, including the current row."""

    column: str

    def within(self, rows: WindowSpec) -> Column:
        return F.sum(self.column).over(rows.rowsBetween(_START, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.column)

    def carry(self, summary_col: str, slices_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(slices_window.rowsBetween(_START, -1))

    def resume(self, carry_in: Column, rows: WindowSpec) -> Column:
        return coalesce(carry_in, lit(0)) + self.within(rows)


@dataclass(frozen=True)
class RowIndex:
    """Zero-based row number within the group. Tied rows get different numbers."""

    def within(self, rows: WindowSpec) -> Column:
        return row_number().over(rows).cast("bigint") - 1

    def summary(self, sort_key: Column) -> Column:
        return expr("count(*)")

    def carry(self, summary_col: str, slices_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(slices_window.rowsBetween(_START, -1))

    def resume(self, carry_in: Column, rows: WindowSpec) -> Column:
        return coalesce(carry_in, lit(0)) + self.within(rows)


@dataclass(frozen=True)
class GroupSum:
    """Sum of a column over the entire group."""

    column: str

    def within(self, rows: WindowSpec) -> Column:
        return F.sum(self.column).over(rows.rowsBetween(_START, _END))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.column)

    def carry(self, summary_col: str, slices_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(slices_window.rowsBetween(_START, _END))

    def resume(self, carry_in: Column, rows: WindowSpec) -> Column:
        return carry_in


@dataclass(frozen=True)
class Lag:
    """Value of a column in the previous row, or null for the first row of a group."""

    column: str

    def within(self, rows: WindowSpec) -> Column:
        return lag(self.column).over(rows)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.column, sort_key)

    def carry(self, summary_col: str, slices_window: WindowSpec) -> Column:
        return lag(summary_col).over(slices_window)

    def resume(self, carry_in: Column, rows: WindowSpec) -> Column:
        return when(lag(lit(True)).over(rows), self.within(rows)).otherwise(carry_in)


@dataclass(frozen=True)
class Lead:
    """Value of a column in the next row, or null for the last row of a group."""

    column: str

    def within(self, rows: WindowSpec) -> Column:
        return lead(self.column).over(rows)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.column, sort_key)

    def carry(self, summary_col: str, slices_window: WindowSpec) -> Column:
        return lead(summary_col).over(slices_window)

    def resume(self, carry_in: Column, rows: WindowSpec) -> Column:
        return when(lead(lit(True)).over(rows), self.within(rows)).otherwise(carry_in)


Scan = RunningSum | RowIndex | GroupSum | Lag | Lead


def scan_groups(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed within each group in ``order_by`` order.

    ``order_by`` must be unique within a group. If ``group`` is empty, all rows form a single group.
    """
    if not group:
        return scan_groups(
            rows.withColumn("_all", lit(0)), ["_all"], order_by, **scans
        ).drop("_all")

    materialized = materialize(rows)
    hot_hashes = find_stored_hot_keys(materialized, group)
    group_window = Window.partitionBy(*group).orderBy(*order_by)
    window_cols = {name: scan.within(group_window) for name, scan in scans.items()}
    if not hot_hashes:
        return materialized.frame.withColumns(window_cols)
    is_hot = is_hot_key(group, hot_hashes)
    hot_df = _scan_in_slices(materialized.frame.filter(is_hot), group, order_by, scans)
    return (
        materialized.frame.filter(~is_hot).withColumns(window_cols).unionByName(hot_df)
    )


def _scan_in_slices(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    # Range bounds are sampled, so materialize the slices to give both branches below the same partitioning.
    num_partitions = get_parallelism(rows.sparkSession)
    partitioned_df = rows.repartitionByRange(num_partitions, *group, *order_by)
    sliced_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id())
    ).frame
    slice_key = [*group, "_slice"]

    sort_key = struct(*order_by)
    summary_df = sliced_df.groupBy(*slice_key).agg(
        *(scan.summary(sort_key).alias(name) for name, scan in scans.items())
    )
    slices_window = Window.partitionBy(*group).orderBy("_slice")
    carry_df = summary_df.select(
        *slice_key,
        *(scan.carry(name, slices_window).alias(name) for name, scan in scans.items()),
    )

    # Safe to broadcast: the row count is at most the number of hot keys plus slices, regardless of data size.
    joined_df = join_null_safe(
        sliced_df, broadcast(carry_df), slice_key, "inner"
    ).repartitionById(num_partitions, "_slice")
    local_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    scan_cols = {
        name: scan.resume(col(name), local_window) for name, scan in scans.items()
    }
    return joined_df.withColumns(scan_cols).drop("_slice")


def exact_medians(rows: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` and ``value_count`` of each group that has a non-null ``value_col``.

    Rows are first aggregated to a count per distinct value. Spark's built-in ``median`` holds all of those counts in
    one task's memory.
    """
    counts_df = (
        rows.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group, value_col)
        .agg(expr("count(*) AS copies"))
    )
    ranked_df = scan_groups(
        counts_df,
        group,
        [value_col],
        last_rank=RunningSum("copies"),
        value_count=GroupSum("copies"),
    )
    middle_df = ranked_df.filter(
        "2 * last_rank >= value_count AND 2 * (last_rank - copies) <= value_count"
    )
    return middle_df.groupBy(*group).agg(
        avg(value_col).alias("median"), F.max("value_count").alias("value_count")
    )
