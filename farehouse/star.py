"""The star schema: one fact table and seven dimensions.

Surrogate keys are hashes of the natural keys. The fact table is therefore a plain projection of the trips, with no
join or shuffle, and each dimension is a single ``distinct`` over its own columns.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, when

from farehouse.functions.keys import surrogate_key, with_address
from farehouse.functions.labels import band_label, band_order, decode
from farehouse.functions.times import calendar_parts, truncate_to_second
from farehouse.operators.addressed import attach_matches, find_matches
from farehouse.operators.skew import fits_broadcast, hot_keys, lookup_join
from farehouse.runtime import run_concurrently, materialize
from farehouse.schema import (
    DROPOFF_COLUMNS,
    GOLD_TABLES,
    PAYMENT_LABELS,
    PICKUP_COLUMNS,
    RATE_CODE_LABELS,
    TIMESTAMP_COLUMNS,
)
from farehouse.sources.warehouse import Warehouse

FACT_TABLE = "fact_table"


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: its surrogate key, natural key columns and derived attributes."""

    table: str
    key: str
    natural: tuple[str, ...]
    attributes: Callable[[], dict[str, Column]] = dict
    make_key: Callable[..., Column] = surrogate_key

    def key_value(self) -> Column:
        return self.make_key(*self.natural)

    def members(self, trips_df: DataFrame) -> DataFrame:
        """Build the dimension from cleaned trips. Nulls and unknown codes are treated as regular members."""
        members_df = (
            trips_df.select(*self.natural)
            .distinct()
            .withColumn(self.key, self.key_value())
        )
        return members_df.withColumns(self.attributes()).selectExpr(
            *GOLD_TABLES[self.table]
        )


def _datetime_key(pickup: str, dropoff: str) -> Column:
    """Build a key like ``2024010723_<hash>``: the pickup date and hour, followed by a hash of both timestamps."""
    pickup_hour_expr = f"year({pickup}) * 1000000L + month({pickup}) * 10000 + day({pickup}) * 100 + hour({pickup})"
    return concat(
        expr(f"nvl({pickup_hour_expr}, 0) || '_'"), surrogate_key(pickup, dropoff)
    )


def clock_hour_key() -> Column:
    """Extract the ``datetime_id`` prefix shared by all members with the same pickup date and hour.

    The datetime dimension has nearly as many rows as the fact table. A report at hourly or coarser grain can
    pre-aggregate both tables by this key before joining, which avoids shuffling either in full.
    """
    return expr("substring_index(datetime_id, '_', 1) AS clock_hour_key")


def _calendar_attributes() -> dict[str, Column]:
    truncated_timestamps = {
        name: truncate_to_second(name) for name in TIMESTAMP_COLUMNS
    }
    return (
        calendar_parts("pickup_datetime", "pick")
        | calendar_parts("dropoff_datetime", "drop")
        | truncated_timestamps
    )


def _distance_band_attributes() -> dict[str, Column]:
    return {
        "distance_category": band_label("trip_distance"),
        "band_order": band_order("trip_distance"),
    }


def _rate_code_attributes() -> dict[str, Column]:
    return {"rate_code_desc": decode("rate_code_id", RATE_CODE_LABELS)}


def _payment_type_attributes() -> dict[str, Column]:
    return {"payment_type_desc": decode("payment_type", PAYMENT_LABELS)}


DATETIME = Dimension(
    "datetime_dim",
    "datetime_id",
    TIMESTAMP_COLUMNS,
    _calendar_attributes,
    _datetime_key,
)
PASSENGER_COUNT = Dimension(
    "passenger_count_dim", "passenger_count_id", ("passenger_count",)
)
DISTANCE = Dimension(
    "trip_distance_dim",
    "trip_distance_id",
    ("trip_distance",),
    _distance_band_attributes,
)
RATE_CODE = Dimension(
    "rate_code_dim", "rate_code_dim_id", ("rate_code_id",), _rate_code_attributes
)
PICKUP_LOCATION = Dimension("pickup_location_dim", "pickup_loc_id", PICKUP_COLUMNS)
DROPOFF_LOCATION = Dimension("dropoff_location_dim", "dropoff_loc_id", DROPOFF_COLUMNS)
PAYMENT_TYPE = Dimension(
    "payment_type_dim", "payment_type_id", ("payment_type",), _payment_type_attributes
)

DIMENSIONS = (
    DATETIME,
    PASSENGER_COUNT,
    DISTANCE,
    RATE_CODE,
    PICKUP_LOCATION,
    DROPOFF_LOCATION,
    PAYMENT_TYPE,
)
PRIMARY_KEYS = {FACT_TABLE: "trip_id"} | {
    dimension.table: dimension.key for dimension in DIMENSIONS
}


def facts(trips_df: DataFrame) -> DataFrame:
    """Build one fact row per cleaned trip, with surrogate keys. Trips that share both timestamps remain separate rows."""
    foreign_keys = {dimension.key: dimension.key_value() for dimension in DIMENSIONS}
    return trips_df.withColumns(foreign_keys).selectExpr(*GOLD_TABLES[FACT_TABLE])


def star_tables(
    trips_df: DataFrame, dimensions: Iterable[Dimension] = DIMENSIONS
) -> dict[str, DataFrame]:
    """Return lazy fact and dimension DataFrames built from cleaned trips, keyed by table name."""
    return {FACT_TABLE: facts(trips_df)} | {
        dimension.table: dimension.members(trips_df) for dimension in dimensions
    }


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions, with row counts where known.

    If the fact table is materialized, ``addressed_fact`` reads it with its row address columns.
    """

    tables: Mapping[str, DataFrame]
    rows: Mapping[str, int] = field(default_factory=dict)
    addressed_fact: Callable[[], DataFrame] | None = None

    @classmethod
    def published(cls, warehouse: Warehouse) -> "Star":
        """Load the published star schema. All of its tables come from the same build."""
        tables = {name: warehouse.read(name) for name in GOLD_TABLES}
        read_addressed_fact = partial(
            warehouse.read_addressed, FACT_TABLE, warehouse.parts(FACT_TABLE)
        )
        return cls(
            tables, {name: warehouse.rows(name) for name in tables}, read_addressed_fact
        )

    @classmethod
    def over(
        cls,
        trips_df: DataFrame,
        *dimensions: Dimension,
        counted: Iterable[Dimension] = (),
    ) -> "Star":
        """Build a lazily evaluated star schema from cleaned trips, for ad hoc reports.

        The ``counted`` dimensions are materialized first, so that joins can broadcast them if they are small enough.
        """
        materialized = {
            dimension.table: materialize(dimension.members(trips_df))
            for dimension in counted
        }
        tables = star_tables(trips_df, dimensions) | {
            name: table.frame for name, table in materialized.items()
        }
        return cls(tables, {name: table.rows for name, table in materialized.items()})

    @classmethod
    def stored(cls, tables: Mapping[str, DataFrame]) -> "Star":
        """Build a star schema by materializing each DataFrame once and recording its row count."""
        results = run_concurrently(
            tables[FACT_TABLE].sparkSession,
            (partial(materialize, df) for df in tables.values()),
        )
        named_results = list(zip(tables, results, strict=True))
        dfs_by_table = {name: table.frame for name, table in named_results}
        return cls(
            dfs_by_table,
            {name: table.rows for name, table in named_results},
            partial(with_address, dfs_by_table[FACT_TABLE]),
        )

    @property
    def fact(self) -> DataFrame:
        return self.tables[FACT_TABLE]

    def __getitem__(self, dimension: Dimension) -> DataFrame:
        return self.tables[dimension.table]

    def create_views(self) -> None:
        """Register each table as a temporary view under its name."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)

    def join(self, *dimensions: Dimension) -> DataFrame:
        """Join the fact table to the given dimensions."""
        large_dims = [
            dim
            for dim in dimensions
            if not fits_broadcast(self[dim], self.rows.get(dim.table))
        ]
        # Run shuffle joins first, while the rows are still narrow.
        joined_df = (
            self._join_by_address(large_dims)
            if len(large_dims) > 1 and self.addressed_fact
            else self._join_in_turn(large_dims)
        )
        for dim in dimensions:
            if dim not in large_dims:
                joined_df = lookup_join(
                    joined_df, self[dim], [dim.key], table_rows=self.rows[dim.table]
                )
        return joined_df

    def _join_in_turn(self, large_dims: list[Dimension]) -> DataFrame:
        hot_keys_per_dim = run_concurrently(
            self.fact.sparkSession,
            (partial(hot_keys, self.fact, [dim.key]) for dim in large_dims),
        )
        joined_df = self.fact
        for dim, dim_hot_keys in zip(large_dims, hot_keys_per_dim, strict=True):
            joined_df = lookup_join(joined_df, self[dim], [dim.key], hot=dim_hot_keys)
        return joined_df

    def _join_by_address(self, large_dims: list[Dimension]) -> DataFrame:
        """Join by row address, shuffling the fact table once and without these foreign keys, which are half its size.

        A string key is carried with its dimension row only if it differs from the hash of that row's stored natural
        key. Otherwise it is recomputed after the join.
        """
        fact_df = self.addressed_fact()
        hash_flag_columns = {
            dim: f"_{dim.key}_is_hash"
            for dim in large_dims
            if dict(fact_df.dtypes)[dim.key] == "string"
        }

        def find_dimension_matches(dim: Dimension) -> DataFrame:
            matches_df = find_matches(fact_df, self[dim], dim.key)
            if dim not in hash_flag_columns:
                return matches_df
            flagged_df = matches_df.withColumn(
                hash_flag_columns[dim], dim.key_value().eqNullSafe(col(dim.key))
            )
            return flagged_df.withColumn(
                dim.key, when(~col(hash_flag_columns[dim]), col(dim.key))
            )

        matches = run_concurrently(
            fact_df.sparkSession,
            (partial(find_dimension_matches, dim) for dim in large_dims),
        )
        joined_df = attach_matches(
            fact_df.drop(*(dim.key for dim in large_dims)),
            matches,
            self.rows[FACT_TABLE],
        )
        for dim, flag_column in hash_flag_columns.items():
            joined_df = joined_df.withColumn(
                dim.key, when(col(flag_column), dim.key_value()).otherwise(col(dim.key))
            )
        return joined_df.drop(*hash_flag_columns.values())
