"""Surrogate keys issued by a legacy system and preserved in the star schema.

Each affected dimension has a separate mapping table of those members and the ``content_key`` they would otherwise have.
Every write to the star remaps content keys to issued keys. Dimensions without issued keys still need no join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from farehouse.operators.addressed import attach_matches, find_matches
from farehouse.operators.skew import fits_broadcast, hot_keys, lookup_join
from farehouse.runtime import MaterializedFrame, run_concurrently
from farehouse.schema import GOLD_TABLES
from farehouse.sources.warehouse import Part, Warehouse
from farehouse.star import DIMENSIONS, FACT_TABLE, Dimension, facts


def issued_keys_table_name(dimension: Dimension) -> str:
    return f"{dimension.table}_issued"


def write_issued_keys(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame
) -> Part:
    """Write the next version of a dimension's mapping table from clean, unique natural keys and their issued keys."""
    enriched_df = members.withColumn("content_key", dimension.key_value()).withColumns(
        dimension.attributes()
    )
    return warehouse.write(
        issued_keys_table_name(dimension),
        enriched_df.select(*GOLD_TABLES[dimension.table], "content_key"),
    )


@dataclass(frozen=True)
class IssuedKeys:
    """Builds facts and dimension members like ``farehouse.star``, but uses issued keys where they exist."""

    lists: Mapping[Dimension, MaterializedFrame]

    @classmethod
    def of(
        cls, warehouse: Warehouse, unpublished_parts: Sequence[Part] = ()
    ) -> "IssuedKeys":
        mappings = {}
        for dimension in DIMENSIONS:
            table = issued_keys_table_name(dimension)
            parts = [
                part for part in unpublished_parts if part.table == table
            ] or warehouse.parts(table)
            if row_count := sum(part.rows for part in parts):
                mappings[dimension] = MaterializedFrame(
                    warehouse.read_parts(table, parts), row_count
                )
        return cls(mappings)

    def facts(self, trips: DataFrame) -> DataFrame:
        return self._swapped(facts(trips))

    def stored_facts(self, trips: MaterializedFrame) -> DataFrame:
        """Build the ``facts`` of trips with row addresses. Trips are shuffled at most once, before any key is added."""
        broadcast_mappings = {
            dim: mapping
            for dim, mapping in self.lists.items()
            if fits_broadcast(mapping.frame, mapping.rows)
        }
        large_dimensions = [dim for dim in self.lists if dim not in broadcast_mappings]
        if not large_dimensions:
            return self.facts(trips.frame)

        def lookup_issued_keys(dimension: Dimension) -> DataFrame:
            probe_df = trips.frame.withColumn("content_key", dimension.key_value())
            mapping_df = self.lists[dimension].frame.select(
                "content_key", dimension.key
            )
            return find_matches(probe_df, mapping_df, "content_key", "inner").drop(
                "content_key"
            )

        matches = run_concurrently(
            trips.frame.sparkSession,
            (partial(lookup_issued_keys, dim) for dim in large_dimensions),
        )
        key_exprs = {dim.key: dim.key_value() for dim in DIMENSIONS}
        key_exprs |= {
            dim.key: coalesce(dim.key, key_exprs[dim.key]) for dim in large_dimensions
        }
        keyed_df = attach_matches(trips.frame, matches, trips.rows).withColumns(
            key_exprs
        )
        return IssuedKeys(broadcast_mappings)._swapped(
            keyed_df.select(*GOLD_TABLES[FACT_TABLE])
        )

    def members(self, dimension: Dimension, trips: DataFrame) -> DataFrame:
        return self._swapped(dimension.members(trips), hot=[])

    def star_tables(self, trips: MaterializedFrame) -> dict[str, DataFrame]:
        """Build all star schema tables from trips with row addresses.

        Members with an issued key are retained even if no trip uses them, since other systems may reference them.
        """
        tables = {FACT_TABLE: self.stored_facts(trips)} | {
            dim.table: dim.members(trips.frame) for dim in DIMENSIONS
        }
        for dim, mapping in self.lists.items():
            unmapped_members = self._without(tables[dim.table], dim, "content_key")
            tables[dim.table] = mapping.frame.drop("content_key").unionByName(
                unmapped_members
            )
        return tables

    def not_issued(self, dimension: Dimension, keys: DataFrame) -> DataFrame:
        return (
            self._without(keys, dimension, dimension.key)
            if dimension in self.lists
            else keys
        )

    def _without(
        self, df: DataFrame, dimension: Dimension, mapping_column: str
    ) -> DataFrame:
        mapping = self.lists[dimension]
        key = dimension.key
        return lookup_join(
            df,
            mapping.frame.select(mapping_column).toDF(key),
            [key],
            "anti",
            table_rows=mapping.rows,
            hot=[],
        )

    def _swapped(self, df: DataFrame, hot: list[int] | None = None) -> DataFrame:
        key_mappings = {
            dim.key: MaterializedFrame(
                mapping.frame.select("content_key", dim.key), mapping.rows
            )
            for dim, mapping in self.lists.items()
            if dim.key in df.columns
        }
        return remap_keys(df, key_mappings, hot)


def remap_keys(
    df: DataFrame,
    key_mappings: Mapping[str, MaterializedFrame],
    hot: list[int] | None = None,
) -> DataFrame:
    """Remap each named key column using its two-column (old key, new key) table. Unmapped values are unchanged."""
    remapped_df = df
    for key, mapping in key_mappings.items():
        skewed_keys = (
            hot_keys(df, [key])
            if hot is None and not fits_broadcast(mapping.frame, mapping.rows)
            else hot
        )
        joined_df = lookup_join(
            remapped_df,
            mapping.frame.toDF(key, "new_key"),
            [key],
            table_rows=mapping.rows,
            hot=skewed_keys,
        )
        remapped_df = joined_df.withColumn(key, coalesce("new_key", key)).select(
            *df.columns
        )
    return remapped_df
