"""Silver to gold: full rebuilds, incremental appends and upserts of the star schema."""

import hashlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from farehouse.operators.reconcile import deduplicate_new_rows, anti_join_large_table
from farehouse.operators.records import normalize_doubles, truncate_timestamps
from farehouse.operators.skew import broadcast_if_small
from farehouse.operators.upsert import upsert
from farehouse.plans.audit import commit_stage
from farehouse.plans.history import get_partitions_to_scan
from farehouse.plans.issued import IssuedKeys, write_issued_keys
from farehouse.runtime import (
    MaterializedFrame,
    run_concurrently,
    literal_table,
    materialize,
)
from farehouse.schema import GOLD_TABLES
from farehouse.sources.warehouse import Part, Warehouse
from farehouse.star import DATETIME, DIMENSIONS, FACT_TABLE, Dimension, Star

# Tracks the silver parts that the published star was built from. Empty if the star was changed independently of silver.
SOURCES_TABLE = "modelled_silver"


def write_star(
    warehouse: Warehouse, tables: Iterable[str] = tuple(GOLD_TABLES)
) -> list[Part]:
    """Write the next version of the given gold tables from all of silver, without publishing them.

    Tables that an interrupted rebuild completed from the same silver input are reused rather than rewritten.
    """
    input_paths = " ".join(
        part.path
        for table in ("silver", *GOLD_TABLES)
        for part in warehouse.parts(table)
    )
    table_dfs = IssuedKeys.of(warehouse).star_tables(
        MaterializedFrame(
            _read_trips_with_addresses(warehouse), warehouse.rows("silver")
        )
    )
    return warehouse.write_all(
        {name: table_dfs[name] for name in tables},
        hashlib.sha256(input_paths.encode()).hexdigest(),
    )


def _read_trips_with_addresses(warehouse: Warehouse) -> DataFrame:
    return normalize_doubles(
        warehouse.read_addressed("silver", warehouse.parts("silver"))
    )


def rebuild_star(warehouse: Warehouse, run_id: int | None = None) -> bool:
    """Atomically replace all eight gold tables. If silver is empty, leave gold unchanged and return False."""
    if not warehouse.rows("silver"):
        return False
    finished_batches = [] if run_id is None else [run_id]
    parts = write_star(warehouse)
    row_count = warehouse.rows("silver")
    commit_stage(
        warehouse,
        "gold",
        run_id,
        row_count,
        finished_batches=finished_batches,
        replace=parts,
        keep=_get_source_parts(warehouse),
    )
    return True


def repair_star(warehouse: Warehouse, legacy_star: Star) -> None:
    """Rebuild and publish the star from all of silver, reusing the keys of a possibly stale or corrupt legacy star.

    Each natural key in use retains its smallest surrogate key from ``legacy_star``, including in later runs. The legacy
    star stores timestamps at second precision, so pickup/dropoff pairs are matched at second precision here too.
    """
    trips = MaterializedFrame(
        truncate_timestamps(_read_trips_with_addresses(warehouse)),
        warehouse.rows("silver"),
    )

    def repair_dimension(dimension: Dimension) -> tuple[Part, Part]:
        """Write the dimension and its issued-keys table, using a single shuffle of the in-use and legacy values."""
        table = dimension.table
        key = dimension.key
        natural_key = dimension.natural
        in_use_df = trips.frame.select(*natural_key, lit(True).alias("in_use"))
        combined_df = (
            legacy_star[dimension]
            .select(*natural_key, key)
            .unionByName(in_use_df, allowMissingColumns=True)
        )
        merged_df = combined_df.groupBy(*natural_key).agg(
            F.min(key).cast("string").alias(key), F.max("in_use").alias("in_use")
        )
        keyed_df = merged_df.filter("in_use").withColumn(
            key, coalesce(key, dimension.key_value())
        )
        dimension_part = warehouse.write(
            table, keyed_df.withColumns(dimension.attributes())
        )
        issued_members = warehouse.read_parts(table, [dimension_part]).filter(
            col(key) != dimension.key_value()
        )
        return dimension_part, write_issued_keys(warehouse, dimension, issued_members)

    repaired_parts = run_concurrently(
        warehouse.spark,
        (partial(repair_dimension, dimension) for dimension in DIMENSIONS),
    )
    dimension_parts, issued_key_parts = zip(*repaired_parts, strict=True)
    fact_part = warehouse.write(
        FACT_TABLE, IssuedKeys.of(warehouse, issued_key_parts).stored_facts(trips)
    )
    source_parts = _get_source_parts(warehouse, matches_silver=False)
    commit_stage(
        warehouse,
        "repair",
        None,
        trips.rows,
        replace=[fact_part, *dimension_parts],
        keep=[*issued_key_parts, *source_parts],
    )


def replace_dimensions(
    warehouse: Warehouse, trips: DataFrame, *dimensions: Dimension
) -> list[DataFrame]:
    """Overwrite only the given dimensions from clean trips and return them as stored. Member keys do not change."""
    warehouse.publish(
        replace=warehouse.write_all(
            {dim.table: dim.members(trips) for dim in dimensions}
        )
    )
    return [warehouse.read(dim.table) for dim in dimensions]


def extend_star(warehouse: Warehouse, run_id: int | None = None) -> bool:
    """Append only the silver rows added since the star was last in sync, giving the same result as ``rebuild_star``.

    Falls back to a full rebuild if silver was changed by anything other than appends.
    """
    processed_parts = {part.path: part.rows for part in warehouse.parts(SOURCES_TABLE)}
    silver_parts = warehouse.parts("silver")
    if not processed_parts or not processed_parts.items() <= {
        (part.path, part.rows) for part in silver_parts
    }:
        return rebuild_star(warehouse, run_id)
    new_parts = [part for part in silver_parts if part.path not in processed_parts]
    trips = normalize_doubles(warehouse.read_parts("silver", new_parts))
    row_count = sum(part.rows for part in new_parts)
    if row_count:
        batch = _StarBatch(warehouse, MaterializedFrame(trips, row_count))
        parts = warehouse.write_all({FACT_TABLE: batch.facts} | batch.unseen_members())
    else:
        parts = [Part.empty(table) for table in GOLD_TABLES]
    finished_batches = [] if run_id is None else [run_id]
    commit_stage(
        warehouse,
        "gold",
        run_id,
        row_count,
        finished_batches=finished_batches,
        append=parts,
        keep=_get_source_parts(warehouse),
    )
    return True


def append_to_star(warehouse: Warehouse, trips: DataFrame, trip_count: int) -> None:
    """Append the facts and dimension members of ``trip_count`` typed rows, skipping those already in the star."""
    batch = _StarBatch(
        warehouse, MaterializedFrame(normalize_doubles(trips), trip_count)
    )
    stored_facts = warehouse.read(FACT_TABLE, partitions=batch.months)
    # Trip rows are much narrower than fact rows, so add the dimension keys only after any shuffle.
    new_trips_df = deduplicate_new_rows(
        batch.trips.frame,
        stored_facts,
        "trip_id",
        trip_count,
        warehouse.rows(FACT_TABLE),
    )
    parts = warehouse.write_all(
        {FACT_TABLE: batch.keys.facts(new_trips_df)} | batch.unseen_members()
    )
    commit_stage(
        warehouse,
        "gold",
        None,
        trip_count,
        append=parts,
        keep=_get_source_parts(warehouse, matches_silver=False),
    )


def _get_source_parts(warehouse: Warehouse, matches_silver: bool = True) -> list[Part]:
    parts = warehouse.parts("silver") if matches_silver else []
    return [part.listed_under(SOURCES_TABLE) for part in [Part.empty("silver"), *parts]]


class _StarBatch:
    """A batch of clean trips to load into the star, with its fact rows and the month partitions it affects."""

    def __init__(self, warehouse: Warehouse, trips: MaterializedFrame):
        self.warehouse = warehouse
        self.trips = trips
        self.keys = IssuedKeys.of(warehouse)
        self.facts = self.keys.facts(trips.frame)
        self.months = get_partitions_to_scan(
            warehouse, FACT_TABLE, self.facts, trips.rows
        )

    def unseen_in(self, dimension: Dimension) -> DataFrame:
        stored_df = self.warehouse.read(dimension.table, partitions=self.months)
        members = self.keys.members(dimension, self.trips.frame)
        return anti_join_large_table(
            members,
            stored_df,
            dimension.key,
            self.trips.rows,
            self.warehouse.rows(dimension.table),
        )

    def unseen_members(self) -> dict[str, DataFrame]:
        return {dim.table: self.unseen_in(dim) for dim in DIMENSIONS}


def refresh_star(
    warehouse: Warehouse, trips: DataFrame, *, matches_silver: bool = False
) -> DataFrame:
    """Upsert corrected or new trips, one row per ``trip_id``, into the star so that it matches a full rebuild.

    Returns the inserted, updated and deleted row counts per table. No stored table is shuffled as long as the
    corrections are small enough to broadcast. Only files that contain a corrected fact or an orphaned dimension member
    are rewritten.

    Set ``matches_silver`` if silver also contains these corrections, so that ``extend_star`` can resume incrementally.
    """
    counts_before = {table: warehouse.rows(table) for table in GOLD_TABLES}
    corrected = materialize(normalize_doubles(trips))
    batch = _StarBatch(warehouse, corrected)
    incoming_facts = batch.facts
    trip_ids = broadcast_if_small(corrected.frame.select("trip_id"), corrected.rows)
    affected_df, unaffected_parts = warehouse.take_files(FACT_TABLE, trip_ids)
    replaced, rewritten_part = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(affected_df.join(trip_ids, "trip_id", "semi")),
            lambda: warehouse.write(
                FACT_TABLE,
                upsert(affected_df, incoming_facts, ["trip_id"], corrected.rows),
            ),
        ],
    )
    new_fact = [*unaffected_parts, rewritten_part]
    refresh_tasks = [
        partial(_refresh_dimension, batch, dim, replaced, new_fact)
        for dim in DIMENSIONS
    ]
    updated_count, *dimension_results = run_concurrently(
        warehouse.spark,
        [replaced.frame.exceptAll(incoming_facts).count, *refresh_tasks],
    )
    dimension_parts = [
        part
        for retained_parts, added_part in dimension_results
        for part in [*retained_parts, added_part]
    ]
    warehouse.publish(
        replace=[
            *new_fact,
            *dimension_parts,
            *_get_source_parts(warehouse, matches_silver),
        ]
    )

    inserted_counts = {FACT_TABLE: corrected.rows - replaced.rows} | {
        added_part.table: added_part.rows for _, added_part in dimension_results
    }
    changes = []
    for table, rows_before in counts_before.items():
        rows_after = warehouse.rows(table)
        deleted_count = rows_before + inserted_counts[table] - rows_after
        changes.append(
            (
                table,
                rows_before,
                inserted_counts[table],
                updated_count if table == FACT_TABLE else 0,
                deleted_count,
                rows_after,
            )
        )
    count_schema = dict.fromkeys(
        ("rows_before", "inserted", "updated", "deleted", "rows_after"), "bigint"
    )
    return literal_table(
        warehouse.spark, {"table_name": "string", **count_schema}, changes
    )


def _refresh_dimension(
    batch: _StarBatch,
    dimension: Dimension,
    replaced: MaterializedFrame,
    new_fact: list[Part],
) -> tuple[list[Part], Part]:
    """Add new members and remove orphaned ones. Return the parts with retained members and the part with new ones."""
    warehouse = batch.warehouse
    table = dimension.table
    key = dimension.key
    added_part = warehouse.write(table, batch.unseen_in(dimension))

    # A member can only be orphaned if a replaced fact referenced it and no corrected fact does.
    old_keys, new_keys = (
        df.select(key).distinct() for df in (replaced.frame, batch.facts)
    )
    orphan_candidates = batch.keys.not_issued(
        dimension, old_keys.join(new_keys, key, "anti")
    )
    months = (
        get_partitions_to_scan(warehouse, FACT_TABLE, replaced.frame, replaced.rows)
        if dimension == DATETIME
        else None
    )
    orphans = materialize(
        anti_join_large_table(
            orphan_candidates,
            warehouse.read_parts(FACT_TABLE, new_fact, months),
            key,
            replaced.rows,
        )
    )
    if not orphans.rows:
        return warehouse.parts(table), added_part
    orphan_keys = broadcast_if_small(orphans.frame, orphans.rows)
    affected_df, unaffected_parts = warehouse.take_files(table, orphan_keys, months)
    return [
        *unaffected_parts,
        warehouse.write(table, affected_df.join(orphan_keys, key, "anti")),
    ], added_part
