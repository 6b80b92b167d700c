"""Merge keyed changes into stored tables: full-row trip corrections and new dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from farehouse.operators.records import normalize_doubles
from farehouse.operators.skew import broadcast_if_small, join_null_safe
from farehouse.operators.upsert import WRITE_ORDER, get_last_per_key, get_latest_writes
from farehouse.plans.audit import commit_stage
from farehouse.plans.gold import extend_star, refresh_star
from farehouse.plans.issued import remap_keys, write_issued_keys
from farehouse.runtime import materialize
from farehouse.sources.warehouse import Part, Warehouse
from farehouse.star import FACT_TABLE, Dimension


def merge_writes(warehouse: Warehouse, writes: DataFrame) -> DataFrame:
    """Upsert full-row writes into silver using last-write-wins, and return the affected trips as now stored.

    Silver records which write produced each row, so an older write never overwrites a newer one, even if it arrives in
    a later call. Only the silver files that contain an affected trip are rewritten.
    """
    latest_writes = materialize(get_latest_writes(normalize_doubles(writes)))
    trip_ids = broadcast_if_small(
        latest_writes.frame.select("trip_id"), latest_writes.rows
    )
    affected_df, unaffected_parts = warehouse.take_files("silver", trip_ids)
    silver = normalize_doubles(affected_df)
    candidates = silver.join(trip_ids, "trip_id", "semi").unionByName(
        latest_writes.frame, allowMissingColumns=True
    )
    # Rows that were never corrected have a null write time, which sorts before every write.
    latest_df = get_last_per_key(
        candidates, ["trip_id"], WRITE_ORDER, stored_batch=F.max("batch_id")
    )
    upserted_df = latest_df.drop("batch_id").withColumnRenamed(
        "stored_batch", "batch_id"
    )
    merged_part = warehouse.write(
        "silver", silver.join(trip_ids, "trip_id", "anti").unionByName(upserted_df)
    )
    commit_stage(
        warehouse,
        "correct",
        None,
        latest_writes.rows,
        replace=[merged_part],
        keep=unaffected_parts,
    )
    return warehouse.read_parts("silver", [merged_part]).join(
        trip_ids, "trip_id", "semi"
    )


def apply_corrections(warehouse: Warehouse, writes: DataFrame) -> DataFrame:
    """Merge writes into silver and propagate them to the star schema. Return the change counts per gold table."""
    extend_star(warehouse)
    return refresh_star(warehouse, merge_writes(warehouse, writes), matches_silver=True)


def merge_members(
    warehouse: Warehouse, dimension: Dimension, trips: DataFrame
) -> DataFrame:
    """Merge the members of clean trips into a dimension with externally issued keys, keeping one key per member.

    Each member retains its smallest issued key, including across later appends, corrections and rebuilds. Facts that
    reference its other keys are remapped to that key. Returns the members with ``issued_id`` and ``trip_count``.
    """
    key = dimension.key
    natural_key = dimension.natural
    stored_df = normalize_doubles(warehouse.read(dimension.table))
    existing_members = stored_df.select(
        *natural_key,
        nullif(key, dimension.key_value()).alias("issued_id"),
        lit(0).alias("trips"),
    )
    members = (
        existing_members.unionByName(
            trips.select(*natural_key, lit(1).alias("trips")), allowMissingColumns=True
        )
        .groupBy(*natural_key)
        .agg(F.min("issued_id").alias("issued_id"), F.sum("trips").alias("trip_count"))
        .withColumn(key, coalesce("issued_id", dimension.key_value()))
        .withColumns(dimension.attributes())
    )
    usage_part = warehouse.write(
        f"{dimension.table}_usage", members, home=dimension.table
    )
    merged_df = warehouse.read_parts(usage_part.table, [usage_part])
    issued_keys_part = write_issued_keys(
        warehouse, dimension, merged_df.filter("issued_id IS NOT NULL")
    )
    fact_parts = (
        _remap_fact_keys(warehouse, dimension, stored_df, merged_df)
        if warehouse.rows(FACT_TABLE)
        else []
    )
    warehouse.publish(
        replace=[
            usage_part,
            usage_part.listed_under(dimension.table),
            issued_keys_part,
            *fact_parts,
        ]
    )
    return merged_df.select(key, *natural_key, "issued_id", "trip_count")


def _remap_fact_keys(
    warehouse: Warehouse,
    dimension: Dimension,
    stored_df: DataFrame,
    merged_df: DataFrame,
) -> list[Part]:
    """Remap foreign keys retired by the merge to their surviving keys, and return all parts of the fact table."""
    key = dimension.key
    natural_key = dimension.natural
    key_pairs = join_null_safe(
        stored_df,
        merged_df.select(*natural_key, col(key).alias("survivor")),
        natural_key,
        "inner",
    )
    key_mapping = materialize(
        key_pairs.filter(f"{key} != survivor")
        .groupBy(key)
        .agg(F.min("survivor").alias("survivor"))
    )
    affected_df, unaffected_parts = warehouse.take_files(
        FACT_TABLE, broadcast_if_small(key_mapping.frame.select(key), key_mapping.rows)
    )
    return [
        *unaffected_parts,
        warehouse.write(FACT_TABLE, remap_keys(affected_df, {key: key_mapping})),
    ]
