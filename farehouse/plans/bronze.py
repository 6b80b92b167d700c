"""Ingest CSV files into bronze, appending every record that is not already there as raw strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from farehouse.functions.keys import surrogate_key
from farehouse.operators.reconcile import find_new_records
from farehouse.operators.skew import broadcast_if_small
from farehouse.plans.audit import commit_stage
from farehouse.plans.history import read_duplicate_candidates
from farehouse.runtime import run_concurrently, materialize
from farehouse.sources.landing import Delivery, Landing, open_delivery
from farehouse.sources.warehouse import Part, Warehouse


def next_batch_id(warehouse: Warehouse) -> int:
    """Return one more than the highest batch id in bronze or the run log, which also covers archived batches."""
    return (
        max(warehouse.batches("bronze") | warehouse.batches("run_log"), default=0) + 1
    )


def ingest_folder(
    warehouse: Warehouse,
    folder: str,
    *,
    changed_only: bool = False,
    skip_hidden: bool = False,
) -> int:
    """Ingest the new records in a landing folder into bronze. Return the id of the new batch, which may be empty.

    With ``changed_only``, files whose size and modification time are unchanged since the last such run are skipped.
    With ``skip_hidden``, names that start with a dot or an underscore are skipped as in-progress uploads.
    """
    landing = Landing.at(warehouse.spark, folder, skip_hidden)
    if not changed_only:
        return ingest_text(warehouse, landing.text())
    # Record file versions before reading, so a file that changes in between is read again by the next run.
    versions_part = warehouse.write("loaded_files", landing.versions())
    changed_files = list_changed_files(
        warehouse.read_parts("loaded_files", [versions_part]),
        warehouse.read("loaded_files"),
    )
    return ingest_text(
        warehouse,
        landing.text().filter(col("encoded_name").isin(changed_files)),
        also_replace=[versions_part],
    )


def list_changed_files(
    current_versions: DataFrame, loaded_versions: DataFrame
) -> list[str]:
    """Return the encoded names of new or modified files. Safe to collect, as Spark's file listing is at least as big."""
    return [
        row.encoded_name for row in current_versions.subtract(loaded_versions).collect()
    ]


def ingest_text(
    warehouse: Warehouse, text_df: DataFrame, also_replace: Sequence[Part] = ()
) -> int:
    """Append the records that are not in bronze as a new batch, and overwrite staging with exactly those rows.

    The batch is written once and registered under both tables, so their rows and ids are always consistent.
    """
    warehouse.ensure("bronze", "staging", "malformed_lines")
    batch_id = next_batch_id(warehouse)
    with open_delivery(text_df) as delivery:
        bronze_part, (malformed_part, records_read) = run_concurrently(
            warehouse.spark,
            [
                lambda: _write_bronze_batch(warehouse, delivery, batch_id),
                lambda: _quarantine_malformed_lines(warehouse, delivery, batch_id),
            ],
        )
    commit_stage(
        warehouse,
        "bronze",
        batch_id,
        records_read,
        finished_batches=[batch_id],
        replace=[bronze_part.listed_under("staging"), *also_replace],
        append=[bronze_part, malformed_part],
    )
    return batch_id


def _write_bronze_batch(
    warehouse: Warehouse, delivery: Delivery, batch_id: int
) -> Part:
    records = delivery.records("line_id")
    if warehouse.rows("bronze"):
        line_count, hot_hashes = run_concurrently(
            warehouse.spark, [delivery.body.count, delivery.hot_records]
        )
        records = find_new_records(
            records,
            read_duplicate_candidates(warehouse, "bronze", records, line_count),
            hot_hashes,
        )
    # Duplicate records have different line ids, so each gets its own trip id without a shuffle.
    batch_df = records.withColumn("batch_id", lit(batch_id).cast("bigint"))
    return warehouse.write(
        "bronze", batch_df.withColumn("trip_id", surrogate_key("batch_id", "line_id"))
    )


def _quarantine_malformed_lines(
    warehouse: Warehouse, delivery: Delivery, batch_id: int
) -> tuple[Part, int]:
    """Quarantine the malformed lines that no earlier run has seen, and count the records in the same pass."""
    malformed_cols = [
        expr(f"if(kind = 'malformed', {name}, NULL) AS {name}")
        for name in ("file_name", "line_text")
    ]
    line_counts = materialize(
        delivery.lines()
        .groupBy("kind", *malformed_cols)
        .agg(expr("count(*) AS copies")),
        records=expr("coalesce(sum(if(kind = 'record', copies, 0)), 0)"),
        malformed=expr("count_if(kind = 'malformed')"),
    )
    if not line_counts.metrics["malformed"]:
        return Part.empty("malformed_lines"), line_counts.metrics["records"]
    malformed_df = line_counts.frame.filter("kind = 'malformed'").withColumn(
        "batch_id", lit(batch_id).cast("bigint")
    )
    # Only previously quarantined lines from the same files can match, so the rest of the table need not be shuffled.
    file_names = broadcast_if_small(
        malformed_df.select("file_name").distinct(), line_counts.rows
    )
    quarantined_df = warehouse.read("malformed_lines").join(
        file_names, "file_name", "semi"
    )
    new_malformed_df = malformed_df.join(
        quarantined_df, ["file_name", "line_text"], "anti"
    )
    return (
        warehouse.write("malformed_lines", new_malformed_df),
        line_counts.metrics["records"],
    )
