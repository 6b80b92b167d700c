"""Streaming versions of the three load stages. Each runs the batch code per micro-batch, using the tables as state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.streaming import StreamingQuery

from farehouse.plans.bronze import list_changed_files, ingest_text
from farehouse.plans.gold import append_to_star, extend_star
from farehouse.plans.receipts import write_file_receipts
from farehouse.plans.silver import OnError, promote, promote_pending
from farehouse.runtime import KEY_CODEC, materialize
from farehouse.sources.landing import Landing
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.runner import start_stream


def follow_folder(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    *,
    to_star: bool = False,
    on_error: OnError = "quarantine",
    time_formats: Sequence[str] = (),
    skip_hidden: bool = False,
    receipts: bool = False,
    **options,
) -> StreamingQuery:
    """Ingest each new CSV file in a folder into bronze and silver, and into the star schema if ``to_star`` is set.

    See ``run_load`` for ``on_error``, ``time_formats`` and ``skip_hidden``. ``options``, such as
    ``maxBytesPerTrigger``, are passed to the file source. Changes to already ingested files are left to the batch
    load. If ``receipts`` is set, one row per file is written to the ``file_receipts`` table.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, _: int) -> None:
        landing = Landing.at(spark, folder, skip_hidden)
        file_versions_df = (
            materialize(landing.versions(hidden_only=True)).frame
            if landing.hidden
            else None
        )
        changed_hidden_files = (
            list_changed_files(file_versions_df, warehouse.read("followed_files"))
            if landing.hidden
            else []
        )
        if changed_hidden_files:
            batch_df = batch_df.union(
                landing.text(hidden_only=True).filter(
                    col("encoded_name").isin(changed_hidden_files)
                )
            )
        if receipts:
            write_file_receipts(warehouse, landing, batch_df, time_formats)
        if batch_df.isEmpty():
            return
        batch_id = ingest_text(warehouse, batch_df)
        promote_pending(warehouse, on_error, batch_id, time_formats)
        if to_star:
            extend_star(warehouse, batch_id)
        if changed_hidden_files:
            warehouse.replace("followed_files", file_versions_df)

    lines_df = Landing.at(spark, folder, skip_hidden=True).stream(**options)
    # Hidden files do not trigger a micro-batch. This heartbeat source forces one per trigger without adding any rows.
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    heartbeat_df = rate_df.filter("value < 0").selectExpr(
        "string(value)", "false", "string(value)"
    )
    return start_stream(
        warehouse, "landing", lines_df.union(heartbeat_df), process_batch, every
    )


def follow_bronze(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append new, valid, deduplicated trips from a stream of bronze rows to silver, and quarantine invalid rows."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        row_count, batch_ids = batch_df.agg(count("*"), collect_set("batch_id")).first()
        promote(warehouse, batch_df, row_count, batch_ids=batch_ids)

    return start_stream(warehouse, "bronze", raw, process_batch, every)


def follow_silver(
    warehouse: Warehouse, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append facts and new dimension members from a stream of silver rows to the star schema."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Each use re-reads the micro-batch in full. Materializing it as Parquet lets each dimension prune columns.
        materialized = materialize(batch_df, KEY_CODEC)
        append_to_star(warehouse, materialized.frame, materialized.rows)

    return start_stream(warehouse, "silver", trips, process_batch, every)
