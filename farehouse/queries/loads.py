"""Queries for the load stages downstream of bronze, end-to-end pipeline runs and silver table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from farehouse.functions.months import parse_pickup_time
from farehouse.plans import silver
from farehouse.plans.audit import get_run_history
from farehouse.plans.corrections import merge_writes
from farehouse.plans.daily_summary import build_summary, refresh_summary
from farehouse.plans.gold import rebuild_star
from farehouse.plans.load import DATA_TABLES, run_load
from farehouse.quality.raw import count_promotion_outcomes
from farehouse.queries.landing import restore_landing_folder
from farehouse.reports.dashboard import build_dashboard_summary
from farehouse.sources.tables import (
    read_archive,
    read_table,
    read_trips,
    silver_rows,
    create_scratch_warehouse,
)
from farehouse.sources.warehouse import Warehouse
from farehouse.star import FACT_TABLE, Star


def _run_full_load(spark: SparkSession, data_dir: str, **seed_tables: str) -> Warehouse:
    location = create_scratch_warehouse(spark, data_dir, **seed_tables).files.folder
    return run_load(spark, restore_landing_folder(spark, data_dir), location)


def warehouse_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on an empty warehouse and return each table's row count."""
    return _run_full_load(spark, data_dir).count_rows(DATA_TABLES)


def warehouse_catch_up_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on an existing warehouse, resuming interrupted batches, and return each table's row count."""
    warehouse = _run_full_load(
        spark, data_dir, bronze="bronze_trips", silver="silver_trips", run_log="run_log"
    )
    return warehouse.count_rows(DATA_TABLES)


def _run_load_per_delivery(
    spark: SparkSession, data_dir: str, incremental: bool
) -> DataFrame:
    location = create_scratch_warehouse(spark).files.folder
    folder = read_archive(spark, data_dir).restore()
    for delivery in folder.deliveries:
        run_load(spark, folder.deliver(delivery), location, incremental=incremental)
    history = get_run_history(
        run_load(spark, folder.path, location, incremental=incremental)
    )
    return history.withColumn(
        "batch_id", col("batch_id").cast("int")
    ).withColumnRenamed("batch_id", "run_no")


def warehouse_runs_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline after each delivery and once more with no new data, and return each run's audit counts."""
    return _run_load_per_delivery(spark, data_dir, incremental=False)


def warehouse_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``warehouse_runs_by_delivery`` in incremental mode, producing the same tables from fewer input rows.

    Each run reads only new files and appends to the star schema.
    """
    return _run_load_per_delivery(spark, data_dir, incremental=True)


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the raw CSV files and return the dashboard's summary metrics."""
    return build_dashboard_summary(Star.published(_run_full_load(spark, data_dir)))


def _stage_and_promote_bronze(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(
        spark, data_dir, staging="bronze_trips", silver="silver_trips"
    )
    silver.promote_staging(warehouse)
    return warehouse


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all of bronze, append its new valid trips to silver, and return silver."""
    return silver_rows(_stage_and_promote_bronze(spark, data_dir).read("silver"))


def appended_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and promote all of bronze, and return only the trips appended to silver."""
    return silver_rows(
        _stage_and_promote_bronze(spark, data_dir).read("silver", adopted=False)
    ).drop("trip_id")


def resume_stopped_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote every bronze batch that did not complete the silver stage and return the appended rows."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, bronze="bronze_trips", silver="silver_trips", run_log="run_log"
    )
    silver.promote_pending(warehouse)
    return silver_rows(warehouse.read("silver", adopted=False))


def strict_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote bronze batches in strict mode, rejecting any batch with an invalid row, and return each batch's status."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_trips")
    silver.promote_pending(warehouse, on_error="refuse")
    added_counts = warehouse.read("silver").groupBy("batch_id").count()
    return (
        warehouse.read("batch_checks")
        .join(added_counts, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "if(invalid_count > 0, 'refused', 'loaded') AS status",
            "row_count",
            "invalid_count",
            "coalesce(count, 0) AS silver_added",
        )
    )


def stages_without_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each stage on empty input and return the row counts of the output tables, which must be unchanged."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, bronze="bronze_trips", silver="silver_trips"
    )
    rebuild_star(warehouse)
    silver.promote_staging(warehouse)
    row_counts = warehouse.count_rows(["bronze", "staging", "silver"])
    warehouse.truncate("silver")
    rebuild_star(warehouse)
    return row_counts.union(warehouse.count_rows([FACT_TABLE]))


def ensured_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing load tables, leave existing ones unchanged, and return each table's row count."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, bronze="bronze_trips", silver="silver_trips"
    )
    tables = ["bronze", "staging", "rejects", "silver"]
    created = warehouse.ensure(*tables)
    return warehouse.count_rows(tables).withColumn(
        "created", col("table_name").isin(created)
    )


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid bronze rows separately, and return the rejects with every column that failed validation."""
    warehouse = create_scratch_warehouse(spark)
    silver.split_by_validity(warehouse, read_table(spark, data_dir, "bronze_trips"))
    return warehouse.read("rejects")


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows, then recover those with month-first timestamps, currency symbols or unit suffixes."""
    warehouse = create_scratch_warehouse(spark)
    silver.quarantine(warehouse, read_table(spark, data_dir, "bronze_trips"))
    return silver.replay_rejects(warehouse)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bronze batch's rows by outcome: rejected, duplicated in the batch, already stored or to be written."""
    bronze = read_table(spark, data_dir, "bronze_trips")
    silver_trips = read_table(spark, data_dir, "silver_trips")
    return create_scratch_warehouse(spark).replace(
        "batch_audit", count_promotion_outcomes(bronze, silver_trips)
    )


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending writes into silver with last-write-wins semantics per trip, and return silver."""
    warehouse = create_scratch_warehouse(spark, data_dir, silver="silver_trips")
    merge_writes(warehouse, read_table(spark, data_dir, "trip_rewrites"))
    return warehouse.read("silver").drop("written_at")


def silver_dedup_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite silver, and return it with each trip's original number of copies."""
    return silver.deduplicate_silver(
        create_scratch_warehouse(spark, data_dir, silver="silver_trips")
    ).drop("write_id", "written_at")


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze and silver by pickup month and return monthly statistics for the rewritten tables."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, bronze="bronze_trips", silver="silver_trips"
    )

    def compact_and_summarize(table: str) -> DataFrame:
        warehouse.compact(table)
        df = warehouse.read(table)
        pickup_times = df.select(
            lit(table).alias("table_name"),
            "batch_id",
            parse_pickup_time(df).alias("time"),
        )
        return pickup_times.groupBy(
            "table_name", expr("trunc(date(time), 'month') AS pickup_month")
        ).agg(
            expr("count(*) AS row_count"),
            expr("sort_array(collect_set(batch_id)) AS batch_ids"),
            expr("min(time) AS first_pickup"),
            expr("max(time) AS last_pickup"),
        )

    return compact_and_summarize("bronze").union(compact_and_summarize("silver"))


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from the earlier batches, then refresh it with the latest batch."""
    warehouse = create_scratch_warehouse(spark, data_dir, silver="silver_trips")
    latest_batch_id = max(warehouse.batches("silver"), default=None)
    build_summary(
        warehouse,
        read_trips(spark, data_dir).filter(col("batch_id") < lit(latest_batch_id)),
    )
    return refresh_summary(warehouse, latest_batch_id)
