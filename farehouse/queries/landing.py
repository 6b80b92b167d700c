"""Queries that scan landing CSV files, reconcile them with bronze and ingest them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import first

from farehouse.operators import reconcile
from farehouse.plans.audit import get_run_history
from farehouse.plans.bronze import ingest_folder
from farehouse.quality import deliveries
from farehouse.runtime import materialize
from farehouse.sources.archive import LINE_KEY_COLUMNS
from farehouse.sources.landing import is_trip_file, open_delivery, read_text
from farehouse.sources.tables import read_archive, read_table, create_scratch_warehouse
from farehouse.sources.warehouse import Warehouse


def restore_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore all archived files to a landing folder and return its path."""
    return read_archive(spark, data_dir).restore().deliver()


def _run_ingest(spark: SparkSession, data_dir: str, **seed_tables: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir, **seed_tables)
    ingest_folder(warehouse, restore_landing_folder(spark, data_dir))
    return warehouse


def csv_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of every trip file in the landing folder, parsing each file with its own header."""
    with open_delivery(
        read_text(spark, restore_landing_folder(spark, data_dir))
    ) as delivery:
        return materialize(delivery.records()).frame


def archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all archived files by column name, including each record's file ID and line number."""
    return read_archive(spark, data_dir).read().records(*LINE_KEY_COLUMNS)


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landing file is a trip file, along with its schema drift and line counts by type."""
    folder = read_archive(spark, data_dir).restore()
    file_report = deliveries.build_file_report(
        spark, folder.deliver()
    ).withColumnRenamed("file_path", "file_name")
    return (
        folder.names()
        .join(file_report, "file_name", "left")
        .groupBy("file_path")
        .agg(
            is_trip_file("file_path").alias("is_trip_file"),
            *(first(name).alias(name) for name in ("absent_columns", "extra_columns")),
            *(F.sum(name).alias(name) for name in deliveries.LINE_COUNT_CONDITIONS),
        )
    )


def missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered records that are not in bronze, including duplicates."""
    delivery = read_archive(spark, data_dir).read()
    bronze = read_table(spark, data_dir, "bronze_trips")
    return reconcile.find_new_records(
        delivery.records(*LINE_KEY_COLUMNS), bronze, delivery.hot_records()
    )


def reconciliation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each delivered record as present in or missing from bronze, without modifying any table."""
    delivery = read_archive(spark, data_dir).read()
    bronze = read_table(spark, data_dir, "bronze_trips")
    return reconcile.tag_match_status(
        delivery.records(*LINE_KEY_COLUMNS),
        bronze,
        LINE_KEY_COLUMNS,
        delivery.hot_records(),
    )


def edited_record_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered records that look new but are updates to a stored trip and would be double-counted."""
    bronze = read_table(spark, data_dir, "bronze_trips")
    return deliveries.find_edited_records(
        archived_records(spark, data_dir), bronze, LINE_KEY_COLUMNS
    )


def approx_known_record_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a Bloom filter of bronze and use only that filter to flag delivered records as possible duplicates."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_trips")
    bloom_filter = deliveries.build_bronze_bloom_filter(
        warehouse.read("bronze"), warehouse.rows("bronze")
    )
    stored_filter = warehouse.replace("bronze_summary", bloom_filter)
    records = archived_records(spark, data_dir)
    return deliveries.flag_possible_duplicates(
        records, stored_filter, warehouse.rows("bronze_summary"), LINE_KEY_COLUMNS
    )


def ingest_bronze_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder into an empty warehouse and return bronze."""
    return _run_ingest(spark, data_dir).read("bronze")


def ingest_bronze_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new delivered records to the existing bronze table and return bronze."""
    return _run_ingest(spark, data_dir, bronze="bronze_trips").read("bronze")


def _ingest_each_delivery(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    folder = read_archive(spark, data_dir).restore()
    for delivery in folder.deliveries:
        ingest_folder(warehouse, folder.deliver(delivery))
    return warehouse


def ingest_bronze_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest after each delivery and return per-run counts. Runs after the initial load append only new records."""
    history = get_run_history(_ingest_each_delivery(spark, data_dir))
    return history.select("batch_id", "records_read", "staged", "bronze_rows")


def staging_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest after each delivery and return staging, which contains only the last run's new records."""
    return _ingest_each_delivery(spark, data_dir).read("staging").drop("trip_id")


def bronze_dual_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the bronze rows whose ``trip_id`` is also in staging. These must be the entire new batch."""
    warehouse = _run_ingest(spark, data_dir, bronze="bronze_trips")
    return (
        warehouse.read("bronze")
        .join(warehouse.read("staging"), "trip_id", "semi")
        .drop("trip_id")
    )


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the quarantined malformed lines, so that they can be requested again from the source."""
    warehouse = create_scratch_warehouse(spark)
    folder = read_archive(spark, data_dir).restore()
    ingest_folder(warehouse, folder.deliver())
    malformed = warehouse.read("malformed_lines").join(folder.names(), "file_name")
    return malformed.groupBy("file_path", "line_text").agg(
        F.sum("copies").alias("copies")
    )
