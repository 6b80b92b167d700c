"""Scans and row-level transformations of trip records: column names, types, timestamps, labels and keys."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions import times
from farehouse.functions.keys import surrogate_key
from farehouse.functions.labels import band_label, band_order, decode
from farehouse.operators.records import (
    cast_to_strings,
    get_valid_rows,
    rename_to_source_columns,
)
from farehouse.quality.raw import normalize_times
from farehouse.runtime import create_scratch_folder
from farehouse.schema import (
    PAYMENT_LABELS,
    RATE_CODE_LABELS,
    TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
)
from farehouse.sources.export import export_csv, read_export
from farehouse.sources.tables import read_table, read_trips


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 19 raw string columns from bronze. The ID columns are pruned from the scan."""
    return read_table(spark, data_dir, "bronze_trips").select(*TRIP_COLUMNS)


def stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all silver rows, normalizing NaN to null and negative zero to zero."""
    return read_trips(spark, data_dir)


def trip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 19 trip columns from silver in source column order."""
    return read_trips(spark, data_dir).select(*TRIP_COLUMNS)


def records_under_source_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze records with columns renamed to match the source CSV headers."""
    return rename_to_source_columns(raw_records(spark, data_dir))


def trips_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every silver trip column to a string that round-trips to the same value, preserving nulls."""
    return cast_to_strings(read_table(spark, data_dir, "silver_trips"))


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid bronze rows cast to the silver schema, including duplicates."""
    return get_valid_rows(
        read_table(spark, data_dir, "bronze_trips"), "trip_id", "batch_id"
    )


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid bronze trips on their typed values, ignoring differences in raw formatting."""
    return typed_records(spark, data_dir).select(*TRIP_COLUMNS).distinct()


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze pickup and dropoff times as parsed timestamps, canonical ISO strings and truncated to the second."""
    return normalize_times(read_table(spark, data_dir, "bronze_trips"))


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bronze pickup and dropoff times as timezone-naive timestamps, returning null for invalid values."""
    return normalize_timestamps(spark, data_dir).select("trip_id", *TIMESTAMP_COLUMNS)


def iso_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each trip's pickup and dropoff timestamps as ISO strings."""
    return read_trips(spark, data_dir).select(
        "trip_id",
        *(times.format_timestamp(name).alias(name) for name in TIMESTAMP_COLUMNS),
    )


def whole_second_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each trip's pickup and dropoff timestamps to the second, matching the star schema."""
    return read_trips(spark, data_dir).select(
        "trip_id",
        *(times.truncate_to_second(name).alias(name) for name in TIMESTAMP_COLUMNS),
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, day, month, year and weekday of each trip's pickup and dropoff."""
    calendar_columns = times.calendar_parts(
        "pickup_datetime", "pick"
    ) | times.calendar_parts("dropoff_datetime", "drop")
    return (
        read_trips(spark, data_dir)
        .withColumns(calendar_columns)
        .select("trip_id", *calendar_columns)
    )


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each trip's payment type and rate code to labels, returning null for unknown codes."""
    return read_trips(spark, data_dir).select(
        "trip_id",
        decode("payment_type", PAYMENT_LABELS).alias("payment_type_desc"),
        decode("rate_code_id", RATE_CODE_LABELS).alias("rate_code_desc"),
    )


def trip_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to a distance band, or null if its distance is missing or not positive."""
    band_columns = band_label("trip_distance").alias("distance_category"), band_order(
        "trip_distance"
    ).alias("band_order")
    return read_trips(spark, data_dir).select("trip_id", "trip_distance", *band_columns)


def content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content-based surrogate key for each trip that is shared by duplicates and stable across runs."""
    return read_trips(spark, data_dir).select(
        "trip_id", surrogate_key(*TRIP_COLUMNS).alias("content_key")
    )


def export_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver as CSV files with headers in the source layout, then read the files back."""
    folder = f"{create_scratch_folder(spark, 'export')}/trips"
    export_csv(read_table(spark, data_dir, "silver_trips"), folder)
    return read_export(spark, folder)
