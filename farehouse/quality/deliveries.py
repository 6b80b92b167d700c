"""Data quality checks that run on a delivery before it is loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct, when

from farehouse.functions.keys import changed_fields, digest
from farehouse.operators.bloom import build_bloom_filter, probe_bloom_filter
from farehouse.operators.nearest import find_nearest_matches
from farehouse.operators.records import get_valid_rows, with_text_digest
from farehouse.runtime import run_concurrently, materialize
from farehouse.schema import (
    DROPOFF_COLUMNS,
    PICKUP_COLUMNS,
    SOURCE_COLUMN_NAMES,
    TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
)
from farehouse.sources.landing import is_trip_file, list_files, open_delivery, read_text

LINE_COUNT_CONDITIONS = {
    "record_count": "kind = 'record'",
    "short_count": "kind = 'record' AND is_short",
    "malformed_count": "kind = 'malformed'",
    "blank_count": "kind = 'blank'",
}

# The key columns identify a trip across edits; all other columns may change.
RIDE_KEY_COLUMNS = ("vendor_id", *TIMESTAMP_COLUMNS, *PICKUP_COLUMNS, *DROPOFF_COLUMNS)
EDITABLE_COLUMNS = tuple(name for name in TRIP_COLUMNS if name not in RIDE_KEY_COLUMNS)


def build_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report, for each file in a folder, whether the load reads it, its schema drift, and its line counts by kind."""
    with open_delivery(read_text(spark, folder)) as delivery:
        count_exprs = (
            expr(f"count_if({condition}) AS {name}")
            for name, condition in LINE_COUNT_CONDITIONS.items()
        )
        line_counts = delivery.lines().groupBy("file_name").agg(*count_exprs)
        file_stats = materialize(
            delivery.headers.join(line_counts, "file_name", "left")
        ).frame
    files = list_files(spark, folder).withColumn(
        "is_trip_file", is_trip_file("file_path")
    )
    empty_file_defaults = {
        "absent_columns": lit([*SOURCE_COLUMN_NAMES.values()]),
        "extra_columns": array(),
        **dict.fromkeys(LINE_COUNT_CONDITIONS, lit(0)),
    }
    return files.join(file_stats, expr("file_path = file_name"), "left").select(
        "file_path",
        "is_trip_file",
        *(
            when(col("is_trip_file"), coalesce(name, default)).alias(name)
            for name, default in empty_file_defaults.items()
        ),
    )


def find_edited_records(
    records: DataFrame, bronze: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Find delivered records that are edits of a stored trip but would be loaded as new trips.

    Such a record matches a valid bronze row on vendor, timestamps and coordinates, but matches none on all columns.
    Returns its ``id_columns``, the nearest matching row's ``trip_id``, the changed columns, and the old and new totals.
    """

    def prepare_for_matching(
        raw_df: DataFrame, passthrough_columns: Sequence[str], struct_name: str
    ) -> DataFrame:
        trips = get_valid_rows(raw_df, *passthrough_columns).dropna(
            subset=TIMESTAMP_COLUMNS
        )
        return trips.select(
            *passthrough_columns,
            digest(*RIDE_KEY_COLUMNS).alias("group"),
            struct(*EDITABLE_COLUMNS).alias(struct_name),
        )

    delivered_df = prepare_for_matching(records, id_columns, "value").select(
        struct(*id_columns).alias("probe"), "group", "value"
    )
    stored_df = prepare_for_matching(bronze, ["trip_id"], "match")
    distinct_versions = stored_df.groupBy("group", "match").agg(
        expr("min(trip_id) AS match_id")
    )
    probes, candidates = run_concurrently(
        records.sparkSession,
        [lambda: materialize(delivered_df), lambda: materialize(distinct_versions)],
    )
    return (
        find_nearest_matches(probes.frame, candidates.frame, EDITABLE_COLUMNS)
        .select(
            "probe.*",
            expr("match_id AS trip_id"),
            changed_fields("match", "value", EDITABLE_COLUMNS).alias("changed_columns"),
            expr("match.total_amount AS old_total_amount"),
            expr("value.total_amount AS new_total_amount"),
        )
        .filter("size(changed_columns) > 0")
    )


def build_bronze_bloom_filter(bronze: DataFrame, bronze_rows: int) -> DataFrame:
    """Build a Bloom filter of the bronze records, using about two bytes per row."""
    return build_bloom_filter(
        with_text_digest(bronze).select("digest"), "digest", bronze_rows
    )


def flag_possible_duplicates(
    records: DataFrame,
    bloom_filter: DataFrame,
    filter_rows: int,
    id_columns: Sequence[str],
) -> DataFrame:
    """Return each record's ``id_columns`` and a ``maybe_known`` flag. False means it is definitely not in bronze."""
    digests = with_text_digest(records).select(*id_columns, "digest")
    return probe_bloom_filter(digests, "digest", bloom_filter, filter_rows).drop(
        "digest"
    )
