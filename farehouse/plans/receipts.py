"""Per-file receipts that report record counts to the sender of each delivered file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from farehouse.operators.reconcile import new_trips
from farehouse.operators.records import (
    validate_rows,
    value_digest,
    normalize_timestamps,
)
from farehouse.plans.history import read_duplicate_candidates
from farehouse.runtime import literal_table, materialize
from farehouse.schema import TIMESTAMP_COLUMNS
from farehouse.sources.landing import Landing, open_delivery
from farehouse.sources.warehouse import Warehouse

TABLE = "file_receipts"


def write_file_receipts(
    warehouse: Warehouse,
    landing: Landing,
    text_df: DataFrame,
    time_formats: Sequence[str] = (),
) -> None:
    """Write any missing receipts for the files in ``text_df`` and for empty files. Call this before loading the files.

    A receipt counts the file's records, its invalid records, its valid records with a timestamp in one of the
    ``time_formats``, and its distinct valid trips that are not yet in silver.
    """
    with open_delivery(text_df) as delivery:
        empty_files = [
            (name,) for name, size in landing.files.sizes("*.csv").items() if not size
        ]
        delivered_files = literal_table(
            landing.spark, {"file_name": "string"}, empty_files
        ).union(delivery.headers.select("file_name"))
        new_files = materialize(
            delivered_files.subtract(warehouse.read(TABLE).select("file_name"))
        )
        if not new_files.rows:
            return
        raw_df = delivery.records("file_name").withColumn(
            "written", struct(*TIMESTAMP_COLUMNS)
        )
        validated_df = validate_rows(
            normalize_timestamps(raw_df, time_formats)
        ).withColumn("read", struct(*TIMESTAMP_COLUMNS))
        records = materialize(
            validated_df.selectExpr(
                "file_name", "valid", "written != read AS reformatted", "typed"
            )
        )
    record_counts = records.frame.groupBy("file_name").agg(
        expr("count(*) AS record_count"),
        expr("count_if(NOT valid) AS rejected"),
        expr("count_if(valid AND reformatted) AS reformatted"),
    )

    valid_df = records.frame.filter("valid")
    trips = valid_df.selectExpr("typed.*", "0 AS batch_id")
    new_digests = new_trips(
        trips, read_duplicate_candidates(warehouse, "silver", trips, records.rows)
    ).select("digest")
    new_digests_by_file = (
        valid_df.select("file_name", value_digest("typed").alias("digest"))
        .distinct()
        .join(new_digests, "digest", "semi")
    )
    new_trip_counts = new_digests_by_file.groupBy("file_name").agg(
        expr("count(*) AS new_trips")
    )
    receipts = (
        new_files.frame.join(record_counts, "file_name", "left")
        .join(new_trip_counts, "file_name", "left")
        .fillna(0)
    )
    warehouse.publish(append=[warehouse.write(TABLE, receipts)])
