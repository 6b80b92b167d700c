"""Publish historical month-end snapshots of the star schema and report which are still retained in storage."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farehouse.functions.months import month_key
from farehouse.functions.numbers import sum_money
from farehouse.runtime import literal_table
from farehouse.schema import GOLD_TABLES
from farehouse.sources.warehouse import Warehouse
from farehouse.star import FACT_TABLE, star_tables

REPORT_SCHEMA = {
    "published_at": "timestamp_ntz",
    "last_batch_id": "bigint",
    "replaced_at": "timestamp_ntz",
    "status": "string",
    "fact_rows": "bigint",
    "tables_left": "int",
    "total_revenue": "double",
}


class Publication(NamedTuple):
    version: int
    published_at: datetime
    last_batch_id: int


def publish_month_end_snapshots(
    warehouse: Warehouse, trips: DataFrame, run_log: DataFrame
) -> list[Publication]:
    """For each month's last logged gold run, publish a star of the batches loaded by then, backdated to that run."""
    monthly_runs = run_log.filter("stage = 'gold'").groupBy(
        month_key(col("finished_at"))
    )
    month_ends = sorted(
        monthly_runs.agg(F.max("finished_at"), F.max("batch_id")).collect()
    )
    first_batch_id = trips.agg(F.min("batch_id")).first()[0]
    publications = []
    for month_count, (_, finished_at, _) in enumerate(month_ends, 1):
        last_batch_id = max(batch_id for _, _, batch_id in month_ends[:month_count])
        if first_batch_id is not None and first_batch_id <= last_batch_id:
            parts = warehouse.write_all(
                star_tables(trips.filter(col("batch_id") <= last_batch_id))
            )
            warehouse.publish(replace=parts, at=finished_at)
            publications.append(
                Publication(warehouse.version, finished_at, last_batch_id)
            )
    return publications


def build_retention_report(
    warehouse: Warehouse, publications: Sequence[Publication]
) -> DataFrame:
    """Report when each snapshot was replaced, how many of its tables are retained, and its revenue if all of them are."""
    rows = []
    for publication, successor in pairwise([*publications, None]):
        snapshot = Warehouse(
            warehouse.spark, warehouse.files.folder, publication.version
        )
        retained_count = sum(
            all(snapshot.files.exists(part.path) for part in snapshot.parts(table))
            for table in GOLD_TABLES
        )
        is_complete = retained_count == len(GOLD_TABLES)
        revenue = (
            snapshot.read(FACT_TABLE).agg(sum_money("total_amount")).first()[0]
            if is_complete
            else None
        )
        status = (
            "current" if not successor else "retained" if is_complete else "expired"
        )
        replaced_at = successor.published_at if successor else None
        rows.append(
            (
                publication.published_at,
                publication.last_batch_id,
                replaced_at,
                status,
                snapshot.rows(FACT_TABLE),
                retained_count,
                revenue,
            )
        )
    return literal_table(warehouse.spark, REPORT_SCHEMA, rows)
