"""Audit logging for pipeline stages: row counts per table and completed batches."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.runtime import literal_table
from farehouse.schema import LOAD_TABLES
from farehouse.sources.warehouse import Part, Warehouse

# Each stage appends a small part to both log tables. A log is compacted into one part once it has this many.
MAX_LOG_PARTS = 30

_log = logging.getLogger(__name__)


def commit_stage(
    warehouse: Warehouse,
    stage: str,
    batch_id: int | None,
    rows_read: int,
    *,
    finished_batches: Sequence[int] = (),
    replace: Sequence[Part] = (),
    append: Sequence[Part] = (),
    keep: Sequence[Part] = (),
) -> None:
    """Atomically publish a stage's tables together with its audit and run log rows.

    ``keep`` lists parts that this stage did not write but that must be retained in the tables it replaces.
    """
    table_sizes = [
        (
            part,
            part.rows
            + sum(
                kept_part.rows for kept_part in keep if kept_part.table == part.table
            ),
        )
        for part in replace
    ]
    table_sizes += [(part, part.rows + warehouse.rows(part.table)) for part in append]
    now = datetime.now()
    log_rows = {
        "table_audit": [
            (batch_id, stage, part.table, rows_read, part.rows, total_rows)
            for part, total_rows in table_sizes
        ],
        "run_log": [(finished_id, stage, now) for finished_id in finished_batches],
    }
    log_dfs = {
        table: literal_table(warehouse.spark, LOAD_TABLES[table], rows)
        for table, rows in log_rows.items()
        if rows
    }
    tables_to_compact = [
        table for table in log_dfs if len(warehouse.parts(table)) >= MAX_LOG_PARTS
    ]
    log_dfs |= {
        table: warehouse.read(table).union(log_dfs[table])
        for table in tables_to_compact
    }
    log_parts = warehouse.write_all(
        {table: df.coalesce(1) for table, df in log_dfs.items()}
    )
    warehouse.publish(
        replace=[
            *keep,
            *replace,
            *(part for part in log_parts if part.table in tables_to_compact),
        ],
        append=[
            *append,
            *(part for part in log_parts if part.table not in tables_to_compact),
        ],
    )
    for part, total_rows in table_sizes:
        _log.info(
            "%s: wrote %d rows to %s, which now holds %d",
            stage,
            part.rows,
            part.table,
            total_rows,
        )


def get_run_history(warehouse: Warehouse) -> DataFrame:
    """Return each run's rows read, staged, rejected and added, and the resulting bronze, silver and fact row counts."""
    metrics = {
        "records_read": ("staging", "rows_read"),
        "staged": ("staging", "rows_written"),
        "rejected": ("rejects", "rows_written"),
        "silver_added": ("silver", "rows_written"),
        "bronze_rows": ("bronze", "rows_stored"),
        "silver_rows": ("silver", "rows_stored"),
        "fact_rows": ("fact_table", "rows_stored"),
    }
    agg_exprs = [
        expr(
            f"coalesce(max({measure}) FILTER (WHERE table_name = '{table}'), 0) AS {name}"
        )
        for name, (table, measure) in metrics.items()
    ]
    return (
        warehouse.read("table_audit")
        .filter("batch_id IS NOT NULL")
        .groupBy("batch_id")
        .agg(*agg_exprs)
    )
