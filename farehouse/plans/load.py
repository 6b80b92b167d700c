"""Main entry point: load a folder of CSV files into bronze, silver and the gold star schema."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from farehouse.plans.bronze import ingest_folder
from farehouse.plans.gold import extend_star, rebuild_star
from farehouse.plans.silver import OnError, promote_pending
from farehouse.runtime import scratch_scope
from farehouse.schema import GOLD_TABLES
from farehouse.sources.warehouse import Warehouse

DATA_TABLES = ("staging", "bronze", "rejects", "silver", *GOLD_TABLES)


@scratch_scope()
def run_load(
    spark: SparkSession,
    source_folder: str,
    location: str,
    *,
    on_error: OnError = "quarantine",
    incremental: bool = False,
    time_formats: Sequence[str] = (),
    skip_hidden: bool = False,
) -> Warehouse:
    """Bring the warehouse at ``location`` up to date with ``source_folder``, creating it if needed.

    The first run loads everything and later runs load only new data. Each run also completes any work that an earlier
    run left unfinished, so rerunning recovers from any failure.

    By default, every file is read and the star is rebuilt. An ``incremental`` run reads only changed files and appends
    only new trips to the star, which produces the same tables at a fraction of the cost.
    See ``promote_pending`` for ``on_error`` and ``time_formats``, and ``ingest_folder`` for ``skip_hidden``.
    """
    warehouse = Warehouse(spark, location)
    batch_id = ingest_folder(
        warehouse, source_folder, changed_only=incremental, skip_hidden=skip_hidden
    )
    warehouse.ensure(*DATA_TABLES)
    promote_pending(warehouse, on_error, batch_id, time_formats)
    update_star = extend_star if incremental else rebuild_star
    update_star(warehouse, batch_id)
    return warehouse
