"""Bronze to silver: cast and validate raw rows, quarantine invalid ones, and append deduplicated new trips."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from farehouse.functions.keys import surrogate_key
from farehouse.operators.reconcile import new_trips
from farehouse.operators.records import (
    normalize_doubles,
    get_invalid_rows,
    repair,
    get_valid_rows,
    validate_rows,
    normalize_timestamps,
    with_value_digest,
)
from farehouse.operators.upsert import get_first_per_key
from farehouse.plans.audit import commit_stage
from farehouse.plans.history import read_duplicate_candidates
from farehouse.runtime import literal_table, materialize
from farehouse.schema import LOAD_TABLES
from farehouse.sources.warehouse import Part, Warehouse

OnError = Literal["quarantine", "refuse", "fail"]


class InvalidRowsError(ValueError):
    """Raised when a load with ``on_error="fail"`` finds invalid rows. Silver is left unchanged."""


@dataclass(frozen=True)
class PromotionResult:
    """Row counts for one promotion. All counts are 0 if there was nothing to promote."""

    rows_read: int = 0
    rejected: int = 0
    added: int = 0


def count_rows_per_batch(raw_df: DataFrame) -> DataFrame:
    return raw_df.groupBy("batch_id").agg(expr("count(*) AS row_count"))


def get_pending_batches(warehouse: Warehouse) -> dict[int, int]:
    """Return the row count of each bronze batch, of any age, not fully promoted to silver. Each run has one batch."""
    finished_runs = warehouse.read("run_log").filter("stage = 'silver'")
    bronze_batches = literal_table(
        warehouse.spark, {"batch_id": "bigint"}, zip(warehouse.batches("bronze"))
    )
    pending_ids = {
        row.batch_id
        for row in bronze_batches.join(finished_runs, "batch_id", "anti").collect()
    }
    return _get_stored_batch_sizes(warehouse, "bronze", pending_ids)


def _get_stored_batch_sizes(
    warehouse: Warehouse, table: str, batch_ids: set[int]
) -> dict[int, int]:
    """Return the row count of each batch, scanning the data only if a batch shares a part with other batches."""
    parts = [
        part for part in warehouse.parts(table) if batch_ids.intersection(part.batches)
    ]
    if any(len(part.batches) > 1 for part in parts):
        return dict(
            count_rows_per_batch(warehouse.read_batches(table, batch_ids)).collect()
        )
    return {
        batch_id: sum(part.rows for part in parts if part.batches == [batch_id])
        for batch_id in batch_ids
    }


def validate_batches(raw_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``invalid_count`` of each batch."""
    invalid_counts = (
        get_invalid_rows(raw_df)
        .groupBy("batch_id")
        .agg(expr("count(*) AS invalid_count"))
    )
    return (
        count_rows_per_batch(raw_df).join(invalid_counts, "batch_id", "left").fillna(0)
    )


def promote_pending(
    warehouse: Warehouse,
    on_error: OnError = "quarantine",
    run_id: int | None = None,
    time_formats: Sequence[str] = (),
) -> PromotionResult:
    """Promote every pending bronze batch. A partially promoted batch is completed without creating duplicates.

    ``on_error`` controls how invalid rows are handled. ``quarantine`` moves them to the rejects table. ``refuse`` skips
    their whole batch, leaving it pending, and writes per-batch counts to the ``batch_checks`` table. ``fail`` raises.
    ``time_formats`` are Spark datetime patterns to accept in addition to ISO.
    """

    def read_bronze_batches(batch_ids: Iterable[int]) -> DataFrame:
        return normalize_timestamps(
            warehouse.read_batches("bronze", batch_ids), time_formats
        )

    pending = get_pending_batches(warehouse)
    if on_error != "quarantine":
        refused_ids = _get_refused_batches(
            warehouse, read_bronze_batches(pending), on_error
        )
        pending = {
            batch_id: row_count
            for batch_id, row_count in pending.items()
            if batch_id not in refused_ids
        }
    run_id = max(pending, default=None) if run_id is None else run_id
    return promote(
        warehouse,
        read_bronze_batches(pending),
        sum(pending.values()),
        run_id,
        finishes=sorted(pending),
    )


def _get_refused_batches(
    warehouse: Warehouse, raw_df: DataFrame, on_error: OnError
) -> set[int]:
    batch_checks = validate_batches(raw_df)
    if on_error == "refuse":
        batch_checks = warehouse.replace("batch_checks", batch_checks)
    elif on_error != "fail":
        raise ValueError(
            f"on_error must be quarantine, refuse or fail, not {on_error!r}"
        )
    invalid_counts = dict(
        batch_checks.filter("invalid_count > 0")
        .select("batch_id", "invalid_count")
        .collect()
    )
    if invalid_counts and on_error == "fail":
        raise InvalidRowsError(f"Invalid rows per batch: {invalid_counts}")
    return set(invalid_counts)


def promote_staging(warehouse: Warehouse) -> PromotionResult:
    """Promote the staged rows. If staging is empty, skip the stage and leave the warehouse unchanged."""
    if not warehouse.rows("staging"):
        return PromotionResult()
    staged_ids = sorted(warehouse.batches("staging"))
    return promote(
        warehouse,
        warehouse.read("staging"),
        warehouse.rows("staging"),
        staged_ids[-1],
        finishes=staged_ids,
    )


def promote(
    warehouse: Warehouse,
    raw_df: DataFrame,
    rows_read: int,
    run_id: int | None = None,
    finishes: Sequence[int] = (),
    batch_ids: Sequence[int] = (),
) -> PromotionResult:
    """Promote the ``rows_read`` bronze rows in ``raw_df``, and log the batches in ``finishes`` as complete.

    If all rows belong to the batches in ``finishes`` or ``batch_ids``, only those batches' rejects are read.
    Silver and the rejects table are created if missing. Promotion is idempotent: a rerun adds no rows to either.
    """
    if rows_read:
        stored_df = read_duplicate_candidates(warehouse, "silver", raw_df, rows_read)
        new_trips_df = _to_silver_schema(
            warehouse, new_trips(get_valid_rows(raw_df, "batch_id"), stored_df)
        )
        new_rejects_df = _get_new_rejects(warehouse, raw_df, [*finishes, *batch_ids])
        rejects_part, silver_part = warehouse.write_all(
            {"rejects": new_rejects_df, "silver": new_trips_df}
        )
    else:
        rejects_part = Part.empty("rejects")
        silver_part = Part.empty("silver")
    commit_stage(
        warehouse,
        "silver",
        run_id,
        rows_read,
        finished_batches=finishes,
        append=[rejects_part, silver_part],
    )
    return PromotionResult(rows_read, rejects_part.rows, silver_part.rows)


def _get_new_rejects(
    warehouse: Warehouse, raw_df: DataFrame, batch_ids: Sequence[int] = ()
) -> DataFrame:
    stored_rejects = (
        warehouse.read_batches("rejects", batch_ids)
        if batch_ids
        else warehouse.read("rejects")
    )
    return get_invalid_rows(raw_df).join(stored_rejects, "trip_id", "anti")


def _to_silver_schema(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    # Include the version to avoid id collisions: a corrected trip's original values may be delivered again.
    trip_id = surrogate_key("digest", "batch_id", f"{warehouse.version}L")
    null_write_columns = {
        name: lit(None).cast(LOAD_TABLES["silver"][name])
        for name in ("write_id", "written_at")
    }
    return trips.withColumns({"trip_id": trip_id, **null_write_columns})


def quarantine(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Append invalid bronze rows to ``rejects``, skipping any that are already there."""
    warehouse.publish(
        append=[warehouse.write("rejects", _get_new_rejects(warehouse, raw_df))]
    )


def split_by_validity(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Validate without deduplicating: append invalid rows to ``rejects`` and overwrite ``typed_rows`` with the rest."""
    rejects_part, typed_part = warehouse.write_all(
        {
            "rejects": _get_new_rejects(warehouse, raw_df),
            "typed_rows": get_valid_rows(raw_df, "trip_id", "batch_id"),
        }
    )
    warehouse.publish(append=[rejects_part], replace=[typed_part])


def replay_rejects(warehouse: Warehouse) -> DataFrame:
    """Repair and revalidate quarantined rows (see ``repair``), and move those that are now valid to silver.

    Returns each row's ids, a ``recovered`` flag, and the typed values of recovered rows.
    """
    rejects_df = warehouse.read("rejects")
    revalidated_df = validate_rows(repair(rejects_df.drop("errors")))
    result_df = materialize(
        revalidated_df.selectExpr(
            "trip_id",
            "batch_id",
            "valid AS recovered",
            "if(valid, typed, NULL) AS typed",
        )
    ).frame
    recovered_df = result_df.filter("recovered")
    trips = recovered_df.select("batch_id", "typed.*")
    new_trips_df = new_trips(
        trips,
        read_duplicate_candidates(
            warehouse, "silver", trips, warehouse.rows("rejects")
        ),
    )
    rejects_part, silver_part = warehouse.write_all(
        {
            "rejects": rejects_df.join(recovered_df, "trip_id", "anti"),
            "silver": _to_silver_schema(warehouse, new_trips_df),
        }
    )
    commit_stage(
        warehouse,
        "replay",
        None,
        warehouse.rows("rejects"),
        replace=[rejects_part],
        append=[silver_part],
    )
    return result_df.select("trip_id", "batch_id", "recovered", "typed.*")


def deduplicate_silver(warehouse: Warehouse) -> DataFrame:
    """Deduplicate silver, keeping each trip's earliest stored row. Return those rows with their ``copies`` count."""
    silver = with_value_digest(normalize_doubles(warehouse.read("silver")))
    deduplicated_df = get_first_per_key(
        silver, ["digest"], ["batch_id", "trip_id"], copies=expr("count(*)")
    ).drop("digest")
    deduplicated_part = warehouse.write(
        "silver_survivors", deduplicated_df, home="silver"
    )
    replacement_parts = [deduplicated_part, deduplicated_part.listed_under("silver")]
    commit_stage(
        warehouse,
        "deduplicate",
        None,
        warehouse.rows("silver"),
        replace=replacement_parts,
    )
    return warehouse.read("silver_survivors")
