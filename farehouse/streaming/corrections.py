"""Streaming upserts of full-row writes that may arrive late, be duplicated or tie in write order."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.labels import decode
from farehouse.functions.numbers import MAX_EXACT_AMOUNT, sum_money
from farehouse.operators.records import normalize_doubles
from farehouse.operators.skew import broadcast_if_small
from farehouse.operators.upsert import WRITE_ORDER, get_latest_writes
from farehouse.runtime import (
    MaterializedFrame,
    run_concurrently,
    literal_table,
    materialize,
)
from farehouse.schema import PAYMENT_LABELS
from farehouse.sources.warehouse import Part, Warehouse
from farehouse.streaming.runner import start_stream

LATEST_WRITES = "latest_writes"
ORIGINAL_PAYMENTS = "original_payments"
CORRECTED_PAYMENTS = "corrected_payments"
PAYMENT_BUCKETS = "payment_buckets"
REVENUE_LEDGER = "revenue_ledger"

_PAYMENT_COLUMNS = ("trip_id", *WRITE_ORDER, "payment_type", "total_amount")


def _upsert_parts(
    warehouse: Warehouse,
    table: str,
    updates: MaterializedFrame,
    bucket: Column | None = None,
) -> list[Part]:
    """Stage a merge-on-read upsert of a micro-batch into a keyed table, and return the table's resulting parts.

    Rewriting the table for every small batch would take quadratic time. Updates are therefore appended until they
    reach a quarter of the base part's row count, and only then compacted into it. ``read_latest_records``
    deduplicates any unmerged updates at read time.
    """
    parts = warehouse.parts(table)
    if (
        not parts
        or 4 * (updates.rows + sum(part.rows for part in parts[1:])) < parts[0].rows
    ):
        return [*parts, _write_bucketed(warehouse, table, updates.frame, bucket)]
    return [
        _write_bucketed(
            warehouse,
            table,
            get_latest_writes(warehouse.read(table).unionByName(updates.frame)),
            bucket,
        )
    ]


def _write_bucketed(
    warehouse: Warehouse, table: str, df: DataFrame, bucket: Column | None
) -> Part:
    return warehouse.write(
        table, df if bucket is None else df.repartition(bucket), bucket=bucket
    )


def read_latest_records(warehouse: Warehouse, table: str = LATEST_WRITES) -> DataFrame:
    """Return the latest record for each trip in a keyed table."""
    df = warehouse.read(table)
    return get_latest_writes(df) if len(warehouse.parts(table)) > 1 else df


def follow_writes(
    warehouse: Warehouse, writes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest version of each trip. Read the result with ``read_latest_records``."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.publish(
            replace=_upsert_parts(
                warehouse, LATEST_WRITES, materialize(get_latest_writes(batch_df))
            )
        )

    return start_stream(
        warehouse, LATEST_WRITES, normalize_doubles(writes), upsert_batch, every
    )


def _to_ledger_entries(payments_df: DataFrame, sign: int) -> DataFrame:
    """Convert trip payments to ledger entries, or to reversals if ``sign`` is -1.

    An extreme or infinite amount would permanently corrupt a running sum, so such amounts are counted by value instead.
    """
    in_range_expr = f"abs(total_amount) < {MAX_EXACT_AMOUNT}D"
    return payments_df.selectExpr(
        "payment_type",
        f"if({in_range_expr}, NULL, total_amount) AS outsize_amount",
        f"{sign}L AS trips",
        f"if({in_range_expr}, {sign} * total_amount, 0D) AS amount",
    )


def _aggregate_ledger_entries(entries_df: DataFrame) -> DataFrame:
    totals = F.sum("trips").alias("trips"), sum_money("amount").alias("amount")
    return (
        entries_df.groupBy("payment_type", "outsize_amount")
        .agg(*totals)
        .filter("trips > 0")
    )


def _bucket(num_buckets: int) -> Column:
    return expr(f"pmod(xxhash64(trip_id), {num_buckets})")


def _initialize_ledger(warehouse: Warehouse, num_buckets: int) -> None:
    payments_df = normalize_doubles(warehouse.read("silver").select(*_PAYMENT_COLUMNS))
    bucket_count_df = literal_table(
        warehouse.spark, {"buckets": "bigint"}, [(num_buckets,)]
    )
    initial_parts = warehouse.write_all(
        {
            REVENUE_LEDGER: _aggregate_ledger_entries(
                _to_ledger_entries(payments_df, 1)
            ),
            PAYMENT_BUCKETS: bucket_count_df,
        }
    )
    warehouse.publish(
        replace=[
            *initial_parts,
            _write_bucketed(
                warehouse, ORIGINAL_PAYMENTS, payments_df, _bucket(num_buckets)
            ),
        ]
    )


def follow_revenue(
    warehouse: Warehouse,
    writes: DataFrame,
    every: str | None = None,
    bucket_rows: int = 1_000_000,
) -> StreamingQuery:
    """Maintain revenue by payment type as writes correct silver trips. Read the result with ``corrected_revenue``.

    Each micro-batch reverses the previous contribution of the affected trips and adds their new versions. A late or
    replayed write leaves a trip's version unchanged, so the two entries cancel out.

    The first run snapshots silver's payments into buckets of about ``bucket_rows`` rows by a hash of the trip id, so a
    micro-batch reads only the buckets that contain its trips. Later changes to silver are not picked up.
    """
    if not warehouse.exists(REVENUE_LEDGER):
        _initialize_ledger(warehouse, warehouse.rows("silver") // bucket_rows + 1)
    bucket = _bucket(warehouse.read(PAYMENT_BUCKETS).first().buckets)

    def apply_corrections(batch_df: DataFrame, _: int) -> None:
        updates = materialize(get_latest_writes(batch_df), buckets=collect_set(bucket))
        tables = filter(warehouse.exists, (ORIGINAL_PAYMENTS, CORRECTED_PAYMENTS))
        affected_buckets = updates.metrics["buckets"]
        existing_df = reduce(
            DataFrame.unionByName,
            (
                warehouse.read(table, partitions=set(affected_buckets))
                for table in tables
            ),
        )
        affected_ids_df = broadcast_if_small(
            updates.frame.select("trip_id"), updates.rows
        )
        before_df = get_latest_writes(
            existing_df.join(affected_ids_df, "trip_id", "semi")
        )
        after_df = get_latest_writes(before_df.unionByName(updates.frame))
        entries_df = (
            warehouse.read(REVENUE_LEDGER)
            .union(_to_ledger_entries(before_df, -1))
            .union(_to_ledger_entries(after_df, 1))
        )
        ledger_part, payment_parts = run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.write(
                    REVENUE_LEDGER, _aggregate_ledger_entries(entries_df)
                ),
                lambda: _upsert_parts(warehouse, CORRECTED_PAYMENTS, updates, bucket),
            ],
        )
        warehouse.publish(replace=[ledger_part, *payment_parts])

    return start_stream(
        warehouse,
        REVENUE_LEDGER,
        normalize_doubles(writes.select(*_PAYMENT_COLUMNS)),
        apply_corrections,
        every,
    )


def corrected_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the trip count and revenue per payment label, including all corrections applied so far."""
    ledger_df = warehouse.read(REVENUE_LEDGER).withColumn(
        "payment_type_desc", decode("payment_type", PAYMENT_LABELS)
    )
    return (
        ledger_df.filter("payment_type_desc IS NOT NULL")
        .groupBy("payment_type_desc")
        .agg(
            F.sum("trips").alias("trip_count"),
            (
                sum_money("amount") + expr("coalesce(sum(outsize_amount * trips), 0D)")
            ).alias("total_amount"),
        )
    )
