"""Last-write-wins upserts and deduplication by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, min_by, struct

from farehouse.operators.skew import broadcast_if_small, join_null_safe

# The latest write to a trip wins, with ties broken by the larger write id.
WRITE_ORDER = ("written_at", "write_id")


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    # Unlike a ranking window, an aggregate combines a hot key's rows map-side before the shuffle.
    non_key_cols = ", ".join(name for name in df.columns if name not in key)
    selected_row = agg_func(expr(f"struct({non_key_cols})"), struct(*order_by)).alias(
        "_row"
    )
    aggregated_df = df.groupBy(*key).agg(
        selected_row, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return aggregated_df.select(*key, "_row.*", *extra_aggs)


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with ``extra_aggs`` computed over all of the key's rows."""
    return _deduplicate_by_key(min_by, df, key, order_by, extra_aggs)


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with ``extra_aggs`` computed over all of the key's rows."""
    return _deduplicate_by_key(max_by, df, key, order_by, extra_aggs)


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each trip, regardless of late or duplicate delivery."""
    return get_last_per_key(writes, ["trip_id"], WRITE_ORDER)


def upsert(
    existing_df: DataFrame, changes_df: DataFrame, key: Sequence[str], change_count: int
) -> DataFrame:
    """Return ``existing_df`` with rows replaced or inserted from ``changes_df``. Both must be unique on ``key``.

    When there are few changes, only their keys are broadcast and the existing table is not shuffled.
    """
    changed_keys = broadcast_if_small(changes_df.select(*key), change_count)
    return join_null_safe(existing_df, changed_keys, key, "anti").unionByName(
        changes_df, allowMissingColumns=True
    )
