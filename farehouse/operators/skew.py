"""Many-to-one joins that no single key can overload."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from farehouse.runtime import MaterializedFrame
from farehouse.session import limit, get_parallelism

# Only the busiest keys are split. Any other key then holds at most one row in this many.
MAX_HOT_KEYS = 2000

# How many rows of a key that is just hot the estimate expects to see.
SAMPLES_PER_HOT_KEY = 200


def key_hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    add_key: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> list[int]:
    """Hashes of the keys that seem to have too many rows for one task.

    They are estimated from a sample. The answer only decides where rows are sent, never what a result holds. A key
    that is costly to compute can be left to ``add_key``, which sees the sample only.
    """
    threshold = limit(rows.sparkSession, "hotKeyRows")
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    counts = (
        add_key(rows.sample(fraction, seed=0))
        .groupBy(expr(f"{key_hash(key)} AS hash"))
        .count()
    )
    busiest = (
        counts.filter(f"count > {threshold * fraction}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [row["hash"] for row in busiest]


def find_stored_hot_keys(stored: MaterializedFrame, key: Sequence[str]) -> list[int]:
    """``hot_keys`` of counted rows. If they are too few to have any, nothing runs."""
    return (
        hot_keys(stored.frame, key)
        if stored.rows > limit(stored.frame.sparkSession, "hotKeyRows")
        else []
    )


def is_hot_key(key: Sequence[str], hot: Sequence[int]) -> Column:
    """Whether the hash of a row's key is one of ``hot``."""
    listed = ", ".join(f"{value}L" for value in hot)
    return expr(f"{key_hash(key)} IN ({listed})" if hot else "false")


def join_null_safe(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on equally named columns, with null matching null. The key columns appear once."""
    theirs = {name: f"_their_{name}" for name in key}
    matches = expr(
        " AND ".join(f"{name} <=> {other}" for name, other in theirs.items())
    )
    return rows.join(table.withColumnsRenamed(theirs), matches, how).drop(
        *theirs.values()
    )


def fits_broadcast(table: DataFrame, table_rows: int | None) -> bool:
    """Whether a table of narrow rows has been counted, and found small enough to send to every executor."""
    return table_rows is not None and table_rows <= limit(
        table.sparkSession, "broadcastRows"
    )


def broadcast_if_small(table: DataFrame, table_rows: int | None) -> DataFrame:
    return broadcast(table) if fits_broadcast(table, table_rows) else table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    table_rows: int | None = None,
    hot: Sequence[int] | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``table`` with a bounded number of rows per key. ``how`` is left, inner, semi or anti.

    A table whose size is known and small (``table_rows``) is broadcast. Otherwise both sides are shuffled, and the rows
    of each hot key are dealt out over all tasks, each of which gets a copy of that key's table rows. They are dealt
    by a hash of their content, so a retried task deals them the same way; ``rows`` should therefore carry an id.

    Pass the result of ``hot_keys`` as ``hot`` where it can be had more cheaply than from ``rows``.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            join_null_safe(left, right, on, how)
            if match_nulls
            else left.join(right, on, how)
        )

    if fits_broadcast(table, table_rows):
        return join(rows, broadcast(table), [*key])
    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return join(rows, table, [*key])

    if rows.select(*key).dtypes != table.select(*key).dtypes:
        raise TypeError(
            f"Both sides must have the same types in {key}, or they would disagree on which keys are hot"
        )
    salts = get_parallelism(rows.sparkSession)
    crowded = is_hot_key(key, hot)
    # Were the salt nullable, an inner join would add a null check that computes every column of the row again.
    dealt = rows.withColumn(
        "_salt", coalesce(when(crowded, expr(f"pmod(hash(*), {salts})")), lit(0))
    )
    copied = table.withColumn(
        "_salt", explode(sequence(lit(0), when(crowded, salts - 1).otherwise(0)))
    )
    return join(dealt, copied, [*key, "_salt"]).drop("_salt")
