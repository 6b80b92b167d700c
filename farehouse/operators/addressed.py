"""Join wide stored rows to several large tables while shuffling the wide rows only once.

Chained joins would reshuffle every column for each table. Instead, each table is joined to just the join key and row
address (see ``ROW_ADDRESS_COLUMNS``), and the matches are then joined back to the wide rows by address.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farehouse.functions.keys import ROW_ADDRESS_COLUMNS, pack_key, unpack_key
from farehouse.operators.skew import lookup_join
from farehouse.session import get_parallelism

# Number of wide rows, with their matches, that a task can sort in memory without spilling.
ROWS_PER_TASK = 250_000


def find_matches(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join each row's address and ``key`` to the columns of its match in ``lookup_df``. ``how`` is left or inner."""
    keys_df = df.select(*ROW_ADDRESS_COLUMNS, key)
    if not dict(keys_df.dtypes)[key] == dict(lookup_df.dtypes)[key] == "string":
        return lookup_join(keys_df, lookup_df, [key], how)
    packed_df = lookup_df.filter(col(key).isNotNull()).withColumn(key, pack_key(key))
    return lookup_join(
        keys_df.withColumn(key, pack_key(key)), packed_df, [key], how
    ).withColumn(key, unpack_key(key))


def attach_matches(
    df: DataFrame, match_dfs: Iterable[DataFrame], row_count: int
) -> DataFrame:
    """Left join the results of ``find_matches`` to ``df`` by row address, then drop the address columns."""
    num_partitions = max(
        get_parallelism(df.sparkSession), row_count // ROWS_PER_TASK + 1
    )
    joined_df = df.repartition(num_partitions, *ROW_ADDRESS_COLUMNS)
    for match_df in match_dfs:
        joined_df = joined_df.join(
            match_df.repartition(num_partitions, *ROW_ADDRESS_COLUMNS),
            [*ROW_ADDRESS_COLUMNS],
            "left",
        )
    return joined_df.drop(*ROW_ADDRESS_COLUMNS)
