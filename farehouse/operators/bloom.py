"""A blocked Bloom filter stored as a table, with one row per 512-bit block.

All bits of a key fall in one block (Putze, Sanders and Singler, 2007). Building the filter is then one aggregation and
probing it one join, so it can be far larger than any machine's memory, unlike ``DataFrame.stat.bloomFilter``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from farehouse.operators.skew import lookup_join

WORDS_PER_BLOCK = 8
# Two bytes per key give a false positive rate of about 0.1%.
BITS_PER_KEY = 16


def _locate(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64(1, {key}), {num_blocks}L) AS block",
        f"xxhash64(2, {key}) AS _bits",
    )


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"


def num_filter_blocks(max_keys: int) -> int:
    """Return the number of blocks, and so the maximum row count, of a filter sized for ``max_keys`` keys."""
    return max_keys * BITS_PER_KEY // (64 * WORDS_PER_BLOCK) + 1


def build_bloom_filter(df: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Build a Bloom filter over column ``key``, sized for ``max_keys`` distinct values."""
    num_blocks = num_filter_blocks(max_keys)
    word_aggs = (
        expr(f"bit_or({_bit_mask_sql(word)}) AS word_{word}")
        for word in range(WORDS_PER_BLOCK)
    )
    return (
        _locate(df, key, num_blocks)
        .groupBy("block")
        .agg(*word_aggs)
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, filter_df: DataFrame, filter_row_count: int
) -> DataFrame:
    """Add ``maybe_known``, which is true for every key in ``filter_df`` and for occasional false positives."""
    num_blocks = filter_df.first()["blocks"] if filter_row_count else 1
    probed_df = lookup_join(
        _locate(df, key, num_blocks), filter_df, ["block"], table_rows=filter_row_count
    )
    all_bits_set = " AND ".join(
        f"(word_{word} & {_bit_mask_sql(word)}) != 0" for word in range(WORDS_PER_BLOCK)
    )
    return probed_df.selectExpr(*df.columns, f"({all_bits_set}) IS TRUE AS maybe_known")
