"""Reconcile incoming or staged records against existing tables.

Only 16-byte digests of the existing records are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from farehouse.operators.bloom import (
    num_filter_blocks,
    build_bloom_filter,
    probe_bloom_filter,
)
from farehouse.operators.records import (
    normalize_doubles,
    distinct_trips,
    with_text_digest,
    with_value_digest,
)
from farehouse.operators.skew import fits_broadcast, lookup_join
from farehouse.runtime import materialize

# Building a batch's Bloom filter shuffles about as much data as the keys of a table with this many times its rows.
PREFILTER_MIN_RATIO = 2

# Shuffling one full row costs about as much as shuffling this many key hashes.
HASHES_PER_ROW = 10


def anti_join_large_table(
    df: DataFrame,
    existing_df: DataFrame,
    key: str,
    max_rows: int,
    existing_count: int | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in the much larger ``existing_df``.

    ``df`` must be unique on ``key`` and have at most ``max_rows`` rows.

    Spark cannot broadcast the left side of an anti-join, so it would shuffle every existing key to check a few. The
    existing keys are therefore prefiltered: by a broadcast semi-join if the batch is small enough, and otherwise by a
    Bloom filter of its keys. All existing keys are shuffled only if the batch is too large even for that.

    If ``existing_count`` shows that the table is actually small, its keys are broadcast or shuffled unfiltered.
    """
    existing_keys = existing_df.select(key)
    if fits_broadcast(existing_df, existing_count):
        return df.join(broadcast(existing_keys), key, "anti")
    is_large_table = (
        existing_count is None or existing_count > PREFILTER_MIN_RATIO * max_rows
    )
    if fits_broadcast(df, max_rows):
        existing_keys = existing_keys.join(broadcast(df.select(key)), key, "semi")
    elif is_large_table and fits_broadcast(df, num_filter_blocks(max_rows)):
        bloom_filter = materialize(build_bloom_filter(df.select(key), key, max_rows))
        existing_keys = (
            probe_bloom_filter(
                existing_keys, key, bloom_filter.frame, bloom_filter.rows
            )
            .filter("maybe_known")
            .select(key)
        )
    return df.join(existing_keys.distinct(), key, "anti")


def deduplicate_new_rows(
    df: DataFrame, existing_df: DataFrame, key: str, row_count: int, existing_count: int
) -> DataFrame:
    """Return one row of ``df`` for each key that is not in ``existing_df``.

    A row whose key hash is unique across both inputs is new and has no duplicates. For a large batch, only the hashes
    and the remaining rows are therefore shuffled, unless many rows remain or the existing table has far more hashes.
    """
    if (
        not fits_broadcast(df, row_count)
        and existing_count < HASHES_PER_ROW * row_count
    ):
        hash_counts = (
            df.select(key)
            .union(existing_df.select(key))
            .groupBy(xxhash64(key).alias("_hash"))
            .count()
        )
        duplicate_hashes = materialize(hash_counts.filter("count > 1").select("_hash"))
        if not duplicate_hashes.rows:
            return df
        if fits_broadcast(duplicate_hashes.frame, duplicate_hashes.rows):
            join_args = broadcast(duplicate_hashes.frame), xxhash64(key) == col("_hash")
            possible_duplicates = df.join(*join_args, "semi")
            existing_keys = existing_df.select(key).join(*join_args, "semi")
            new_df = anti_join_large_table(
                possible_duplicates.dropDuplicates([key]),
                existing_keys,
                key,
                duplicate_hashes.rows,
                existing_count,
            )
            return df.join(*join_args, "anti").unionByName(new_df)
    return anti_join_large_table(
        df.dropDuplicates([key]), existing_df, key, row_count, existing_count
    )


def find_new_records(
    records: DataFrame, bronze: DataFrame, hot_hashes: Sequence[int] | None = None
) -> DataFrame:
    """Return the raw records that are not in bronze. Duplicates of a new record are all kept."""
    existing_digests = with_text_digest(bronze).select("digest").distinct()
    return lookup_join(
        with_text_digest(records), existing_digests, ["digest"], "anti", hot=hot_hashes
    ).drop("digest")


def tag_match_status(
    records: DataFrame,
    bronze: DataFrame,
    id_cols: Sequence[str],
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Return each record's ``id_cols``, ``status`` (``both`` or ``left_only``) and ``stored_copies`` in bronze."""
    digest_counts = with_text_digest(bronze).groupBy("digest").count()
    joined_df = lookup_join(
        with_text_digest(records).select(*id_cols, "digest"),
        digest_counts,
        ["digest"],
        hot=hot_hashes,
    )
    return joined_df.select(
        *id_cols,
        expr("if(count > 0, 'both', 'left_only') AS status"),
        expr("coalesce(count, 0) AS stored_copies")
    )


def new_trips(trips: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the distinct typed trips that are not in silver, each with its ``digest`` and smallest ``batch_id``.

    Both sides are deduplicated by digest and the join reuses that partitioning, so each side is shuffled once and
    there are no hot keys.
    """
    existing_digests = (
        with_value_digest(normalize_doubles(silver)).select("digest").distinct()
    )
    return distinct_trips(trips).join(existing_digests, "digest", "anti")
