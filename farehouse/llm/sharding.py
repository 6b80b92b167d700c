"""Split a corpus into size-balanced shards using a minimax partition of ordered, indivisible groups.

Groups are ordered by the hash of their key. A binary search finds the smallest capacity at which a greedy pass, filling
each shard in turn, fits within the requested number of shards. That pass determines the shard boundaries.

There are too many groups to collect to the driver, and only those near a boundary matter. The search therefore runs on
buckets (hash ranges with their total size) and assumes that a multi-group bucket can be cut anywhere. This relaxation
can only lower the capacity. Spark then subdivides the buckets that were cut, and the search repeats until every
boundary falls between two groups. The result is identical to searching over all groups.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, struct, when

from farehouse.llm.batches import sanitize_text
from farehouse.operators.ordered import RowIndex, scan_groups
from farehouse.runtime import materialize

# Per-document overhead in a shard, in addition to the text.
ID_BYTES = 8


class HashBucket(NamedTuple):
    """The groups whose hashes start with ``prefix``."""

    prefix: str
    size: int
    is_one_group: bool


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    carry: Sequence[Column | str] = (),
    group_key: Column | None = None,
    size: Column | None = None,
    cell_digits: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``carry`` columns, ``shard``, and consecutive ``slot`` within that shard.

    Shards and slots are zero-based. ``group_key`` defaults to the text. ``size`` must be positive and defaults to the
    text's UTF-8 byte length plus eight. Null text is treated as empty. Every row gets its own slot, including
    duplicates and rows with a null id; slots are ordered by group and then by ``doc_id``. Other columns are ignored.
    A group that exceeds the capacity gets its own shard, so it does not skew the others. With very few groups, the
    trailing shards are empty.

    Each bucket is split into at most ``16 ** cell_digits`` sub-buckets. This setting does not affect the result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    group_key = (
        sanitize_text()
        if group_key is None
        else coalesce(group_key.cast("string"), lit(""))
    )
    size = (
        octet_length(sanitize_text()).cast("bigint") + ID_BYTES
        if size is None
        else size.cast("bigint")
    )
    row = struct("doc_id", size.alias("size"), *carry)
    hashed_df = materialize(
        docs.select(row.alias("row"), sha2(group_key, 256).substr(1, 32).alias("hash"))
    ).frame

    sharded_df = hashed_df.select(
        "*",
        "row.doc_id",
        _shard_id_expr(
            _find_shard_boundaries(hashed_df, num_shards, cell_digits)
        ).alias("shard"),
    )
    return scan_groups(
        sharded_df, ["shard"], ["hash", "doc_id"], slot=RowIndex()
    ).select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write documents to a new Parquet table partitioned by shard. Each file holds consecutive slots in order."""
    assigned_df = assign_shards(docs, num_shards, carry=["text"])
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def find_minimax_cuts(buckets: Sequence[HashBucket], num_shards: int) -> list[int]:
    """Return the start offset of each shard after the first, at the smallest capacity that fits in ``num_shards``."""
    offsets = [0, *accumulate(bucket.size for bucket in buckets)]

    def compute_greedy_ends(capacity: int) -> list[int]:
        ends = [0]
        while len(ends) <= num_shards and ends[-1] < offsets[-1]:
            end = min(ends[-1] + capacity, offsets[-1])
            bucket_idx = bisect_right(offsets, end) - 1
            if end > offsets[bucket_idx] and buckets[bucket_idx].is_one_group:
                end = (
                    offsets[bucket_idx]
                    if offsets[bucket_idx] > ends[-1]
                    else offsets[bucket_idx + 1]
                )
            ends.append(end)
        return ends

    min_capacity = bisect_left(
        range(offsets[-1]),
        True,
        key=lambda capacity: compute_greedy_ends(capacity)[-1] == offsets[-1],
    )
    return compute_greedy_ends(min_capacity)[1:-1]


def _find_shard_boundaries(
    hashed_df: DataFrame, num_shards: int, num_digits: int
) -> list[str]:
    """Return the starting hash prefix of each shard after the first."""
    buckets = _split_buckets(hashed_df, {""}, num_digits)
    while True:
        offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        bucket_idx_by_cut = {
            cut: bisect_right(offsets, cut) - 1
            for cut in find_minimax_cuts(buckets, num_shards)
        }
        prefixes_to_split = {
            buckets[bucket_idx].prefix
            for cut, bucket_idx in bucket_idx_by_cut.items()
            if cut > offsets[bucket_idx]
        }
        if not prefixes_to_split:
            return [
                buckets[bucket_idx].prefix for bucket_idx in bucket_idx_by_cut.values()
            ]
        unsplit_buckets = [
            bucket for bucket in buckets if bucket.prefix not in prefixes_to_split
        ]
        buckets = sorted(
            unsplit_buckets + _split_buckets(hashed_df, prefixes_to_split, num_digits)
        )


def _split_buckets(
    hashed_df: DataFrame, prefixes: set[str], num_digits: int
) -> list[HashBucket]:
    child_prefix_exprs = [
        when(
            col("hash").substr(1, length).isin(prefixes),
            col("hash").substr(1, length + num_digits),
        )
        for length in {len(prefix) for prefix in prefixes}
    ]
    matched_df = hashed_df.select(
        coalesce(*child_prefix_exprs).alias("prefix"), "hash", "row.size"
    ).filter("prefix IS NOT NULL")
    buckets_df = matched_df.groupBy("prefix").agg(
        F.sum("size"), F.min("hash") == F.max("hash")
    )
    return [HashBucket(*row) for row in buckets_df.collect()]


def _shard_id_expr(boundaries: Sequence[str], first_shard: int = 0) -> Column:
    """Build an expression that maps a row's hash to its shard id by binary search over the shard boundaries."""
    if not boundaries:
        return lit(first_shard)
    mid = len(boundaries) // 2
    left = _shard_id_expr(boundaries[:mid], first_shard)
    right = _shard_id_expr(boundaries[mid + 1 :], first_shard + mid + 1)
    return when(col("hash") < boundaries[mid], left).otherwise(right)
