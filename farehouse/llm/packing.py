"""Bin-pack document pieces into as few training sequences as possible, using large-item matching and best fit.

A sequence holds at most two pieces longer than a third of its capacity. These are matched greedily: the longest
remaining piece is paired with the longest one that still fits. The other pieces are placed by best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is built from a histogram of lengths and handles whole runs of
identical sequences at once. Its size depends on the capacity rather than the corpus size, yet the packing is global.
Spark then numbers the pieces within each length and joins them to the plan to get their placements.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, row_number, when, xxhash64

from farehouse.operators.skew import (
    broadcast_if_small,
    is_hot_key,
    find_stored_hot_keys,
)
from farehouse.runtime import MaterializedFrame, literal_table, materialize

# Minimum number of hash buckets (lanes) per piece length, and the target bucket size above which more are added.
_FEWEST_LANES, _LANE_PIECES = 64, 1_000_000


class Placement(NamedTuple):
    """Maps pieces ``[first, stop)`` of one length to consecutive sequences, ``each`` per sequence from ``offset``."""

    length: int
    first: int
    stop: int
    first_sequence: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    sequences: int


class PackingPlan:
    """Assignment of pieces to sequences, computed from the number of pieces of each length."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._counts = counts
        self._left = Counter(counts)
        self._open: list[_SequenceRun] = []
        self._match([length for length in sorted(counts) if 3 * length > capacity])
        for length in sorted(+self._left, reverse=True):
            self._best_fit(length)

    def _match(self, large_lengths: list[int]) -> None:
        while large_lengths:
            longest = large_lengths[-1]
            num_candidates = len(large_lengths) - (self._left[longest] == 1)
            num_fitting = bisect_right(
                large_lengths, self._capacity - longest, hi=num_candidates
            )
            matched_lengths = (
                [longest, large_lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            run = self._start(
                min(
                    self._left[length] // matched_lengths.count(length)
                    for length in matched_lengths
                )
            )
            for length in matched_lengths:
                run = self._put(length, run, each=1)
                if not self._left[length]:
                    del large_lengths[bisect_left(large_lengths, length)]
            self._keep_open(run)

    def _best_fit(self, length: int) -> None:
        # Once a sequence receives a piece, it remains the best fit for this length until it runs out of space.
        while remaining := self._left[length]:
            run_idx = bisect_left(self._open, (length,))
            gap = (
                self._open[run_idx].gap if run_idx < len(self._open) else self._capacity
            )
            per_sequence = min(gap // length, remaining)
            run = (
                self._open.pop(run_idx)
                if run_idx < len(self._open)
                else self._start(remaining // per_sequence)
            )
            num_filled = min(run.sequences, remaining // per_sequence)
            self._keep_open(
                self._put(
                    length, _SequenceRun(gap, run.first, num_filled), per_sequence
                )
            )
            self._keep_open(
                _SequenceRun(gap, run.first + num_filled, run.sequences - num_filled)
            )

    def _start(self, num_sequences: int) -> _SequenceRun:
        self.sequences += num_sequences
        return _SequenceRun(
            self._capacity, self.sequences - num_sequences, num_sequences
        )

    def _put(self, length: int, run: _SequenceRun, each: int) -> _SequenceRun:
        first = self._counts[length] - self._left[length]
        count = run.sequences * each
        self.placements.append(
            Placement(
                length, first, first + count, run.first, each, self._capacity - run.gap
            )
        )
        self._left[length] -= count
        return run._replace(gap=run.gap - each * length)

    def _keep_open(self, run: _SequenceRun) -> None:
        if run.gap and run.sequences:
            insort(self._open, run)


def pack(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, both contiguous from 0, replacing columns of these names.

    Each piece needs a ``doc_id``, a ``piece`` number and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, and duplicate rows are
    placed separately.
    """
    salted_df = pieces_df.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS row", "monotonically_increasing_id() AS salt"
    )
    materialized = materialize(
        salted_df.select("*", "row.length", "row.doc_id", "row.piece")
    )
    valid_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    counts = dict(materialized.frame.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    placements = PackingPlan(counts, capacity).placements
    plan_df = literal_table(
        pieces_df.sparkSession, dict.fromkeys(Placement._fields, "bigint"), placements
    )
    joined_df = _number_pieces(materialized).join(
        broadcast_if_small(plan_df, len(placements)), "length"
    )
    return joined_df.filter("first <= number AND number < stop").selectExpr(
        "row.*",
        "first_sequence + (number - first) DIV each AS sequence_id",
        "offset + (number - first) % each * length AS offset",
    )


def _number_pieces(pieces: MaterializedFrame) -> DataFrame:
    """Add each piece's zero-based ``number`` within its length. Each window partition is limited to one hash bucket."""
    num_buckets = max(_FEWEST_LANES, pieces.rows // _LANE_PIECES)
    bucket_cols = ["length", "lane"]
    # Salt only the hot keys, so that the placement of all other pieces does not depend on row order.
    key_cols = ["doc_id", "piece"]
    salt = when(
        is_hot_key(key_cols, find_stored_hot_keys(pieces, key_cols)), col("salt")
    )
    bucketed_df = pieces.frame.withColumn(
        "lane", pmod(xxhash64(*key_cols, salt), lit(num_buckets))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets_df = (
        bucketed_df.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, (running_total - col("count")).alias("lane_start"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*bucket_cols).orderBy("doc_id", "piece"))
        - 1
    )
    return bucketed_df.join(offsets_df, bucket_cols).withColumn(
        "number", col("lane_start") + index_in_bucket
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into one row per sequence, with the pieces' ``offsets`` and ``doc_ids``."""
    parts_df = packed_df.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.offset AS offsets",
        "parts.doc_id AS doc_ids",
    )
