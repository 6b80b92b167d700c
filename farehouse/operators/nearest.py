"""Nearest-neighbour matching: find the candidate in a row's group that differs in the fewest fields (Hamming distance).

Comparing every row with every candidate is quadratic in a large group, so only groups with few candidates are matched
by brute force. In larger groups, each distinct row is searched for once. While the pairs would far outnumber the rows,
the search uses equi-joins: first for a candidate that matches on every field on which a match is possible, then on all
but one of those, and so on. The remaining rows are compared in bounded tiles using bitsets, without materializing the
pairs. All strategies are exact.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, expr, monotonically_increasing_id

from farehouse.operators.agreement import find_best_matches
from farehouse.operators.bloom import (
    num_filter_blocks,
    build_bloom_filter,
    probe_bloom_filter,
)
from farehouse.operators.skew import fits_broadcast, hot_keys, lookup_join
from farehouse.runtime import literal_table, materialize, ship_package
from farehouse.session import limit, get_parallelism

MOST_FIELDS = 12
TILE_ROWS = 8192
# Exclusive upper bound on ranks, so a distance and a rank can be packed into one bigint that sorts by both.
_RANKS = 2**58


def find_nearest_matches(
    probes: DataFrame, candidates: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the nearest candidate for each probe whose group has any, breaking ties by smallest ``match_id``.

    ``probes`` has a unique ``probe``, a ``group`` and the struct ``value``. ``candidates`` has a unique ``match_id``, a
    ``group`` and the struct ``match``. Both are read several times, so they should be materialized. The result has
    ``probe``, ``value``, ``match_id`` and ``match``. Comparisons are null-safe.
    """
    if len(fields) > MOST_FIELDS:
        raise ValueError(
            f"At most {MOST_FIELDS} fields can be compared, because subsets of them are enumerated"
        )
    group_sizes = candidates.groupBy("group").agg(expr("count(*) AS group_size"))
    large_groups = materialize(
        group_sizes.filter(
            f"group_size > {limit(probes.sparkSession, 'directCandidates')}"
        )
    )
    if not large_groups.rows:
        return _match_brute_force(probes, candidates, fields)

    def join_large_groups(how: str) -> list[DataFrame]:
        return [
            lookup_join(
                df, large_groups.frame, ["group"], how, table_rows=large_groups.rows
            )
            for df in (probes, candidates)
        ]

    return _match_brute_force(*join_large_groups("anti"), fields).unionByName(
        _search_large_groups(*join_large_groups("inner"), fields)
    )


def _match_brute_force(
    probes: DataFrame, candidates: DataFrame, fields: Sequence[str]
) -> DataFrame:
    candidates_by_group = candidates.groupBy("group").agg(
        expr("collect_list(struct(match_id, match)) AS options")
    )
    distance_sql = " + ".join(
        f"int(NOT value.{name} <=> option.match.{name})" for name in fields
    )
    nearest_sql = f"array_min(transform(options, option -> named_struct('distance', {distance_sql}, 'option', option))).option"
    matched_df = lookup_join(
        probes, candidates_by_group, ["group"], "inner"
    ).selectExpr("probe", "value", f"{nearest_sql} AS best")
    return matched_df.select("probe", "value", "best.*")


def _with_ordered_id(rows: DataFrame, order_by: str, name: str) -> DataFrame:
    """Add a unique bigint that increases with ``order_by``, and materialize. Numbers aggregate far faster than strings."""
    sorted_df = rows.repartitionByRange(
        get_parallelism(rows.sparkSession), order_by
    ).sortWithinPartitions(order_by)
    return materialize(sorted_df.withColumn(name, monotonically_increasing_id())).frame


def _search_large_groups(
    probes: DataFrame, candidates: DataFrame, fields: Sequence[str]
) -> DataFrame:
    def hash_fields(struct_col: str) -> list[str]:
        return [
            f"xxhash64({struct_col}.{name} IS NULL, {struct_col}.{name}) AS code_{bit}"
            for bit, name in enumerate(fields)
        ]

    candidates = _with_ordered_id(candidates, "match_id", "rank")
    search = _LargeGroupSearch(
        candidates.selectExpr("group", "group_size", "rank", *hash_fields("match")),
        len(fields),
    )
    hashed_probes = probes.selectExpr("*", *hash_fields("value"))
    search_key = ["group", "group_size", *search.codes]
    distinct_probes = materialize(
        hashed_probes.select(*search_key)
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    best_ranks_df = distinct_probes.frame.join(
        search.best_ranks(distinct_probes.frame), "number"
    )
    ranked_df = materialize(
        lookup_join(hashed_probes, best_ranks_df, search_key, "inner").select(
            "probe", "value", "rank"
        )
    ).frame
    matched_df = lookup_join(
        ranked_df, candidates.select("rank", "match_id", "match"), ["rank"], "inner"
    )
    return matched_df.select("probe", "value", "match_id", "match")


class _LargeGroupSearch:
    """Nearest-match search for large groups, on fields hashed to the bigints ``code_0``, ``code_1`` and so on."""

    def __init__(self, candidates: DataFrame, width: int):
        self.spark = candidates.sparkSession
        self.candidates = candidates
        self.codes = [f"code_{bit}" for bit in range(width)]
        self.hot_groups = hot_keys(candidates, ["group"])

    def best_ranks(self, probes: DataFrame) -> DataFrame:
        """Return each probe's ``number`` with the ``rank`` of its nearest candidate."""
        pending_df, results = probes, []
        for num_mismatches in itertools.count():
            group_sizes = pending_df.groupBy("group", "group_size").agg(
                expr("count(*) AS probes")
            )
            has_few_pairs = expr(
                "double(probes) * group_size / (probes + group_size)"
            ) <= limit(self.spark, "directPairs")
            groups = materialize(group_sizes, many=count_if(~has_few_pairs))
            results.append(
                self._compare(
                    pending_df, groups.frame.filter(has_few_pairs), groups.rows
                )
            )
            if not groups.metrics["many"]:
                return reduce(DataFrame.union, results)
            remaining_df = lookup_join(
                pending_df,
                groups.frame.filter(~has_few_pairs).select("group"),
                ["group"],
                "semi",
                table_rows=groups.rows,
            )
            remaining_df = (
                remaining_df
                if num_mismatches
                else materialize(self._with_deciding_fields(remaining_df)).frame
            )
            joined_df = materialize(
                remaining_df.join(
                    self._agreeing(remaining_df, num_mismatches), "number", "left"
                )
            ).frame
            results.append(
                joined_df.filter("rank IS NOT NULL").select("number", "rank")
            )
            pending_df = joined_df.filter("rank IS NULL").drop("rank")

    def _with_deciding_fields(self, probes: DataFrame) -> DataFrame:
        """Add ``deciding``, a bitmask of the fields on which some, but not all, candidates match the probe."""
        explode_sql = f"posexplode(array({', '.join(self.codes)})) AS (bit, code)"
        join_key = ["group", "bit", "code"]
        value_counts = (
            self.candidates.selectExpr("group", "group_size", explode_sql)
            .groupBy(*join_key, "group_size")
            .count()
        )
        selective_values = materialize(
            value_counts.filter("count < group_size").select(*join_key)
        )
        probe_values = probes.selectExpr("number", "group", explode_sql)
        deciding_df = lookup_join(
            probe_values,
            selective_values.frame,
            join_key,
            "semi",
            table_rows=selective_values.rows,
        )
        masks_df = deciding_df.groupBy("number").agg(
            expr("bit_or(shiftleft(1, bit)) AS deciding")
        )
        return probes.join(masks_df, "number", "left").fillna({"deciding": 0})

    def _compare(
        self, probes: DataFrame, groups: DataFrame, max_groups: int
    ) -> DataFrame:
        """Compare the probes in ``groups`` with all their candidates, in tiles of one band from each side."""
        band_counts = groups.selectExpr(
            "group",
            f"ceil(probes / {TILE_ROWS}) AS probe_bands",
            f"ceil(group_size / {TILE_ROWS}) AS candidate_bands",
        )
        tile_key = ["group", "probe_band", "candidate_band"]

        def group_by_tile(
            rows: DataFrame, id_col: str, band_col: str, other_band_col: str
        ) -> GroupedData:
            banded_df = lookup_join(
                rows, band_counts, ["group"], "inner", table_rows=max_groups
            ).selectExpr(
                "group",
                f"pmod(xxhash64({id_col}), {band_col}s) AS {band_col}",
                f"explode(sequence(0, {other_band_col}s - 1)) AS {other_band_col}",
                id_col,
                *self.codes,
            )
            return banded_df.repartition(
                get_parallelism(self.spark), *tile_key
            ).groupBy(*tile_key)

        ship_package(self.spark)
        probe_tiles = group_by_tile(probes, "number", "probe_band", "candidate_band")
        candidate_tiles = group_by_tile(
            self.candidates, "rank", "candidate_band", "probe_band"
        )
        nearest_df = probe_tiles.cogroup(candidate_tiles).applyInArrow(
            _find_nearest_in_tile, "number bigint, closeness bigint"
        )
        return nearest_df.groupBy("number").agg(
            expr(f"min(closeness) % {_RANKS}L AS rank")
        )

    def _agreeing(self, probes: DataFrame, num_mismatches: int) -> DataFrame:
        """Return each probe's first candidate, if any, that matches on all but ``num_mismatches`` deciding fields."""
        # The collect is bounded: at most 2 ** MOST_FIELDS masks, and fewer than 130,000 submasks in any iteration.
        mask_counts = dict(probes.groupBy("deciding").count().collect())
        submasks = [
            (mask, submask)
            for mask in mask_counts
            for submask in _masks_with_bits_cleared(mask, num_mismatches)
        ]
        submasks_df = broadcast(
            literal_table(self.spark, {"deciding": "int", "mask": "int"}, submasks)
        )
        masked_codes = ", ".join(
            f"{code} * getbit(mask, {bit})" for bit, code in enumerate(self.codes)
        )
        join_key = ["half_1", "half_2"]
        key_exprs = [
            f"xxhash64({seed}, group, mask, {masked_codes}) AS half_{seed}"
            for seed in (1, 2)
        ]

        probe_keys = probes.join(submasks_df, "deciding").selectExpr(
            "number", *key_exprs
        )
        group_masks = (
            probes.select("group", "deciding")
            .distinct()
            .join(submasks_df, "deciding")
            .select("group", "mask")
        )
        group_masks = materialize(group_masks.distinct())
        candidate_keys = lookup_join(
            self.candidates,
            group_masks.frame,
            ["group"],
            "inner",
            table_rows=group_masks.rows,
            hot=self.hot_groups,
        )
        candidate_keys = candidate_keys.selectExpr("rank", *key_exprs)
        num_probe_keys = sum(mask_counts[mask] for mask, _ in submasks)
        if fits_broadcast(probe_keys, num_filter_blocks(num_probe_keys)):
            # Most candidate keys match no probe. A Bloom filter drops nearly all of those before the shuffle.
            bloom_filter = materialize(
                build_bloom_filter(probe_keys, "half_1", num_probe_keys)
            )
            candidate_keys = probe_bloom_filter(
                candidate_keys, "half_1", bloom_filter.frame, bloom_filter.rows
            ).filter("maybe_known")
        min_ranks = candidate_keys.groupBy(*join_key).agg(F.min("rank").alias("rank"))
        return (
            lookup_join(probe_keys, min_ranks, join_key, "inner")
            .groupBy("number")
            .agg(F.min("rank").alias("rank"))
        )


def _find_nearest_in_tile(probes: pa.Table, candidates: pa.Table) -> pa.Table:
    if not probes.num_rows or not candidates.num_rows:
        return pa.table(
            dict.fromkeys(("number", "closeness"), pa.array([], pa.int64()))
        )
    candidates, code_cols = candidates.sort_by("rank"), [
        name for name in probes.column_names if name.startswith("code_")
    ]
    best_indices, match_counts = find_best_matches(
        *(
            np.stack([table[name] for name in code_cols])
            for table in (probes, candidates)
        )
    )
    closeness = (len(code_cols) - match_counts) * _RANKS + candidates[
        "rank"
    ].to_numpy()[best_indices]
    return pa.table({"number": probes["number"], "closeness": closeness})


def _masks_with_bits_cleared(mask: int, count: int) -> list[int]:
    set_bits = [1 << bit for bit in range(mask.bit_length()) if mask >> bit & 1]
    return [
        mask - sum(cleared_bits)
        for cleared_bits in itertools.combinations(set_bits, count)
    ]
