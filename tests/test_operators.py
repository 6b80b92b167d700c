"""Test each operator against a brute-force reference, on both its small-data and large-data code paths."""

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, expr, spark_partition_id, struct

from farehouse.operators import nearest
from farehouse.operators.agreement import find_best_matches
from farehouse.operators.bloom import build_bloom_filter, probe_bloom_filter
from farehouse.operators.components import connected_components
from farehouse.operators.nearest import find_nearest_matches
from farehouse.operators.ordered import (
    Lead,
    GroupSum,
    Lag,
    RowIndex,
    RunningSum,
    exact_medians,
    scan_groups,
)
from farehouse.operators.pagerank import pagerank
from farehouse.operators.skew import lookup_join
from farehouse.runtime import literal_table, materialize
from tests.support import assert_rows_equal, sorted_rows, session_with_low_limits


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def uncoalesced(spark):
    session = session_with_low_limits(spark, hotKeyRows=1000)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_does_not_duplicate_rows(either_way, how):
    rows = list(enumerate([1] * 50 + [None] * 50 + [4] * 50 + [2, 3, 5]))
    names = {1: "one", None: "none", 2: "two", 9: "nine"}
    left_df = literal_table(either_way, {"id": "int", "k": "int"}, rows)
    lookup_df = literal_table(either_way, {"k": "int", "name": "string"}, names.items())
    retained_rows = [
        row for row in rows if how == "left" or (row[1] in names) != (how == "anti")
    ]
    expected = (
        [(*row, names.get(row[1])) for row in retained_rows]
        if how in ("left", "inner")
        else retained_rows
    )
    assert_rows_equal(
        lookup_join(left_df, lookup_df, ["k"], how, match_nulls=True), expected
    )


def test_lookup_join_spreads_hot_key_across_partitions(uncoalesced):
    skewed_df = uncoalesced.range(30_000).withColumn("k", expr("if(id < 20000, 0, id)"))
    lookup_df = uncoalesced.range(30_000).selectExpr("id + 0 * id AS k")
    assert largest_partition_share(skewed_df.join(lookup_df, "k")) > 0.6
    assert (
        largest_partition_share(lookup_join(skewed_df, lookup_df, ["k"], "inner")) < 0.3
    )


def test_salted_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"], hot=[1]
        )


def test_scan_groups_matches_sequential_reference(either_way):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, 0, None, None, position]),
            position,
            rng.randint(-5, 5),
            rng.choice(["a", None]),
        )
        for position in range(200)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        sums, notes = list(itertools.accumulate(row[2] for row in group_rows)), [
            None,
            *(row[3] for row in group_rows),
            None,
        ]
        expected += [
            (*row, sums[i], sums[-1], notes[i], notes[i + 2], i)
            for i, row in enumerate(group_rows)
        ]
    df = literal_table(
        either_way,
        {"g": "int", "position": "int", "amount": "int", "note": "string"},
        rows,
    )
    scans = {
        "so_far": RunningSum("amount"),
        "total": GroupSum("amount"),
        "before": Lag("note"),
        "after": Lead("note"),
        "number": RowIndex(),
    }
    assert_rows_equal(scan_groups(df, ["g"], ["position"], **scans), expected)


def test_scan_groups_spreads_single_group_across_partitions(uncoalesced):
    scanned_df = scan_groups(
        uncoalesced.range(30_000), [], ["id"], so_far=RunningSum("id")
    )
    correct_df = scanned_df.filter("so_far = id * (id + 1) / 2")
    assert correct_df.count() == 30_000
    assert largest_partition_share(correct_df) < 0.3


def test_medians_are_exact(either_way):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randint(-40, 40)) for _ in range(size)]
        for size in (1, 2, 3, 4, 100, 101)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    medians_df = exact_medians(
        literal_table(either_way, {"g": "int", "x": "double"}, rows), ["g"], "x"
    )
    assert_rows_equal(
        medians_df,
        [(size, statistics.median(values), size) for size, values in groups.items()],
    )


def test_connected_components_handles_long_chains_and_hubs(either_way):
    chain = random.Random(3).sample(range(120), 120)
    spokes = range(201, 260)
    edges = [
        *itertools.pairwise(chain),
        *((200, spoke) for spoke in spokes),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    labels_df = connected_components(
        literal_table(either_way, {"a": "bigint", "b": "bigint"}, edges)
    ).frame
    components = {
        component: set(nodes)
        for component, nodes in sorted_rows(
            labels_df.groupBy("component").agg(collect_list("node"))
        )
    }
    assert sorted(components.values(), key=min) == [
        set(chain),
        {200, *spokes},
        {300, 301},
    ]
    assert all(component in nodes for component, nodes in components.items())


def test_pagerank_matches_random_walk_stationary_distribution(either_way):
    edges = [
        (0, 1, 3),
        (0, 0, 1),
        (0, 2, 1),
        (1, 2, 2),
        (1, 0, 2),
        (1, 1, 1),
        (1, 3, 4),
        (2, 3, 1),
        (4, 3, 1),
    ]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[3] = 1
    transition_matrix = (
        0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / 5
    )
    graph = materialize(
        literal_table(
            either_way, dict.fromkeys(("source", "target", "weight"), "bigint"), edges
        )
    )
    assert_rows_equal(
        pagerank(graph),
        list(enumerate(np.linalg.matrix_power(transition_matrix, 500)[0].tolist())),
    )


@pytest.mark.parametrize("fields, candidates", [(1, 1), (3, 64), (8, 65), (12, 500)])
def test_find_best_matches_returns_first_candidate_with_most_matching_fields(
    fields, candidates
):
    rng = np.random.default_rng(fields)
    probe_codes = rng.integers(0, 5, (fields, 700))
    candidate_codes = rng.integers(1, 4, (fields, candidates))
    match_counts = (probe_codes[:, :, None] == candidate_codes[:, None, :]).sum(axis=0)
    assert np.array_equal(
        find_best_matches(probe_codes, candidate_codes),
        [match_counts.argmax(axis=1), match_counts.max(axis=1)],
    )


def test_nearest_matches_equal_brute_force_search(either_way, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_ROWS", 16)
    rng = random.Random(4)

    def make_rows(count, groups, cardinality):
        return [
            (
                i,
                rng.choice(groups),
                *(rng.choice([None, *range(cardinality)]) for _ in "abcd"),
            )
            for i in range(count)
        ]

    def make_df(rows, id_col, struct_col):
        flat_df = literal_table(
            either_way, dict.fromkeys((id_col, "group", *"abcd"), "int"), rows
        )
        return flat_df.select(id_col, "group", struct(*"abcd").alias(struct_col))

    probes = [*make_rows(80, [0, 0, 1, 2, 3], 5), (80, 0, 9, 9, 9, 9)]
    candidates = [*make_rows(70, [0, 0, 0, 0, 1], 3), (70, 2, 1, 1, 1, 1)]
    expected = [
        (
            probe[0],
            min(
                (sum(x != y for x, y in zip(probe[2:], row[2:], strict=True)), row[0])
                for row in group_candidates
            )[1],
        )
        for probe in probes
        if (group_candidates := [row for row in candidates if row[1] == probe[1]])
    ]
    matches_df = find_nearest_matches(
        make_df(probes, "probe", "value"),
        make_df(candidates, "match_id", "match"),
        [*"abcd"],
    )
    assert_rows_equal(matches_df.select("probe", "match_id"), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = materialize(build_bloom_filter(spark.range(20_000), "id", 20_000))
    positives_df = probe_bloom_filter(
        spark.range(60_000), "id", bloom_filter.frame, bloom_filter.rows
    ).filter("maybe_known")
    assert positives_df.filter("id < 20000").count() == 20_000
    assert positives_df.filter("id >= 20000").count() < 0.003 * 40_000
