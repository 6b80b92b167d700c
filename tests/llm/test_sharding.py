import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest

from farehouse.llm import queries, sharding
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_sample_rows
from tests.support import assert_rows_equal


def optimal_max_shard_size(sizes, num_shards):
    """Return the minimum possible size of the largest shard, using dynamic programming over all cut points."""
    prefix_sums = best = [0, *accumulate(sizes)]
    for _ in range(num_shards - 1):
        best = [
            min(max(best[cut], end - prefix_sums[cut]) for cut in range(stop + 1))
            for stop, end in enumerate(prefix_sums)
        ]
    return best[-1]


def validate_shard_sizes(assignments, input_rows, num_shards):
    """Assert that the partitioning is contiguous, optimal and gapless, and return the sorted shard sizes."""
    assert Counter((row.doc_id, row.text) for row in assignments) == Counter(input_rows)
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    hash_shard_pairs = []
    for row in sorted(assignments, key=lambda row: (row.shard, row.slot)):
        data = (row.text or "").encode()
        hash_shard_pairs.append((hashlib.sha256(data).digest(), row.shard))
        group_sizes[hash_shard_pairs[-1][0]] += len(data) + 8
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert (
        hash_shard_pairs == sorted(hash_shard_pairs)
        and len(set(hash_shard_pairs)) == len(group_sizes)
        and set(shard_sizes) <= set(range(num_shards))
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        group_sizes.values(), num_shards
    )
    return sorted(shard_sizes.values())


@pytest.mark.parametrize("seed", range(30))
def test_minimax_cuts_are_optimal(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 2, 3, 5, 40]) for _ in range(rng.randint(4, 10))]
    num_shards = rng.randint(1, 4)
    prefix_sums = list(accumulate(sizes))

    def max_shard_size(cuts):
        return max(b - a for a, b in pairwise([0, *cuts, prefix_sums[-1]]))

    cuts = sharding.find_minimax_cuts(
        [sharding.HashBucket(str(n), size, True) for n, size in enumerate(sizes)],
        num_shards,
    )
    assert set(cuts) <= set(prefix_sums) and len(cuts) < num_shards
    assert max_shard_size(cuts) == min(
        map(max_shard_size, combinations(prefix_sums, num_shards - 1))
    )


def test_refining_coarse_buckets_produces_optimal_partitioning(either_way):
    rng = random.Random(0)
    rows = [
        (n, generate_text(n % 280, 1 + n % 280 * 7 % 90))
        for n in rng.sample(range(400), 400)
    ]
    assignments = sharding.assign_shards(
        documents(either_way, rows), 7, carry=["text"], cell_digits=1
    ).collect()
    assert len(validate_shard_sizes(assignments, rows, 7)) == 7


def test_hot_key_is_isolated_and_other_shards_stay_balanced(either_way):
    rows = [(n, generate_text(n if n % 3 else 0, 20)) for n in range(450)]
    shard_sizes = validate_shard_sizes(
        sharding.assign_shards(
            documents(either_way, rows), 12, carry=["text"]
        ).collect(),
        rows,
        12,
    )
    assert len(shard_sizes) == 12 and shard_sizes[-2] < 1.2 * sum(shard_sizes[:-1]) / 11


def test_handles_edge_cases_and_more_shards_than_groups(spark, tmp_path):
    sharding.write_shards(
        documents(spark, edge_case_rows()), 24, str(tmp_path / "shards")
    )
    validate_shard_sizes(
        spark.read.parquet(str(tmp_path / "shards")).collect(), edge_case_rows(), 24
    )


def test_empty_input_produces_no_shards(spark):
    assert sharding.assign_shards(documents(spark, []), 4).isEmpty()


def test_sample_is_balanced_across_all_shards(spark, sample_dir):
    assignments_df = queries.shard_assignments(spark, sample_dir)
    texts = {doc_id: text.encode() for doc_id, text in read_sample_rows(sample_dir)}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
        for doc_id, data in texts.items()
    ]
    assert_rows_equal(assignments_df.drop("shard", "slot"), expected)
    shard_sizes = dict(assignments_df.groupBy("shard").sum("size").collect())
    assert (
        shard_sizes.keys() == set(range(24))
        and max(shard_sizes.values()) < 1.05 * sum(shard_sizes.values()) / 24
    )
