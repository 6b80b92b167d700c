import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from farehouse.llm import golay, queries, simhash
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, session_with_low_limits


def fingerprint(text):
    words = split_on_whitespace(text, lower_case=True)
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3 and groups[
            a
        ] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    group_doc_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    ]
    return [
        (row[0], value, min(doc_ids, default=None))
        for row, value, doc_ids in zip(rows, fingerprints, group_doc_ids, strict=True)
    ]


def make_near_duplicate_chain(count):
    """Yield rows whose text differs from the previous one by one word, so most are only transitively connected."""
    rng = random.Random(0)
    words = generate_text(0, 400).split()
    for doc_id in rng.sample(range(count), count):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        yield doc_id, " ".join(words)


@pytest.mark.parametrize(
    "value", [0, 2**64 - 1, 0x0123456789ABCDEF, 0xC3A5C85C97CB3127]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(value):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(4)
        for bits in combinations(range(64), distance)
    ]
    indices, keys = golay.generate_fuzzy_keys(np.array(flip_masks, np.uint64) ^ value)
    assert len(set(indices[np.isin(keys, keys[indices == 0])])) == len(flip_masks)


def test_unrelated_fingerprints_rarely_collide():
    values = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    assert set(np.bincount(golay.find_nearby_codewords(values >> 41)[0])) == {1, 6}
    keys = golay.generate_fuzzy_keys(values)[1]
    assert len(keys) < 40 * len(values) and len(keys) - len(np.unique(keys)) < 50


@pytest.mark.parametrize("tight", [False, True])
def test_groups_match_brute_force(spark, tight):
    rows = [*make_near_duplicate_chain(80), *edge_case_rows()]
    docs_df = documents(
        session_with_low_limits(spark, taskEdges=40) if tight else spark, rows
    )
    actual = simhash.near_duplicate_groups(
        docs_df, slice_size=2 if tight else 512
    ).collect()
    expected = brute_force(rows)
    assert (
        len({component for _, _, component in expected})
        < len({value for _, value, _ in expected}) - 30
    )
    assert sorted(
        ((doc_id, value % 2**64, group) for doc_id, value, group in actual), key=repr
    ) == sorted(expected, key=repr)


def test_sample_matches_brute_force(spark, sample_dir):
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in brute_force(read_sample_rows(sample_dir))
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(
        spark,
        [
            *edge_case_rows(),
            (1, "two\twords"),
            (None, generate_text(911, 70).replace("t", "T")),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (1, 900, 903, 905, 906, 907, 908, 909, 909, None, -5)],
    )


def test_empty_input_produces_no_groups(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
