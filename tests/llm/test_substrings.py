import hashlib
import math
import os
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from farehouse.llm import bwt, queries, substrings
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_sample_rows
from tests.support import assert_rows_equal, session_with_low_limits


def brute_force(rows, length=50):
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_substring = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            min_rank_by_substring.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in docs:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if min_rank_by_substring[data[start : start + length]] < rank:
                removed_mask[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed_mask.tolist().__getitem__
            )
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def overlapping_rows():
    rng = random.Random(1)
    source = generate_text(1, 300)
    rows = []
    for doc_id in range(60):
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(0, 3))]
        parts = [
            source[start : start + rng.choice([30, 47, 48, 49, 50, 51, 80, 400])]
            for start in starts
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(100 + doc_id, 9)} a footer that all of these pages share {''.join(parts)}",
            )
        )
    rng.shuffle(rows)
    return [
        *rows,
        (70, "x" * 49),
        (71, "x" * 50),
        (72, "x" * 49),
        (73, "x" * 50),
        (74, "a" * 120),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("alphabet, chunk", [(1, 5), (2, 7), (4, 1000), (255, 16)])
def test_column_wise_bwt_matches_naive_suffix_sort(tmp_path, alphabet, chunk):
    rng = random.Random(alphabet)
    strings = [
        bytes(rng.choices(range(1, alphabet + 1), k=rng.randint(0, 12)))
        for _ in range(40)
    ]
    matrix = np.array([list(string.rjust(12, b"\0")) for string in strings], np.uint8)
    suffixes = sorted(
        (s[offset:], n, (b"\0" + s)[offset])
        for n, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )

    transform, lcp = bwt.build(matrix, f"file:{tmp_path}", chunk)
    assert transform.tolist() == [previous_byte for _, _, previous_byte in suffixes]
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)),
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "length, block_bytes, hot_passages",
    [(50, 1 << 22, 20_000), (50, 20_000, 3), (24, 50_000, 10), (90, 50_000, 10)],
)
def test_removal_matches_brute_force_regardless_of_partitioning(
    spark, length, block_bytes, hot_passages
):
    rows = overlapping_rows()
    result_df = substrings.remove_duplicate_substrings(
        documents(spark, rows), length, block_bytes, hot_passages
    )
    assert_rows_equal(result_df, list(brute_force(rows, length)))


@pytest.mark.parametrize("doc_id", [None, 7])
def test_heavily_duplicated_row_is_spread_across_partitions(spark, doc_id):
    session = session_with_low_limits(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *[(doc_id, f"{generate_text(3, 20)} {generate_text(9, 20)}")] * 600,
        *((n, generate_text(n, 20)) for n in range(12)),
    ]
    result_df = substrings.remove_duplicate_substrings(
        documents(session, rows), block_bytes=8000
    )
    with_partition_ids = result_df.withColumn("task", spark_partition_id()).toArrow()
    expected = sorted(brute_force(rows), key=repr)
    assert (
        sorted(
            (tuple(row.values())[:-1] for row in with_partition_ids.to_pylist()),
            key=repr,
        )
        == expected
    )
    assert np.bincount(with_partition_ids["task"]).max() < 450


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "")], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]],
)
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    assert_rows_equal(
        substrings.remove_duplicate_substrings(documents(spark, rows)),
        list(brute_force(rows)),
    )


def test_sample_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(
            read_sample_rows(sample_dir)
        )
    ]
    assert_rows_equal(queries.repeated_substrings(spark, sample_dir), expected)
