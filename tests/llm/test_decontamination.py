import hashlib
import random
from collections import defaultdict

import pytest

from farehouse.llm import decontamination, queries
from farehouse.runtime import literal_table, materialize
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    split_normalized_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal

COLUMNS = ["doc_id", "n_words", "hit_words", "item_ids", "contaminated"]

BENCHMARK_ITEMS = [
    (2, generate_text(2, 40)),
    (10, generate_text(2, 20)),
    (3, generate_text(3, 13)),
    (3, generate_text(4, 12)),
    (4, "Words!"),
    (5, "ha " * 15),
    (6, None),
    (7, "?!"),
    (None, "straße É"),
]


def brute_force(rows, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = split_normalized_words(text)
        hits = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hits), sorted(matched_ids), bool(
            hits
        ) and 20 * len(hits) >= len(words)


def benchmark(spark, items):
    return literal_table(spark, {"item_id": "bigint", "text": "string"}, items)


@pytest.mark.parametrize("index_bytes", [1 << 20, 300])
def test_single_and_multi_pass_hits_match_brute_force(spark, index_bytes):
    item_words = generate_text(3, 13).split()
    rows = [
        (
            1,
            f"{generate_text(21, 100)} {generate_text(2, 25).replace(' ', ', ').replace('t', 'T')} {generate_text(22, 100)}",
        ),
        (2, f"{generate_text(3, 13)} {generate_text(23, 247)}"),
        (3, f"{generate_text(23, 248)} {generate_text(3, 13)}"),
        (4, " ".join(item_words[:6])),
        (5, " ".join(item_words[6:])),
        (6, generate_text(4, 12)),
        (7, generate_text(2, 12)),
        *edge_case_rows(),
    ]
    result_df = decontamination.find_contamination(
        documents(spark, rows),
        benchmark(spark, BENCHMARK_ITEMS),
        index_bytes=index_bytes,
    )
    assert_rows_equal(
        result_df.select(COLUMNS), list(brute_force(rows, BENCHMARK_ITEMS))
    )


@pytest.mark.parametrize("window", [2, 5, 13])
def test_skip_ahead_misses_no_matches_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 600)))) for n in range(20)]
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(4, 16)))) for n in range(8)]
    result_df = decontamination.find_contamination(
        documents(spark, rows), benchmark(spark, items), window
    )
    assert_rows_equal(result_df.select(COLUMNS), list(brute_force(rows, items, window)))


@pytest.mark.parametrize(
    "rows, items",
    [([], BENCHMARK_ITEMS), ([(1, "some words")], []), ([(1, None)], BENCHMARK_ITEMS)],
)
def test_empty_tables(spark, rows, items):
    result_df = decontamination.find_contamination(
        documents(spark, rows), benchmark(spark, items)
    )
    assert_rows_equal(result_df.select(COLUMNS), list(brute_force(rows, items)))


def test_sample_data_matches_brute_force(spark, sample_dir):
    items = read_sample_rows(sample_dir, "benchmark", ("item_id", "text"))
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, hits, item_ids, contaminated in brute_force(
            read_sample_rows(sample_dir), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, sample_dir), expected)


@pytest.mark.parametrize("keep_text", [False, True])
def test_large_benchmark_materializes_only_hits_of_distinct_texts(
    either_way, keep_text, monkeypatch
):
    items = [(n, generate_text(700 + n, 20)) for n in range(12)]
    benchmark_df = literal_table(
        either_way, {"item_id": "bigint", "text": "string"}, items
    )
    leaked_text = " ".join(text for _, text in items)
    docs_df = documents(
        either_way,
        [
            *((n, leaked_text if n % 2 else generate_text(n, 30)) for n in range(100)),
            *edge_case_rows(),
        ],
    )
    materialized = []

    def materialize_spy(df, **metrics):
        materialized.append(materialize(df, **metrics))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    single_pass_df = decontamination.find_contamination(
        docs_df, benchmark_df, keep_text=keep_text
    )
    multi_pass_df = decontamination.find_contamination(
        docs_df, benchmark_df, keep_text=keep_text, index_bytes=700
    )
    assert (
        multi_pass_df.columns == single_pass_df.columns
        and single_pass_df.filter("size(item_ids) = 12").count() == 50
    )
    assert sorted(multi_pass_df.collect(), key=repr) == sorted(
        single_pass_df.collect(), key=repr
    )
    assert len(materialized) > 2 and all(
        table.rows == 1 and "text" not in table.frame.columns for table in materialized
    )
