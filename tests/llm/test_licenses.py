import random

import pyarrow as pa
import pytest

from farehouse.llm import queries
from farehouse.llm.automaton import SuffixAutomaton
from farehouse.llm.license_texts import KEY_PHRASES, LICENSE_NAMES, LICENSE_NOTICES
from farehouse.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    split_normalized_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal

MIT = split_normalized_words(dict(LICENSE_NOTICES)["mit"])


def places(text, phrases=KEY_PHRASES):
    words = split_normalized_words(text)
    patterns = [(label, split_normalized_words(phrase)) for label, phrase in phrases]
    return sorted(
        (pos, label)
        for pos in range(len(words))
        for label, p in patterns
        if words[pos : pos + len(p)] == p
    )


def find_license_notices(text):
    (spans,) = LicenseScanner(phrases=()).scan(pa.array([text]))[1]
    return [(span.label, span.start, span.end, span.coverage) for span in spans]


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_and_end_positions_match_brute_force(seed):
    rng = random.Random(seed)
    sequences = [bytes(rng.choices(b"abc", k=rng.randint(0, 12))) for _ in range(5)]
    text = bytes(rng.choices(b"abcd", (5, 5, 5, 1), k=100))
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in s for s in sequences)
        )
        match = text[end - length : end]
        end_positions = [
            (n, pos)
            for n, s in enumerate(sequences)
            for pos in range(len(s) + 1)
            if s[:pos].endswith(match)
        ]
        assert sorted(automaton.ends[state]) == (end_positions if match else [])


def test_finds_all_phrase_occurrences_including_nested_matches(spark):
    rows = [
        (1, "cc cc by CC-BY-NC by cc"),
        (2, "by all rights"),
        (3, "reserved; ALL\nRIGHTS\tRESERVED, all rights reservedé, general public"),
        (4, dict(LICENSE_NOTICES)["gpl"]),
        (5, "the GNU Lesser General Public License, version 3"),
        *edge_case_rows(),
    ]
    actual = scan_licenses(
        documents(spark, rows, partitions=1), keep_text=True
    ).collect()
    phrases = (*KEY_PHRASES, *LICENSE_NAMES)
    assert len(actual) == len(rows)
    for row in actual:
        assert row.n_words == len(split_normalized_words(row.text))
        spans = [
            (span.start, span.label)
            for span in row.licenses
            if span.template < len(phrases)
        ]
        assert sorted(spans) == places(row.text, phrases)


@pytest.mark.parametrize("label, notice", LICENSE_NOTICES)
def test_reformatted_notice_has_full_coverage(label, notice):
    text = (
        f"{generate_text(1, 30)}\n"
        + "\n * ".join(notice.upper().split())
        + f"\n{generate_text(2, 30)}"
    )
    assert find_license_notices(text) == [
        (label, 30, 30 + len(split_normalized_words(notice)), 1.0)
    ]


def test_matches_chain_across_edits():
    edited = [
        *MIT[:20],
        "by",
        "example",
        "corp",
        *MIT[20:40],
        *MIT[50:70],
        "changed",
        *MIT[71:],
    ]
    assert find_license_notices(" ".join(edited)) == [
        ("mit", 0, len(edited), (len(MIT) - 11) / len(MIT))
    ]


def test_repeated_notice_yields_separate_spans():
    assert find_license_notices(" ".join(MIT * 2)) == [
        ("mit", 0, len(MIT), 1.0),
        ("mit", len(MIT), 2 * len(MIT), 1.0),
    ]


def test_ignores_out_of_order_or_distant_fragments():
    fragments = [" ".join(MIT[start : start + 10]) for start in range(0, len(MIT), 10)]
    assert (
        find_license_notices(" ".join(reversed(fragments)))
        == find_license_notices(f" {generate_text(1, 40)} ".join(fragments))
        == []
    )


def test_empty_table_has_no_licenses(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        starts = [pos for pos, _ in places(text)]
        labels = ",".join(sorted({label for _, label in places(text)}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                doc_id,
                len(split_normalized_words(text)),
                len(starts),
                *start_bounds,
                labels,
            )
        )
    actual = queries.license_labels(spark, sample_dir).toArrow()
    assert_rows_equal(actual.drop_columns(["labels", "score"]), expected)
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= set(
        actual["labels"].to_pylist()
    )
