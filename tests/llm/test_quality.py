from collections import Counter

from farehouse.llm import quality, queries
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, get_executed_plan

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic low-quality texts, keyed by the rule each one fails.
FAILING_TEXTS_BY_RULE = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 30)} {generate_text(2, 30)}",
    "many_symbols": generate_text(3, 60).replace(" ", "# "),
    "repeated_lines": "\n".join(
        f"{generate_text(n, 12)}\nmenu\nhome" for n in range(9)
    ),
    "short_words": " ".join(chr(0x4E00 + n) for n in range(60)),
    "long_words": generate_text(4, 60).replace(" ", "x" * 20 + " "),
    "mostly_capitals": generate_text(5, 60).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1060))),
}


def measured(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        *enumerate(
            [
                "a b c\n\n \na b c\n \na b c\r\nx <y>",
                "a a a a",
                "a a a",
                "ab c d a bc d",
            ]
        ),
    ]
    assert_rows_equal(
        quality.compute_quality_metrics(documents(spark, rows)).select(METRIC_COLUMNS),
        [measured(*row) for row in rows],
    )


def test_sample_verdicts_match_brute_force_and_agree_with_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    expected = [measured(*row) for row in read_sample_rows(sample_dir)]
    assert_rows_equal(
        result_df.select(*METRIC_COLUMNS, "base_failed"),
        [(*m, m[1] < 50 or 2 * m[5] > m[1]) for m in expected],
    )
    assert result_df.filter("base_failed AND kept").isEmpty()

    kept_by_doc_id = dict(
        result_df.filter("n_words >= 50").select("doc_id", "kept").collect()
    )
    labels = read_sample_rows(sample_dir, "labels", ("doc_id", "quality"))
    label_matches = [
        kept_by_doc_id[doc_id] == bool(label)
        for doc_id, label in labels
        if doc_id in kept_by_doc_id
    ]
    assert sum(label_matches) > 0.9 * len(label_matches)


def test_each_rule_sets_its_own_bit_and_policies_apply_rule_subsets(spark, tmp_path):
    rows = [*enumerate(FAILING_TEXTS_BY_RULE.values()), (99, generate_text(99, 50))]
    ledger_df = quality.write_ledger(documents(spark, rows), str(tmp_path / "ledger"))
    assert_rows_equal(
        ledger_df.select("doc_id", "failure_bits"),
        [
            *enumerate(quality.RULE_BITS[name] for name in FAILING_TEXTS_BY_RULE),
            (99, 0),
        ],
    )
    assert [
        quality.apply_policy(ledger_df, policy).filter("kept").count()
        for policy in quality.POLICIES
    ] == [7, 5, 1]


def test_ablations_match_applying_policy_without_rule(spark, tmp_path):
    rows = [
        *enumerate(FAILING_TEXTS_BY_RULE.values()),
        (20, generate_text(20, 10).upper()),
        (21, generate_text(21, 80).upper()),
        *edge_case_rows(),
    ]
    ledger_df = quality.write_ledger(documents(spark, rows), str(tmp_path / "ledger"))
    ledger_rows = ledger_df.select("failure_bits", "n_words").collect()
    expected = []
    for policy in quality.POLICIES:
        for rule in policy.rules:
            bit = quality.RULE_BITS[rule]
            baseline_word_counts, ablated_word_counts = (
                [n for bits, n in ledger_rows if not bits & mask]
                for mask in (policy.mask, policy.mask - bit)
            )
            failure_masks = [bits for bits, _ in ledger_rows if bits & bit]
            implied_bits = sum(
                other_bit
                for other_bit in quality.RULE_BITS.values()
                if all(bits & other_bit for bits in failure_masks)
            )
            gains = len(ablated_word_counts) - len(baseline_word_counts), sum(
                ablated_word_counts
            ) - sum(baseline_word_counts)
            expected.append(
                (
                    policy.version,
                    rule,
                    len(baseline_word_counts),
                    len(failure_masks),
                    *gains,
                    implied_bits,
                )
            )
    assert_rows_equal(quality.compute_rule_ablations(ledger_df), expected)


def test_ledger_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        quality.evaluate_rules(
            quality.compute_quality_metrics(
                spark.read.parquet(f"{sample_dir}/documents.parquet")
            )
        )
    )
    assert (
        not any(node in plan for node in ("Python", "Arrow", "Exchange"))
        and plan.count("FileScan") == 1
    )


def test_empty_input_produces_empty_ledger(spark, tmp_path):
    ledger_df = quality.write_ledger(documents(spark, []), str(tmp_path / "ledger"))
    assert (
        quality.apply_policy(ledger_df).isEmpty()
        and quality.compute_rule_ablations(ledger_df).isEmpty()
    )
