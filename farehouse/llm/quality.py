"""Document quality rules, with failures stored as a bitmask in a ledger table.

Scanning the texts is the expensive step, so it happens once: every rule is evaluated on every document, and the ledger
stores the metrics with one bit per failed rule. A policy is then a bitmask, and each rule's contribution to it is a
bitwise aggregate over the ledger. This module uses only built-in Spark functions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
)

from farehouse.llm.batches import sanitize_text

# Failure condition for each rule. Bit positions follow this order, so append new rules to keep stored ledgers valid.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "mostly_capitals": "100 * n_capitals > 40 * word_chars",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules, all of which a document must pass."""

    version: str
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def rejects(self) -> Column:
        return col("failure_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_phrases"))
NO_MARKUP_POLICY = Policy("v2", (*BASE_POLICY.rules, "many_symbols", "repeated_lines"))
PROSE_POLICY = Policy(
    "v3",
    (
        *NO_MARKUP_POLICY.rules,
        "short_words",
        "long_words",
        "mostly_capitals",
        "mostly_digits",
    ),
)
POLICIES = (BASE_POLICY, NO_MARKUP_POLICY, PROSE_POLICY)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sorting a text's word trigrams makes duplicates adjacent, so they can be found within the row in O(n log n).
_SORTED_WINDOWS_SQL = """
    sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, i) -> named_struct('phrase', concat(word, ' ', words[i + 1], ' ', words[i + 2]), 'start', i)))
"""
_REPEATED_WORDS_SQL = """
    size(array_distinct(flatten(transform(
        filter(windows, (w, i) -> w.phrase = get(windows, i - 1).phrase OR w.phrase = get(windows, i + 1).phrase),
        w -> array(w.start, w.start + 1, w.start + 2)))))
"""


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics used by the rules for each input row. Other columns are ignored.

    Words are separated by ASCII whitespace, and only lines containing a word are counted. ``n_repeat_words`` counts the
    words covered by any trigram that occurs more than once in the text. All metrics are zero for a null or empty text.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    tokenized_df = docs.select("doc_id", sanitize_text().alias("text")).withColumns(
        {
            "words": regexp_extract_all("text", lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_digits": count_matches("[0-9]"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    metrics_df = tokenized_df.select(
        "doc_id",
        *(expr.cast("bigint").alias(name) for name, expr in metric_exprs.items()),
        F.expr(_SORTED_WINDOWS_SQL).alias("windows"),
    )
    return metrics_df.withColumn(
        "n_repeat_words", F.expr(_REPEATED_WORDS_SQL).cast("bigint")
    ).drop("windows")


def evaluate_rules(metrics_df: DataFrame) -> DataFrame:
    """Compute ``failure_bits`` from the metrics. Can also refresh a stored ledger after a threshold changes."""
    bitmask_sql = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return metrics_df.withColumn("failure_bits", F.expr(bitmask_sql))


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write the metrics and rule results for all documents to a new Parquet table, and return the stored table."""
    ledger_df = evaluate_rules(compute_quality_metrics(docs))
    ledger_df.write.parquet(path)
    return docs.sparkSession.read.schema(ledger_df.schema).parquet(path)


def apply_policy(ledger_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add a ``kept`` flag for documents that pass the policy, and a ``policy`` column with its version."""
    return ledger_df.withColumns(
        {"kept": ~policy.rejects(), "policy": lit(policy.version)}
    )


def compute_rule_ablations(
    ledger_df: DataFrame, policies: Iterable[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each ``rule`` from each ``policy``. An empty ledger produces no rows.

    ``docs_failed`` counts documents that fail the rule. ``docs_regained`` and ``words_regained`` cover those that fail
    no other rule in the policy, so removing it would add them to ``docs_kept``. ``implied_bits`` is the bitmask of
    rules failed by every document that fails this one.
    """
    failure_counts_df = ledger_df.groupBy("failure_bits").agg(
        F.expr("count(*) AS docs"), F.expr("sum(n_words) AS words")
    )
    policy_rules = [
        struct(*map(lit, (p.version, rule, p.mask, RULE_BITS[rule])))
        for p in policies
        for rule in p.rules
    ]
    exploded_df = failure_counts_df.select(
        "*", inline(array(*policy_rules)).alias("policy", "rule", "mask", "bit")
    )
    return exploded_df.groupBy("policy", "rule").agg(
        F.expr("sum(if(failure_bits & mask = 0, docs, 0)) AS docs_kept"),
        F.expr("sum(if(failure_bits & bit != 0, docs, 0)) AS docs_failed"),
        F.expr("sum(if(failure_bits & mask = bit, docs, 0)) AS docs_regained"),
        F.expr("sum(if(failure_bits & mask = bit, words, 0)) AS words_regained"),
        F.expr(
            "bit_and(failure_bits) FILTER (WHERE failure_bits & bit != 0) AS implied_bits"
        ),
    )
