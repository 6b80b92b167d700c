"""PII detection using weak supervision, with no labelled examples.

The first pass over the corpus counts each feature pattern. The counts capture agreement between labelers, from which
expectation-maximisation estimates each labeler's reliability (Dawid and Skene, 1979). This gives every pattern a
probability of being PII, and a logistic span classifier is trained on those soft labels. A second pass applies the
classifier.

Features are discrete, so there are at most 3^6 * 2^6 patterns per kind regardless of corpus size. The model depends
only on relative pattern frequencies, so adding text with the same distribution does not change any prediction.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from farehouse.llm.batches import (
    annotate_documents,
    map_batches,
    iter_text_blocks,
    sanitize_text,
)
from farehouse.llm.pii_labelers import (
    AGAINST,
    LABELER_FAMILIES,
    CANDIDATE_PATTERNS,
    FOR,
    KINDS,
    LABELERS,
    FEATURE_FUNCTIONS,
    Candidate,
    candidates,
    extract_features,
)

# Prior reliability of every labeler, and the prior's pseudo-count per thousand candidates with at least one vote.
ASSUMED_RELIABILITY, ASSUMED_CANDIDATES = 0.85, 20

# Labelers are assumed to be better than random.
_RELIABILITY_RANGE = (0.6, 0.99)

_SPANS = "array<struct<start: bigint, end: bigint, kind: string, score: double, is_base: boolean>>"


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float
    is_base: bool


@dataclass(frozen=True)
class PiiModel:
    """Labeler ``reliabilities`` and classifier ``weights`` (bias, votes, extra features) for each of ``KINDS``."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's base spans and spans with a positive vote, using the classifier to resolve conflicts.

        The classifier's bias and extra feature weights reflect how common false positives are in the corpus, which
        does not justify dropping a span with no negative votes.
        """
        spans_by_text = [[] for _ in range(len(texts))]
        for text_idx, candidate in _iter_candidates(texts):
            kind_idx, *features = extract_features(candidate)
            votes = features[: len(LABELERS)]
            if FOR in votes:
                score = float(_sigmoid(self.weights[kind_idx] @ [1, *features]))
                is_base = candidate.is_base
                if is_base or AGAINST not in votes or score > 0.5:
                    spans_by_text[text_idx].append(
                        Span(
                            candidate.start,
                            candidate.end,
                            candidate.kind,
                            score,
                            is_base,
                        )
                    )
        return [_drop_redundant_spans(spans) for spans in spans_by_text]


def train(docs: DataFrame) -> PiiModel:
    """Fit the model on all candidates in the ``text`` column. Kinds with no candidates keep the prior reliabilities."""

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = Counter(
            extract_features(candidate)
            for _, texts in iter_text_blocks(batches)
            for _, candidate in _iter_candidates(texts)
        )
        yield list(counts), list(counts.values())

    partial_counts_df = map_batches(
        docs.select(sanitize_text().alias("text")),
        count_patterns,
        "pattern array<tinyint>, count bigint",
    )
    totals = sorted(
        [*pattern, total]
        for pattern, total in partial_counts_df.groupBy("pattern")
        .sum("count")
        .collect()
    )
    table = np.array(totals, np.float64).reshape(
        -1, len(LABELERS) + len(FEATURE_FUNCTIONS) + 2
    )

    params_by_kind = []
    for kind_idx in range(len(KINDS)):
        _, votes, extra_features, counts = np.split(
            table[table[:, 0] == kind_idx], [1, 1 + len(LABELERS), -1], axis=1
        )
        reliabilities, posteriors = estimate_reliabilities(votes, counts.ravel())
        params_by_kind.append(
            (
                reliabilities,
                fit_classifier(
                    votes, extra_features, posteriors, counts.ravel(), reliabilities
                ),
            )
        )
    return PiiModel(*map(np.array, zip(*params_by_kind, strict=True)))


def find_pii(docs: DataFrame, model: PiiModel, keep_text: bool = False) -> DataFrame:
    """Add or replace the ``pii`` column with each text's ``Span``s, sorted by start and then by kind.

    Offsets are in code points, and ends are exclusive. Well-formed emails, IP addresses, card numbers and international
    phone numbers are base spans, which are always reported and may overlap. A null or empty text has no spans.
    """
    return annotate_documents(
        docs, lambda texts: [model.spans(texts)], f"pii {_SPANS}", keep_text
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span in ``text`` with a tag like ``[EMAIL]``. Overlapping spans are merged under the first tag.

    All rows and columns are preserved. Texts with no spans, including nulls, are unchanged.
    """

    def mask_texts(texts: pa.Array) -> list[list[str | None]]:
        spans_by_text = model.spans(texts)
        return [
            [
                _mask_spans(texts[text_idx].as_py(), spans) if spans else None
                for text_idx, spans in enumerate(spans_by_text)
            ]
        ]

    temp_col = "_" * max(map(len, docs.columns)) + "masked"
    annotated_df = annotate_documents(
        docs, mask_texts, f"{temp_col} string", keep_text=True
    )
    return annotated_df.withColumn("text", coalesce(temp_col, "text")).drop(temp_col)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes, and each vote pattern's posterior probability of being PII.

    The class prior is fixed at 0.5. When labelers rarely overlap, a learned base rate is indistinguishable from their
    errors and would explain away their votes.
    """
    reliabilities = np.full(votes.shape[1], ASSUMED_RELIABILITY)
    counts = _pattern_counts_per_thousand(votes, counts)
    while True:
        posteriors = _sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        prev_reliabilities = reliabilities
        reliabilities = _smooth_rate(
            expected_correct,
            counts @ (votes != 0),
            ASSUMED_RELIABILITY,
            _RELIABILITY_RANGE,
        )
        if np.abs(reliabilities - prev_reliabilities).max() < 1e-6:
            return reliabilities, posteriors


def fit_classifier(
    votes: np.ndarray,
    extra_features: np.ndarray,
    posteriors: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on soft labels, regularised towards the weights implied by the reliabilities.

    Every pattern with a vote is augmented with copies that mask out one labeler family at a time, so the classifier
    learns to use the extra features instead of just reproducing the votes.
    """
    family_ids = np.repeat(
        np.arange(len(LABELER_FAMILIES)),
        [len(labelers) for labelers in LABELER_FAMILIES.values()],
    )
    views = [
        votes,
        *(
            votes * (family_ids != masked_family)
            for masked_family in range(len(LABELER_FAMILIES))
        ),
    ]
    features = np.vstack(
        [np.column_stack([np.ones(len(view)), view, extra_features]) for view in views]
    )
    labels = np.tile(posteriors, len(views))
    sample_counts = np.tile(_pattern_counts_per_thousand(votes, counts), len(views))
    sample_weights = sample_counts / (
        sample_counts.sum() + ASSUMED_CANDIDATES * len(views)
    )

    weights = prior_weights = np.concatenate(
        [[0], _log_odds(reliabilities), np.zeros(extra_features.shape[1])]
    )
    # Logistic curvature is at most 1/4, so these steps converge without a line search (Böhning, 1992).
    l2_penalty = 0.1
    hessian_bound = features.T * sample_weights @ features / 4 + l2_penalty * np.eye(
        len(weights)
    )
    while True:
        gradient = features.T @ (
            sample_weights * (_sigmoid(features @ weights) - labels)
        ) + l2_penalty * (weights - prior_weights)
        if np.abs(gradient).max() < 1e-8:
            return weights
        weights = weights - np.linalg.solve(hessian_bound, gradient)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _pattern_counts_per_thousand(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each pattern's frequency per thousand candidates with at least one vote."""
    voted_counts = counts * votes.any(axis=1)
    return voted_counts / (voted_counts.sum() or 1) * 1000


def _smooth_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float, bounds: tuple[float, float]
) -> np.ndarray:
    return np.clip(
        (successes + prior * ASSUMED_CANDIDATES) / (trials + ASSUMED_CANDIDATES),
        *bounds,
    )


def _iter_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    prefilters = {prefilter for prefilter, _ in CANDIDATE_PATTERNS.values()}
    matching_indices = {
        prefilter: pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist()
        for prefilter in prefilters
    }
    decoded_texts = {
        text_idx: texts[text_idx].as_py()
        for text_idx in set().union(*matching_indices.values())
    }
    for kind, (prefilter, _) in CANDIDATE_PATTERNS.items():
        for text_idx in matching_indices[prefilter]:
            yield from (
                (text_idx, candidate)
                for candidate in candidates(decoded_texts[text_idx], kind)
            )


def _drop_redundant_spans(spans: list[Span]) -> list[Span]:
    """Drop non-base spans contained in another span, and sort the rest by start and kind."""
    retained_spans, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, not span.is_base)
    ):
        if span.is_base or span.end > max_end:
            retained_spans.append(span)
            max_end = max(max_end, span.end)
    return sorted(retained_spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
