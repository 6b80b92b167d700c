"""License detection using a single word-level suffix automaton over all templates.

One pass over a document gives its matching statistics: the longest match with any template that ends at each word.
Exact phrases are detected directly from these. Notices are often reflowed, shortened or filled in, so their long
matches are chained in template order, and a chain is reported if it covers enough of its template.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.automaton import SuffixAutomaton
from farehouse.llm.batches import annotate_documents
from farehouse.llm.license_texts import KEY_PHRASES, LICENSE_NAMES, LICENSE_NOTICES
from farehouse.llm.words import STRIP_PUNCTUATION_TABLE, Words

Templates = Sequence[tuple[str, str]]

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, template: int, label: string, coverage: double>>"


class Span(NamedTuple):
    """A match over document words ``[start, end)``. ``coverage`` is the fraction of the template's words matched."""

    start: int
    end: int
    template: int
    label: str
    coverage: float


@dataclass
class _MatchChain:
    start: int
    end: int
    template_end: int
    covered: int


class LicenseScanner:
    """Find license phrases and notices in texts. Templates are indexed with phrases first, then notices.

    ``phrases`` must match word for word, and every occurrence produces a span. A notice matches if at least
    ``min_coverage`` of its words occur in order, in runs of at least ``min_match_words`` words, with at most
    ``max_gap_words`` other words between consecutive runs.
    """

    def __init__(
        self,
        phrases: Templates = (*KEY_PHRASES, *LICENSE_NAMES),
        notices: Templates = LICENSE_NOTICES,
        min_match_words: int = 4,
        max_gap_words: int = 20,
        min_coverage: float = 0.5,
    ):
        self.least_match = min_match_words
        self.most_inserted = max_gap_words
        self.least_coverage = min_coverage
        self.labels = [label for label, _ in (*phrases, *notices)]
        self.first_notice = len(phrases)
        words = Words.of(
            pa.array([text for _, text in (*phrases, *notices)], pa.string()),
            STRIP_PUNCTUATION_TABLE,
        )
        self.vocabulary = words.vocabulary()
        self.sizes = words.counts.tolist()
        tokens = words.numbered(self.vocabulary)
        self.automaton = SuffixAutomaton(
            template.tolist() for template in np.split(tokens, words.first[1:-1])
        )
        self.shortest = max(1, min([min_match_words, *self.sizes[: self.first_notice]]))
        # A phrase ends at its own state and at every state that reaches it through suffix links.
        self.phrases_at = [[] for _ in self.automaton.moves]
        for state in np.argsort(self.automaton.longest)[1:].tolist():
            full_match = (self.automaton.longest[state],) * 2
            state_phrases = [
                t
                for t, end in self.automaton.ends[state]
                if t < len(phrases) and (end, self.sizes[t]) == full_match
            ]
            self.phrases_at[state] = (
                state_phrases + self.phrases_at[self.automaton.suffix_link[state]]
            )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Span]]]:
        """Return each text's word count and its sorted spans."""
        words = Words.of(texts, STRIP_PUNCTUATION_TABLE)
        spans = [[] for _ in range(len(texts))]
        matches = defaultdict(list)
        for text_id, offset, tokens in self._known_runs(words):
            statistics = [*self.automaton.matching_statistics(tokens), (0, 0)]
            for position, (state, length) in enumerate(statistics[:-1], 1):
                end = offset + position
                for phrase in self.phrases_at[state]:
                    if self.sizes[phrase] <= length:
                        spans[text_id].append(
                            Span(
                                end - self.sizes[phrase],
                                end,
                                phrase,
                                self.labels[phrase],
                                1.0,
                            )
                        )
                if length >= self.least_match and statistics[position][1] <= length:
                    for notice, template_end, match_length in self._notices_ending(
                        state, length
                    ):
                        matches[text_id, notice].append(
                            (end, template_end, match_length)
                        )
        for (text_id, notice), notice_matches in matches.items():
            spans[text_id].extend(self._chained(notice, notice_matches))
        return words.counts, [sorted(text_spans) for text_spans in spans]

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, tokens) for each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word resets the automaton to its root, so only the runs between them need to be scanned.
        """
        tokens = np.insert(words.numbered(self.vocabulary), words.first, 0)
        text_starts = words.first + np.arange(len(words.first)) + 1
        oov_positions = np.flatnonzero(tokens == 0)
        long_runs = np.flatnonzero(np.diff(oov_positions) > self.shortest)
        starts = oov_positions[long_runs] + 1
        stops = oov_positions[long_runs + 1]
        text_ids = text_starts.searchsorted(starts, "right") - 1
        for text_id, offset, start, stop in np.column_stack(
            [text_ids, starts - text_starts[text_ids], starts, stops]
        ).tolist():
            yield text_id, offset, tokens[start:stop].tolist()

    def _notices_ending(
        self, state: int, length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (notice, end position, match length) wherever the match, or a long enough suffix, ends in a notice."""
        seen = set()
        while length >= self.least_match:
            for template, end in self.automaton.ends[state]:
                if template >= self.first_notice and (template, end) not in seen:
                    seen.add((template, end))
                    yield template, end, length
            state = self.automaton.suffix_link[state]
            length = self.automaton.longest[state]

    def _chained(
        self, notice: int, matches: list[tuple[int, int, int]]
    ) -> Iterator[Span]:
        """Chain a notice's matches and yield a span for each chain that meets the minimum coverage.

        Each match extends the chain that gives the highest coverage, or starts a new one. No word is counted twice.
        """
        chains, active = [], []
        for end, template_end, length in matches:
            active = [
                chain
                for chain in active
                if end - length - chain.end <= self.most_inserted
            ]
            candidates = [
                (chain.covered + gain, i)
                for i, chain in enumerate(active)
                if (
                    gain := min(
                        length, end - chain.end, template_end - chain.template_end
                    )
                )
                > 0
            ]
            covered, best = max(candidates, default=(0, None))
            if covered > length:
                active[best].end, active[best].template_end, active[best].covered = (
                    end,
                    template_end,
                    covered,
                )
            else:
                active.append(_MatchChain(end - length, end, template_end, length))
                chains.append(active[-1])
        for chain in chains:
            if (coverage := chain.covered / self.sizes[notice]) >= self.least_coverage:
                yield Span(
                    chain.start, chain.end, notice, self.labels[notice], coverage
                )


def scan_licenses(
    docs_df: DataFrame, scanner: LicenseScanner | None = None, keep_text: bool = False
) -> DataFrame:
    """Add ``n_words`` and ``licenses`` (an array of ``Span`` structs) to each row, replacing columns of these names.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased, so punctuation, comment markers
    and line breaks are ignored. A null or empty text has no words and no spans.
    """
    broadcast_scanner = docs_df.sparkSession.sparkContext.broadcast(
        scanner or LicenseScanner()
    )
    return annotate_documents(
        docs_df,
        lambda texts: broadcast_scanner.value.scan(texts),
        f"n_words bigint, licenses {_SPANS_SCHEMA}",
        keep_text,
    )
