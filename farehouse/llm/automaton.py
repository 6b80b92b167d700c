"""A generalized suffix automaton (Blumer et al., 1987) that indexes all substrings of many sequences in linear space."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions; the longest has ``longest[state]`` tokens.

    ``ends[state]`` lists those positions as (sequence index, exclusive end offset) pairs.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.suffix_link, self.longest = [-1], [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, end)))

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, end_position in prefixes:
            while state != ROOT:
                self.ends[state].append(end_position)
                state = self.suffix_link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest indexed substring that ends at that token."""
        transitions, state, length = self.moves, ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = self.suffix_link[state]
                length = self.longest[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _add_state(
        self, max_length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.suffix_link.append(suffix_link)
        return len(self.moves) - 1

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exactly_after(last, token)
        state = self._add_state(self.longest[last] + 1, {}, ROOT)
        while last >= ROOT and token not in self.moves[last]:
            self.moves[last][token] = state
            last = self.suffix_link[last]
        if last >= ROOT:
            self.suffix_link[state] = self._exactly_after(last, token)
        return state

    def _exactly_after(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning a state if necessary."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, dict(self.moves[target]), self.suffix_link[target]
        )
        self.suffix_link[target] = clone
        while state >= ROOT and self.moves[state][token] == target:
            self.moves[state][token] = clone
            state = self.suffix_link[state]
        return clone
