"""A generalised suffix automaton that accepts every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0
NO_STATE = -1


class SuffixAutomaton:
    """Automaton in which each state represents the substrings with the same end positions (endpos set).

    Attributes:
        moves: each state's transitions, keyed by symbol.
        link: each state's suffix link, the state of its longest suffix with a larger endpos set.
        longest: the length of each state's longest substring.
        places: each state's end positions, as (sequence index, exclusive end offset) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [NO_STATE]
        self.longest = [0]
        self.places: list[list[tuple[int, int]]] = [[]]
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT
            for end, symbol in enumerate(sequence, start=1):
                state = self._extend(state, symbol)
                self.places[state].append((sequence_index, end))
        for state in sorted(
            range(1, len(self.link)), key=self.longest.__getitem__, reverse=True
        ):
            self.places[self.link[state]] += self.places[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each symbol."""
        state = length = 0
        for symbol in symbols:
            while state != ROOT and symbol not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length = length + 1
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each end position to the length of the match's longest suffix there, if at least ``min_length``."""
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length:
            for end_position in self.places[state]:
                match_lengths.setdefault(end_position, length)
            state = self.link[state]
            length = self.longest[state]
        return match_lengths

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._exact_successor(last_state, symbol)
        new_state = self._add({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while state != NO_STATE and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state != NO_STATE:
            self.link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning if needed."""
        target = self.moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state != NO_STATE and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        self.places.append([])
        return len(self.link) - 1
