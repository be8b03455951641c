"""A generalised suffix automaton, which recognises every substring of a set of sequences.

It has fewer than two states per token (Blumer et al., 1985). A state represents the substrings with
the same end positions; its suffix link points to their longest suffix that also occurs elsewhere.
"""

from __future__ import annotations

import sys
from collections.abc import Hashable, Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.links = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def matches(
        self, tokens: Iterable[Hashable], max_length: int = sys.maxsize
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token.

        Matches are capped at `max_length` tokens. Runs in amortised constant time per token,
        regardless of the number of sequences.
        """
        transitions = self.moves
        suffix_links = self.links
        state_lengths = self.longest
        state = length = 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = state_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            if length > max_length:
                length = max_length
                if state_lengths[suffix_links[state]] >= max_length:
                    state = suffix_links[state]
            yield state, length

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._add({}, ROOT, self.longest[state] + 1)
        while state >= ROOT and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is `state`'s plus `token`, cloning if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.longest[state] + 1
        )
        self.links[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
