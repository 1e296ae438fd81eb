"""A suffix automaton that counts how often phrases occur in a set of texts."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """Every phrase of the given sequences of symbols, with its number of
    occurrences. Sequences are ``(symbols, times)``, ``times`` saying how often
    the whole sequence occurs."""

    def __init__(self, sequences: Iterable[tuple[list[int], int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.count = [0]
        for symbols, times in sequences:
            state = 0
            for symbol in symbols:
                state = self._extend(state, symbol)
                self.count[state] += times
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def _add(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """The state that stands for the phrase of ``state`` followed by
        ``symbol`` alone, without the longer phrases of ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        own = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = own
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = own
            state = self.link[state]
        return own

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.next[state]:
            return self._split(state, symbol, self.next[state][symbol])
        new = self._add(self.length[state] + 1, {}, 0)
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, symbol, self.next[state][symbol])
        return new

    def window_counts(self, symbols: list[int], size: int) -> list[int]:
        """How often each window of ``size`` symbols occurs, by its start.

        Keeps the longest phrase that ends at each symbol and occurs in the
        automaton (the matching statistics), and looks up the window in it.
        """
        counts, state, matched = [], 0, 0
        for end, symbol in enumerate(symbols, 1):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state, matched = self.next[state][symbol], matched + 1
            if end >= size:
                found = state
                while matched >= size and self.length[self.link[found]] >= size:
                    found = self.link[found]
                counts.append(self.count[found] if matched >= size else 0)
        return counts
