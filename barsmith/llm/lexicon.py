"""A minimal acyclic automaton that maps frequent byte strings to token ids.

Words share their prefixes and suffixes. The numbers on the edges of a word's
path add up to its place among the sorted words, which leads to its ids. The
whole automaton is one array of integers in one file, which any number of
processes on a machine can map into memory and share.
"""

from __future__ import annotations

import numpy as np


class Lexicon:
    """Reads an array made by :func:`compile_lexicon`."""

    def __init__(self, data: np.ndarray):
        n_edges, n_states, n_words, self.longest = data[:4].tolist()
        cuts = np.cumsum([4, n_edges, n_edges, n_edges, n_states, n_words + 1])
        self.keys, self.targets, self.outputs, self.final, self.offsets = (data[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids = data[cuts[-1] :]

    @classmethod
    def open(cls, path: str) -> Lexicon:
        return cls(np.load(path, mmap_mode="r"))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1. All words take a step at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        letters = np.frombuffer(b"".join(words), np.uint8)
        states = np.zeros(len(words), np.int64)
        numbers = np.zeros(len(words), np.int64)
        found = np.full(len(words), -1)
        live = np.flatnonzero(sizes <= self.longest)
        for step in range(self.longest + 1):
            ended = sizes[live] == step
            done = live[ended]
            done = done[self.final[states[done]] == 1]
            found[done] = numbers[done]
            live = live[~ended]
            if not len(live) or not len(self.keys):
                break
            keys = states[live] * 256 + letters[starts[live] + step]
            edges = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[edges] == keys
            live, edges = live[known], edges[known]
            numbers[live] += self.outputs[edges]
            states[live] = self.targets[edges]
        return found

    def ids_of(self, number: int) -> bytes:
        """The ids of a word as little-endian unsigned 32-bit integers."""
        return self.ids[self.offsets[number] : self.offsets[number + 1]].astype("<u4").tobytes()


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The minimal automaton of the words in ``entries`` with their ids.

    Words are added in sorted order; once a word leaves a branch, the branch is
    replaced by an equal one seen before, if any.
    """
    register: dict[tuple, int] = {}
    nodes: list[tuple] = []

    def settle(node: list) -> int:
        key = (node[0], *node[1].items())
        if key not in register:
            register[key] = len(nodes)
            nodes.append(key)
        return register[key]

    path: list[list] = [[0, {}]]
    before = b""
    words = sorted(entries)

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            child = settle(path.pop())
            path[-1][1][before[len(path) - 1]] = child

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        close(shared)
        path.extend([0, {}] for _ in word[shared:])
        path[-1][0] = 1
        before = word
    close(0)
    root = settle(path[0])

    # Children are settled before their parents; the root becomes state 0.
    count, rows = [], []
    for state, (final, *edges) in enumerate(nodes):
        below = final
        for letter, target in edges:
            rows.append(((len(nodes) - 1 - state) * 256 + letter, len(nodes) - 1 - target, below))
            below += count[target]
        count.append(below)
    if root != len(nodes) - 1:
        raise AssertionError("the root is settled last")
    rows.sort()
    keys, targets, outputs = zip(*rows) if rows else ((), (), ())
    finals = [node[0] for node in reversed(nodes)]
    lengths = [len(entries[w]) for w in words]
    head = [len(rows), len(nodes), len(words), max(map(len, words), default=0)]
    parts = [head, keys, targets, outputs, finals, np.cumsum([0, *lengths]), [i for w in words for i in entries[w]]]
    return np.concatenate([np.asarray(p, np.int32) for p in parts])
