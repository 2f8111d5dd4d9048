"""A minimal acyclic transducer from words to lists of token ids.

Words share prefixes and suffixes: states with equal continuations are one
state.  Every edge carries a number, and their sum along a word's path is the
word's place in the list of outputs, so sharing costs no output.  The automaton
is one flat block of bytes that a worker maps into memory and searches for many
words at once.
"""

from __future__ import annotations

import tempfile

import numpy as np


def build(outputs: dict[bytes, list[int]]) -> bytes:
    """Compile words and their ids, adding words in order and merging finished suffixes."""
    words = sorted(outputs)
    register: dict[tuple, int] = {}
    states: list[tuple] = []  # finished ones: (is final, ((label, state), ...))

    def finish(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    path: list[list] = [[False, []]]  # the last word's states that may still get edges
    labels: list[int] = []
    for word in words:
        shared = 0
        while shared < min(len(labels), len(word)) and labels[shared] == word[shared]:
            shared += 1
        while len(labels) > shared:
            done = finish(path.pop())
            path[-1][1].append((labels.pop(), done))
        for label in word[shared:]:
            labels.append(label)
            path.append([False, []])
        path[-1][0] = True
    while labels:
        done = finish(path.pop())
        path[-1][1].append((labels.pop(), done))
    root = finish(path[0])

    below = []  # words that a state accepts; edges lead to earlier states
    edges, targets, numbers = [], [], []
    for k, (final, out) in enumerate(states):
        n = int(final)
        for label, target in out:
            edges.append(k << 8 | label)
            targets.append(target)
            numbers.append(n)
            n += below[target]
        below.append(n)
    ids = [outputs[w] for w in words]
    parts = [
        np.array(edges, np.int64), np.array(targets, np.int64), np.array(numbers, np.int64),
        np.array([final for final, _ in states], np.int64),
        np.cumsum([0, *map(len, ids)]).astype(np.int64), np.array([x for i in ids for x in i], np.int64),
    ]
    return b"".join(p.tobytes() for p in (np.array([root, *map(len, parts)], np.int64), *parts))


class Lexicon:
    """A compiled transducer, mapped from a private file of the worker."""

    def __init__(self, data: bytes):
        self._file = tempfile.TemporaryFile()
        self._file.write(data)
        self._file.flush()
        block = np.memmap(self._file, np.int64, "r")
        self.root, sizes = int(block[0]), block[1:7]
        cuts = 7 + np.concatenate([[0], np.cumsum(sizes)])
        self.edges, self.targets, self.numbers, self.final, self.starts, self.ids = (
            block[a:b] for a, b in zip(cuts, cuts[1:])
        )

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word ``data[start:end]`` in the list of outputs, or -1."""
        place = np.full(len(starts), -1)
        if not len(self.edges):
            return place
        live, state, number = np.arange(len(starts)), np.full(len(starts), self.root), np.zeros(len(starts), np.int64)
        at = starts.copy()
        while len(live):
            over = at == ends[live]
            done = over & (self.final[state] == 1)
            place[live[done]] = number[done]
            live, state, number, at = live[~over], state[~over], number[~over], at[~over]
            if not len(live):
                break
            key = state << 8 | data[at]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[edge] == key
            edge = edge[known]
            live, number, at = live[known], number[known] + self.numbers[edge], at[known] + 1
            state = self.targets[edge]
        return place
