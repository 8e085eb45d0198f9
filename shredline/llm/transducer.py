"""A minimal acyclic transducer from words to numbers, in flat arrays.

The automaton shares common prefixes and common suffixes of its words. Every arc carries a
number; the numbers on a word's path add up to the word's position in sorted order, which
points to its output. The arrays are one file that readers map into memory, so all worker
processes of a machine share a single copy.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def compile_words(words: Iterable[bytes]) -> np.ndarray:
    """Builds the automaton from distinct words in sorted byte order.

    Rows of the answer are arcs, sorted by their key (state * 256 + byte): key, next state,
    number, and whether a word may end after the arc. State 0 is the start. States without
    words beyond them are merged as soon as the sorted input has left them (incremental
    construction with a register of finished states)."""
    register: dict[tuple, int] = {}
    arcs: list[tuple[int, int, int, int]] = []
    sizes = [0]  # words that begin at a state, by state
    # the open path of the last word: per depth [arcs (byte, next state, end)], end of word
    path: list[list] = [[[], False]]
    last = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            done, end = path.pop()
            key = (tuple(done),)
            state = register.get(key)
            if state is None:
                state = register[key] = len(sizes)
                sizes.append(_number(state, done))
            path[-1][0].append((last[len(path) - 1], state, end))

    def _number(state: int, done: list) -> int:
        before = 0
        for byte, to, end in done:
            arcs.append((state * 256 + byte, to, before, end))
            before += end + sizes[to]
        return before

    for word in words:
        if word == last:
            continue
        common = 0
        for a, b in zip(last, word):
            if a != b:
                break
            common += 1
        close(common)
        path.extend([[], False] for _ in word[common:])
        path[-1][1] = True
        last = word
    close(0)
    _number(0, path[0][0])
    table = np.array(arcs, np.int64).reshape(-1, 4)
    return table[np.argsort(table[:, 0])].T.copy()


def find_words(automaton: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The position of each word ``raw[start:end]`` in the lexicon, or -1. All words take
    one step through the automaton at a time."""
    keys, following, numbers, final = automaton
    found = np.full(len(starts), -1, np.int64)
    if not len(keys):
        return found
    live, state = np.flatnonzero(ends > starts), np.zeros(len(starts), np.int64)
    total, at = np.zeros(len(starts), np.int64), starts.copy()
    while len(live):
        want = state[live] * 256 + raw[at[live]]
        arc = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
        known = keys[arc] == want
        live, arc = live[known], arc[known]
        total[live] += numbers[arc]
        at[live] += 1
        over = at[live] == ends[live]
        ended = live[over & (final[arc] == 1)]
        found[ended] = total[ended]
        total[live] += final[arc]  # a word that ends here sorts before the longer ones
        state[live] = following[arc]
        live = live[~over]
    return found
