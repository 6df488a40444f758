"""Suffix arrays by induced sorting, vectorised over the buckets of the alphabet."""

from __future__ import annotations

import numpy as np

from sensorflow.llm.bytetext import RollingHash
from sensorflow.llm.fmindex import suffix_order


def _small_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last is."""
    n = len(text)
    step = np.zeros(n, np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int32) - text[:-1])
    step[-1] = 1
    # Equal neighbours take the type of the next change.
    place = np.where(step != 0, np.arange(n), n)
    return step[np.minimum.accumulate(place[::-1])[::-1]] > 0


def _place(order: np.ndarray, edge: np.ndarray, suffixes: np.ndarray, letters: np.ndarray, step: int) -> None:
    """Append suffixes to the buckets of their letters, in the order given, from the edge inwards."""
    sorting = np.argsort(letters, kind="stable")
    letters = letters[sorting]
    counts = np.bincount(letters, minlength=len(edge))
    rank = np.arange(len(letters)) - (np.cumsum(counts) - counts)[letters]
    order[edge[letters] + step * rank] = suffixes[sorting]
    edge += step * counts


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from the leftmost-smaller ones in their order."""
    letters = len(starts) - 1
    marks = text[leftmost]
    mark_edges = np.searchsorted(marks, np.arange(letters + 1))
    order = np.full(len(text), -1, np.int32)

    def before(suffixes: np.ndarray, wanted: bool) -> np.ndarray:
        earlier = suffixes[suffixes > 0] - 1
        return earlier[small[earlier] == wanted]

    head = starts[:-1].copy()
    for letter in range(letters):
        done = starts[letter]
        while done < head[letter]:  # a run of one letter fills its bucket step by step
            ready, done = order[done : head[letter]], head[letter]
            found = before(ready, False)
            _place(order, head, found, text[found], 1)
        found = before(leftmost[mark_edges[letter] : mark_edges[letter + 1]], False)
        _place(order, head, found, text[found], 1)
    tail = starts[1:] - 1
    for letter in range(letters - 1, -1, -1):
        done = starts[letter + 1] - 1
        while done > tail[letter]:
            ready, done = order[tail[letter] + 1 : done + 1][::-1], tail[letter]
            found = before(ready, True)
            _place(order, tail, found, text[found], -1)
        found = before(order[starts[letter] : head[letter]][::-1], True)
        _place(order, tail, found, text[found], -1)
    order[0] = len(text) - 1
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of ``text`` in order; its last letter must be 0 and stand nowhere else.

    Letters are below 65,536 and places below 2**31: short numbers take less room and are sorted faster.
    """
    text = text.astype(np.uint16)
    small = _small_types(text)
    is_leftmost = small.copy()
    is_leftmost[1:] &= ~small[:-1]
    is_leftmost[0] = False
    leftmost = np.flatnonzero(is_leftmost).astype(np.int32)
    starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
    if len(leftmost) > 1:
        rough = _induce(text, small, leftmost[np.argsort(text[leftmost], kind="stable")], starts)
        rough = rough[is_leftmost[rough]]
        names = np.empty(len(text), np.int32)
        names[rough] = np.cumsum(np.append(False, ~_same_substrings(text, leftmost, rough)))
        # The names of the leftmost-smaller substrings form a shorter text, sorted in turn.
        leftmost = leftmost[suffix_order(names[leftmost])]
    return _induce(text, small, leftmost, starts)


def _same_substrings(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether neighbours in ``order`` have equal substrings up to their next leftmost-smaller suffix."""
    length = np.zeros(len(text), np.int32)
    length[leftmost[:-1]] = np.diff(leftmost) + 1
    length[leftmost[-1]] = 1
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    active = np.flatnonzero(same)
    offset = 0
    while len(active):
        equal = text[a[active] + offset] == text[b[active] + offset]
        same[active[~equal]] = False
        offset += 1
        active = active[equal & (length[a[active]] > offset)]
    return same


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, least: int = 0) -> np.ndarray:
    """For each suffix by position: what it shares with the one before it in ``order``, up to ``most`` letters.

    Fewer than ``least`` letters count as none, which saves the search for their number.
    """
    hashes = RollingHash(data)
    previous = np.full(len(data), -1, np.int32)
    previous[order[1:]] = order[:-1]
    here = np.flatnonzero(previous >= 0).astype(np.int32)
    there = previous[here]

    def same(at: np.ndarray, offset: np.ndarray | int, width: int) -> np.ndarray:
        a, b = here[at] + offset, there[at] + offset
        return hashes.ranges(a, a + width) == hashes.ranges(b, b + width)

    if least:
        at = np.flatnonzero(np.maximum(here, there) + least <= len(data))
        at = at[same(at, 0, least)]
        here, there = here[at], there[at]
    shared = np.full(len(here), least, np.int32)
    width = (1 << (most - least).bit_length()) >> 1
    while width:
        at = np.flatnonzero(np.maximum(here, there) + shared + width <= len(data))
        shared[at[same(at, shared[at], width)]] += width
        width //= 2
    result = np.zeros(len(data), np.int32)
    result[here] = np.minimum(shared, most)
    return result
